"""DuckDB statements that state what the stored-timesheet queries return."""

from __future__ import annotations

from workplan.operators.plans_sql import _DEC, _blank, _num_text, _text

_LABELS = ("employee_no", "employee", "project_code", "description", "start_date", "end_date")


def _label(i: int) -> str:
    c = f"cells[{i + 1}]"
    return f"CASE WHEN {_blank(c)} THEN NULL WHEN {c}.kind = 'number' THEN {_num_text(c + '.number')} ELSE {_text(c)} END"


def summary_ctes(files_sql: str, lead: str = "WITH") -> str:
    """CTEs ``s_filled``, ``s_day_values`` and ``s_header_dates`` over the given timesheet files."""
    return _SUMMARY_BODY.replace("__FILES__", files_sql).replace("__LEAD__", lead)


_SUMMARY_BODY = f"""
__LEAD__ sfiles AS (__FILES__),
ts_rows AS (SELECT DISTINCT file_id, row_idx, cells FROM sheet_rows WHERE file_id IN (SELECT file_id FROM sfiles)),
heads AS (SELECT file_id, cells AS header_cells FROM ts_rows WHERE row_idx = 1),
data_rows AS (
  SELECT s.*, h.header_cells FROM ts_rows s LEFT JOIN heads h USING (file_id)
  WHERE s.row_idx >= 2 AND len(list_filter(s.cells, lambda c: NOT {_blank('c')})) > 0
),
filled AS (
  SELECT file_id, row_idx, cells, header_cells,
    {", ".join(f"last_value({_label(i)} IGNORE NULLS) OVER w AS {n}" for i, n in enumerate(_LABELS))}
  FROM data_rows
  WINDOW w AS (PARTITION BY file_id ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
positions AS (
  SELECT f.*, unnest(cells) AS c, CAST(generate_subscripts(cells, 1) AS INTEGER) AS col_no FROM filled f
),
days AS (
  SELECT file_id, row_idx, col_no, employee,
    CASE WHEN header_cells[col_no].kind = 'text' AND regexp_full_match(header_cells[col_no].text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN CAST(try_strptime(header_cells[col_no].text, '%Y-%m-%d') AS DATE) END AS work_date,
    CASE WHEN c.kind = 'number' THEN c.number
         WHEN c.kind = 'text' AND regexp_matches(c.text, '{_DEC}') THEN TRY_CAST(regexp_extract(c.text, '{_DEC}', 1) AS DOUBLE) END AS hours
  FROM positions WHERE col_no > 6
),
day_values AS (SELECT * FROM days WHERE work_date IS NOT NULL AND hours IS NOT NULL),
header_positions AS (
  SELECT file_id, CAST(generate_subscripts(header_cells, 1) AS INTEGER) AS col_no, unnest(header_cells) AS h FROM heads
),
header_dates AS (
  SELECT file_id, col_no, CAST(try_strptime(h.text, '%Y-%m-%d') AS DATE) AS work_date FROM header_positions
  WHERE h.kind = 'text' AND regexp_full_match(h.text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
)
"""

SUMMARY_CTES = summary_ctes("SELECT file_id FROM plan_files WHERE starts_with(path, 'outputs/')")

READ_SUMMARY_TABLE_SQL = f"""
WITH files AS (SELECT file_id FROM plan_files WHERE starts_with(path, 'outputs/')),
ts_rows AS (SELECT DISTINCT file_id, row_idx, cells FROM sheet_rows WHERE file_id IN (SELECT file_id FROM files)),
heads AS (SELECT file_id, cells AS header_cells FROM ts_rows WHERE row_idx = 1),
positions AS (
  SELECT s.file_id, s.row_idx, h.header_cells, unnest(s.cells) AS c,
    CAST(generate_subscripts(s.cells, 1) AS INTEGER) AS col_no
  FROM ts_rows s LEFT JOIN heads h USING (file_id) WHERE s.row_idx >= 2
)
SELECT file_id, row_idx, col_no, {_text('header_cells[col_no]')} AS header, c.kind AS kind, c.text AS text, c.number AS number
FROM positions WHERE NOT {_blank('c')}"""

FORWARD_FILL_SUMMARY_LABELS_SQL = SUMMARY_CTES + f"""
SELECT file_id, row_idx, {", ".join(_LABELS)} FROM filled"""

UNPIVOT_SUMMARY_SQL = SUMMARY_CTES + """
SELECT file_id, row_idx, col_no, employee, work_date, hours FROM day_values"""

SUMMARY_WEEKEND_COLUMNS_SQL = SUMMARY_CTES + """
SELECT file_id, col_no, work_date FROM header_dates WHERE work_date IS NOT NULL AND isodow(work_date) >= 6"""

SUMMARY_OVERWORK_RECHECK_SQL = SUMMARY_CTES + """
SELECT file_id, employee, work_date, CAST(sum(CAST(hours AS DECIMAL(18,6))) AS DECIMAL(18,2)) AS total_hours
FROM day_values WHERE employee IS NOT NULL GROUP BY ALL HAVING sum(CAST(hours AS DECIMAL(18,6))) > 8"""

SUMMARY_WEEKEND_EDITS_SQL = SUMMARY_CTES + """
SELECT file_id, row_idx, col_no, employee, work_date, hours FROM day_values
WHERE isodow(work_date) >= 6 AND hours <> 0"""
