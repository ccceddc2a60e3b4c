"""DuckDB statements that state what the plan queries return.

They are an independent statement of the rules (dates enumerated one by one,
rounding through ``printf``), written against the same tables registered as
views under their own names. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

# White space stripped from names: Python's str.isspace() set.
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {c}.kind IS NULL OR {c}.kind = 'blank' OR ({c}.kind = 'text' AND coalesce({c}.text, '') = ''))"


def _num_text(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN NOT isnan({x}) AND abs({x}) < 1e15 AND {x} = floor({x}) "
        f"THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) ELSE CAST({x} AS VARCHAR) END"
    )


def _text(c: str) -> str:
    return (
        f"CASE WHEN {_blank(c)} THEN NULL WHEN {c}.kind = 'number' THEN {_num_text(c + '.number')} "
        f"WHEN {c}.kind = 'date' THEN strftime({c}.ts, '%Y-%m-%d %H:%M:%S') ELSE {c}.text END"
    )


_DEC = rf"^{_WS}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)){_WS}*$"


def _hours(c: str) -> str:
    return (
        f"CASE WHEN {c}.kind = 'number' AND NOT isnan({c}.number) AND NOT isinf({c}.number) THEN {c}.number "
        f"WHEN {c}.kind = 'text' AND regexp_matches({c}.text, '{_DEC}') "
        f"THEN TRY_CAST(regexp_extract({c}.text, '{_DEC}', 1) AS DOUBLE) END"
    )


def _state(c: str) -> str:
    return (
        f"CASE WHEN {_blank(c)} THEN 'blank' WHEN {c}.kind = 'number' AND isnan({c}.number) THEN 'blank' "
        f"WHEN ({_hours(c)}) IS NOT NULL THEN 'ok' ELSE 'bad' END"
    )


def plan_ctes(files_sql: str) -> str:
    """CTEs ``tasks``, ``validated``, ``rejects``, ``lines`` and ``cells`` for the given uploads."""
    b, d, f, g, h, i = ("cells[2]", "cells[4]", "cells[6]", "cells[7]", "cells[8]", "cells[9]")
    return f"""
WITH files AS ({files_sql}),
srows AS (
  SELECT DISTINCT file_id, row_idx, cells FROM sheet_rows WHERE file_id IN (SELECT file_id FROM files)
),
marked AS (SELECT * FROM srows WHERE row_idx >= 9 AND NOT {_blank('cells[1]')}),
footer AS (SELECT file_id, max(row_idx) AS footer_row FROM marked GROUP BY file_id),
codes AS (SELECT file_id, max({_text('cells[13]')}) AS project_code FROM srows WHERE row_idx = 2 GROUP BY file_id),
tasks AS (
  SELECT m.file_id, m.row_idx, c.project_code,
    CASE WHEN {_blank(b)} OR ({b}.kind = 'number' AND {b}.number = 0) THEN 'Không có mô tả công việc' ELSE {_text(b)} END AS description,
    {_text(d)} AS members,
    CASE WHEN {f}.kind = 'date' THEN {f}.ts END AS start_ts,
    CASE WHEN {g}.kind = 'date' THEN {g}.ts END AS end_ts,
    CASE WHEN {_blank(h)} THEN 'Không có nơi làm việc' ELSE {_text(h)} END AS location,
    CASE WHEN NOT {_blank(i)} THEN {_hours(i)} END AS total_hours,
    {_state(i)} AS hours_state
  FROM marked m JOIN footer USING (file_id) LEFT JOIN codes c USING (file_id)
  WHERE m.row_idx < footer.footer_row AND NOT {_blank(d)}
),
spans AS (
  SELECT *, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND start_ts <= end_ts
    THEN CAST(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 86400000000.0) AS INTEGER) + 1 END AS span_days
  FROM tasks
),
counted AS (
  SELECT *, CAST(len(list_filter(range(coalesce(span_days, 0)),
      lambda k: isodow(CAST(start_ts AS DATE) + CAST(k AS INTEGER)) < 6)) AS INTEGER) AS wd
  FROM spans
),
validated AS (
  SELECT *, CASE WHEN span_days IS NOT NULL THEN wd END AS working_days,
    CASE WHEN span_days IS NOT NULL THEN span_days - wd END AS weekend_days,
    CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_date'
         WHEN start_ts > end_ts THEN 'reversed_range'
         WHEN wd = 0 THEN 'no_working_days'
         WHEN hours_state = 'bad' THEN 'bad_hours' END AS reason
  FROM counted
),
allocated AS (
  SELECT *, CAST(printf('%.2f', total_hours / working_days) AS DOUBLE) AS daily_hours
  FROM validated WHERE reason IS NULL
),
pieces AS (
  SELECT *, unnest(string_split(members, ',')) AS piece,
    CAST(generate_subscripts(string_split(members, ','), 1) - 1 AS INTEGER) AS member_pos
  FROM allocated
),
named AS (
  SELECT *, regexp_replace(piece, '^{_WS}+|{_WS}+$', '', 'g') AS employee FROM pieces
),
lines AS (
  SELECT file_id, row_idx, member_pos, employee, project_code, description,
    CAST(start_ts AS DATE) AS start_date, CAST(end_ts AS DATE) AS end_date, daily_hours, location
  FROM named WHERE employee <> '' AND lower(employee) <> 'none'
),
cells AS (
  SELECT file_id, row_idx, member_pos, employee, work_date,
    CASE WHEN isodow(work_date) < 6 THEN daily_hours ELSE 0.0 END AS hours
  FROM (SELECT *, CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS work_date FROM lines)
)
"""


ALL_PLAN_UPLOADS = "SELECT file_id, path FROM plan_files WHERE starts_with(path, 'plans/')"
CURRENT_PLAN_UPLOADS = (
    "SELECT arg_max(file_id, (uploaded_at, file_id)) AS file_id, path FROM plan_files "
    "WHERE starts_with(path, 'plans/') GROUP BY path"
)

_ALL = plan_ctes(ALL_PLAN_UPLOADS)
_CURRENT = plan_ctes(CURRENT_PLAN_UPLOADS)

EXTRACT_PLAN_TASKS_SQL = _ALL + """
SELECT file_id, row_idx, project_code, description, members, start_ts, end_ts, location, total_hours, hours_state
FROM tasks"""

VALIDATE_PLAN_TASKS_SQL = _ALL + """
SELECT file_id, row_idx, project_code, description, reason FROM validated WHERE reason IS NOT NULL"""

TASK_WORKING_DAYS_SQL = _ALL + """
SELECT file_id, row_idx, span_days, weekend_days, working_days FROM validated WHERE span_days IS NOT NULL"""

ALLOCATE_DAILY_HOURS_SQL = _ALL + """
SELECT file_id, row_idx, working_days, daily_hours FROM allocated"""

EXPLODE_TASK_MEMBERS_SQL = _ALL + """
SELECT * FROM lines"""

NUMBER_EMPLOYEES_SQL = _ALL + """
SELECT file_id, employee,
  CAST(row_number() OVER (PARTITION BY file_id ORDER BY min_row, min_pos) AS INTEGER) AS employee_no
FROM (SELECT file_id, employee, arg_min(row_idx, (row_idx, member_pos)) AS min_row,
        arg_min(member_pos, (row_idx, member_pos)) AS min_pos
      FROM lines GROUP BY file_id, employee)"""

EXPAND_TASK_DAYS_SQL = _ALL + """
SELECT * FROM cells"""

CURRENT_PLAN_LINES_SQL = _CURRENT + """
SELECT l.file_id, l.row_idx, l.member_pos, f.path, l.employee, l.project_code, l.description,
  l.start_date, l.end_date, l.daily_hours, l.location
FROM lines l JOIN files f USING (file_id)"""

LATEST_OBJECT_VERSIONS_SQL = """
SELECT path, arg_max(file_id, (uploaded_at, file_id)) AS current_file_id, count(*) AS n_uploads,
  min(uploaded_at) AS first_at, max(uploaded_at) AS last_at
FROM plan_files GROUP BY path"""

EMPLOYEE_DAILY_LOAD_SQL = _CURRENT + """
SELECT employee, work_date, CAST(coalesce(sum(CAST(hours AS DECIMAL(18,6))), 0) AS DECIMAL(18,2)) AS total_hours
FROM cells GROUP BY employee, work_date"""

INGEST_PLAN_WORKBOOKS_SQL = _ALL + """,
counted_files AS (
  SELECT f.file_id, f.path,
    (SELECT count(DISTINCT row_idx) FROM sheet_rows s WHERE s.file_id = f.file_id) AS n_rows,
    (SELECT count(*) FROM tasks t WHERE t.file_id = f.file_id) AS n_tasks,
    (SELECT count(*) FROM validated v WHERE v.file_id = f.file_id AND v.reason IS NOT NULL) AS n_rejected,
    (SELECT count(*) FROM lines l WHERE l.file_id = f.file_id) AS n_lines
  FROM files f
)
SELECT *, CASE WHEN n_rows = 0 THEN 'empty' WHEN n_tasks = 0 THEN 'no_tasks' WHEN n_rejected > 0 THEN 'rejected'
  ELSE 'ok' END AS state
FROM counted_files"""

_HEAD7 = "(SELECT cells FROM sheet_rows s WHERE s.file_id = f.file_id AND s.row_idx = 7 LIMIT 1)"
_HEAD8 = "(SELECT cells FROM sheet_rows s WHERE s.file_id = f.file_id AND s.row_idx = 8 LIMIT 1)"

FLATTEN_PLAN_HEADERS_SQL = f"""
WITH files AS ({ALL_PLAN_UPLOADS}),
heads AS (SELECT f.file_id, {_HEAD7} AS top, {_HEAD8} AS sub FROM files f),
cols AS (SELECT file_id, top, sub, CAST(unnest(range(1, 14)) AS INTEGER) AS col_no FROM heads),
labelled AS (
  SELECT file_id, col_no, {_text('top[col_no]')} AS t,
    CASE WHEN {_blank('sub[col_no]')} OR (sub[col_no].kind = 'number' AND sub[col_no].number = 0)
         OR coalesce(contains({_text('sub[col_no]')}, '#REF'), false) THEN '' ELSE {_text('sub[col_no]')} END AS s
  FROM cols
),
filled AS (
  SELECT *, coalesce(last_value(t IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY col_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS top_label FROM labelled
)
SELECT file_id, col_no, CASE WHEN s <> '' THEN top_label || ' - ' || s ELSE top_label END AS header FROM filled"""

STREAM_PLAN_INGEST_SQL = EXPLODE_TASK_MEMBERS_SQL
STREAM_DAILY_LOAD_SQL = EMPLOYEE_DAILY_LOAD_SQL
STREAM_OVERWORK_ALERTS_SQL = f"SELECT * FROM ({EMPLOYEE_DAILY_LOAD_SQL}) WHERE total_hours > 8"

NOTIFY_OVERWORK_PLANNERS_SQL = _CURRENT + """,
per_file AS (
  SELECT employee, work_date, file_id, coalesce(sum(CAST(hours AS DECIMAL(18,6))), 0) AS h FROM cells GROUP BY ALL
),
summed AS (
  SELECT f.*, p.uploaded_by, p.path, p.uploaded_at, sum(h) OVER w AS after_h, sum(h) OVER (PARTITION BY employee, work_date) AS total
  FROM per_file f JOIN plan_files p USING (file_id)
  WINDOW w AS (PARTITION BY employee, work_date ORDER BY p.uploaded_at, file_id ROWS UNBOUNDED PRECEDING)
),
-- The upload after which the sum never falls to 8 again.
stays AS (
  SELECT *, min(after_h) OVER (PARTITION BY employee, work_date ORDER BY uploaded_at, file_id
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS lowest
  FROM summed WHERE total > 8
)
SELECT employee, work_date, arg_min(file_id, (uploaded_at, file_id)) AS file_id, arg_min(uploaded_by, (uploaded_at, file_id)) AS uploaded_by,
  arg_min(path, (uploaded_at, file_id)) AS path, CAST(arg_min(after_h - h, (uploaded_at, file_id)) AS DECIMAL(18,2)) AS hours_before,
  CAST(any_value(total) AS DECIMAL(18,2)) AS total_hours
FROM stays WHERE lowest > 8 GROUP BY employee, work_date"""
