"""DuckDB statements that state what the merge-request queries return.

They build on the plan statements and resolve files with a correlated
subquery per listing, an independent formulation of the as-of lookup.
"""

from __future__ import annotations

from workplan.operators.plans_sql import ALL_PLAN_UPLOADS, plan_ctes

REQUEST_CTES = plan_ctes(ALL_PLAN_UPLOADS) + """,
reqs AS (SELECT DISTINCT * FROM merge_requests),
lst AS (
  SELECT request_id, received_at, summary_file,
    CAST(generate_subscripts(path_files, 1) - 1 AS INTEGER) AS file_idx, unnest(path_files) AS path
  FROM reqs
  UNION ALL
  SELECT request_id, received_at, summary_file, -1, summary_file FROM reqs WHERE summary_file IS NOT NULL
),
keyed AS (
  SELECT *, CASE WHEN contains(path, 'plan-store/') THEN regexp_extract(path, '^.*plan-store/(.*)$', 1) ELSE path END AS object_key
  FROM lst
),
resolved AS (
  SELECT k.*, (SELECT arg_max(p.file_id, (p.uploaded_at, p.file_id)) FROM plan_files p
               WHERE p.path = k.object_key AND p.uploaded_at <= k.received_at) AS file_id
  FROM keyed k
),
numbers AS (
  SELECT file_id, employee, row_number() OVER (PARTITION BY file_id ORDER BY min_row, min_pos) AS employee_no
  FROM (SELECT file_id, employee, arg_min(row_idx, (row_idx, member_pos)) AS min_row,
          arg_min(member_pos, (row_idx, member_pos)) AS min_pos FROM lines GROUP BY file_id, employee)
),
merge_files AS (
  SELECT request_id, received_at, file_idx, file_id FROM resolved
  WHERE summary_file IS NULL AND file_idx >= 0 AND file_id IS NOT NULL
),
req_lines AS (
  SELECT m.request_id, m.received_at, m.file_idx, l.*, CAST(n.employee_no AS INTEGER) AS employee_no
  FROM merge_files m JOIN lines l USING (file_id) JOIN numbers n USING (file_id, employee)
),
sheet AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id, received_at ORDER BY employee_no ASC NULLS LAST,
      employee ASC NULLS LAST, project_code ASC NULLS LAST, start_date ASC NULLS LAST, file_idx, row_idx, member_pos) AS INTEGER) AS row_no
  FROM req_lines
),
req_cells AS (
  SELECT r.request_id, r.received_at, r.file_idx, c.* FROM merge_files r JOIN cells c USING (file_id)
),
day_load AS (
  SELECT request_id, received_at, employee, work_date,
    CAST(coalesce(sum(CAST(hours AS DECIMAL(18,6))), 0) AS DECIMAL(18,2)) AS total_hours
  FROM req_cells GROUP BY ALL
),
over AS (SELECT * FROM day_load WHERE total_hours > 8),
file_days AS (
  SELECT m.request_id, m.received_at, m.file_idx,
    CAST(unnest(generate_series(CAST(min(l.start_date) AS TIMESTAMP), CAST(max(l.end_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS work_date
  FROM merge_files m JOIN lines l USING (file_id) GROUP BY m.request_id, m.received_at, m.file_idx, m.file_id
),
calendar AS (
  SELECT request_id, received_at, work_date,
    CAST(row_number() OVER (PARTITION BY request_id, received_at ORDER BY min(file_idx), work_date) AS INTEGER) AS column_no,
    isodow(work_date) >= 6 AS is_weekend
  FROM file_days GROUP BY request_id, received_at, work_date
)
"""

RESOLVE_REQUEST_FILES_SQL = REQUEST_CTES + """
SELECT request_id, received_at, file_idx, path, object_key, file_id, file_id IS NOT NULL AS found FROM resolved"""

SORT_TIMESHEET_SQL = REQUEST_CTES + """
SELECT request_id, received_at, row_no, file_idx, row_idx, member_pos, employee_no, employee, project_code,
  description, start_date, end_date, daily_hours FROM sheet"""

BUILD_REQUEST_CALENDAR_SQL = REQUEST_CTES + """
SELECT * FROM calendar"""

REQUEST_DAILY_LOAD_SQL = REQUEST_CTES + """
SELECT * FROM day_load"""

DETECT_OVERWORK_SQL = REQUEST_CTES + """
SELECT * FROM over"""

OVERWORK_IN_YEAR_SQL = REQUEST_CTES + """
SELECT * FROM over WHERE year(work_date) = 2025"""

OVERWORK_MATRIX_SQL = REQUEST_CTES + """
SELECT p.request_id, p.received_at, p.employee, c.work_date, c.column_no, CAST(o.total_hours AS DOUBLE) AS hours
FROM (SELECT DISTINCT request_id, received_at, employee FROM over) p
JOIN calendar c USING (request_id, received_at)
LEFT JOIN over o ON o.request_id = p.request_id AND o.received_at = p.received_at
  AND o.employee = p.employee AND o.work_date = c.work_date"""

OVERWORK_REPORT_SQL = REQUEST_CTES + """
SELECT request_id, received_at, employee,
  CAST(row_number() OVER (PARTITION BY request_id, received_at ORDER BY employee) AS INTEGER) AS employee_rank,
  list({'date_val': strftime(work_date, '%Y-%m-%d'), 'hours': CAST(total_hours AS DOUBLE)} ORDER BY column_no) AS overwork
FROM over JOIN calendar USING (request_id, received_at, work_date)
GROUP BY request_id, received_at, employee"""

CLASSIFY_CELL_LOAD_SQL = REQUEST_CTES + """
SELECT c.request_id, c.received_at, c.file_idx, c.row_idx, c.member_pos, c.work_date, c.hours,
  d.total_hours > 8 AS overworked_day,
  CASE WHEN c.hours IS NULL THEN NULL WHEN c.hours > 8 THEN 'over' WHEN d.total_hours > 8 THEN 'warning'
       WHEN c.hours < 8 THEN 'normal' END AS class
FROM req_cells c JOIN day_load d USING (request_id, received_at, employee, work_date)"""

LABEL_RUNS_SQL = REQUEST_CTES + """,
stacked AS (
  SELECT request_id, received_at, row_no, 'employee_no' AS col, CAST(employee_no AS VARCHAR) AS v FROM sheet
  UNION ALL SELECT request_id, received_at, row_no, 'employee', employee FROM sheet
  UNION ALL SELECT request_id, received_at, row_no, 'project_code', project_code FROM sheet
),
marks AS (
  SELECT *, CASE WHEN lag(row_no) OVER w IS NULL THEN 1
                 WHEN lag(v) OVER w IS NOT DISTINCT FROM v THEN 0 ELSE 1 END AS new_run
  FROM stacked WINDOW w AS (PARTITION BY request_id, received_at, col ORDER BY row_no)
),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY request_id, received_at, col ORDER BY row_no) AS run FROM marks
)
SELECT request_id, received_at, col AS "column", CAST(min(row_no) + 1 AS INTEGER) AS first_row,
  CAST(max(row_no) + 1 AS INTEGER) AS last_row
FROM runs GROUP BY request_id, received_at, col, run HAVING count(*) >= 2"""

COLLECT_REQUEST_ERRORS_SQL = REQUEST_CTES + """,
rej AS (SELECT file_id, row_idx, reason FROM validated WHERE reason IS NOT NULL),
checks AS (
  SELECT r.request_id, r.received_at, r.file_idx, r.file_id,
    (SELECT count(*) FROM rej WHERE rej.file_id = r.file_id) AS n_rej,
    (SELECT count(*) FROM rej WHERE rej.file_id = r.file_id AND reason = 'no_working_days') AS n_nwd
  FROM resolved r WHERE r.file_idx >= 0
),
first_fail AS (
  SELECT * FROM checks c WHERE (c.file_id IS NULL OR c.n_rej > 0) AND c.file_idx = (
    SELECT min(c2.file_idx) FROM checks c2 WHERE c2.request_id = c.request_id AND c2.received_at = c.received_at
      AND (c2.file_id IS NULL OR c2.n_rej > 0))
),
kept AS (
  SELECT f.request_id, f.received_at, f.file_idx, j.row_idx, j.reason FROM first_fail f JOIN rej j USING (file_id)
  WHERE f.n_rej = f.n_nwd
  UNION ALL
  SELECT f.request_id, f.received_at, f.file_idx, min(j.row_idx), arg_min(j.reason, j.row_idx)
  FROM first_fail f JOIN rej j USING (file_id)
  WHERE f.n_rej > f.n_nwd AND j.reason <> 'no_working_days' GROUP BY f.request_id, f.received_at, f.file_idx
)
SELECT request_id, received_at, CAST(row_number() OVER (PARTITION BY request_id, received_at ORDER BY row_idx) AS INTEGER) AS error_no,
  file_idx, row_idx, reason FROM kept"""

PIVOT_TIMESHEET_ROWS_SQL = REQUEST_CTES + """,
cal_days AS (SELECT request_id, received_at, list(work_date ORDER BY column_no) AS days FROM calendar GROUP BY ALL)
SELECT s.request_id, s.received_at, s.row_no, s.employee_no, s.employee, s.project_code, s.description,
  strftime(s.start_date, '%Y-%m-%d') AS start_date, strftime(s.end_date, '%Y-%m-%d') AS end_date,
  list_transform(c.days, lambda d: CASE WHEN d BETWEEN s.start_date AND s.end_date THEN
    CASE WHEN isodow(d) < 6 THEN s.daily_hours ELSE 0.0 END END) AS hours
FROM sheet s JOIN cal_days c USING (request_id, received_at)"""
