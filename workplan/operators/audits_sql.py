"""DuckDB statements that state what the checks on requests, plans and stored timesheets return."""

from __future__ import annotations

from workplan.operators.plans_sql import ALL_PLAN_UPLOADS, _blank, plan_ctes
from workplan.operators.summary_sql import summary_ctes
from workplan.operators.workload_sql import CURRENT_CTES

REQUEST_MERGE_LATENCY_SQL = """
SELECT request_id, username, start_time, received_at, date_diff('microsecond', start_time, received_at) / 1e6 AS latency_s,
  received_at - start_time >= INTERVAL 1 HOUR AS late
FROM (SELECT DISTINCT * FROM merge_requests)"""

AUDIT_MERGE_CALLERS_SQL = """
WITH found AS (
  SELECT r.request_id, r.received_at, r.username,
    coalesce((SELECT list_sort(list(DISTINCT e.username)) FROM auth_events e
              WHERE e.action = 'request' AND e.route = '/merge' AND e.ts = r.received_at), []) AS logged_users
  FROM (SELECT DISTINCT * FROM merge_requests) r
)
SELECT *, CASE WHEN len(logged_users) = 0 THEN 'unlogged' WHEN list_contains(logged_users, username) THEN 'own' ELSE 'other' END AS verdict
FROM found"""

PLAN_REVISION_CHANGES_SQL = plan_ctes(ALL_PLAN_UPLOADS) + """,
replaced AS (
  SELECT * FROM (SELECT file_id, lag(file_id) OVER (PARTITION BY path ORDER BY uploaded_at, file_id) AS prev_file_id, path
                 FROM plan_files WHERE starts_with(path, 'plans/')) WHERE prev_file_id IS NOT NULL
),
numbered AS (
  SELECT file_id, t, row_number() OVER (PARTITION BY file_id, t) AS copy
  FROM (SELECT file_id, CAST((project_code, description, members, start_ts, end_ts, location, total_hours, hours_state) AS VARCHAR) AS t FROM tasks)
),
n_tasks AS (SELECT file_id, count(*) AS n FROM tasks GROUP BY file_id),
n_kept AS (
  SELECT r.file_id, count(*) AS n FROM replaced r JOIN numbered a ON a.file_id = r.file_id
  JOIN numbered b ON b.file_id = r.prev_file_id AND b.t = a.t AND b.copy = a.copy GROUP BY r.file_id
),
file_hours AS (SELECT file_id, sum(CAST(hours AS DECIMAL(18,6))) AS h FROM cells GROUP BY file_id)
SELECT r.file_id, r.prev_file_id, r.path, coalesce(k.n, 0) AS n_kept, coalesce(a.n, 0) - coalesce(k.n, 0) AS n_added,
  coalesce(b.n, 0) - coalesce(k.n, 0) AS n_removed, CAST(coalesce(x.h, 0) - coalesce(y.h, 0) AS DECIMAL(18,2)) AS hours_change
FROM replaced r LEFT JOIN n_kept k USING (file_id) LEFT JOIN n_tasks a ON a.file_id = r.file_id LEFT JOIN n_tasks b ON b.file_id = r.prev_file_id
LEFT JOIN file_hours x ON x.file_id = r.file_id LEFT JOIN file_hours y ON y.file_id = r.prev_file_id"""

SUMMARY_VS_PLAN_DRIFT_SQL = CURRENT_CTES + summary_ctes("SELECT file_id FROM plan_files WHERE starts_with(path, 'outputs/')", ",") + f""",
stored AS (
  SELECT d.file_id, d.row_idx, d.col_no, d.employee, d.work_date, CASE WHEN isfinite(d.hours) THEN d.hours END AS stored_hours
  FROM days d JOIN positions p USING (file_id, row_idx, col_no) WHERE d.work_date IS NOT NULL AND NOT {_blank('p.c')}
),
totals AS (
  SELECT file_id, employee, work_date, CAST(coalesce(sum(CAST(stored_hours AS DECIMAL(18,6))), 0) AS DECIMAL(18,2)) AS stored_total
  FROM stored GROUP BY ALL
)
SELECT s.*, t.stored_total, d.total_hours AS planned_hours
FROM stored s LEFT JOIN totals t USING (file_id, employee, work_date) LEFT JOIN daily d USING (employee, work_date)"""
