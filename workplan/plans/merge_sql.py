"""DuckDB statements that state what the end-to-end merge and append jobs return."""

from __future__ import annotations

from workplan.operators.access_sql import GATE_MERGE_REQUESTS_SQL
from workplan.operators.requests_sql import REQUEST_CTES
from workplan.operators.summary_sql import summary_ctes

_CHECKS = """,
rej AS (SELECT file_id, count(*) AS n FROM validated WHERE reason IS NOT NULL GROUP BY file_id),
checks AS (
  SELECT r.*, coalesce(rej.n, 0) AS n_rej FROM resolved r LEFT JOIN rej USING (file_id) WHERE r.file_idx >= 0
),
first_fail AS (
  SELECT request_id, received_at, arg_min(file_id IS NULL, file_idx) AS missing
  FROM checks WHERE file_id IS NULL OR n_rej > 0 GROUP BY request_id, received_at
)"""

MERGE_PLAN_REQUESTS_SQL = REQUEST_CTES + _CHECKS + """,
base AS (
  SELECT q.request_id, q.received_at,
    CASE WHEN len(q.path_files) = 0 THEN 'empty_list' WHEN f.missing THEN 'missing_file'
         WHEN NOT f.missing THEN 'rejected_task' END AS error_kind
  FROM reqs q LEFT JOIN first_fail f USING (request_id, received_at) WHERE q.summary_file IS NULL
)
SELECT b.request_id, b.received_at, CASE WHEN b.error_kind IS NULL THEN 'ok' ELSE 'error' END AS status, b.error_kind,
  CASE WHEN b.error_kind IS NULL THEN (SELECT count(*) FROM sheet s WHERE s.request_id = b.request_id AND s.received_at = b.received_at) END AS n_lines,
  CASE WHEN b.error_kind IS NULL THEN (SELECT count(*) FROM over o WHERE o.request_id = b.request_id AND o.received_at = b.received_at) END AS n_overwork_days,
  CASE WHEN b.error_kind IS NULL THEN (SELECT count(DISTINCT employee) FROM over o WHERE o.request_id = b.request_id AND o.received_at = b.received_at) END AS n_overworked
FROM base b"""

APPEND_SUMMARY_REQUESTS_SQL = REQUEST_CTES + _CHECKS + """,
ok AS (
  SELECT request_id, received_at FROM reqs WHERE summary_file IS NOT NULL
  EXCEPT SELECT request_id, received_at FROM resolved WHERE file_idx = -1 AND file_id IS NULL
  EXCEPT SELECT request_id, received_at FROM first_fail
),
summary_of AS (
  SELECT r.request_id, r.received_at, r.file_id FROM resolved r JOIN ok USING (request_id, received_at) WHERE r.file_idx = -1
),
""" + summary_ctes("SELECT DISTINCT file_id FROM summary_of", lead="").lstrip().lstrip(",") + """,
all_cells AS (
  SELECT s.request_id, s.received_at, d.employee, d.work_date, d.hours FROM summary_of s JOIN day_values d USING (file_id)
  UNION ALL
  SELECT r.request_id, r.received_at, c.employee, c.work_date, c.hours
  FROM resolved r JOIN ok USING (request_id, received_at) JOIN cells c USING (file_id) WHERE r.file_idx >= 0
)
SELECT request_id, received_at, employee, work_date,
  CAST(coalesce(sum(CAST(CASE WHEN NOT isnan(hours) THEN hours END AS DECIMAL(18,6))), 0) AS DECIMAL(18,2)) AS total_hours,
  coalesce(sum(CAST(CASE WHEN NOT isnan(hours) THEN hours END AS DECIMAL(18,6))), 0) > 8 AS overwork
FROM all_cells WHERE employee IS NOT NULL GROUP BY ALL"""

_APPEND_ERRORS_SQL = REQUEST_CTES + _CHECKS + """
SELECT q.request_id, q.received_at,
  CASE WHEN s.file_id IS NULL OR f.missing THEN 'missing_file' WHEN NOT f.missing THEN 'rejected_task' END AS error_kind
FROM reqs q JOIN resolved s ON s.request_id = q.request_id AND s.received_at = q.received_at AND s.file_idx = -1
LEFT JOIN first_fail f ON f.request_id = q.request_id AND f.received_at = q.received_at"""

SERVE_MERGE_REQUESTS_SQL = f"""
WITH ended AS (
  SELECT request_id, received_at, error_kind, n_overwork_days FROM ({MERGE_PLAN_REQUESTS_SQL})
  UNION ALL
  SELECT e.request_id, e.received_at, e.error_kind, CASE WHEN e.error_kind IS NULL THEN coalesce(d.n, 0) END
  FROM ({_APPEND_ERRORS_SQL}) e LEFT JOIN (
    SELECT request_id, received_at, count(*) AS n FROM ({APPEND_SUMMARY_REQUESTS_SQL}) WHERE overwork GROUP BY ALL
  ) d USING (request_id, received_at)
)
SELECT g.request_id, g.received_at, g.username, CASE WHEN q.summary_file IS NULL THEN 'merge' ELSE 'append' END AS route,
  CASE WHEN NOT g.valid THEN 'refused' WHEN e.error_kind IS NOT NULL THEN 'failed' ELSE 'ok' END AS status,
  CASE WHEN NOT g.valid THEN 'no_session' ELSE e.error_kind END AS error_kind,
  CASE WHEN g.valid THEN e.n_overwork_days END AS n_overwork_days
FROM ({GATE_MERGE_REQUESTS_SQL}) g JOIN (SELECT DISTINCT * FROM merge_requests) q USING (request_id, received_at)
JOIN ended e USING (request_id, received_at)"""

# Requests that arrive a century later find every object at its current upload.
_LATER = "merge_requests AS (SELECT * REPLACE (received_at + INTERVAL 100 YEARS AS received_at) FROM main.merge_requests),"


def _later(sql: str) -> str:
    head, tail = sql.split("WITH", 1)
    return f"SELECT * REPLACE (received_at - INTERVAL 100 YEARS AS received_at) FROM ({head}WITH {_LATER}{tail})"


_FILES_SQL = REQUEST_CTES + " SELECT request_id, received_at, file_idx, file_id FROM resolved"
_LOAD_SQL = REQUEST_CTES + " SELECT * FROM day_load"

REFRESH_STALE_MERGES_SQL = f"""
WITH then_files AS ({_FILES_SQL}), now_files AS ({_later(_FILES_SQL)}),
stale AS (
  SELECT request_id, received_at, CAST(count(*) AS INTEGER) AS n_outdated
  FROM then_files t JOIN now_files n USING (request_id, received_at, file_idx)
  WHERE t.file_id IS DISTINCT FROM n.file_id GROUP BY ALL
),
then_merges AS (SELECT request_id, received_at FROM ({MERGE_PLAN_REQUESTS_SQL}) WHERE error_kind IS NULL),
now_merges AS (SELECT request_id, received_at FROM ({_later(MERGE_PLAN_REQUESTS_SQL)}) WHERE error_kind IS NULL),
then_ok AS (FROM then_merges UNION ALL SELECT request_id, received_at FROM ({_APPEND_ERRORS_SQL}) WHERE error_kind IS NULL),
now_ok AS (FROM now_merges UNION ALL SELECT request_id, received_at FROM ({_later(_APPEND_ERRORS_SQL)}) WHERE error_kind IS NULL),
then_load AS (
  SELECT * FROM ({_LOAD_SQL}) SEMI JOIN then_merges USING (request_id, received_at)
  UNION ALL SELECT * EXCLUDE (overwork) FROM ({APPEND_SUMMARY_REQUESTS_SQL})
),
now_load AS (
  SELECT * FROM ({_later(_LOAD_SQL)}) SEMI JOIN now_merges USING (request_id, received_at)
  UNION ALL SELECT * EXCLUDE (overwork) FROM ({_later(APPEND_SUMMARY_REQUESTS_SQL)})
),
changed AS (
  SELECT request_id, received_at, count(*) AS n
  FROM then_load t FULL JOIN now_load n USING (request_id, received_at, employee, work_date)
  WHERE t.total_hours IS DISTINCT FROM n.total_hours GROUP BY ALL
)
SELECT s.request_id, s.received_at, s.n_outdated,
  (s.request_id, s.received_at) IN (SELECT (request_id, received_at) FROM then_ok) AS was_ok,
  (s.request_id, s.received_at) IN (SELECT (request_id, received_at) FROM now_ok) AS now_ok, coalesce(c.n, 0) AS n_changed_days
FROM stale s LEFT JOIN changed c USING (request_id, received_at)"""
