"""DuckDB statements that state what the cross-plan workload queries return."""

from __future__ import annotations

from workplan.operators.plans_sql import ALL_PLAN_UPLOADS, CURRENT_PLAN_UPLOADS, plan_ctes
from workplan.operators.requests_sql import REQUEST_CTES

CURRENT_CTES = plan_ctes(CURRENT_PLAN_UPLOADS) + """,
pcells AS (
  SELECT c.*, l.project_code FROM cells c JOIN lines l USING (file_id, row_idx, member_pos)
),
daily AS (
  SELECT employee, work_date, CAST(coalesce(sum(CAST(hours AS DECIMAL(18,6))), 0) AS DECIMAL(18,2)) AS total_hours
  FROM cells GROUP BY employee, work_date
)
"""

EMPLOYEE_WEEKLY_LOAD_SQL = CURRENT_CTES + """
SELECT employee, CAST(work_date - CAST(isodow(work_date) - 1 AS INTEGER) AS DATE) AS week_start,
  CAST(sum(total_hours) AS DECIMAL(18,2)) AS total_hours,
  CAST(count(*) FILTER (WHERE total_hours > 8) AS INTEGER) AS days_over, max(total_hours) AS max_day
FROM daily GROUP BY ALL"""

PROJECT_PLANNED_HOURS_SQL = CURRENT_CTES + """
SELECT project_code, CAST(date_trunc('month', work_date) AS DATE) AS month,
  CAST(coalesce(sum(CAST(hours AS DECIMAL(18,6))), 0) AS DECIMAL(18,2)) AS hours,
  count(DISTINCT (file_id, row_idx, member_pos)) AS n_lines, count(DISTINCT employee) AS n_people
FROM pcells GROUP BY ALL"""

OVERWORK_STREAKS_SQL = CURRENT_CTES + """,
over AS (
  SELECT *, (datediff('day', DATE '1970-01-05', work_date) // 7) * 5 + (isodow(work_date) - 1) AS wd
  FROM daily WHERE total_hours > 8 AND isodow(work_date) <= 5
),
grp AS (SELECT *, wd - row_number() OVER (PARTITION BY employee ORDER BY work_date) AS g FROM over)
SELECT employee, min(work_date) AS first_day, max(work_date) AS last_day, CAST(count(*) AS INTEGER) AS n_days,
  CAST(sum(total_hours) AS DECIMAL(18,2)) AS total_hours
FROM grp GROUP BY employee, g"""

TOP_OVERWORKED_EMPLOYEES_SQL = CURRENT_CTES + """,
ex AS (
  SELECT employee, CAST(sum(total_hours - 8) AS DECIMAL(18,2)) AS excess_hours, CAST(count(*) AS INTEGER) AS n_days
  FROM daily WHERE total_hours > 8 GROUP BY employee
)
SELECT CAST(row_number() OVER (ORDER BY excess_hours DESC, employee) AS INTEGER) AS rank, employee, excess_hours, n_days
FROM ex WHERE excess_hours > 0 ORDER BY excess_hours DESC, employee LIMIT 20"""

CROSS_PROJECT_DOUBLE_BOOKING_SQL = CURRENT_CTES + """
SELECT employee, work_date, list_sort(list_distinct(list(project_code) FILTER (WHERE project_code IS NOT NULL))) AS projects,
  CAST(sum(CAST(hours AS DECIMAL(18,6))) AS DECIMAL(18,2)) AS hours
FROM pcells WHERE hours > 0 GROUP BY employee, work_date
HAVING count(DISTINCT project_code) >= 2"""

DUPLICATE_TASK_ROWS_SQL = CURRENT_CTES + """
SELECT arg_min(file_id, (file_id, row_idx)) AS first_file_id, arg_min(row_idx, (file_id, row_idx)) AS first_row_idx, count(*) AS n
FROM tasks GROUP BY project_code, description, members, start_ts, end_ts, total_hours HAVING count(*) >= 2"""

DUPLICATE_WORKBOOK_UPLOADS_SQL = """
WITH ups AS (SELECT file_id, path FROM plan_files WHERE starts_with(path, 'plans/')),
content AS (
  SELECT file_id, list({'r': row_idx, 'c': cells} ORDER BY row_idx) AS body
  FROM (SELECT DISTINCT file_id, row_idx, cells FROM sheet_rows WHERE file_id IN (SELECT file_id FROM ups))
  GROUP BY file_id
),
grouped AS (SELECT file_id, min(file_id) OVER (PARTITION BY body) AS group_id, count(*) OVER (PARTITION BY body) AS n FROM content)
SELECT g.file_id, g.group_id, u.path FROM grouped g JOIN ups u USING (file_id) WHERE n >= 2"""

UNMATCHED_ASSIGNEES_SQL = CURRENT_CTES + """
SELECT employee,
  EXISTS (SELECT 1 FROM users u WHERE lower(nfc_normalize(u.full_name)) = lower(nfc_normalize(l.employee))) AS ci_match,
  count(*) AS n_lines, count(DISTINCT file_id) AS n_files
FROM lines l WHERE employee NOT IN (SELECT full_name FROM users WHERE full_name IS NOT NULL)
GROUP BY employee"""

PLAN_QUALITY_BY_PROJECT_SQL = plan_ctes(ALL_PLAN_UPLOADS) + """
SELECT project_code, count(DISTINCT file_id) AS n_files, count(*) AS n_tasks,
  count(*) FILTER (WHERE reason = 'bad_date') AS n_bad_date,
  count(*) FILTER (WHERE reason = 'reversed_range') AS n_reversed_range,
  count(*) FILTER (WHERE reason = 'no_working_days') AS n_no_working_days,
  count(*) FILTER (WHERE reason = 'bad_hours') AS n_bad_hours,
  count(*) FILTER (WHERE reason IS NULL AND NOT EXISTS (
    SELECT 1 FROM lines l WHERE l.file_id = v.file_id AND l.row_idx = v.row_idx)) AS n_unassigned
FROM validated v GROUP BY project_code"""

REQUEST_FILE_USAGE_SQL = REQUEST_CTES + """
SELECT object_key, count(DISTINCT (request_id, received_at)) AS n_requests, count(*) AS n_listings,
  count(*) FILTER (WHERE file_id IS NULL) AS n_missing
FROM resolved WHERE file_idx >= 0 GROUP BY object_key"""

MONTHLY_UTILIZATION_SQL = CURRENT_CTES + """,
m AS (
  SELECT employee, CAST(date_trunc('month', work_date) AS DATE) AS month, CAST(sum(total_hours) AS DECIMAL(18,2)) AS planned
  FROM daily GROUP BY ALL
)
SELECT employee, month, planned,
  CAST(8 * len(list_filter(range(datediff('day', month, CAST(month + INTERVAL 1 MONTH AS DATE))),
    lambda k: isodow(month + CAST(k AS INTEGER)) <= 5)) AS INTEGER) AS capacity,
  CAST(planned AS DOUBLE) / (8 * len(list_filter(range(datediff('day', month, CAST(month + INTERVAL 1 MONTH AS DATE))),
    lambda k: isodow(month + CAST(k AS INTEGER)) <= 5))) AS utilization
FROM m"""

OVERWORK_BY_PROJECT_SQL = CURRENT_CTES + """
SELECT p.project_code, count(DISTINCT (p.employee, p.work_date)) AS n_days,
  CAST(coalesce(sum(CAST(p.hours AS DECIMAL(18,6))), 0) AS DECIMAL(18,2)) AS hours, count(DISTINCT p.employee) AS n_people
FROM pcells p JOIN daily d USING (employee, work_date) WHERE d.total_hours > 8 GROUP BY p.project_code"""

EMPLOYEE_EXACT_LINES_SQL = CURRENT_CTES + """
SELECT employee, count(*) AS n FROM lines GROUP BY employee"""
