"""DuckDB statements that state what the capacity reports return."""

from __future__ import annotations

from workplan.operators.workload_sql import CURRENT_CTES

_WEEK = "CAST(work_date - CAST(isodow(work_date) - 1 AS INTEGER) AS DATE)"

EMPLOYEE_OVERWORK_CALENDAR_SQL = CURRENT_CTES + """,
span AS (SELECT unnest(generate_series(min(start_date), max(end_date), INTERVAL 1 DAY))::DATE AS work_date FROM lines)
SELECT p.employee, s.work_date, coalesce(d.total_hours, 0)::DECIMAL(18,2) AS planned_hours, coalesce(d.total_hours, 0) > 8 AS overwork
FROM (SELECT DISTINCT employee FROM lines) p CROSS JOIN span s LEFT JOIN daily d USING (employee, work_date)
WHERE isodow(s.work_date) <= 5"""

DEPARTMENT_WEEKLY_LOAD_SQL = CURRENT_CTES + f""",
placed AS (
  SELECT d.*, {_WEEK} AS week_start,
    (SELECT CASE WHEN bool_and(u.department_id IS NOT NULL) AND count(DISTINCT u.department_id) = 1 THEN min(u.department_id) END
     FROM users u WHERE u.full_name = d.employee) AS department_id
  FROM daily d
)
SELECT department_id, week_start, CAST(sum(total_hours) AS DECIMAL(18,2)) AS planned_hours, count(DISTINCT employee) AS n_people,
  count(*) FILTER (WHERE total_hours > 8) AS days_over,
  CASE WHEN department_id IS NOT NULL THEN
    (SELECT count(*) FROM users u WHERE u.is_active AND u.department_id = placed.department_id) END AS n_staff
FROM placed GROUP BY department_id, week_start"""

PROJECT_CAPACITY_BALANCE_SQL = CURRENT_CTES + f""",
team AS (SELECT DISTINCT project_code, {_WEEK} AS week_start, employee FROM pcells WHERE isodow(work_date) <= 5),
team_days AS (SELECT t.*, CAST(week_start + CAST(i AS INTEGER) AS DATE) AS work_date FROM team t CROSS JOIN range(5) r(i)),
filled AS (SELECT t.*, coalesce(d.total_hours, 0) AS total FROM team_days t LEFT JOIN daily d USING (employee, work_date))
SELECT project_code, week_start, count(DISTINCT employee) AS n_people,
  CAST(sum(greatest(total - 8, 0)) AS DECIMAL(18,2)) AS excess_hours, CAST(sum(greatest(8 - total, 0)) AS DECIMAL(18,2)) AS free_hours
FROM filled GROUP BY project_code, week_start"""
