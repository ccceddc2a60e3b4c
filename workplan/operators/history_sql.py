"""DuckDB statements that state what the history and the forecast of planned hours return."""

from __future__ import annotations

from workplan.operators.plans_sql import ALL_PLAN_UPLOADS, plan_ctes

_PERIODS = plan_ctes(ALL_PLAN_UPLOADS) + """,
periods AS (
  SELECT file_id, uploaded_at AS t0, lead(uploaded_at) OVER (PARTITION BY path ORDER BY uploaded_at, file_id) AS t1
  FROM plan_files WHERE starts_with(path, 'plans/')
)"""

BUILD_LOAD_HISTORY_SQL = _PERIODS + """,
day_files AS (
  SELECT employee, work_date, file_id, t0, t1, coalesce(sum(CAST(hours AS DECIMAL(18,6))), 0) AS hours
  FROM cells JOIN periods USING (file_id) WHERE t1 IS NULL OR t1 > t0 GROUP BY ALL
),
moments AS (
  SELECT employee, work_date, t0 AS t FROM day_files UNION SELECT employee, work_date, t1 FROM day_files WHERE t1 IS NOT NULL
),
states AS (
  SELECT m.employee, m.work_date, m.t, sum(f.hours) AS total
  FROM moments m LEFT JOIN day_files f ON f.employee = m.employee AND f.work_date = m.work_date AND f.t0 <= m.t AND (f.t1 IS NULL OR f.t1 > m.t)
  GROUP BY ALL
),
starts AS (
  SELECT * FROM states QUALIFY total IS DISTINCT FROM lag(total) OVER (PARTITION BY employee, work_date ORDER BY t)
),
ends AS (SELECT *, lead(t) OVER (PARTITION BY employee, work_date ORDER BY t) AS t_end FROM starts)
SELECT employee, work_date, t AS valid_from, t_end AS valid_to, CAST(total AS DECIMAL(18,2)) AS total_hours
FROM ends WHERE total IS NOT NULL"""

FORECAST_WEEKLY_LOAD_SQL = _PERIODS + """,
clock AS (SELECT CAST(date_trunc('week', max(uploaded_at)) AS DATE) AS today FROM plan_files WHERE starts_with(path, 'plans/')),
weekly AS (
  SELECT file_id, CAST(date_trunc('week', work_date) AS DATE) AS w, coalesce(sum(CAST(hours AS DECIMAL(18,6))), 0) AS hours
  FROM cells GROUP BY ALL
),
known AS (
  SELECT w, today, CAST((w - today) // 7 AS INTEGER) AS lead_weeks, sum(hours) AS hours
  FROM weekly JOIN periods USING (file_id) CROSS JOIN clock
  WHERE w >= today AND t0 < today AND (t1 IS NULL OR t1 >= today) GROUP BY ALL
),
grown AS (
  SELECT coalesce(sum(hours), 0) AS hours FROM weekly JOIN periods USING (file_id) CROSS JOIN clock
  WHERE w < today AND t0 < today AND (t1 IS NULL OR t1 >= today)
),
earlier AS (
  SELECT k.lead_weeks, sum(x.hours) AS hours
  FROM known k JOIN (SELECT * FROM weekly JOIN periods USING (file_id)) x
    ON x.w < k.today AND x.t0 < x.w - 7 * k.lead_weeks AND (x.t1 IS NULL OR x.t1 >= x.w - 7 * k.lead_weeks)
  GROUP BY ALL
)
SELECT k.w AS week_start, k.lead_weeks, CAST(k.hours AS DECIMAL(18,2)) AS known_hours,
  CAST(g.hours AS DOUBLE) / nullif(CAST(e.hours AS DOUBLE), 0) AS growth,
  CAST(k.hours AS DOUBLE) * (CAST(g.hours AS DOUBLE) / nullif(CAST(e.hours AS DOUBLE), 0)) AS expected_hours
FROM known k CROSS JOIN grown g LEFT JOIN earlier e USING (lead_weeks)"""
