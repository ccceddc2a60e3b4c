"""Capacity reports: planned hours against what people, teams and departments can take.

``daily`` is the exact planned total per person and day over all current plans
(``employee``, ``work_date``, ``total_hours``). Reports join aggregates that
hold at most one row per person and week or day, never single task cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan.operators.workload import DAILY_LIMIT

WORK_DAYS = 5
WEEK_START_SQL = "date_sub(work_date, weekday(work_date)) AS week_start"


def overwork_calendar(lines: DataFrame, daily: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """One row per person and weekday of the whole plan span, with 0 hours where nothing is planned."""
    span = lines.agg(F.min("start_date").alias("first"), F.max("end_date").alias("last")).first()
    days = F.explode(F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))).alias("work_date")
    wanted = lines.select("employee").distinct().select("employee", days).where(F.weekday("work_date") < WORK_DAYS)
    hours = F.coalesce("total_hours", F.lit(0)).cast("decimal(28,2)")
    return wanted.join(daily, ["employee", "work_date"], "left").select(
        "employee", "work_date", hours.alias("planned_hours"), (hours > F.lit(limit)).alias("overwork"))


def department_weekly_load(daily: DataFrame, users: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Planned hours, people and overworked days per department and week, beside the active headcount.

    A person counts for a department if all accounts of exactly that name are
    in it. Everybody else forms the group without department, so no hours are
    lost or counted twice.
    """
    one_department = (F.count("department_id") == F.count(F.lit(1))) & (F.min("department_id") == F.max("department_id"))
    home = users.where(F.col("full_name").isNotNull()).groupBy(F.col("full_name").alias("employee")).agg(
        F.when(one_department, F.min("department_id")).alias("department_id"))
    load = daily.join(home, "employee", "left").groupBy("department_id", F.expr(WEEK_START_SQL)).agg(
        F.sum("total_hours").cast("decimal(28,2)").alias("planned_hours"),
        F.count_distinct("employee").alias("n_people"),
        F.count(F.when(F.col("total_hours") > F.lit(limit), 1)).alias("days_over"))
    staff = users.where("department_id IS NOT NULL").groupBy("department_id").agg(F.count_if("is_active").alias("n_staff"))
    n_staff = F.when(F.col("department_id").isNotNull(), F.coalesce("n_staff", F.lit(0)))
    return load.join(staff, "department_id", "left").withColumn("n_staff", n_staff)


def capacity_balance(cells: DataFrame, daily: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Per project and week: its people's hours above the daily limit, and their free hours.

    ``cells`` carry ``project_code``. A person's hours are those of all
    projects, and a person on two projects counts fully in both.
    """
    week = daily.where(F.weekday("work_date") < WORK_DAYS).groupBy("employee", F.expr(WEEK_START_SQL)).agg(
        F.sum(F.greatest(F.col("total_hours") - limit, F.lit(0))).alias("excess"),
        (F.sum(F.greatest(limit - F.col("total_hours"), F.lit(0))) + limit * (WORK_DAYS - F.count(F.lit(1)))).alias("free"))
    team = cells.where(F.weekday("work_date") < WORK_DAYS).select("project_code", "employee", F.expr(WEEK_START_SQL)).distinct()
    return team.join(week, ["employee", "week_start"]).groupBy("project_code", "week_start").agg(
        F.count(F.lit(1)).alias("n_people"),
        F.sum("excess").cast("decimal(28,2)").alias("excess_hours"),
        F.sum("free").cast("decimal(28,2)").alias("free_hours"))
