"""Checks on what was sent and stored: late or borrowed merge requests, replaced plans, stale timesheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workplan.functions.text import exact_hours_sql
from workplan.operators.requests import REQUEST, distinct_requests

LATE_SECONDS = 3600


def merge_latency(merge_requests: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Seconds from start to arrival of each distinct request; the times have no zone, so clock changes don't count."""
    seconds = F.expr("CAST(CAST(received_at - start_time AS INTERVAL SECOND) AS DECIMAL(18,6))")
    return distinct_requests(merge_requests).select(
        "request_id", "username", "start_time", "received_at", seconds.cast("double").alias("latency_s"),
        (seconds >= late_seconds).alias("late"))


def merge_callers(merge_requests: DataFrame, auth_events: DataFrame) -> DataFrame:
    """Who the access log names at the moment of each merge request: its own user, another one or nobody."""
    logged = auth_events.where("action = 'request' AND route = '/merge'").groupBy(F.col("ts").alias("received_at")).agg(
        F.array_sort(F.collect_set("username")).alias("logged_users"))
    found = distinct_requests(merge_requests).join(logged, "received_at", "left").withColumn(
        "logged_users", F.coalesce("logged_users", F.array().cast("array<string>")))
    verdict = F.when(F.size("logged_users") == 0, "unlogged").when(F.expr("array_contains(logged_users, username)"), "own").otherwise("other")
    return found.select(*REQUEST, "username", "logged_users", verdict.alias("verdict"))


def replaced_uploads(uploads: DataFrame) -> DataFrame:
    """Each upload that replaced another one at its path: ``file_id``, ``prev_file_id``, ``path``."""
    order = Window.partitionBy("path").orderBy("uploaded_at", "file_id")
    return uploads.select("file_id", F.lag("file_id").over(order).alias("prev_file_id"), "path").where("prev_file_id IS NOT NULL")


def revision_changes(replaced: DataFrame, tasks: DataFrame, cells: DataFrame) -> DataFrame:
    """Tasks kept, added and removed by each re-upload, and the change in planned hours.

    Equal tasks are paired one to one wherever they stand, so repeats count.
    """
    content = [c for c in tasks.columns if c not in ("file_id", "row_idx")]
    counted = tasks.groupBy("file_id", *content).agg(F.count(F.lit(1)).alias("n"))
    hours = cells.groupBy("file_id").agg(F.sum(F.expr(exact_hours_sql("hours"))).alias("hours"))

    def both_sides(table: DataFrame, value: str) -> DataFrame:
        """Rows of the new upload as ``new`` and of the replaced one as ``old``, under the new upload's id."""
        new = replaced.select("file_id").join(table, "file_id").withColumnRenamed(value, "new").withColumn("old", F.lit(0))
        old = replaced.select(F.col("file_id").alias("by"), F.col("prev_file_id").alias("file_id")).join(table, "file_id")
        old = old.drop("file_id").withColumnsRenamed({"by": "file_id", value: "old"}).withColumn("new", F.lit(0))
        return new.unionByName(old)

    paired = both_sides(counted, "n").groupBy("file_id", *content).agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    kept = F.least("new", "old")
    changes = paired.groupBy("file_id").agg(
        F.sum(kept).alias("n_kept"), F.sum(F.col("new") - kept).alias("n_added"), F.sum(F.col("old") - kept).alias("n_removed"))
    moved = both_sides(hours, "hours").groupBy("file_id").agg(
        (F.coalesce(F.sum("new"), F.lit(0)) - F.coalesce(F.sum("old"), F.lit(0))).alias("change"))
    found = replaced.join(changes, "file_id", "left").join(moved, "file_id", "left")
    return found.select(
        "file_id", "prev_file_id", "path", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_kept", "n_added", "n_removed")),
        F.coalesce("change", F.lit(0)).cast("decimal(28,2)").alias("hours_change"))


def stored_against_planned(day_cells: DataFrame, daily: DataFrame) -> DataFrame:
    """Each stored timesheet cell beside its person-day's stored total and the hours that current plans give."""
    person_day = Window.partitionBy("file_id", "employee", "work_date")
    total = F.coalesce(F.sum(F.expr(exact_hours_sql("hours"))).over(person_day), F.lit(0)).cast("decimal(28,2)")
    finite = F.when(~F.isnan("hours") & (F.abs("hours") != float("inf")), F.col("hours"))
    stored = day_cells.select(
        "file_id", "row_idx", "col_no", "employee", "work_date", finite.alias("stored_hours"),
        F.when(F.col("employee").isNotNull(), total).alias("stored_total"))
    return stored.join(daily.withColumnRenamed("total_hours", "planned_hours"), ["employee", "work_date"], "left").select(
        *stored.columns, "planned_hours")
