"""Append new plan files to an earlier timesheet and re-check daily load.

The earlier timesheet (the request's summary file) is read back: merged
label cells are filled downwards and its day columns become cells, hand
edits included. The new files' cells follow. Nothing is deduplicated, so a
file merged again counts twice; with no new files the summary is re-checked
on its own. A missing summary or listed file, or a listed file with rejected
tasks, fails the request.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workplan.operators import requests as R
from workplan.operators import summary as S
from workplan.operators.plans import expand_days
from workplan.plans.merge import run_dir
from workplan.sinks.workbooks import day_columns, sheet_heads, with_day_cells, write_workbooks
from workplan.sources.tables import Tables

REQUEST = R.REQUEST
DAILY_LIMIT = 8


def append_outcomes(rp: R.RequestPipeline) -> DataFrame:
    """Requests naming a summary file, with the ``error_kind`` of their first failure: the summary is read first."""
    reqs = rp.requests.where(F.col("summary_file").isNotNull()).select(*REQUEST)
    lost = rp.resolved.where((F.col("file_idx") == -1) & ~F.col("found")).select(*REQUEST, "file_idx", F.lit("missing_file").alias("kind"))
    listed = rp.first_failure().select(*REQUEST, "file_idx", F.when(F.col("found"), "rejected_task").otherwise("missing_file").alias("kind"))
    first = lost.unionByName(listed).groupBy(*REQUEST).agg(F.min_by("kind", "file_idx").alias("error_kind"))
    return reqs.join(first, REQUEST, "left")


def append_requests(rp: R.RequestPipeline) -> DataFrame:
    """Requests naming a summary file that can go ahead."""
    return append_outcomes(rp).where("error_kind is null").select(*REQUEST)


def append_cells(rp: R.RequestPipeline, ok: DataFrame) -> DataFrame:
    """The summary's day cells, then the new files' cells, per request (``part`` 0 and 1)."""
    summaries = rp.resolved.where((F.col("file_idx") == -1) & F.col("found")).join(ok, REQUEST, "left_semi").select(
        *REQUEST, "file_id"
    )
    days = S.unpivot_days(S.filled_labels(rp.summary_rows(), summaries))
    old = summaries.join(days, "file_id").select(
        *REQUEST, F.lit(0).alias("part"), F.col("file_id"), "row_idx", "employee", "work_date", "hours"
    )
    listed = rp.resolved.where((F.col("file_idx") >= 0) & F.col("found")).join(ok, REQUEST, "left_semi").select(
        *REQUEST, "file_idx", "file_id"
    )
    new = expand_days(listed.join(rp.lines, "file_id"), keep=[*REQUEST, "file_id", "row_idx", "employee"]).select(
        *REQUEST, F.lit(1).alias("part"), "file_id", "row_idx", "employee", "work_date", "hours"
    )
    return old.unionByName(new)


def append_daily_load(cells: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Exact totals per request, person and day over summary and new cells."""
    totals = R.daily_totals(cells.where(F.col("employee").isNotNull()), [*REQUEST, "employee", "work_date"])
    return totals.withColumn("overwork", F.col("total_hours") > F.lit(limit))


def summary_calendar(rp: R.RequestPipeline, ok: DataFrame) -> DataFrame:
    """Day columns of an appended timesheet: the summary's days in their own order, then new days."""
    summaries = rp.resolved.where((F.col("file_idx") == -1) & F.col("found")).join(ok, REQUEST, "left_semi")
    old = summaries.join(S.header_days(rp.summary_rows(), summaries.select("file_id")), "file_id").select(
        *REQUEST, F.lit(-1).alias("file_idx"), F.col("col_no").alias("pos"), "work_date"
    )
    spans = rp.lines.groupBy("file_id").agg(F.min("start_date").alias("a"), F.max("end_date").alias("b"))
    listed = rp.resolved.where((F.col("file_idx") >= 0) & F.col("found")).join(ok, REQUEST, "left_semi")
    new = listed.join(spans, "file_id").select(
        *REQUEST, "file_idx", F.explode(F.sequence("a", "b")).alias("work_date")
    ).withColumn("pos", F.datediff("work_date", F.lit("1970-01-01").cast("date")))
    placed = old.unionByName(new).groupBy(*REQUEST, "work_date").agg(F.min(F.struct("file_idx", "pos")).alias("first"))
    order = Window.partitionBy(*REQUEST).orderBy("first")
    return placed.select(*REQUEST, "work_date", F.row_number().over(order).cast("int").alias("column_no"),
                         (F.weekday("work_date") >= 5).alias("is_weekend"))


def combined_sheet_lines(rp: R.RequestPipeline, ok: DataFrame, cal: DataFrame, daily: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Lines of the combined timesheet: the summary's rows in their order, then the new lines in sheet order.

    Day values of summary rows are taken by date; when a date heads two
    columns their values are added, so the written sheet re-checks to the
    totals the job reports. New lines are laid on the calendar like a fresh
    merge.
    """
    summaries = rp.resolved.where((F.col("file_idx") == -1) & F.col("found")).join(ok, REQUEST, "left_semi").select(
        *REQUEST, "file_id"
    )
    filled = S.filled_labels(rp.summary_rows(), summaries.select("file_id"))
    values = S.unpivot_days(filled).groupBy("file_id", "row_idx", "work_date").agg(F.sum("hours").alias("hours"))
    value_map = values.groupBy("file_id", "row_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("work_date", "hours"))).alias("vals")
    )
    old = summaries.join(filled.select("file_id", "row_idx", *S.LABELS), "file_id").join(
        value_map, ["file_id", "row_idx"], "left"
    ).select(
        *REQUEST, F.lit(0).alias("part"), F.col("row_idx").cast("long").alias("pos"), *S.LABELS, "vals",
        F.lit(None).cast("date").alias("d0"), F.lit(None).cast("date").alias("d1"), F.lit(None).cast("double").alias("daily_hours"),
    )
    listed = rp.resolved.where((F.col("file_idx") >= 0) & F.col("found")).join(ok, REQUEST, "left_semi").select(
        *REQUEST, "file_idx", "file_id"
    )
    fresh = listed.join(rp.numbered_lines(), "file_id")
    order = Window.partitionBy(*REQUEST).orderBy(
        F.col("employee_no").asc_nulls_last(), F.col("employee").asc_nulls_last(),
        F.col("project_code").asc_nulls_last(), F.col("start_date").asc_nulls_last(),
        "file_idx", "row_idx", "member_pos",
    )
    new = fresh.select(
        *REQUEST, F.lit(1).alias("part"), F.row_number().over(order).cast("long").alias("pos"),
        F.col("employee_no").cast("string").alias("employee_no"), "employee", "project_code", "description",
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"), F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        F.lit(None).cast("map<date,double>").alias("vals"),
        F.col("start_date").alias("d0"), F.col("end_date").alias("d1"), "daily_hours",
    )
    both = old.unionByName(new).withColumn(
        "row_no", F.row_number().over(Window.partitionBy(*REQUEST).orderBy("part", "pos")).cast("int")
    )
    hours = (
        "CASE WHEN part = 0 THEN transform(days, d -> element_at(vals, d)) ELSE transform(days, d -> "
        "CASE WHEN d >= d0 AND d <= d1 THEN CASE WHEN weekday(d) < 5 THEN daily_hours ELSE CAST(0 AS DOUBLE) END END) END"
    )
    return with_day_cells(both.join(day_columns(cal), REQUEST).withColumn("hours", F.expr(hours)), daily, limit)


def write_appends(rp: R.RequestPipeline, out: str) -> tuple[DataFrame, DataFrame]:
    """Append for every request with a summary file; returns their outcomes and the person-day totals of those that succeed."""
    rp.keep_lines()
    outcomes = append_outcomes(rp).checkpoint()
    ok = outcomes.where("error_kind is null").select(*REQUEST)
    result = append_daily_load(append_cells(rp, ok)).checkpoint()
    result.write.mode("overwrite").parquet(os.path.join(out, "daily_load"))
    calendar = summary_calendar(rp, ok)
    report = R.overwork_report(result.where("overwork").select(*REQUEST, "employee", "work_date", "total_hours"), calendar)
    report.write.mode("overwrite").parquet(os.path.join(out, "overwork_report"))
    rejected = outcomes.where("error_kind = 'rejected_task'").select(*REQUEST)
    rp.errors().join(rejected, REQUEST, "left_semi").write.mode("overwrite").parquet(os.path.join(out, "errors"))
    lines = combined_sheet_lines(rp, ok, calendar, result).checkpoint()
    heads = sheet_heads(ok, calendar, R.label_runs(lines))
    write_workbooks(lines, heads, os.path.join(out, "workbooks")).write.mode("overwrite").parquet(
        os.path.join(out, "workbook_manifest"))
    return outcomes, result


def append_summary_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per request with a summary: person-day totals over summary plus new files, flagged when over."""
    t = Tables(spark, data_dir)
    rp = R.RequestPipeline(t.merge_requests.where("summary_file is not null"), t.plan_files, t.sheet_rows)
    return write_appends(rp, out_dir or run_dir(spark, data_dir, "append_summary_requests"))[1]
