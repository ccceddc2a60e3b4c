"""Workload analytics across all current plans.

Inputs are current lines (one per task and assignee) and their day cells.
Every aggregate is keyed by person and day or coarser and uses partial
aggregation, so a person named on a third of all tasks adds one partial row
per task partition to the shuffle, not one row per cell. Windows only run
over per-person *daily totals*, whose size is bounded by the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workplan.functions.dates import weekday_index_sql, weekdays_in_month_sql
from workplan.functions.text import exact_hours_sql, nfc_casefold
from workplan.operators.requests import daily_totals, load_spans, span_days

DAILY_LIMIT = 8


def employee_daily_load(cells: DataFrame) -> DataFrame:
    """Exact total per person and day; a day of only null cells totals 0."""
    return daily_totals(cells, ["employee", "work_date"])


def employee_weekly_load(daily: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Monday-to-Sunday weeks: total, days above the limit, largest day."""
    return daily.groupBy("employee", F.expr("date_sub(work_date, weekday(work_date))").alias("week_start")).agg(
        F.sum("total_hours").cast("decimal(28,2)").alias("total_hours"),
        F.count(F.when(F.col("total_hours") > F.lit(limit), 1)).cast("int").alias("days_over"),
        F.max("total_hours").alias("max_day"),
    )


def project_planned_hours(cells: DataFrame) -> DataFrame:
    """Hours, lines and people per project and month (null project is a group).

    ``cells`` carry ``project_code``.
    """
    return cells.groupBy("project_code", F.trunc("work_date", "month").alias("month")).agg(
        F.coalesce(F.sum(F.expr(exact_hours_sql("hours"))), F.lit(0)).cast("decimal(28,2)").alias("hours"),
        F.count_distinct("file_id", "row_idx", "member_pos").alias("n_lines"),
        F.count_distinct("employee").alias("n_people"),
    )


def overwork_streaks(daily: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Runs of consecutive weekdays above the limit (Friday continues to Monday).

    Weekdays are numbered consecutively; within a run the number minus the
    row's rank is constant (gaps and islands). The window is over one
    person's overworked days, at most one row per calendar day.
    """
    over = daily.where((F.col("total_hours") > F.lit(limit)) & (F.weekday("work_date") < 5)).withColumn(
        "wd", F.expr(weekday_index_sql("work_date"))
    )
    order = Window.partitionBy("employee").orderBy("work_date")
    grouped = over.withColumn("grp", F.col("wd") - F.row_number().over(order))
    return grouped.groupBy("employee", "grp").agg(
        F.min("work_date").alias("first_day"),
        F.max("work_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.sum("total_hours").cast("decimal(28,2)").alias("total_hours"),
    ).drop("grp")


def top_overworked(daily: DataFrame, k: int = 20, limit: float = DAILY_LIMIT) -> DataFrame:
    """The ``k`` people with the most hours above the limit.

    The per-person excess is a distributed aggregate; ordering and the limit
    run as a top-k (each partition keeps its best ``k``), so only ``k`` rows
    per partition ever meet.
    """
    excess = daily.where(F.col("total_hours") > F.lit(limit)).groupBy("employee").agg(
        F.sum(F.col("total_hours") - F.lit(limit)).cast("decimal(28,2)").alias("excess_hours"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    ).where(F.col("excess_hours") > 0)
    top = excess.orderBy(F.col("excess_hours").desc(), F.col("employee").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("excess_hours").desc(), F.col("employee").asc())).cast("int").alias("rank"),
        "employee", "excess_hours", "n_days",
    )


def double_booking(cells: DataFrame) -> DataFrame:
    """Person-days with positive hours on two or more distinct projects (cells carry ``project_code``)."""
    per_day = cells.where(F.col("hours") > 0).groupBy("employee", "work_date").agg(
        F.array_sort(F.collect_set("project_code")).alias("projects"),
        F.coalesce(F.sum(F.expr(exact_hours_sql("hours"))), F.lit(0)).cast("decimal(28,2)").alias("hours"),
    )
    return per_day.where(F.size("projects") >= 2)


TASK_IDENTITY = ["project_code", "description", "members", "start_ts", "end_ts", "total_hours"]


def duplicate_tasks(tasks: DataFrame) -> DataFrame:
    """Groups of two or more tasks equal in every identifying field (nulls equal)."""
    groups = tasks.groupBy(*TASK_IDENTITY).agg(
        F.min(F.struct("file_id", "row_idx")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    return groups.where(F.col("n") >= 2).select(
        F.col("first.file_id").alias("first_file_id"), F.col("first.row_idx").alias("first_row_idx"), "n"
    )


def duplicate_uploads(sheet_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Uploads whose decoded rows are identical, grouped by content.

    Each distinct row contributes two independent 64-bit hashes of
    ``(row_idx, cells)``; a file's fingerprint is its row count with the
    exact decimal sums of both hashes, which is independent of row order.
    Files are grouped by fingerprint with one aggregation: no pairs are
    formed, and a group of thousands of copies costs the same as two.
    """
    rows = sheet_rows.join(uploads.select("file_id"), "file_id", "left_semi")
    # Repeated rows go after hashing, so only hashes are shuffled.
    hashed = rows.select(
        "file_id", "row_idx",
        F.xxhash64("row_idx", "cells").cast("decimal(20,0)").alias("h1"),
        F.xxhash64(F.to_json(F.struct("cells", "row_idx"))).cast("decimal(20,0)").alias("h2"),
    ).distinct()
    prints = hashed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("h1").alias("s1"), F.sum("h2").alias("s2")
    )
    fingerprint = ["n_rows", "s1", "s2"]
    groups = prints.groupBy(*fingerprint).agg(
        F.min("file_id").alias("group_id"), F.count(F.lit(1)).alias("size")
    ).where(F.col("size") >= 2)
    return prints.join(groups, fingerprint).join(uploads.select("file_id", "path"), "file_id").select(
        "file_id", "group_id", "path"
    )


def unmatched_assignees(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Assignee names that equal no staff full name, with their load.

    ``ci_match`` compares composed Unicode forms ignoring case. The
    normalisation is a vectorised pandas UDF over the distinct names only.
    """
    people = lines.groupBy("employee").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file_id").alias("n_files")
    )
    names = users.where(F.col("full_name").isNotNull()).select("full_name").distinct()
    unmatched = people.join(names, people.employee == names.full_name, "left_anti")
    folded = names.select(nfc_casefold("full_name").alias("key")).distinct()
    keyed = unmatched.withColumn("key", nfc_casefold("employee"))
    return keyed.join(folded.withColumn("ci_match", F.lit(True)), "key", "left").select(
        "employee", F.coalesce("ci_match", F.lit(False)).alias("ci_match"), "n_lines", "n_files"
    )


def plan_quality(validated: DataFrame, lines: DataFrame) -> DataFrame:
    """Per project: uploads, tasks, rejects by reason and unassigned valid tasks."""
    assigned = lines.select("file_id", "row_idx").distinct().withColumn("has_line", F.lit(True))
    t = validated.join(assigned, ["file_id", "row_idx"], "left")
    reason = F.col("reason")
    return t.groupBy("project_code").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count(F.lit(1)).alias("n_tasks"),
        *(F.count(F.when(reason == r, 1)).alias(f"n_{r}") for r in ("bad_date", "reversed_range", "no_working_days", "bad_hours")),
        F.count(F.when(reason.isNull() & F.col("has_line").isNull(), 1)).alias("n_unassigned"),
    )


def request_file_usage(resolved: DataFrame) -> DataFrame:
    """Per listed object: requests using it, listings, and missing listings."""
    listed = resolved.where(F.col("file_idx") >= 0)
    return listed.groupBy("object_key").agg(
        F.count_distinct("request_id", "received_at").alias("n_requests"),
        F.count(F.lit(1)).alias("n_listings"),
        F.count(F.when(~F.col("found"), 1)).alias("n_missing"),
    )


def monthly_utilization(daily: DataFrame) -> DataFrame:
    """Planned hours per person and month against 8 hours per weekday."""
    monthly = daily.groupBy("employee", F.trunc("work_date", "month").alias("month")).agg(
        F.sum("total_hours").cast("decimal(28,2)").alias("planned")
    )
    return monthly.withColumn("capacity", (F.lit(8) * F.expr(weekdays_in_month_sql("month"))).cast("int")).withColumn(
        "utilization", F.col("planned").cast("double") / F.col("capacity")
    )


def overwork_by_project(cells: DataFrame, daily: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Which projects carry the hours on overworked person-days (cells carry ``project_code``).

    Overworked days come from the partially aggregated daily totals and
    filter the cells with a semi join, which stays balanced when one person
    holds a large share of all cells (adaptive execution splits the skewed
    side); a window over person-days would not.
    """
    over = daily.where(F.col("total_hours") > F.lit(limit)).select("employee", "work_date")
    keyed = cells.join(over, ["employee", "work_date"], "left_semi")
    return keyed.groupBy("project_code").agg(
        F.count_distinct("employee", "work_date").alias("n_days"),
        F.coalesce(F.sum(F.expr(exact_hours_sql("hours"))), F.lit(0)).cast("decimal(28,2)").alias("hours"),
        F.count_distinct("employee").alias("n_people"),
    )


# ---------------------------------------------------------------- approximate

def approx_distinct_people(cells: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct people per project and month from mergeable HLL sketches.

    Sketches stay exact for small groups (list/set mode) and are about 1.6%
    off at ``lg_k = 12`` beyond; partial sketches merge across partitions.
    ``cells`` carry ``project_code``.
    """
    return cells.groupBy("project_code", F.trunc("work_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("employee", lg_k)).cast("double").alias("est_people")
    )


def approx_load_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of person-day totals per month (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("total_hours").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy(F.trunc("work_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), q.alias("q")
    ).select("month", "n_days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def frequent_assignees(lines: DataFrame, share: float = 0.0075) -> DataFrame:
    """People named on at least ``share`` of all lines, with their line count.

    Counting per person is one partially aggregated shuffle whose size is the
    number of distinct people per partition, so the counts are exact at no
    extra cost; the threshold sits between the must-include (1%) and
    must-exclude (0.5%) shares.
    """
    counts = lines.groupBy("employee").agg(F.count(F.lit(1)).alias("n"))
    total = lines.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "employee", F.col("n").cast("double").alias("est_lines")
    )


def assignee_name_variants(lines: DataFrame) -> DataFrame:
    """Assignee strings that name the same person up to Unicode composition and case.

    Timesheet rules compare names exactly, so ``An`` and ``an``, or a name
    typed with decomposed accents, count as different people. Each group of
    two or more spellings that fold to the same key is listed with the lines
    each spelling carries. The fold runs once per distinct name.
    """
    names = lines.groupBy("employee").agg(F.count(F.lit(1)).alias("n_lines"))
    keyed = names.withColumn("name_key", nfc_casefold("employee"))
    groups = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("n_variants")).where(F.col("n_variants") >= 2)
    return keyed.join(groups, "name_key").select("name_key", "employee", "n_lines", "n_variants")


def overwork_causes(lines: DataFrame, uploads: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Per person-day above ``limit``, the upload from which on its hours stay above it.

    ``lines`` are those of the current ``uploads`` (``file_id``, ``path``, ``uploaded_by``, ``uploaded_at``), which
    add their hours in the order in which they came.
    """
    per_file = span_days(load_spans(lines, ["employee", "file_id"])).join(uploads, "file_id")
    day = Window.partitionBy("employee", "work_date")
    earlier = day.orderBy("uploaded_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    summed = per_file.withColumns({
        "hours_before": F.coalesce(F.sum("total_hours").over(earlier), F.lit(0)).cast("decimal(28,2)"),
        "day_hours": F.sum("total_hours").over(day).cast("decimal(28,2)")}).where(F.col("day_hours") > F.lit(limit))
    crossing = summed.where((F.col("hours_before") <= F.lit(limit)) & (F.col("hours_before") + F.col("total_hours") > F.lit(limit)))
    last = crossing.groupBy("employee", "work_date").agg(F.max(F.struct(
        "uploaded_at", "file_id", "uploaded_by", "path", "hours_before", F.col("day_hours").alias("total_hours"))).alias("u"))
    return last.select("employee", "work_date", "u.file_id", "u.uploaded_by", "u.path", "u.hours_before", "u.total_hours")


def planner_notices(causes: DataFrame) -> DataFrame:
    """One row per ``planner`` with all person-days that their uploads pushed above the limit.

    Planners are as many as staff, so a notice is a document among others and not a file of its own.
    """
    person_day = F.struct(*[c for c in causes.columns if c != "uploaded_by"])
    return causes.groupBy(F.col("uploaded_by").alias("planner")).agg(F.array_sort(F.collect_list(person_day)).alias("person_days"))
