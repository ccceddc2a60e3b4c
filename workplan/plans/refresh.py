"""Merge again what new uploads have made stale, and report what changed.

A request is stale if one of the objects it read has another current upload by
now, or has appeared since. Only stale requests are merged again, and the files that both merges
read are decoded once. The person-day totals of both merges are then compared, so uploading the same
content again changes nothing. New outputs go to a folder of their own; earlier ones stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan.operators import plans as P
from workplan.operators import requests as R
from workplan.plans.append import append_cells, append_daily_load, append_requests, write_appends
from workplan.plans.merge import outcomes, write_merges
from workplan.session import fresh_dir
from workplan.sources.tables import Tables

PERSON_DAY = [*R.REQUEST, "employee", "work_date"]


def with_current_uploads(resolved: DataFrame, plan_files: DataFrame) -> DataFrame:
    """Each listed position with the object's upload ``now``, null if there is still none."""
    current = P.latest_versions(plan_files).select(F.col("path").alias("object_key"), F.col("current_file_id").alias("now"))
    return resolved.join(current, "object_key", "left")


def merged_before(rp: R.RequestPipeline) -> tuple[DataFrame, DataFrame]:
    """The requests that succeed, and their person-day totals."""
    merges = outcomes(rp).where("status = 'ok'").select(*R.REQUEST)
    appends = append_requests(rp).checkpoint()
    load = rp.daily_load().join(merges, R.REQUEST, "left_semi").unionByName(
        append_daily_load(append_cells(rp, appends)).select(*PERSON_DAY, "total_hours"))
    return merges.unionByName(appends), load


def refresh_requests(spark: SparkSession, requests: DataFrame, plan_files: DataFrame, sheet_rows: DataFrame, out_dir: str) -> DataFrame:
    """One row per stale request: outdated positions, whether the old and the new merge succeed, and changed person-days."""
    requests = R.distinct_requests(requests)
    listed = with_current_uploads(R.resolve_files(requests, plan_files), plan_files).checkpoint()
    stale = listed.where(~F.col("file_id").eqNullSafe(F.col("now"))).groupBy(*R.REQUEST).agg(F.count(F.lit(1)).cast("int").alias("n_outdated"))
    requests = requests.join(stale, R.REQUEST, "left_semi").checkpoint()
    listed = listed.join(stale, R.REQUEST, "left_semi").checkpoint()

    used = listed.select(F.explode(F.array("file_id", "now")).alias("file_id")).where("file_id is not null").distinct()
    rows = R.rows_of_files(sheet_rows, used)
    plans = P.PlanPipeline(rows, P.uploads_with_prefix(plan_files).join(used, "file_id", "left_semi"), materialize=True)
    current = listed.withColumns({"file_id": F.col("now"), "found": F.col("now").isNotNull()})
    before, after = (R.RequestPipeline(requests, plan_files, rows, r.drop("now"), plans) for r in (listed, current))

    was_ok, was = merged_before(before)
    merged = write_merges(after, os.path.join(out_dir, "merged"))
    appended, appended_load = write_appends(after, os.path.join(out_dir, "appended"))
    merges_ok = merged.where("status = 'ok'").select(*R.REQUEST)
    now_ok = merges_ok.unionByName(appended.where("error_kind is null").select(*R.REQUEST))
    now = after.daily_load().join(merges_ok, R.REQUEST, "left_semi").unionByName(appended_load.select(*PERSON_DAY, "total_hours"))

    # Both sides are summed up in one grouping; a person-day of one side only has a null on the other.
    none = F.lit(None).cast("decimal(28,2)")
    sides = was.select(*PERSON_DAY, F.col("total_hours").alias("old"), none.alias("new")).unionByName(
        now.select(*PERSON_DAY, none.alias("old"), F.col("total_hours").alias("new")))
    changed = sides.groupBy(*PERSON_DAY).agg(F.max("old").alias("old"), F.max("new").alias("new")).where("not (old <=> new)").groupBy(
        *R.REQUEST).agg(F.count(F.lit(1)).alias("n_changed_days"))
    return stale.join(was_ok.withColumn("was_ok", F.lit(True)), R.REQUEST, "left").join(
        now_ok.withColumn("now_ok", F.lit(True)), R.REQUEST, "left").join(changed, R.REQUEST, "left").select(
        *R.REQUEST, "n_outdated", F.coalesce("was_ok", F.lit(False)).alias("was_ok"), F.coalesce("now_ok", F.lit(False)).alias("now_ok"),
        F.coalesce("n_changed_days", F.lit(0)).cast("long").alias("n_changed_days"))


def refresh_stale_merges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every stale request of the folder again; see ``refresh_requests``."""
    t = Tables(spark, data_dir)
    return refresh_requests(spark, t.merge_requests, t.plan_files, t.sheet_rows, out_dir or fresh_dir(spark, "refresh_stale_merges"))
