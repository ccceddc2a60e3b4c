"""From requests to results: only requests with a live session run, each by the job that fits it.

The session check comes first. Requests without a live session are refused, and
since uploads are looked up for the others alone, no row of a file that only refused requests list is read
past the scan, and nothing is written for them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan.operators import access as A
from workplan.operators import requests as R
from workplan.plans.append import write_appends
from workplan.plans.merge import run_dir, write_merges
from workplan.sources.tables import Tables


def run_requests(spark: SparkSession, data_dir: str, requests: DataFrame, out_dir: str) -> DataFrame:
    """Merge the requests without a summary file, append those that name one, and tell how each ended.

    A request delivered twice is handled once. Outputs go to ``merged`` and ``appended`` below ``out_dir``;
    running the same requests again replaces them.
    """
    t = Tables(spark, data_dir)
    requests = R.distinct_requests(requests)
    judged = A.gate_merge_requests(requests, t.auth_events).checkpoint()
    approved = requests.join(judged.where("valid").select(*R.REQUEST), R.REQUEST, "left_semi").checkpoint()
    rp = R.RequestPipeline(approved, t.plan_files, t.sheet_rows)
    merged = write_merges(rp, os.path.join(out_dir, "merged")).select(*R.REQUEST, "error_kind", "n_overwork_days")
    appended, load = write_appends(rp, os.path.join(out_dir, "appended"))
    days = load.where("overwork").groupBy(*R.REQUEST).agg(F.count(F.lit(1)).alias("n"))
    appended = appended.join(days, R.REQUEST, "left").select(
        *R.REQUEST, "error_kind", F.when(F.col("error_kind").isNull(), F.coalesce("n", F.lit(0))).alias("n_overwork_days"))
    routes = requests.select(*R.REQUEST, F.when(F.col("summary_file").isNull(), "merge").otherwise("append").alias("route"))
    ended = judged.join(routes, R.REQUEST).join(merged.unionByName(appended), R.REQUEST, "left")
    return ended.select(
        *R.REQUEST, "username", "route",
        F.when(~F.col("valid"), "refused").when(F.col("error_kind").isNotNull(), "failed").otherwise("ok").alias("status"),
        F.when(~F.col("valid"), "no_session").otherwise(F.col("error_kind")).alias("error_kind"), "n_overwork_days")


def serve_merge_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve every merge request of the folder; see ``run_requests``."""
    out = out_dir or run_dir(spark, data_dir, "serve_merge_requests")
    return run_requests(spark, data_dir, Tables(spark, data_dir).merge_requests, out)
