"""Run merge requests end to end.

For every distinct request without a summary file: walk its files in order;
the first missing file or file with rejected tasks fails the request, an
empty list fails it too. Successful requests get their timesheet lines and
day cells, a colour-coded workbook and an overwork report; failed ones get
their error rows and nothing else. Outputs go to fixed paths under the
output folder, so running the same requests again replaces them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan.operators import requests as R
from workplan.session import output_dir
from workplan.sinks.workbooks import sheet_heads, sheet_lines, write_workbooks
from workplan.sources.tables import Tables

REQUEST = R.REQUEST


def outcomes(rp: R.RequestPipeline) -> DataFrame:
    """Per request without a summary: status, error kind and result counts."""
    reqs = rp.requests.where(F.col("summary_file").isNull()).select(*REQUEST, "path_files")
    fail = rp.first_failure().select(*REQUEST, F.when(F.col("found"), "rejected_task").otherwise("missing_file").alias("failure"))
    lines = rp.timesheet().groupBy(*REQUEST).agg(F.count(F.lit(1)).alias("n_lines"))
    over = rp.overwork().groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("n_overwork_days"), F.count_distinct("employee").alias("n_overworked")
    )
    joined = reqs.join(fail, REQUEST, "left").join(lines, REQUEST, "left").join(over, REQUEST, "left")
    error = F.when(F.size("path_files") == 0, "empty_list").otherwise(F.col("failure"))
    ok = error.isNull()
    return joined.select(
        *REQUEST,
        F.when(ok, "ok").otherwise("error").alias("status"),
        error.alias("error_kind"),
        F.when(ok, F.coalesce("n_lines", F.lit(0))).cast("long").alias("n_lines"),
        F.when(ok, F.coalesce("n_overwork_days", F.lit(0))).cast("long").alias("n_overwork_days"),
        F.when(ok, F.coalesce("n_overworked", F.lit(0))).cast("long").alias("n_overworked"),
    )


def report_documents(rp: R.RequestPipeline, ok: DataFrame) -> DataFrame:
    """One JSON document per successful request: ``[{employee, overwork: [...]}, ...]``, ``[]`` when nobody is over."""
    report = R.overwork_report(rp.overwork(), rp.calendar())
    docs = report.groupBy(*REQUEST).agg(
        F.to_json(F.expr(
            "transform(array_sort(collect_list(struct(employee_rank, employee, overwork))), "
            "r -> named_struct('employee', r.employee, 'overwork', r.overwork))"
        )).alias("report")
    )
    return ok.join(docs, REQUEST, "left").select(*REQUEST, F.coalesce("report", F.lit("[]")).alias("report"))


def write_request_workbooks(rp: R.RequestPipeline, ok: DataFrame, out_dir: str) -> DataFrame:
    """A workbook for every request in ``ok``, also for those without lines."""
    sheet = rp.timesheet().join(ok, REQUEST, "left_semi")
    lines = sheet_lines(sheet, rp.calendar(), rp.overwork())
    return write_workbooks(lines, sheet_heads(ok, rp.calendar(), R.label_runs(sheet)), out_dir)


def run_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A fixed output folder per job and input folder."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return output_dir(spark, job, digest)


def write_merges(rp: R.RequestPipeline, out: str) -> DataFrame:
    """Merge for every request without a summary file; returns their outcomes."""
    rp.keep_lines()
    rp.keep_calendar()
    rp.keep_load()
    result = outcomes(rp).checkpoint()
    ok = result.where(F.col("status") == "ok").select(*REQUEST)
    failed = result.where(F.col("status") == "error").select(*REQUEST)
    rp.timesheet().join(ok, REQUEST, "left_semi").write.mode("overwrite").parquet(os.path.join(out, "lines"))
    rp.cells().join(ok, REQUEST, "left_semi").write.mode("overwrite").parquet(os.path.join(out, "cells"))
    report_documents(rp, ok).write.mode("overwrite").json(os.path.join(out, "reports"))
    rp.errors().join(failed, REQUEST, "left_semi").write.mode("overwrite").parquet(os.path.join(out, "errors"))
    write_request_workbooks(rp, ok, os.path.join(out, "workbooks")).write.mode("overwrite").parquet(
        os.path.join(out, "workbook_manifest")
    )
    return result


def merge_plan_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every merge request without a summary file and write its outputs."""
    t = Tables(spark, data_dir)
    rp = R.RequestPipeline(t.merge_requests.where("summary_file is null"), t.plan_files, t.sheet_rows)
    return write_merges(rp, out_dir or run_dir(spark, data_dir, "merge_plan_requests"))


def export_overwork_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each successful request's overwork report as one JSON document (also written as JSON lines)."""
    t = Tables(spark, data_dir)
    rp = R.RequestPipeline(t.merge_requests, t.plan_files, t.sheet_rows)
    ok = outcomes(rp).where(F.col("status") == "ok").select(*REQUEST)
    docs = report_documents(rp, ok).checkpoint()
    out = out_dir or run_dir(spark, data_dir, "export_overwork_reports")
    docs.write.mode("overwrite").json(out)
    return docs


def write_timesheet_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One colour-coded workbook per successful request; returns where each went."""
    t = Tables(spark, data_dir)
    rp = R.RequestPipeline(t.merge_requests, t.plan_files, t.sheet_rows)
    ok = outcomes(rp).where(F.col("status") == "ok").select(*REQUEST)
    out = out_dir or run_dir(spark, data_dir, "write_timesheet_workbooks")
    return write_request_workbooks(rp, ok, out).checkpoint()
