"""Land uploaded plan workbooks as clean tables.

Each run takes the plan uploads not landed yet, writes their tasks, rejected
tasks (quarantine, with reason), timesheet lines and day cells into a new
batch folder, and only then appends the batch's file list to the ``landed``
table. That append is the commit: readers see only committed batches, so a
run that stops half way leaves nothing visible and the next run lands those
files again; files already committed are skipped.

The list keeps each file's number of sheet rows. When more rows of a file have
arrived since, the file is landed anew, and readers see its fullest batch only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan.operators import plans as P
from workplan.plans.merge import run_dir
from workplan.sources.tables import Tables

OUTPUT_TABLES = ("tasks", "rejects", "lines", "cells")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def landed_files(spark: SparkSession, out: str) -> DataFrame:
    """The batch that holds each landed file, and the number of its sheet rows."""
    path, schema = os.path.join(out, "landed"), "file_id long, batch string, n_rows long"
    landed = spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)
    return landed.groupBy("file_id").agg(F.max(F.struct("n_rows", "batch")).alias("last")).select("file_id", "last.batch", "last.n_rows")


def sheet_sizes(sheet_rows: DataFrame) -> DataFrame:
    """Number of sheet rows of each upload, copies not counted."""
    return sheet_rows.select("file_id", "row_idx").distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))


def outputs_of(pp: P.PlanPipeline) -> dict[str, DataFrame]:
    """The tables that a batch writes."""
    cells = pp.cells(["file_id", "row_idx", "member_pos", "employee", "project_code"])
    return dict(zip(OUTPUT_TABLES, (pp.tasks, pp.rejects, pp.lines, cells)))


def landed_table(spark: SparkSession, out: str, name: str, columns: str = "file_id long") -> DataFrame:
    """``columns`` of a landed table, restricted to committed batches.

    They are read as declared: a batch without rows for a table writes no
    file, so a schema can't be taken from the files.
    """
    path, schema = os.path.join(out, "tables", name), f"{columns}, batch string"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).join(landed_files(spark, out), ["file_id", "batch"], "left_semi")


def land(spark: SparkSession, plan_files: DataFrame, sheet_rows: DataFrame, out: str) -> str | None:
    """Land the plan uploads with rows not landed yet; returns the batch id, or None when nothing was new.

    An upload whose rows have not arrived waits for a later run.
    """
    uploads = P.uploads_with_prefix(plan_files).select("file_id", "path").join(sheet_sizes(sheet_rows), "file_id")
    fresh = uploads.join(landed_files(spark, out).select("file_id", "n_rows"), ["file_id", "n_rows"], "left_anti").checkpoint()
    if fresh.limit(1).count() == 0:
        return None
    batch = uuid.uuid4().hex
    pp = P.PlanPipeline(sheet_rows, fresh, materialize=True)
    for name, df in outputs_of(pp).items():
        df.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(
            os.path.join(out, "tables", name)
        )
    fresh.select("file_id", F.lit(batch).alias("batch"), "n_rows").write.mode("append").parquet(os.path.join(out, "landed"))
    return batch


def landing_report(spark: SparkSession, plan_files: DataFrame, sheet_rows: DataFrame, out: str) -> DataFrame:
    """Per plan upload: sheet rows, landed tasks, rejects and lines, and a state."""
    uploads = P.uploads_with_prefix(plan_files).select("file_id", "path")
    report = uploads.join(sheet_sizes(sheet_rows), "file_id", "left")
    for name, col in (("tasks", "n_tasks"), ("rejects", "n_rejected"), ("lines", "n_lines")):
        counts = landed_table(spark, out, name).groupBy("file_id").agg(F.count(F.lit(1)).alias(col))
        report = report.join(counts, "file_id", "left")
    report = report.fillna(0, ["n_rows", "n_tasks", "n_rejected", "n_lines"])
    state = (
        F.when(F.col("n_rows") == 0, "empty").when(F.col("n_tasks") == 0, "no_tasks")
        .when(F.col("n_rejected") > 0, "rejected").otherwise("ok")
    )
    return report.select("file_id", "path", "n_rows", "n_tasks", "n_rejected", "n_lines", state.alias("state"))


def ingest_plan_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land new plan uploads and report every upload's counts and state."""
    t = Tables(spark, data_dir)
    out = out_dir or run_dir(spark, data_dir, "ingest_plan_workbooks")
    land(spark, t.plan_files, t.sheet_rows, out)
    return landing_report(spark, t.plan_files, t.sheet_rows, out)
