"""Streaming jobs run over a data folder to completion (``availableNow``).

Each job streams one table of the folder into its own output folder with its
own checkpoint, then returns the state it keeps. Running it again resumes
from the checkpoint: rows already processed are not applied twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from workplan.plans.dispatch import run_requests
from workplan.plans.merge import run_dir
from workplan.sources.tables import SCHEMAS, Tables, table_path
from workplan.streaming import intake, plans, sessions


def stream_of(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of the folder as a file stream (a dataset folder, or one file picked by name)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


# Version of the on-disk state layout; a new layout starts from a new folder
# instead of resuming state written in an older one.
STATE_LAYOUT = 6


def _dirs(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    base = os.path.join(run_dir(spark, data_dir, job), f"layout-{STATE_LAYOUT}")
    return os.path.join(base, "state"), os.path.join(base, "checkpoint")


def run_plan_stream(spark: SparkSession, data_dir: str, job: str, sheet_stream: DataFrame | None = None) -> str:
    out, ckpt = _dirs(spark, data_dir, job)
    stream = sheet_stream if sheet_stream is not None else stream_of(spark, data_dir, "sheet_rows")
    plans.start(spark, stream, lambda: Tables(spark, data_dir).plan_files, out, ckpt).awaitTermination()
    return out


def stream_plan_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.current_lines(spark, run_plan_stream(spark, data_dir, "stream_plan_ingest"))


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.current_daily_load(spark, run_plan_stream(spark, data_dir, "stream_daily_load"))


def stream_overwork_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.open_alerts(spark, run_plan_stream(spark, data_dir, "stream_overwork_alerts"))


def stream_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, data_dir, "stream_session_state")
    sessions.start_session_state(stream_of(spark, data_dir, "auth_events"), out, ckpt).awaitTermination()
    return sessions.current_sessions(spark, out)


def stream_request_gating(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, data_dir, "stream_request_gating")
    sessions.start_request_gating(spark, stream_of(spark, data_dir, "auth_events"), out, ckpt).awaitTermination()
    return sessions.verdicts(spark, out)


def stream_merge_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, data_dir, "stream_merge_request_intake")

    def serve(new: DataFrame, epoch: int) -> None:
        folder = os.path.join(out, "served", str(epoch))
        run_requests(spark, data_dir, new, folder).write.mode("overwrite").parquet(os.path.join(folder, "outcomes"))

    intake.start_intake(stream_of(spark, data_dir, "merge_requests"), out, ckpt, hand_on=serve).awaitTermination()
    return intake.queued(spark, out)
