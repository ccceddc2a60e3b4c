"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "spark.workplan.output.dir"


def build_session(master: str | None = None, app_name: str = "workplan", **conf: str) -> SparkSession:
    """A session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    It must be set by the deployment; jobs write lineage cuts and their
    outputs under it, never to a machine-local folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return found


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs: ``spark.workplan.output.dir``, else under the configured checkpoint root.

    The configured root is used rather than Spark's per-application
    subfolder, so a rerun of the same job writes to the same place.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        base = os.path.join(root, "workplan-output")
    return os.path.join(base, *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the output folder (not yet created)."""
    return output_dir(spark, *parts, uuid.uuid4().hex)
