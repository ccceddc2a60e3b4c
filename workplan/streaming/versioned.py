"""Keyed tables kept current by micro-batches.

Each micro-batch writes its rows into the partition of its own epoch id
with dynamic partition overwrite: a batch replayed after a restart rewrites
the same partition, so nothing is applied twice. Readers take, per key, the
rows of the newest epoch that wrote the key; a key whose newest version is
a tombstone (``_deleted``) is gone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def hadoop_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_version(df: DataFrame, path: str, epoch: int, buckets: list[str] | None = None) -> None:
    """Rows of one micro-batch; replaying the epoch replaces them.

    ``buckets`` are extra leading partition columns that let readers prune. Rows of a bucket are
    brought together first, or every task would write a file into each of them.
    """
    spark = df.sparkSession
    df = df.repartition(*buckets) if buckets else df
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.withColumn("_epoch", F.lit(int(epoch)).cast("long")).write.mode("overwrite").partitionBy(
            *(buckets or []), "_epoch"
        ).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every version written so far, read with the declared schema (empty batches write no files)."""
    full = schema + ", _epoch long"
    if hadoop_exists(spark, path):
        return spark.read.schema(full).parquet(path)
    return spark.createDataFrame([], full)


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str, before_epoch: int | None = None) -> DataFrame:
    """Per key, the rows written by the newest epoch that touched it (tombstones dropped).

    With ``before_epoch``, only earlier epochs count: a replayed batch then
    sees the state it saw the first time, whatever it wrote before a stop.
    """
    rows = read_all(spark, path, schema)
    if before_epoch is not None:
        rows = rows.where(F.col("_epoch") < before_epoch)
    newest = rows.groupBy(*keys).agg(F.max("_epoch").alias("_epoch"))
    current = rows.join(newest, [*keys, "_epoch"], "left_semi")
    if "_deleted" in current.columns:
        current = current.where(~F.coalesce(F.col("_deleted"), F.lit(False))).drop("_deleted")
    return current.drop("_epoch")


def table_dir(out: str, name: str) -> str:
    return os.path.join(out, name)
