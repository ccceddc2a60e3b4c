"""The service's tables as DataFrames.

Each table is one Parquet dataset under a data folder. Explicit schemas keep
types stable (naive timestamps stay ``timestamp_ntz``) and let the reader push
filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CELL = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "plan_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("uploaded_by", T.StringType()),
            T.StructField("uploaded_at", T.TimestampNTZType()),
            T.StructField("size_bytes", T.LongType()),
        ]
    ),
    "sheet_rows": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("row_idx", T.IntegerType()),
            T.StructField("cells", T.ArrayType(CELL)),
        ]
    ),
    "merge_requests": T.StructType(
        [
            T.StructField("request_id", T.StringType()),
            T.StructField("username", T.StringType()),
            T.StructField("start_time", T.TimestampNTZType()),
            T.StructField("path_files", T.ArrayType(T.StringType())),
            T.StructField("summary_file", T.StringType()),
            T.StructField("received_at", T.TimestampNTZType()),
        ]
    ),
    "users": T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("full_name", T.StringType()),
            T.StructField("username", T.StringType()),
            T.StructField("phone_number", T.StringType()),
            T.StructField("ext", T.IntegerType()),
            T.StructField("email", T.StringType()),
            T.StructField("avatar", T.StringType()),
            T.StructField("password", T.StringType()),
            T.StructField("role_id", T.IntegerType()),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("updated_at", T.TimestampNTZType()),
            T.StructField("department_id", T.IntegerType()),
            T.StructField("factory_id", T.IntegerType()),
            T.StructField("language_id", T.StringType()),
            T.StructField("is_active", T.BooleanType()),
            T.StructField("last_active_at", T.TimestampNTZType()),
        ]
    ),
    "sessions": T.StructType(
        [
            T.StructField("session_id", T.StringType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("expires_at", T.TimestampNTZType()),
        ]
    ),
    "auth_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("username", T.StringType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("action", T.StringType()),
            T.StructField("route", T.StringType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the service's tables from ``data_dir``, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the six tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
