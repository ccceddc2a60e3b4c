"""Keeping chosen documents of a table, and joins with tables that may be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000  # rows of a few numbers that may be sent to every executor


def small(table: DataFrame) -> DataFrame:
    """A broadcast of the table if a count shows that it is small, else the table itself."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def text_key(text_col: str):
    """A 64-bit key of the text as stored; with the id it names one document."""
    return F.xxhash64(F.col(text_col))


def keep_documents(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id and text are in ``chosen`` (``id_col``, ``text_key``), each document once.

    Ids may be null or shared by different texts. Rows that repeat both id and
    text are one document, of which one row stays. All columns are returned.
    """
    wanted = chosen.select(F.col(id_col).alias("__id"), F.col("text_key").alias("__wanted")).distinct()
    tagged = docs.withColumn("__text_key", text_key(text_col))
    same = tagged[id_col].eqNullSafe(wanted["__id"]) & (tagged["__text_key"] == wanted["__wanted"])
    return tagged.join(wanted, same, "left_semi").dropDuplicates([id_col, "__text_key"]).drop("__text_key")
