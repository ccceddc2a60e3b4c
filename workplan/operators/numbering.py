"""Numbering the rows of groups that may be too large for one task.

``row_number()`` over a group needs the whole group in one task. Here the rows
are range-partitioned by group and order, so a large group spreads over many
partitions, each partition counts its own rows, and an offset for each group
and partition makes the counts run on. What is summed up over a group is one
row for each partition that holds some of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workplan.session import checkpoint_dir

BROADCAST_PIECES = 200_000  # rows of a group key and two numbers that may be sent to every executor


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(Column.__and__, [left[k].eqNullSafe(right[f"_{k}"]) for k in keys], left["_part"] == right["_piece"])


def number_rows(rows: DataFrame, groups: list[str], order: list[str | Column], out: str = "row_no", total: str | None = None) -> DataFrame:
    """``rows`` with their number 1..n in their group by ``order`` (``out``), and the group's size (``total``) if named.

    Nulls are a group of their own. Rows that tie in ``order`` are numbered in
    any order, so name enough columns to tell different rows apart.
    """
    checkpoint_dir(rows.sparkSession)
    keys = [*groups, *order]
    # The sort must be written once: a second run of it could cut the ranges elsewhere.
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    placed = placed.checkpoint().withColumn("_part", F.shiftright("_at", 33))
    pieces = placed.groupBy(*groups, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = F.sum("_rows").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.select(
        *[F.col(g).alias(f"_{g}") for g in groups], F.col("_part").alias("_piece"),
        (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_offset"), F.sum("_rows").over(group).alias("_total")).checkpoint()
    few = starts.count() <= BROADCAST_PIECES
    joined = placed.join(F.broadcast(starts) if few else starts, _same(placed, starts, groups))
    numbers = [(F.col("_at") + F.col("_offset")).alias(out), *([F.col("_total").alias(total)] if total else [])]
    return joined.select(*[placed[c] for c in rows.columns], *numbers)
