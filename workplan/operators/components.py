"""Connected components of an edge list, by alternating star contraction.

In turn, every node sends its larger neighbours to its smallest one, then its
smaller neighbours and itself to the smallest of them. Each pair of steps
keeps the components as they are and flattens them towards stars around their
smallest node, so even long chains finish in few rounds. There is no limit on
rounds: the loop ends when the edges form stars. A round is two joins and two
aggregates on edge rows, so a hub node is split like any skewed join key, and
it is checkpointed in the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan.session import checkpoint_dir


def larger_first(edges: DataFrame) -> DataFrame:
    """Distinct edges as (a, b) with a > b; loops and null ends are dropped."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """(``node``, ``component``) for each node with an edge to another; ``component`` is the smallest node reached."""
    checkpoint_dir(edges.sparkSession)
    edges = larger_first(edges.select(F.col(first).alias("a"), F.col(second).alias("b"))).checkpoint()
    while True:
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n"))
        # Stars: every node has one smaller neighbour, which has none itself.
        inner = smallest.select(F.col("a").alias("b"))
        open_ends = smallest.where("n > 1").select("a").unionAll(edges.join(inner, "b", "left_semi").select("a"))
        if open_ends.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = larger_first(large)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select("b", "low").unionAll(low.select(F.col("a").alias("b"), "low"))
        edges = larger_first(small.select(F.col("b").alias("a"), F.col("low").alias("b"))).checkpoint()
