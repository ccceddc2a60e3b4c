"""Merkle manifest of a dataset: one digest vouches for every row, and each row has a proof.

Rows are the leaves. The leaves of a group stand in order, and while a group has
more than one node, every ``fanout`` consecutive ones become one, the digest of
their digests. What remains is the group's subroot, and the subroots become the
dataset's root in the same way. A row's proof holds the siblings that it meets on
the way up, so the row can be checked against the root without the other rows.

Each level is a slot pivot: conditional aggregates spread the children of a
parent over one column for each slot. All columns together make the parent, and
all but a node's own make its siblings. ``LEAVES`` consecutive leaves form a block, which
climbs all of its levels after a single shuffle; the tops of the blocks are the
leaves of the next round, so the number of shuffles follows the logarithm of the
table's size to the base ``LEAVES``, and no task needs a whole group.

Nulls count as ``-``, so a null differs from an empty text. Rows that repeat a
key are ordered by their digest; equal rows are equal leaves, each with its own
proof. A null group comes first. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workplan.operators.numbering import number_rows

LEAVES = 1024
NO_PROOF = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row's values in this order, each with its length in bytes, so that no two rows read alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def climb(nodes: DataFrame, levels: int, fanout: int) -> DataFrame:
    """``nodes`` (``tree``, ``at``, ``n``, ``digest``) with their ancestor ``top`` and the ``proof`` up to it, block by block."""
    rows = nodes.withColumn("block", F.expr(f"at div {fanout ** levels}")).repartition("tree", "block").select(
        "*", F.col("at").alias("place"), F.col("n").alias("left_over"), F.col("digest").alias("top"),
        F.array().cast(NO_PROOF).alias("proof"))
    for _ in range(levels):
        run, slot = Window.partitionBy("tree", "block", F.expr(f"place div {fanout}")), F.col("place") % fanout
        slots = [f"slot{j}" for j in range(fanout)]
        rows = rows.withColumns({s: F.coalesce(F.max(F.when(slot == j, F.col("top"))).over(run), F.lit("")) for j, s in enumerate(slots)})
        sides = F.struct(
            F.concat(F.lit(""), *[F.when(slot > j, F.col(s)).otherwise("") for j, s in enumerate(slots)]).alias("left"),
            F.concat(F.lit(""), *[F.when(slot < j, F.col(s)).otherwise("") for j, s in enumerate(slots)]).alias("right"))
        several = F.col("left_over") > 1
        rows = rows.withColumns({
            "top": F.when(several, digest(*map(F.col, slots))).otherwise(F.col("top")),
            "proof": F.when(several, F.concat("proof", F.array(sides))).otherwise(F.col("proof")),
            "place": F.expr(f"place div {fanout}"), "left_over": F.ceil(F.col("left_over") / fanout)}).drop(*slots)
    return rows.drop("place", "left_over")


def prove(nodes: DataFrame, fanout: int, subroots: bool = True) -> DataFrame:
    """``nodes`` with ``proof``, ``subroot`` and ``root``; the trees' own tops are joined to a root if ``subroots``."""
    levels = 1
    while fanout ** (levels + 1) <= LEAVES:
        levels += 1
    climbed = climb(nodes, levels, fanout)
    tops = climbed.where(F.col("at") % fanout ** levels == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("n") / fanout ** levels).alias("n"), F.col("top").alias("digest"))
    if (nodes.agg(F.max("n")).first()[0] or 0) > fanout ** levels:
        above = prove(tops.checkpoint(), fanout, subroots)
    elif subroots:
        trees = number_rows(tops.select("tree", F.col("digest").alias("subroot")), [], ["tree"], "at", "n").select(
            F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("at") - 1, "n", F.col("subroot").alias("digest"))
        trees = trees.toDF("tree", "name", "at", "n", "digest").checkpoint()
        above = prove(trees, fanout, False).select(
            F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("subroot"), "root")
    else:
        return climbed.select(*nodes.columns, "proof", F.col("top").alias("subroot"), F.col("top").alias("root"))
    above = above.select("tree", F.col("at").alias("block"), F.col("proof").alias("rest"), "subroot", "root")
    return climbed.join(above, ["tree", "block"]).select(
        *[climbed[c] for c in nodes.columns], F.concat("proof", "rest").alias("proof"), "subroot", "root")


def with_proofs(rows: DataFrame, group_col: str, order_col: str, leaf_col: str, fanout: int = 2) -> DataFrame:
    """``rows`` (all columns) with ``subroot``, ``root`` and ``proof``, the siblings on either side at each level.

    ``leaf_col`` holds the rows' digests. The columns added must not exist yet.
    """
    kept = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),  # null sorts first
        F.col(order_col).alias("key"), F.col(leaf_col).alias("digest"), F.struct("*").alias("row")).checkpoint()  # the rows are read once, though sorting looks at them twice
    leaves = number_rows(kept, ["tree"], ["key", "digest"], "at", "n").withColumn("at", F.col("at") - 1)
    return prove(leaves, fanout).select("row.*", "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; the leaf is genuine if this is the dataset's root."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)
