"""Trie of the starts that conversations share, with what a cache of them would save.

A node of depth d stands for one distinct sequence of first d turns, and its
members are the conversations that start with it. The root has no turn.

The trie is built by halving its depth, as a van Emde Boas layout does. All
conversations are cut at half depth at once, and each cut prefix gets a name
from the name above it and the turns between. The upper trie and the lower tries,
which hang from these names, are then halved in the same way, side by side, until every prefix
has a name. Rows with equal names are one node.

Totals of subtrees come back along the same cuts. A lower trie sums up its nodes under the cut
prefix that it hangs from, and this sum is grafted on the nodes between that
prefix and the top of the upper trie. A node lies below another through one cut only, so
each counts once, and the number of shuffles doesn't depend on the depth.

A conversation is an array of turns and must fit one row; the members of a node
are only ever counted, or written in order through bounded pieces. Null roles
and texts are empty ones. A null array is a conversation without turns, which
belongs to the root alone. Conversation ids are integers; rows that repeat one count each.
An empty table has no root and gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan.session import checkpoint_dir

NAME = 32  # characters of a name
TURN_SQL = "md5(concat(octet_length(t.role), ':', t.role, t.text))"


def name_prefixes(conversations: DataFrame) -> DataFrame:
    """``conv``, ``n`` turns, ``bytes`` of each text, and ``names``: that of the first 0, 1, ... n turns."""
    turns = conversations.select("conv", F.expr(
        "transform(coalesce(turns, array()), t -> named_struct('role', coalesce(t.role, ''), 'text', coalesce(t.text, '')))").alias("turns"))
    named = turns.select(
        "conv", F.size("turns").alias("n"), F.expr("transform(turns, t -> cast(octet_length(t.text) as long))").alias("bytes"),
        F.expr(f"array_join(transform(turns, t -> {TURN_SQL}), '')").alias("codes"), F.expr("array('')").alias("names")).checkpoint()
    half = 1 << ((named.agg(F.max("n")).first()[0] or 0).bit_length())
    while half > 1:
        half //= 2
        # Prefixes of even multiples of half are those of the cut before; odd ones are new cuts.
        named = named.withColumn("names", F.expr(
            f"transform(sequence(0, n div {half}), i -> if(i % 2 = 0, names[i div 2],"
            f" md5(concat(names[i div 2], substring(codes, {NAME} * (i - 1) * {half} + 1, {NAME * half})))))"))
    return named.drop("codes")


def trie_nodes(named: DataFrame) -> DataFrame:
    """One row per node: ``name``, ``depth``, ``parent``, smallest member ``conv``, ``n_convs``, ``bytes`` of its last text.

    ``cuts`` names the cut prefixes that it hangs from, one for each halving
    that put it into a lower trie. ``above`` names the nodes that get the sum of
    the lower trie under it: those of its upper trie on the way to the top, itself included.
    """
    bits = named.agg(F.max("n")).first()[0] or 0
    levels = ", ".join(str(1 << b) for b in range(max(bits.bit_length(), 1)))
    rows = named.select("conv", "names", "bytes", F.explode(F.sequence(F.lit(0), "n")).alias("d"))
    rows = rows.select(
        "conv", F.col("d").alias("depth"), F.expr("names[d]").alias("name"), F.expr("get(names, d - 1)").alias("parent"),
        F.expr("coalesce(get(bytes, d - 1), 0L)").alias("bytes"),
        F.expr(f"transform(filter(array({levels}), b -> (d & b) <> 0), b -> names[(d div b) * b - 1])").alias("cuts"),
        F.expr("slice(names, d + 2 - ((d + 1) & -(d + 1)), (d + 1) & -(d + 1))").alias("above"))
    return rows.groupBy("name").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "parent", "bytes", "cuts", "above")])  # a name has one value of each


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ``conv`` ids of each ``name``, in order and joined by commas; one id list may span many tasks."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            runs, ids = pc.run_end_encode(batch.column(0)), batch.column(1).to_pylist()
            stops = runs.run_ends.to_pylist()
            starts = [0, *stops[:-1]]
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, stops)]
            yield pa.RecordBatch.from_arrays([runs.values, pa.array([ids[a] for a in starts]), pa.array(texts)], names=["name", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            out = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own == name:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    out.append((name, state.hexdigest()))
                name, state = own, hashlib.sha256(ids.encode())
            yield packed(out)
        if state:
            yield packed([(name, state.hexdigest())])

    def packed(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], names=["name", "ends_sha256"])

    pieces = ends.select("name", "conv").repartitionByRange("name", "conv").sortWithinPartitions("name", "conv").mapInArrow(
        join, "name string, first long, ids string")
    return pieces.repartition("name").sortWithinPartitions("name", "first").select("name", "ids").mapInArrow(
        digest, "name string, ends_sha256 string")


def prefix_trie(conversations: DataFrame, conv_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` and ``ends_sha256``.

    ``turns_col`` is an array of structs with ``role`` and ``text``, in order.
    ``n_leaves`` counts the childless nodes of the subtree. ``saved_tokens`` is what a
    cache of shared starts saves in the subtree, in bytes of text: a node's last text for all members but one.
    ``ends_sha256`` digests the ids of the conversations that end at the node.
    """
    checkpoint_dir(conversations.sparkSession)
    named = name_prefixes(conversations.select(F.col(conv_col).cast("long").alias("conv"), F.col(turns_col).alias("turns"))).checkpoint()
    nodes = trie_nodes(named).checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "name", "left").fillna(0, ["n_children"]).withColumns({
        "leaves": F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")}).checkpoint()
    lower = nodes.select(F.explode("cuts").alias("name"), "leaves", "saved").groupBy("name").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    grafts = lower.join(nodes.select("name", "above"), "name").select(F.explode("above").alias("name"), "leaves", "saved")
    totals = grafts.unionByName(nodes.select("name", "leaves", "saved")).groupBy("name").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv").alias("parent_conv_id"))
    ends = ends_digest(named.select(F.expr("names[n]").alias("name"), "conv"))
    found = nodes.join(totals, "name").join(ends, "name", "left").join(parents, "parent", "left")
    return found.select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
