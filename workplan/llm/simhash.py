"""Near-duplicate documents by SimHash, found with deletion-variant signatures.

A fingerprint has 64 bits: bit i is set if it is set in over half of the
hashes of the document's word shingles. Documents are linked when their
fingerprints differ in at most ``max_bits`` bits, and links chain.

The fingerprint is cut into ``max_bits // 2 + 1`` segments, so of two linked
fingerprints at least one segment differs by one bit at most. Each segment is
indexed once for each of its bits with that bit left out. Two segments that
differ by one bit or none share such a variant, so an equality grouping on
variants brings every linked pair together, and the full distance verifies it.
A group answers with links that connect its members, never with all pairs, and
a very large group is cut again by its remaining bits. Copies collapse to one
fingerprint before the index is built.

Words are runs of characters other than space, tab and line breaks; A-Z count
as a-z. Texts with fewer words than a shingle have one shingle, the whole
sequence. Null texts, empty texts and texts of white space have fingerprint
zero, which links like any other. Repeated rows give repeated results; a null
id stays null and counts only if its component has no other. An empty table gives an empty
result; other columns are not read and may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan.llm.rows import keep_documents, text_key
from workplan.operators.components import connected_components
from workplan.session import checkpoint_dir

SEED = 42
DIRECT = 3000  # members of a group compared with one another at once
ONE = np.uint64(1)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = np.concatenate([[0], ends[:-1]]), ends - 1
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    counts = np.zeros(64, np.int64)
    for k in range(0, len(starts), 50_000):
        cut = [joined[a:b] for a, b in zip(starts[k:k + 50_000].tolist(), ends[k:k + 50_000].tolist())]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, cut, repeat(SEED)), np.uint64, len(cut))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id``, ``text_key`` and ``print`` (the fingerprint as a signed 64-bit integer) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             names=["id", "text_key", "print"])

    read = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return read.mapInArrow(run, f"id {kind}, text_key long, print long")


def segments(bits: list[int], max_bits: int) -> list[list[int]]:
    """The bits in so many runs that ``max_bits`` differences leave one run with at most one."""
    return [s.tolist() for s in np.array_split(bits, max_bits // 2 + 1)]


def mask(bits: list[int]) -> int:
    return sum(1 << b for b in bits)


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def compare(prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links that connect members of one group within ``max_bits``, at most one fewer than members."""
    label = np.arange(len(prints))
    for i in range(1, len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= max_bits)
        found, first = np.unique(label[near], return_index=True)
        if len(found):
            yield np.stack([np.full(len(found), prints[i]), prints[near[first]]], axis=1)
            label[:i][np.isin(label[:i], found)] = i


def link_group(prints: np.ndarray, max_bits: int, bits: list[int]) -> Iterator[np.ndarray]:
    """Links within one group; ``bits`` are those in which its members may still differ freely."""
    runs = segments(bits, max_bits)
    if len(prints) <= DIRECT or min(map(len, runs)) < 2:
        yield from compare(prints, max_bits)
        return
    for run in runs:
        rest = [b for b in bits if b not in run]
        for bit in run:
            keys = prints & np.uint64(mask(run) & ~(1 << bit))
            order = np.argsort(keys, kind="stable")
            for group in np.split(prints[order], np.flatnonzero(np.diff(keys[order])) + 1):
                if len(group) > 1:
                    yield from link_group(group, max_bits, rest)


def close_prints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect all within ``max_bits`` of one another."""
    runs = segments(list(range(64)), max_bits)
    run_of = {b: run for run in runs for b in run}
    variants = F.array(*[
        F.struct(F.lit(b).alias("bit"), F.col("print").bitwiseAND(F.lit(signed(mask(run_of[b]) & ~(1 << b)))).alias("rest"))
        for b in range(64)])
    index = prints.select("print", F.explode(variants).alias("v")).select("v.bit", "v.rest", "print")
    grouped = index.repartition("bit", "rest").sortWithinPartitions("bit", "rest")

    def pairs_of(bit: np.ndarray, values: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Links of whole groups, each from its start to the next."""
        sizes = np.diff(starts)
        twos = starts[:-1][sizes == 2]
        near = np.bitwise_count(values[twos] ^ values[twos + 1]) <= max_bits
        yield np.stack([values[twos], values[twos + 1]], axis=1)[near]
        for k in np.flatnonzero(sizes > 2):
            group = values[starts[k]:starts[k + 1]]
            yield from link_group(group, max_bits, [b for b in range(64) if b not in run_of[int(bit[starts[k]])]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            bit, rest, values = (batch.column(k).to_numpy() for k in range(3))
            if held and len(bit) and (held[-1][0][-1], held[-1][1][-1]) == (bit[-1], rest[-1]) and held[-1][0][0] == bit[0] and held[-1][1][0] == rest[0]:
                held.append((bit, rest, values))  # one group goes on through the whole batch
                continue
            held.append((bit, rest, values))
            bit, rest, values = (np.concatenate(x) for x in zip(*held))
            new = np.flatnonzero((np.diff(bit) != 0) | (np.diff(rest) != 0)) + 1
            last = new[-1] if len(new) else 0
            yield from links(bit, values.view(np.uint64), np.concatenate([[0], new]) if len(new) else np.zeros(1, np.int64))
            held = [(bit[last:], rest[last:], values[last:])]
        if held:
            bit, rest, values = (np.concatenate(x) for x in zip(*held))
            new = np.flatnonzero((np.diff(bit) != 0) | (np.diff(rest) != 0)) + 1
            yield from links(bit, values.view(np.uint64), np.concatenate([[0], new, [len(bit)]]))

    def links(bit: np.ndarray, values: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for found in pairs_of(bit, values, starts):
            waiting.append(found)
            size += len(found)
            if size > 100_000:
                yield batch_of(waiting)
                waiting, size = [], 0
        if size:
            yield batch_of(waiting)

    def batch_of(waiting: list[np.ndarray]) -> pa.RecordBatch:
        both = np.concatenate(waiting).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    return grouped.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """One row per row: id, ``fingerprint`` (16 hex digits), ``component_id`` (smallest id reached), ``text_key``."""
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    # A fingerprint is named by its smallest id first, so the smallest name of a component holds the component's smallest id.
    name = F.struct(F.min("id").isNull().alias("no_id"), F.min("id").alias("id"), F.col("print"))
    distinct = marked.groupBy("print").agg(name.alias("node")).checkpoint()
    links = close_prints(distinct.select("print"), max_bits)
    for end in ("a", "b"):
        links = links.join(distinct.select(F.col("print").alias(end), F.col("node").alias(f"node_{end}")), end)
    joined = connected_components(links, "node_a", "node_b")
    component_of = distinct.select("node").join(joined, "node", "left").select(
        F.col("node.print").alias("print"), F.coalesce("component", "node").alias("component"))
    return marked.join(component_of, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component.id").alias("component_id"),
        "text_key", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each component: that with the smallest id."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    first = found.groupBy("component").agg(F.min_by("text_key", F.struct(F.col(id_col).isNull(), F.col(id_col), "text_key")).alias("text_key"),
                                           F.min(id_col).alias(id_col))
    return keep_documents(docs, first, id_col, text_col)
