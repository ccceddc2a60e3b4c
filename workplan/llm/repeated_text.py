"""Removes text that stands earlier in the corpus, byte for byte, and keeps the first copy.

A byte goes if a string of ``length`` bytes that covers it also starts earlier:
in a document with a smaller id, or before in the same one. In terms of suffix arrays,
the string at a position goes if its longest previous factor has ``length`` bytes or more.

One suffix array over a large corpus would need many times its size, so only texts that
can match are sorted together:

1. Each string of ``length`` bytes has an anchor, the piece in it with the smallest hash, of ``ANCHOR`` times its length.
   Equal strings have equal anchors. Neighbouring strings mostly share one, so a run of them
   is sent as two hashes, of its anchor and of its whole text.
2. Runs with an anchor of their own match nothing. Of runs with equal texts all but the first go.
3. Where runs share an anchor but differ, as at the ends of a copied passage, their texts are put
   in suffix order. There the nearest smaller positions on both sides give each string's
   longest previous factor. An anchor with very many different runs, such as the one next to a passage that
   stands in a large part of the corpus, is settled by the hash of each single string instead, which needs no group to meet.

Texts count as UTF-8 bytes, nulls as empty. Rows that repeat an id and text are one document
and get equal results; ids that stand for several texts are ordered by a hash of the text. A null id comes first.
An empty table gives an empty result. Only the id and text are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from workplan.llm.rows import text_key
from workplan.session import checkpoint_dir, fresh_dir

LENGTH = 100
ANCHOR = 0.3  # share of the length
SEGMENT = 1 << 18  # strings that are hashed together
HOT = 20_000  # runs with one anchor that are still sorted together
SORTED_BYTES = 4_000_000  # text that is sorted at once, if no single anchor has more

BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64, endpoint=True)  # a number for each byte value
BASE = 0x9E3779B97F4A7C15


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Hasher:
    """Hashes of all strings of a text, from running sums of its bytes."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.up, self.down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)

    def load(self, text: np.ndarray) -> None:
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(BYTES[text] * self.up[:len(text)], out=self.sums[1:])

    def strings(self, start, end) -> np.ndarray:
        """Hashes of the strings from ``start`` to ``end`` (two slices or arrays of positions)."""
        found = (self.sums[end] - self.sums[start]) * self.down[:len(self.sums)][start]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have * 2 <= width:
        values, have = np.minimum(values[:-have], values[have:]), have * 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if width > have else values


def anchored_runs(text: np.ndarray, ends: np.ndarray, length: int, hasher: Hasher) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of strings, anchor hash and text hash of each run; ``ends`` are the ends of the documents in ``text``."""
    gram = max(1, int(length * ANCHOR))
    width, low = length - gram + 1, np.uint64((1 << 20) - 1)
    for a in range(0, len(text) - length + 1, hasher.size - length):
        part = text[a:a + hasher.size - 1]
        count = len(part) - length + 1
        hasher.load(part)
        at = np.arange(len(part) - gram + 1)
        hashes = hasher.strings(slice(0, len(at)), slice(gram, None))
        # The low bits hold the place, so the leftmost of equal pieces is the anchor.
        anchor = (sliding_minimum((hashes & ~low) | at.astype(np.uint64), width) & low).astype(np.int64)
        inside = np.ones(count, bool)  # strings that don't run over the end of a document
        near = ends[np.searchsorted(ends, a, "right"):np.searchsorted(ends, a + count + length, "right")] - a
        cuts = np.zeros(count + length + 1, np.int32)
        np.add.at(cuts, np.clip(near - length + 1, 0, count), 1)
        np.add.at(cuts, np.clip(near, 0, count), -1)
        inside = np.cumsum(cuts[:count]) == 0
        new = inside.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
        start = np.flatnonzero(new)
        if not len(start):
            continue
        stop = np.flatnonzero(new | ~inside)
        after = np.searchsorted(stop, start, "right")
        n = np.append(stop, count)[after] - start
        yield start + a, n, hashes[anchor[start]], hasher.strings(start, start + n + length - 1)


def all_strings(text: np.ndarray, length: int) -> np.ndarray:
    """Hash of the string at each position that has ``length`` bytes after it."""
    hasher, out = Hasher(SEGMENT + length), []
    for a in range(0, len(text) - length + 1, SEGMENT):
        part = text[a:a + SEGMENT + length - 1]
        hasher.load(part)
        out.append(hasher.strings(slice(0, len(part) - length + 1), slice(length, None)))
    return np.concatenate(out)


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Rank of each position by its first ``length`` bytes; equal strings have equal ranks. Doubles the compared part."""
    have = min(8, length)
    padded = np.append(text, np.zeros(8, np.uint8))
    word = np.zeros(len(text), np.uint64)
    for k in range(have):  # the first bytes as one number
        word = word << np.uint64(8) | padded[k:k + len(text)]
    rank = np.unique(word, return_inverse=True)[1]
    while have < length:
        step = min(have, length - have)
        pair = rank * (len(text) + 1)
        pair[:len(text) - step] += rank[step:] + 1
        rank, have = np.unique(pair, return_inverse=True)[1], have + step
    return rank


def stands_before(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the longest previous factor of each of ``starts`` (ascending) has ``length`` bytes.

    Factors are compared up to ``length`` bytes, and ties are ordered by position. So
    the nearest smaller position that shares them is the neighbour before in suffix order.
    """
    rank = suffix_order(text, length)[starts]
    order = np.argsort(rank, kind="stable")
    out = np.zeros(len(starts), bool)
    out[order[1:]] = rank[order[1:]] == rank[order[:-1]]
    return out


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text ends."""
    texts = column.fill_null("" if pa.types.is_string(column.type) else b"").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    found = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return found, offsets[1:] - offsets[0]


def find_runs(length: int, segment: int = SEGMENT):
    """(id, text_key, text) to a row for each run of strings; those with an equal run before in the batch are marked at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(segment + length)
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, [("id", "ascending"), ("text_key", "ascending")], null_placement="at_start"))
            keys = batch.column(1).to_numpy()
            again = {k + 1 for k in np.flatnonzero(keys[1:] == keys[:-1]).tolist() if batch.column(0)[k] == batch.column(0)[k + 1]}
            if again:  # rows that repeat a document
                batch = batch.filter(pa.array([k not in again for k in range(batch.num_rows)]))
            text, ends = joined(batch.column(2))
            found = list(anchored_runs(text, ends, length, hasher))
            if not found:
                continue
            start, n, anchor, piece = map(np.concatenate, zip(*found))
            first = np.zeros(len(start), bool)
            first[np.unique(anchor + piece * np.uint64(3), return_index=True)[1]] = True
            # Copies need no comparison, so they are dealt out by their place and never meet.
            anchor = np.where(first, anchor, start.astype(np.uint64) * np.uint64(BASE))
            doc = np.searchsorted(ends, start, "right")
            begin = np.append(0, ends)[doc]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), batch.column(1).take(pa.array(doc)), pa.array(start - begin), pa.array(n.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64)), pa.array(~first)],
                names=["id", "text_key", "start", "n", "anchor", "piece", "copy"])

    return run


def settle_runs(runs: DataFrame) -> DataFrame:
    """``runs`` that repeat an earlier one (``copy``) or share their anchor with ``rivals``; the others are gone."""
    group, place = Window.partitionBy("anchor"), F.struct("id", "text_key", "start")
    told = runs.select(
        "*", (~F.first(place).over(Window.partitionBy("anchor", "piece").orderBy("id", "text_key", "start")).eqNullSafe(place)).alias("repeats"),
        F.count(F.lit(1)).over(group).alias("rivals"), (F.min("piece").over(group) != F.max("piece").over(group)).alias("differ"))
    return told.where("copy or repeats or differ").select(
        "id", "text_key", "start", "n", "anchor", (F.col("copy") | F.col("repeats")).alias("copy"), "rivals")


def cut_pieces(length: int, hot: int):
    """(id, text_key, text, wanted runs) to the runs' texts, or for hot anchors to the hash of each single string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for name, key, text, wanted in zip(*(batch.column(k).to_pylist() for k in range(4))):
                whole = text.encode()
                for r in wanted:
                    piece = whole[r["start"]:r["start"] + r["n"] + length - 1]
                    if r["rivals"] <= hot:
                        rows.append((name, key, r["start"], r["n"], r["anchor"], 0, piece))
                        continue
                    hasher = Hasher(len(piece) + 1)
                    hasher.load(np.frombuffer(piece, np.uint8))
                    single = hasher.strings(slice(0, r["n"]), slice(length, None)).view(np.int64)
                    rows += [(name, key, r["start"] + i, 1, h, h, None) for i, h in enumerate(single.tolist())]
            types = [batch.column(0).type, pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                             names=["id", "text_key", "start", "n", "anchor", "piece", "bytes"])

    return run


def compare_pieces(length: int, sorted_bytes: int):
    """Texts of runs, sorted by anchor and place, to the runs of strings that stand before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchor = batch.column(4).to_numpy()
            new = np.flatnonzero(np.diff(anchor)) + 1
            if held and batch.num_rows and anchor[0] != held[-1].column(4)[-1].as_py():
                new = np.append(0, new)
            if size > sorted_bytes and len(new):  # only whole anchors are compared
                yield compare([*held, batch.slice(0, new[-1])])
                held, size, batch = [], 0, batch.slice(new[-1])
            if batch.num_rows:
                held.append(batch)
                size += batch.column(5).nbytes
        if held:
            yield compare(held)

    def compare(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        text, ends = joined(table.column(5))
        n = table.column(3).to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)  # of a string in its run
        begin = np.append(0, ends[:-1])
        # A string whose hash is unique stands nowhere else; only runs with other ones need an order.
        hashes = all_strings(text, length)[begin[row] + place]
        _, number, times = np.unique(hashes, return_inverse=True, return_counts=True)
        sort = np.zeros(len(n), bool)
        sort[row[times[number] > 1]] = True
        part, size = sort[row], (ends - begin) * sort
        gone = np.zeros(len(row), bool)
        gone[part] = stands_before(text[np.repeat(sort, ends - begin)], (np.cumsum(size) - size)[row[part]] + place[part], length)
        new = gone.copy()
        new[1:] &= ~gone[:-1] | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        count = np.add.reduceat(gone, at).astype(np.int32) if len(at) else np.zeros(0, np.int32)
        return pa.RecordBatch.from_arrays(
            [table.column(0).take(pa.array(row[at])), table.column(1).take(pa.array(row[at])),
             pa.array(table.column(2).to_numpy()[row[at]] + place[at]), pa.array(count)], names=["id", "text_key", "start", "n"])

    return run


def remove_runs(length: int, id_type: pa.DataType):
    """(id, text, runs to remove) to the spans removed and what is left."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                text, spans = (text.as_py() or "").encode(), []
                if runs.is_valid:
                    start, n = (runs.values.field(k).to_numpy() for k in (0, 1))
                    order = np.argsort(start)
                    start, end = start[order], np.maximum.accumulate((start + n)[order]) + length - 1
                    first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                    spans = list(zip(start[first].tolist(), np.append(end[first[1:] - 1], end[-1]).tolist()))
                    edges = [0, *(x for span in spans for x in span), len(text)]
                    text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(id_type), pa.array(removed, spans_type), pa.array(kept, pa.binary())],
                                             names=["id", "removed", "kept"])

    return run


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as written to the shared folder, where Parquet takes far less room than a checkpoint."""
    folder = fresh_dir(rows.sparkSession, "repeated_text", name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                    hot: int = HOT, sorted_bytes: int = SORTED_BYTES) -> DataFrame:
    """One row per row: id, ``removed`` (spans of bytes, end exclusive) and ``kept``, the bytes that are left.

    ``kept`` is binary, since a span may end inside a character. ``hot`` and ``sorted_bytes`` bound the memory of a task, not the result.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType
    key = f"id {kind.simpleString()}, text_key long, start long, n int"
    runs = texts.mapInArrow(find_runs(length), f"{key}, anchor long, piece long, copy boolean")
    settled = stored(settle_runs(runs), "runs")

    def same(runs: DataFrame):
        return texts["id"].eqNullSafe(runs["i"]) & (texts["text_key"] == runs["k"])

    def per_document(runs: DataFrame, *columns: str) -> DataFrame:
        return runs.groupBy(F.col("id").alias("i"), F.col("text_key").alias("k")).agg(F.collect_list(F.struct(*columns)).alias("runs"))

    unclear = per_document(settled.where("not copy"), "start", "n", "anchor", "rivals")
    pieces = texts.join(unclear, same(unclear)).select("id", "text_key", "text", "runs").mapInArrow(
        cut_pieces(length, hot), f"{key}, anchor long, piece long, bytes binary")
    pieces = stored(pieces, "pieces")
    order = ["anchor", "id", "text_key", "start"]
    compared = pieces.where("bytes is not null").repartition("anchor").dropDuplicates(order).sortWithinPartitions(*order).select(
        "id", "text_key", "start", "n", "anchor", "bytes").mapInArrow(compare_pieces(length, sorted_bytes), key)
    single = settle_runs(pieces.where("bytes is null").withColumn("copy", F.lit(False)))
    gone = per_document(settled.where("copy").select("id", "text_key", "start", "n").unionByName(compared).unionByName(
        single.select("id", "text_key", "start", "n")), "start", "n")
    return texts.join(gone, same(gone), "left").select("id", "text", "runs").mapInArrow(
        remove_runs(length, to_arrow_type(kind)), f"id {kind.simpleString()}, removed array<struct<start:long,end:long>>, kept binary"
    ).withColumnRenamed("id", id_col)
