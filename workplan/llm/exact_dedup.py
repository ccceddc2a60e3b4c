"""Exact duplicate texts by Patricia tries that own the full byte strings.

Texts are equal when they are identical after white space (space, tab, line
feed, vertical tab, form feed, carriage return) is deleted. Every distinct
text belongs to one partition, chosen by its length and content hash. There
its bytes are inserted into a compressed radix trie, whose terminal node holds
the best document seen and the number of copies. The same tries first merge
copies where the documents are read, so a text with very many copies sends a
few rows per input partition and never gathers in one task. A trie that
outgrows its memory spills whole subtrees to a file of the task and finishes
them one after another.

Of equal texts the document with the most characters stays, then the one with
the smallest id; null ids come last. Null texts count as empty and equal every
text of white space only. Rows that repeat id and text are copies like any
other: they share ``keep_id``, and one of them has ``kept``. An empty table
gives an empty result; other columns are not read and may have any name.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workplan.llm.rows import keep_documents, text_key

WHITE_SPACE = b" \t\n\v\f\r"
TRIE_BYTES = 64_000_000  # text a trie holds before it spills or is sent on
NODE_BYTES = 300  # of memory, besides the text


def better(a: tuple, b: tuple) -> tuple:
    """Of two (characters, id, copies): the document that stays, with all copies."""
    first = (-a[0], a[1] is None, a[1] or 0) <= (-b[0], b[1] is None, b[1] or 0)
    return (*(a if first else b)[:2], a[2] + b[2])


class Node:
    """An edge label and what stands below it; ``best`` is set where a text ends."""

    __slots__ = ("best", "children", "label")

    def __init__(self, label: bytes, best: tuple | None = None) -> None:
        self.label, self.best, self.children = label, best, {}


def shared_prefix(a: bytes, b: bytes, start: int) -> int:
    """How many bytes of ``a`` match ``b`` from ``start`` on."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low:mid] == b[start + low:start + mid] else (low, mid - 1)
    return low


class PatriciaTrie:
    """Byte strings with their best document, in bounded memory.

    Beyond ``limit`` the largest subtree below the root goes to a file, and so
    do later texts that start with its byte. ``items`` reads each spilled
    subtree back into a trie of its own, which starts where its texts part.
    """

    def __init__(self, limit: int = TRIE_BYTES, depth: int = 0) -> None:
        self.root, self.limit, self.depth = Node(b""), limit, depth
        self.sizes: dict[int, int] = {}
        self.spilled: dict[int, tempfile.SpooledTemporaryFile] = {}
        self.shared: dict[int, bytes] = {}  # how all texts of a spilled subtree start

    @property
    def size(self) -> int:
        return sum(self.sizes.values())

    def insert(self, text: bytes, best: tuple) -> None:
        first = text[self.depth] if len(text) > self.depth else -1
        if first in self.spilled:
            self.write(first, text, best)
            return
        self.sizes[first] = self.sizes.get(first, 0) + self.add(text, best)
        if self.size > self.limit and len(self.sizes) > 1 or self.sizes[first] > 2 * self.limit:
            self.spill(max((k for k in self.sizes if k >= 0), key=self.sizes.get))

    def add(self, text: bytes, best: tuple) -> int:
        """Walk or grow the trie; returns the memory that this took."""
        node, at = self.root, self.depth
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = Node(text[at:], best)
                return len(text) - at + NODE_BYTES
            same = len(child.label) if text.startswith(child.label, at) else shared_prefix(child.label, text, at)
            if same < len(child.label):
                upper = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
            node, at = child, at + same
        node.best = better(node.best, best) if node.best else best
        return NODE_BYTES if node.best is best else 0

    def spill(self, first: int) -> None:
        """Move one subtree to a file of this task."""
        self.spilled[first] = tempfile.TemporaryFile()
        below = self.root.children.pop(first)
        self.shared[first] = self.prefix + below.label
        for text, best in self.walk(below, self.prefix):
            self.write(first, text, best)
        del self.sizes[first]

    def write(self, first: int, text: bytes, best: tuple) -> None:
        shared = self.shared[first]
        if not text.startswith(shared):
            self.shared[first] = shared[:shared_prefix(shared, text, 0)]
        pickle.dump((text, best), self.spilled[first])

    prefix = b""

    @staticmethod
    def walk(node: Node, above: bytes) -> Iterator[tuple[bytes, tuple]]:
        waiting = [(node, above)]
        while waiting:
            node, above = waiting.pop()
            text = above + node.label
            if node.best:
                yield text, node.best
            waiting += [(child, text) for child in node.children.values()]

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        """Every distinct text with its best document; the trie is used up."""
        yield from self.walk(self.root, self.prefix)
        self.root = Node(b"")
        for first, file in self.spilled.items():
            file.seek(0)
            below = PatriciaTrie(self.limit, len(self.shared[first]))
            below.prefix = self.shared[first]
            while True:
                try:
                    text, best = pickle.load(file)
                except EOFError:
                    break
                below.insert(text, best)
            file.close()
            yield from below.items()


def normalised(text: str | None) -> bytes:
    return (text or "").encode().translate(None, WHITE_SPACE)


def with_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row's id, key of the stored text, characters and digest of the normalised text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(map(len, texts), pa.int64()),
                       pa.array([hashlib.sha256(normalised(t)).hexdigest() for t in texts], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text_key", "chars", "text_sha256"])

    read = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return read.mapInArrow(run, f"id {kind}, text_key long, chars long, text_sha256 string")


def distinct_texts(docs: DataFrame, id_col: str, text_col: str, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct text: its digest, the document that stays and the number of copies."""
    kind = docs.schema[id_col].dataType.simpleString()
    fields = ["length", "content", "text", "chars", "id", "copies"]
    id_type = pa.int64() if kind in ("bigint", "int", "smallint", "tinyint") else pa.string()

    def rows(items) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for text, best in items:
            held.append((len(text), xxhash.xxh64_intdigest(text) - (1 << 63), text, *best))
            size += len(text)
            if size > 4_000_000:
                yield batch_of(held)
                held, size = [], 0
        if held:
            yield batch_of(held)

    def batch_of(held: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), id_type, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=fields)

    def merge_where_read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(4 * trie_bytes)
        for batch in batches:
            for id_, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                trie.insert(normalised(text), (len(text), id_.as_py(), 1))
                if trie.size > trie_bytes:  # copies that come later merge in the owner's trie
                    yield from rows(trie.items())
                    trie = PatriciaTrie(4 * trie_bytes)
        yield from rows(trie.items())

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(trie_bytes)
        for batch in batches:
            for text, chars, id_, copies in zip(*batch.columns):
                trie.insert(text.as_py(), (chars.as_py(), id_.as_py(), copies.as_py()))
        held = []
        for text, (_, id_, copies) in trie.items():
            held.append((hashlib.sha256(text).hexdigest(), id_, copies))
            if len(held) == 10_000:
                yield owned(held)
                held = []
        if held:
            yield owned(held)

    def owned(held: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), id_type, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)],
                                          names=["text_sha256", "keep_id", "group_size"])

    sent = "bigint" if id_type == pa.int64() else "string"
    read = docs.select(F.col(id_col).cast(sent).alias("id"), F.col(text_col).alias("text"))
    merged = read.mapInArrow(merge_where_read, f"length long, content long, text binary, chars long, id {sent}, copies long")
    dealt = merged.repartition("length", "content").select("text", "chars", "id", "copies")
    found = dealt.mapInArrow(own, f"text_sha256 string, keep_id {sent}, group_size long")
    return found.withColumn("keep_id", F.col("keep_id").cast(kind))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``text_key``."""
    groups = distinct_texts(docs, id_col, text_col)
    # Rows that repeat an id within one group: the longest is the document, and one row of it stays.
    # They are numbered before the join, so that a group of very many copies can be split there.
    repeats = Window.partitionBy("text_sha256", "id").orderBy(F.desc("chars"), "text_key")
    numbered = with_digests(docs, id_col, text_col).withColumn("repeat", F.row_number().over(repeats))
    joined = numbered.join(groups, "text_sha256")
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return joined.select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "text_sha256", "text_key")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, without those whose text another kept row has."""
    return keep_documents(docs, exact_duplicates(docs, id_col, text_col).where("kept"), id_col, text_col)
