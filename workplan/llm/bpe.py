"""Byte-level BPE encoding and decoding of whole text columns.

Each text is cut into words by the tokenizer's own pattern. A word is encoded
by speculation: greedy longest match proposes tokens, and every adjacent pair
of proposed tokens is tested for compatibility in one vectorised lookup per
block of new words. A proposal whose pairs are all compatible is the exact BPE
encoding; only the words that fail undergo exact merging. Words already seen
are looked up, in a table of bounded size that each worker keeps.

Null texts count as empty and give no tokens. Repeated rows give repeated
results, an empty table gives an empty result, and only the id and text
columns are read, so other columns may have any name. Texts of any length are
cut lazily, so memory follows the token ids, not the words.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MAX_WORDS = 400_000  # words a worker remembers; the table starts afresh beyond it
BLOCK_CHARS = 4_000_000  # text encoded and returned together
LONG_TEXT = 1_000_000  # beyond this, words are read one at a time
SHORT_WORD = 64  # up to this, the next merge is found by looking at all pairs
NO_MERGE = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and added tokens of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        pre, model = spec["pre_tokenizer"] or {}, spec["model"]
        if (spec["normalizer"], pre.get("type"), pre.get("add_prefix_space"), model["type"]) != (None, "ByteLevel", False, "BPE"):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that absorb their surroundings are not supported")
        letters = byte_letters()
        ids = model["vocab"]
        self.tokens = {bytes(letters[c] for c in t): i for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*ids.values(), *self.special.values()])
        self.bytes_of = [b""] * self.size
        for t, i in self.tokens.items():
            self.bytes_of[i] = t
        for t, i in self.special.items():
            self.bytes_of[i] = t.encode()
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.single = [self.tokens[bytes([b])] for b in range(256)]
        self.longest: dict[bytes, int] = {}  # by the first two bytes
        for t in self.tokens:
            self.longest[t[:2]] = max(len(t), self.longest.get(t[:2], 1))
        found = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, found)) + ")") if found else None

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match."""
        out, i, n, tokens, longest = [], 0, len(word), self.tokens, self.longest
        while i < n:
            j = min(n, i + longest.get(word[i:i + 2], 1))
            while (t := tokens.get(word[i:j])) is None:
                j -= 1
            out.append(t)
            i = j
        return out

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: the earliest merge first, the leftmost of equals."""
        ids = [self.single[b] for b in word]
        if len(ids) > SHORT_WORD:
            return self.merge_long(ids)
        rank = self.ranks.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (first := min(ranks)) < NO_MERGE:
            i = ranks.index(first)
            ids[i:i + 2] = [self.merged[first]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of merges, in time that hardly exceeds the length."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        rank = self.ranks.get
        queue = [(m, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := rank((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            m, i, a, b = heapq.heappop(queue)
            new = self.merged[m]
            j = after[i] if ids[i] == a else -1
            if j < 0 or ids[j] != b:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
                if (m := rank((new, ids[after[i]]))) is not None:
                    heapq.heappush(queue, (m, i, new, ids[after[i]]))
            if before[i] >= 0 and (m := rank((ids[before[i]], new))) is not None:
                heapq.heappush(queue, (m, before[i], ids[before[i]], new))
        return [t for t in ids if t >= 0]


class Words(dict):
    """Word to number; a word not yet known gets the next number and waits to be encoded."""

    def __init__(self) -> None:
        self.waiting: list = []

    def __missing__(self, word) -> int:
        self.waiting.append(word)
        number = self[word] = len(self)
        return number


class Encoder:
    """Encodes texts with one vocabulary, keeping what it learns about words and token pairs."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pairs, self.compatible = np.empty(0, np.int64), np.empty(0, bool)
        self.forget()

    def forget(self) -> None:
        self.words = Words()
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def test_pairs(self, codes: np.ndarray) -> np.ndarray:
        """Whether two tokens stay apart when their joined bytes are encoded."""
        new = np.setdiff1d(codes, self.pairs)
        if len(new):
            v, size = self.vocabulary, self.vocabulary.size
            # A code below zero stands for one token alone: -1 - token.
            tests = [[-1 - c] if c < 0 else [c // size, c % size] for c in new.tolist()]
            good = [v.merge(b"".join(v.bytes_of[t] for t in ts)) == ts for ts in tests]
            order = np.argsort(pairs := np.concatenate([self.pairs, new]))
            self.pairs, self.compatible = pairs[order], np.concatenate([self.compatible, good])[order].astype(bool)
        return self.compatible[np.searchsorted(self.pairs, codes)]

    def learn(self) -> None:
        """Encode the waiting words: propose, test every adjacent pair, merge what fails."""
        waiting, self.words.waiting = self.words.waiting, []
        if not waiting:
            return
        v = self.vocabulary
        found = [[v.special[w[0]]] if isinstance(w, tuple) else v.propose(w.encode()) for w in waiting]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((t for ts in found for t in ts), np.int64, int(lengths.sum()))
        ends = np.cumsum(lengths)
        word_of = np.repeat(np.arange(len(found)), lengths)
        inside = np.ones(len(flat), bool)
        inside[ends - 1] = False
        left = np.flatnonzero(inside)
        alone = np.array([k for k, w in enumerate(waiting) if lengths[k] == 1 and not isinstance(w, tuple)], np.int64)
        codes = np.concatenate([flat[left] * v.size + flat[left + 1], -1 - flat[ends[alone] - 1]])
        known, place = np.unique(codes, return_inverse=True)
        good = self.test_pairs(known)[place]
        for k in np.unique(np.concatenate([word_of[left], alone])[~good]).tolist():
            found[k] = v.merge(waiting[k].encode())
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter((t for ts in found for t in ts), np.uint32, int(lengths.sum()))])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def numbers(self, text: str) -> np.ndarray:
        """The number of each word of the text, added tokens included."""
        get, v = self.words.__getitem__, self.vocabulary
        if v.split and any(s in text for s in v.special):
            parts = [p for p in v.split.split(text) if p]
            return np.concatenate([np.array([get((p,))], np.int32) if p in v.special else self.numbers_of(p) for p in parts])
        return self.numbers_of(text)

    def numbers_of(self, text: str) -> np.ndarray:
        words = WORDS.findall(text) if len(text) < LONG_TEXT else (m[0] for m in WORDS.finditer(text))
        return np.fromiter(map(self.words.__getitem__, words), np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.words) > MAX_WORDS:
            self.forget()
        numbers = [self.numbers(t) for t in texts]
        self.learn()
        out = []
        for words in numbers:
            starts = self.starts[words]
            lengths = self.starts[words + 1] - starts
            ends = np.cumsum(lengths)
            out.append(self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)])
        return out


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of the ids, added tokens included; broken UTF-8 becomes U+FFFD."""
    return b"".join(map(vocabulary.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


_encoders: dict[str, Encoder] = {}


def encoder_for(spec: str) -> Encoder:
    """This worker's encoder; it outlives single tasks, so words are learnt once."""
    if spec not in _encoders:
        _encoders.clear()
        _encoders[spec] = Encoder(Vocabulary(spec))
    return _encoders[spec]


def blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of rows holding about ``BLOCK_CHARS`` of text, each with its first row; null is empty."""
    start, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= BLOCK_CHARS:
            yield start, held
            start, held, size = k + 1, [], 0
    if held:
        yield start, held


def read_tokenizer(path: str | None = None) -> str:
    """A ``tokenizer.json``; by default the 50k byte-level one of the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 with_text: bool = True) -> DataFrame:
    """One row per document: id, ``n_tokens``, ``token_ids`` and, if asked for, ``decoded``.

    ``tokenizer`` is the content of a ``tokenizer.json`` (see ``read_tokenizer``).
    ``token_ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is
    the text that decoding exactly these ids gives.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(spec.value)
        for batch in batches:
            for start, texts in blocks(batch.column(1)):
                ids = encoder.encode(texts)
                columns = [
                    batch.column(0).slice(start, len(texts)),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                ]
                if with_text:
                    columns.append(pa.array([decode_ids(encoder.vocabulary, x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["id", "n_tokens", "token_ids"] + ["decoded"] * with_text
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, token_ids binary" + ", decoded string" * with_text
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return read.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """One row per row: id and ``decoded``, the text of its token ids (null: empty)."""
    spec = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder_for(spec.value).vocabulary
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = [decode_ids(vocabulary, np.frombuffer(x.as_py() or b"", "<u4")) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["id", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    read = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return read.mapInArrow(run, f"id {kind}, decoded string").withColumnRenamed("id", id_col)
