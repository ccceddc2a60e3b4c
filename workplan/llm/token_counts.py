"""Token counts of texts under a unigram vocabulary, without building the tokens.

A text is cut before each space, as unigram tokenizers do. In every piece of
text an Aho-Corasick automaton lists all vocabulary entries that occur, and
dynamic programming carries two values per position: the best score and the
number of tokens on that path. Ties follow the tokenizer: of equal scores the
path whose last token starts earliest wins. A character that no entry covers
costs the lowest score less ten and counts one token per UTF-8 byte, or one
per run of such characters if the vocabulary has no byte entries.

Null and empty texts have no tokens. Repeated rows give repeated results, an
empty table an empty result; other columns are not read and may have any name.
Texts of any length are counted whole. Dynamic programming keeps as many
positions as the longest entry has characters, and each worker remembers the
counts of a bounded number of words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MAX_WORDS = 500_000


def read_pieces(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces and log-probabilities from a sentencepiece model; bytes are not matched as text.

    The default is the 32k model of the folder ``TOKENIZER_DIR``. A model made
    by merging ranks its pieces but gives no probabilities; these then follow
    Zipf's law from the ranks.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        total = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
        scores = [-math.log(1 - s) - total for s in scores]
    return [(model.id_to_piece(i), s) for i, s in zip(ids, scores)]


class Counter(dict):
    """Word to number of tokens, worked out when first asked for."""

    def __init__(self, pieces: list[tuple[str, float]], byte_tokens: bool = True) -> None:
        self.found = ahocorasick.Automaton()
        for piece, score in pieces:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.longest = max(len(piece) for piece, _ in pieces)
        self.unknown = min(s for _, s in pieces) - UNKNOWN_PENALTY
        self.byte_tokens = byte_tokens

    def __missing__(self, word: str) -> int:
        count = self.count(word)
        if len(word) <= 64:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, word: str) -> int:
        """Tokens on the best path through ``word``; only positions that a match can still start from are kept."""
        size = self.longest + 1
        best, tokens, open_run = [0.0] * size, [0] * size, [False] * size
        matches = self.found.iter(word)
        following = next(matches, None)
        for end, char in enumerate(word, 1):
            here, before = end % size, (end - 1) % size
            top, count, single = None, 0, False
            ending = []
            while following and following[0] < end:
                ending.append(following[1])
                following = next(matches, None)
            for length, score in sorted(ending, reverse=True):
                start = (end - length) % size
                single = single or length == 1
                if top is None or score + best[start] > top:
                    top, count = score + best[start], tokens[start] + 1
            unknown = not single and (top is None or self.unknown + best[before] > top)
            if unknown:
                top = self.unknown + best[before]
                count = tokens[before] + (len(char.encode()) if self.byte_tokens else not open_run[before])
            best[here], tokens[here], open_run[here] = top, count, unknown
        return tokens[len(word) % size]

    def count_text(self, text: str | None) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        return sum(map(self.__getitem__, [SPACE + w for w in words[not words[0]:]]))


_counters: dict[int, Counter] = {}


def token_counts(docs: DataFrame, pieces: list[tuple[str, float]], byte_tokens: bool = True, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row: id, ``n_tokens`` and ``n_chars``."""
    shared = docs.sparkSession.sparkContext.broadcast((pieces, byte_tokens))
    key = hash((tuple(pieces), byte_tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _counters:
            _counters.clear()
            _counters[key] = Counter(*shared.value)
        counter = _counters[key]
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            columns = [batch.column(0), pa.array(map(counter.count_text, texts), pa.int64()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_tokens", "n_chars"])

    kind = docs.schema[id_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return read.mapInArrow(run, f"id {kind}, n_tokens long, n_chars long").withColumnRenamed("id", id_col)
