"""Language identification with n-gram filters whose cells are language bitmasks.

Training counts byte 4-grams per language and keeps, for each language, its
most frequent ones that are not far more common elsewhere. All languages share
one Bloom filter that is sliced by bits: a cell holds one bit per language, so
combining an n-gram's cells gives every language that contains it. A text gets,
for each language, the number of its n-grams found there, corrected by the
rate at which that language's bits answer by chance; the largest share wins
and is the score.

Texts that are null or hold no letter are ``und`` with score 0, as is every
text when nothing was learnt. Ties go to the first language in order of name.
Rows without text or language teach nothing. Copies of a text teach once per
language and are all identified, an empty table gives an empty result, and other columns are not
read and may have any name. Long texts are read in slices, all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_DOCS = 5000  # distinct labelled texts per language that a model learns from
GRAMS = 20_000  # n-grams kept per language
SHARE = 0.4  # of an n-gram's highest rate that a language must reach to contain it
CELL_BITS = 20  # the filter has two to this power cells
SLICE = 1 << 20
# Bytes outside letters count as a space; bytes of longer characters stay.
FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def grams(text: str) -> Iterator[np.ndarray]:
    """The text's 4-grams of bytes, packed into integers, slice by slice."""
    data = np.frombuffer(b" " + text.lower().encode().translate(FOLD) + b" ", np.uint8)
    for k in range(0, max(1, len(data) - 3), SLICE):
        b = data[k:k + SLICE + 3].astype(np.uint32)
        packed = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
        yield packed[packed & 0xFFFFFF != 0x202020]


def cells(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter cells of each n-gram."""
    mixed = packed.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed >> np.uint64(64 - CELL_BITS), (mixed >> np.uint64(8)) & np.uint64((1 << CELL_BITS) - 1)


@dataclass
class LanguageFilter:
    """Languages by bit, the filter's cells (one plane per 64 languages) and chance hit rates."""

    languages: list[str]
    planes: list[np.ndarray]
    chance: np.ndarray

    @classmethod
    def build(cls, grams_of: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams_of)
        planes = [np.zeros(1 << CELL_BITS, np.uint64) for _ in range(0, len(languages), 64)]
        for k, name in enumerate(languages):
            for cell in cells(grams_of[name]):
                planes[k // 64][np.unique(cell)] |= np.uint64(1 << k % 64)
        filled = [np.mean(planes[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))]
        return cls(languages, planes, np.array(filled) ** 2)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        hits, n = np.zeros(len(self.languages)), 0
        for packed in grams(text):
            one, two = cells(packed)
            n += len(packed)
            for p, plane in enumerate(self.planes):
                found = plane[one] & plane[two]
                for k in range(64 * p, min(len(hits), 64 * p + 64)):
                    hits[k] += np.count_nonzero(found & np.uint64(1 << k % 64))
        share = np.clip((hits / max(n, 1) - self.chance) / (1 - self.chance), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS,
          max_grams: int = GRAMS) -> LanguageFilter:
    """Learn from about ``sample_docs`` distinct texts per language, chosen by their hash.

    The driver receives at most ``max_grams`` n-grams per language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return LanguageFilter.build({})
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample_docs / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                found: dict[str, list[np.ndarray]] = {}
                for text, lang in zip(part.column(0), part.column(1)):
                    found.setdefault(lang.as_py(), []).extend(grams(text.as_py()))
                for lang, packed in found.items():
                    gram, n = np.unique(np.concatenate(packed), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(n)],
                                                     names=["lang", "gram", "n"])

    counts = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = Window.partitionBy("lang")
    rates = counts.withColumn("rate", F.col("n") / F.sum("n").over(totals))
    rates = rates.withColumn("top", F.max("rate").over(Window.partitionBy("gram"))).where(F.col("rate") >= SHARE * F.col("top"))
    ranked = rates.withColumn("rank", F.row_number().over(totals.orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= max_grams)
    grams_of: dict[str, list[int]] = {name: [] for name in sizes}
    for r in ranked.select("lang", "gram").collect():
        grams_of[r.lang].append(r.gram)
    return LanguageFilter.build({name: np.array(g, np.uint32) for name, g in grams_of.items()})


def language_of(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> Column:
    """A struct column (``lang_pred``, ``score``) for the text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                                          names=["lang_pred", "score"])

    return predict(F.col(text_col))


def keep_identified(docs: DataFrame, model: LanguageFilter, min_score: float = 0.1, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in a known language; the rest has no letters or fits none."""
    found = docs.withColumn("__language", language_of(docs, model, text_col))
    return found.where((F.col("__language.lang_pred") != UNKNOWN) & (F.col("__language.score") >= min_score)).drop("__language")
