"""Documents that contain benchmark items, by containment search with an exact prefix filter.

Texts are compared by their shingles of five words (runs of letters and digits,
in lower case; in scripts without spaces, each character is a word). An item of fewer
words is one shingle as a whole, and documents are cut to its length too. A document contains an item if it has at least ``min_share`` of
the item's distinct shingles, wherever they stand and however long the
document is.

Signatures follow the size of the item. An item of n shingles of which m may be missing
is searched by its m + 1 smallest shingle hashes: a document that lacks at most
m shingles has at least one of those, so no containing document is missed.
These short signatures meet the shingle hashes of all documents in one equality
join, and each candidate is then verified on the shingles themselves. All steps
are DataFrame expressions.

Null texts and texts without a word have no shingles: such items are never
found and such documents contain nothing. Rows that repeat an id and text, on
either side, count once. Empty tables give empty results. Only the id and text
columns are read, so other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workplan.llm.rows import small, text_key
from workplan.session import checkpoint_dir

SHINGLE_WORDS = 5
MIN_SHARE = 0.8


UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case, and single characters of scripts that don't part words."""
    # All of these scripts lie above U+0E00; looking for one range first spares most texts the long pattern.
    parted = F.when(text.rlike(r"[\x{0E00}-\x{10FFFF}]"), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(parted), r"[^\p{L}\p{N}]+"), "")


def per_shingle(found: Column, make, width: int | Column) -> Column:
    """``make(words, i)`` for the start i of each shingle; an empty array if there are too few words."""
    # The outer transform binds the words to a variable, so they are made once and not once per shingle.
    bound = F.transform(F.array(found), lambda w: F.slice(
        F.transform(w, lambda _, i: make(w, i)), F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(0))))
    return bound[0]


def shingle_texts(found: Column, width: Column) -> Column:
    return per_shingle(found, lambda w, i: F.array_join(F.slice(w, i + 1, width), " "), width)


def shingle_hashes(found: Column, width: int = SHINGLE_WORDS) -> Column:
    hashed = F.transform(found, lambda w: F.xxhash64(w))
    return per_shingle(hashed, lambda h, i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]), width)


def signatures(items: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``item_id``, ``width`` and distinct ``shingles``, how many are ``needed``, and the ``smallest`` hashes."""
    cut = items.select("item_id", words(F.col("item_text")).alias("w")).where(F.size("w") > 0).withColumn(
        "width", F.least(F.size("w"), F.lit(SHINGLE_WORDS)))
    hashes = F.coalesce(*[F.when(F.col("width") == k, shingle_hashes(F.col("w"), k)) for k in range(1, SHINGLE_WORDS + 1)])
    cut = cut.select(
        "item_id", "width", F.array_distinct(shingle_texts(F.col("w"), F.col("width"))).alias("shingles"),
        F.array_sort(F.array_distinct(hashes)).alias("hashes"))
    needed = F.ceil(F.size("shingles") * F.lit(min_share) - F.lit(1e-9)).cast("int")
    return cut.withColumn("needed", needed).select(
        "item_id", "width", "shingles", "needed", F.slice("hashes", F.lit(1), F.size("shingles") - F.col("needed") + 1).alias("smallest"))


def contained_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """One row per document and item it contains: ids, ``containment``, and the document's ``text_key``."""
    checkpoint_dir(docs.sparkSession)
    items = signatures(benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item_text")).distinct(), min_share)
    texts = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))

    searched = items.select("item_id", "width", F.xxhash64("shingles").alias("item_key"), F.explode("smallest").alias("hash")).checkpoint()
    widths = [r.width for r in searched.select("width").distinct().collect()] or [SHINGLE_WORDS]  # five at most
    cut = texts.select("id", "text_key", words(F.col("text")).alias("w"))
    hashes = cut.select("id", "text_key", F.explode(F.concat(*[shingle_hashes(F.col("w"), k) for k in widths])).alias("hash"))
    candidates = hashes.join(small(searched), "hash").select("id", "text_key", "item_id", "item_key", "width").distinct().checkpoint()

    # Copies of a document are verified once each; the shingles are made once per candidate document.
    wanted = candidates.withColumnsRenamed({"id": "c_id", "text_key": "c_key", "item_id": "c_item"})
    same_text = texts["id"].eqNullSafe(wanted["c_id"]) & (texts["text_key"] == wanted["c_key"])
    found = texts.join(small(wanted), same_text).select(
        "id", "text_key", "c_item", "item_key", shingle_texts(words(F.col("text")), F.col("width")).alias("own"))
    items = items.withColumn("i_key", F.xxhash64("shingles"))
    verified = found.join(items, found["c_item"].eqNullSafe(items["item_id"]) & (found["item_key"] == items["i_key"])).select(
        "id", "item_id", "text_key", "needed", F.size("shingles").alias("n"),
        F.size(F.array_intersect("shingles", "own")).alias("shared"))
    return verified.where("shared >= needed").select(
        F.col("id").alias(id_col), F.col("item_id").alias(item_id_col), (F.col("shared") / F.col("n")).alias("containment"),
        "text_key").distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """The rows of ``docs``, all columns, that contain no benchmark item."""
    found = contained_items(docs, benchmark, id_col, text_col, item_id_col, item_text_col, min_share)
    bad = found.select(F.col(id_col).alias("__id"), F.col("text_key").alias("__key")).distinct().checkpoint()
    tagged = docs.withColumn("__text_key", text_key(text_col))
    same = tagged[id_col].eqNullSafe(bad["__id"]) & (tagged["__text_key"] == bad["__key"])
    return tagged.join(small(bad), same, "left_anti").drop("__text_key")
