"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    language,
    language_model,
    personal_data,
    repeated_text,
    simhash,
    token_counts,
    warc,
)
from workplan.session import fresh_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(folds: int, held_out: int) -> Column:
    """Whether a document belongs to the held-out fold, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    found = bpe.encode_texts(read(spark, data_dir, "documents"), bpe.read_tokenizer())
    return found.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that the archives hold."""
    folder = fresh_dir(spark, "warc")
    warc.write_archive(read(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents")).drop("text_key")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs, held_out = read(spark, data_dir, "documents"), fold(4, 2)
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those found as written."""
    found = personal_data.personal_data(read(spark, data_dir, "documents"))
    joined = "array_join(transform({0}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(joined.format("filter(spans, x -> x.plain)")), 256).alias("base_sha256"),
                        F.expr(joined.format("spans")).alias("spans"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.token_counts(read(spark, data_dir, "documents"), token_counts.read_pieces())


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontaminate.contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")).drop("text_key")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus; a seventh of the documents is held out."""
    held_out = fold(7, 2)
    docs = read(spark, data_dir, "documents")
    found = language_model.score_texts(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    return simhash.near_duplicates(read(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without text that stands earlier in the corpus."""
    found = repeated_text.remove_repeated(read(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
