"""The operators over whole tables: each function takes (spark, folder) and returns the
full result for the table ``{folder}/{name}.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import bpe, embeddings, jaccard, language, lexical, mixing, quality, repeats, sharding, urls, warc
from ordersight.sources.outputs import materialize, shared_work_dir

#: Long texts are scarce and English is plentiful: read more of the one, less of the other.
MIX_WEIGHTS = {"long_read": 2.0, "note": 0.5, "note/en": 2.0, "article/en": 2.0, "long_read/en": 2.0}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and verdict by the quality rules."""
    judged = quality.judge_documents(_read(spark, folder, "documents"))
    return judged.select(
        F.col("document.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_shared_words",
        "base_failed",
        "kept",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards, and in 41."""
    return sharding.assign_shards(_read(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to the target weights, as many tokens as the table has."""
    mixed = mixing.mix_documents(_read(spark, folder, "documents"), MIX_WEIGHTS)
    return mixed.select(
        F.col("document.doc_id").alias("doc_id"),
        "epoch",
        "domain",
        F.col("document.lang").alias("lang"),
        F.col("document.source").alias("source"),
        "take_tokens",
    )


#: Two domains are taken or left but for one part of each.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by its URL."""
    judged = urls.judge_urls(_read(spark, folder, "pages"), URL_RULES)
    return judged.select(F.col("row.page_id").alias("page_id"), "host", "path", "rule", "verdict", "score")


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _read(spark, folder, "documents").select("doc_id", bpe.round_trip(spark, F.col("text"), file).alias("found"))
    return docs.select(
        "doc_id",
        F.col("found.n").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language. A third of the documents, by id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = _read(spark, folder, "documents").withColumn("held_out", held_out)
    model = language.train_language_model(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.identify(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and component at a cosine of 0.9."""
    return embeddings.similar_vectors(_read(spark, folder, "embeddings"), threshold=0.9)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from archives that hold each payload once."""
    records = warc.page_records(_read(spark, folder, "pages"))
    archives = materialize(warc.write_archives(records, shared_work_dir(spark, "archives"), "2024-01-01T00:00:00Z"), "archive-list")
    number = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return warc.read_archives(archives).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component at nine tenths of three-word shingles in common."""
    return jaccard.similar_documents(_read(spark, folder, "documents"), size=3, percent=90)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of 35 words that occur again, and a digest of
    what is left without them."""
    left = repeats.remove_repeats(_read(spark, folder, "documents"), size=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.rank_documents(_read(spark, folder, "benchmark"), _read(spark, folder, "documents"))
