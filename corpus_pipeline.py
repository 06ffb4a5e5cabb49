"""From raw documents to token sequences for training, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with the same
columns; the last returns tokens. Every stage's result is stored before the next one reads
it, so a stopped run can go on from the last stored stage and no stage is computed twice.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``. The
tokenizer definition is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import bpe, jaccard, language, mixing, quality
from ordersight.llm.queries import MIX_WEIGHTS
from ordersight.session import setting
from ordersight.sources.outputs import materialize

MIN_LANGUAGE_SCORE = 0.5
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Send fewer documents to Python at a time, which needs less memory where they are long. Holds
    for what is stored inside the block."""
    return setting(spark, BATCH_ROWS, "1000")


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats."""
    kept = quality.judge_documents(docs).where("kept")
    text = F.col("clean_text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that is known, with the language found; those without any
    letter, or in no language by half a chance, go. Without a single document whose language is
    given there is nothing to learn from, which is an error."""
    if docs.where("lang is not null and text is not null").isEmpty() and not docs.isEmpty():
        raise ValueError("no document has a language (lang) to learn from")
    with small_batches(spark):
        model = language.train_language_model(docs)
        found = docs.withColumn("_found", language.identify(spark, F.col("text"), model))
        kept = found.where((F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= MIN_LANGUAGE_SCORE))
        return materialize(kept.withColumn("lang", F.col("_found.lang")).select(docs.columns), "identified")


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    with small_batches(spark):
        found = jaccard.similar_documents(docs, size=5, percent=80)
    first = found.where("doc_id = component_id").select("doc_id").distinct()
    one_each = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.unionByName(docs.where("doc_id is null"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn to the target weights, once for each time that they are read; where a
    source's budget ends inside a document, that document is still kept whole."""
    mixed = mixing.mix_documents(docs, MIX_WEIGHTS)
    return mixed.where("take_tokens > 0").select(*[F.col("document")[c].alias(c) for c in docs.columns])


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token sequence of every document."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = docs.select("doc_id", "lang", "source", bpe.encode(spark, F.col("text"), file).alias("tokens"))
    with small_batches(spark):
        return materialize(found, "encoded")


STAGES = [
    ("quality rules", quality_rules),
    ("language", language_id),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``{folder}/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
