"""Prepares the documents of a data folder for training: filter, de-duplicate, decontaminate, tokenise.

Each stage takes (spark, docs, data_dir), works on every document that the stage
before it kept, and returns the documents it keeps with their own columns; the
last returns token digests. Stages are written to the shared folder one by one,
so a failed run needs only its last stage again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm import exact_dedup, jobs, language_id, simhash
from depotline.llm.decontamination import without_contaminated
from depotline.session import fresh_path

# Texts that a Python worker is handed at once. Workers outlive a stage, and so does the memory they have taken.
TEXTS_AT_ONCE = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _hand_out_few_texts(spark: SparkSession) -> None:
    """Stages return before Spark runs them, so the setting stays until ``run`` or the caller restores it."""
    spark.conf.set(_BATCH_SETTING, TEXTS_AT_ONCE)


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language; keep all if no document is labelled with its language.

    How sure the language is doesn't count: short texts and related languages are never clear.
    """
    _hand_out_few_texts(spark)
    models = language_id.learn_languages(docs, jobs.multilingual_ranks())
    if not models.languages:
        return docs
    return language_id.with_language(docs, models).where(F.col("lang_pred") != language_id.NO_LANGUAGE).select(*docs.columns)


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    _hand_out_few_texts(spark)
    return exact_dedup.without_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    _hand_out_few_texts(spark)
    return simhash.without_near_copies(docs, shingle_words=4, max_bits=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat 10 words in a row of a benchmark item."""
    _hand_out_few_texts(spark)
    return without_contaminated(docs, jobs.benchmark(spark, data_dir), width=10)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    _hand_out_few_texts(spark)
    return jobs.token_digests(docs.select("doc_id", "text"))


STAGES = [
    ("language", keep_known_language),
    ("exact copies", keep_one_of_each_text),
    ("near copies", keep_one_of_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = jobs.documents(spark, data_dir)
    usual = spark.conf.get(_BATCH_SETTING)
    try:
        for name, stage in STAGES:
            path = fresh_path(spark, name.replace(" ", "-"))
            stage(spark, docs, data_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, usual)
    return docs
