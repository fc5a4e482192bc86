"""Prepare a document table for training a language model.

Each stage takes the documents that the one before it kept and returns those
that it keeps, so every decision takes effect.  The last stage returns token
ids.  Results are written between stages: a lost executor never costs more
than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import bpe, decontamination, near_duplicates, personal_data, quality
from rillet.llm.queries import LEAST_SCORE, quality_model
from rillet.sources.tables import table_path
from rillet.sources.workspace import stored


def _recounted(docs: DataFrame) -> DataFrame:
    """Let ``n_chars`` follow a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    model = quality_model(quality.features(docs.join(labels.select("doc_id"), "doc_id", "left_semi")), labels)
    return quality.keep_good(docs, model, LEAST_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages of the benchmark out of the texts."""
    return _recounted(decontamination.remove_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _recounted(personal_data.redact(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text that is left."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", redact_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
