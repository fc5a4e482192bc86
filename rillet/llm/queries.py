"""The corpus operators applied to whole tables, each returning a digest of its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import bpe, chat_format, decontamination, near_duplicates, neighbours, personal_data, quality, search, sharding, suffix_tree, token_store, toxicity
from rillet.llm.folds import fold
from rillet.sources.tables import table_path
from rillet.sources.workspace import new_folder, stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def mixture_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents in 40 shards that each hold the mixture of sources."""
    placed = sharding.assign_shards(_table(spark, root, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Find the benchmark passages in all documents."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find the personal data in all documents."""
    found = personal_data.personal_spans(_table(spark, root, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as bigint) as n_{k}") for i, k in enumerate(personal_data.KINDS)]
    every = F.array_sort(F.concat("base", "added"))
    base = F.sha2(personal_data.spans_text(F.col("base")).cast("binary"), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), personal_data.spans_text(every).alias("spans"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to indexed binary shards and read them back by key."""
    docs = _table(spark, root, "documents")
    store = token_store.write_store(docs, new_folder(spark, "tokens"), _tokenizer("byte_bpe_50k.json"))
    ids = token_store.read_ids(store, docs.select(F.col("doc_id").alias("key")))
    return ids.select(F.col("key").alias("doc_id"), "start", F.col("n").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def word_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents with the word-level vocabulary."""
    return bpe.round_trip(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Search the 20 nearest of every twentieth vector among all vectors."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


#: A document counts as label 1 from this score on.
LEAST_SCORE = 0.3


def _labels(spark: SparkSession, root: str, column: str) -> DataFrame:
    return _table(spark, root, "labels").select("doc_id", F.col(column).alias("label"))


def quality_model(features: DataFrame, labels: DataFrame) -> quality.Discriminant:
    """Fit the quality classifier on the labelled documents outside the held-out fold."""
    return quality.fit(features.where(fold("doc_id", 5) != 0).join(labels, "doc_id"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of all documents; a fifth of the labels is held out."""
    features = quality.features(_table(spark, root, "documents"))
    scored = quality.score(features, quality_model(features, _labels(spark, root, "quality")))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the toxicity of all documents and give the offending words; a quarter of the labels is held out."""
    docs = _table(spark, root, "documents")
    field = toxicity.train(docs, _labels(spark, root, "toxic").where(fold("doc_id", 4) != 2))
    tagged = toxicity.tag(docs, field)
    return tagged.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"), "spans")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a language model; a tenth of them is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text", (fold("doc_id", 10) == 0).alias("held_out"))
    return suffix_tree.score_texts(docs, docs.where("not held_out"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that are near duplicates, directly or through others."""
    groups = near_duplicates.duplicate_groups(_table(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Write conversations as training text and return checksums of what reads back."""
    return chat_format.digests(stored(chat_format.format_chats(chat_format.turns_of_table(records)), "chats"))
