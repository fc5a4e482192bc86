"""Structured Streaming versions of the jobs.

Each job reads a table as a stream (files in arrival order, see
:func:`stream_table`), keeps its progress in a checkpoint folder and writes
to a sink that survives restarts without losing or repeating rows:

* running counts use Spark's stateful aggregation (RocksDB state at scale) in
  ``update`` mode; every micro-batch's changed rows are merged into a
  :class:`~rillet.sources.keyed_table.KeyedTable` under the batch id;
* per-batch merges (``stream_upsert_hashtag_counts``) add each micro-batch's
  own counts into the keyed table, which is idempotent per batch id;
* row-wise jobs (enrichment, classification, the template filter) append to
  file sinks, whose metadata log makes each file visible exactly once;
* the sample-line ingest writes, per batch id, its bad lines and its
  mergeable partial sums, both overwritten when a batch is replayed.

``run_to_end`` drives a query with ``availableNow``: everything present is
processed, in as many micro-batches as the source limits ask for, and the
call returns after the last batch has committed.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rillet.functions.escape_time import classify
from rillet.functions.text import explode_tokens
from rillet.operators import enrichment, hashtags, stats, tallies
from rillet.operators.mandelbrot import inside
from rillet.sources import files
from rillet.sources.keyed_table import KeyedTable
from rillet.sources.tables import SCHEMAS, table_path

WORD_COUNTS = "word STRING, count BIGINT"
HASHTAG_COUNTS = "hashtag STRING, count BIGINT"
MEANS = "mean_col0 DOUBLE, mean_col1 DOUBLE"

#: Tasks that share the waiting records of one attr.
ATTR_SHARES = 8


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a stream, files taken oldest first.

    A table stored as a folder of part files streams that folder; a table
    stored as a single file streams its parent folder filtered to that file.
    """
    path = table_path(root, name)
    stored = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if len(stored) == 1 and os.path.basename(stored[0]) == os.path.basename(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- running counts --------------------------------------------------------

def _stream_id(batch: DataFrame) -> str:
    """The id of the running stream; it is kept in the checkpoint and so survives restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _publish_rows(table: KeyedTable):
    def publish(batch: DataFrame, batch_id: int) -> None:
        stream = _stream_id(batch)
        if table.written_by_others(stream):
            raise ValueError(f"{table.path} holds the running totals of another stream; use its checkpoint or a new target.")
        table.replace_rows(batch, f"{stream}-{batch_id}")

    return publish


def running_word_counts(posts: DataFrame) -> DataFrame:
    return explode_tokens(posts, "line", "word").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_hashtag_counts(posts: DataFrame) -> DataFrame:
    return hashtags.hashtag_tokens(posts, "line").groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def stream_word_count(posts: DataFrame, target: str, checkpoint: str) -> KeyedTable:
    """Keep ``target`` equal to the word counts of every post read so far."""
    table = KeyedTable(posts.sparkSession, target, ["word"], WORD_COUNTS)
    writer = running_word_counts(posts).writeStream.outputMode("update").foreachBatch(_publish_rows(table))
    run_to_end(writer, checkpoint)
    return table


def stream_hashtag_counts(posts: DataFrame, target: str, checkpoint: str) -> KeyedTable:
    """Keep ``target`` equal to the hashtag counts of every post read so far."""
    table = KeyedTable(posts.sparkSession, target, ["hashtag"], HASHTAG_COUNTS)
    writer = running_hashtag_counts(posts).writeStream.outputMode("update").foreachBatch(_publish_rows(table))
    run_to_end(writer, checkpoint)
    return table


def stream_upsert_hashtag_counts(posts: DataFrame, target: str, checkpoint: str) -> KeyedTable:
    """Merge each micro-batch's own hashtag counts into ``target`` by hashtag."""
    table = KeyedTable(posts.sparkSession, target, ["hashtag"], HASHTAG_COUNTS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = hashtags.hashtag_counts(batch)
        table.add_counts(counts, "count", f"{_stream_id(batch)}-{batch_id}")

    run_to_end(posts.writeStream.foreachBatch(merge), checkpoint)
    return table


def stream_column_means(readings: DataFrame, target: str, checkpoint: str) -> KeyedTable:
    """Publish the running means of col0 and col1 after every micro-batch."""
    table = KeyedTable(readings.sparkSession, target, [], MEANS)
    sums = readings.agg(
        F.sum("col0").alias("s0"), F.count("col0").alias("n0"),
        F.sum("col1").alias("s1"), F.count("col1").alias("n1"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        means = batch.select(
            (F.col("s0") / F.col("n0")).alias("mean_col0"), (F.col("s1") / F.col("n1")).alias("mean_col1")
        )
        table.replace_all(means, f"{_stream_id(batch)}-{batch_id}")

    run_to_end(sums.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return table


def stream_clean_posts(posts: DataFrame, target: str, checkpoint: str) -> None:
    """Add each post to ``target`` once, however often and late it is delivered.

    A micro-batch writes the posts that no other batch has written, in a
    partition of its own, so a repeated batch replaces what it wrote before.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        name = f"{_stream_id(batch)}-{batch_id}"
        fresh = batch.dropDuplicates(["post_id"])
        known = read_clean_posts(batch.sparkSession, target)
        if known is not None:
            fresh = fresh.join(known.filter(F.col("batch") != name), "post_id", "left_anti")
        fresh.select(batch.columns).write.mode("overwrite").parquet(os.path.join(target, f"batch={name}"))

    run_to_end(posts.writeStream.foreachBatch(add), checkpoint)


def read_clean_posts(spark: SparkSession, target: str) -> DataFrame | None:
    """The posts of a :func:`stream_clean_posts` target, with the ``batch`` of each; None before the first."""
    try:
        return spark.read.schema(f"{SCHEMAS['posts']}, batch STRING").parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# ---- row-wise jobs with file sinks -----------------------------------------

def stream_enrichment(facts: DataFrame, dim: DataFrame, target: str, checkpoint: str) -> None:
    """Append (car, attr_value) for every fact line as it arrives."""
    enriched = enrichment.json_enrichment(facts, dim)
    run_to_end(enriched.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def stream_late_dimension(facts: DataFrame, dim: DataFrame, target: str, checkpoint: str) -> None:
    """Append (fact_id, car, attr_value) for every fact line, also if its dimension row arrives after it.

    Both tables are streams and both are kept as state, as a further dimension
    row may match any earlier record.  The records of one attr are dealt to
    several shares, each of which gets every dimension row, so that no task
    holds all records of a frequent value.
    """
    records = enrichment.valid_records(facts).filter(F.col("attr").isNotNull()).select(
        "fact_id", "car", "attr", F.pmod(F.xxhash64("fact_id"), F.lit(ATTR_SHARES)).alias("share")
    )
    shares = F.explode(F.sequence(F.lit(0), F.lit(ATTR_SHARES - 1)).cast("array<bigint>"))
    keys = dim.filter(F.col("attr_key").isNotNull()).select("attr_key", "attr_value", shares.alias("part"))
    # A run without new dimension rows takes every column for nullable, and the kept state must agree.
    keys = keys.withColumn("part", F.nullif("part", F.lit(-1)))
    joined = records.join(keys, (F.col("attr") == F.col("attr_key")) & (F.col("share") == F.col("part")))
    writer = joined.select("fact_id", "car", "attr_value").writeStream.format("parquet").option("path", target)
    run_to_end(writer.outputMode("append"), checkpoint)


def stream_mandelbrot_points(points: DataFrame, target: str, checkpoint: str) -> None:
    """Append (real, imag, mag) for every arriving point inside the set."""
    accepted = inside(classify(points.select("real_part", "imag_part"))).select(
        F.col("real_part").alias("real"), F.col("imag_part").alias("imag"), "mag"
    )
    run_to_end(accepted.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def stream_template_sink(tally_rows: DataFrame, target: str, checkpoint: str) -> None:
    """Append the (word, count) rows with count above one to a CSV folder."""
    kept = tallies.keep_counted(tally_rows)
    writer = kept.writeStream.format("csv").options(**files.CSV_WRITE_OPTIONS).option("path", target)
    run_to_end(writer.outputMode("append"), checkpoint)


def stream_hashtag_windows(
    posts: DataFrame, target: str, checkpoint: str, lateness: str = "2 hours"
) -> None:
    """Hourly hashtag counts by event time; rows later than ``lateness`` are dropped.

    Each window is appended once, when the watermark (latest posting time
    seen minus ``lateness``) passes its end; its state is then released.
    """
    tags = hashtags.hashtag_tokens(posts.withWatermark("posted_at", lateness), "line", "posted_at")
    counts = (
        tags.groupBy(F.window("posted_at", "1 hour").alias("w"), "hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("hashtag", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )
    run_to_end(counts.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def stream_csv_means_ingest(lines: DataFrame, target: str, checkpoint: str) -> None:
    """Quarantine bad sample lines and keep mergeable sums of the good ones.

    ``target/quarantine`` receives the bad lines and ``target/partials`` one
    row of sums per micro-batch, each under the ids of stream and batch; see
    :func:`read_csv_means`.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        name = f"{_stream_id(batch)}-{batch_id}"
        parsed = stats.split_sample_lines(batch).persist()
        try:
            parsed.filter(~F.col("good")).select("line_id", "file_name", "line").write.mode("overwrite").parquet(
                os.path.join(target, "quarantine", f"batch={name}")
            )
            stats.sample_line_partials(parsed).write.mode("overwrite").parquet(
                os.path.join(target, "partials", f"batch={name}")
            )
        finally:
            parsed.unpersist()

    run_to_end(lines.writeStream.foreachBatch(ingest), checkpoint)


def read_csv_means(spark: SparkSession, target: str) -> DataFrame:
    """The published means of a :func:`stream_csv_means_ingest` target."""
    return stats.finish_sample_means(spark.read.parquet(os.path.join(target, "partials")).drop("batch"))


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target, "quarantine")).drop("batch")
