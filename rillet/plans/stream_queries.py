"""The streaming jobs as functions of (spark, root) -> DataFrame.

Each function streams a whole input table from ``root``, runs the job to the
end with its sink and checkpoint in fresh folders below the session's
checkpoint folder, and returns the sink's final content as a batch DataFrame.
Posts and car records are replayed in the order in which they arrived, and the
job resumes from its checkpoint for each piece.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import erasure, hashtags, words
from rillet.sources import files
from rillet.sources.keyed_table import KeyedTable
from rillet.sources.tables import SCHEMAS, read_table, table_path
from rillet.sources.workspace import new_folder
from rillet.streaming import jobs
from rillet.streaming.arrivals import land_by_arrival


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = new_folder(spark, purpose)
    return f"{base}/table", f"{base}/checkpoint"


#: Pieces in which a table is replayed.
PIECES = 2


def _replay(spark: SparkSession, root: str, name: str, arrival: str, run: Callable[[DataFrame], object]) -> object:
    """Run a job on a table as it arrived; returns what the last run returns."""
    folder, result = new_folder(spark, f"{name}-arrivals"), None
    for _ in land_by_arrival(read_table(spark, root, name), F.col(arrival), table_path(folder, name), PIECES):
        result = run(jobs.stream_table(spark, folder, name))
    return result


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    folders = _folders(spark, "stream-word-count")
    return _replay(spark, root, "posts", "ingested_at", lambda posts: jobs.stream_word_count(posts, *folders)).current()


def stream_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    folders = _folders(spark, "stream-hashtag-counts")
    return _replay(spark, root, "posts", "ingested_at", lambda posts: jobs.stream_hashtag_counts(posts, *folders)).current()


def stream_upsert_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    folders = _folders(spark, "stream-upsert-hashtags")
    return _replay(spark, root, "posts", "ingested_at", lambda posts: jobs.stream_upsert_hashtag_counts(posts, *folders)).current()


def stream_clean_posts(spark: SparkSession, root: str) -> DataFrame:
    folders = _folders(spark, "stream-clean-posts")
    _replay(spark, root, "posts", "ingested_at", lambda posts: jobs.stream_clean_posts(posts, *folders))
    return jobs.read_clean_posts(spark, folders[0]).drop("batch")


def stream_column_means(spark: SparkSession, root: str) -> DataFrame:
    target, checkpoint = _folders(spark, "stream-means")
    return jobs.stream_column_means(jobs.stream_table(spark, root, "readings"), target, checkpoint).current()


def stream_enrichment(spark: SparkSession, root: str) -> DataFrame:
    target, checkpoint = _folders(spark, "stream-enrichment")
    dim = read_table(spark, root, "attr_dim")
    _replay(spark, root, "car_facts", "received_at", lambda facts: jobs.stream_enrichment(facts, dim, target, checkpoint))
    return spark.read.schema("car STRING, attr_value STRING").parquet(target)


def stream_late_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Records in order of arrival; a part of the dimension follows each piece of them."""
    target, checkpoint = _folders(spark, "stream-late-dimension")
    folder = new_folder(spark, "attr_dim-arrivals")
    dim = read_table(spark, root, "attr_dim")
    order = F.pmod(F.xxhash64("attr_key", "attr_value"), F.lit(1000))
    parts = land_by_arrival(dim, order, table_path(folder, "attr_dim"), PIECES)

    def run(facts: DataFrame) -> None:
        next(parts, None)
        jobs.stream_late_dimension(facts, jobs.stream_table(spark, folder, "attr_dim"), target, checkpoint)

    _replay(spark, root, "car_facts", "received_at", run)
    return spark.read.schema("fact_id BIGINT, car STRING, attr_value STRING").parquet(target)


def stream_mandelbrot_points(spark: SparkSession, root: str) -> DataFrame:
    target, checkpoint = _folders(spark, "stream-mandelbrot")
    jobs.stream_mandelbrot_points(jobs.stream_table(spark, root, "plane_points"), target, checkpoint)
    return spark.read.schema("real DOUBLE, imag DOUBLE, mag DOUBLE").parquet(target)


def stream_template_sink(spark: SparkSession, root: str) -> DataFrame:
    target, checkpoint = _folders(spark, "stream-template")
    jobs.stream_template_sink(jobs.stream_table(spark, root, "word_tallies"), target, checkpoint)
    return files.read_csv(spark, target, "word STRING, count INT")


def stream_hashtag_windows(spark: SparkSession, root: str) -> DataFrame:
    target, checkpoint = _folders(spark, "stream-hashtag-windows")
    _replay(spark, root, "posts", "ingested_at", lambda posts: jobs.stream_hashtag_windows(posts, target, checkpoint))
    return spark.read.schema(
        "hashtag STRING, window_start TIMESTAMP, window_end TIMESTAMP, count BIGINT"
    ).parquet(target)


def stream_csv_means_ingest(spark: SparkSession, root: str) -> DataFrame:
    target, checkpoint = _folders(spark, "stream-csv-means")
    jobs.stream_csv_means_ingest(jobs.stream_table(spark, root, "reading_lines"), target, checkpoint)
    return jobs.read_csv_means(spark, target)


def word_count_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Counts of posts before the middle arrival time, then the rest merged in.

    The increment is merged twice on purpose; the second merge is recognised
    by its id and changes nothing.
    """
    posts = read_table(spark, root, "posts")
    bounds = posts.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    cutoff = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2 if bounds["lo"] is not None else None
    table = KeyedTable(spark, new_folder(spark, "word-count-upsert"), ["word"], jobs.WORD_COUNTS)
    return fold_increment(table, posts, cutoff).current()


def erase_busiest_author(spark: SparkSession, root: str) -> DataFrame:
    """Store posts and their hashtag counts, erase the author with the most posts from both, and return the counts."""
    given = read_table(spark, root, "posts")
    posts = KeyedTable(spark, new_folder(spark, "kept-posts"), ["author_id"], SCHEMAS["posts"])
    counts = KeyedTable(spark, new_folder(spark, "kept-hashtags"), ["hashtag"], jobs.HASHTAG_COUNTS)
    posts.replace_all(given, "all")
    counts.replace_all(hashtags.hashtag_counts(given), "all")
    busiest = given.groupBy("author_id").count().orderBy(F.desc("count"), "author_id").limit(1)
    erasure.erase_authors(posts, counts, busiest, "busiest author")
    return counts.current()


def fold_increment(table: KeyedTable, posts: DataFrame, cutoff) -> KeyedTable:
    """Existing counts of rows before ``cutoff``, then the increment from ``cutoff`` on."""
    before = posts.filter(F.col("ingested_at") < F.lit(cutoff)) if cutoff is not None else posts.limit(0)
    after = posts.filter(F.col("ingested_at") >= F.lit(cutoff)) if cutoff is not None else posts
    table.replace_all(words.word_count(before), "base")
    increment_id = f"ingested_at>={cutoff}"
    table.add_counts(words.word_count(after), "count", increment_id)
    table.add_counts(words.word_count(after), "count", increment_id)
    return table
