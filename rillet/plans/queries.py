"""Every query of the library as a function of (spark, root) -> DataFrame.

``root`` is a folder holding the input tables as ``<name>.parquet`` (see
:mod:`rillet.sources.tables`).  Each function reads the tables it needs with
their declared schemas and returns the lazy result; nothing is collected.
Queries whose purpose is a file round trip or a report write their folder
below the session's checkpoint folder and return what reads back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import asof, enrichment, hashtags, histories, levels, mandelbrot, stats, summaries, tallies, topics, udfs, words
from rillet.sources import files
from rillet.sources.tables import read_table
from rillet.sources.workspace import new_folder, stored


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


# ---- words -----------------------------------------------------------------

def word_count(spark: SparkSession, root: str) -> DataFrame:
    return words.word_count(_posts(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return words.tokenize(_posts(spark, root))


def word_count_by_lang(spark: SparkSession, root: str) -> DataFrame:
    return words.word_count_by_lang(_posts(spark, root))


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return words.vocabulary_size(_posts(spark, root))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return words.approx_distinct_words(_posts(spark, root))


def tokens_by_table_function(spark: SparkSession, root: str) -> DataFrame:
    return udfs.apply_table_function(_posts(spark, root))


def word_count_report(spark: SparkSession, root: str) -> DataFrame:
    counts = words.word_count(_posts(spark, root))
    return _text_round_trip(spark, words_report_lines(counts), "word-report")


def words_report_lines(counts: DataFrame) -> DataFrame:
    """'Count: <count> Word: <word>' per counted word."""
    return counts.select(
        F.concat(F.lit("Count: "), F.col("count").cast("string"), F.lit(" Word: "), "word").alias("line")
    )


# ---- hashtags --------------------------------------------------------------

def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_counts(_posts(spark, root))


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.top_hashtags(_posts(spark, root))


def hashtag_author_reach(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_author_reach(_posts(spark, root))


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_cooccurrence(_posts(spark, root))


def approx_heavy_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.approx_heavy_hashtags(_posts(spark, root))


def hourly_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hourly_hashtag_counts(_posts(spark, root))


def rising_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.rising_hashtags(_posts(spark, root))


def related_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.related_hashtags(_posts(spark, root))


def author_hashtag_spread(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.author_hashtag_spread(_posts(spark, root))


def late_arrival_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.late_arrival_hashtags(_posts(spark, root))


def hashtag_report(spark: SparkSession, root: str) -> DataFrame:
    counts = hashtags.hashtag_counts(_posts(spark, root))
    lines = counts.select(F.concat(F.col("count").cast("string"), F.lit(","), "hashtag").alias("line"))
    return _text_round_trip(spark, lines, "hashtag-report")


# ---- posts activity --------------------------------------------------------


def active_authors(spark: SparkSession, root: str) -> DataFrame:
    """Store hourly summaries of all posts and answer every period from them."""
    folder = new_folder(spark, "post-summaries")
    summaries.add_summaries(_posts(spark, root), folder, "all")
    return summaries.active_authors(spark.read.schema(summaries.SUMMARIES).parquet(folder))


def frequent_hashtag_sets(spark: SparkSession, root: str) -> DataFrame:
    return topics.frequent_hashtag_sets(_posts(spark, root))


def hashtag_topics(spark: SparkSession, root: str) -> DataFrame:
    return topics.hashtag_topics(_posts(spark, root))


def post_readings(spark: SparkSession, root: str) -> DataFrame:
    return asof.post_readings(_posts(spark, root), _readings(spark, root))


# ---- car records -----------------------------------------------------------

def _facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_facts")


def _dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "attr_dim")


def json_extract(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.json_extract(_facts(spark, root))


def struct_fields(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.struct_fields(_facts(spark, root))


def dimension_join(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.dimension_join(_facts(spark, root), _dim(spark, root))


def json_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.json_enrichment(_facts(spark, root), _dim(spark, root))


def unmatched_facts(spark: SparkSession, root: str) -> DataFrame:
    rows = enrichment.unmatched_facts(_facts(spark, root), _dim(spark, root))
    return _parquet_round_trip(spark, rows, "unmatched-facts")


def malformed_json_quarantine(spark: SparkSession, root: str) -> DataFrame:
    rows = enrichment.malformed_json(_facts(spark, root))
    return _parquet_round_trip(spark, rows, "malformed-json")


def attr_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.attr_value_counts(_facts(spark, root), _dim(spark, root))


def json_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.json_key_profile(_facts(spark, root))


def source_file_quality(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.source_file_quality(_facts(spark, root), _dim(spark, root))


def attr_key_repairs(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.attr_key_repairs(_facts(spark, root), _dim(spark, root))


def car_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history of each car's attr."""
    return stored(histories.car_attribute_history(_facts(spark, root)), "car-history")


def file_enrichment(spark: SparkSession, root: str, delimiter: str = "|") -> DataFrame:
    """The enrichment job on files: JSON lines as text, dimension and result as delimited text."""
    lines, keys, result = (new_folder(spark, f"enrichment-{part}") for part in ("lines", "keys", "result"))
    files.write_text(_facts(spark, root), "json_line", lines)
    files.write_csv(_dim(spark, root), keys, delimiter=delimiter)
    enrich_files(spark, lines, keys, result, delimiter)
    return files.read_csv(spark, result, "car STRING, attr_value STRING", delimiter)


def enrich_files(spark: SparkSession, lines: str, keys: str, output: str, delimiter: str = ",") -> None:
    """Read JSON lines from folder ``lines`` and the dimension from ``keys``; write (car, attr_value) to ``output``."""
    dim = files.read_csv(spark, keys, "attr_key STRING, attr_value STRING", delimiter)
    files.write_csv(enrichment.json_enrichment(files.read_json_lines(spark, lines), dim), output, delimiter=delimiter)


def enrichment_report(spark: SparkSession, root: str) -> DataFrame:
    enriched = enrichment.json_enrichment(_facts(spark, root), _dim(spark, root))
    return _text_round_trip(spark, enrichment.enrichment_lines(enriched), "enrichment-report")


def parse_by_row_function(spark: SparkSession, root: str) -> DataFrame:
    return udfs.parse_with_row_function(_facts(spark, root))


def json_lines_round_trip(spark: SparkSession, root: str) -> DataFrame:
    path = new_folder(spark, "json-lines")
    files.write_text(_facts(spark, root), "json_line", path)
    return files.read_json_lines(spark, path)


# ---- readings --------------------------------------------------------------

def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def column_means(spark: SparkSession, root: str) -> DataFrame:
    return stats.column_means(_readings(spark, root))


def exact_column_means(spark: SparkSession, root: str) -> DataFrame:
    return stats.exact_column_means(_readings(spark, root))


def means_by_batch(spark: SparkSession, root: str) -> DataFrame:
    return stats.means_by_batch(_readings(spark, root))


def reading_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.reading_stats(_readings(spark, root))


def reading_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.reading_quantiles(_readings(spark, root))


def batch_drift(spark: SparkSession, root: str) -> DataFrame:
    return stats.batch_drift(_readings(spark, root))


def reading_timeline(spark: SparkSession, root: str) -> DataFrame:
    return stats.reading_timeline(_readings(spark, root))


def reading_levels(spark: SparkSession, root: str) -> DataFrame:
    return levels.reading_levels(_readings(spark, root))


def means_report(spark: SparkSession, root: str) -> DataFrame:
    return _text_round_trip(spark, stats.means_report(_readings(spark, root)), "means-report")


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    path = new_folder(spark, "readings-csv")
    files.write_csv(_readings(spark, root).select("col0", "col1"), path)
    return files.read_csv(spark, path, "col0 DOUBLE, col1 DOUBLE")


def csv_means_ingest(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Means of the good sample lines; the bad ones are written to ``quarantine``, a new folder."""
    lines = read_table(spark, root, "reading_lines")
    stats.bad_sample_lines(lines).write.parquet(quarantine or new_folder(spark, "bad-sample-lines"))
    return stats.csv_means_ingest(lines)


# ---- complex plane ---------------------------------------------------------

def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plane_points")


def _specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_specs")


def escape_time(spark: SparkSession, root: str) -> DataFrame:
    return mandelbrot.escape_time(_points(spark, root))


def mandelbrot_points(spark: SparkSession, root: str) -> DataFrame:
    return mandelbrot.mandelbrot_points(_points(spark, root))


def escape_step_histogram(spark: SparkSession, root: str) -> DataFrame:
    return mandelbrot.escape_step_histogram(_points(spark, root))


def kept_share_by_request(spark: SparkSession, root: str) -> DataFrame:
    return mandelbrot.kept_share_by_request(_points(spark, root))


def generate_grid(spark: SparkSession, root: str) -> DataFrame:
    return mandelbrot.generate_grid(_specs(spark, root))


def grid_mandelbrot(spark: SparkSession, root: str) -> DataFrame:
    return mandelbrot.grid_mandelbrot(_specs(spark, root))


def mandelbrot_grid_summary(spark: SparkSession, root: str) -> DataFrame:
    return mandelbrot.mandelbrot_grid_summary(_specs(spark, root))


def mandelbrot_picture(spark: SparkSession, root: str) -> DataFrame:
    return mandelbrot.mandelbrot_picture(_specs(spark, root))


def mandelbrot_report(spark: SparkSession, root: str) -> DataFrame:
    accepted = mandelbrot.mandelbrot_points(_points(spark, root))
    return _text_round_trip(spark, mandelbrot.point_report_lines(accepted), "mandelbrot-report")


def classify_by_row_function(spark: SparkSession, root: str) -> DataFrame:
    return udfs.classify_with_row_function(_points(spark, root))


# ---- (word, count) tallies -------------------------------------------------

def _tallies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_tallies")


def template_filter_job(spark: SparkSession, root: str) -> DataFrame:
    path = new_folder(spark, "template-sink")
    files.write_csv(tallies.keep_counted(_tallies(spark, root)), path)
    return files.read_csv(spark, path, "word STRING, count INT")


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    return tallies.project_rename(_tallies(spark, root))


def sql_upper_filter(spark: SparkSession, root: str) -> DataFrame:
    return tallies.sql_upper_filter(spark, _tallies(spark, root))


def tally_totals(spark: SparkSession, root: str) -> DataFrame:
    return tallies.tally_totals(_tallies(spark, root))


def named_csv_table(spark: SparkSession, root: str, name: str = "word_tallies_csv") -> DataFrame:
    path = new_folder(spark, "tallies-csv")
    files.write_csv(_tallies(spark, root), path)
    files.register_csv_table(spark, name, path, "word STRING, count INT")
    return spark.table(name)


def append_to_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    path = new_folder(spark, "tallies-sink")
    files.write_csv(_tallies(spark, root).limit(0), path)
    files.append_csv(tallies.keep_counted(_tallies(spark, root)), path)
    return files.read_csv(spark, path, "word STRING, count INT")


# ---- text folders ----------------------------------------------------------

def text_round_trip(spark: SparkSession, root: str) -> DataFrame:
    path = new_folder(spark, "post-lines")
    files.write_text(_posts(spark, root), "line", path)
    return files.read_text(spark, path, "line")


def _text_round_trip(spark: SparkSession, lines: DataFrame, purpose: str) -> DataFrame:
    path = new_folder(spark, purpose)
    files.write_text(lines, "line", path)
    return files.read_text(spark, path, "line")


def _parquet_round_trip(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    path = new_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
