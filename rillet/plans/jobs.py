"""Batch jobs: read the input tables from one location, write results to another.

``run_job(spark, name, input_dir, output_dir)`` runs query ``name`` of
:mod:`rillet.plans.queries` over the tables in ``input_dir`` (each read with
its declared schema) and writes the result as a Parquet table to
``output_dir/<name>`` (a headerless CSV folder for the template jobs, a text
folder for the reports).  ``run_stream`` runs a streaming job from an input
table to a target that it keeps current; the next run with the same checkpoint
takes in what was added since.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from rillet.plans import queries
from rillet.sources import files
from rillet.sources.tables import read_table
from rillet.streaming import jobs as streams

# Jobs whose result is a CSV folder or a text report rather than a table.
CSV_JOBS = {"template_filter_job", "append_to_csv_sink", "named_csv_table", "csv_round_trip", "file_enrichment"}
TEXT_JOBS = {"word_count_report", "hashtag_report", "enrichment_report", "mandelbrot_report", "means_report"}

# Streaming jobs and the table that each reads.
STREAMS = {
    "stream_word_count": "posts",
    "stream_hashtag_counts": "posts",
    "stream_upsert_hashtag_counts": "posts",
    "stream_hashtag_windows": "posts",
    "stream_clean_posts": "posts",
    "stream_column_means": "readings",
    "stream_csv_means_ingest": "reading_lines",
    "stream_mandelbrot_points": "plane_points",
    "stream_template_sink": "word_tallies",
    "stream_enrichment": "car_facts",
    "stream_late_dimension": "car_facts",
}


def run_stream(spark: SparkSession, name: str, input_dir: str, target: str, checkpoint: str) -> None:
    """Bring ``target`` up to date with the input table of streaming job ``name``."""
    rows = streams.stream_table(spark, input_dir, STREAMS[name])
    readers = {"stream_enrichment": read_table, "stream_late_dimension": streams.stream_table}
    dimension = [readers[name](spark, input_dir, "attr_dim")] if name in readers else []
    getattr(streams, name)(rows, *dimension, target, checkpoint)


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in vars(queries).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == queries.__name__
        and fn.__code__.co_varnames[:2] == ("spark", "root")
    )


def run_job(spark: SparkSession, name: str, input_dir: str, output_dir: str, mode: str = "errorifexists") -> str:
    """Run one query and write its result table; returns the output path.

    The bad lines of ``csv_means_ingest`` go to a table beside its result.
    """
    if name not in available_jobs():
        raise ValueError(f"unknown job {name!r}; choose one of {', '.join(available_jobs())}")
    beside = {"quarantine": os.path.join(output_dir, f"{name}_quarantine")} if name == "csv_means_ingest" else {}
    result = getattr(queries, name)(spark, input_dir, **beside)
    path = os.path.join(output_dir, name)
    if name in CSV_JOBS:
        files.write_csv(result, path, mode=mode)
    elif name in TEXT_JOBS:
        files.write_text(result, "line", path, mode=mode)
    else:
        result.write.mode(mode).parquet(path)
    return path
