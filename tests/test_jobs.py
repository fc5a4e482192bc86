"""Batch jobs write their result to the output location in the expected format."""

from __future__ import annotations

import os

from conftest import bag
from rillet.plans import queries as q
from rillet.plans.jobs import available_jobs, run_job
from rillet.sources import files


def test_jobs_write_tables_csv_and_text(spark, odd, scratch):
    assert {"word_count", "template_filter_job", "json_enrichment", "grid_mandelbrot"} <= set(available_jobs())
    path = run_job(spark, "word_count", odd, scratch)
    assert bag(spark.read.parquet(path).collect()) == bag(q.word_count(spark, odd).collect())
    path = run_job(spark, "template_filter_job", odd, scratch)
    back = files.read_csv(spark, path, "word STRING, count INT")
    assert bag(back.collect()) == bag(spark.read.parquet(f"{odd}/word_tallies.parquet").filter("count > 1").collect())
    path = run_job(spark, "hashtag_report", odd, scratch)
    assert os.path.isdir(path)
    assert files.read_text(spark, path).count() == q.hashtag_counts(spark, odd).count()
