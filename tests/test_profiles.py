"""Profiles of posts, readings and car files equal their SQL or another query, odd rows included."""

from __future__ import annotations

import os

import pytest

from conftest import bag, duck
from rillet.operators import asof, enrichment, hashtags, mandelbrot, stats, topics
from rillet.plans import queries as q
from rillet.plans.jobs import run_job, run_stream
from rillet.sources.tables import SCHEMAS
from rillet.streaming import jobs

SQL = {
    q.related_hashtags: hashtags.RELATED_HASHTAGS_SQL,
    q.hashtag_cooccurrence: hashtags.HASHTAG_COOCCURRENCE_SQL,
    q.rising_hashtags: hashtags.RISING_HASHTAGS_SQL,
    q.author_hashtag_spread: hashtags.AUTHOR_HASHTAG_SPREAD_SQL,
    q.late_arrival_hashtags: hashtags.LATE_ARRIVAL_HASHTAGS_SQL,
    q.batch_drift: stats.BATCH_DRIFT_SQL,
    q.reading_timeline: stats.READING_TIMELINE_SQL,
    q.hashtag_topics: topics.HASHTAG_TOPICS_SQL,
    q.post_readings: asof.POST_READINGS_SQL,
}


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
def test_equals_sql(spark, odd, query):
    got = query(spark, odd)
    want = duck(odd).execute(SQL[query])
    assert got.columns == [c[0] for c in want.description]
    assert bag(got.collect(), 11) == bag(want.fetchall(), 11)


def test_file_faults_add_up(spark, odd):
    rows = q.source_file_quality(spark, odd).collect()
    assert sum(r.rows for r in rows) == spark.read.parquet(f"{odd}/car_facts.parquet").count()
    assert sum(r.malformed for r in rows) == q.malformed_json_quarantine(spark, odd).count()
    assert sum(r.unmatched for r in rows) == q.unmatched_facts(spark, odd).count()


def test_repairs_suggest_the_shortest_key_of_the_same_number(spark):
    lines = ['{"attr": "07"}', '{"attr": 7.0}', '{"attr": "000"}', '{"attr": " 8"}', '{"attr": "x"}', '{"attr": "x"}', '{"attr": null}', "{}", '{"attr": 7}', "["]
    facts = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "fact_id BIGINT, json_line STRING")
    dim = spark.createDataFrame([("7",), (" 7",), ("0.0",), ("00",), ("8 ",), (None,), ("y",)], "attr_key STRING").selectExpr("attr_key", "'v' AS attr_value")
    got = {tuple(r) for r in enrichment.attr_key_repairs(facts, dim).collect()}
    assert got == {("07", 1, "7"), ("7.0", 1, "7"), ("000", 1, "00"), (" 8", 1, "8 "), ("x", 2, None), ("", 1, None)}


def test_picture_shows_the_points_inside(spark):
    specs = spark.createDataFrame([(1, 50, -2.0, 2.0, -1.0, 1.0), (2, 1, 0.0, 9.0, 0.0, 9.0), (3, 5, None, 1.0, 0.0, 1.0)], SCHEMAS["grid_specs"])
    lines = mandelbrot.mandelbrot_picture(specs).collect()
    drawn = [r.text for r in lines if r.grid_id == 1]
    assert [len(text) for text in drawn] == [50] * 50 and "".join(drawn).count("*") == 460
    assert [tuple(r) for r in lines if r.grid_id != 1] == [(2, 0, "*")]


@pytest.mark.parametrize("delimiter", ["|", ",", "\t"])
def test_enrichment_of_files_equals_that_of_tables(spark, odd, delimiter):
    assert bag(q.file_enrichment(spark, odd, delimiter).collect()) == bag(q.json_enrichment(spark, odd).collect())


def test_bad_sample_lines_are_written_beside_the_means(spark, odd, scratch):
    means = spark.read.parquet(run_job(spark, "csv_means_ingest", odd, scratch)).first()
    assert spark.read.parquet(os.path.join(scratch, "csv_means_ingest_quarantine")).count() == means.bad_lines > 0


def test_stream_resumes_with_new_files_and_keeps_each_post_once(spark, odd, scratch):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    folder, target, counts = (os.path.join(scratch, n) for n in ("posts.parquet", "clean", "counts"))
    for part in (posts.filter("post_id % 3 = 0"), posts.filter("post_id % 3 < 2")):
        part.write.mode("append").parquet(folder)
        run_stream(spark, "stream_clean_posts", scratch, target, os.path.join(scratch, "one"))
        run_stream(spark, "stream_word_count", scratch, counts, os.path.join(scratch, "words"))
    run_stream(spark, "stream_clean_posts", scratch, target, os.path.join(scratch, "two"))
    got = jobs.read_clean_posts(spark, target).drop("batch")
    assert bag(got.collect()) == bag(posts.filter("post_id % 3 < 2").distinct().collect())


def test_late_rows_are_left_out_of_closed_windows(spark, scratch):
    # Made-up posts: the third file holds one for an hour that has long ended.
    folder = os.path.join(scratch, "posts.parquet")
    for hour in ("01:10", "09:00", "01:20", "15:00"):
        row = spark.sql(f"SELECT TIMESTAMP'2024-01-01 {hour}:00' AS posted_at, '#a b' AS line")
        row.coalesce(1).write.mode("append").parquet(folder)
        posts = spark.readStream.schema("posted_at TIMESTAMP, line STRING").parquet(folder)
        jobs.stream_hashtag_windows(posts, os.path.join(scratch, "windows"), os.path.join(scratch, "checkpoint"))
    found = spark.read.parquet(os.path.join(scratch, "windows"))
    assert sorted((r.window_start.hour, r.hashtag, r["count"]) for r in found.collect()) == [(1, "#a", 1), (9, "#a", 1)]
