"""Streams equal batch results, across micro-batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import bag
from rillet.operators import hashtags, words
from rillet.plans import queries as q
from rillet.sources.keyed_table import KeyedTable
from rillet.sources.tables import SCHEMAS
from rillet.streaming import jobs
from rillet.streaming.arrivals import land_by_arrival


def land(spark, odd, name, folder, order, parts):
    """Copy a table into ``parts`` files in arrival order (made-up landing folder for the test)."""
    df = spark.read.parquet(f"{odd}/{name}.parquet").withColumn("_rank", F.row_number().over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order, F.monotonically_increasing_id())))
    n = df.count()
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet")
        df.filter((F.col("_rank") > lo) & (F.col("_rank") <= hi)).drop("_rank").coalesce(1).write.parquet(p + ".dir")
        paths.append(p)
    return paths


def stream_of(spark, folder, name, files_per_batch=1):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(
        os.path.join(folder, f"{name}.parquet", "*.dir")
    )


def test_running_counts_survive_restart(spark, odd, scratch):
    land(spark, odd, "posts", scratch, "ingested_at", 4)
    target, ckpt = os.path.join(scratch, "wc"), os.path.join(scratch, "ckpt")
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    table = jobs.stream_word_count(stream_of(spark, scratch, "posts"), target, ckpt)
    # a second run from the same checkpoint finds nothing new and changes nothing
    table = jobs.stream_word_count(stream_of(spark, scratch, "posts"), target, ckpt)
    assert bag(table.current().collect()) == bag(words.word_count(posts).collect())


def test_upsert_and_windows_streams(spark, odd, scratch):
    land(spark, odd, "posts", scratch, "ingested_at", 3)
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    t = jobs.stream_upsert_hashtag_counts(stream_of(spark, scratch, "posts"), os.path.join(scratch, "u"), os.path.join(scratch, "c1"))
    assert bag(t.current().collect()) == bag(hashtags.hashtag_counts(posts).collect())
    t = jobs.stream_hashtag_counts(stream_of(spark, scratch, "posts"), os.path.join(scratch, "h"), os.path.join(scratch, "c2"))
    assert bag(t.current().collect()) == bag(hashtags.hashtag_counts(posts).collect())
    jobs.stream_hashtag_windows(stream_of(spark, scratch, "posts"), os.path.join(scratch, "w"), os.path.join(scratch, "c3"))
    emitted = spark.read.parquet(os.path.join(scratch, "w"))
    batch = {(r.hashtag, r.window_start): r["count"] for r in hashtags.hourly_hashtag_counts(posts).collect()}
    for r in emitted.collect():
        assert r["count"] <= batch[(r.hashtag, r.window_start)]


def test_means_enrichment_and_points_streams(spark, odd, scratch):
    for name, order in [("readings", "taken_at"), ("car_facts", "received_at"), ("plane_points", "point_id"),
                        ("reading_lines", "line_id"), ("word_tallies", "word")]:
        land(spark, odd, name, scratch, order, 3)
    t = jobs.stream_column_means(stream_of(spark, scratch, "readings"), os.path.join(scratch, "m"), os.path.join(scratch, "c1"))
    got, want = t.current().first(), q.column_means(spark, odd).first()
    assert abs(got.mean_col0 - want.mean_col0) < 1e-12 and abs(got.mean_col1 - want.mean_col1) < 1e-12
    dim = spark.read.parquet(f"{odd}/attr_dim.parquet")
    jobs.stream_enrichment(stream_of(spark, scratch, "car_facts"), dim, os.path.join(scratch, "e"), os.path.join(scratch, "c2"))
    assert bag(spark.read.parquet(os.path.join(scratch, "e")).collect()) == bag(q.json_enrichment(spark, odd).collect())
    jobs.stream_mandelbrot_points(stream_of(spark, scratch, "plane_points"), os.path.join(scratch, "p"), os.path.join(scratch, "c3"))
    assert bag(spark.read.parquet(os.path.join(scratch, "p")).collect()) == bag(q.mandelbrot_points(spark, odd).collect())
    target = os.path.join(scratch, "i")
    jobs.stream_csv_means_ingest(stream_of(spark, scratch, "reading_lines"), target, os.path.join(scratch, "c4"))
    got, want = jobs.read_csv_means(spark, target).first(), q.csv_means_ingest(spark, odd).first()
    assert (got.good_lines, got.bad_lines) == (want.good_lines, want.bad_lines)
    assert abs(got.mean_col0 - want.mean_col0) < 1e-12
    assert jobs.read_quarantine(spark, target).count() == want.bad_lines
    from rillet.sources import files

    jobs.stream_template_sink(stream_of(spark, scratch, "word_tallies"), os.path.join(scratch, "s"), os.path.join(scratch, "c5"))
    back = files.read_csv(spark, os.path.join(scratch, "s"), "word STRING, count INT")
    tallies = spark.read.parquet(f"{odd}/word_tallies.parquet").filter("count > 1")
    assert bag(back.collect()) == bag(tallies.collect())


def test_keyed_table_merges_are_idempotent(spark, scratch, odd):
    t = KeyedTable(spark, os.path.join(scratch, "k"), ["word"], "word STRING, count BIGINT")
    a = spark.createDataFrame([("x", 1), ("y", 2)], "word STRING, count BIGINT")
    assert t.add_counts(a, "count", "m1")
    assert not t.add_counts(a, "count", "m1")
    t.add_counts(spark.createDataFrame([("x", 5)], "word STRING, count BIGINT"), "count", "m2")
    assert sorted(tuple(r) for r in t.current().collect()) == [("x", 6), ("y", 2)]
    upsert = q.__dict__.get("word_count")
    assert upsert is not None
    from rillet.plans import stream_queries

    assert bag(stream_queries.word_count_upsert(spark, odd).collect()) == bag(q.word_count(spark, odd).collect())


def test_late_posts_are_dropped_as_predicted(spark, odd, scratch):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    folder, target, checkpoint = (os.path.join(scratch, n) for n in ("posts.parquet", "windows", "checkpoint"))
    landed = None
    for piece in land_by_arrival(posts, F.col("ingested_at"), folder, 6):
        new = spark.read.parquet(folder)
        new = new.exceptAll(landed.select(posts.columns)) if landed is not None else new
        new.withColumn("piece", F.lit(piece)).write.mode("append").parquet(os.path.join(scratch, "pieces"))
        landed = spark.read.parquet(os.path.join(scratch, "pieces"))
        jobs.stream_hashtag_windows(jobs.stream_table(spark, scratch, "posts"), target, checkpoint)
    # A row arrives with its piece, so only earlier pieces decide whether it is late.
    arrived = landed.withColumn("ingested_at", F.timestamp_seconds("piece")).drop("piece")
    predicted = {r.hour_start: (r.hashtags, r.dropped) for r in hashtags.late_arrival_hashtags(arrived).collect()}
    written = spark.read.parquet(target).groupBy("window_start").agg(F.sum("count").alias("n")).collect()
    assert sum(predicted[r.window_start][1] for r in written) > 0
    assert {r.window_start: r.n for r in written} == {r.window_start: predicted[r.window_start][0] - predicted[r.window_start][1] for r in written}


def test_records_wait_for_their_dimension_row(spark, odd, scratch):
    facts, dim = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("car_facts", "attr_dim"))
    target, checkpoint = os.path.join(scratch, "enriched"), os.path.join(scratch, "checkpoint")
    landing = [os.path.join(scratch, f"{t}.parquet") for t in ("car_facts", "attr_dim")]
    # First all records with a part of the dimension, then the rest of it, then records once more.
    steps = [(facts.filter("fact_id % 3 > 0"), dim.filter("attr_key < '3'")), (None, dim.filter("not coalesce(attr_key < '3', false)")), (facts.filter("fact_id % 3 = 0"), None)]
    for tables in steps:
        for table, folder in zip(tables, landing):
            if table is not None:
                table.write.mode("append").parquet(folder)
        jobs.stream_late_dimension(jobs.stream_table(spark, scratch, "car_facts"), jobs.stream_table(spark, scratch, "attr_dim"), target, checkpoint)
    assert bag(spark.read.parquet(target).drop("fact_id").collect()) == bag(q.json_enrichment(spark, odd).collect())


def test_merge_writes_only_the_parts_it_changes(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "k"), ["word"], "word STRING, count BIGINT", parts=32)
    table.replace_all(spark.range(1000).selectExpr("concat('w', id) AS word", "id AS count"), "all")
    assert table.add_counts(spark.createDataFrame([("w1", 5), ("new", 1)], "word STRING, count BIGINT"), "count", "more")
    assert table.replace_rows(spark.createDataFrame([("w2", 7)], "word STRING, count BIGINT"), "set")
    versions = list(table.written_parts().values())
    assert len(versions) == 32 and versions.count(0) >= 29 and versions.count(2) == 1
    want = {f"w{i}": i for i in range(1000)} | {"w1": 6, "new": 1, "w2": 7}
    assert {r.word: r["count"] for r in table.current().collect()} == want and table.current().count() == 1001


def test_a_table_of_one_file_streams_like_a_folder(spark, odd):
    for name in ("posts", "readings"):
        stream = jobs.stream_table(spark, odd, name)
        assert stream.isStreaming and stream.columns == spark.read.parquet(f"{odd}/{name}.parquet").columns
