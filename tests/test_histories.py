"""Histories of cars and the erasure of authors, against plain Python."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import bag
from rillet.functions.json_record import parse_car_line
from rillet.operators import erasure, hashtags
from rillet.operators.histories import car_attribute_history
from rillet.plans import queries, stream_queries
from rillet.sources.keyed_table import KeyedTable
from rillet.sources.tables import SCHEMAS, read_table


def plain_history(facts) -> list[tuple]:
    records = {r["fact_id"]: (r["received_at"], r["fact_id"], *parse_car_line(r["json_line"])) for r in facts}
    cars: dict = {}
    for record in sorted(r for r in records.values() if r[2] and r[3]):
        cars.setdefault(record[2], []).append(record)
    out = []
    for car, own in cars.items():
        runs = [(attr, list(run)) for attr, run in groupby(own, key=lambda r: r[3])]
        for i, (attr, run) in enumerate(runs):
            out.append((car, i + 1, attr, run[0][0], runs[i + 1][1][0][0] if i + 1 < len(runs) else None, len(run)))
    return out


def test_car_histories_equal_plain_python(spark, odd, sf001):
    for root in (odd, sf001):
        facts = read_table(spark, root, "car_facts")
        assert bag(queries.car_attribute_history(spark, root).collect()) == bag(plain_history(facts.collect()))


def test_periods_run_on_over_hours(spark):
    start = datetime(2026, 2, 2, tzinfo=timezone.utc)
    rows = [(i, start + timedelta(minutes=20 * i), "f", f'{{"car": "a", "attr": {i // 7 % 2}}}') for i in range(50)]
    rows += [(99, start, "f", '{"car": "a", "attr": 5}'), (99, start, "f", '{"car": "a", "attr": 5}'), (100, start, "f", None)]
    facts = spark.createDataFrame(rows, SCHEMAS["car_facts"])
    assert bag(car_attribute_history(facts).collect()) == bag(plain_history(facts.collect()))
    assert car_attribute_history(facts.limit(0)).count() == 0


def test_erased_authors_leave_no_trace(spark, scratch):
    posts = spark.createDataFrame([(i, i % 5, None, None, "en", f"#a #t{i % 5} #u{i % 3}") for i in range(60)], SCHEMAS["posts"])
    kept = KeyedTable(spark, os.path.join(scratch, "posts"), ["author_id"], SCHEMAS["posts"])
    counts = KeyedTable(spark, os.path.join(scratch, "counts"), ["hashtag"], "hashtag STRING, count BIGINT")
    kept.replace_all(posts, "all")
    counts.replace_all(hashtags.hashtag_counts(posts), "all")
    authors = spark.createDataFrame([(1,), (4,), (77,)], "author_id BIGINT")
    rest = posts.where(~F.col("author_id").isin(1, 4))
    for request in ("first", "first", "second"):
        assert erasure.erase_authors(kept, counts, authors, request) == []
        assert bag(kept.current().collect()) == bag(rest.collect())
        assert bag(counts.current().collect()) == bag(hashtags.hashtag_counts(rest).collect())
    files = [os.path.join(folder, f) for folder, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")]
    assert not {1, 4} & {a for f in files if "/posts/version" in f for a in pq.ParquetFile(f).read()["author_id"].to_pylist()}
    assert not {"#t1", "#t4"} & {t for f in files if "/counts/version" in f for t in pq.ParquetFile(f).read()["hashtag"].to_pylist()}


def test_versions_of_others_are_left_to_their_owner(spark, scratch):
    first, second = (KeyedTable(spark, scratch, ["k"], "k INT", parts=1) for _ in range(2))
    first.replace_all(spark.createDataFrame([(1,), (2,)], "k INT"), "a")
    second.remove_rows(spark.createDataFrame([(1,)], "k INT"), "b")
    left = second.drop_replaced()
    assert [os.path.isdir(folder) for folder in left] == [True]
    assert [tuple(r) for r in second.current().collect()] == [(2,)]


def test_counts_without_the_busiest_author(spark, odd):
    posts = read_table(spark, odd, "posts")
    busiest = posts.groupBy("author_id").count().orderBy(F.desc("count"), "author_id").first()["author_id"]
    want = hashtags.hashtag_counts(posts.where(F.col("author_id") != busiest))
    assert bag(stream_queries.erase_busiest_author(spark, odd).collect()) == bag(want.collect())
