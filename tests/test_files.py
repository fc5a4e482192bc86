"""Text and CSV folders, named tables and sinks: what is written reads back."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from conftest import bag
from rillet.sources import files
from rillet.plans import queries as q

ODD_WORDS = [" a ", "", None, 'q"x,', "\\N", "NULL", "a\nb", "\t", "a\r\nb", "x\\", '"', ",", "straße", "#c"]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame([(w, i) for i, w in enumerate(ODD_WORDS)] + [("z", None)], "word STRING, count INT")
    files.write_csv(df, os.path.join(scratch, "t"))
    back = files.read_csv(spark, os.path.join(scratch, "t"), "word STRING, count INT")
    assert bag(back.collect()) == bag(df.collect())


def test_named_table_and_sink_append(spark, scratch, odd):
    df = spark.read.parquet(f"{odd}/word_tallies.parquet")
    assert bag(q.named_csv_table(spark, odd).collect()) == bag(df.collect())
    path = os.path.join(scratch, "sink")
    files.write_csv(df.limit(0), path)
    kept = df.filter("count > 1")
    files.append_csv(kept, path)
    files.append_csv(kept, path)
    back = files.read_csv(spark, path, "word STRING, count INT")
    assert bag(back.collect()) == bag(kept.collect() * 2)


def test_malformed_csv_fails(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("0.5,0.25\nx,3\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        files.read_csv(spark, path, "col0 DOUBLE, col1 DOUBLE").collect()


def test_text_round_trip_cuts_at_line_breaks(spark, scratch):
    values = ["a\r\nb", "c\rd", "e\n", "", "  sp  ", None, "x|y,z"]
    df = spark.createDataFrame([(v,) for v in values], "line STRING")
    files.write_text(df, "line", os.path.join(scratch, "txt"))
    got = sorted(r.line for r in files.read_text(spark, os.path.join(scratch, "txt")).collect())
    assert got == sorted(["a", "b", "c", "d", "e", "", "  sp  ", "x|y,z"])


def test_table_round_trips(spark, odd):
    readings = spark.read.parquet(f"{odd}/readings.parquet").select("col0", "col1")
    assert bag(q.csv_round_trip(spark, odd).collect()) == bag(
        (None if a is None else a + 0.0, None if b is None else b + 0.0) for a, b in readings.collect()
    )
    facts = [r.json_line for r in spark.read.parquet(f"{odd}/car_facts.parquet").collect() if r.json_line is not None]
    pieces = [p for v in facts for p in _pieces(v)]
    assert bag(q.json_lines_round_trip(spark, odd).collect()) == bag((p,) for p in pieces)


def _pieces(value):
    import re

    if value.endswith("\r\n"):
        value = value[:-2]
    elif value.endswith("\n") or value.endswith("\r"):
        value = value[:-1]
    return re.split(r"\r\n|\r|\n", value)


def test_reports_read_back(spark, odd):
    words = {r.word: r["count"] for r in q.word_count(spark, odd).collect()}
    lines = {r.line for r in q.word_count_report(spark, odd).collect()}
    assert lines == {f"Count: {c} Word: {w}" for w, c in words.items()}
    tags = {r.hashtag: r["count"] for r in q.hashtag_counts(spark, odd).collect()}
    assert {r.line for r in q.hashtag_report(spark, odd).collect()} == {f"{c},{h}" for h, c in tags.items()}
    assert len(q.mandelbrot_report(spark, odd).collect()) == len(q.mandelbrot_points(spark, odd).collect())
