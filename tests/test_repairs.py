"""Values at the edge: line breaks in files, exact means, ties, and targets shared by streams."""

from __future__ import annotations

import os

import pytest

from rillet.operators import hashtags, stats
from rillet.sources import files, workspace
from rillet.sources.keyed_table import KeyedTable
from rillet.streaming import jobs


@pytest.mark.parametrize("word", ["a\rb", "a\r\nb", "\x00", "", "x,\"y\"\n"])
def test_csv_file_that_starts_with_an_odd_value(spark, scratch, word):
    path = os.path.join(scratch, "csv")
    files.write_csv(spark.createDataFrame([(word, 1), (None, 2)], "word STRING, n INT").coalesce(1), path)
    assert sorted(map(tuple, files.read_csv(spark, path, "word STRING, n INT").collect()), key=lambda r: r[1]) == [(word, 1), (None, 2)]


def test_text_is_cut_at_every_line_break(spark, scratch):
    path = os.path.join(scratch, "text")
    files.write_text(spark.createDataFrame([("a\r\r",), ("b\n",), (None,)], "line STRING"), "line", path)
    assert sorted(r.line for r in files.read_text(spark, path).collect()) == ["", "a", "b"]


def test_exact_means_are_the_nearest_double(spark):
    third = spark.createDataFrame([(0.000001, 1e18), (0.0, None), (0.0, None)], "col0 DOUBLE, col1 DOUBLE")
    assert tuple(stats.exact_column_means(third).first()) == (1 / 3_000_000, 1e18)


def test_ties_are_not_ranked_one_by_one(spark):
    posts = spark.createDataFrame([("#top #top " + " ".join(f"#t{i}" for i in range(3000)),)], "line STRING")
    top = hashtags.top_hashtags(posts)
    assert {(r.hashtag, r["rank"]) for r in top.collect()} == {("#top", 1)} | {(f"#t{i}", 2) for i in range(3000)}


def test_running_totals_refuse_the_target_of_another_stream(spark, scratch):
    folder = os.path.join(scratch, "posts.parquet")
    spark.createDataFrame([("a b a",)], "line STRING").write.parquet(folder)
    posts = spark.readStream.schema("line STRING").parquet(folder)
    target = os.path.join(scratch, "counts")
    table = jobs.stream_word_count(posts, target, os.path.join(scratch, "one"))
    assert {tuple(r) for r in table.current().collect()} == {("a", 2), ("b", 1)}
    with pytest.raises(Exception, match="another stream"):
        jobs.stream_word_count(posts, target, os.path.join(scratch, "two"))


def test_increments_of_a_new_stream_are_added(spark, scratch):
    folder, target = os.path.join(scratch, "posts.parquet"), os.path.join(scratch, "counts")
    spark.createDataFrame([("#a",)], "line STRING").write.parquet(folder)
    for name in ("one", "two"):
        table = jobs.stream_upsert_hashtag_counts(spark.readStream.schema("line STRING").parquet(folder), target, os.path.join(scratch, name))
    assert [tuple(r) for r in table.current().collect()] == [("#a", 2)]


def test_table_without_merges_is_empty(spark, scratch):
    table = KeyedTable(spark, scratch, ["word"], "word STRING, count BIGINT")
    assert table.current().count() == 0


def test_missing_shared_folder_is_named(spark, monkeypatch):
    class Bare:
        conf = type("Conf", (), {"get": staticmethod(lambda key, default: default)})
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.checkpoint_root(Bare)
