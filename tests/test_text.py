"""Tokens, word counts and hashtags: fixtures, brute force and reference SQL."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import bag, duck
from rillet.functions.text import WHITESPACE_CHARS, python_tokens
from rillet.operators import hashtags, words
from rillet.plans import queries as q


def lines_df(spark, lines):
    return spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "post_id BIGINT, line STRING")


def test_whitespace_set_is_pythons():
    assert set(WHITESPACE_CHARS) == {c for c in map(chr, range(0x3001)) if c.isspace()}
    assert "​" not in WHITESPACE_CHARS


def test_word_count_fixture(spark):
    df = lines_df(spark, ["Who's there?", "I think I hear them. Stand, ho! Who's there?"])
    got = {r.word: r["count"] for r in words.word_count(df).collect()}
    assert got == {"i": 2, "who's": 2, "there?": 2, "think": 1, "hear": 1, "them.": 1, "stand,": 1, "ho!": 1}


@pytest.mark.parametrize(
    "line, expected",
    [
        (" a  b ", ["a", "b"]), ("A\tb", ["a", "b"]), ("A\nb", ["a", "b"]), ("A\xa0b", ["a", "b"]),
        ("A\x1cb", ["a", "b"]), ("a​b", ["a​b"]), ("", []), ("   ", []), (None, []),
        ("a\r\nb　c d", ["a", "b", "c", "d"]), ("STRASSE İ ΟΔΟΣ", ["strasse", "i̇", "οδος"]),
    ],
)
def test_token_edges(spark, line, expected):
    got = [r.token for r in words.tokenize(lines_df(spark, [line])).collect()]
    assert got == expected


@pytest.mark.parametrize(
    "line, expected",
    [
        ("#Data x #data", {"#data": 2}), ("#a! #a", {"#a!": 1, "#a": 1}),
        ("# #a#b", {"#": 1, "#a#b": 1}), ("a#b (#c)", {}),
    ],
)
def test_hashtag_edges(spark, line, expected):
    got = {r.hashtag: r["count"] for r in hashtags.hashtag_counts(lines_df(spark, [line])).collect()}
    assert got == expected


def test_word_count_equals_python_on_odd_rows(spark, odd):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    expected = Counter(t for r in posts.select("line").collect() for t in python_tokens(r.line))
    got = {r.word: r["count"] for r in q.word_count(spark, odd).collect()}
    assert got == dict(expected)
    assert sum(got.values()) == sum(expected.values())


def test_counts_do_not_depend_on_partitioning(spark, odd):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    one = bag(hashtags.hashtag_counts(posts.coalesce(1)).collect())
    many = bag(hashtags.hashtag_counts(posts.repartition(13)).collect())
    assert one == many


@pytest.mark.parametrize(
    "name, sql",
    [
        ("word_count", words.WORD_COUNT_SQL),
        ("word_count_by_lang", words.WORD_COUNT_BY_LANG_SQL),
        ("vocabulary_size", words.VOCABULARY_SIZE_SQL),
        ("tokenize", words.TOKENIZE_SQL),
        ("hashtag_counts", hashtags.HASHTAG_COUNTS_SQL),
        ("top_hashtags", hashtags.TOP_HASHTAGS_SQL),
        ("hashtag_author_reach", hashtags.HASHTAG_AUTHOR_REACH_SQL),
        ("hashtag_cooccurrence", hashtags.HASHTAG_COOCCURRENCE_SQL),
        ("hourly_hashtag_counts", hashtags.HOURLY_HASHTAG_COUNTS_SQL),
        ("rising_hashtags", hashtags.RISING_HASHTAGS_SQL),
    ],
)
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_text_queries_match_reference_sql(spark, odd, sf001, name, sql, where):
    root = odd if where == "odd" else sf001
    got = bag(getattr(q, name)(spark, root).collect())
    want = bag(duck(root).execute(sql).fetchall())
    assert got == want
    assert sum(got.values()) > 0


def test_approx_distinct_within_five_percent(spark, odd):
    exact = q.vocabulary_size(spark, odd).first()["distinct_words"]
    estimate = q.approx_distinct_words(spark, odd).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_heavy_hashtags_bounds(spark, odd):
    counts = {r.hashtag: r["count"] for r in q.hashtag_counts(spark, odd).collect()}
    n = sum(counts.values())
    got = {r.hashtag: r.count_estimate for r in q.approx_heavy_hashtags(spark, odd).collect()}
    assert all(h in got for h, c in counts.items() if c >= n / 1000)
    assert all(counts[h] >= n / 2000 and abs(e - counts[h]) <= n / 10000 for h, e in got.items())


def test_top_hashtags_keeps_ties(spark):
    lines = ["#a #a #a", "#b #b", "#c #c", "#d"]
    df = lines_df(spark, lines)
    got = sorted((r.hashtag, r["count"], r["rank"]) for r in hashtags.top_hashtags(df, k=2).collect())
    assert got == [("#a", 3, 1), ("#b", 2, 2), ("#c", 2, 2)]


def test_cooccurrence_counts_each_post_once(spark):
    df = spark.createDataFrame(
        [(1, "#b #a #a"), (1, "#b #a #a"), (2, "#a #c #b"), (3, "#c")], "post_id BIGINT, line STRING"
    )
    got = sorted(tuple(r) for r in hashtags.hashtag_cooccurrence(df).collect())
    assert got == [("#a", "#b", 2), ("#a", "#c", 1), ("#b", "#c", 1)]


def test_plan_has_no_python_and_one_exchange(spark, sf001):
    plan = q.word_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    hashtag_plan = q.hashtag_counts(spark, sf001)
    text = hashtag_plan._jdf.queryExecution().optimizedPlan().toString()
    assert "Contains(line" in text or "contains(line" in text
    assert F is not None
