"""Caller-supplied functions give the same results as the built-in operators."""

from __future__ import annotations

from conftest import bag
from rillet.operators import udfs, words
from rillet.plans import queries as q


def test_table_function_yields_the_tokens(spark, odd):
    rows = q.tokens_by_table_function(spark, odd)
    assert rows.columns == ["word"]
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    assert bag(rows.groupBy("word").count().collect()) == bag(words.word_count(posts).collect())


def test_row_function_errors_count_as_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (0.0, 0.0)], "real_part DOUBLE, imag_part DOUBLE")

    def picky(re, im):
        if re > 0.5:
            raise ValueError("made-up failure for the test")
        return (re, im, 0.0)

    got = udfs.keep_accepted(df, picky, udfs.POINT_RECORD, "real_part", "imag_part").collect()
    assert [tuple(r) for r in got] == [(0.0, 0.0, 0.0)]


def test_unparsed_lines_map_to_a_record_of_nulls(spark):
    df = spark.createDataFrame([(1, "junk"), (2, '{"car":"a"}')], "fact_id BIGINT, json_line STRING")
    got = sorted(tuple(r) for r in udfs.parse_with_row_function(df).collect())
    assert got == [(1, None, None), (2, "a", "")]
