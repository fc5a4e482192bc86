"""Means, statistics, quantiles and CSV sample ingestion."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from conftest import bag, duck
from rillet.operators import stats
from rillet.plans import queries as q

SCHEMA = "col0 DOUBLE, col1 DOUBLE"


@pytest.mark.parametrize(
    "rows, expected",
    [([(0.25, 1.0), (0.75, 0.0)], (0.5, 0.5)), ([(1.0, None), (3.0, 4.0)], (2.0, 4.0)), ([], (None, None))],
)
def test_mean_cases(spark, rows, expected):
    df = spark.createDataFrame(rows, SCHEMA)
    assert tuple(stats.column_means(df).first()) == expected
    assert tuple(stats.exact_column_means(df).first()) == expected


@pytest.mark.parametrize(
    "name, sql",
    [
        ("column_means", stats.COLUMN_MEANS_SQL), ("means_by_batch", stats.MEANS_BY_BATCH_SQL),
        ("reading_stats", stats.READING_STATS_SQL), ("exact_column_means", stats.EXACT_COLUMN_MEANS_SQL),
        ("csv_means_ingest", stats.CSV_MEANS_INGEST_SQL),
    ],
)
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_stats_match_reference_sql(spark, odd, sf001, name, sql, where):
    root = odd if where == "odd" else sf001
    assert bag(getattr(q, name)(spark, root).collect()) == bag(duck(root).execute(sql).fetchall())


def test_exact_means_are_bit_identical_across_partitionings(spark, odd):
    df = spark.read.parquet(f"{odd}/readings.parquet")
    a = stats.exact_column_means(df.coalesce(1)).first()
    b = stats.exact_column_means(df.repartition(17)).first()
    assert tuple(a) == tuple(b)
    vals = [r.col0 for r in df.select("col0").collect() if r.col0 is not None]
    exact = sum(Decimal(repr(v)).quantize(Decimal("0.000001"), ROUND_HALF_EVEN) for v in vals) / len(vals)
    assert a.mean_col0 == float(exact)


def test_quantiles_within_rank_error(spark, odd):
    df = spark.read.parquet(f"{odd}/readings.parquet")
    rows = stats.reading_quantiles(df).collect()
    assert len(rows) == 10
    for r in rows:
        vals = sorted(x[0] for x in df.select(r.column).collect() if x[0] is not None)
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.001 * n + 1


def test_good_line_rule(spark):
    lines = ["0.5,0.25", "-0.000000,1e-3", "+1,2", "a,1", "1", "1,2,3", "", "1;2", "1,", "NaN,1", "inf,1",
             " 1,2", "1,2\r", '"1",2', "1.,2", ".5,1", "1E5,2"]
    df = spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_id BIGINT, file_name STRING, line STRING")
    r = stats.csv_means_ingest(df).first()
    pattern = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    good = [x for x in lines if len(x.split(",")) == 2 and all(pattern.fullmatch(p) for p in x.split(","))]
    assert (r.good_lines, r.bad_lines) == (len(good), len(lines) - len(good))
    assert r.mean_col0 == pytest.approx(sum(float(x.split(",")[0]) for x in good) / len(good))
    bad = {b.line for b in stats.bad_sample_lines(df).collect()}
    assert bad == set(lines) - set(good)


def test_means_report_format(spark):
    df = spark.createDataFrame([(0.0000005, 0.25), (0.0000005, None)], SCHEMA)
    lines = sorted(r.line for r in stats.means_report(df).collect())
    assert lines == ["mean of col 0: 0.000000", "mean of col 1: 0.250000"]
    empty = spark.createDataFrame([], SCHEMA)
    assert sorted(r.line for r in stats.means_report(empty).collect()) == ["mean of col 0: null", "mean of col 1: null"]


def test_reading_stats_small(spark):
    df = spark.createDataFrame([(1.0, None), (-0.0, None), (3.0, 5.0)], SCHEMA)
    got = {r.column: tuple(r)[1:] for r in stats.reading_stats(df).collect()}
    assert got["col0"][:4] == (3, 0, 0.0, 3.0)
    assert got["col1"] == (1, 2, 5.0, 5.0, 5.0, None)


def test_means_report_rounds_each_value_first(spark):
    rows = spark.createDataFrame([(0.0000006, -0.0000004), (0.0000006, None), (0.0, -0.0)], "col0 DOUBLE, col1 DOUBLE")
    assert sorted(r.line for r in stats.means_report(rows).collect()) == ["mean of col 0: 0.000001", "mean of col 1: 0.000000"]
