"""Escape-time classification, grids and their reports."""

from __future__ import annotations

import pytest

from conftest import bag, duck
from rillet.functions.escape_time import classify, classify_point
from rillet.operators import mandelbrot
from rillet.plans import queries as q

SPEC = "grid_id BIGINT, n INT, re_lo DOUBLE, re_hi DOUBLE, im_lo DOUBLE, im_hi DOUBLE"


def grid(spark, n, gid=1):
    return spark.createDataFrame([(gid, n, -2.0, 2.0, -1.0, 1.0)], SPEC)


@pytest.mark.parametrize("n, converged, bounded", [(50, 330, 130), (30, 118, 40)])
def test_known_grid_counts(spark, n, converged, bounded):
    s = mandelbrot.mandelbrot_grid_summary(grid(spark, n)).first()
    assert (s.points, s.converged, s.bounded, s.kept) == (n * n, converged, bounded, converged + bounded)


def test_recorded_magnitudes(spark):
    rows = {(r.real, r.imag): r.mag for r in mandelbrot.grid_mandelbrot(grid(spark, 50)).collect()}
    assert rows[(-1.346939, -0.061224)] == pytest.approx(1.09802679873, abs=1e-9)
    assert rows[(-1.183673, -0.183673)] == pytest.approx(1.21121096685, abs=1e-9)
    assert rows[(0.040816, 0.020408)] == pytest.approx(0.0476259625629, abs=1e-9)
    assert rows[(0.367347, 0.346939)] == pytest.approx(0.652804609377, abs=1e-9)


SPECIAL = [
    (0.0, 0.0, "converged", 1, 0.0), (-1.0, 0.0, "bounded", 499, 1.0), (-2.0, 0.0, "converged", 2, 2.0),
    (-1.0, 1.0, "converged", 2, 2 ** 0.5), (1.0, 0.0, "escaped", None, None),
    (None, 0.5, "invalid", None, None), (float("nan"), 0.0, "escaped", 1, None), (float("inf"), 0.0, "escaped", 1, None),
]


@pytest.mark.parametrize("method", ["vectorized", "native"])
def test_special_points(spark, method):
    df = spark.createDataFrame([(i, p[0], p[1]) for i, p in enumerate(SPECIAL)], "point_id BIGINT, real_part DOUBLE, imag_part DOUBLE")
    got = {r.point_id: r for r in classify(df, method=method).collect()}
    for i, (re, im, outcome, steps, mag) in enumerate(SPECIAL):
        r = got[i]
        assert r.outcome == outcome, (re, im)
        if steps is not None:
            assert r.steps == steps
        if mag is None:
            assert r.mag is None
        else:
            assert r.mag == pytest.approx(mag, abs=1e-12)
        assert (classify_point(re, im) is not None) == (outcome in ("converged", "bounded"))


def test_vectorized_equals_point_by_point_and_native(spark, odd):
    rows = q.escape_time(spark, odd).collect()
    for r in rows:
        expected = classify_point(r.real_part, r.imag_part)
        if expected is None:
            assert r.mag is None
        else:
            assert r.mag == expected[2]
    pts = spark.read.parquet(f"{odd}/plane_points.parquet").select("point_id", "real_part", "imag_part")
    native = {(r.point_id, r.outcome, r.steps) for r in classify(pts, method="native").collect()}
    assert native == {(r.point_id, r.outcome, r.steps) for r in rows}


def test_symmetric_about_real_axis(spark, odd):
    points = spark.read.parquet(f"{odd}/plane_points.parquet")
    mirrored = points.selectExpr("point_id", "request_id", "real_part", "-imag_part AS imag_part")
    a = bag((r.real, abs(r.imag), r.mag) for r in mandelbrot.mandelbrot_points(points).collect())
    b = bag((r.real, abs(r.imag), r.mag) for r in mandelbrot.mandelbrot_points(mirrored).collect())
    assert a == b


def test_generate_grid_matches_reference_sql(spark, sf001):
    got = bag(q.generate_grid(spark, sf001).collect())
    assert got == bag(duck(sf001).execute(mandelbrot.GENERATE_GRID_SQL).fetchall())


def test_grid_specs_edge_rows(spark):
    specs = spark.createDataFrame(
        [(1, 1, -2.0, 2.0, -1.0, 1.0), (2, 0, -2.0, 2.0, -1.0, 1.0), (3, None, -2.0, 2.0, -1.0, 1.0),
         (4, 2, 2.0, -2.0, -1.0, None), (5, 2, 2.0, -2.0, -1.0, 1.0)], SPEC)
    pts = sorted(tuple(r) for r in mandelbrot.generate_grid(specs).collect())
    assert pts == [(1, -2.0, -1.0), (5, -2.0, -1.0), (5, -2.0, 1.0), (5, 2.0, -1.0), (5, 2.0, 1.0)]
    summary = {r.grid_id: r.points for r in mandelbrot.mandelbrot_grid_summary(specs).collect()}
    assert summary == {1: 1, 2: 0, 3: 0, 4: 0, 5: 4}


def test_report_line_format(spark):
    df = spark.createDataFrame([(-1.346939, -0.061224, 1.0980267987312345), (0.0, 0.0, 0.0), (0.5, 0.25, 1.5e-05)],
                               "real DOUBLE, imag DOUBLE, mag DOUBLE")
    got = sorted(r.line for r in mandelbrot.point_report_lines(df).collect())
    assert got == sorted(["-1.346939 + -0.061224j, 1.09802679873", "0.000000 + 0.000000j, 0",
                          "0.500000 + 0.250000j, 1.5e-05"])


def test_kept_share_counts_distinct_points(spark):
    df = spark.createDataFrame(
        [(1, 7, 0.0, 0.0), (1, 7, 0.0, 0.0), (2, 7, 1.0, 0.0), (3, 8, None, 0.0)],
        "point_id BIGINT, request_id BIGINT, real_part DOUBLE, imag_part DOUBLE")
    got = {r.request_id: (r.points, r.kept, r.kept_share) for r in mandelbrot.kept_share_by_request(df).collect()}
    assert got == {7: (2, 1, 0.5), 8: (1, 0, 0.0)}


def test_row_function_path_equals_builtin(spark, odd):
    assert bag(q.classify_by_row_function(spark, odd).collect()) == bag(q.mandelbrot_points(spark, odd).collect())
