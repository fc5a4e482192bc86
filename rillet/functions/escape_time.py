"""Escape-time classification of complex points c = re + i*im.

The rule, applied to every point independently:

* start from z = 0 and previous modulus p = 0;
* for steps i = 1 .. MAX_STEP (499) set z = z*z + c and m = |z|;
* if z is NaN or m > MAX_MODULUS (1e6) the point *escaped* at step i;
* if i > 1 and m > NEAR_ZERO (1e-12), the point *converged* at step i with
  magnitude m when |(m - p) / m| < REL_TOL (1e-6);
* otherwise (i = 1 or m <= NEAR_ZERO) it converged when |m - p| < ABS_TOL
  (REL_TOL * 1e-9);
* a point that survives every step is *bounded*, with its last m;
* a null coordinate makes the point *invalid*.

Converged and bounded points are the ones judged inside the Mandelbrot set.
Note that the early stop compares magnitudes only, so c = -1 + i is accepted
at step 2 although its orbit escapes later.

Two interchangeable implementations add the columns ``outcome``, ``steps``
and ``mag`` to a DataFrame:

* :func:`classify_vectorized` (the default) runs the loop with NumPy over Arrow
  record batches (``mapInArrow``).  It works on a shrinking set of live points,
  so a point that escapes at step 3 costs 3 steps, not 499.
* :func:`classify_native` folds the steps with Spark's ``aggregate`` over a
  ``sequence``; it never leaves the JVM but always runs all 499 steps, and
  higher-order functions are interpreted rather than code-generated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_STEP = 499
MAX_MODULUS = 1e6
NEAR_ZERO = 1e-12
REL_TOL = 1e-6
ABS_TOL = REL_TOL * 1e-9

INVALID = "invalid"
ESCAPED = "escaped"
CONVERGED = "converged"
BOUNDED = "bounded"
INSIDE = (CONVERGED, BOUNDED)

RESULT_FIELDS = [
    T.StructField("outcome", T.StringType(), True),
    T.StructField("steps", T.IntegerType(), True),
    T.StructField("mag", T.DoubleType(), True),
]


def classify_arrays(re: np.ndarray, im: np.ndarray, valid: np.ndarray):
    """Classify parallel float64 arrays; returns (code, steps, mag).

    ``code`` is 0 invalid, 1 escaped, 2 converged, 3 bounded.  Arithmetic is
    plain IEEE double, with |z| as ``hypot``, so results equal a point-by-point
    evaluation of the rule.
    """
    n = re.shape[0]
    code = np.zeros(n, dtype=np.int8)
    steps = np.zeros(n, dtype=np.int32)
    mag = np.full(n, np.nan)
    live = np.flatnonzero(valid)
    cr, ci = re[live], im[live]
    zr = np.zeros(live.shape[0])
    zi = np.zeros(live.shape[0])
    p = np.zeros(live.shape[0])
    with np.errstate(all="ignore"):
        for i in range(1, MAX_STEP + 1):
            if live.shape[0] == 0:
                break
            nzr = zr * zr - zi * zi + cr
            nzi = zr * zi + zi * zr + ci
            m = np.hypot(nzr, nzi)
            escaped = np.isnan(nzr) | np.isnan(nzi) | (m > MAX_MODULUS)
            if i > 1:
                big = m > NEAR_ZERO
                rel = np.abs((m - p) / np.where(big, m, 1.0))
                conv = np.where(big, rel < REL_TOL, np.abs(m - p) < ABS_TOL)
            else:
                conv = np.abs(m - p) < ABS_TOL
            conv &= ~escaped
            done = escaped | conv
            if done.any():
                idx = live[done]
                code[idx] = np.where(escaped[done], 1, 2)
                steps[idx] = i
                mag[live[conv]] = m[conv]
                keep = ~done
                live, cr, ci = live[keep], cr[keep], ci[keep]
                zr, zi, p = nzr[keep], nzi[keep], m[keep]
            else:
                zr, zi, p = nzr, nzi, m
        code[live] = 3
        steps[live] = MAX_STEP
        mag[live] = p
    return code, steps, mag


_OUTCOME_NAMES = np.array([INVALID, ESCAPED, CONVERGED, BOUNDED], dtype=object)


def _classify_batch(batch: pa.RecordBatch, re_col: str, im_col: str) -> pa.RecordBatch:
    re_arr = batch.column(re_col)
    im_arr = batch.column(im_col)
    valid = ~(
        np.asarray(re_arr.is_null().to_numpy(zero_copy_only=False))
        | np.asarray(im_arr.is_null().to_numpy(zero_copy_only=False))
    )
    re = re_arr.fill_null(0.0).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    im = im_arr.fill_null(0.0).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    code, steps, mag = classify_arrays(re, im, valid)
    outcome = pa.array(_OUTCOME_NAMES[code], type=pa.string())
    inside = (code == 2) | (code == 3)
    steps_arr = pa.array(steps, mask=code == 0, type=pa.int32())
    mag_arr = pa.array(mag, mask=~inside, type=pa.float64())
    return pa.RecordBatch.from_arrays(
        list(batch.columns) + [outcome, steps_arr, mag_arr],
        names=list(batch.schema.names) + ["outcome", "steps", "mag"],
    )


def classify_vectorized(df: DataFrame, re_col: str = "real_part", im_col: str = "imag_part") -> DataFrame:
    """Append ``outcome``, ``steps`` and ``mag`` using the NumPy kernel per Arrow batch."""
    out_schema = T.StructType(list(df.schema.fields) + RESULT_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _classify_batch(batch, re_col, im_col)

    return df.mapInArrow(run, out_schema)


def _fold_state(cr: Column, ci: Column) -> Column:
    init = F.struct(
        F.lit(0.0).alias("zr"), F.lit(0.0).alias("zi"), F.lit(0.0).alias("m"),
        F.lit(0).alias("code"), F.lit(0).alias("step"),
    )

    def step(s: Column, i: Column) -> Column:
        nzr = s["zr"] * s["zr"] - s["zi"] * s["zi"] + cr
        nzi = s["zr"] * s["zi"] + s["zi"] * s["zr"] + ci
        m = F.hypot(nzr, nzi)
        escaped = F.isnan(nzr) | F.isnan(nzi) | (m > F.lit(MAX_MODULUS))
        big = m > F.lit(NEAR_ZERO)
        conv = F.when((i > 1) & big, F.abs((m - s["m"]) / m) < F.lit(REL_TOL)).otherwise(
            F.abs(m - s["m"]) < F.lit(ABS_TOL)
        )
        code = F.when(escaped, 1).when(conv, 2).otherwise(0)
        moved = F.struct(nzr.alias("zr"), nzi.alias("zi"), m.alias("m"), code.alias("code"), i.alias("step"))
        return F.when(s["code"] != 0, s).otherwise(moved)

    return F.aggregate(F.sequence(F.lit(1), F.lit(MAX_STEP)), init, step)


def classify_native(df: DataFrame, re_col: str = "real_part", im_col: str = "imag_part") -> DataFrame:
    """Append ``outcome``, ``steps`` and ``mag`` with a JVM-side fold over the steps."""
    cr, ci = F.col(re_col), F.col(im_col)
    invalid = cr.isNull() | ci.isNull()
    # A one-element explode keeps the fold from being copied into later filters.
    folded = df.select(
        "*",
        F.explode(F.array(F.when(invalid, F.lit(None)).otherwise(_fold_state(cr, ci)))).alias("_fold"),
    )
    s = F.col("_fold")
    return folded.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.when(s.isNull(), INVALID).when(s["code"] == 1, ESCAPED).when(s["code"] == 2, CONVERGED)
        .otherwise(BOUNDED).alias("outcome"),
        F.when(s.isNull(), None).when(s["code"] == 0, MAX_STEP).otherwise(s["step"]).cast("int").alias("steps"),
        F.when(s["code"].isin(0, 2), s["m"]).alias("mag"),
    )


def classify(df: DataFrame, re_col: str = "real_part", im_col: str = "imag_part", method: str = "vectorized") -> DataFrame:
    """Classify with the chosen implementation (``"vectorized"`` or ``"native"``)."""
    if method == "native":
        return classify_native(df, re_col, im_col)
    if method == "vectorized":
        return classify_vectorized(df, re_col, im_col)
    raise ValueError(f"unknown escape-time method: {method!r}")


def classify_point(re: float | None, im: float | None):
    """One point, in plain Python: (real, imag, mag) when inside, else None.

    This is the row function offered to callers of the user-function surface;
    any error (a null or non-numeric coordinate) counts as outside.
    """
    try:
        c = complex(float(re), float(im))
    except (TypeError, ValueError):
        return None
    z = 0j
    p = 0.0
    for i in range(1, MAX_STEP + 1):
        z = z * z + c
        m = abs(z)
        if z != z or m > MAX_MODULUS:
            return None
        if i > 1 and m > NEAR_ZERO:
            if abs((m - p) / m) < REL_TOL:
                return (re, im, m)
        elif abs(m - p) < ABS_TOL:
            return (re, im, m)
        p = m
    return (re, im, p)
