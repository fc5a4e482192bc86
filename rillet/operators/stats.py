"""Means and summary statistics of numeric samples, and CSV sample ingestion.

Every statistic skips only the nulls of its own column and counts all rows,
re-delivered copies included.  Aggregates run as partial aggregates inside
each task and merge small fixed-size buffers, so one pass over the data
serves any number of statistics.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.timeparts import hour_start, utc_hour

# Six-decimal values summed exactly: unscaled integers up to 10^28.
EXACT_VALUE = T.DecimalType(28, 6)
QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)
QUANTILE_ACCURACY = 10_000

# Reference SQL (DuckDB) over a view ``readings``.
COLUMN_MEANS_SQL = "SELECT avg(col0) AS mean_col0, avg(col1) AS mean_col1 FROM readings"

MEANS_BY_BATCH_SQL = """
SELECT batch_id, count(*) AS rows, avg(col0) AS mean_col0, avg(col1) AS mean_col1
FROM readings GROUP BY batch_id
"""

READING_STATS_SQL = """
SELECT 'col0' AS "column", count(col0) AS n, count(*) - count(col0) AS nulls, min(col0) AS min,
       max(col0) AS max, avg(col0) AS mean, stddev_samp(col0) AS stddev FROM readings
UNION ALL
SELECT 'col1', count(col1), count(*) - count(col1), min(col1), max(col1), avg(col1), stddev_samp(col1)
FROM readings
"""

EXACT_COLUMN_MEANS_SQL = """
SELECT CAST(sum(round_even(col0, 6)::DECIMAL(24, 6)) AS DOUBLE) / count(col0) AS mean_col0,
       CAST(sum(round_even(col1, 6)::DECIMAL(24, 6)) AS DOUBLE) / count(col1) AS mean_col1
FROM readings
"""

BATCH_DRIFT_SQL = """
WITH v AS (SELECT batch_id, 'col0' AS "column", col0 AS x FROM readings UNION ALL SELECT batch_id, 'col1', col1 FROM readings),
o AS (SELECT "column", avg(x) AS overall_mean, stddev_samp(x) AS overall_stddev FROM v GROUP BY 1)
SELECT batch_id, "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
       any_value(overall_mean) AS overall_mean, any_value(overall_stddev) AS overall_stddev
FROM v JOIN o USING ("column") GROUP BY 1, 2
"""

READING_TIMELINE_SQL = """
WITH r AS (SELECT date_trunc('hour', taken_at::TIMESTAMP) AS hour, col0, col1 FROM readings),
h AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour_start FROM r)
SELECT hour_start, count(hour) FILTER (WHERE hour = hour_start) AS readings,
       avg(col0) FILTER (WHERE hour = hour_start) AS mean_col0, avg(col1) FILTER (WHERE hour = hour_start) AS mean_col1,
       avg(col0) AS day_mean_col0, avg(col1) AS day_mean_col1
FROM h LEFT JOIN r ON hour BETWEEN hour_start - INTERVAL 23 HOUR AND hour_start GROUP BY hour_start
"""

# A good sample line: two decimal numbers separated by one comma, nothing else.
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
GOOD_LINE_PATTERN = rf"\A({NUMBER_PATTERN}),({NUMBER_PATTERN})\z"

CSV_MEANS_INGEST_SQL = rf"""
WITH t AS (
  SELECT *, regexp_full_match(line, '{NUMBER_PATTERN},{NUMBER_PATTERN}') AS good FROM reading_lines
)
SELECT avg(TRY_CAST(split_part(line, ',', 1) AS DOUBLE)) FILTER (WHERE good) AS mean_col0,
       avg(TRY_CAST(split_part(line, ',', 2) AS DOUBLE)) FILTER (WHERE good) AS mean_col1,
       count(*) FILTER (WHERE good) AS good_lines,
       count(*) FILTER (WHERE NOT good) AS bad_lines
FROM t
"""


def column_means(df: DataFrame, columns: tuple[str, ...] = ("col0", "col1")) -> DataFrame:
    """One row of ``mean_<column>``; an empty table gives one row of nulls."""
    return df.agg(*[F.avg(c).alias(f"mean_{c}") for c in columns])


def exact_decimal(c: Column | str) -> Column:
    """The value as a 6-place decimal, rounded half to even."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c, 6).cast(EXACT_VALUE)


@F.pandas_udf(T.DoubleType())
def _quotient(total: pd.Series, n: pd.Series) -> pd.Series:
    """total / n, rounded once to the nearest double; null for no rows."""
    return pd.Series([float(Fraction(t) / int(k)) if k else None for t, k in zip(total, n)], dtype="float64")


def exact_mean(c: str) -> Column:
    """Exact decimal sum / count, rounded once to a double.

    Decimal sums are associative, so the result is the same bit for bit
    whatever the partitioning or the order of rows.  Only the one result row
    is divided outside Spark's decimals, which would keep too few digits.
    """
    return _quotient(F.sum(exact_decimal(c)), F.count(c))


def exact_column_means(df: DataFrame, columns: tuple[str, ...] = ("col0", "col1")) -> DataFrame:
    return df.agg(*[exact_mean(c).alias(f"mean_{c}") for c in columns])


def means_by_batch(df: DataFrame, key: str = "batch_id") -> DataFrame:
    """(batch_id, rows, mean_col0, mean_col1) per batch."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("col0").alias("mean_col0"), F.avg("col1").alias("mean_col1")
    )


def reading_stats(df: DataFrame, columns: tuple[str, ...] = ("col0", "col1")) -> DataFrame:
    """One row per column: n, nulls, min, max, mean and sample standard deviation.

    All statistics of all columns come from a single aggregation; the one
    result row is then turned into one row per column.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            (F.count(F.lit(1)) - F.count(c)).alias(f"{c}__nulls"),
            # -0.0 and 0.0 are equal; normalise so min/max print as 0.0.
            F.min(F.col(c) + F.lit(0.0)).alias(f"{c}__min"),
            F.max(F.col(c) + F.lit(0.0)).alias(f"{c}__max"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            *[F.col(f"{c}__{s}").alias(s) for s in ("n", "nulls", "min", "max", "mean", "stddev")],
        )
        for c in columns
    ])
    return wide.select(F.inline(rows))


def batch_drift(df: DataFrame, columns: tuple[str, ...] = ("col0", "col1"), key: str = "batch_id") -> DataFrame:
    """Two rows per batch: n, mean and deviation of each column beside those of all readings."""
    batches = df.groupBy(key).agg(F.array(*[
        F.struct(F.lit(c).alias("column"), F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"))
        for c in columns
    ]).alias("stats"))
    overall = reading_stats(df, columns).select("column", F.col("mean").alias("overall_mean"), F.col("stddev").alias("overall_stddev"))
    joined = batches.select(key, F.inline("stats")).join(F.broadcast(overall), "column")  # one row per column
    return joined.select(key, "column", "n", "mean", "stddev", "overall_mean", "overall_stddev")


def reading_timeline(df: DataFrame, columns: tuple[str, ...] = ("col0", "col1"), hours: int = 24) -> DataFrame:
    """Means of each UTC hour and of the ``hours`` up to it, hours without readings included.

    Readings are summed per hour first; only those sums, one row per hour of
    the covered time, are put in order.
    """
    hour = utc_hour("taken_at")
    sums = df.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), *[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.sum, F.count)]
    )
    every = df.agg(F.sequence(F.min(hour), F.max(hour)).alias("hours")).select(F.explode("hours").alias("hour"))
    day = Window.orderBy("hour").rangeBetween(1 - hours, Window.currentRow)

    def mean(c: str, total) -> Column:
        return F.try_divide(total(F.col(f"sum_{c}")), total(F.col(f"count_{c}")))

    return every.join(sums, "hour", "left").select(
        hour_start("hour").alias("hour_start"), F.coalesce("readings", F.lit(0)).alias("readings"),
        *[mean(c, lambda x: x).alias(f"mean_{c}") for c in columns],
        *[mean(c, lambda x: F.sum(x).over(day)).alias(f"day_mean_{c}") for c in columns],
    )


def reading_quantiles(
    df: DataFrame,
    columns: tuple[str, ...] = ("col0", "col1"),
    probs: tuple[float, ...] = QUANTILE_PROBS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """(column, p, value) from Greenwald-Khanna summaries, rank error n / accuracy.

    Each task builds a compact summary per column; the summaries merge at the
    end, so no sort of the data is needed.
    """
    p_arr = F.array(*[F.lit(p) for p in probs])
    wide = df.agg(*[F.percentile_approx(c, p_arr, accuracy).alias(c) for c in columns])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.arrays_zip(p_arr.alias("p"), F.col(c).alias("value")).alias("pv"))
        for c in columns
    ])
    return (
        wide.select(F.inline(rows))
        .select("column", F.explode_outer("pv").alias("pv"))
        .select("column", F.col("pv.p").alias("p"), F.col("pv.value").alias("value"))
        .filter(F.col("p").isNotNull())
    )


def split_sample_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``good``, ``col0`` and ``col1``; the values are null on bad lines."""
    good = F.coalesce(F.col(line).rlike(GOOD_LINE_PATTERN), F.lit(False))
    return lines.select(
        "*",
        good.alias("good"),
        F.when(good, F.regexp_extract(line, GOOD_LINE_PATTERN, 1).cast("double")).alias("col0"),
        F.when(good, F.regexp_extract(line, GOOD_LINE_PATTERN, 2).cast("double")).alias("col1"),
    )


def sample_line_partials(parsed: DataFrame) -> DataFrame:
    """Mergeable sums of parsed sample lines: one row of sums and counts."""
    return parsed.agg(
        F.sum("col0").alias("sum_col0"), F.count("col0").alias("n_col0"),
        F.sum("col1").alias("sum_col1"), F.count("col1").alias("n_col1"),
        F.count(F.when(F.col("good"), True)).alias("good_lines"),
        F.count(F.when(~F.col("good"), True)).alias("bad_lines"),
    )


def finish_sample_means(partials: DataFrame) -> DataFrame:
    """Combine partial sums (any number of rows) into the published row."""
    s = partials.agg(*[F.sum(c).alias(c) for c in partials.columns])
    return s.select(
        (F.col("sum_col0") / F.col("n_col0")).alias("mean_col0"),
        (F.col("sum_col1") / F.col("n_col1")).alias("mean_col1"),
        F.coalesce(F.col("good_lines"), F.lit(0)).cast("bigint").alias("good_lines"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
    )


def csv_means_ingest(lines: DataFrame, line: str = "line") -> DataFrame:
    """(mean_col0, mean_col1, good_lines, bad_lines) over raw two-column lines."""
    parsed = split_sample_lines(lines, line)
    return parsed.agg(
        F.avg("col0").alias("mean_col0"),
        F.avg("col1").alias("mean_col1"),
        F.count(F.when(F.col("good"), True)).alias("good_lines"),
        F.count(F.when(~F.col("good"), True)).alias("bad_lines"),
    )


def bad_sample_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The quarantined lines: line_id, file_name and the line itself."""
    parsed = split_sample_lines(lines, line)
    return parsed.filter(~F.col("good")).select("line_id", "file_name", line)


@F.pandas_udf(T.StringType())
def _mean_text(total: pd.Series, n: pd.Series) -> pd.Series:
    """total / n with six decimals, rounded once, half to even; 'null' for no rows."""
    units = [round(Fraction(t) * 10**6 / int(k)) if k else None for t, k in zip(total, n)]
    return pd.Series(["null" if u is None else f"{'-' * (u < 0)}{abs(u) // 10**6}.{abs(u) % 10**6:06d}" for u in units])


def means_report(df: DataFrame, columns: tuple[str, ...] = ("col0", "col1")) -> DataFrame:
    """'mean of col <i>: <value>' lines: the exact means of the values, each taken as a decimal of six places."""
    means = df.agg(*[_mean_text(F.sum(exact_decimal(c)), F.count(c)).alias(c) for c in columns])
    return means.select(F.explode(F.array(*[F.concat(F.lit(f"mean of col {i}: "), c) for i, c in enumerate(columns)])).alias("line"))
