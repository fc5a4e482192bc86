"""Mandelbrot membership of complex points and of requested even grids.

Classification (see :mod:`rillet.functions.escape_time`) is pure compute:
up to 499 complex steps per point, with the expensive points (those inside
the set) lying together in the plane.  The operators therefore make sure the
work is spread before classifying:

* point tables read as fewer partitions than the cluster has cores are
  redistributed round-robin, which also scatters clustered expensive points;
* grids are expanded in two steps, first one row per grid line, then, after
  a round-robin redistribution of those line rows, the points of each line,
  so a 1000 x 1000 grid becomes many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.escape_time import BOUNDED, CONVERGED, ESCAPED, INSIDE, classify
from rillet.operators.partitioning import compute_partitions, spread

# Reference SQL (DuckDB) over a view ``grid_specs``: the candidate points.
GENERATE_GRID_SQL = """
WITH s AS (SELECT * FROM grid_specs
           WHERE n >= 1 AND re_lo IS NOT NULL AND re_hi IS NOT NULL AND im_lo IS NOT NULL AND im_hi IS NOT NULL),
j AS (SELECT s.*, unnest(range(n)) AS j FROM s),
k AS (SELECT j.*, unnest(range(n)) AS k FROM j)
SELECT grid_id,
       round_even(CASE WHEN n = 1 THEN re_lo ELSE re_lo + j * ((re_hi - re_lo) / (n - 1)) END, 6) AS real_part,
       round_even(CASE WHEN n = 1 THEN im_lo ELSE im_lo + k * ((im_hi - im_lo) / (n - 1)) END, 6) AS imag_part
FROM k
"""


def valid_specs(specs: DataFrame) -> Column:
    bounds = [F.col(c).isNotNull() for c in ("re_lo", "re_hi", "im_lo", "im_hi")]
    ok = F.col("n").isNotNull() & (F.col("n") >= 1)
    for b in bounds:
        ok = ok & b
    return ok


def _axis(lo: str, hi: str, idx: str) -> Column:
    n = F.col("n")
    value = F.when(n == 1, F.col(lo)).otherwise(
        F.col(lo) + F.col(idx) * ((F.col(hi) - F.col(lo)) / (n - F.lit(1)))
    )
    return F.bround(value, 6)


def _indexed_grid(specs: DataFrame) -> DataFrame:
    """n*n points for every valid request, with their column ``j`` and level ``k``.

    Coordinate j is lo + j * ((hi - lo) / (n - 1)), rounded to six decimals
    half to even; n = 1 gives the low ends; a reversed range runs downward.
    """
    lines = specs.filter(valid_specs(specs)).select(
        "grid_id", "n", "re_lo", "re_hi", "im_lo", "im_hi",
        F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("j"),
    )
    lines = lines.repartition(compute_partitions(specs))
    points = lines.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"))
    return points.select(
        "grid_id", "n", "j", "k",
        _axis("re_lo", "re_hi", "j").alias("real_part"),
        _axis("im_lo", "im_hi", "k").alias("imag_part"),
    )


def generate_grid(specs: DataFrame) -> DataFrame:
    """(grid_id, real_part, imag_part): the candidate points of every valid request."""
    return _indexed_grid(specs).select("grid_id", "real_part", "imag_part")


def mandelbrot_picture(specs: DataFrame, method: str = "vectorized") -> DataFrame:
    """(grid_id, line, text): each request drawn from the top, ``*`` for points inside the set."""
    points = classify(_indexed_grid(specs), method=method)
    mark = F.when(F.col("outcome").isin(*INSIDE), "*").otherwise(".")
    marks = F.array_sort(F.collect_list(F.struct("j", mark.alias("mark"))))
    return points.groupBy("grid_id", (F.col("n") - 1 - F.col("k")).alias("line")).agg(F.array_join(marks["mark"], "").alias("text"))


def inside(df: DataFrame) -> DataFrame:
    return df.filter(F.col("outcome").isin(*INSIDE))


def grid_mandelbrot(specs: DataFrame, method: str = "vectorized") -> DataFrame:
    """(grid_id, real, imag, mag) for the grid points judged inside the set."""
    return inside(classify(generate_grid(specs), method=method)).select(
        "grid_id", F.col("real_part").alias("real"), F.col("imag_part").alias("imag"), "mag"
    )


def _outcome_counts() -> list[Column]:
    return [
        F.count(F.when(F.col("outcome") == ESCAPED, True)).alias("escaped"),
        F.count(F.when(F.col("outcome") == CONVERGED, True)).alias("converged"),
        F.count(F.when(F.col("outcome") == BOUNDED, True)).alias("bounded"),
    ]


def mandelbrot_grid_summary(specs: DataFrame, method: str = "vectorized") -> DataFrame:
    """Per request: points, escaped, converged, bounded and kept (0s when invalid)."""
    counts = classify(generate_grid(specs), method=method).groupBy("grid_id").agg(*_outcome_counts())
    requests = specs.select(
        "grid_id", F.when(valid_specs(specs), F.col("n").cast("bigint") * F.col("n")).otherwise(0).alias("points")
    )
    joined = requests.join(counts, "grid_id", "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("escaped", "converged", "bounded")]
    return joined.select("grid_id", "points", *filled).withColumn("kept", F.col("converged") + F.col("bounded"))


def escape_time(points: DataFrame, method: str = "vectorized") -> DataFrame:
    """(point_id, real_part, imag_part, outcome, steps, mag) for every input row."""
    cols = points.select("point_id", "real_part", "imag_part")
    return classify(spread(cols), method=method)


def mandelbrot_points(points: DataFrame, method: str = "vectorized") -> DataFrame:
    """(real, imag, mag) for every input row whose point is inside the set."""
    cols = points.select("real_part", "imag_part")
    return inside(classify(spread(cols), method=method)).select(
        F.col("real_part").alias("real"), F.col("imag_part").alias("imag"), "mag"
    )


def escape_step_histogram(points: DataFrame, method: str = "vectorized") -> DataFrame:
    """(outcome, steps, points): rows per outcome and deciding step."""
    return (
        escape_time(points, method)
        .groupBy("outcome", "steps")
        .agg(F.count(F.lit(1)).alias("points"))
    )


def kept_share_by_request(points: DataFrame, method: str = "vectorized") -> DataFrame:
    """(request_id, points, kept, kept_share) over distinct point ids.

    Points are classified where they are read and only then de-duplicated by
    point id (copies share their classification), so the compute is spread
    by the scan and the exchange carries a flag instead of coordinates.
    """
    cols = points.select("point_id", "request_id", "real_part", "imag_part")
    classified = classify(spread(cols), method=method).select(
        "point_id", "request_id", F.col("outcome").isin(*INSIDE).alias("kept")
    )
    distinct = classified.dropDuplicates(["point_id"])
    return (
        distinct.groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("points"), F.count(F.when(F.col("kept"), True)).alias("kept"))
        .withColumn("kept_share", F.col("kept") / F.col("points"))
    )


def point_report_lines(accepted: DataFrame) -> DataFrame:
    """'<real> + <imag>j, <mag>': six decimals, then 12 significant digits."""
    return accepted.select(
        F.concat(
            F.format_string("%.6f", F.bround("real", 6)), F.lit(" + "),
            F.format_string("%.6f", F.bround("imag", 6)), F.lit("j, "),
            significant_digits("mag", 12),
        ).alias("line")
    )


def _strip_zeros(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def significant_digits(c: str, digits: int) -> Column:
    """A double written with ``digits`` significant digits, trailing zeros dropped.

    Plain notation for decimal exponents -4 .. digits-1 and scientific
    notation (``1.5e-05``) otherwise, like the C ``%g`` conversion.
    """
    sci = F.format_string(f"%.{digits - 1}e", F.col(c))
    exponent = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int")
    plain = _strip_zeros(sci.cast("decimal(38,20)").cast("string"))
    mantissa = _strip_zeros(F.regexp_extract(sci, r"^(-?[0-9.]+)e", 1))
    scientific = F.concat(
        mantissa, F.lit("e"), F.when(exponent < 0, "-").otherwise("+"),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    return (
        F.when(F.col(c).isNull(), F.lit(None))
        .when(F.col(c) == 0, F.lit("0"))
        .when((exponent >= -4) & (exponent < digits), plain)
        .otherwise(scientific)
    )
