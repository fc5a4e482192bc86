"""Plugging caller-supplied Python functions into a query.

Built-in expressions are the fast path and every query of this library has
one.  These helpers are for callers who bring their own row logic:

* :func:`apply_row_function` applies a one-row function declared with its
  result type (here a record) as an Arrow-batched Python UDF;
* :func:`keep_accepted` applies a two-argument function that returns a record
  or ``None`` and keeps the non-null results, evaluating it once per row;
* :func:`apply_table_function` expands each row through a table function
  that yields zero or more rows (a Python UDTF in a lateral join).

The defaults reproduce built-in operators, so each path can be checked
against its built-in twin: :func:`rillet.functions.json_record.parse_car_line`,
:func:`rillet.functions.escape_time.classify_point` and :class:`LineTokens`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from rillet.functions.escape_time import classify_point
from rillet.functions.json_record import parse_car_line
from rillet.functions.text import python_tokens

CAR_RECORD = "car STRING, attr STRING"
POINT_RECORD = "real DOUBLE, imag DOUBLE, mag DOUBLE"


def apply_row_function(
    df: DataFrame, fn: Callable, result_type: str, *inputs: str, name: str = "record"
) -> DataFrame:
    """Add column ``name`` = fn(*inputs), declared with ``result_type``."""
    f = F.udf(fn, result_type, useArrow=True)
    return df.withColumn(name, f(*[F.col(c) for c in inputs]))


def _guarded(fn: Callable) -> Callable:
    def call(*args):
        try:
            return fn(*args)
        except Exception:  # an error inside the caller's function counts as "no result"
            return None

    return call


def keep_accepted(
    df: DataFrame, fn: Callable, result_type: str, *inputs: str, name: str = "result"
) -> DataFrame:
    """Rows where fn(*inputs) is not null, with the result's fields flattened.

    The function is marked non-deterministic so that the optimizer evaluates
    it exactly once per row instead of copying it into the null filter.
    """
    f = F.udf(_guarded(fn), result_type, useArrow=True).asNondeterministic()
    applied = df.select(f(*[F.col(c) for c in inputs]).alias(name))
    return applied.filter(F.col(name).isNotNull()).select(f"{name}.*")


def parse_with_row_function(facts: DataFrame, fn: Callable = parse_car_line) -> DataFrame:
    """(fact_id, car, attr) through a record-returning row function."""
    out = apply_row_function(facts, fn, CAR_RECORD, "json_line")
    return out.select("fact_id", "record.car", "record.attr")


def classify_with_row_function(points: DataFrame, fn: Callable = classify_point) -> DataFrame:
    """(real, imag, mag) of the points a two-argument row function accepts."""
    return keep_accepted(points, fn, POINT_RECORD, "real_part", "imag_part")


@udtf(returnType="word: string")
class LineTokens:
    """Table function: the lower-cased whitespace-separated tokens of a line."""

    def eval(self, line: str | None):
        for token in python_tokens(line):
            yield (token,)


def apply_table_function(df: DataFrame, table_function=LineTokens, column: str = "line") -> DataFrame:
    """The rows a table function yields for each input row; input columns dropped."""
    joined = df.select(column).lateralJoin(table_function(F.col(column).outer()))
    return joined.drop(column)
