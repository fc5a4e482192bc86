"""Seeded, distributed generators of sample input tables.

Each value is a function of (seed, column, row id) only: the first eight hex
digits of ``md5("<seed>:<column>:<id>")`` divided by 2^32 give a uniform draw
in [0, 1).  Results are therefore identical for any number of partitions or
executors and reproducible across runs, unlike ``rand(seed)``, whose stream
depends on the partitioning.  ``spark.range`` spreads the rows over
``partitions`` tasks, so tables of any size are generated in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TWO_TO_32 = float(2 ** 32)


def uniform(seed: int, column: str, row_id: Column | str = "id") -> Column:
    """Deterministic uniform draw in [0, 1) per (seed, column, row id)."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(column), rid.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(TWO_TO_32)


def generate_posts(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    tags: Sequence[str] = ("#alpha", "#beta", "#gamma"),
    text: str = "Example post about stream processing",
    partitions: int | None = None,
) -> DataFrame:
    """(line): ``text`` followed by one of ``tags``, chosen uniformly per row."""
    ids = spark.range(0, rows, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    pick = F.floor(uniform(seed, "tag") * len(tags)).cast("int") + 1
    tag = F.element_at(F.array(*[F.lit(t) for t in tags]), pick)
    return ids.select(F.concat_ws(" ", F.lit(text), tag).alias("line"))


def generate_uniform(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    columns: Sequence[str] = ("col0", "col1"),
    partitions: int | None = None,
) -> DataFrame:
    """Uniform draws from [0, 1) to six decimals (half to even), one column each."""
    ids = spark.range(0, rows, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    return ids.select(*[F.bround(uniform(seed, c), 6).alias(c) for c in columns])
