"""Spreading compute-heavy work over the cluster's cores.

Large tables arrive as many partitions and need nothing.  A table in a single
large file arrives as one; a session that reads such tables can set
``spark.rillet.inputPartitions`` to have rows redistributed before they are
parsed, tokenised or classified.  Without the setting no shuffle is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

INPUT_PARTITIONS_CONF = "spark.rillet.inputPartitions"


def compute_partitions(df: DataFrame, per_core: int = 3) -> int:
    """Partitions for a compute-heavy stage: a few per core of the cluster."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism * per_core)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin redistribution into the number of partitions that the session names, if any."""
    parts = df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, None)
    return df.repartition(int(parts)) if parts and not df.isStreaming else df
