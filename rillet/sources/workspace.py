"""Where jobs put the folders they write for themselves.

Intermediate tables, stream checkpoints and round-trip folders go below the
shared folder that the cluster names in ``spark.checkpoint.dir``.  Every
executor must reach that folder, so a session without the setting is refused
instead of falling back to a folder that only one machine sees.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error that names the setting if there is none."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"Set {CHECKPOINT_CONF} to a folder that the driver and all executors share.")
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path, unique to this call, under the checkpoint folder (not created)."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a read of the table and not
    a repetition of the work behind it.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
