"""Deterministic training folds by document id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(key: str, parts: int) -> Column:
    """The CRC-32 of the id's text modulo ``parts``; -1 without an id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts, F.lit(-1)).cast("int")
