"""Landing a stored table piece by piece in the order in which its rows arrived.

Files of one folder have no reliable order of arrival: many tasks write them at
once, and some stores keep no exact times.  So a piece is added only after the
stream has taken in the one before it.  Each piece is written by as many tasks
as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def land_by_arrival(table: DataFrame, arrival: Column, folder: str, pieces: int) -> Iterator[int]:
    """Append the rows of ``table`` to ``folder``, earliest first, and stop after each piece for its reader.

    ``arrival`` is a number or a timestamp.  Pieces cover equal spans of it; a
    row without it comes first.  In a table stored roughly by arrival, Parquet
    statistics keep the scan for a piece to its own part.
    """
    ends = table.agg(F.min(arrival).alias("low"), F.max(arrival).alias("high")).first()
    low, high = ends["low"], ends["high"]
    cuts = [low + (high - low) * i / pieces for i in range(1, pieces)] if low is not None else []
    for i in range(len(cuts) + 1):
        own = F.lit(True) if i == 0 else arrival >= F.lit(cuts[i - 1])
        if i < len(cuts):
            own &= arrival < F.lit(cuts[i])
        table.where(own | arrival.isNull() if i == 0 else own).write.mode("append").parquet(folder)
        yield i
