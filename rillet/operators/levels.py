"""Stretches of steady level in the readings of each upload batch, to date the hours at which a sensor shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.timeparts import hour_start, utc_hour


def best_cuts(n: np.ndarray, mean: np.ndarray, squares: np.ndarray) -> list[int]:
    """Where each segment of the cheapest division of some hours starts.

    An hour has ``n`` values with their ``mean`` and sum of ``squares`` about
    it.  A segment costs its squared deviations and twice the logarithm of the
    number of all values times their variance.  Ties go to fewer segments, then
    to earlier cuts.
    """
    apart = mean - (n * mean).sum() / n.sum()
    about = squares + n * apart**2
    if about.sum() <= 1e-15 * n.sum():
        return [0]  # equal values
    size, sums, total = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, n * apart, about))
    each, hours = 2 * np.log(n.sum()) * about.sum() / n.sum(), len(n)
    cost, parts, after = np.zeros(hours + 1), np.zeros(hours + 1, int), np.full(hours + 1, hours)
    for at in range(hours - 1, -1, -1):
        ends = np.arange(at + 1, hours + 1)
        own = total[ends] - total[at] - (sums[ends] - sums[at]) ** 2 / (size[ends] - size[at]) + each + cost[ends]
        tied = np.flatnonzero(own <= own.min() + 1e-12 * total[-1])
        best = tied[np.argmin(parts[ends[tied]])]
        cost[at], parts[at], after[at] = own[best], parts[ends[best]] + 1, ends[best]
    starts = [0]
    while after[starts[-1]] < hours:
        starts.append(int(after[starts[-1]]))
    return starts


def reading_levels(readings: DataFrame, columns: tuple[str, ...] = ("col0", "col1")) -> DataFrame:
    """(batch_id, column, first_hour, last_hour, n, mean): one row per segment of steady level.

    Nulls, NaN and infinite values are left out, and hours are never split.
    Readings are summed per hour before a batch comes together, so one task
    gets a row for each hour that the batch covers, however many its readings.
    """
    values = readings.select("batch_id", utc_hour("taken_at").alias("hour"), F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("x")) for c in columns])))
    usable = F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") != float("inf"))
    hourly = values.where(usable).groupBy("batch_id", "column", "hour").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), (F.var_pop("x") * F.count("x")).alias("squares")
    )

    def divide(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("hour")
        starts = best_cuts(*(batch[c].to_numpy(np.float64) for c in ("n", "mean", "squares")))
        total = (batch["n"] * batch["mean"]).to_numpy()
        n, hour = np.add.reduceat(batch["n"].to_numpy(), starts), batch["hour"].to_numpy()
        last = hour[np.append(starts[1:], len(batch)).astype(int) - 1]
        return pd.DataFrame({"batch_id": batch["batch_id"].iloc[0], "column": batch["column"].iloc[0], "first": hour[starts], "last": last, "n": n, "mean": np.add.reduceat(total, starts) / n})

    found = hourly.groupBy("batch_id", "column").applyInPandas(divide, "batch_id bigint, column string, first bigint, last bigint, n bigint, mean double")
    return found.select("batch_id", "column", hour_start("first").alias("first_hour"), hour_start("last").alias("last_hour"), "n", "mean")
