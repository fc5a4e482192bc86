"""Small stored summaries of the posts of each hour, to answer questions about any period.

A summary holds sketches that merge without loss of their error bound: one for
the number of different authors, one for the quantiles of the delivery delay.
New posts add summaries of their own beside the stored ones, so neither the
old posts nor the old summaries are read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.timeparts import hour_start, seconds_between, utc_day, utc_hour

#: Sizes of the sketches: a standard error of 0.8% for authors, and ranks within 0.2% for delays.
AUTHOR_BITS, DELAY_ITEMS = 14, 3000
SUMMARIES = "hour TIMESTAMP, rows BIGINT, authors BINARY, delays BINARY"
PERIODS = (1, 7, 28)


def hourly_summaries(posts: DataFrame) -> DataFrame:
    """(hour, rows, authors, delays) per UTC hour of posting."""
    delay = seconds_between("ingested_at", "posted_at")
    sums = posts.groupBy(utc_hour("posted_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("author_id", AUTHOR_BITS).alias("authors"),
        F.kll_sketch_agg_double(delay, DELAY_ITEMS).alias("delays"),
    )
    return sums.withColumn("hour", hour_start("hour"))


def add_summaries(posts: DataFrame, folder: str, name: str) -> None:
    """Store the summaries of new posts in ``folder``; the same ``name`` again replaces what it stored."""
    hourly_summaries(posts).write.mode("overwrite").parquet(os.path.join(folder, f"delivery={name}"))


def active_authors(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """(last_day, days, authors, delay_median, delay_p99) for every day and length of period, from summaries alone.

    Summaries are merged per day first, so a period merges one per day.  Days
    without posts have periods too; one without any post has no delays.
    """
    daily = summaries.groupBy(utc_day("hour").alias("day")).agg(
        F.hll_union_agg("authors").alias("authors"), F.kll_merge_agg_double("delays").alias("delays")
    )
    lengths = F.array(*[F.lit(n) for n in periods])
    ends = summaries.agg(F.min(utc_day("hour")).alias("first"), F.max(utc_day("hour")).alias("last"))
    asked = ends.select(F.explode(F.sequence("first", "last")).alias("last_day")).withColumn("days", F.explode(lengths))
    covered = asked.withColumn("day", F.explode(F.sequence(F.date_sub("last_day", F.col("days") - 1), "last_day")))
    merged = covered.join(daily, "day", "left").groupBy("last_day", "days").agg(
        F.hll_union_agg("authors").alias("authors"), F.kll_merge_agg_double("delays").alias("delays"), F.count("delays").alias("n")
    )

    def delay(share: float):
        return F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("delays", F.lit(share)))

    number = F.when(F.col("n") > 0, F.hll_sketch_estimate("authors")).otherwise(0).cast("bigint")
    return merged.select("last_day", "days", number.alias("authors"), delay(0.5).alias("delay_median"), delay(0.99).alias("delay_p99"))
