"""As-of joins: attach to each event the last sample taken before it.

Both tables are cut into slots of a minute.  Within a slot, events and samples
are put in order and the last sample is carried forward; what came before the
slot is told by the last sample of each earlier slot.  A busy hour is thus
shared by many tasks, however far back an event has to look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.timeparts import seconds_between

SLOT_MICROS = 60_000_000
SLOTS_TOGETHER = 1_440

# Reference SQL (DuckDB) over views ``posts`` and ``readings``.
POST_READINGS_SQL = """
WITH p AS (SELECT DISTINCT post_id, posted_at FROM posts),
r AS (SELECT DISTINCT reading_id, taken_at, col0, col1 FROM readings
      QUALIFY row_number() OVER (PARTITION BY taken_at ORDER BY reading_id DESC) = 1)
SELECT post_id, reading_id, (epoch_us(posted_at) - epoch_us(taken_at)) / 1e6 AS age_seconds, col0, col1
FROM p ASOF LEFT JOIN r ON p.posted_at >= r.taken_at
"""


def last_before(events: DataFrame, samples: DataFrame, at: str, taken: str, tie: str) -> DataFrame:
    """All ``events`` with the latest of ``samples`` at or before their time, as struct ``sample``.

    Of several samples taken at that moment, the one with the greatest ``tie``
    counts.  ``sample`` is null before the first one.
    """
    def slot(time: str):
        return F.floor(F.unix_micros(time) / F.lit(SLOT_MICROS))

    rest = [c for c in samples.columns if c not in (taken, tie)]
    known = samples.select(slot(taken).alias("slot"), F.col(taken).alias("time"), F.struct(taken, tie, *rest).alias("sample"))
    asked = events.select(slot(at).alias("slot"), F.col(at).alias("time"), F.struct(*events.columns).alias("event"))
    both = asked.unionByName(known, allowMissingColumns=True)
    order = Window.partitionBy("slot").orderBy("time", F.col("event").isNotNull(), "sample")
    filled = both.withColumn("near", F.last("sample", ignorenulls=True).over(order)).where(F.col("event").isNotNull())

    # One row for each slot, then one for each day; a later sample is the greater struct.
    latest = both.groupBy("slot").agg(F.max("sample").alias("latest")).withColumn("day", F.floor(F.col("slot") / SLOTS_TOGETHER))
    earlier = (Window.unboundedPreceding, -1)
    today = F.max("latest").over(Window.partitionBy("day").orderBy("slot").rowsBetween(*earlier))
    days = latest.groupBy("day").agg(F.max("latest").alias("latest"))
    days = days.select("day", F.max("latest").over(Window.orderBy("day").rowsBetween(*earlier)).alias("past"))
    before = latest.withColumn("today", today).join(days, "day").select("slot", F.coalesce("today", "past").alias("before"))
    return filled.join(before, "slot").select("event.*", F.coalesce("near", "before").alias("sample"))


def post_readings(posts: DataFrame, readings: DataFrame) -> DataFrame:
    """(post_id, reading_id, age_seconds, col0, col1): the last reading before each post, once per post."""
    written = posts.select("post_id", "posted_at").distinct()
    joined = last_before(written, readings.select("reading_id", "taken_at", "col0", "col1"), "posted_at", "taken_at", "reading_id")
    return joined.select("post_id", "sample.reading_id", seconds_between("posted_at", "sample.taken_at").alias("age_seconds"), "sample.col0", "sample.col1")
