"""Histories of values that hold until the next record changes them.

Records are compared with their neighbours within each hour, and hours hand
their last value, their number of records and their first change on to each
other.  Only one row an hour is ever ordered over all of a key's time, so a car
with very many records is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.timeparts import utc_hour
from rillet.operators.enrichment import valid_records


def car_attribute_history(facts: DataFrame) -> DataFrame:
    """(car, period, attr, valid_from, valid_to, records): which attr each car had from when to when.

    Records count in order of arrival, then by id; one that repeats the attr
    before it extends that period.  Lines that are no valid record and records
    without a car or attr are left out.  The last period has no end.
    """
    records = valid_records(facts).where("car <> '' and attr <> ''").select("fact_id", "received_at", "car", "attr")
    records = records.dropDuplicates(["fact_id"]).withColumn("hour", utc_hour("received_at"))
    within, earlier = Window.partitionBy("car", "hour"), Window.partitionBy("car").orderBy("hour")
    order = within.orderBy("received_at", "fact_id")

    hours = records.groupBy("car", "hour").agg(F.count("*").alias("n"), F.max_by("attr", F.struct("received_at", "fact_id")).alias("last"))
    hours = hours.select(
        "car", "hour",
        F.lag("last").over(earlier).alias("carried"),
        (F.sum("n").over(earlier) - F.col("n")).alias("skipped"),
        F.sum("n").over(Window.partitionBy("car")).alias("total"),
    )
    placed = records.withColumns({"nth": F.row_number().over(order), "before": F.lag("attr").over(order)}).join(hours, ["car", "hour"])
    changes = placed.where(~F.col("attr").eqNullSafe(F.coalesce("before", "carried"))).select(
        "car", "hour", "attr", "total", F.struct((F.col("skipped") + F.col("nth")).alias("at"), F.col("received_at").alias("time")).alias("start")
    )

    hours = changes.groupBy("car", "hour").agg(F.count("*").alias("n"), F.min("start").alias("first"))
    hours = hours.select("car", "hour", (F.sum("n").over(earlier) - F.col("n")).alias("periods"), F.lead("first").over(earlier).alias("later"))
    order = within.orderBy("start")
    periods = changes.withColumns({"nth": F.row_number().over(order), "next": F.lead("start").over(order)}).join(hours, ["car", "hour"])
    end = F.coalesce("next", "later")
    return periods.select(
        "car",
        (F.col("periods") + F.col("nth")).cast("int").alias("period"),
        "attr",
        F.col("start.time").alias("valid_from"),
        end["time"].alias("valid_to"),
        (F.coalesce(end["at"], F.col("total") + 1) - F.col("start.at")).alias("records"),
    )
