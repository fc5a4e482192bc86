"""Enrichment of JSON car records with an attribute dimension.

Facts are JSON lines; the dimension maps ``attr_key`` to ``attr_value``.
Parsing follows :mod:`rillet.functions.json_record`; the join compares
``attr`` and ``attr_key`` as exact text (no trimming, case-sensitive, ``'07'``
is not ``'7'``) and a null never matches.  Repeated dimension keys multiply
rows, as an inner join does.

Spark chooses how to join by the size of the dimension in bytes; in a
shuffled join, adaptive execution splits the hot ``attr`` value (about a tenth
of all facts) over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.json_record import key_set, with_car_record
from rillet.operators.partitioning import spread


def parse_facts(facts: DataFrame, line: str = "json_line") -> DataFrame:
    """Add ``valid``, ``car``, ``attr`` and ``keys`` columns to the facts."""
    return with_car_record(spread(facts), line)


def json_extract(facts: DataFrame) -> DataFrame:
    """(fact_id, valid, car, attr): one row per input row."""
    return parse_facts(facts).select("fact_id", "valid", "car", "attr")


def struct_fields(facts: DataFrame) -> DataFrame:
    """Parse into a (car, attr) record, drop failed parses, read the fields out."""
    parsed = parse_facts(facts).select(
        "fact_id", F.when(F.col("valid"), F.struct("car", "attr")).alias("record")
    )
    return parsed.filter(F.col("record").isNotNull()).select("fact_id", "record.car", "record.attr")


def valid_records(facts: DataFrame) -> DataFrame:
    """Parsed facts that are valid records, with every fact column kept."""
    return parse_facts(facts).filter(F.col("valid")).drop("valid", "keys")


def _dimension(dim: DataFrame) -> DataFrame:
    """Dimension rows that can match: a null key never equals anything."""
    return dim.filter(F.col("attr_key").isNotNull()).select("attr_key", "attr_value")


def _matched(facts: DataFrame, dim: DataFrame) -> DataFrame:
    records, d = valid_records(facts), _dimension(dim)
    return records.join(d, records["attr"] == d["attr_key"], "inner")


def dimension_join(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """(fact_id, car, attr, attr_value) for each matching (record, dimension row)."""
    return _matched(facts, dim).select("fact_id", "car", "attr", "attr_value")


def json_enrichment(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """(car, attr_value): the enriched records; only the column ``json_line`` is needed."""
    return _matched(facts, dim).select("car", "attr_value")


def unmatched_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """(fact_id, car, attr) of valid records that match no dimension key."""
    records = valid_records(facts).select("fact_id", "car", "attr")
    d = _dimension(dim).select("attr_key")
    return records.join(d, records["attr"] == d["attr_key"], "left_anti")


def malformed_json(facts: DataFrame) -> DataFrame:
    """(fact_id, source_file, json_line) of the lines that are not one JSON object."""
    return parse_facts(facts).filter(~F.col("valid")).select("fact_id", "source_file", "json_line")


def attr_value_counts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """(attr_value, records, distinct_cars) over the enriched records."""
    return json_enrichment(facts, dim).groupBy("attr_value").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("car").alias("distinct_cars"),
    )


def json_key_profile(facts: DataFrame) -> DataFrame:
    """(keys, rows): rows per sorted top-level key set; null for invalid lines."""
    return (
        parse_facts(facts)
        .select(key_set(F.col("keys")).alias("keys"))
        .groupBy("keys")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def enrichment_lines(enriched: DataFrame) -> DataFrame:
    """'This <car> is <attr_value>' per enriched row; nulls print as ''."""
    return enriched.select(
        F.concat(
            F.lit("This "), F.coalesce("car", F.lit("")), F.lit(" is "), F.coalesce("attr_value", F.lit(""))
        ).alias("line")
    )


def source_file_quality(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """(source_file, rows, malformed, unmatched): the faults of each delivered file.

    Rows are counted per file and attr before the join, so a frequent attr
    crosses the network a few times only.
    """
    counts = parse_facts(facts).groupBy("source_file", "valid", "attr").agg(F.count(F.lit(1)).alias("n"))
    keys = _dimension(dim).select("attr_key").distinct()
    marked = counts.join(keys, counts["attr"] == keys["attr_key"], "left")
    lost = F.col("valid") & F.col("attr_key").isNull()
    return marked.groupBy("source_file").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~F.col("valid"), F.col("n")).otherwise(0)).alias("malformed"),
        F.sum(F.when(lost, F.col("n")).otherwise(0)).alias("unmatched"),
    )


def whole_number(text: str) -> Column:
    """The digits of a text that means a whole number, without leading zeros; else null."""
    return F.nullif(F.regexp_extract(text, r"\A *0*([0-9]+)(?:\.0+)? *\z", 1), F.lit(""))


def attr_key_repairs(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """(attr, records, suggested_key) for each attr value without a dimension row.

    The suggestion is the shortest key that means the same whole number, then
    the first in code-point order.  Values that mean none are joined under a
    key of their own instead of all under null.
    """
    keys = _dimension(dim).select("attr_key").distinct()
    attrs = valid_records(facts).filter(F.col("attr").isNotNull()).groupBy("attr").agg(F.count(F.lit(1)).alias("records"))
    missing = attrs.join(keys, attrs["attr"] == keys["attr_key"], "left_anti")
    missing = missing.withColumn("number", F.coalesce(whole_number("attr"), F.concat(F.lit("="), "attr")))
    shortest = F.min(F.struct(F.length("attr_key").alias("size"), "attr_key"))["attr_key"]
    known = keys.withColumn("number", whole_number("attr_key")).filter(F.col("number").isNotNull())
    return missing.join(known.groupBy("number").agg(shortest.alias("suggested_key")), "number", "left").select(
        "attr", "records", "suggested_key"
    )
