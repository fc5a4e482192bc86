"""Shards that each hold the corpus mixture: proportional stratified interleaving.

The rows of each source are put in a seeded random order.  A row's fractional
rank is its place in that order divided by the size of its source, so sorting
all rows by it spreads every source evenly over the whole sequence.  Cutting
the sequence into equal runs gives shards whose row counts differ by one at
most and whose mixture follows that of the corpus.

Ranks over the whole corpus never need all rows in one task.  Rows fall into
buckets by the leading bits of their sort key; the bucket sizes are summed up
to offsets, and rows are numbered within their bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 10_000


def _numbered(rows: DataFrame, group: list[str], bucket: str, order: list[str], name: str) -> DataFrame:
    """Number rows from 0 within ``group`` by ``order``, which must agree with the order of ``bucket``."""
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*group, bucket).agg(F.count("*").alias("_n"))
    offsets = sizes.select(*group, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, bucket).orderBy(*order)
    return (
        rows.withColumn("_within", F.row_number().over(within) - 1)
        .join(offsets, [*group, bucket])
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_before", "_within")
    )


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 17) -> DataFrame:
    """Place every row: the key, its text's checksum and size, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus 16; a null text counts as
    empty.  Rows without a source form a source of their own.  Repeated rows
    are placed one by one.  ``slot`` numbers the rows of a shard from 0.  With
    fewer rows than shards some shards stay empty; no rows give no rows.
    """
    content: Column = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("_key"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"),
        (F.octet_length(content) + F.lit(16)).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
    )
    rows = rows.withColumn("_order", F.xxhash64(F.lit(seed), "_key", "text_crc32"))
    total = docs.count()
    bits = max(1, (total // BUCKET_ROWS).bit_length())
    rows = rows.withColumn("_bucket", F.shiftright("_order", 64 - bits))
    ties = ["_order", "_key", "size"]
    ranked = _numbered(rows, ["_source"], "_bucket", ties, "_rank")
    per_source = rows.groupBy("_source").agg(F.count("*").alias("_rows"))
    # A phase of its own keeps small sources from all landing in the middle.
    phase = (F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) + 0.5) / float(1 << 20)
    ranked = ranked.join(per_source, "_source").withColumn("_share", (F.col("_rank") + phase) / F.col("_rows"))
    ranked = ranked.withColumn("_part", F.floor(F.col("_share") * (1 << bits)))
    placed = _numbered(ranked.withColumn("_all", F.lit(0)), ["_all"], "_part", ["_share", "_source", *ties], "_place")
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", F.col("_place") - first)
        .select(F.col("_key").alias(key), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` (unique keys) as one folder per shard, each file in slot order."""
    rows = docs.join(placed.select(key, "shard", "slot"), key)
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
