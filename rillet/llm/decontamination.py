"""Benchmark decontamination: find and remove test passages in training text.

Every run of ten words of a benchmark item is a window; an item with fewer
words is one window.  A document that holds a window of ten words also holds
five of them from a position that is a multiple of five.  So only the short
runs at those positions are looked up in a broadcast hash set of the
benchmark's short runs, and only where one is found are the windows around it
compared word by word.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.sources.workspace import stored

WINDOW = 10

#: Characters that separate words, once A-Z are lower-cased: ASCII other than digits and letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

#: A benchmark's windows are broadcast up to this number; beyond it, they are joined by shuffle.
BROADCAST_WINDOWS = 2_000_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only.  In pure ASCII text that is what ``lower`` does, only faster."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def words(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), f"[{SEPARATORS}]+"), "")


def _marks(tokens: Column, span: int) -> Column:
    """For windows of ``span`` words: each position to look up, with the words of all windows whose first such position it is."""
    step = (span + 1) // 2
    near = lambda i: F.greatest(i - (step - 1), F.lit(0))
    mark = lambda i: F.struct(i.alias("at"), near(i).alias("first"), F.lit(span).alias("span"), F.slice(tokens, near(i) + 1, i + span - near(i)).alias("run"))
    none = F.array().cast("array<struct<at:int,first:int,span:int,run:array<string>>>")
    return F.when(F.size(tokens) >= span, F.transform(F.sequence(F.lit(0), F.size(tokens) - step, F.lit(step)), mark)).otherwise(none)


def _short(run: Column, at: Column, span: Column) -> Column:
    """Hash of the half window that starts at word ``at`` (from 0) of ``run``."""
    return F.xxhash64(F.slice(run, at + 1, F.floor((span + 1) / 2).cast("int")), span)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of each item: ``item``, ``span`` (its length), ``gram`` (its words)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    items = items.withColumn("span", F.least(F.size("w"), F.lit(window)))
    starts = F.sequence(F.lit(1), F.size("w") - F.col("span") + 1)
    grams = items.select("item", "span", F.explode(F.transform(starts, lambda i: F.slice("w", i, F.col("span")))).alias("gram"))
    return grams.distinct()


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """The documents as ``id``, ``text_hash`` and ``n_words``, and where windows occur in them.

    The second table has ``id``, ``text_hash``, ``at`` (first word, from 0),
    ``span`` and ``items``.
    """
    grams = stored(benchmark_windows(benchmark, window).groupBy("gram", "span").agg(F.collect_set("item").alias("items")), "windows")
    spans = [r[0] for r in grams.select("span").distinct().collect()]  # ``window`` values at most
    places = F.sequence(F.lit(0), F.floor(F.col("span") / 2).cast("int"))
    short = grams.select(F.explode(F.transform(places, lambda i: _short(F.col("gram"), i, F.col("span")))).alias("code")).distinct().withColumn("near", F.lit(True))
    if grams.count() <= BROADCAST_WINDOWS:
        grams, short = F.broadcast(grams), F.broadcast(short)
    tokens = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    none = F.array().cast("array<struct<at:int,first:int,span:int,run:array<string>>>")
    marks = F.concat(none, *[_marks(F.col("w"), span) for span in spans])
    # Each row holds the words near its mark only, as the whole text in each would be quadratic.  An
    # outer generator keeps Spark from filtering on its input, which would split the text once per mark.
    rows = tokens.select("id", "text_hash", F.size("w").alias("n_words"), marks.alias("marks"))
    rows = rows.select("id", "text_hash", "n_words", F.posexplode_outer("marks").alias("nth", "mark")).select("id", "text_hash", "n_words", "nth", "mark.*")
    rows = rows.withColumn("code", _short(F.col("run"), F.col("at") - F.col("first"), F.col("span"))).join(short, "code", "left")
    rows = stored(rows.where("near or coalesce(nth, 0) = 0").drop("code"), "marks")
    near = rows.where("near").select("id", "text_hash", "first", "span", F.posexplode(F.expr("transform(sequence(0, at - first), i -> slice(run, i + 1, span))")).alias("more", "gram"))
    hits = near.join(grams, ["gram", "span"]).select("id", "text_hash", (F.col("first") + F.col("more")).alias("at"), "span", "items")
    return rows.where("coalesce(nth, 0) = 0").select("id", "text_hash", "n_words"), hits


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document, its words, the words inside benchmark windows and the items found.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` (sorted).
    Null and empty texts have no words and no hits; an empty benchmark hits
    nothing.  Repeated rows each get their row.
    """
    rows, hits = find_hits(docs, benchmark, window)
    covered = hits.select("id", "text_hash", F.explode(F.expr("sequence(at, at + span - 1)")).alias("word")).distinct()
    n_hit = covered.groupBy("id", "text_hash").agg(F.count("*").alias("n_hit"))
    items = hits.select("id", "text_hash", F.explode("items").alias("item")).distinct()
    items = items.groupBy("id", "text_hash").agg(F.sort_array(F.collect_list("item")).alias("items"))
    found = n_hit.join(items, ["id", "text_hash"])
    found = found.withColumnsRenamed({"id": "_id", "text_hash": "_hash"})
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return joined.select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.greatest(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word inside a benchmark window, with the separators before it, out of the texts.

    All rows and columns stay; texts without a hit are returned unchanged.
    """
    _, hits = find_hits(docs, benchmark, window)
    cut = hits.select("id", "text_hash", F.explode(F.expr("sequence(at, at + span - 1)")).alias("word"))
    cut = cut.groupBy("id", "text_hash").agg(F.collect_set("word").alias("_cut"))
    cut = cut.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "_cut")
    letters = SEPARATORS.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")
    pieces = F.regexp_extract_all(docs["text"], F.lit(f"[{letters}]*+[^{letters}]++|[{letters}]++"), F.lit(0))
    left = F.array_join(F.filter(pieces, lambda piece, i: ~F.array_contains(cut["_cut"], i)), "")
    joined = docs.join(cut, docs["doc_id"].eqNullSafe(cut["_id"]) & (F.xxhash64(docs["text"]) == cut["_hash"]), "left")
    text = F.when(cut["_cut"].isNull(), docs["text"]).otherwise(left)
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
