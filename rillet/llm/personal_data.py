"""Personal data in text: known formats, and identifiers found from their context.

E-mail and IP addresses, payment cards and phone numbers are recognised by
their format.  They then serve as seeds.  The words before a seed form a
lexical pattern; patterns and the identifiers they precede form a graph, and a
pattern is trusted if most of its identifiers are known.  Trusted patterns
make their other identifiers known, which in turn supports further patterns.
Only DataFrame functions are used, and each step aggregates before it
shuffles, so that frequent patterns are no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.sources.workspace import stored

_LOCAL = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Each kind's pattern and the SQL condition that a match ``h`` must meet.  Possessive
#: quantifiers and the conditions before a start keep the search linear in the text.
FORMATS = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", rf"h rlike r'^{_OCTET}(?:\.{_OCTET}){{3}}$'"),
    "card": (
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        "length(translate(h, ' -', '')) <= 19 and luhn_check(translate(h, ' -', ''))",
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "length(regexp_replace(h, '[^0-9]', '')) between 9 and 15"),
}
KINDS = list(FORMATS)

#: Any other token with a digit may be an identifier, if it has four digits or more.
IDENTIFIER = (r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "length(regexp_replace(h, '[^0-9]', '')) >= 4")

#: A trusted pattern precedes at least this many different known identifiers ...
SUPPORT = 5
#: ... and at least this share of all its different identifiers is known.
CONFIDENCE = 0.7

_SPAN = "array<struct<start:int,end:int,value:string>>"


def located(text: str, pattern: str, condition: str) -> Column:
    """Matches of ``pattern`` in the column ``text`` that meet ``condition``, with their code-point offsets.

    Spark returns matches without offsets; the text between the matches tells them.
    """
    return F.expr(
        f"""aggregate(
            zip_with(split({text}, r'{pattern}', -1), regexp_extract_all({text}, r'{pattern}', 0), (g, h) -> struct(g, h)),
            struct(0 as at, cast(array() as {_SPAN}) as found),
            (a, x) -> struct(
                a.at + length(x.g) + coalesce(length(x.h), 0) as at,
                if(coalesce(exists(array(x.h), h -> h is not null and {condition}), false),
                   concat(a.found, array(struct(a.at + length(x.g) as start, a.at + length(x.g) + length(x.h) as end, x.h as value))),
                   a.found) as found),
            a -> a.found)"""
    )


def with_formats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add one array of spans per kind: ``_email``, ``_ip``, ``_card`` and ``_phone``."""
    needs = {"email": "@", "phone": "+"}
    none = F.array().cast(_SPAN)
    for kind, (pattern, condition) in FORMATS.items():
        present = F.contains(F.col(text), F.lit(needs[kind])) if kind in needs else F.col(text).rlike("[0-9]")
        docs = docs.withColumn(f"_{kind}", F.when(present, located(text, pattern, condition)).otherwise(none))
    return docs


def occurrences(docs: DataFrame) -> DataFrame:
    """One row per document: its known spans and its other possible identifiers with the words before them."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_formats(rows).withColumn("_other", F.when(F.col("text").rlike("[0-9]"), located("text", *IDENTIFIER)).otherwise(F.array().cast(_SPAN)))
    parts = [f"transform(_{k}, s -> struct({i} as kind, s.start as start, s.end as end, s.value as value))" for i, k in enumerate(KINDS)]
    base = F.expr(f"concat({', '.join(parts)})")
    rows = rows.withColumn("base", base)
    before = "regexp_extract(lower(substring(text, greatest(s.start - 60, 0) + 1, least(s.start, 60))), r'(\\S+\\s+\\S+)\\s*$', 1)"
    value = "regexp_replace(s.value, r'\\p{Punct}+$', '')"
    known = f"transform(base, s -> struct(s.kind as kind, s.start as start, s.end as end, s.value as value, {before} as pattern))"
    free = "filter(_other, s -> not exists(base, b -> b.start < s.end and s.start < b.end))"
    other = f"transform({free}, s -> struct(cast(null as int) as kind, s.start as start, s.start + length({value}) as end, {value} as value, {before} as pattern))"
    return rows.select("doc_id", "text_hash", F.expr(f"concat({known}, {other})").alias("found"))


def bootstrap(found: DataFrame) -> DataFrame:
    """Identifiers that trusted patterns make known, directly or through others: ``value`` and ``kind``."""
    edges = found.select(F.explode("found").alias("s")).select("s.*").where("pattern <> ''")
    edges = stored(edges.groupBy("pattern", "value").agg(F.min("kind").alias("seed")), "patterns")
    known, size = None, 0
    while True:
        graph = edges if known is None else edges.join(known, "value", "left").withColumn("seed", F.coalesce("seed", "kind")).drop("kind")
        trusted = graph.groupBy("pattern").agg(F.count("seed").alias("n"), F.count("*").alias("all"), F.mode("seed", True).alias("kind"))
        trusted = trusted.where((F.col("n") >= SUPPORT) & (F.col("n") < F.col("all")) & (F.col("n") >= CONFIDENCE * F.col("all")))
        new = graph.where("seed is null").drop("seed").join(trusted.select("pattern", "kind"), "pattern").select("value", "kind")
        known = stored((new if known is None else known.unionByName(new)).groupBy("value").agg(F.min("kind").alias("kind")), "known")
        before, size = size, known.count()
        if size == before:
            return known


def personal_spans(docs: DataFrame) -> DataFrame:
    """All personal data of each document.

    Columns: ``doc_id``, ``text_hash``, ``base`` (spans known by their format)
    and ``added`` (spans found by context), both arrays of kind (its place in
    ``KINDS``), start and end in code points, in that order.  Null and empty
    texts have no spans.  Repeated rows each get their row.
    """
    found = stored(occurrences(docs), "identifiers")
    known = bootstrap(found)
    open_ones = found.select("doc_id", "text_hash", F.explode("found").alias("s")).where("s.kind is null")
    added = open_ones.withColumn("value", F.col("s.value")).join(known, "value")
    added = added.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("kind", F.col("s.start").alias("start"), F.col("s.end").alias("end")))).alias("added"))
    base = F.transform(F.filter("found", lambda s: s["kind"].isNotNull()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    added = added.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "added")
    rows = found.select("doc_id", "text_hash", base.alias("base"))
    joined = rows.join(added, rows["doc_id"].eqNullSafe(added["_id"]) & (rows["text_hash"] == added["_hash"]), "left")
    return joined.select("doc_id", "text_hash", "base", F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>")).alias("added"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """Replace each span of personal data in ``text`` by its kind in brackets; all else stays."""
    found = personal_spans(docs).where("size(base) + size(added) > 0")
    # Repeated rows have equal spans.
    found = found.withColumn("_n", F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0)))).where("_n = 1")
    cuts = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), cuts.alias("_cuts"))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"]), "left")
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    text = docs["text"]
    kept = F.aggregate(
        found["_cuts"],
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.element_at(names, s["kind"] + 1))).alias("out"),
        ),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    clean = F.when(found["_cuts"].isNull(), text).otherwise(kept)
    return joined.select(*[clean.alias(c) if c == "text" else docs[c] for c in docs.columns])
