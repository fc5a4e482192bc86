"""The (word, count) template queries against plain Python."""

from __future__ import annotations

from collections import Counter

from conftest import bag
from rillet.operators import tallies
from rillet.plans import queries as q


def test_sql_upper_filter_uses_full_case_mapping(spark, odd):
    rows = spark.read.parquet(f"{odd}/word_tallies.parquet").collect()
    expected = bag((None if r.word is None else r.word.upper(), r["count"]) for r in rows
                   if r["count"] is not None and r["count"] > 1)
    assert bag(q.sql_upper_filter(spark, odd).collect()) == expected
    df = spark.createDataFrame([("straße", 2), ("ı", 3), (None, 5), ("x", 1)], "word STRING, count INT")
    assert sorted(tallies.sql_upper_filter(spark, df).collect(), key=repr) == sorted(
        [("STRASSE", 2), ("I", 3), (None, 5)], key=repr)


def test_totals_and_filter_on_odd_rows(spark, odd):
    rows = spark.read.parquet(f"{odd}/word_tallies.parquet").collect()
    totals = {}
    for r in rows:
        n, t = totals.get(r.word, (0, None))
        totals[r.word] = (n + 1, t if r["count"] is None else (t or 0) + r["count"])
    assert bag(q.tally_totals(spark, odd).collect()) == bag((w, n, t) for w, (n, t) in totals.items())
    kept = Counter((r.word, r["count"]) for r in rows if r["count"] is not None and r["count"] > 1)
    assert bag(q.template_filter_job(spark, odd).collect()) == bag(kept.elements())
    assert bag(q.project_rename(spark, odd).collect()) == bag((r.word, r["count"]) for r in rows)
