"""Periods answered from stored summaries agree with the posts within the stated errors."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rillet.operators import summaries, topics
from rillet.plans import queries as q


def check(rows, posts) -> None:
    written = [(r.posted_at.date(), r.author_id, (r.ingested_at - r.posted_at).total_seconds()) for r in posts.collect()]
    days = {day for day, *_ in written}
    assert len(rows) == 3 * ((max(days) - min(days)).days + 1)
    for row in rows:
        own = [w for w in written if row.last_day - timedelta(days=row.days) < w[0] <= row.last_day]
        authors = len({author for _, author, _ in own})
        assert abs(row.authors - authors) <= max(1, 0.05 * authors)
        for share, value in ((0.5, row.delay_median), (0.99, row.delay_p99)):
            if not own:
                assert value is None
                continue
            assert sum(d < value for *_, d in own) <= (share + 0.005) * len(own)
            assert sum(d <= value for *_, d in own) >= (share - 0.005) * len(own)


def test_periods_from_summaries(spark, odd):
    check(q.active_authors(spark, odd).collect(), spark.read.parquet(f"{odd}/posts.parquet"))


def test_new_posts_add_their_own_summaries(spark, odd, scratch):
    # A gap of a month between two deliveries; the second is stored twice.
    posts = spark.read.parquet(f"{odd}/posts.parquet").limit(500)
    later = posts.select("author_id", *[(F.col(c) + F.expr("INTERVAL 60 DAYS")).alias(c) for c in ("posted_at", "ingested_at")])
    summaries.add_summaries(posts, scratch, "first")
    before = {name: os.listdir(os.path.join(scratch, name)) for name in os.listdir(scratch)}
    for _ in range(2):
        summaries.add_summaries(later, scratch, "second")
    assert before == {name: os.listdir(os.path.join(scratch, name)) for name in before}
    stored = spark.read.schema(summaries.SUMMARIES).parquet(scratch)
    check(summaries.active_authors(stored).collect(), posts.select(later.columns).unionByName(later))
    assert summaries.active_authors(stored.limit(0)).count() == 0


@pytest.mark.parametrize("rounds", [1, 5])
def test_labels_settle_on_planted_groups(spark, rounds):
    groups = [["a", "b", "c", "d"], ["e", "f", "g"], ["h"]]
    links = [(x, y) for group in groups for x in group for y in group]
    got = topics.spread_labels(spark.createDataFrame(links, "node string, linked string"), rounds)
    assert {r.node: r.label for r in got.collect()} == {x: group[0] for group in groups for x in group}
