"""Seeded generators give the same table for any partitioning."""

from __future__ import annotations

from collections import Counter

from conftest import bag
from rillet.operators import hashtags, stats
from rillet.sources.generators import generate_posts, generate_uniform


def test_uniform_is_partition_independent_and_in_range(spark):
    a = generate_uniform(spark, 5000, seed=7, partitions=1).collect()
    b = generate_uniform(spark, 5000, seed=7, partitions=13).collect()
    assert bag(a) == bag(b)
    assert all(0.0 <= r.col0 < 1.0 and 0.0 <= r.col1 < 1.0 for r in a)
    assert all(round(r.col0, 6) == r.col0 for r in a)
    means = stats.column_means(generate_uniform(spark, 20000, seed=1)).first()
    assert abs(means.mean_col0 - 0.5) < 0.02 and abs(means.mean_col1 - 0.5) < 0.02
    assert bag(a) != bag(generate_uniform(spark, 5000, seed=8).collect())


def test_posts_feed_the_hashtag_count(spark):
    posts = generate_posts(spark, 3000, seed=3, partitions=5)
    counts = {r.hashtag: r["count"] for r in hashtags.hashtag_counts(posts).collect()}
    assert set(counts) == {"#alpha", "#beta", "#gamma"}
    assert sum(counts.values()) == 3000
    again = Counter(r.line for r in generate_posts(spark, 3000, seed=3, partitions=2).collect())
    assert again == Counter(r.line for r in posts.collect())
