"""Frequent sets of hashtags equal those counted one by one."""

from __future__ import annotations

from collections import Counter

import pytest

from rillet.functions.text import python_tokens
from rillet.operators import topics


def counted(posts: dict, one_in: int) -> dict[str, tuple]:
    tagged = [t for t in ({w for w in python_tokens(line) if w.startswith("#")} for line in posts.values()) if t]
    single, least = Counter(tag for t in tagged for tag in t), max(3, -(-len(tagged) // one_in))
    own = [{tag for tag in t if single[tag] >= least} for t in tagged]
    found, sets = {}, [(tag,) for tag in single if single[tag] >= least]
    while sets:
        more = Counter((*s, tag) for t in own for s in sets if t.issuperset(s) for tag in t if tag > s[-1])
        sets = [s for s, n in more.items() if n >= least]
        found |= {" ".join(s): (len(s), more[s], more[s] / len(tagged)) for s in sets if len(s) > 2}
    return found


@pytest.mark.parametrize("one_in", [200, 100])
def test_sets_of_odd_posts(spark, odd, one_in):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    got = {r.hashtags: tuple(r)[1:] for r in topics.frequent_hashtag_sets(posts, one_in).collect()}
    assert got == counted({r.post_id: r.line for r in posts.collect()}, one_in)


def test_large_sets_at_the_limit(spark):
    lines = ["#a #B #c #d #e"] * 3 + ["#e #d #c #b x #b"] * 2 + ["#x #y"] * 6 + [None, "", "none"]
    posts = spark.createDataFrame(list(enumerate(lines)) + [(0, lines[0])], "post_id bigint, line string")
    got = {r.hashtags: tuple(r)[1:] for r in topics.frequent_hashtag_sets(posts, 3).collect()}
    assert got == counted(dict(enumerate(lines)), 3) and got["#b #c #d #e"] == (4, 5, 5 / 11)
    assert topics.frequent_hashtag_sets(posts.limit(0)).count() == 0
