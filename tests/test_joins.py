"""As-of, interval and set-similarity joins on small tables that the tests build, against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import numpy as np
from rillet.operators import asof

NOON = datetime(2026, 2, 3, 12, tzinfo=timezone.utc)


def test_last_reading_before_each_post(spark):
    draw = random.Random(3)
    # A crowded hour, ties at one moment, and posts days before and after all readings.
    taken = [(i, NOON + timedelta(seconds=draw.randrange(3600)), draw.choice([None, 0.5])) for i in range(300)]
    taken += [(900, NOON - timedelta(days=40), 1.0), (901, NOON, 2.0), (902, NOON, None)]
    posted = [(i, NOON + timedelta(seconds=draw.randrange(-60, 3700))) for i in range(300)]
    posted += [(1000 + d, NOON + timedelta(days=d)) for d in (-50, -40, -3, 0, 3, 90)]
    posts = spark.createDataFrame(posted + posted[:5], "post_id bigint, posted_at timestamp")
    readings = spark.createDataFrame([(i, t, x, x) for i, t, x in taken + taken[:5]], "reading_id bigint, taken_at timestamp, col0 double, col1 double")
    got = {r["post_id"]: tuple(r)[1:4] for r in asof.post_readings(posts, readings).collect()}
    want = {}
    for post, at in posted:
        before = max(((t, i, x) for i, t, x in taken if t <= at), key=lambda r: r[:2], default=None)
        want[post] = (before[1], (at - before[0]).total_seconds(), before[2]) if before else (None, None, None)
    assert got == want
    assert asof.post_readings(posts, readings.limit(0)).where("reading_id is not null").count() == 0
    assert asof.post_readings(posts.limit(0), readings).count() == 0


def similar(sets: dict[int, set], k: int) -> dict[int, list]:
    out = {}
    for a, own in sets.items():
        found = sorted((-len(own & other) / len(own | other), -len(own & other), b) for b, other in sets.items() if b != a and own & other)
        if found:
            out[a] = [(b, -shared) for _, shared, b in found[:k]]
    return out
