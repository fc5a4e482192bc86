"""Steady levels of readings: planted shifts, and the cheapest of all divisions on short series."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from rillet.operators import levels

START = datetime(2026, 2, 3, tzinfo=timezone.utc)


def cheapest(hours: list[list[float]]) -> list[int]:
    every = [x for hour in hours for x in hour]
    each = 2 * math.log(len(every)) * np.var(every)

    def cost(starts: tuple[int, ...]) -> float:
        parts = [[x for hour in hours[a:b] for x in hour] for a, b in zip(starts, [*starts[1:], len(hours)])]
        return sum(np.var(p) * len(p) + each for p in parts)

    ways = [(0, *cuts) for k in range(len(hours)) for cuts in itertools.combinations(range(1, len(hours)), k)]
    return list(min(ways, key=lambda s: (round(cost(s), 9), len(s), s)))


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_the_cheapest_of_all(seed):
    draw = random.Random(seed)
    hours = [[round(draw.choice([0.1, 0.5, 0.9]) + draw.random() / 20, 6) for _ in range(draw.randint(1, 5))] for _ in range(9)]
    n, mean, squares = (np.array([f(h) for h in hours], float) for f in (len, np.mean, lambda h: np.var(h) * len(h)))
    assert levels.best_cuts(n, mean, squares) == cheapest(hours)


def test_planted_shifts_are_dated(spark):
    draw = random.Random(1)
    rows = [(i, 1, START + timedelta(minutes=7 * i), (0.2 if i < 300 else 0.7) + draw.random() / 10, 0.5) for i in range(600)]
    rows += [(900, 1, START, None, float("nan")), (901, 1, START, float("inf"), None), (902, 2, START, None, None), (903, 3, START, 0.25, None)]
    table = spark.createDataFrame(rows, "reading_id bigint, batch_id bigint, taken_at timestamp, col0 double, col1 double")
    got = {(r.batch_id, r.column, r.first_hour.hour + 24 * (r.first_hour.day - 3)): r.n for r in levels.reading_levels(table).collect()}
    assert got == {(1, "col0", 0): 300, (1, "col0", 35): 300, (1, "col1", 0): 600, (3, "col0", 0): 1}
    assert levels.reading_levels(table.limit(0)).count() == 0
