"""Shifts of the forecast level against all ways to cut a series."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest
from support import DATA_DIRS

from sparkfeeds import jobs
from sparkfeeds.plans import demand_plan, level_shifts


def _best_cuts(values):
    """Try every set of cuts that leaves at least three values a level."""
    n = len(values)
    if n < 6:
        return []
    price = 3 * math.log(n) * statistics.fmean((b - a) ** 2 for a, b in itertools.pairwise(values)) / 2
    tried = []
    for count in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), count):
            parts = [values[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            if all(len(p) >= 3 for p in parts):
                cost = count * price + math.fsum((v - statistics.fmean(p)) ** 2 for p in parts for v in p)
                tried.append((cost, count, list(cuts)))
    least = min(tried)[0]
    return min(t[1:] for t in tried if t[0] <= least + 1e-8 * max(least, 1e-300))[1]


def test_cuts_equal_the_best_of_all():
    pick = random.Random(2)
    for _ in range(400):
        level, values = 10.0, []
        for _ in range(pick.randint(0, 13)):
            level = pick.choice([level, level, level, 10.0, 30.0, 70.0])
            values.append(level + pick.choice([0, 0, 1, -1, 2.5]))
        assert level_shifts.level_starts(values) == _best_cuts(values), values
        assert level_shifts.level_starts([v * 1024 for v in values]) == level_shifts.level_starts(values)


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_shifts_of_the_forecast(spark, data_dir):
    forecast = spark.read.parquet(f"{data_dir}/forecast_feed.parquet")
    months = defaultdict(lambda: defaultdict(list))
    for r in demand_plan.forecast_lines(forecast).collect():
        if None not in (r.sku, r.country, r.month, r.quantity):
            months[r.sku, r.country][r.month].append(r.quantity)
    expected = {}
    for (sku, country), by_month in list(months.items()):
        names = sorted(by_month)
        values = [math.fsum(by_month[m]) for m in names]
        bounds = [0, *level_shifts.level_starts(values), len(values)]
        means = [statistics.fmean(values[a:b]) if b > a else None for a, b in itertools.pairwise(bounds)]
        for at, (before, after) in zip(bounds[1:-1], itertools.pairwise(means)):
            expected[sku, country, names[at]] = (pytest.approx(before), pytest.approx(after))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.forecast_level_shifts(spark, data_dir).collect()}
    assert found == expected and found
