"""Unit conversions through other units against a walk over all chains (made-up units for the test)."""

from __future__ import annotations

import itertools
import math
import os

import pytest
from support import DATA_DIRS

from sparkfeeds.plans import unit_paths
from sparkfeeds.plans.records import uom_factors


def _by_hand(conversions):
    """Try every order of a product's units as a chain, and as a circle, of single conversions."""
    found = {}
    for product in {c[0] for c in conversions}:
        given = [(a, b, float(f)) for p, a, b, f in conversions if p == product]
        edges = [*given, *((b, a, 1 / f) for a, b, f in given)]
        units = sorted({u for a, b, _ in given for u in (a, b)})
        # How far the sizes' ratio may exceed a conversion that is used forwards or backwards.
        slack = [(a, b, math.log(f / 0.999)) for a, b, f in given] + [(b, a, math.log(1.001 / f)) for a, b, f in given]
        linked, wrong = {}, set()
        for length in range(2, len(units) + 1):
            for chain in itertools.permutations(units, length):
                hops = [[f for a, b, f in edges if (a, b) == hop] for hop in itertools.pairwise(chain)]
                if all(hops):
                    best = math.prod(map(min, hops))
                    steps, factor = linked.get((chain[0], chain[-1]), (length - 1, best))
                    linked[chain[0], chain[-1]] = (steps, min(factor, best) if steps == length - 1 else factor)
                circle = [[s for a, b, s in slack if (a, b) == hop] for hop in itertools.pairwise([*chain, chain[0]])]
                if all(circle) and sum(map(min, circle)) < -1e-9:
                    wrong |= set(chain)
        for (a, b), (steps, factor) in linked.items():
            broken = any(w == a or (a, w) in linked for w in wrong)
            found[product, a, b] = (steps, pytest.approx(factor), not broken)
    return found


def _found(df):
    return {(r["product"], r["uom_from"], r["uom_to"]): (r["steps"], r["factor"], r["consistent"]) for r in df.collect()}


def test_chains_circles_and_contradictions(spark):
    rows = [
        ("p", "pk", "ea", "10"), ("p", "cs", "pk", "12"), ("p", "pal", "cs", "40"),  # a chain
        ("q", "pk", "ea", "10"), ("q", "cs", "pk", "12"), ("q", "cs", "ea", "121"),  # almost agrees: 0.8% off
        ("r", "pk", "ea", "10"), ("r", "cs", "pk", "12"), ("r", "cs", "ea", "120.2"),  # within three tolerances
        ("s", "pk", "ea", "10"), ("s", "ea", "pk", "0.2"), ("s", "x", "y", "2"),  # both ways, and units apart
        ("t", "pk", "ea", "3"), ("t", "pk", "ea", "0"),  # the later line counts, and is unusable
        ("u", "pk", "pk", "3"), ("u", " ", "ea", "3"), (None, "pk", "ea", "3"), ("v", "a", "b", "abc"),
        ("w", "a", "b", "2"), ("w", "b", "d", "3"), ("w", "a", "c", "2"), ("w", "c", "d", "2.999"),  # two ways
    ]
    feed = spark.createDataFrame(
        [(*r, i) for i, r in enumerate(rows)],
        "mu_product_name string, mu_uom_src string, mu_uom_target string, mu_conv_factor string, line_no long",
    )
    found = _found(unit_paths.uom_conversion_paths(feed))
    usable = [(p.upper(), a, b, f) for p, a, b, f in rows if p in ("p", "q", "r", "s", "w")]
    assert found == _by_hand(usable)
    assert found["P", "pal", "ea"] == (3, 4800.0, True)
    assert [found[p, "cs", "ea"][2] for p in "QR"] == [False, True]
    assert not found["S", "pk", "ea"][2] and found["S", "x", "y"][2]
    assert unit_paths.uom_conversion_paths(feed.limit(0)).count() == 0


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_paths_of_the_feed(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "uom_feed.parquet"))
    usable = [
        tuple(r) for r in uom_factors(feed).collect() if all(r) and r["uom_src"] != r["uom_target"] and r["factor"] > 0
    ]
    assert _found(unit_paths.uom_conversion_paths(feed)) == _by_hand(usable)
