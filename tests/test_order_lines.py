"""Order lines followed between exports, against all pairings (small positions made up for the test)."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from support import DATA_DIRS, SF_MAIN

from sparkfeeds import jobs
from sparkfeeds.plans import loads, order_lines, orders
from sparkfeeds.plans.records import order_records


def _least_difference(few, many):
    """Smallest total difference when each of ``few`` gets a partner, over sorted values."""
    few, many = sorted(few), sorted(many)
    costs = [0] * (len(many) + 1)
    for i, value in enumerate(few):
        row = [float("inf")] * (len(many) + 1)
        for j in range(i + 1, len(many) + 1):
            row[j] = min(row[j - 1], costs[j - 1] + abs(value - many[j - 1]))
        costs = row
    return costs[-1]


def _compared(earlier, later):
    """Lines kept, changed, added, removed and the changed quantity between two lists of quantities."""
    kept = (Counter(earlier) & Counter(later)).total()
    old, new = ([q for q in side if q is not None] for side in (earlier, later))
    known = sorted((old, new), key=len)
    unknown = min(earlier.count(None), later.count(None))
    paired = len(known[0]) + unknown
    return kept, paired - kept, len(later) - paired, len(earlier) - paired, _least_difference(*known)


def test_pairing_equals_the_best_of_all_pairings():
    pick = random.Random(5)
    for _ in range(300):
        few, many = ([pick.randint(0, 6) for _ in range(pick.randint(0, 4))] for _ in range(2))
        few, many = sorted((few, many), key=len)
        all_pairings = [
            (sum(abs(a - b) for a, b in zip(few, chosen)), -sum(a == b for a, b in zip(few, chosen)))
            for chosen in itertools.permutations(many, len(few))
        ]
        kept, changed, _, _, difference = _compared(few, many)
        assert (difference, -kept) == min(all_pairings) and kept + changed == len(few)
        partners = order_lines.closest_partners(sorted(few), sorted(many))
        assert len(set(partners)) == len(few)
        assert sum(abs(a - sorted(many)[j]) for a, j in zip(sorted(few), partners)) == min(all_pairings)[0]


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_lines_between_exports(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/open_order_feed.parquet")
    book = defaultdict(lambda: defaultdict(list))
    for r in order_records(feed, fields=(*orders.BOOK_KEY, "quantity")).collect():
        book[r["source_file"]][tuple(r[c] for c in orders.BOOK_KEY)].append(r["quantity"])
    expected = {}
    for before, now in itertools.pairwise(sorted(book)):
        for position in book[before].keys() | book[now].keys():
            found = _compared(book[before].get(position, []), book[now].get(position, []))
            if any(found[1:4]):
                expected[now, *position] = found
    rows = jobs.order_line_tracking(spark, data_dir, env="lines").collect()
    assert len(rows) == len(expected)
    assert {tuple(r[:5]): tuple(r[5:]) for r in rows} == expected

    history = spark.table(f"{loads.database_for('lines')}.order_line_history").collect()
    files = {file: i for i, file in enumerate(sorted(book))}
    assert len(history) == sum(len(quantities) for positions in book.values() for quantities in positions.values())
    exports = defaultdict(list)
    for r in history:
        exports[r["line_id"]].append(files[r["source_file"]])
    # A line is listed once per export, without a gap; new ids are the lines added.
    assert all(sorted(e) == list(range(min(e), max(e) + 1)) for e in exports.values())
    first = sum(map(len, book[min(book)].values()))
    assert len(exports) == first + sum(r["lines_added"] for r in rows)


def test_lines_are_shuffled_once_to_find_their_runs(spark):
    runs = order_lines.line_runs(spark.read.parquet(f"{SF_MAIN}/open_order_feed.parquet"))
    plan = runs._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*partnumber", plan)) == 1


def test_partitioned_records_are_the_same(spark):
    # Made up for the test: lines delivered twice, alike lines, and lines with nothing but their number.
    rows = [("a", 1, "1", "de", "5"), ("a", 1, "1", "de", "5"), ("a", 2, "1", "de", "5"), ("b", 1, "1", "de", "5")]
    rows += [("a", 3, None, None, None), ("a", 3, None, None, None), ("a", 4, None, None, None), ("b", 3, None, "", "x")]
    columns = "source_file string, line_no bigint, product_number string, ship_to_location_country string, ordered_quantity_sales_uom string"
    empty = spark.read.parquet(f"{SF_MAIN}/open_order_feed.parquet").limit(0)
    feed = empty.unionByName(spark.createDataFrame(rows, columns), allowMissingColumns=True)
    fields = ("partnumber", "country", "quantity")
    expected = Counter(order_records(feed, fields=fields).collect())
    assert expected.total() == 6
    for by in (fields, ("source_file", "country")):
        assert Counter(order_records(feed, fields=fields, by=by).collect()) == expected
