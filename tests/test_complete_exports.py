"""Order exports that were cut off must not replace the order table (exports made up for the test)."""

from __future__ import annotations

from sparkfeeds.plans.complete_exports import judge_exports, refresh_complete_exports
from sparkfeeds.sources.feed_tables import FEED_COLUMNS, OPEN_ORDERS


def _exports(spark, sizes):
    columns = [c for c in FEED_COLUMNS[OPEN_ORDERS] if c not in ("source_file", "line_no")]
    rows = [(file, i, *["5"] * len(columns)) for file, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, f"source_file string, line_no bigint, {', '.join(f'{c} string' for c in columns)}")


def test_expected_records_follow_the_last_four_accepted_exports():
    judged = judge_exports({"a": 0, "b": 10, "c": 4, "d": 5, "e": 30, "f": 30, "g": 30, "h": 14, "i": 15})
    assert [(expected, held) for _, _, expected, held in judged] == [
        (None, True),
        (None, False),
        (10.0, True),
        (10.0, False),
        (7.5, False),
        (10.0, False),
        (20.0, False),
        (30.0, True),
        (30.0, False),
    ]


def test_a_cut_export_leaves_the_table_and_is_kept_aside(spark):
    database = "planning_cut"
    orders = f"{database}.scv_stage_future_actuals"
    first = _exports(spark, {"a": 10, "b": 12})
    refresh_complete_exports(first.unionByName(first), ["a", "b"], database)
    assert spark.table(orders).count() == 12
    log = refresh_complete_exports(_exports(spark, {"b": 12, "c": 3}), ["b", "c", "d"], database)
    assert spark.table(orders).count() == 12
    assert [r.held_back for r in log.orderBy("source_file").collect()] == [False, False, True, True]
    refresh_complete_exports(_exports(spark, {"e": 9, "f": 2}), ["e", "f"], database)
    assert spark.table(orders).count() == 9
    aside = spark.table(f"{database}.order_exports_held").groupBy("source_file").count()
    assert {r.source_file: r["count"] for r in aside.collect()} == {"c": 3, "f": 2}
