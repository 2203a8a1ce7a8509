"""Plan history, forecast bridge and SKU spellings against reference SQL and their own laws."""

from __future__ import annotations

import re

import pytest
from support import DATA_DIRS, SF_MAIN, assert_matches_sql, rows_of

from sparkfeeds import jobs
from sparkfeeds.functions.cleaning import clean
from sparkfeeds.plans import forecast_bridge, plan_history, sku_spelling

CASES = [
    ("demand_plan_history", plan_history.DEMAND_PLAN_HISTORY_SQL),
    ("forecast_change_bridge", forecast_bridge.FORECAST_CHANGE_BRIDGE_SQL),
    ("sku_spelling_repair", sku_spelling.SKU_SPELLING_REPAIR_SQL),
]


@pytest.mark.parametrize("data_dir", DATA_DIRS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, data_dir):
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir)


def test_a_later_export_leaves_earlier_plans_alone(spark):
    names = ("forecast", "open_order", "remap", "location", "uom", "sku_master")
    tables = {n: spark.read.parquet(f"{SF_MAIN}/{n}_feed.parquet") for n in names}
    files = [r[0] for r in tables["open_order"].select("source_file").distinct().orderBy("source_file").collect()]
    whole = plan_history.demand_plan_history(*tables.values())
    tables["open_order"] = tables["open_order"].where(f"source_file <= '{files[5]}'")
    assert rows_of(plan_history.demand_plan_history(*tables.values())) == rows_of(whole.where(f"source_file <= '{files[5]}'"))


def test_changes_add_up_to_the_new_total(spark):
    for r in jobs.forecast_change_bridge(spark, SF_MAIN).collect():
        changes = sum(r[c] for c in forecast_bridge.CAUSES)
        assert r.total == pytest.approx(r.previous_total + changes, abs=1e-3)


def test_spellings_are_settled_after_one_repair(spark):
    # SKUs made up for the test; the last one is only zeros and white space.
    skus = ["0012a", "12A", "12A", "12 a", "7", "07", "x", " 0 0"]
    empty = spark.createDataFrame([], "source_file string, line_no bigint, product_number string, LEVEL1 string, mprep_sku_src string, mprep_sku_target string")
    master = spark.createDataFrame([(s,) for s in skus], "mp_sku string")
    repairs = sku_spelling.sku_spelling_repair(master, empty, empty, empty)
    assert sorted(map(tuple, repairs.collect())) == [("0012a", "12A", 1), ("12 a", "12A", 1), ("7", "07", 1)]
    repaired = sku_spelling.with_right_skus(master, "mp_sku", repairs)
    assert repaired.count() == len(skus) and repaired.where(clean("mp_sku") == "12A").count() == 4
    assert sku_spelling.sku_spelling_repair(repaired, empty, empty, empty).isEmpty()


def test_forecasts_are_not_shuffled_after_they_are_copied_to_exports(spark):
    names = ("forecast", "open_order", "remap", "location", "uom", "sku_master")
    history = plan_history.demand_plan_history(*(spark.read.parquet(f"{SF_MAIN}/{n}_feed.parquet") for n in names))
    after_copying = history._jdf.queryExecution().executedPlan().toString().split("BroadcastNestedLoopJoin")[0]
    assert "Exchange" not in after_copying


def test_sums_of_lines_need_no_shuffle_of_their_own(spark):
    names = ("forecast", "open_order", "remap", "location", "uom", "sku_master")
    history = plan_history.demand_plan_history(*(spark.read.parquet(f"{SF_MAIN}/{n}_feed.parquet") for n in names))
    history.collect()
    executed = history._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert not re.findall(r"Exchange hashpartitioning\([^)]*month#[^)]*\), ENSURE_REQUIREMENTS", executed)


def test_orders_of_one_country_under_two_codes_are_summed(spark):
    # Rows made up for the test: an order line delivered twice, missing products, SKUs and countries.
    def feed(name, rows, columns):
        empty = spark.read.parquet(f"{SF_MAIN}/{name}_feed.parquet").limit(0)
        return empty.unionByName(spark.createDataFrame(rows, columns), allowMissingColumns=True)

    file, unit = "open_orders_20250105.csv", ("ea", "EA")
    lines = [(1, "A", "DE", "5"), (1, "A", "DE", "5"), (2, "A", "dd", "7"), (3, "A", "DE", "5"), (4, None, "DE", "1"), (5, "A", None, "1"), (6, "A", "DE", None)]
    orders = feed(
        "open_order",
        [(file, n, "2025-02", sku, code, quantity, *unit) for n, sku, code, quantity in lines],
        "source_file string, line_no bigint, line_schedule_ship_date string, product_number string, "
        "ship_to_location_country string, ordered_quantity_sales_uom string, sales_uom_code string, standard_uom_code string",
    )
    places = feed("location", [("places.csv", 1, "DE", "Germany"), ("places.csv", 2, "DD", "Germany")], "source_file string, line_no bigint, ml_country_code string, ml_country string")
    rule = [("rules.csv", 1, "Germany", "A", "Germany", "B")]
    remap = feed("remap", rule, "source_file string, line_no bigint, mprep_country_src string, mprep_sku_src string, mprep_country_target string, mprep_sku_target string")
    forecast, uom, master = (spark.read.parquet(f"{SF_MAIN}/{n}_feed.parquet").limit(0) for n in ("forecast", "uom", "sku_master"))
    history = plan_history.demand_plan_history(forecast, orders, remap, places, uom, master)
    assert [tuple(r) for r in history.collect()] == [(file, "2025-02", "B", "Germany", 0.0, 17, 17.0)]
