"""Open-order analytics against their reference SQL, on the main and the odd tables."""

from __future__ import annotations

import pytest
from support import DATA_DIRS, assert_matches_sql, duck

from sparkfeeds import jobs
from sparkfeeds.functions import names
from sparkfeeds.plans import orders
from sparkfeeds.sources import feed_tables as ft

CASES = [
    ("open_orders_by_month_country", orders.OPEN_ORDERS_BY_MONTH_COUNTRY_SQL),
    ("heavy_hitter_skus", orders.HEAVY_HITTER_SKUS_SQL),
    ("customer_concentration", orders.CUSTOMER_CONCENTRATION_SQL),
    ("order_quantity_outliers", orders.ORDER_QUANTITY_OUTLIERS_SQL),
    ("top_customers_per_country", orders.TOP_CUSTOMERS_PER_COUNTRY_SQL),
    ("product_rank_by_month", orders.PRODUCT_RANK_BY_MONTH_SQL),
    ("overdue_open_orders", orders.OVERDUE_OPEN_ORDERS_SQL),
    ("order_book_changes", orders.ORDER_BOOK_CHANGES_SQL),
    ("open_orders_standard_units", orders.OPEN_ORDERS_STANDARD_UNITS_SQL),
    ("orders_enriched", orders.ORDERS_ENRICHED_SQL),
    ("orders_excluding_flagged_skus", orders.ORDERS_EXCLUDING_FLAGGED_SKUS_SQL),
    ("orders_by_region_rollup", orders.ORDERS_BY_REGION_ROLLUP_SQL),
    ("orders_by_therapeutic_area", orders.ORDERS_BY_THERAPEUTIC_AREA_SQL),
    ("unknown_order_countries", orders.UNKNOWN_ORDER_COUNTRIES_SQL),
    ("uom_conversion_gaps", orders.UOM_CONVERSION_GAPS_SQL),
    ("orphan_order_skus", orders.ORPHAN_ORDER_SKUS_SQL),
    ("ship_month_validation", orders.SHIP_MONTH_VALIDATION_SQL),
    ("open_order_lifecycle", orders.OPEN_ORDER_LIFECYCLE_SQL),
]


@pytest.mark.parametrize("data_dir", DATA_DIRS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, data_dir):
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_distinct_customer_estimates_are_close(spark, data_dir):
    _, exact = duck(orders.DISTINCT_CUSTOMERS_EXACT_SQL, data_dir)
    want = {(r[0], r[1]): r[2] for r in exact}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_customers(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_quantiles_are_values_with_the_right_ranks(spark, data_dir):
    from sparkfeeds.functions import sql_text

    _, values = duck(
        f"WITH {sql_text.ORDER_RECORDS_CTE} SELECT source_file, list(quantity) FROM records "
        "WHERE quantity IS NOT NULL GROUP BY source_file",
        data_dir,
    )
    per_file = {r[0]: sorted(r[1]) for r in values}
    result = {r.source_file: r for r in jobs.approx_quantity_quantiles(spark, data_dir).collect()}
    assert set(result) == set(per_file)
    for source_file, qs in per_file.items():
        n = len(qs)
        for p, v in ((0.5, result[source_file].q50), (0.9, result[source_file].q90), (0.99, result[source_file].q99)):
            assert v in qs
            below = sum(1 for q in qs if q < v) / n
            at_most = sum(1 for q in qs if q <= v) / n
            assert below <= p + 0.01 and at_most >= p - 0.01, (source_file, p, v)


def test_normalize_name_folds_case_accents_and_punctuation():
    assert names.normalize_name("  Hôpital  Ñuia - Central\tStores ") == "hopital nuia central stores"
    assert names.normalize_name("????????") is None
    assert names.normalize_name("") is None
    assert names.normalize_name("ACME Ltd.") == "acme ltd"


def test_customer_name_groups_fold_spelling_variants(spark):
    """Names made up for the test: two spellings of one customer, another customer, and no name at all."""
    written = ["Clínica  Fenn", "CLINICA FENN.", "CLINICA FENN.", "Clinica Fenno", "???", None]
    rows = [("orders_20250707.csv", i, "2025-07", "p", "1", "DE", "ea", "ea", name, "1") for i, name in enumerate(written)]
    columns = ["source_file", "line_no", *ft.FEED_COLUMNS[ft.OPEN_ORDERS]]
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in columns)
    found = orders.customer_name_groups(spark.createDataFrame(rows, schema)).collect()
    assert {(r.normalized_name, tuple(r.variants), r.records) for r in found} == {
        ("clinica fenn", ("CLINICA FENN.", "Clínica  Fenn"), 3),
        ("clinica fenno", ("Clinica Fenno",), 1),
    }


@pytest.mark.parametrize("name", ["order_book_changes", "open_order_lifecycle"])
def test_order_lines_are_shuffled_once_by_position(spark, name):
    plan = getattr(jobs, name)(spark, DATA_DIRS[0])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(partnumber") == plan.count("REPARTITION_BY_NUM") == 1
