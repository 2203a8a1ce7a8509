"""Statistical jobs: properties that hold whatever the method's details."""

from __future__ import annotations

from support import SF_MAIN, duck

from sparkfeeds import jobs
from sparkfeeds.functions import names
from sparkfeeds.functions import sql_text


def test_name_repair_and_plain_words():
    # Made-up customer names for the test: one mojibake spelling, one accented.
    assert names.repair_text("HÃ´pital") == "Hôpital"
    assert names.repair_text("Hôpital") == "Hôpital"
    assert names.plain_words("HÃ´pital  St. Jean") == names.plain_words("hopital st jean")


def test_fuzzy_matching_covers_every_name_once(spark):
    result = jobs.customer_fuzzy_matching(spark, SF_MAIN)
    _, expected = duck(
        f"WITH {sql_text.ORDER_RECORDS_CTE} SELECT DISTINCT customer_name FROM records "
        "WHERE customer_name IS NOT NULL AND regexp_matches(customer_name, '[[:alnum:]]')",
        SF_MAIN,
    )
    rows = result.collect()
    assert len({r.customer_name for r in rows}) == len(rows)
    assert {r.customer_name for r in rows} <= {e[0] for e in expected}
    by_entity = {}
    for r in rows:
        by_entity.setdefault(r.entity_key, []).append(r)
    for members in by_entity.values():
        assert all(m.variants == len(members) for m in members)
        assert all(m.entity_records == sum(x.records for x in members) for m in members)


def test_fuzzy_matching_joins_case_and_accent_variants(spark):
    # Made-up order lines for the test: three spellings of one customer, one other.
    rows = [
        ("f_20250101.csv", 1, "2025-01", "P", "1", "DE", "ea", "ea", "Hôpital Saint Jean", "1"),
        ("f_20250101.csv", 2, "2025-01", "P", "1", "DE", "ea", "ea", "HOPITAL ST. JEAN", "2"),
        ("f_20250101.csv", 3, "2025-01", "P", "1", "DE", "ea", "ea", "HÃ´pital Saint-Jean", "3"),
        ("f_20250101.csv", 4, "2025-01", "P", "1", "DE", "ea", "ea", "Apotheke Nord", "4"),
    ]
    columns = (
        "source_file string, line_no bigint, line_schedule_ship_date string, product_name string, "
        "product_number string, ship_to_location_country string, sales_uom_code string, "
        "standard_uom_code string, customer_name string, ordered_quantity_sales_uom string"
    )
    from sparkfeeds.plans import models

    result = {r.customer_name: r for r in models.customer_fuzzy_matching(spark.createDataFrame(rows, columns)).collect()}
    keys = {result[n].entity_key for n in ("Hôpital Saint Jean", "HOPITAL ST. JEAN", "HÃ´pital Saint-Jean")}
    assert len(keys) == 1
    assert result["Apotheke Nord"].entity_key not in keys


def test_forecast_error_by_lag_is_consistent(spark):
    rows = jobs.forecast_error_by_lag(spark, SF_MAIN).collect()
    assert rows
    for r in rows:
        assert r.pairs > 0 and r.absolute_error >= 0
        if r.actual_quantity > 0:
            assert abs(r.wape - r.absolute_error / r.actual_quantity) < 1e-9


def test_demand_model_is_non_negative_and_aligned(spark):
    rows = jobs.demand_forecast_model(spark, SF_MAIN).collect()
    assert rows
    assert all(r.model_forecast is None or r.model_forecast >= 0 for r in rows)
    assert len({(r.sku, r.country_name, r.month) for r in rows}) == len(rows)


def test_segmentation_labels_every_pair(spark):
    rows = jobs.sku_demand_segmentation(spark, SF_MAIN).collect()
    assert rows
    assert len({(r.sku, r.country_name) for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= set(range(4))


def test_segments_do_not_read_the_feeds_again(spark):
    segments = jobs.sku_demand_segmentation(spark, SF_MAIN)
    assert "parquet" not in segments._jdf.queryExecution().executedPlan().toString()
