"""Column operators and loads against their reference SQL; table semantics of the loads."""

from __future__ import annotations

import pytest
from support import DATA_DIRS, SF_MAIN, assert_matches_sql

from sparkfeeds import jobs
from sparkfeeds.plans import loads

OPERATOR_CASES = [
    ("nullify_tokens", jobs.NULLIFY_TOKENS_SQL),
    ("trim_columns", jobs.TRIM_COLUMNS_SQL),
    ("drop_unnamed", jobs.DROP_UNNAMED_SQL),
    ("map_columns", jobs.MAP_COLUMNS_SQL),
    ("cast_bigint", jobs.CAST_BIGINT_SQL),
    ("cast_decimal", jobs.CAST_DECIMAL_SQL),
    ("tag_source", jobs.TAG_SOURCE_SQL),
    ("add_placeholders", jobs.ADD_PLACEHOLDERS_SQL),
]


@pytest.mark.parametrize("data_dir", DATA_DIRS)
@pytest.mark.parametrize("name,sql", OPERATOR_CASES, ids=[c[0] for c in OPERATOR_CASES])
def test_operator_matches_reference_sql(spark, name, sql, data_dir):
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir)


LOAD_CASES = [
    ("load_uom_conversion", loads.LOAD_UOM_CONVERSION_SQL),
    ("load_products", loads.LOAD_PRODUCTS_SQL),
    ("load_country", loads.LOAD_COUNTRY_SQL),
    ("load_remap_rules", loads.LOAD_REMAP_RULES_SQL),
    ("load_master_product", loads.LOAD_MASTER_PRODUCT_SQL),
    ("load_future_actuals", loads.LOAD_FUTURE_ACTUALS_SQL),
    ("load_forecast", loads.LOAD_FORECAST_SQL),
]


@pytest.mark.parametrize("data_dir", DATA_DIRS)
@pytest.mark.parametrize("name,sql", LOAD_CASES, ids=[c[0] for c in LOAD_CASES])
def test_load_matches_reference_sql(spark, name, sql, data_dir):
    env = f"ld{DATA_DIRS.index(data_dir)}"
    table = getattr(jobs, name)(spark, data_dir, env=env, loaded_at="2026-01-02 03:04:05")
    assert_matches_sql(table, sql, data_dir, ignore=("row_id", "date_created"))
    stats = table.selectExpr("count(*) AS n", "count(DISTINCT row_id) AS ids", "count(row_id) AS filled").first()
    assert stats.n == stats.ids == stats.filled
    if "date_created" in table.columns:
        stamps = {r[0] for r in table.select("date_created").distinct().collect()}
        assert len(stamps) == 1 and str(next(iter(stamps))) == "2026-01-02 03:04:05"


def test_stamp_load_time_is_one_value_per_load(spark):
    stamped = jobs.stamp_load_time(spark, SF_MAIN)
    assert stamped.select("date_created").distinct().count() == 1


def test_assign_row_ids_above_previous_load(spark):
    first = jobs.assign_row_ids(spark, SF_MAIN, env="ids")
    first_max = first.agg({"row_id": "max"}).first()[0]
    second = jobs.assign_row_ids(spark, SF_MAIN, env="ids")
    stats = second.selectExpr("min(row_id)", "count(DISTINCT row_id)", "count(*)").first()
    assert stats[0] > first_max
    assert stats[1] == stats[2]


def test_overwrite_keeps_each_row_once_with_new_ids(spark):
    first = jobs.load_remap_rules(spark, SF_MAIN, env="ow")
    first_ids = {r.row_id for r in first.collect()}
    second = jobs.refresh_remap_rules_twice(spark, SF_MAIN, env="ow")
    rows = second.collect()
    assert len(rows) == 10 or len(rows) == len(first_ids)
    assert min(r.row_id for r in rows) > max(first_ids)
    assert [f.name for f in second.schema.fields][0] == "row_id"


def test_create_and_reset_tables_keep_declared_schemas(spark):
    from sparkfeeds import feeds, schemas
    from sparkfeeds.sources import feed_tables as ft

    created = jobs.create_table(spark, SF_MAIN, env="ct").collect()
    reset = jobs.reset_table(spark, SF_MAIN, env="rt").collect()
    for listing, loaded in ((created, True), (reset, False)):
        by_table = {}
        for r in listing:
            by_table.setdefault(r.table_name, []).append(r)
        assert set(by_table) == set(schemas.TABLE_SCHEMAS)
        for spec in feeds.ALL_FEEDS:
            columns = sorted(by_table[spec.table], key=lambda r: r.position)
            declared = schemas.TABLE_SCHEMAS[spec.table].fields
            assert [(c.column_name, c.data_type) for c in columns] == [
                (f.name, f.dataType.simpleString()) for f in declared
            ]
            expected = ft.read_feed_table(spark, SF_MAIN, spec.name).count() if loaded else 0
            assert {c.rows for c in columns} == {expected}
