"""Runnable jobs: each takes a SparkSession and the folder holding the landed feed tables.

Every job reads the Parquet feed tables it needs from ``source_dir`` and returns a lazy
DataFrame with its result; jobs that publish tables write them first and return the
published table. Tables go to the ``planning_<env>`` database of the session's
catalog (``dev`` unless the job takes another environment).

An analytics job has the name of the DataFrame function in ``sparkfeeds.plans`` that does
its work; that function's docstring states the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfeeds import feeds, schemas
from sparkfeeds.functions import cleaning, sql_text
from sparkfeeds.operators import columns as ops
from sparkfeeds.operators import graph
from sparkfeeds.operators import tables as table_ops
from sparkfeeds.plans import (
    demand_plan,
    forecast,
    forecast_bridge,
    late_orders,
    level_shifts,
    loads,
    master,
    order_lines,
    orders,
    plan_history,
    quality,
    remap,
    sku_spelling,
    unit_paths,
)
from sparkfeeds.sources import csv_feed
from sparkfeeds.sources import feed_tables as ft

DEFAULT_ENV = "dev"


def _feed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return ft.read_feed_table(spark, source_dir, table)


def _load_job(spark: SparkSession, source_dir: str, spec: feeds.FeedSpec, env: str, loaded_at) -> DataFrame:
    database = loads.database_for(env)
    result = loads.load_feed(_feed(spark, source_dir, spec.name), spec, database, loaded_at)
    return spark.table(result.table)


# Loads -----------------------------------------------------------------------------------


def load_uom_conversion(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV, loaded_at=None) -> DataFrame:
    """Refresh scv_dim_prod_uom_conversion from the unit feed and return the table."""
    return _load_job(spark, source_dir, feeds.UOM, env, loaded_at)


def load_products(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV, loaded_at=None) -> DataFrame:
    """Refresh scv_dim_products from the product detail feed and return the table."""
    return _load_job(spark, source_dir, feeds.PRODUCT_DETAIL, env, loaded_at)


def load_country(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV, loaded_at=None) -> DataFrame:
    """Refresh scv_dim_country from the location feed and return the table."""
    return _load_job(spark, source_dir, feeds.LOCATION, env, loaded_at)


def load_remap_rules(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV, loaded_at=None) -> DataFrame:
    """Refresh scv_stage_dp_preprocess from the remap feed and return the table."""
    return _load_job(spark, source_dir, feeds.REMAP, env, loaded_at)


def load_master_product(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV, loaded_at=None) -> DataFrame:
    """Refresh scv_fact_master_product from all SKU master exports and return the table."""
    return _load_job(spark, source_dir, feeds.SKU_MASTER, env, loaded_at)


def load_future_actuals(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV, loaded_at=None) -> DataFrame:
    """Refresh scv_stage_future_actuals from all open-order exports and return the table."""
    return _load_job(spark, source_dir, feeds.OPEN_ORDERS, env, loaded_at)


def load_forecast(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV, loaded_at=None) -> DataFrame:
    """Refresh scv_demantra_staging_data from all forecast batches and return the table."""
    return _load_job(spark, source_dir, feeds.FORECAST, env, loaded_at)


def feed_frames(spark: SparkSession, source_dir: str) -> dict:
    """Lazy readers of every landed feed table, keyed by feed name."""
    return {name: (lambda n=name: _feed(spark, source_dir, n)) for name in ft.FEED_TABLES}


def refresh_all(
    spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV, loaded_at=None, with_forecast: bool = False
) -> DataFrame:
    """Refresh the six reference tables (and optionally the forecast) for one environment."""
    return loads.refresh_all(spark, feed_frames(spark, source_dir), env, loaded_at, with_forecast)


# Open-order analytics ----------------------------------------------------------------------


def open_orders_by_month_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units on open order per export, ship month and ship-to country."""
    return orders.open_orders_by_month_country(_feed(spark, source_dir, ft.OPEN_ORDERS))


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per export and ship-to country (HyperLogLog++)."""
    return orders.approx_distinct_customers(_feed(spark, source_dir, ft.OPEN_ORDERS))


def approx_quantity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ordered quantity per export."""
    return orders.approx_quantity_quantiles(_feed(spark, source_dir, ft.OPEN_ORDERS))


def heavy_hitter_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs carrying at least ``share`` of all open-order records, with their counts."""
    return orders.heavy_hitter_skus(_feed(spark, source_dir, ft.OPEN_ORDERS))


def customer_name_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group spelling variants of customer names under one normalised name."""
    return orders.customer_name_groups(_feed(spark, source_dir, ft.OPEN_ORDERS))


def customer_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each SKU's open units held by its largest customer, latest export."""
    return orders.customer_concentration(_feed(spark, source_dir, ft.OPEN_ORDERS))


def order_quantity_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-export lines whose quantity exceeds ``factor`` times the SKU's median."""
    return orders.order_quantity_outliers(_feed(spark, source_dir, ft.OPEN_ORDERS))


def top_customers_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The largest customers by open units in each ship-to country, latest export; ties kept."""
    return orders.top_customers_per_country(_feed(spark, source_dir, ft.OPEN_ORDERS))


def product_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SKUs with most open units per ship month, latest export; ties kept."""
    return orders.product_rank_by_month(_feed(spark, source_dir, ft.OPEN_ORDERS))


def overdue_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export: lines still open after their ship month, and lines with unusable ship dates."""
    return orders.overdue_open_orders(_feed(spark, source_dir, ft.OPEN_ORDERS))


def order_book_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Added, removed and changed order-book positions between consecutive exports."""
    return orders.order_book_changes(_feed(spark, source_dir, ft.OPEN_ORDERS))


def open_orders_standard_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered quantities converted from sales units to standard units."""
    return orders.open_orders_standard_units(_feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.UOM))


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-export order lines with the newest master attributes of their SKU and country."""
    return orders.orders_enriched(_feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.SKU_MASTER))


def orders_excluding_flagged_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open units per export and ship month, split by the master's exclusion flag."""
    return orders.orders_excluding_flagged_skus(
        _feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.SKU_MASTER)
    )


def orders_by_region_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-export open units rolled up region > sub-region > cluster > country code."""
    return orders.orders_by_region_rollup(
        _feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.LOCATION)
    )


def orders_by_therapeutic_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open units per export and therapeutic area, through the product detail dimension."""
    return orders.orders_by_therapeutic_area(
        _feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.PRODUCT_DETAIL)
    )


def unknown_order_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ship-to country codes on open orders that the location dimension lacks (NULL included)."""
    return orders.unknown_order_countries(
        _feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.LOCATION)
    )


def uom_conversion_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """(product, sales unit, standard unit) combinations on orders with no usable conversion factor."""
    return orders.uom_conversion_gaps(_feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.UOM))


def orphan_order_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKU-country pairs on open orders that the SKU master does not know."""
    return orders.orphan_order_skus(_feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.SKU_MASTER))


def ship_month_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ship-date texts that are not a valid yyyy-MM month, NULL included."""
    return orders.ship_month_validation(_feed(spark, source_dir, ft.OPEN_ORDERS))


def refresh_latest_export(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV, loaded_at=None) -> DataFrame:
    """Refresh the open-order and master tables from the newest export file of each feed only."""
    from sparkfeeds.plans.records import latest_export

    database = loads.database_for(env)
    written = []
    for spec in (feeds.OPEN_ORDERS, feeds.SKU_MASTER):
        # Lines repeated by a re-delivery are exact copies: keep each once.
        newest = latest_export(_feed(spark, source_dir, spec.name)).distinct()
        newest = newest.cache()
        used = newest.select(F.max("source_file")).first()[0]
        result = loads.load_feed(newest, spec, database, loaded_at)
        newest.unpersist()
        written.append((spec.table, used, result.rows))
    return spark.createDataFrame(written, "table_name string, source_file string, rows_written bigint")


REFRESH_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.table}' AS table_name, count(*) AS rows_written FROM {spec.name}" for spec in feeds.REFRESH_ORDER
)

REFRESH_LATEST_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.table}' AS table_name, max(source_file) AS source_file, "
    f"count(DISTINCT row(source_file, line_no)) AS rows_written FROM {spec.name} "
    f"WHERE source_file = (SELECT max(source_file) FROM {spec.name})"
    for spec in (feeds.OPEN_ORDERS, feeds.SKU_MASTER)
)


# Column operators on one feed ---------------------------------------------------------------


def nullify_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open-order rows with missing-value words turned into NULL (no trimming)."""
    df = _feed(spark, source_dir, ft.OPEN_ORDERS)
    return csv_feed.nullify_tokens(df, columns=ft.business_columns(df))


def trim_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location rows with outer spaces stripped from the ml_ columns."""
    df = _feed(spark, source_dir, ft.LOCATION)
    return ops.trim_columns(df, ft.business_columns(df))


def drop_unnamed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit feed rows without the columns whose header starts with 'Unnamed'."""
    return ops.drop_unnamed(_feed(spark, source_dir, ft.UOM))


ORDER_MAPPING = (
    ("line_schedule_ship_date", "duedate"),
    ("product_number", "partnumber"),
    ("ship_to_location_country", "country"),
    ("product_name", "product"),
    ("ordered_quantity_sales_uom", "quantity_text"),
    ("sales_uom_code", "sales_uom_code"),
    ("standard_uom_code", "standard_uom_code"),
    ("customer_name", "customer_name"),
)


def map_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open-order columns selected by header and renamed to the staging names, values unchanged."""
    return ops.map_columns(_feed(spark, source_dir, ft.OPEN_ORDERS), ORDER_MAPPING, keep=ft.FILE_COLUMNS)


def cast_bigint(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Each distinct quantity text with its BIGINT value and row count."""
    raw = _feed(spark, source_dir, ft.OPEN_ORDERS)
    counts = raw.groupBy(F.col("ordered_quantity_sales_uom").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_value", cleaning.to_bigint("raw_value", strict).alias("quantity"), "rows")


def cast_decimal(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Each distinct conversion-factor text with its DECIMAL(15,4) value and row count."""
    raw = _feed(spark, source_dir, ft.UOM)
    counts = raw.groupBy(F.col("mu_conv_factor").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_value", cleaning.to_decimal("raw_value", strict=strict).alias("conv_factor"), "rows")


def tag_source(spark: SparkSession, source_dir: str, value: str = feeds.SOURCE_TAG) -> DataFrame:
    """Location rows tagged with the source system."""
    return ops.tag_source(_feed(spark, source_dir, ft.LOCATION).select(*ft.FILE_COLUMNS), value)


def add_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows with the typed NULL columns the master load adds."""
    fields = [("f_mp_id", T.LongType())]
    fields += [(f"custom_field_{i}", T.StringType()) for i in range(1, 16)]
    fields += [("created_by", T.StringType())]
    return ops.add_placeholders(_feed(spark, source_dir, ft.SKU_MASTER).select(*ft.FILE_COLUMNS), fields)


def stamp_load_time(spark: SparkSession, source_dir: str, loaded_at=None) -> DataFrame:
    """Open-order rows stamped with one load time."""
    return ops.stamp_load_time(_feed(spark, source_dir, ft.OPEN_ORDERS).select(*ft.FILE_COLUMNS), loaded_at)


ROW_ID_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def assign_row_ids(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Master feed lines written with unique row ids above every id the table used before."""
    name = f"{loads.database_for(env)}.feed_row_ids"
    rows = _feed(spark, source_dir, ft.SKU_MASTER).select(*ft.FILE_COLUMNS)
    table_ops.overwrite_table(rows, name, ROW_ID_SCHEMA, allow_empty=True)
    return spark.table(name).select("source_file", "line_no", "row_id")


# Reference SQL (DuckDB, feed tables as views) restating the column operator jobs above.

NULLIFY_TOKENS_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"{sql_text.nullified(c)} AS {c}" for c in ft.FEED_COLUMNS[ft.OPEN_ORDERS]
) + " FROM open_order_feed"

TRIM_COLUMNS_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"trim({c}, ' ') AS {c}" for c in ft.FEED_COLUMNS[ft.LOCATION]
) + " FROM location_feed"

DROP_UNNAMED_SQL = (
    "SELECT source_file, line_no, mu_product_name, mu_uom_src, mu_uom_target, mu_conv_factor, mu_note FROM uom_feed"
)

MAP_COLUMNS_SQL = "SELECT source_file, line_no, " + ", ".join(f"{s} AS {t}" for s, t in ORDER_MAPPING) + (
    " FROM open_order_feed"
)

CAST_BIGINT_SQL = f"""
SELECT raw_value, {sql_text.bigint('raw_value')} AS quantity, count(*) AS rows
FROM (SELECT ordered_quantity_sales_uom AS raw_value FROM open_order_feed) GROUP BY raw_value
"""

CAST_DECIMAL_SQL = f"""
SELECT raw_value, {sql_text.decimal('raw_value')} AS conv_factor, count(*) AS rows
FROM (SELECT mu_conv_factor AS raw_value FROM uom_feed) GROUP BY raw_value
"""

TAG_SOURCE_SQL = "SELECT source_file, line_no, 'DEMAND PLANNING' AS source_system FROM location_feed"

ADD_PLACEHOLDERS_SQL = (
    "SELECT source_file, line_no, NULL::BIGINT AS f_mp_id, "
    + ", ".join(f"NULL::VARCHAR AS custom_field_{i}" for i in range(1, 16))
    + ", NULL::VARCHAR AS created_by FROM sku_master_feed"
)


# Forecast analytics ---------------------------------------------------------------------------


def _forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return _feed(spark, source_dir, ft.FORECAST)


CURRENT_FORECAST_TABLE = "forecast_current"
FORECAST_QUARANTINE_TABLE = "forecast_quarantine"


def current_forecast_schema() -> T.StructType:
    types = {f.name: f.dataType for f in schemas.TABLE_SCHEMAS[schemas.FORECAST].fields}
    types.update(source_file=T.StringType(), line_no=T.LongType())
    return T.StructType([T.StructField(c, types[c]) for c in forecast.CURRENT_COLUMNS])


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("level1", T.StringType()),
        T.StructField("level3", T.StringType()),
        T.StructField("raw_sdate", T.StringType()),
    ]
)


def forecast_batch_upsert(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Merge all forecast batches into the persistent current forecast; quarantine rows without sdate.

    The merge keeps the latest update per key, so merging the batches together gives the
    same table as merging them one by one in file order.
    """
    database = loads.database_for(env)
    current_name = f"{database}.{CURRENT_FORECAST_TABLE}"
    quarantine_name = f"{database}.{FORECAST_QUARANTINE_TABLE}"
    feed = _forecast(spark, source_dir)
    current = table_ops.read_table(spark, current_name, current_forecast_schema())
    merged = forecast.merge_forecast(current, forecast.forecast_rows(feed))
    table_ops.overwrite_table(merged, current_name, current_forecast_schema(), allow_empty=True)
    held = table_ops.read_table(spark, quarantine_name, QUARANTINE_SCHEMA).unionByName(forecast.quarantine_rows(feed))
    table_ops.overwrite_table(held.distinct(), quarantine_name, QUARANTINE_SCHEMA, allow_empty=True)
    return spark.table(current_name)


def forecast_totals_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current demand per month rolled up region > country > SKU, with subtotals."""
    return forecast.forecast_totals_rollup(_forecast(spark, source_dir))


def forecast_measures_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per staging row and non-NULL measure: (source_file, line_no, measure, value)."""
    return forecast.forecast_measures_long(_forecast(spark, source_dir))


def forecast_cumulative_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of current demand over months per SKU and country."""
    return forecast.forecast_cumulative_by_item(_forecast(spark, source_dir))


def forecast_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each key's demand from one batch file to the next file carrying it."""
    return forecast.forecast_revision_history(_forecast(spark, source_dir))


def forecast_error_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging rows the planning interface rejected (process_flag 'E'), with the message."""
    return forecast.forecast_error_rows(_forecast(spark, source_dir))


def forecast_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast keys occurring on two or more rows of one batch file."""
    return forecast.forecast_key_duplicates(_forecast(spark, source_dir))


def late_forecast_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose update time is older than one already received for the key in an earlier file."""
    return forecast.late_forecast_updates(_forecast(spark, source_dir))


def forecast_vs_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current forecast against units already on open order (latest export), per month, SKU and country."""
    return forecast.forecast_vs_open_orders(
        _forecast(spark, source_dir), _feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.LOCATION)
    )


# SKU master -----------------------------------------------------------------------------------

CURRENT_MASTER_TABLE = "sku_master_current"

CURRENT_MASTER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (*master.MASTER_KEY, *master.MASTER_VALUES, "source_file")]
    + [T.StructField("line_no", T.LongType())]
)


def sku_master_upsert(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Merge the master exports into the persistent current master and return it."""
    name = f"{loads.database_for(env)}.{CURRENT_MASTER_TABLE}"
    current = table_ops.read_table(spark, name, CURRENT_MASTER_SCHEMA)
    merged = master.merge_master(current, _feed(spark, source_dir, ft.SKU_MASTER))
    table_ops.overwrite_table(merged, name, CURRENT_MASTER_SCHEMA, allow_empty=True)
    return spark.table(name)


def sku_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct SKU-country pairs per export, region and status."""
    return master.sku_status_summary(_feed(spark, source_dir, ft.SKU_MASTER))


def sku_master_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity history (valid_from, valid_to, is_valid) of each pair's attributes across exports."""
    return master.sku_master_history(_feed(spark, source_dir, ft.SKU_MASTER))


def master_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs appearing more than once in one export, with the columns whose values disagree."""
    return master.master_key_conflicts(_feed(spark, source_dir, ft.SKU_MASTER))


def master_concat_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose ready-made concatenated keys differ from the concatenation of their parts."""
    return master.master_concat_key_check(_feed(spark, source_dir, ft.SKU_MASTER))


def products_missing_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master product names (upper case) with no row in the product detail dimension."""
    return master.products_missing_detail(
        _feed(spark, source_dir, ft.SKU_MASTER), _feed(spark, source_dir, ft.PRODUCT_DETAIL)
    )


# Remapping rules --------------------------------------------------------------------------------


def orders_remapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open-order lines with their (country name, product, SKU) moved by the matching rule."""
    return remap.orders_remapped(
        _feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.REMAP), _feed(spark, source_dir, ft.LOCATION)
    )


def remap_rule_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sources mapped to two or more distinct targets, with the sorted targets."""
    return remap.remap_rule_conflicts(_feed(spark, source_dir, ft.REMAP))


def remap_chain_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow every source through chained rules to its final triple, flagging cycles."""
    return remap.remap_chain_resolution(_feed(spark, source_dir, ft.REMAP))


def remap_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs linked directly or through chains of rules, grouped into families."""
    return remap.remap_families(_feed(spark, source_dir, ft.REMAP))


def remap_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules whose key differs from their three source fields joined by ' | '."""
    return remap.remap_key_check(_feed(spark, source_dir, ft.REMAP))


# Data quality -----------------------------------------------------------------------------------


def all_feeds(spark: SparkSession, source_dir: str, names=ft.FEED_TABLES) -> dict[str, DataFrame]:
    return {name: _feed(spark, source_dir, name) for name in names}


def feed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed column: rows, NULLs, missing words, padded cells, distinct values, longest cell."""
    return quality.feed_profile(all_feeds(spark, source_dir))


LOAD_REJECTS_TABLE = "load_rejects"

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("raw_value", T.StringType()),
    ]
)


def cast_reject_quarantine(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Write the unconvertible numeric and time cells to the quarantine table and return it.

    The loads themselves keep these records, with NULL in the unconvertible columns.
    """
    name = f"{loads.database_for(env)}.{LOAD_REJECTS_TABLE}"
    rejects = quality.cast_reject_quarantine(all_feeds(spark, source_dir, (ft.UOM, ft.OPEN_ORDERS, ft.FORECAST)))
    table_ops.overwrite_table(rejects, name, REJECTS_SCHEMA, allow_empty=True)
    return spark.table(name)


def feed_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers needing attention per feed: 'missing' (mapped, absent), 'unnamed' (dropped), 'extra'."""
    return quality.feed_schema_check(spark, all_feeds(spark, source_dir))


def duplicate_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal records on two or more distinct lines of one export file."""
    return quality.duplicate_records(all_feeds(spark, source_dir))


def redelivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export files delivered more than once (a line number repeated within the file)."""
    return quality.redelivered_files(all_feeds(spark, source_dir))


def copy_column_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each _copy twin column differs from its original, with and without case."""
    return quality.copy_column_drift(all_feeds(spark, source_dir, (ft.LOCATION, ft.PRODUCT_DETAIL)))


def refresh_remap_rules_twice(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Refresh the remap-rule table twice in a row; the second refresh replaces the first.

    Shows the refresh semantics: each feed row appears once, with row ids above all ids of
    the first refresh, and the declared schema is kept.
    """
    load_remap_rules(spark, source_dir, env)
    return load_remap_rules(spark, source_dir, env)


# Statistical jobs -----------------------------------------------------------------------------


def customer_fuzzy_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer spelling: its entity key, the entity's main name and sizes."""
    from sparkfeeds.plans import models

    return models.customer_fuzzy_matching(_feed(spark, source_dir, ft.OPEN_ORDERS))


def forecast_error_by_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of each batch's forecast by lag (months from batch to forecast month)."""
    from sparkfeeds.plans import models

    return models.forecast_error_by_lag(
        _forecast(spark, source_dir), _feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.LOCATION)
    )


def demand_forecast_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """A trend model of monthly demand per SKU and country beside the planners' forecast."""
    from sparkfeeds.plans import models

    return models.demand_forecast_model(
        _forecast(spark, source_dir), _feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.LOCATION)
    )


def sku_demand_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-means demand segments of SKU-country pairs on standardised profile features."""
    from sparkfeeds.plans import models

    return models.sku_demand_segmentation(
        _forecast(spark, source_dir), _feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.LOCATION)
    )


# Table lifecycle ------------------------------------------------------------------------------

CATALOG_LISTING_SCHEMA = "table_name string, position int, column_name string, data_type string, rows bigint"


def _catalog_listing(spark: SparkSession, database: str) -> DataFrame:
    listing = []
    for spec in feeds.ALL_FEEDS:
        table = spark.table(f"{database}.{spec.table}")
        rows = table.count()
        for position, field in enumerate(table.schema.fields):
            listing.append((spec.table, position, field.name, field.dataType.simpleString(), rows))
    return spark.createDataFrame(listing, CATALOG_LISTING_SCHEMA)


def create_table(spark: SparkSession, source_dir: str, env: str = "created") -> DataFrame:
    """Create the seven target tables from their declared schemas, then load each from its feed.

    Returns the catalog's view of every table: column names and types in declared order,
    and the row count after the load.
    """
    database = loads.database_for(env)
    for spec in feeds.ALL_FEEDS:
        table_ops.reset_table(spark, f"{database}.{spec.table}", schemas.TABLE_SCHEMAS[spec.table])
    for spec in feeds.ALL_FEEDS:
        loads.load_feed(_feed(spark, source_dir, spec.name), spec, database, allow_empty=True)
    return _catalog_listing(spark, database)


def reset_table(spark: SparkSession, source_dir: str, env: str = "reset") -> DataFrame:
    """Load the seven tables from their feeds, then reset them: same schemas, no rows."""
    database = loads.database_for(env)
    for spec in feeds.ALL_FEEDS:
        loads.load_feed(_feed(spark, source_dir, spec.name), spec, database, allow_empty=True)
    for spec in feeds.ALL_FEEDS:
        table_ops.reset_table(spark, f"{database}.{spec.table}", schemas.TABLE_SCHEMAS[spec.table])
    return _catalog_listing(spark, database)


# Added order and forecast views -----------------------------------------------------------------


def forecast_remapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current forecast with the remapping rules applied to (country, product, SKU)."""
    return remap.forecast_remapped(_forecast(spark, source_dir), _feed(spark, source_dir, ft.REMAP))


def open_order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order-book position: when it was first and last on the book, and how it moved."""
    return orders.open_order_lifecycle(_feed(spark, source_dir, ft.OPEN_ORDERS))


def master_coverage_by_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each order export's records and units whose SKU-country pair the master knows."""
    return master.master_coverage_by_export(
        _feed(spark, source_dir, ft.OPEN_ORDERS), _feed(spark, source_dir, ft.SKU_MASTER)
    )


# Demand plan ----------------------------------------------------------------------------------


PLAN_TABLE, PLAN_EXCEPTIONS_TABLE, LATE_RISK_ERROR_TABLE = "demand_plan", "demand_plan_exceptions", "late_risk_error"


def _feeds(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [_feed(spark, source_dir, name) for name in names]


def _replace(df: DataFrame, name: str) -> DataFrame:
    """Replace a table by ``df`` in one step and return the table."""
    table_ops.overwrite_table(df, name, df.schema, allow_empty=True)
    return df.sparkSession.table(name)


def forecast_month_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast lines with an unreadable date, and the month recovered for them or NULL."""
    return demand_plan.forecast_month_recovery(_forecast(spark, source_dir))


def demand_plan_build(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Replace the demand plan, and the table of lines it leaves out with their reasons; return the plan."""
    names = (ft.FORECAST, ft.OPEN_ORDERS, ft.REMAP, ft.LOCATION, ft.UOM, ft.SKU_MASTER)
    database = loads.database_for(env)
    # Both tables are written from the same lines.
    lines = demand_plan.plan_lines(*_feeds(spark, source_dir, *names)).persist()
    _replace(lines.where(F.col("reason").isNotNull()), f"{database}.{PLAN_EXCEPTIONS_TABLE}")
    plan = _replace(demand_plan.plan_totals(lines), f"{database}.{PLAN_TABLE}")
    lines.unpersist()
    return plan


def phase_out_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retired SKU-country pairs that still carry orders or forecast, with their successors."""
    names = (ft.SKU_MASTER, ft.OPEN_ORDERS, ft.FORECAST, ft.REMAP, ft.LOCATION, ft.UOM)
    return demand_plan.phase_out_exposure(*_feeds(spark, source_dir, *names))


def demand_overrun_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of exports in which open orders exceed the forecast in force."""
    return demand_plan.demand_overrun_alerts(
        *_feeds(spark, source_dir, ft.OPEN_ORDERS, ft.FORECAST, ft.LOCATION, ft.UOM)
    )


def remap_rule_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKU replacements seen in customers' orders that no remapping rule covers."""
    return remap.remap_rule_candidates(*_feeds(spark, source_dir, ft.OPEN_ORDERS, ft.LOCATION, ft.REMAP))


def late_shipment_risk(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Score the open orders by their risk of slipping; the held-out error goes to its own table."""
    cases = late_orders.late_cases(_feed(spark, source_dir, ft.OPEN_ORDERS))
    _replace(late_orders.held_out_error(cases), f"{loads.database_for(env)}.{LATE_RISK_ERROR_TABLE}")
    return late_orders.late_shipment_risk(cases)


def uom_conversion_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Factors between all units of a product that conversions link, also through other units."""
    return unit_paths.uom_conversion_paths(_feed(spark, source_dir, ft.UOM))


def order_line_tracking(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Order lines kept, changed, added and removed between exports.

    Also writes the table order_line_history, where a line has one id over all exports.
    """
    runs = graph.materialize(order_lines.line_runs(_feed(spark, source_dir, ft.OPEN_ORDERS)))
    paired = graph.materialize(order_lines.paired_lines(runs))
    _replace(order_lines.order_line_history(runs, paired), f"{loads.database_for(env)}.order_line_history")
    return order_lines.order_line_changes(paired)


def forecast_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which the forecast of an SKU in a country moves to a lasting new level."""
    return level_shifts.forecast_level_shifts(_feed(spark, source_dir, ft.FORECAST))


def demand_plan_history(spark: SparkSession, source_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Replace the plan history, the demand plan as every past order export would have given it, and return it."""
    names = (ft.FORECAST, ft.OPEN_ORDERS, ft.REMAP, ft.LOCATION, ft.UOM, ft.SKU_MASTER)
    history = plan_history.demand_plan_history(*_feeds(spark, source_dir, *names))
    return _replace(history, f"{loads.database_for(env)}.demand_plan_history")


def forecast_change_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each country's forecast moved from one monthly file to the next."""
    return forecast_bridge.forecast_change_bridge(_feed(spark, source_dir, ft.FORECAST))


def sku_spelling_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs that a feed spells differently from most others, with the right spelling."""
    names = (ft.SKU_MASTER, ft.OPEN_ORDERS, ft.FORECAST, ft.REMAP)
    return sku_spelling.sku_spelling_repair(*_feeds(spark, source_dir, *names))
