"""The feed text rules written as DuckDB SQL, for reference queries that restate results.

Each function returns an SQL expression over another SQL expression. They mirror
``sparkfeeds.functions.cleaning`` rule for rule, so a reference query built from them
states what a job must return independently of Spark.
"""

from __future__ import annotations

from sparkfeeds.functions.cleaning import MISSING_WORDS, TIMESTAMP_PATTERN

MISSING_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in MISSING_WORDS)
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DECIMAL_NUMBER = r"[+-]?[0-9]*(\.[0-9]*)?"
_TIMESTAMP = TIMESTAMP_PATTERN.strip("^$")


def nullified(x: str) -> str:
    return f"(CASE WHEN {x} IN ({MISSING_LIST}) THEN NULL ELSE {x} END)"


def clean(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} IN ({MISSING_LIST}) THEN NULL ELSE trim({x}, ' ') END)"


def edge_stripped(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x01-\\x20]+|[\\x01-\\x20]+$', '', 'g')"


def bigint(x: str) -> str:
    t = edge_stripped(nullified(x))
    whole = (
        f"regexp_extract({t}, '^([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0')"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL_NUMBER}') AND regexp_matches({t}, '[0-9]') "
        f"THEN TRY_CAST({whole} AS BIGINT) END)"
    )


def decimal(x: str, precision: int = 15, scale: int = 4) -> str:
    t = edge_stripped(nullified(x))
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DECIMAL({precision},{scale})) END)"


def double(x: str) -> str:
    t = edge_stripped(clean(x))
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


def timestamp(x: str) -> str:
    c = clean(x)
    return f"(CASE WHEN regexp_full_match({c}, '{_TIMESTAMP}') THEN TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S') END)"


ORDER_RECORDS_CTE = f"""records AS (
  SELECT DISTINCT
    source_file,
    line_no,
    {clean('line_schedule_ship_date')} AS ship_month,
    {clean('product_number')} AS partnumber,
    upper({clean('ship_to_location_country')}) AS country,
    {clean('product_name')} AS product,
    {clean('sales_uom_code')} AS sales_uom_code,
    {clean('standard_uom_code')} AS standard_uom_code,
    {clean('customer_name')} AS customer_name,
    {bigint('ordered_quantity_sales_uom')} AS quantity
  FROM open_order_feed
)"""

LATEST_RECORDS_CTE = (
    ORDER_RECORDS_CTE
    + """,
latest AS (SELECT * FROM records WHERE source_file = (SELECT max(source_file) FROM open_order_feed))"""
)

LOCATION_CTE = f"""location AS (
  SELECT code, region, sub_region, cluster, country_name FROM (
    SELECT upper({clean('ml_country_code')}) AS code,
           {clean('ml_region')} AS region,
           {clean('ml_sub_region')} AS sub_region,
           {clean('ml_cluster')} AS cluster,
           {clean('ml_country')} AS country_name,
           row_number() OVER (PARTITION BY upper({clean('ml_country_code')}) ORDER BY line_no) AS rn
    FROM location_feed
    WHERE upper({clean('ml_country_code')}) IS NOT NULL
  ) WHERE rn = 1
)"""

NEWEST_MASTER_CTE = f"""master_newest AS (
  SELECT sku, country_code, product_name, sku_status, exclude_flag, region, cluster FROM (
    SELECT {clean('mp_sku')} AS sku,
           upper({clean('mp_country_code')}) AS country_code,
           {clean('mp_product_name')} AS product_name,
           {clean('mp_sku_status')} AS sku_status,
           {clean('mp_exclude_flag')} AS exclude_flag,
           {clean('mp_region')} AS region,
           {clean('mp_cluster')} AS cluster,
           row_number() OVER (
             PARTITION BY {clean('mp_sku')}, upper({clean('mp_country_code')}) ORDER BY line_no DESC
           ) AS rn
    FROM sku_master_feed
    WHERE source_file = (SELECT max(source_file) FROM sku_master_feed)
      AND {clean('mp_sku')} IS NOT NULL AND upper({clean('mp_country_code')}) IS NOT NULL
  ) WHERE rn = 1
)"""
