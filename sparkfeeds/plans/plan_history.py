"""The demand plan as every past order export would have given it.

Each export is planned with what was known in its month: its own order lines, the forecast
files and the SKU master published by then. Remapping rules, locations and unit conversions
are those of today. Everything is computed for all exports at once: a forecast is in force
from its own month until a newer file republishes the position, so it is totalled before it
is copied to the exports of those months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.functions import sql_text
from sparkfeeds.functions.cleaning import clean, utc_text
from sparkfeeds.operators.latest import latest_per_key
from sparkfeeds.operators.spread import dealt
from sparkfeeds.plans.demand_plan import (
    FINALS_CTE,
    FORECAST_LINES_CTE,
    ORDER_LINES_CTE,
    PLAN_KEY,
    TRIPLE,
    batch_month,
    dated_forecast_lines,
    month_number,
    order_lines,
    plan_totals,
    to_final_triples,
)
from sparkfeeds.plans.orders import VALID_MONTH, export_month


def exports_with_master(orders: DataFrame, master: DataFrame) -> DataFrame:
    """(source_file, at, master_file) of every order export: its month and the SKU master of that time.

    That is the newest master file of the export's month or before, else the oldest. One row per
    file, so the unpartitioned windows hold a short list.
    """
    exports = orders.select("source_file").distinct().select(
        "source_file", month_number(export_month(F.col("source_file"))).alias("at"), F.lit(None).cast("string").alias("master")
    )
    masters = master.select(F.col("source_file").alias("master")).distinct().select(
        F.lit(None).cast("string").alias("source_file"), batch_month(F.col("master")).alias("at"), "master"
    )
    # Master files of a month come before its exports: their source_file is NULL, which sorts first.
    in_order = Window.orderBy("at", "source_file")
    newest = F.max("master").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    oldest = F.min("master").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (
        exports.unionByName(masters)
        .select("source_file", "at", F.coalesce(newest, oldest).alias("master_file"))
        .where("source_file IS NOT NULL")
    )


def forecast_spans(forecast: DataFrame) -> DataFrame:
    """Forecast per month, country, product, SKU and file, with the months from and until which it is in force.

    ``until`` is the month of the next file that has the same month, country and SKU; NULL if none has.
    """
    dated = dated_forecast_lines(forecast).where("sdate IS NOT NULL").withColumn("month", utc_text("sdate", "yyyy-MM"))
    per_file = (
        dealt(dated.select("month", *TRIPLE, "source_file", "quantity"), *PLAN_KEY)
        .groupBy("month", *TRIPLE, "source_file")
        .agg(F.sum("quantity").alias("forecast_quantity"))
    )
    position = Window.partitionBy(*PLAN_KEY)
    return (
        per_file.withColumn("since", F.coalesce(batch_month(F.col("source_file")), F.lit(0)))
        .withColumn("place", F.dense_rank().over(position.orderBy("source_file")))
        .withColumn("until", F.min("since").over(position.orderBy("place").rangeBetween(1, 1)))
        .drop("place", "source_file")
    )


def demand_plan_history(
    forecast: DataFrame, orders: DataFrame, remap: DataFrame, location: DataFrame, uom: DataFrame, master: DataFrame
) -> DataFrame:
    """The plan's rows for every order export, by the rules of ``demand_plan.plan_lines``."""
    exports = exports_with_master(orders, master)
    known = F.col("sku").isNotNull() & F.col("country").isNotNull() & F.col("month").rlike(VALID_MONTH)

    planned = forecast_spans(forecast).where("forecast_quantity IS NOT NULL")
    ordered = (
        order_lines(orders, location, uom, latest_only=False, by_position=True)
        .where("quantity IS NOT NULL")
        .groupBy("source_file", "month", "country_code", *TRIPLE)
        .agg(F.sum("quantity").cast("decimal(38,4)").alias("order_quantity"))
        .drop("country_code")
        .withColumnRenamed("source_file", "ordered_in")
    )
    moved = to_final_triples(planned.unionByName(ordered, allowMissingColumns=True), remap).where(known).drop("product")

    pair = ["sku", "country"]
    flags = master.select(
        F.col("source_file").alias("master_file"),
        clean("mp_sku").alias("sku"),
        clean("mp_country").alias("country"),
        "line_no",
        clean("mp_exclude_flag").alias("exclude_flag"),
    ).where("sku IS NOT NULL AND country IS NOT NULL")
    excluded = (
        latest_per_key(flags, ["master_file", *pair], ["line_no"], ["exclude_flag"])
        .where(F.lower("exclude_flag") == "yes")
        .groupBy(*pair)
        .agg(F.collect_set("master_file").alias("excluded_in"))
    )
    # A forecast is copied to all exports in which it is in force. Rows are partitioned before
    # that, so that neither the copies nor their sums are shuffled.
    lines = dealt(moved, *pair).join(excluded, pair, "left")
    in_force = (F.col("at") >= F.col("since")) & F.coalesce(F.col("at") < F.col("until"), F.lit(True))
    counts = F.when(F.col("ordered_in").isNull(), in_force).otherwise(F.col("ordered_in") == F.col("source_file"))
    left_out = F.coalesce(F.array_contains("excluded_in", F.col("master_file")), F.lit(False))
    copied = lines.join(F.broadcast(exports), counts & ~left_out)
    return plan_totals(copied.withColumn("reason", F.lit(None)), ("source_file", *PLAN_KEY))


# Reference SQL (DuckDB, feed tables as views) restating the result above export by export.

_C = sql_text.clean
DEMAND_PLAN_HISTORY_SQL = f"""
WITH RECURSIVE {FORECAST_LINES_CTE}, {ORDER_LINES_CTE}, {FINALS_CTE},
masters AS (
  SELECT DISTINCT source_file AS master_file, regexp_extract(source_file, '([0-9]{{6}})', 1) AS stamp FROM sku_master_feed
),
exports AS (
  SELECT source_file AS export, regexp_extract(source_file, '([0-9]{{6}})[0-9]{{2}}', 1) AS stamp,
         coalesce((SELECT max(master_file) FROM masters m WHERE m.stamp <= regexp_extract(source_file, '([0-9]{{6}})[0-9]{{2}}', 1)),
                  (SELECT min(master_file) FROM masters)) AS master_file
  FROM (SELECT DISTINCT source_file FROM open_order_feed)
),
known AS (
  SELECT e.export, m.* FROM monthly m JOIN exports e ON m.own <= e.stamp[1:4]::INT * 12 + e.stamp[5:6]::INT - 1
  QUALIFY m.source_file = max(m.source_file) OVER (PARTITION BY e.export, m.m, m.country, m.sku)
),
lines AS (
  SELECT export, month, [country, product, sku] AS triple, quantity AS forecast, NULL::DECIMAL(38,4) AS ordered FROM known
  UNION ALL
  SELECT source_file, month, [country, product, sku], NULL, quantity FROM olines
),
moved AS (
  SELECT l.export, l.month, coalesce(f.reached, l.triple) AS triple, forecast, ordered
  FROM lines l LEFT JOIN final f ON l.triple IS NOT DISTINCT FROM f.source
),
excluded AS (
  SELECT source_file AS master_file, {_C('mp_sku')} AS s, {_C('mp_country')} AS c, {_C('mp_exclude_flag')} AS flag
  FROM sku_master_feed WHERE s IS NOT NULL AND c IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, s, c ORDER BY line_no DESC) = 1
)
SELECT export AS source_file, month, triple[3] AS sku, triple[1] AS country,
       coalesce(sum(forecast), 0)::DOUBLE AS forecast_quantity, coalesce(sum(ordered), 0)::DECIMAL(38,4) AS order_quantity,
       greatest(coalesce(sum(forecast), 0)::DOUBLE, coalesce(sum(ordered), 0)::DOUBLE) AS plan_quantity
FROM moved JOIN exports USING (export)
LEFT JOIN excluded x ON x.master_file = exports.master_file AND x.s = triple[3] AND x.c = triple[1] AND lower(x.flag) = 'yes'
WHERE (forecast IS NOT NULL OR ordered IS NOT NULL) AND triple[3] IS NOT NULL AND triple[1] IS NOT NULL
  AND regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])') AND x.s IS NULL
GROUP BY ALL
"""
