"""Why a country's forecast moved from one monthly file to the next.

A forecast file covers twelve months from its own on, so two files in a row share eleven. An
item is an SKU in a country. The difference of two files is split into items that came or
went, months that opened or expired, and revisions of what both files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.functions.cleaning import utc_text
from sparkfeeds.plans.demand_plan import (
    FORECAST_LINES_CTE,
    FORECAST_MONTHS,
    batch_month,
    dated_forecast_lines,
    month_number,
)
from sparkfeeds.plans.records import numbered_files

#: What a change may come from, in the order in which the causes are tried.
CAUSES = ("items_new", "items_dropped", "months_opened", "months_expired", "raised", "lowered")


def _covers(file, month):
    """Whether a running month number is among those that a forecast file covers."""
    return month.between(batch_month(file), batch_month(file) + FORECAST_MONTHS - 1)


def forecast_change_bridge(forecast: DataFrame) -> DataFrame:
    """Per file after the first and country: the total before, its changes by cause, and the total.

    ``previous_total`` and the six changes add up to ``total``. Lines without SKU, country or
    month, or with a month that their file doesn't cover, are left out. A country without lines
    in both of two files has no row for them.
    """
    month = month_number(utc_text("sdate", "yyyy-MM"))
    values = (
        dated_forecast_lines(forecast)
        .withColumn("month", month)
        .where(F.col("sku").isNotNull() & F.col("country").isNotNull() & _covers(F.col("source_file"), F.col("month")))
        .groupBy("source_file", "country", "sku", "month")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("value"))
    )
    steps = numbered_files(forecast).where("next_file IS NOT NULL").select(
        F.col("source_file").alias("earlier"), F.col("next_file").alias("later")
    )
    # Every value takes part twice: compared with the file before its own and with the one after.
    sides = [
        values.join(steps, F.col("source_file") == F.col(side)).select(
            "earlier", "later", "country", "sku", "month", *(F.when(F.lit(s == side), F.col("value")).alias(f"{s}_value") for s in ("earlier", "later"))
        )
        for side in ("earlier", "later")
    ]
    item = Window.partitionBy("later", "country", "sku")
    before, after = (F.coalesce(f"{s}_value", F.lit(0.0)) for s in ("earlier", "later"))
    compared = (
        sides[0]
        .unionByName(sides[1])
        .groupBy("earlier", "later", "country", "sku", "month")
        .agg(*(F.max(f"{s}_value").alias(f"{s}_value") for s in ("earlier", "later")))
        # An item has at most as many rows here as two files cover months.
        .select("*", *(F.count(f"{s}_value").over(item).alias(f"{s}_months") for s in ("earlier", "later")))
        .withColumn("change", after - before)
    )
    cause = (
        F.when(F.col("earlier_months") == 0, "items_new")
        .when(F.col("later_months") == 0, "items_dropped")
        .when(~_covers(F.col("earlier"), F.col("month")), "months_opened")
        .when(~_covers(F.col("later"), F.col("month")), "months_expired")
        .when(F.col("change") > 0, "raised")
        .otherwise("lowered")
    )
    return (
        compared.withColumn("cause", cause)
        .groupBy(F.col("later").alias("source_file"), "country")
        .agg(
            F.sum(before).alias("previous_total"),
            *(F.sum(F.when(F.col("cause") == c, F.col("change")).otherwise(0.0)).alias(c) for c in CAUSES),
            F.sum(after).alias("total"),
        )
    )


# Reference SQL (DuckDB, feed tables as views) restating the result above.

FORECAST_CHANGE_BRIDGE_SQL = f"""
WITH {FORECAST_LINES_CTE},
files AS (
  SELECT source_file AS later, lag(source_file) OVER (ORDER BY source_file) AS earlier
  FROM (SELECT DISTINCT source_file FROM forecast_feed)
),
kept AS (
  SELECT source_file, own, country, sku, m, coalesce(sum(quantity), 0) AS value FROM dated
  WHERE country IS NOT NULL AND sku IS NOT NULL AND m BETWEEN own AND own + 11 GROUP BY ALL
),
owns AS (SELECT DISTINCT source_file, own FROM dated),
old AS (SELECT later, k.* FROM files JOIN kept k ON k.source_file = earlier),
new AS (SELECT later, k.* FROM files JOIN kept k ON k.source_file = later WHERE earlier IS NOT NULL),
both_files AS (
  SELECT coalesce(o.later, n.later) AS later, coalesce(o.country, n.country) AS country, coalesce(o.sku, n.sku) AS sku,
         coalesce(o.m, n.m) AS m, coalesce(o.value, 0) AS a, coalesce(n.value, 0) AS b
  FROM old o FULL JOIN new n ON o.later = n.later AND o.country = n.country AND o.sku = n.sku AND o.m = n.m
),
named AS (
  SELECT x.*, CASE
    WHEN (later, country, sku) NOT IN (SELECT (later, country, sku) FROM old) THEN 'new'
    WHEN (later, country, sku) NOT IN (SELECT (later, country, sku) FROM new) THEN 'dropped'
    WHEN m NOT BETWEEN e.own AND e.own + 11 THEN 'opened'
    WHEN m NOT BETWEEN l.own AND l.own + 11 THEN 'expired'
    WHEN b > a THEN 'raised' ELSE 'lowered' END AS cause
  FROM both_files x JOIN files USING (later)
  JOIN owns e ON e.source_file = earlier JOIN owns l ON l.source_file = later
)
SELECT later AS source_file, country, sum(a) AS previous_total,
  coalesce(sum(b - a) FILTER (cause = 'new'), 0) AS items_new,
  coalesce(sum(b - a) FILTER (cause = 'dropped'), 0) AS items_dropped,
  coalesce(sum(b - a) FILTER (cause = 'opened'), 0) AS months_opened,
  coalesce(sum(b - a) FILTER (cause = 'expired'), 0) AS months_expired,
  coalesce(sum(b - a) FILTER (cause = 'raised'), 0) AS raised,
  coalesce(sum(b - a) FILTER (cause = 'lowered'), 0) AS lowered,
  sum(b) AS total
FROM named GROUP BY ALL
"""
