"""Forecast staging analytics: current forecast, rollups, revisions and data issues.

Forecast rows are typed exactly as the forecast load types them (``project_feed`` with
the forecast spec), keeping ``source_file`` and ``line_no``. A forecast key is
(sdate, level1 .. level7) with NULL equal to NULL, which is how ``groupBy`` and window
partitions already compare keys.

The current forecast keeps, per key, the row with the latest ``last_update_date``
(NULL oldest), then the greater file, then the greater line. It is one partial-combining
``max(struct(...))`` aggregate, so merging batches is order-independent and idempotent:
late rows with old update times never overwrite newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds import feeds, schemas
from sparkfeeds.functions import sql_text
from sparkfeeds.functions.cleaning import utc_text
from sparkfeeds.operators.latest import latest_per_key, upsert_latest
from sparkfeeds.plans.loads import project_feed
from sparkfeeds.plans.records import location_by_code, numbered_files, order_records

KEY = ("sdate", "level1", "level2", "level3", "level4", "level5", "level6", "level7")
CURRENT_VALUES = ("gil_total_dem_fcst", "fcst_hyp_financial")
CURRENT_ORDER = ("last_update_date", "source_file", "line_no")
CURRENT_COLUMNS = (*KEY, *CURRENT_VALUES, "last_update_date", "source_file", "line_no")


def forecast_rows(feed: DataFrame) -> DataFrame:
    """Typed forecast staging rows with their file and line."""
    return project_feed(feed, feeds.FORECAST, keep=("source_file", "line_no"))


def split_valid_dates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a usable sdate, rows without one for quarantine)."""
    return rows.where(F.col("sdate").isNotNull()), rows.where(F.col("sdate").isNull())


def current_forecast(rows: DataFrame) -> DataFrame:
    """One row per forecast key: the most recently updated version."""
    valid, _ = split_valid_dates(rows)
    return latest_per_key(valid, KEY, CURRENT_ORDER, CURRENT_VALUES).select(*CURRENT_COLUMNS)


def merge_forecast(current: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Merge typed incoming rows into a current forecast table (idempotent)."""
    valid, _ = split_valid_dates(incoming_rows)
    merged = upsert_latest(current, valid.select(*CURRENT_COLUMNS), KEY, CURRENT_ORDER, CURRENT_VALUES)
    return merged.select(*CURRENT_COLUMNS)


QUARANTINE_COLUMNS = ("source_file", "line_no", "reason", "level1", "level3", "raw_sdate")


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """Forecast feed rows without a valid sdate, with the raw text that failed."""
    with_raw = feed.withColumn("raw_sdate", F.col("SDATE"))
    rows = project_feed(with_raw, feeds.FORECAST, keep=("source_file", "line_no", "raw_sdate"))
    return rows.where(F.col("sdate").isNull()).select(
        "source_file",
        "line_no",
        F.lit("sdate is missing or not a timestamp").alias("reason"),
        "level1",
        "level3",
        "raw_sdate",
    )


def forecast_totals_rollup(feed: DataFrame) -> DataFrame:
    """Current demand per month rolled up region > country > SKU, with subtotals."""
    current = current_forecast(forecast_rows(feed))
    base = current.groupBy("sdate", "level4", "level3", "level1").agg(
        F.sum("gil_total_dem_fcst").alias("demand"), F.count(F.lit(1)).alias("n")
    )
    sets = [
        ["sdate", "level4", "level3", "level1"],
        ["sdate", "level4", "level3"],
        ["sdate", "level4"],
        ["sdate"],
    ]
    rolled = base.groupingSets(sets, "sdate", "level4", "level3", "level1").agg(
        F.sum("demand").alias("total_demand"),
        F.sum("n").cast("bigint").alias("rows"),
        F.grouping_id("sdate", "level4", "level3", "level1").alias("gid"),
    )
    return rolled.select(
        "sdate",
        (F.lit(3) - F.bit_count("gid")).cast("int").alias("level"),
        F.col("level4").alias("region"),
        F.col("level3").alias("country"),
        F.col("level1").alias("sku"),
        "total_demand",
        "rows",
    )


def forecast_measures_long(feed: DataFrame) -> DataFrame:
    """One row per staging row and non-NULL measure: (source_file, line_no, measure, value)."""
    rows = forecast_rows(feed).select("source_file", "line_no", *schemas.FORECAST_MEASURES)
    long = rows.unpivot(["source_file", "line_no"], list(schemas.FORECAST_MEASURES), "measure", "value")
    return long.where(F.col("value").isNotNull())


def forecast_cumulative_by_item(feed: DataFrame) -> DataFrame:
    """Running total of current demand over months per SKU and country."""
    monthly = (
        current_forecast(forecast_rows(feed))
        .groupBy("level1", "level3", "sdate")
        .agg(F.sum(F.coalesce(F.col("gil_total_dem_fcst"), F.lit(0.0))).alias("month_total"))
    )
    running = Window.partitionBy("level1", "level3").orderBy("sdate").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_total", F.sum("month_total").over(running))


def forecast_revision_history(feed: DataFrame) -> DataFrame:
    """Change of each key's demand from one batch file to the next file carrying it."""
    valid, _ = split_valid_dates(forecast_rows(feed))
    per_file = latest_per_key(
        valid, [*KEY, "source_file"], ["last_update_date", "line_no"], ["gil_total_dem_fcst"]
    ).select(*KEY, "source_file", F.col("gil_total_dem_fcst").alias("value"))
    by_key = Window.partitionBy(*KEY).orderBy("source_file")
    return (
        per_file.select(
            *KEY,
            "source_file",
            F.lag("source_file").over(by_key).alias("previous_file"),
            F.lag("value").over(by_key).alias("previous_value"),
            "value",
        )
        .where(F.col("previous_file").isNotNull())
        .withColumn("delta", F.col("value") - F.col("previous_value"))
    )


def forecast_error_rows(feed: DataFrame) -> DataFrame:
    """Staging rows the planning interface rejected (process_flag 'E'), with the message."""
    return (
        forecast_rows(feed)
        .where(F.col("process_flag") == "E")
        .select("source_file", "line_no", "sdate", "level1", "level3", "err_message")
    )


def forecast_key_duplicates(feed: DataFrame) -> DataFrame:
    """Forecast keys occurring on two or more rows of one batch file."""
    return (
        forecast_rows(feed)
        .groupBy("source_file", *KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("batch_id").alias("distinct_batch_ids"))
        .where(F.col("rows") >= 2)
    )


def late_forecast_updates(feed: DataFrame) -> DataFrame:
    """Rows whose update time is older than one already received for the key in an earlier file."""
    rows = forecast_rows(feed).where(F.col("sdate").isNotNull() & F.col("last_update_date").isNotNull())
    earlier = Window.partitionBy(*KEY).orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    return (
        rows.select("source_file", "line_no", *KEY, "last_update_date")
        .join(numbered_files(feed), "source_file")
        .withColumn("previous_max", F.max("last_update_date").over(earlier))
        .where(F.col("last_update_date") < F.col("previous_max"))
        .select("source_file", "line_no", "level1", "level3", "sdate", "last_update_date", "previous_max")
    )


def forecast_vs_open_orders(forecast: DataFrame, orders: DataFrame, location: DataFrame) -> DataFrame:
    """Current forecast against units already on open order (latest export), per month, SKU and country.

    Both sides are aggregated to (month, SKU, country name) before one full outer join;
    NULL keys never match, so they appear once from each side.
    """
    forecast_side = (
        current_forecast(forecast_rows(forecast))
        .groupBy(
            utc_text("sdate", "yyyy-MM").alias("month"),
            F.col("level1").alias("sku"),
            F.col("level3").alias("country_name"),
        )
        .agg(F.sum("gil_total_dem_fcst").alias("forecast_quantity"))
        .withColumn("in_forecast", F.lit(True))
        .alias("f")
    )
    per_code = (
        order_records(orders, latest_only=True)
        .groupBy("ship_month", "partnumber", "country")
        .agg(F.sum("quantity").alias("quantity"))
    )
    places = location_by_code(location)
    order_side = (
        per_code.join(places, per_code.country == places.code, "left")
        .groupBy(
            F.col("ship_month").alias("month"),
            F.col("partnumber").alias("sku"),
            F.col("country_name"),
        )
        .agg(F.sum("quantity").alias("open_quantity"))
        .withColumn("in_orders", F.lit(True))
        .alias("o")
    )
    keys = ("month", "sku", "country_name")
    condition = F.lit(True)
    for k in keys:
        condition = condition & (F.col(f"f.{k}") == F.col(f"o.{k}"))
    joined = forecast_side.join(order_side, condition, "full_outer")
    from_forecast = F.col("in_forecast").isNotNull()
    return joined.select(
        *(F.when(from_forecast, F.col(f"f.{k}")).otherwise(F.col(f"o.{k}")).alias(k) for k in keys),
        "forecast_quantity",
        "open_quantity",
        F.when(
            F.col("forecast_quantity").isNotNull()
            & F.col("open_quantity").isNotNull()
            & (F.col("forecast_quantity") > 0),
            F.col("open_quantity") / F.col("forecast_quantity"),
        ).alias("coverage"),
    )


# Reference SQL (DuckDB, feed tables as views) restating each result above.


def _typed_forecast_sql() -> str:
    columns = ["source_file", "line_no"]
    for rule in feeds.FORECAST.rules:
        convert = {"timestamp": sql_text.timestamp, "double": sql_text.double, "text": sql_text.clean}[rule.kind]
        columns.append(f"{convert(rule.source)} AS {rule.target}")
    return "frows AS (SELECT " + ",\n  ".join(columns) + " FROM forecast_feed)"


_KEY_SQL = ", ".join(KEY)
FORECAST_ROWS_CTE = _typed_forecast_sql()
CURRENT_FORECAST_CTE = (
    FORECAST_ROWS_CTE
    + f""",
current AS (
  SELECT * FROM frows WHERE sdate IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY {_KEY_SQL} ORDER BY last_update_date DESC NULLS LAST, source_file DESC, line_no DESC) = 1
)"""
)

FORECAST_BATCH_UPSERT_SQL = f"""
WITH {CURRENT_FORECAST_CTE}
SELECT {", ".join(CURRENT_COLUMNS)} FROM current
"""

FORECAST_TOTALS_ROLLUP_SQL = f"""
WITH {CURRENT_FORECAST_CTE}
SELECT sdate, (3 - bit_count(grouping(level4, level3, level1)::INT))::INT AS level,
       level4 AS region, level3 AS country, level1 AS sku,
       sum(gil_total_dem_fcst) AS total_demand, count(*) AS rows
FROM current
GROUP BY GROUPING SETS ((sdate, level4, level3, level1), (sdate, level4, level3), (sdate, level4), (sdate))
"""

FORECAST_MEASURES_LONG_SQL = f"""
WITH {FORECAST_ROWS_CTE}
SELECT source_file, line_no, measure, value FROM (
  UNPIVOT (SELECT source_file, line_no, {", ".join(schemas.FORECAST_MEASURES)} FROM frows)
  ON {", ".join(schemas.FORECAST_MEASURES)} INTO NAME measure VALUE value
) WHERE value IS NOT NULL
"""

FORECAST_CUMULATIVE_BY_ITEM_SQL = f"""
WITH {CURRENT_FORECAST_CTE},
monthly AS (
  SELECT level1, level3, sdate, sum(coalesce(gil_total_dem_fcst, 0)) AS month_total FROM current GROUP BY ALL
)
SELECT *, sum(month_total) OVER (PARTITION BY level1, level3 ORDER BY sdate ROWS UNBOUNDED PRECEDING)
  AS cumulative_total
FROM monthly
"""

FORECAST_REVISION_HISTORY_SQL = f"""
WITH {FORECAST_ROWS_CTE},
per_file AS (
  SELECT {_KEY_SQL}, source_file, gil_total_dem_fcst AS value FROM frows WHERE sdate IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY {_KEY_SQL}, source_file ORDER BY last_update_date DESC NULLS LAST, line_no DESC) = 1
),
paired AS (
  SELECT {_KEY_SQL}, source_file,
         lag(source_file) OVER (PARTITION BY {_KEY_SQL} ORDER BY source_file) AS previous_file,
         lag(value) OVER (PARTITION BY {_KEY_SQL} ORDER BY source_file) AS previous_value,
         value
  FROM per_file
)
SELECT *, value - previous_value AS delta FROM paired WHERE previous_file IS NOT NULL
"""

FORECAST_ERROR_ROWS_SQL = f"""
WITH {FORECAST_ROWS_CTE}
SELECT source_file, line_no, sdate, level1, level3, err_message FROM frows WHERE process_flag = 'E'
"""

FORECAST_KEY_DUPLICATES_SQL = f"""
WITH {FORECAST_ROWS_CTE}
SELECT source_file, {_KEY_SQL}, count(*) AS rows, count(DISTINCT batch_id) AS distinct_batch_ids
FROM frows GROUP BY ALL HAVING count(*) >= 2
"""

LATE_FORECAST_UPDATES_SQL = f"""
WITH {FORECAST_ROWS_CTE},
dated AS (SELECT * FROM frows WHERE sdate IS NOT NULL AND last_update_date IS NOT NULL)
SELECT * FROM (
  SELECT d.source_file, d.line_no, d.level1, d.level3, d.sdate, d.last_update_date,
    (SELECT max(e.last_update_date) FROM dated e
      WHERE e.source_file < d.source_file
        AND {" AND ".join(f"e.{k} IS NOT DISTINCT FROM d.{k}" for k in KEY)}) AS previous_max
  FROM dated d
) WHERE previous_max IS NOT NULL AND last_update_date < previous_max
"""

FORECAST_VS_OPEN_ORDERS_SQL = f"""
WITH {CURRENT_FORECAST_CTE}, {sql_text.LATEST_RECORDS_CTE}, {sql_text.LOCATION_CTE},
f AS (
  SELECT strftime(sdate, '%Y-%m') AS month, level1 AS sku, level3 AS country_name,
         sum(gil_total_dem_fcst) AS forecast_quantity
  FROM current GROUP BY ALL
),
o AS (
  SELECT l.ship_month AS month, l.partnumber AS sku, g.country_name, sum(l.quantity)::BIGINT AS open_quantity
  FROM latest l LEFT JOIN location g ON l.country = g.code GROUP BY ALL
)
SELECT CASE WHEN f.month IS NOT NULL OR f.sku IS NOT NULL OR f.country_name IS NOT NULL
            OR f.forecast_quantity IS NOT NULL THEN f.month ELSE o.month END AS month,
       CASE WHEN f.month IS NOT NULL OR f.sku IS NOT NULL OR f.country_name IS NOT NULL
            OR f.forecast_quantity IS NOT NULL THEN f.sku ELSE o.sku END AS sku,
       CASE WHEN f.month IS NOT NULL OR f.sku IS NOT NULL OR f.country_name IS NOT NULL
            OR f.forecast_quantity IS NOT NULL THEN f.country_name ELSE o.country_name END AS country_name,
       f.forecast_quantity, o.open_quantity,
       CASE WHEN f.forecast_quantity IS NOT NULL AND o.open_quantity IS NOT NULL AND f.forecast_quantity > 0
            THEN o.open_quantity / f.forecast_quantity END AS coverage
FROM f FULL OUTER JOIN o ON f.month = o.month AND f.sku = o.sku AND f.country_name = o.country_name
"""
