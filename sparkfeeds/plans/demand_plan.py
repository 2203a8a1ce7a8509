"""The demand plan and what planners watch around it.

Forecast lines and open-order lines are brought to one form (month, country, product, SKU,
quantity) and meet in four results: the monthly plan, the demand standing on retired SKUs,
the positions where open orders outgrow the forecast, and the months recovered for forecast
rows whose date was mangled in the export.

* A forecast file republishes twelve months, so per month, country and SKU only the newest
  file that has them counts.
* Orders count in standard units, the form the forecast is in.
* Text compares exactly; only the remapping rules treat NULL as equal to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.functions import sql_text
from sparkfeeds.functions.cleaning import clean, to_timestamp_utc, utc_text
from sparkfeeds.operators.latest import latest_per_key, null_safe_join_condition
from sparkfeeds.operators.spread import dealt
from sparkfeeds.plans.forecast import FORECAST_ROWS_CTE, forecast_rows
from sparkfeeds.plans.orders import VALID_MONTH, export_month, with_standard_quantity
from sparkfeeds.plans.records import latest_export, location_by_code, numbered_files, order_records
from sparkfeeds.plans.remap import remap_chain_resolution

TRIPLE = ("country", "product", "sku")
PLAN_KEY = ("month", "sku", "country")

#: Months that a forecast file covers, from its own on.
FORECAST_MONTHS = 12


def month_number(month: Column) -> Column:
    """'yyyy-MM' as a running number of months."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def _first_day(number: Column) -> Column:
    """The first day, 00:00 UTC, of a running month number."""
    year, month = F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int")
    return to_timestamp_utc(F.format_string("%04d-%02d-01 00:00:00", year, month))


def batch_month(source_file: Column) -> Column:
    """The running number of the month (yyyyMM) in a forecast file's name."""
    stamp = F.regexp_extract(source_file, r"([0-9]{6})", 1)
    return F.when(stamp != "", F.substring(stamp, 1, 4).cast("int") * 12 + F.substring(stamp, 5, 2).cast("int") - 1)


def dated_forecast_lines(forecast: DataFrame) -> DataFrame:
    """Every forecast line once, with its month; ``readable`` says whether the export gave it.

    A file lists a SKU's months in a country in order. Where the dates of some lines in a row
    are unreadable and the lines around them leave exactly as many months free, the lines get
    those months. Before the first line stands the month before the file's own, after the last
    one the month after those it covers. Lines without SKU or country belong to no series and
    stay undated.
    """
    no_series = F.col("sku").isNull() | F.col("country").isNull()
    lines = (
        forecast_rows(forecast)
        .select(
            "source_file",
            "line_no",
            F.col("level3").alias("country"),
            F.col("level7").alias("product"),
            F.col("level1").alias("sku"),
            F.col("gil_total_dem_fcst").alias("quantity"),
            "sdate",
        )
        # Lines outside any series are spread by their number instead of meeting in one task.
        .withColumn("loose", F.when(no_series, F.col("line_no")))
    )
    keys = ("source_file", "sku", "country", "loose")
    lines, series = dealt(lines, *keys).distinct(), Window.partitionBy(*keys)
    down, up = series.orderBy("line_no"), series.orderBy(F.desc("line_no"))
    month = F.when(F.col("sdate").isNotNull(), month_number(utc_text("sdate", "yyyy-MM")))

    numbered = lines.withColumn("month", month).select(
        "*", F.row_number().over(down).alias("down"), F.row_number().over(up).alias("up")
    )
    found = numbered.select(
        "*",
        F.last(F.when(F.col("month").isNotNull(), F.struct("month", "down")), True).over(down).alias("before"),
        F.last(F.when(F.col("month").isNotNull(), F.struct("month", "up")), True).over(up).alias("after"),
    )
    own = batch_month(F.col("source_file"))
    start = F.coalesce("before.month", own - 1)
    end = F.coalesce("after.month", own + FORECAST_MONTHS)
    since = F.col("down") - F.coalesce("before.down", F.lit(0))
    until = F.col("up") - F.coalesce("after.up", F.lit(0))
    recovered = F.when(~no_series & (end - start == since + until), _first_day(start + since))
    return found.select(
        "source_file",
        "line_no",
        *TRIPLE,
        "quantity",
        F.coalesce("sdate", recovered).alias("sdate"),
        F.col("sdate").isNotNull().alias("readable"),
    )


def forecast_month_recovery(forecast: DataFrame) -> DataFrame:
    """Forecast lines with an unreadable date, and the month recovered for them or NULL."""
    return (
        dated_forecast_lines(forecast)
        .where(~F.col("readable"))
        .select("source_file", "line_no", "sku", "country", "sdate")
    )


def forecast_lines(forecast: DataFrame) -> DataFrame:
    """Forecast lines in force: per month, country and SKU those of the newest file that has them."""
    # A rank limited to 1 drops most older lines before they are shuffled.
    newest_first = Window.partitionBy("month", "country", "sku").orderBy(F.desc("source_file"))
    return (
        dated_forecast_lines(forecast)
        .select("source_file", "line_no", utc_text("sdate", "yyyy-MM").alias("month"), *TRIPLE, "quantity")
        .withColumn("age", F.rank().over(newest_first))
        .where("age = 1")
        .drop("age")
    )


def order_lines(
    orders: DataFrame, location: DataFrame, uom: DataFrame, latest_only: bool = True, by_position: bool = False
) -> DataFrame:
    """Open-order lines with the country's name and the quantity in standard units.

    With ``by_position`` they keep the country's code and are partitioned by source_file, month,
    SKU and code, so that sums per position and export need no further shuffle.
    """
    fields = ("ship_month", "partnumber", "country", "product", "sales_uom_code", "standard_uom_code", "quantity")
    by = ("source_file", "ship_month", "partnumber", "country") if by_position else ()
    records = with_standard_quantity(order_records(orders, latest_only, fields, by), uom)
    places = location_by_code(location).select("code", "country_name")
    return records.join(places, records["country"] == places["code"], "left").select(
        "source_file",
        "line_no",
        F.col("ship_month").alias("month"),
        F.col("country_name").alias("country"),
        "product",
        F.col("partnumber").alias("sku"),
        F.col("standard_quantity").alias("quantity"),
        *([records["country"].alias("country_code")] if by_position else []),
    )


def master_pairs(master: DataFrame) -> DataFrame:
    """Per SKU and country name of the newest master export, the row with the greatest line_no."""
    named = latest_export(master).select(
        clean("mp_sku").alias("pair_sku"),
        clean("mp_country").alias("pair_country"),
        "line_no",
        clean("mp_product_name").alias("pair_product"),
        clean("mp_sku_status").alias("status"),
        clean("mp_exclude_flag").alias("exclude_flag"),
    )
    keys = ["pair_sku", "pair_country"]
    known = named.where(F.col("pair_sku").isNotNull() & F.col("pair_country").isNotNull())
    return latest_per_key(known, keys, ["line_no"], ["pair_product", "status", "exclude_flag"]).drop("line_no")


def _final_triples(remap: DataFrame) -> DataFrame:
    """Source triples (s_...) that rules move, with the triple they end at (f_...)."""
    names = ("country", "product_name", "sku")
    return (
        remap_chain_resolution(remap)
        .where(~F.col("in_cycle"))
        .select(
            *(F.col(f"{n}_src").alias(f"s_{t}") for n, t in zip(names, TRIPLE)),
            *(F.col(f"{n}_final").alias(f"f_{t}") for n, t in zip(names, TRIPLE)),
            F.lit(True).alias("moved"),
        )
    )


def to_final_triples(lines: DataFrame, remap: DataFrame) -> DataFrame:
    """The lines with country, product and SKU as the remapping rules leave them."""
    finals = _final_triples(remap)
    final = {t: F.when(F.col("moved"), F.col(f"f_{t}")).otherwise(F.col(t)).alias(t) for t in TRIPLE}
    return lines.join(
        finals, null_safe_join_condition(lines, finals, [(t, f"s_{t}") for t in TRIPLE]), "left"
    ).select(*(final.get(c, c) for c in lines.columns))


def plan_lines(
    forecast: DataFrame, orders: DataFrame, remap: DataFrame, location: DataFrame, uom: DataFrame, master: DataFrame
) -> DataFrame:
    """All lines of the plan, moved to their final triple; ``reason`` says why a line is left out, else NULL."""
    nothing = F.lit(None)
    both = (
        forecast_lines(forecast)
        .withColumnRenamed("quantity", "forecast_quantity")
        .withColumn("order_quantity", nothing.cast("decimal(38,4)"))
        .unionByName(
            order_lines(orders, location, uom)
            .withColumnRenamed("quantity", "order_quantity")
            .withColumn("forecast_quantity", nothing.cast("double"))
        )
    )
    moved = to_final_triples(both, remap)
    excluded = master_pairs(master).where(F.lower("exclude_flag") == "yes")
    flagged = moved.join(
        excluded, (moved["sku"] == excluded["pair_sku"]) & (moved["country"] == excluded["pair_country"]), "left"
    )
    reason = (
        F.when(F.col("forecast_quantity").isNull() & F.col("order_quantity").isNull(), "no quantity")
        .when(F.col("sku").isNull(), "no SKU")
        .when(F.col("country").isNull(), "no country")
        .when(~F.coalesce(F.col("month").rlike(VALID_MONTH), F.lit(False)), "no valid month")
        .when(F.col("pair_sku").isNotNull(), "excluded in the SKU master")
    )
    return flagged.select(*moved.columns, reason.alias("reason"))


def plan_totals(lines: DataFrame, keys: Sequence[str] = PLAN_KEY) -> DataFrame:
    """The plan: per month, SKU and country the forecast, the orders and the greater of both."""
    totals = (
        lines.where(F.col("reason").isNull())
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("forecast_quantity"), F.lit(0.0)).alias("forecast_quantity"),
            F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("decimal(38,4)").alias("order_quantity"),
        )
    )
    return totals.withColumn("plan_quantity", F.greatest("forecast_quantity", F.col("order_quantity").cast("double")))


def phase_out_exposure(
    master: DataFrame, orders: DataFrame, forecast: DataFrame, remap: DataFrame, location: DataFrame, uom: DataFrame
) -> DataFrame:
    """Retired SKU-country pairs that still carry orders or forecast, with where rules would move them."""
    pairs = master_pairs(master)
    retired = pairs.where(F.lower("status").isin("inactive", "obsolete"))
    pair = ["sku", "country"]
    open_units = order_lines(orders, location, uom).groupBy(*pair).agg(F.sum("quantity").alias("open_quantity"))
    current_month = orders.select(export_month(F.max("source_file"))).scalar()
    ahead = (
        forecast_lines(forecast)
        .where(F.col("month") >= current_month)
        .groupBy(*pair)
        .agg(F.sum("quantity").alias("forecast_quantity"))
    )
    exposed = (
        retired.withColumnsRenamed({"pair_sku": "sku", "pair_country": "country", "pair_product": "product"})
        .drop("exclude_flag")
        .join(open_units, pair, "left")
        .join(ahead, pair, "left")
        .withColumn("open_quantity", F.coalesce("open_quantity", F.lit(0)).cast("decimal(38,4)"))
        .withColumn("forecast_quantity", F.coalesce("forecast_quantity", F.lit(0.0)))
        .where("open_quantity != 0 OR forecast_quantity != 0")
    )
    finals = _final_triples(remap)
    successors = pairs.select("pair_sku", "pair_country", F.col("status").alias("successor_status"))
    return (
        exposed.join(finals, null_safe_join_condition(exposed, finals, [(t, f"s_{t}") for t in TRIPLE]), "left")
        .join(successors, (F.col("f_sku") == F.col("pair_sku")) & (F.col("f_country") == F.col("pair_country")), "left")
        .select(
            *pair,
            "status",
            "open_quantity",
            "forecast_quantity",
            *(F.col(f"f_{t}").alias(f"successor_{t}") for t in TRIPLE),
            "successor_status",
        )
    )


def demand_overrun_alerts(orders: DataFrame, forecast: DataFrame, location: DataFrame, uom: DataFrame) -> DataFrame:
    """Unbroken runs of exports in which a position's open orders exceed the forecast then in force.

    Each export is compared with the newest forecast file of its own or an earlier month that
    has the position. Orders and forecasts are summed per position and file first; then both
    stand in one time order, in which every export sees the greatest forecast file before it.
    """
    position = ["month", "sku", "country"]
    known = reduce(Column.__and__, (F.col(c).isNotNull() for c in position))
    planned = (
        dated_forecast_lines(forecast)
        .withColumn("month", utc_text("sdate", "yyyy-MM"))
        .where(known)
        .groupBy(*position, "source_file")
        .agg(F.sum("quantity").alias("forecast"))
        .select(
            *position,
            batch_month(F.col("source_file")).alias("at"),
            F.struct("source_file", "forecast").alias("published"),
        )
    )
    ordered = (
        order_lines(orders, location, uom, latest_only=False)
        .where(known)
        .groupBy(*position, "source_file")
        .agg(F.sum("quantity").alias("open"))
        .select(*position, month_number(export_month(F.col("source_file"))).alias("at"), "source_file", "open")
    )
    # Forecasts of a month come before its exports: their source_file is NULL, which sorts first.
    until_now = Window.partitionBy(*position).orderBy("at", "source_file").rowsBetween(Window.unboundedPreceding, 0)
    excess = F.col("open").cast("double") - F.col("in_force.forecast")
    overruns = (
        planned.unionByName(ordered, allowMissingColumns=True)
        .withColumn("in_force", F.max("published").over(until_now))
        .select(*position, "source_file", excess.alias("excess"))
        .where(F.col("source_file").isNotNull() & (F.col("excess") > 0))
    )
    in_order = Window.partitionBy(*position).orderBy("number")
    runs = overruns.join(numbered_files(orders), "source_file").withColumn("run", F.col("number") - F.row_number().over(in_order))
    newest = orders.select(F.max("source_file")).scalar()
    return (
        runs.groupBy(*position, "run")
        .agg(
            F.min("source_file").alias("first_export"),
            F.max("source_file").alias("last_export"),
            F.count(F.lit(1)).alias("exports"),
            F.max("excess").alias("peak_excess"),
        )
        .select(
            F.col("month").alias("ship_month"),
            "sku",
            F.col("country").alias("country_name"),
            "first_export",
            "last_export",
            "exports",
            "peak_excess",
            (F.col("last_export") == newest).alias("still_open"),
        )
    )


# Reference SQL (DuckDB, feed tables as views) restating each result above.

_C = sql_text.clean

FORECAST_LINES_CTE = f"""{FORECAST_ROWS_CTE},
flines AS (
  SELECT DISTINCT source_file, line_no, level3 AS country, level7 AS product, level1 AS sku,
         gil_total_dem_fcst AS quantity, sdate, year(sdate) * 12 + month(sdate) - 1 AS m,
         regexp_extract(source_file, '([0-9]{{4}})[0-9]{{2}}', 1)::INT * 12
           + regexp_extract(source_file, '[0-9]{{4}}([0-9]{{2}})', 1)::INT - 1 AS own
  FROM frows
),
runs AS (
  SELECT *, count(sdate) OVER (PARTITION BY source_file, sku, country ORDER BY line_no) AS run FROM flines
),
placed AS (
  SELECT r.*, max(r.m) OVER run_rows AS a, nxt.m AS b,
         count(*) FILTER (r.sdate IS NULL) OVER run_rows AS run_length,
         count(*) FILTER (r.sdate IS NULL) OVER (run_rows ORDER BY r.line_no) AS place
  FROM runs r LEFT JOIN runs nxt
    ON nxt.source_file = r.source_file AND nxt.sku = r.sku AND nxt.country = r.country
   AND nxt.run = r.run + 1 AND nxt.sdate IS NOT NULL
  WINDOW run_rows AS (PARTITION BY r.source_file, r.sku, r.country, r.run)
),
dated AS (
  SELECT source_file, line_no, country, product, sku, quantity, own, sdate IS NOT NULL AS readable,
         CASE WHEN sdate IS NOT NULL THEN m
              WHEN sku IS NOT NULL AND country IS NOT NULL
               AND coalesce(b, own + 12) - coalesce(a, own - 1) - 1 = run_length
              THEN coalesce(a, own - 1) + place END AS m,
         sdate AS own_sdate
  FROM placed
),
monthly AS (
  SELECT *, printf('%04d-%02d', m // 12, m % 12 + 1) AS month FROM dated
),
in_force AS (
  SELECT * FROM monthly
  QUALIFY source_file = max(source_file) OVER (PARTITION BY m, country, sku)
)"""

FORECAST_MONTH_RECOVERY_SQL = f"""
WITH {FORECAST_LINES_CTE}
SELECT source_file, line_no, sku, country, make_timestamp(m // 12, m % 12 + 1, 1, 0, 0, 0) AS sdate
FROM dated WHERE NOT readable
"""

ORDER_LINES_CTE = f"""{sql_text.ORDER_RECORDS_CTE}, {sql_text.LOCATION_CTE},
factors AS (
  SELECT upper({_C('mu_product_name')}) AS product_key, lower({_C('mu_uom_src')}) AS uom_src,
         lower({_C('mu_uom_target')}) AS uom_target, {sql_text.decimal('mu_conv_factor')} AS factor
  FROM uom_feed QUALIFY row_number() OVER (PARTITION BY product_key, uom_src, uom_target ORDER BY line_no DESC) = 1
),
olines AS (
  SELECT r.source_file, r.line_no, r.ship_month AS month, g.country_name AS country, r.product, r.partnumber AS sku,
         (r.quantity::DECIMAL(20,0) * CASE WHEN lower(r.sales_uom_code) = lower(r.standard_uom_code)
            THEN 1::DECIMAL(15,4) ELSE f.factor END)::DECIMAL(38,4) AS quantity
  FROM records r LEFT JOIN location g ON r.country = g.code
  LEFT JOIN factors f ON upper(r.product) = f.product_key AND lower(r.sales_uom_code) = f.uom_src
   AND lower(r.standard_uom_code) = f.uom_target
),
latest_lines AS (SELECT * FROM olines WHERE source_file = (SELECT max(source_file) FROM open_order_feed))"""

_SOURCE_SQL, _TARGET_SQL = (
    f"[{_C('mprep_country_' + s)}, {_C('mprep_product_name_' + s)}, {_C('mprep_sku_' + s)}]" for s in ("src", "target")
)
FINALS_CTE = f"""rule AS (
  SELECT {_SOURCE_SQL} AS source, {_TARGET_SQL} AS target FROM remap_feed
  QUALIFY row_number() OVER (PARTITION BY {_SOURCE_SQL} ORDER BY line_no DESC) = 1
),
steps AS (SELECT * FROM rule WHERE source IS DISTINCT FROM target),
walk AS (
  SELECT source, target AS reached, 1 AS hops FROM steps
  UNION ALL
  SELECT w.source, s.target, w.hops + 1 FROM walk w JOIN steps s ON w.reached IS NOT DISTINCT FROM s.source
  WHERE w.hops < (SELECT count(*) FROM steps)
),
final AS (
  SELECT source, reached FROM walk w WHERE NOT EXISTS (SELECT 1 FROM steps s WHERE s.source IS NOT DISTINCT FROM w.reached)
  UNION ALL SELECT source, target FROM rule WHERE source IS NOT DISTINCT FROM target
)"""

_PAIRS_CTE = f"""pairs AS (
  SELECT {_C('mp_sku')} AS pair_sku, {_C('mp_country')} AS pair_country, {_C('mp_product_name')} AS pair_product,
         {_C('mp_sku_status')} AS status, {_C('mp_exclude_flag')} AS exclude_flag
  FROM sku_master_feed
  WHERE source_file = (SELECT max(source_file) FROM sku_master_feed) AND pair_sku IS NOT NULL AND pair_country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pair_sku, pair_country ORDER BY line_no DESC) = 1
)"""

DEMAND_PLAN_SQL = f"""
WITH RECURSIVE {FORECAST_LINES_CTE}, {ORDER_LINES_CTE}, {FINALS_CTE}, {_PAIRS_CTE},
lines AS (
  SELECT month, [country, product, sku] AS triple, quantity AS forecast, NULL::DECIMAL(38,4) AS ordered FROM in_force
  UNION ALL
  SELECT month, [country, product, sku], NULL, quantity FROM latest_lines
),
moved AS (
  SELECT l.month, coalesce(f.reached, l.triple) AS triple, forecast, ordered
  FROM lines l LEFT JOIN final f ON l.triple IS NOT DISTINCT FROM f.source
)
SELECT month, triple[3] AS sku, triple[1] AS country, coalesce(sum(forecast), 0)::DOUBLE AS forecast_quantity,
       coalesce(sum(ordered), 0)::DECIMAL(38,4) AS order_quantity,
       greatest(coalesce(sum(forecast), 0)::DOUBLE, coalesce(sum(ordered), 0)::DOUBLE) AS plan_quantity
FROM moved
WHERE (forecast IS NOT NULL OR ordered IS NOT NULL) AND triple[3] IS NOT NULL AND triple[1] IS NOT NULL
  AND regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])')
  AND NOT EXISTS (SELECT 1 FROM pairs WHERE pair_sku = triple[3] AND pair_country = triple[1] AND lower(exclude_flag) = 'yes')
GROUP BY ALL
"""

PHASE_OUT_EXPOSURE_SQL = f"""
WITH RECURSIVE {FORECAST_LINES_CTE}, {ORDER_LINES_CTE}, {FINALS_CTE}, {_PAIRS_CTE},
exposed AS (
  SELECT p.*,
    coalesce((SELECT sum(quantity) FROM latest_lines WHERE sku = pair_sku AND country = pair_country), 0)::DECIMAL(38,4)
      AS open_quantity,
    coalesce((SELECT sum(quantity) FROM in_force WHERE sku = pair_sku AND country = pair_country AND month >=
      (SELECT regexp_replace(max(source_file), '.*([0-9]{{4}})([0-9]{{2}})[0-9]{{2}}.*', '\\1-\\2') FROM open_order_feed)), 0)
      AS forecast_quantity
  FROM pairs p WHERE lower(status) IN ('inactive', 'obsolete')
)
SELECT e.pair_sku AS sku, e.pair_country AS country, e.status, open_quantity, forecast_quantity,
       f.reached[1] AS successor_country, f.reached[2] AS successor_product, f.reached[3] AS successor_sku, n.status AS successor_status
FROM exposed e LEFT JOIN final f ON f.source IS NOT DISTINCT FROM [e.pair_country, e.pair_product, e.pair_sku]
LEFT JOIN pairs n ON n.pair_sku = f.reached[3] AND n.pair_country = f.reached[1]
WHERE open_quantity <> 0 OR forecast_quantity <> 0
"""

DEMAND_OVERRUN_ALERTS_SQL = f"""
WITH {FORECAST_LINES_CTE}, {ORDER_LINES_CTE},
planned AS (
  SELECT month, sku, country, source_file AS batch, own, sum(quantity) AS forecast
  FROM monthly WHERE month IS NOT NULL AND sku IS NOT NULL AND country IS NOT NULL GROUP BY ALL
),
exports AS (
  SELECT source_file, row_number() OVER (ORDER BY source_file) AS number,
         regexp_extract(source_file, '([0-9]{{4}})[0-9]{{4}}', 1)::INT * 12
           + regexp_extract(source_file, '[0-9]{{4}}([0-9]{{2}})[0-9]{{2}}', 1)::INT - 1 AS reached
  FROM (SELECT DISTINCT source_file FROM open_order_feed)
),
ordered AS (
  SELECT month, sku, country, number, reached, source_file, sum(quantity) AS open FROM olines JOIN exports USING (source_file)
  WHERE month IS NOT NULL AND sku IS NOT NULL AND country IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT o.*, o.open::DOUBLE - p.forecast AS excess
  FROM ordered o JOIN planned p ON o.month = p.month AND o.sku = p.sku AND o.country = p.country AND p.own <= o.reached
  QUALIFY p.batch = max(p.batch) OVER (PARTITION BY o.month, o.sku, o.country, o.number)
),
overruns AS (
  SELECT *, number - row_number() OVER (PARTITION BY month, sku, country ORDER BY number) AS run
  FROM compared WHERE excess > 0
)
SELECT month AS ship_month, sku, country AS country_name, min(source_file) AS first_export,
       max(source_file) AS last_export, count(*) AS exports, max(excess) AS peak_excess,
       max(number) = (SELECT max(number) FROM exports) AS still_open
FROM overruns GROUP BY month, sku, country, run
"""
