"""Open-order analytics over the weekly order-book exports.

Every job starts from ``order_records`` (one record per export line, cleaned). Jobs that
join a dimension first aggregate the orders down to the join key, so the join and the
following shuffle see one row per key and export instead of one per order line: the hot
SKU that carries a tenth of all lines becomes a handful of rows before any join.
Joins to the fixed-size reference feeds are left to Spark, which broadcasts a side only
when its measured size is under the broadcast threshold and otherwise plans a
sort-merge join (with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.functions import sql_text
from sparkfeeds.functions.cleaning import clean, to_decimal
from sparkfeeds.functions.names import normalize_name, normalized_name
from sparkfeeds.operators.spread import dealt, spread_join
from sparkfeeds.plans.records import (
    location_by_code,
    master_in_newest_export,
    numbered_files,
    order_fields,
    order_records,
    product_detail_by_name,
    uom_factors,
)

VALID_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint"))


def open_orders_by_month_country(orders: DataFrame) -> DataFrame:
    """Units on open order per export, ship month and ship-to country."""
    return (
        order_records(orders, fields=("ship_month", "country", "quantity"))
        .groupBy("source_file", "ship_month", "country")
        .agg(F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("lines"))
    )


def approx_distinct_customers(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct customers per export and ship-to country (HyperLogLog++).

    Repeated lines cannot change a distinct count, so no deduplication shuffle is needed:
    the sketch is built partially on each task and merged once per group.
    """
    return (
        order_fields(orders)
        .groupBy("source_file", "country")
        .agg(F.approx_count_distinct("customer_name", relative_error).cast("bigint").alias("distinct_customers"))
    )


def approx_quantity_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ordered quantity per export."""
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (
        order_records(orders, fields=("quantity",))
        .where(F.col("quantity").isNotNull())
        .groupBy("source_file")
        .agg(q.alias("q"))
        .select(
            "source_file",
            F.col("q")[0].cast("bigint").alias("q50"),
            F.col("q")[1].cast("bigint").alias("q90"),
            F.col("q")[2].cast("bigint").alias("q99"),
        )
    )


def heavy_hitter_skus(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """SKUs carrying at least ``share`` of all open-order records, with their counts.

    Counts are exact: a per-SKU count combines partially on every task, so the hot SKU
    costs one partial count per task, and the total is a scalar over the small count table.
    """
    counts = (
        order_records(orders)
        .where(F.col("partnumber").isNotNull())
        .groupBy("partnumber")
        .agg(F.count(F.lit(1)).alias("estimated_records"))
    )
    total = counts.select(F.sum("estimated_records")).scalar()
    return counts.where(F.col("estimated_records") >= F.lit(share) * total)


def customer_name_groups(orders: DataFrame) -> DataFrame:
    """Group spelling variants of customer names under one normalised name.

    Names are counted first, so the Python normalisation runs once per distinct name,
    in Arrow batches, not once per order line.
    """
    names = (
        order_records(orders)
        .where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return (
        names.withColumn("normalized_name", normalized_name("customer_name"))
        .where(F.col("normalized_name").isNotNull())
        .groupBy("normalized_name")
        .agg(
            F.array_sort(F.collect_set("customer_name")).alias("variants"),
            F.sum("records").alias("records"),
        )
    )


def customer_concentration(orders: DataFrame) -> DataFrame:
    """Share of each SKU's open units held by its largest customer, latest export."""
    per_customer = (
        order_records(orders, latest_only=True)
        .where(F.col("partnumber").isNotNull())
        .groupBy("partnumber", "customer_name")
        .agg(F.sum(_zero_if_null("quantity")).alias("units"))
    )
    named = F.col("customer_name").isNotNull()
    summary = per_customer.groupBy("partnumber").agg(
        F.count("customer_name").alias("customers"),
        F.sum("units").alias("total_quantity"),
        F.max(F.when(named, F.col("units"))).alias("top_customer_quantity"),
    )
    return summary.withColumn(
        "top_customer_share",
        F.when(
            F.col("total_quantity") > 0, F.col("top_customer_quantity").cast("double") / F.col("total_quantity")
        ),
    )


def order_quantity_outliers(orders: DataFrame, factor: float = 10.0) -> DataFrame:
    """Latest-export lines whose quantity exceeds ``factor`` times the SKU's median."""
    records = order_records(orders, latest_only=True, fields=("partnumber", "quantity")).where(
        F.col("partnumber").isNotNull()
    )
    medians = (
        records.where(F.col("quantity").isNotNull())
        .groupBy(F.col("partnumber").alias("sku"))
        .agg(F.median("quantity").cast("double").alias("sku_median"))
    )
    return (
        spread_join(records, medians, [("partnumber", "sku")], deal_by="line_no")
        .where((F.col("sku_median") > 0) & (F.col("quantity") > F.lit(factor) * F.col("sku_median")))
        .select("source_file", "line_no", "partnumber", "quantity", "sku_median")
    )


def _ranked(totals: DataFrame, group: str, order_col: str, limit: int) -> DataFrame:
    window = Window.partitionBy(group).orderBy(F.col(order_col).desc())
    return totals.withColumn("rank", F.rank().over(window)).where(F.col("rank") <= limit)


def top_customers_per_country(orders: DataFrame, top: int = 5) -> DataFrame:
    """The largest customers by open units in each ship-to country, latest export; ties kept."""
    totals = (
        order_records(orders, latest_only=True)
        .where(F.col("customer_name").isNotNull() & F.col("country").isNotNull())
        .groupBy("country", "customer_name")
        .agg(F.sum(_zero_if_null("quantity")).alias("total_quantity"))
    )
    return _ranked(totals, "country", "total_quantity", top)


def product_rank_by_month(orders: DataFrame, top: int = 10) -> DataFrame:
    """The SKUs with most open units per ship month, latest export; ties kept."""
    totals = (
        order_records(orders, latest_only=True)
        .where(F.col("ship_month").isNotNull() & F.col("partnumber").isNotNull())
        .groupBy("ship_month", "partnumber")
        .agg(F.sum(_zero_if_null("quantity")).alias("total_quantity"))
    )
    return _ranked(totals, "ship_month", "total_quantity", top)


def export_month(source_file: Column) -> Column:
    """'yyyy-MM' of the yyyyMMdd date embedded in an export file name."""
    stamp = F.regexp_extract(source_file, r"([0-9]{8})", 1)
    return F.when(stamp != "", F.concat(F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2)))


def overdue_open_orders(orders: DataFrame) -> DataFrame:
    """Per export: lines still open after their ship month, and lines with unusable ship dates."""
    records = order_records(orders)
    valid = F.coalesce(F.col("ship_month").rlike(VALID_MONTH), F.lit(False))
    overdue = valid & (F.col("ship_month") < export_month(F.col("source_file")))
    return records.groupBy("source_file").agg(
        F.count(F.when(overdue, 1)).alias("overdue_lines"),
        F.sum(F.when(overdue, F.col("quantity"))).alias("overdue_quantity"),
        F.count(F.when(~valid, 1)).alias("invalid_dates"),
    )


BOOK_KEY = ("partnumber", "country", "customer_name", "ship_month")


def order_book(orders: DataFrame) -> DataFrame:
    """Units per export and position (BOOK_KEY), partitioned by position.

    Copies of a line share its position, so one shuffle serves to drop them, to sum a position
    and to follow it through the exports.
    """
    lines = order_fields(orders).select("source_file", "line_no", *BOOK_KEY, "quantity")
    return dealt(lines, *BOOK_KEY).distinct().groupBy("source_file", *BOOK_KEY).agg(F.sum("quantity").alias("quantity"))


def order_book_changes(orders: DataFrame) -> DataFrame:
    """Added, removed and changed order-book positions between consecutive exports.

    Per position, each export that lists it looks at the nearest exports before and after
    that do. If the one before is not the export just before, the position was added; if the
    next export lacks it, it was removed there.
    """
    by_position = Window.partitionBy(*BOOK_KEY).orderBy("number")
    before, after = F.lag("number").over(by_position), F.lead("number").over(by_position)
    beside = order_book(orders).join(numbered_files(orders), "source_file").select(
        "*",
        (F.col("number") == before + 1).alias("listed_before"),
        (F.col("number") == after - 1).alias("listed_after"),
        F.lag("quantity").over(by_position).alias("quantity_before"),
    )
    listed_before, listed_after = (F.coalesce(c, F.lit(False)) for c in ("listed_before", "listed_after"))
    nothing = F.lit(None).cast("bigint")
    changed = listed_before & ~F.col("quantity").eqNullSafe(F.col("quantity_before"))
    here = F.when(
        (F.col("number") > 1) & (~listed_before | changed),
        F.struct(
            "source_file",
            F.when(listed_before, F.col("quantity_before")).alias("previous_quantity"),
            F.col("quantity").alias("current_quantity"),
            F.when(listed_before, "changed").otherwise("added").alias("change"),
        ),
    )
    gone = F.when(
        F.col("next_file").isNotNull() & ~listed_after,
        F.struct(
            F.col("next_file").alias("source_file"),
            F.col("quantity").alias("previous_quantity"),
            nothing.alias("current_quantity"),
            F.lit("removed").alias("change"),
        ),
    )
    changes = beside.select(*BOOK_KEY, F.inline(F.array_compact(F.array(here, gone))))
    return changes.select("source_file", *BOOK_KEY, "previous_quantity", "current_quantity", "change")


def with_standard_quantity(records: DataFrame, uom: DataFrame) -> DataFrame:
    """Order records with the factor to their standard unit and the quantity in that unit."""
    factors = uom_factors(uom)
    joined = records.join(
        factors,
        (F.upper(records["product"]) == factors.product_key)
        & (F.lower(records["sales_uom_code"]) == factors.uom_src)
        & (F.lower(records["standard_uom_code"]) == factors.uom_target),
        "left",
    )
    same_unit = F.lower("sales_uom_code") == F.lower("standard_uom_code")
    factor = F.when(same_unit, F.lit(1).cast("decimal(15,4)")).otherwise(F.col("factor")).cast("decimal(15,4)")
    return joined.select(
        *(records[c] for c in records.columns),
        factor.alias("factor"),
        (F.col("quantity").cast("decimal(20,0)") * factor).cast("decimal(38,4)").alias("standard_quantity"),
    )


def open_orders_standard_units(orders: DataFrame, uom: DataFrame) -> DataFrame:
    """Ordered quantities converted from sales units to standard units."""
    records = order_records(
        orders, fields=("partnumber", "quantity", "product", "sales_uom_code", "standard_uom_code")
    )
    return with_standard_quantity(records, uom).select(
        "source_file", "line_no", "partnumber", "quantity", "factor", "standard_quantity"
    )


def orders_enriched(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Latest-export order lines with the newest master attributes of their SKU and country."""
    records = order_records(orders, latest_only=True, fields=("partnumber", "country", "quantity"))
    keys = [("partnumber", "sku"), ("country", "country_code")]
    joined = spread_join(records, master_in_newest_export(master), keys, deal_by="line_no", how="left")
    return joined.select(
        "source_file",
        "line_no",
        "partnumber",
        "country",
        "quantity",
        "product_name",
        "sku_status",
        "exclude_flag",
        "region",
        "cluster",
    )


def orders_excluding_flagged_skus(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Open units per export and ship month, split by the master's exclusion flag."""
    per_pair = (
        order_records(orders)
        .groupBy("source_file", "ship_month", "partnumber", "country")
        .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    )
    flags = master_in_newest_export(master).select(
        "sku", "country_code", (F.lower("exclude_flag") == "yes").alias("excluded")
    )
    joined = per_pair.join(
        flags, (per_pair.partnumber == flags.sku) & (per_pair.country == flags.country_code), "left"
    )
    excluded = F.coalesce(F.col("excluded"), F.lit(False))
    return joined.groupBy("source_file", "ship_month").agg(
        F.sum(F.when(~excluded, F.col("quantity"))).alias("kept_quantity"),
        F.sum(F.when(excluded, F.col("quantity"))).alias("excluded_quantity"),
        F.sum(F.when(~excluded, F.col("lines")).otherwise(0)).cast("bigint").alias("kept_lines"),
        F.sum(F.when(excluded, F.col("lines")).otherwise(0)).cast("bigint").alias("excluded_lines"),
    )


def orders_by_region_rollup(orders: DataFrame, location: DataFrame) -> DataFrame:
    """Latest-export open units rolled up region > sub-region > cluster > country code."""
    per_code = (
        order_records(orders, latest_only=True)
        .groupBy("country")
        .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    )
    places = location_by_code(location)
    located = per_code.join(places, per_code.country == places.code, "left").select(
        "region", "sub_region", "cluster", F.col("country").alias("country_code"), "quantity", "lines"
    )
    rolled = located.rollup("region", "sub_region", "cluster", "country_code").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.grouping_id().alias("gid"),
    )
    return rolled.select(
        (F.lit(4) - F.bit_count("gid")).cast("int").alias("level"),
        "region",
        "sub_region",
        "cluster",
        "country_code",
        "total_quantity",
        "lines",
    )


def orders_by_therapeutic_area(orders: DataFrame, detail: DataFrame) -> DataFrame:
    """Open units per export and therapeutic area, through the product detail dimension."""
    per_product = (
        order_records(orders)
        .select("source_file", F.upper("product").alias("product_key"), "quantity")
        .groupBy("source_file", "product_key")
        .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    )
    areas = product_detail_by_name(detail)
    joined = per_product.join(areas, "product_key", "left")
    return joined.groupBy("source_file", "therapeutic_area").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count("product_key").alias("products"),
    )


def unknown_order_countries(orders: DataFrame, location: DataFrame) -> DataFrame:
    """Ship-to country codes on open orders that the location dimension lacks (NULL included)."""
    per_country = order_records(orders, fields=("country",)).groupBy("country").agg(F.count(F.lit(1)).alias("records"))
    known = location.select(F.upper(clean("ml_country_code")).alias("code")).where(F.col("code").isNotNull()).distinct()
    return per_country.join(known, per_country.country == known.code, "left_anti")


def uom_conversion_gaps(orders: DataFrame, uom: DataFrame) -> DataFrame:
    """(product, sales unit, standard unit) combinations on orders with no usable conversion factor."""
    needed = (
        order_records(orders)
        .select(
            F.upper("product").alias("product"),
            F.lower("sales_uom_code").alias("sales_uom"),
            F.lower("standard_uom_code").alias("standard_uom"),
        )
        .where(F.col("sales_uom").isNotNull() & F.col("standard_uom").isNotNull())
        .where(F.col("sales_uom") != F.col("standard_uom"))
        .groupBy("product", "sales_uom", "standard_uom")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    available = (
        uom.select(
            F.upper(clean("mu_product_name")).alias("product_key"),
            F.lower(clean("mu_uom_src")).alias("uom_src"),
            F.lower(clean("mu_uom_target")).alias("uom_target"),
            to_decimal("mu_conv_factor").alias("factor"),
        )
        .where(F.col("factor").isNotNull())
        .select("product_key", "uom_src", "uom_target")
        .distinct()
    )
    return needed.join(
        available,
        (needed.product == available.product_key)
        & (needed.sales_uom == available.uom_src)
        & (needed.standard_uom == available.uom_target),
        "left_anti",
    )


def orphan_order_skus(orders: DataFrame, master: DataFrame) -> DataFrame:
    """SKU-country pairs on open orders that the SKU master does not know."""
    pairs = (
        order_records(orders)
        .where(F.col("partnumber").isNotNull() & F.col("country").isNotNull())
        .groupBy("partnumber", "country")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
    )
    master_keys = master.select(clean("mp_sku").alias("sku"), F.upper(clean("mp_country_code")).alias("country_code"))
    known_pairs = master_keys.where(F.col("sku").isNotNull() & F.col("country_code").isNotNull()).distinct()
    known_skus = (
        master_keys.where(F.col("sku").isNotNull() & F.col("country_code").isNotNull())
        .select(F.col("sku").alias("known_sku"))
        .distinct()
    )
    orphans = pairs.join(
        known_pairs, (pairs.partnumber == known_pairs.sku) & (pairs.country == known_pairs.country_code), "left_anti"
    )
    return orphans.join(known_skus, orphans.partnumber == known_skus.known_sku, "left").select(
        "partnumber",
        "country",
        "records",
        "first_file",
        "last_file",
        F.col("known_sku").isNotNull().alias("sku_known"),
    )


def ship_month_validation(orders: DataFrame) -> DataFrame:
    """Ship-date texts that are not a valid yyyy-MM month, NULL included."""
    records = order_records(orders)
    valid = F.coalesce(F.col("ship_month").rlike(VALID_MONTH), F.lit(False))
    return (
        records.where(~valid)
        .groupBy(F.col("ship_month").alias("ship_date_text"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
    )


# Reference SQL (DuckDB, feed tables as views) restating each deterministic result above.

OPEN_ORDERS_BY_MONTH_COUNTRY_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE}
SELECT source_file, ship_month, country, sum(quantity)::BIGINT AS total_quantity, count(*) AS lines
FROM records GROUP BY ALL
"""

HEAVY_HITTER_SKUS_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE},
counts AS (SELECT partnumber, count(*) AS n FROM records WHERE partnumber IS NOT NULL GROUP BY ALL)
SELECT partnumber, n AS estimated_records FROM counts
WHERE n >= 0.01 * (SELECT sum(n) FROM counts)
"""

CUSTOMER_CONCENTRATION_SQL = f"""
WITH {sql_text.LATEST_RECORDS_CTE},
per_customer AS (
  SELECT partnumber, customer_name, sum(coalesce(quantity, 0))::BIGINT AS units
  FROM latest WHERE partnumber IS NOT NULL GROUP BY ALL
)
SELECT partnumber,
       count(customer_name) AS customers,
       sum(units)::BIGINT AS total_quantity,
       max(units) FILTER (WHERE customer_name IS NOT NULL)::BIGINT AS top_customer_quantity,
       CASE WHEN sum(units) > 0
            THEN max(units) FILTER (WHERE customer_name IS NOT NULL) / sum(units)::DOUBLE END AS top_customer_share
FROM per_customer GROUP BY partnumber
"""

ORDER_QUANTITY_OUTLIERS_SQL = f"""
WITH {sql_text.LATEST_RECORDS_CTE},
medians AS (
  SELECT partnumber, median(quantity)::DOUBLE AS sku_median
  FROM latest WHERE partnumber IS NOT NULL AND quantity IS NOT NULL GROUP BY partnumber
)
SELECT l.source_file, l.line_no, l.partnumber, l.quantity, m.sku_median
FROM latest l JOIN medians m USING (partnumber)
WHERE m.sku_median > 0 AND l.quantity > 10 * m.sku_median
"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""
WITH {sql_text.LATEST_RECORDS_CTE},
totals AS (
  SELECT country, customer_name, sum(coalesce(quantity, 0))::BIGINT AS total_quantity
  FROM latest WHERE customer_name IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT *, (rank() OVER (PARTITION BY country ORDER BY total_quantity DESC))::INT AS rank FROM totals
) WHERE rank <= 5
"""

PRODUCT_RANK_BY_MONTH_SQL = f"""
WITH {sql_text.LATEST_RECORDS_CTE},
totals AS (
  SELECT ship_month, partnumber, sum(coalesce(quantity, 0))::BIGINT AS total_quantity
  FROM latest WHERE ship_month IS NOT NULL AND partnumber IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT *, (rank() OVER (PARTITION BY ship_month ORDER BY total_quantity DESC))::INT AS rank FROM totals
) WHERE rank <= 10
"""

OVERDUE_OPEN_ORDERS_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE},
flagged AS (
  SELECT *,
    coalesce(regexp_full_match(ship_month, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false) AS valid,
    substr(regexp_extract(source_file, '([0-9]{{8}})', 1), 1, 4) || '-'
      || substr(regexp_extract(source_file, '([0-9]{{8}})', 1), 5, 2) AS export_month
  FROM records
)
SELECT source_file,
       count(*) FILTER (WHERE valid AND ship_month < export_month) AS overdue_lines,
       sum(quantity) FILTER (WHERE valid AND ship_month < export_month)::BIGINT AS overdue_quantity,
       count(*) FILTER (WHERE NOT valid) AS invalid_dates
FROM flagged GROUP BY source_file
"""

ORDER_BOOK_CHANGES_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE},
book AS (
  SELECT source_file, partnumber, country, customer_name, ship_month, sum(quantity)::BIGINT AS quantity
  FROM records GROUP BY ALL
),
files AS (
  SELECT source_file, lag(source_file) OVER (ORDER BY source_file) AS previous_file
  FROM (SELECT DISTINCT source_file FROM book)
),
cur AS (SELECT b.* FROM book b JOIN files f USING (source_file) WHERE f.previous_file IS NOT NULL),
prev AS (
  SELECT f.source_file, b.partnumber, b.country, b.customer_name, b.ship_month, b.quantity
  FROM book b JOIN files f ON b.source_file = f.previous_file
),
joined AS (
  SELECT coalesce(c.source_file, p.source_file) AS source_file,
         CASE WHEN c.source_file IS NOT NULL THEN c.partnumber ELSE p.partnumber END AS partnumber,
         CASE WHEN c.source_file IS NOT NULL THEN c.country ELSE p.country END AS country,
         CASE WHEN c.source_file IS NOT NULL THEN c.customer_name ELSE p.customer_name END AS customer_name,
         CASE WHEN c.source_file IS NOT NULL THEN c.ship_month ELSE p.ship_month END AS ship_month,
         p.quantity AS previous_quantity,
         c.quantity AS current_quantity,
         CASE WHEN p.source_file IS NULL THEN 'added'
              WHEN c.source_file IS NULL THEN 'removed'
              WHEN c.quantity IS DISTINCT FROM p.quantity THEN 'changed' END AS change
  FROM cur c FULL OUTER JOIN prev p
    ON c.source_file = p.source_file
   AND c.partnumber IS NOT DISTINCT FROM p.partnumber
   AND c.country IS NOT DISTINCT FROM p.country
   AND c.customer_name IS NOT DISTINCT FROM p.customer_name
   AND c.ship_month IS NOT DISTINCT FROM p.ship_month
)
SELECT * FROM joined WHERE change IS NOT NULL
"""

OPEN_ORDERS_STANDARD_UNITS_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE},
factors AS (
  SELECT product_key, uom_src, uom_target, factor FROM (
    SELECT upper({sql_text.clean('mu_product_name')}) AS product_key,
           lower({sql_text.clean('mu_uom_src')}) AS uom_src,
           lower({sql_text.clean('mu_uom_target')}) AS uom_target,
           {sql_text.decimal('mu_conv_factor')} AS factor,
           row_number() OVER (PARTITION BY upper({sql_text.clean('mu_product_name')}),
             lower({sql_text.clean('mu_uom_src')}), lower({sql_text.clean('mu_uom_target')})
             ORDER BY line_no DESC) AS rn
    FROM uom_feed
  ) WHERE rn = 1
),
joined AS (
  SELECT r.source_file, r.line_no, r.partnumber, r.quantity,
         CASE WHEN lower(r.sales_uom_code) = lower(r.standard_uom_code) THEN 1::DECIMAL(15,4)
              ELSE f.factor END AS factor
  FROM records r LEFT JOIN factors f
    ON upper(r.product) = f.product_key AND lower(r.sales_uom_code) = f.uom_src
   AND lower(r.standard_uom_code) = f.uom_target
)
SELECT *, (quantity::DECIMAL(20,0) * factor)::DECIMAL(38,4) AS standard_quantity FROM joined
"""

ORDERS_ENRICHED_SQL = f"""
WITH {sql_text.LATEST_RECORDS_CTE}, {sql_text.NEWEST_MASTER_CTE}
SELECT l.source_file, l.line_no, l.partnumber, l.country, l.quantity,
       m.product_name, m.sku_status, m.exclude_flag, m.region, m.cluster
FROM latest l LEFT JOIN master_newest m ON l.partnumber = m.sku AND l.country = m.country_code
"""

ORDERS_EXCLUDING_FLAGGED_SKUS_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE}, {sql_text.NEWEST_MASTER_CTE},
flagged AS (
  SELECT r.source_file, r.ship_month, r.quantity, coalesce(lower(m.exclude_flag) = 'yes', false) AS excluded
  FROM records r LEFT JOIN master_newest m ON r.partnumber = m.sku AND r.country = m.country_code
)
SELECT source_file, ship_month,
       sum(quantity) FILTER (WHERE NOT excluded)::BIGINT AS kept_quantity,
       sum(quantity) FILTER (WHERE excluded)::BIGINT AS excluded_quantity,
       count(*) FILTER (WHERE NOT excluded) AS kept_lines,
       count(*) FILTER (WHERE excluded) AS excluded_lines
FROM flagged GROUP BY ALL
"""

ORDERS_BY_REGION_ROLLUP_SQL = f"""
WITH {sql_text.LATEST_RECORDS_CTE}, {sql_text.LOCATION_CTE},
located AS (
  SELECT g.region, g.sub_region, g.cluster, l.country AS country_code, l.quantity
  FROM latest l LEFT JOIN location g ON l.country = g.code
)
SELECT (4 - bit_count(grouping(region, sub_region, cluster, country_code)::INT))::INT AS level,
       region, sub_region, cluster, country_code,
       sum(quantity)::BIGINT AS total_quantity, count(*) AS lines
FROM located GROUP BY ROLLUP (region, sub_region, cluster, country_code)
"""

ORDERS_BY_THERAPEUTIC_AREA_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE},
areas AS (
  SELECT product_key, therapeutic_area FROM (
    SELECT upper({sql_text.clean('mpd_product_name')}) AS product_key,
           {sql_text.clean('mpd_therapeutic_area')} AS therapeutic_area,
           row_number() OVER (PARTITION BY upper({sql_text.clean('mpd_product_name')}) ORDER BY line_no) AS rn
    FROM product_detail_feed WHERE {sql_text.clean('mpd_product_name')} IS NOT NULL
  ) WHERE rn = 1
)
SELECT r.source_file, a.therapeutic_area, sum(r.quantity)::BIGINT AS total_quantity, count(*) AS lines,
       count(DISTINCT upper(r.product)) AS products
FROM records r LEFT JOIN areas a ON upper(r.product) = a.product_key
GROUP BY ALL
"""

UNKNOWN_ORDER_COUNTRIES_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE}
SELECT country, count(*) AS records FROM records
WHERE country IS NULL OR country NOT IN (
  SELECT upper({sql_text.clean('ml_country_code')}) FROM location_feed
  WHERE {sql_text.clean('ml_country_code')} IS NOT NULL
)
GROUP BY country
"""

UOM_CONVERSION_GAPS_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE},
available AS (
  SELECT DISTINCT upper({sql_text.clean('mu_product_name')}) AS product_key,
         lower({sql_text.clean('mu_uom_src')}) AS uom_src,
         lower({sql_text.clean('mu_uom_target')}) AS uom_target
  FROM uom_feed WHERE {sql_text.decimal('mu_conv_factor')} IS NOT NULL
),
needed AS (
  SELECT upper(product) AS product, lower(sales_uom_code) AS sales_uom, lower(standard_uom_code) AS standard_uom
  FROM records
  WHERE sales_uom_code IS NOT NULL AND standard_uom_code IS NOT NULL
    AND lower(sales_uom_code) <> lower(standard_uom_code)
)
SELECT n.product, n.sales_uom, n.standard_uom, count(*) AS records
FROM needed n
WHERE NOT EXISTS (
  SELECT 1 FROM available a
  WHERE a.product_key = n.product AND a.uom_src = n.sales_uom AND a.uom_target = n.standard_uom
)
GROUP BY ALL
"""

ORPHAN_ORDER_SKUS_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE},
pairs AS (
  SELECT partnumber, country, count(*) AS records, min(source_file) AS first_file, max(source_file) AS last_file
  FROM records WHERE partnumber IS NOT NULL AND country IS NOT NULL GROUP BY ALL
),
master AS (
  SELECT DISTINCT {sql_text.clean('mp_sku')} AS sku, upper({sql_text.clean('mp_country_code')}) AS country_code
  FROM sku_master_feed
  WHERE {sql_text.clean('mp_sku')} IS NOT NULL AND {sql_text.clean('mp_country_code')} IS NOT NULL
)
SELECT p.*, p.partnumber IN (SELECT sku FROM master) AS sku_known
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM master m WHERE m.sku = p.partnumber AND m.country_code = p.country)
"""

SHIP_MONTH_VALIDATION_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE}
SELECT ship_month AS ship_date_text, count(*) AS records, min(source_file) AS first_file,
       max(source_file) AS last_file
FROM records
WHERE NOT coalesce(regexp_full_match(ship_month, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)
GROUP BY ship_month
"""

DISTINCT_CUSTOMERS_EXACT_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE}
SELECT source_file, country, count(DISTINCT customer_name) AS distinct_customers FROM records GROUP BY ALL
"""


def open_order_lifecycle(orders: DataFrame) -> DataFrame:
    """Per order-book position: when it was first and last on the book, and how it moved.

    A position is (SKU, country, customer, ship month), NULL equal to NULL. A window per
    position orders its exports (at most one row per export), marking revisions where the
    quantity differs from the position's previous appearance.
    """
    newest = orders.select(F.max("source_file")).scalar()
    by_position = Window.partitionBy(*BOOK_KEY).orderBy("source_file")
    marked = order_book(orders).withColumn(
        "revised",
        (
            F.lag("source_file").over(by_position).isNotNull()
            & ~F.col("quantity").eqNullSafe(F.lag("quantity").over(by_position))
        ).cast("int"),
    )
    return marked.groupBy(*BOOK_KEY).agg(
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
        F.count(F.lit(1)).alias("exports"),
        F.min_by("quantity", "source_file").alias("first_quantity"),
        F.max_by("quantity", "source_file").alias("last_quantity"),
        F.max("quantity").alias("peak_quantity"),
        F.sum("revised").cast("bigint").alias("revisions"),
        (F.max("source_file") == newest).alias("still_open"),
    )


OPEN_ORDER_LIFECYCLE_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE},
book AS (
  SELECT source_file, partnumber, country, customer_name, ship_month, sum(quantity)::BIGINT AS quantity
  FROM records GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN lag(source_file) OVER w IS NOT NULL
                  AND quantity IS DISTINCT FROM lag(quantity) OVER w THEN 1 ELSE 0 END AS revised
  FROM book WINDOW w AS (PARTITION BY partnumber, country, customer_name, ship_month ORDER BY source_file)
)
SELECT partnumber, country, customer_name, ship_month,
       min(source_file) AS first_file, max(source_file) AS last_file, count(*) AS exports,
       arg_min_null(quantity, source_file) AS first_quantity, arg_max_null(quantity, source_file) AS last_quantity,
       max(quantity) AS peak_quantity, sum(revised)::BIGINT AS revisions,
       max(source_file) = (SELECT max(source_file) FROM open_order_feed) AS still_open
FROM marked GROUP BY partnumber, country, customer_name, ship_month
"""
