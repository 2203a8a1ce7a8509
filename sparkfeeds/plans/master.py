"""SKU master analytics: status counts, current master, validity history and key checks.

A master pair is (clean mp_sku, upper-cased clean mp_country_code); pairs with a NULL
part are ignored. Each monthly export is a full snapshot of the master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.functions import sql_text
from sparkfeeds.functions.cleaning import clean
from sparkfeeds.operators.latest import latest_per_key, upsert_latest
from sparkfeeds.sources.feed_tables import FEED_COLUMNS, business_columns
from sparkfeeds.sources.feed_tables import SKU_MASTER as SKU_MASTER_TABLE

MASTER_KEY = ("sku", "country_code")
MASTER_VALUES = ("product_name", "sku_status", "exclude_flag")
MASTER_ORDER = ("source_file", "line_no")
CURRENT_MASTER_COLUMNS = (*MASTER_KEY, *MASTER_VALUES, *MASTER_ORDER)


def master_pairs(master: DataFrame) -> DataFrame:
    """Master rows keyed by pair, with the attributes the current master keeps."""
    return master.select(
        clean("mp_sku").alias("sku"),
        F.upper(clean("mp_country_code")).alias("country_code"),
        clean("mp_product_name").alias("product_name"),
        clean("mp_sku_status").alias("sku_status"),
        clean("mp_exclude_flag").alias("exclude_flag"),
        "source_file",
        "line_no",
    ).where(F.col("sku").isNotNull() & F.col("country_code").isNotNull())


def sku_status_summary(master: DataFrame) -> DataFrame:
    """Rows and distinct SKU-country pairs per export, region and status."""
    return master.groupBy(
        "source_file", clean("mp_region").alias("region"), clean("mp_sku_status").alias("sku_status")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(clean("mp_sku"), F.upper(clean("mp_country_code"))).alias("pairs"),
    )


def current_master(master: DataFrame) -> DataFrame:
    """Per pair, the row of the latest export that has it (greater line_no within an export)."""
    return latest_per_key(master_pairs(master), MASTER_KEY, MASTER_ORDER, MASTER_VALUES).select(
        *CURRENT_MASTER_COLUMNS
    )


def merge_master(current: DataFrame, exports: DataFrame) -> DataFrame:
    """Merge master exports into a current master: later exports update, absent pairs stay."""
    return upsert_latest(current, master_pairs(exports), MASTER_KEY, MASTER_ORDER, MASTER_VALUES)


def export_month_start(source_file) -> F.Column:
    """First day of the yyyyMM month in an export file name, as a UTC TIMESTAMP."""
    stamp = F.regexp_extract(source_file, r"([0-9]{6})", 1)
    text = F.concat(F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2), F.lit("-01 00:00:00Z"))
    return F.when(stamp != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def sku_master_history(master: DataFrame) -> DataFrame:
    """Validity history (valid_from, valid_to, is_valid) of each pair's attributes across exports.

    A version is a run of consecutive exports carrying the pair with equal attributes.
    Runs are found with a window per pair (a pair has one row per export), so the work is
    spread over pairs and never gathers one export in a single task.
    """
    per_export = latest_per_key(master_pairs(master), [*MASTER_KEY, "source_file"], ["line_no"], MASTER_VALUES)
    exports = (
        master.select("source_file")
        .distinct()
        .select(
            "source_file",
            F.dense_rank().over(Window.orderBy("source_file")).alias("export_index"),
            export_month_start(F.col("source_file")).alias("export_date"),
        )
    )
    newest_index = exports.select(F.max("export_index")).scalar()
    rows = per_export.join(exports, "source_file")
    by_pair = Window.partitionBy(*MASTER_KEY).orderBy("export_index")
    changed = F.lit(False)
    for value in MASTER_VALUES:
        changed = changed | ~F.col(value).eqNullSafe(F.lag(value).over(by_pair))
    starts = rows.withColumn(
        "starts",
        (
            F.lag("export_index").over(by_pair).isNull()
            | (F.lag("export_index").over(by_pair) != F.col("export_index") - 1)
            | changed
        ).cast("int"),
    )
    runs = starts.withColumn(
        "run", F.sum("starts").over(by_pair.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = runs.groupBy(*MASTER_KEY, "run", *MASTER_VALUES).agg(
        F.min("export_date").alias("valid_from"), F.max("export_index").alias("last_index")
    )
    following = exports.select(
        F.col("export_index").alias("ended_by_index"), F.col("export_date").alias("valid_to_date")
    )
    ended = versions.join(
        following,
        (versions.last_index + 1 == following.ended_by_index) & (versions.last_index < newest_index),
        "left",
    )
    return ended.select(
        *MASTER_KEY,
        *MASTER_VALUES,
        "valid_from",
        F.col("valid_to_date").alias("valid_to"),
        F.when(F.col("valid_to_date").isNull(), "Y").otherwise("N").alias("is_valid"),
    )


def master_key_conflicts(master: DataFrame) -> DataFrame:
    """Pairs appearing more than once in one export, with the columns whose values disagree.

    Each business column contributes a min/max/non-NULL-count triple to one aggregate,
    so disagreement is found without collecting any group's rows.
    """
    columns = business_columns(master)
    cleaned = master.select(
        "source_file",
        clean("mp_sku").alias("__sku"),
        F.upper(clean("mp_country_code")).alias("__country_code"),
        *(clean(c).alias(c) for c in columns),
    ).where(F.col("__sku").isNotNull() & F.col("__country_code").isNotNull())
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggregates += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count(c).alias(f"{c}__n")]
    grouped = cleaned.groupBy("source_file", "__sku", "__country_code").agg(*aggregates).where(F.col("rows") >= 2)
    flags = [
        F.when(
            (F.col(f"{c}__min") != F.col(f"{c}__max"))
            | ((F.col(f"{c}__n") > 0) & (F.col(f"{c}__n") < F.col("rows"))),
            F.lit(c),
        )
        for c in sorted(columns)
    ]
    return grouped.select(
        "source_file",
        F.col("__sku").alias("sku"),
        F.col("__country_code").alias("country_code"),
        "rows",
        F.array_sort(F.array_compact(F.array(*flags))).alias("differing_columns"),
    )


_CONCAT_CHECKS = (
    ("part_num_country_code", "mp_part_num_country_code", ("mp_sku", "mp_country_code")),
    ("part_num_country", "mp_part_num_country", ("mp_sku", "mp_country")),
    ("prod_country", "mp_prod_country", ("mp_product_name", "mp_country")),
    ("prod_country_code", "mp_prod_country_code", ("mp_product_name", "mp_country_code")),
)


def master_concat_key_check(master: DataFrame) -> DataFrame:
    """Rows whose ready-made concatenated keys differ from the concatenation of their parts."""
    checks = F.array(
        *(
            F.struct(
                F.lit(name).alias("check_name"),
                clean(column).alias("actual"),
                F.concat(*(clean(p) for p in parts)).alias("expected"),
            )
            for name, column, parts in _CONCAT_CHECKS
        )
    )
    exploded = master.select("source_file", "line_no", F.inline(checks))
    return exploded.where(~F.col("actual").eqNullSafe(F.col("expected")))


def products_missing_detail(master: DataFrame, detail: DataFrame) -> DataFrame:
    """Master product names (upper case) with no row in the product detail dimension."""
    names = (
        master.select(F.upper(clean("mp_product_name")).alias("product_name"))
        .where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("master_rows"))
    )
    known = detail.select(F.upper(clean("mpd_product_name")).alias("known")).where(F.col("known").isNotNull())
    return names.join(known, names.product_name == known.known, "left_anti")


# Reference SQL (DuckDB, feed tables as views) restating each result above.

_C = sql_text.clean
_PAIRS_CTE = f"""pairs AS (
  SELECT {_C('mp_sku')} AS sku, upper({_C('mp_country_code')}) AS country_code,
         {_C('mp_product_name')} AS product_name, {_C('mp_sku_status')} AS sku_status,
         {_C('mp_exclude_flag')} AS exclude_flag, source_file, line_no
  FROM sku_master_feed
  WHERE {_C('mp_sku')} IS NOT NULL AND {_C('mp_country_code')} IS NOT NULL
)"""

SKU_STATUS_SUMMARY_SQL = f"""
SELECT source_file, {_C('mp_region')} AS region, {_C('mp_sku_status')} AS sku_status, count(*) AS rows,
       count(DISTINCT row({_C('mp_sku')}, upper({_C('mp_country_code')})))
         FILTER (WHERE {_C('mp_sku')} IS NOT NULL AND {_C('mp_country_code')} IS NOT NULL) AS pairs
FROM sku_master_feed GROUP BY ALL
"""

SKU_MASTER_UPSERT_SQL = f"""
WITH {_PAIRS_CTE}
SELECT sku, country_code, product_name, sku_status, exclude_flag, source_file, line_no FROM pairs
QUALIFY row_number() OVER (PARTITION BY sku, country_code ORDER BY source_file DESC, line_no DESC) = 1
"""

SKU_MASTER_HISTORY_SQL = f"""
WITH {_PAIRS_CTE},
per_export AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY sku, country_code, source_file ORDER BY line_no DESC) = 1
),
exports AS (
  SELECT source_file, dense_rank() OVER (ORDER BY source_file) AS idx,
         strptime(regexp_extract(source_file, '([0-9]{{6}})', 1) || '01', '%Y%m%d') AS export_date
  FROM (SELECT DISTINCT source_file FROM sku_master_feed)
),
seen AS (SELECT p.*, e.idx, e.export_date FROM per_export p JOIN exports e USING (source_file)),
marked AS (
  SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                   OR product_name IS DISTINCT FROM lag(product_name) OVER w
                   OR sku_status IS DISTINCT FROM lag(sku_status) OVER w
                   OR exclude_flag IS DISTINCT FROM lag(exclude_flag) OVER w THEN 1 ELSE 0 END AS starts
  FROM seen WINDOW w AS (PARTITION BY sku, country_code ORDER BY idx)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY sku, country_code ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
),
versions AS (
  SELECT sku, country_code, run, any_value(product_name) AS product_name, any_value(sku_status) AS sku_status,
         any_value(exclude_flag) AS exclude_flag, min(export_date) AS valid_from, max(idx) AS last_idx
  FROM runs GROUP BY sku, country_code, run
)
SELECT v.sku, v.country_code, v.product_name, v.sku_status, v.exclude_flag, v.valid_from,
       e.export_date AS valid_to, CASE WHEN e.export_date IS NULL THEN 'Y' ELSE 'N' END AS is_valid
FROM versions v LEFT JOIN exports e ON e.idx = v.last_idx + 1
"""

_MASTER_COLUMNS = sorted(FEED_COLUMNS[SKU_MASTER_TABLE])
MASTER_KEY_CONFLICTS_SQL = f"""
SELECT source_file, sku, country_code, rows,
       list_sort(list_filter([{", ".join(f"d_{c}" for c in _MASTER_COLUMNS)}], lambda x: x IS NOT NULL))
         AS differing_columns
FROM (
  SELECT source_file, {_C('mp_sku')} AS sku, upper({_C('mp_country_code')}) AS country_code, count(*) AS rows,
  {", ".join(
      f"CASE WHEN count(DISTINCT {_C(c)}) > 1 OR (count({_C(c)}) > 0 AND count({_C(c)}) < count(*)) "
      f"THEN '{c}' END AS d_{c}"
      for c in _MASTER_COLUMNS
  )}
  FROM sku_master_feed
  WHERE {_C('mp_sku')} IS NOT NULL AND {_C('mp_country_code')} IS NOT NULL
  GROUP BY source_file, {_C('mp_sku')}, upper({_C('mp_country_code')})
  HAVING count(*) >= 2
)
"""

MASTER_CONCAT_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT source_file, line_no, '{name}' AS check_name, {_C(column)} AS actual, "
    f"{' || '.join(_C(p) for p in parts)} AS expected FROM sku_master_feed) "
    "WHERE actual IS DISTINCT FROM expected"
    for name, column, parts in _CONCAT_CHECKS
)

PRODUCTS_MISSING_DETAIL_SQL = f"""
SELECT upper({_C('mp_product_name')}) AS product_name, count(*) AS master_rows
FROM sku_master_feed
WHERE {_C('mp_product_name')} IS NOT NULL
  AND upper({_C('mp_product_name')}) NOT IN (
    SELECT upper({_C('mpd_product_name')}) FROM product_detail_feed WHERE {_C('mpd_product_name')} IS NOT NULL)
GROUP BY ALL
"""


def _export_day(source_file) -> F.Column:
    """'yyyyMMdd' of a file name carrying yyyyMMdd, or the first day of a yyyyMM month."""
    day = F.regexp_extract(source_file, r"([0-9]{8})", 1)
    month = F.regexp_extract(source_file, r"([0-9]{6})", 1)
    return F.when(day != "", day).when(month != "", F.concat(month, F.lit("01")))


def master_coverage_by_export(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Share of each order export's records and units whose SKU-country pair the master knows.

    The master in force for an order export is the newest master export dated on or before
    it (the first master export for earlier orders). Export files are matched as of their
    dates with a window over the list of files (one row per file, so the window's single
    partition holds only file names); order lines are first aggregated per file and pair.
    """
    from sparkfeeds.plans.records import order_records

    pairs = (
        order_records(orders)
        .where(F.col("partnumber").isNotNull() & F.col("country").isNotNull())
        .groupBy("source_file", "partnumber", "country")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
    )
    # As-of match of export files: list both kinds of file by day (a master export sorts
    # before an order export of the same day) and carry the latest master file forward.
    files = (
        pairs.select("source_file", F.lit(None).cast("string").alias("master_file"), F.lit(1).alias("kind"))
        .distinct()
        .unionByName(
            master.select(
                F.lit(None).cast("string").alias("source_file"),
                F.col("source_file").alias("master_file"),
                F.lit(0).alias("kind"),
            ).distinct()
        )
        .withColumn("day", _export_day(F.coalesce("source_file", "master_file")))
    )
    first_master = master.select(F.min("source_file")).scalar()
    so_far = Window.orderBy("day", "kind", "master_file").rowsBetween(Window.unboundedPreceding, 0)
    in_force = (
        files.withColumn("in_force", F.last("master_file", ignorenulls=True).over(so_far))
        .where(F.col("kind") == 1)
        .select("source_file", F.coalesce("in_force", first_master).alias("master_file"))
    )
    known = (
        master_pairs(master)
        .select(F.col("source_file").alias("known_file"), "sku", "country_code")
        .distinct()
    )
    matched = pairs.join(in_force, "source_file").join(
        known,
        (F.col("master_file") == known.known_file)
        & (F.col("partnumber") == known.sku)
        & (F.col("country") == known.country_code),
        "left",
    )
    is_known = known.sku.isNotNull()
    summary = matched.groupBy("source_file", "master_file").agg(
        F.sum("records").alias("records"),
        F.sum(F.when(is_known, F.col("records")).otherwise(0)).alias("known_records"),
        F.sum("units").alias("units"),
        F.sum(F.when(is_known, F.col("units")).otherwise(0)).alias("known_units"),
    )
    return summary.select(
        "source_file",
        "master_file",
        "records",
        "known_records",
        (F.col("known_records") / F.col("records")).alias("record_coverage"),
        "units",
        "known_units",
        F.when(F.col("units") != 0, F.col("known_units") / F.col("units")).alias("unit_coverage"),
    )


MASTER_COVERAGE_BY_EXPORT_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE}, {_PAIRS_CTE},
order_pairs AS (
  SELECT source_file, partnumber, country, count(*) AS records, sum(coalesce(quantity, 0)) AS units
  FROM records WHERE partnumber IS NOT NULL AND country IS NOT NULL GROUP BY ALL
),
day_of AS (
  SELECT f, coalesce(nullif(regexp_extract(f, '([0-9]{{8}})', 1), ''),
                     regexp_extract(f, '([0-9]{{6}})', 1) || '01') AS d
  FROM (SELECT DISTINCT source_file AS f FROM order_pairs UNION SELECT DISTINCT source_file FROM sku_master_feed)
),
in_force AS (
  SELECT o.f AS source_file,
         coalesce(max(m.f) FILTER (WHERE m.d <= o.d), (SELECT min(source_file) FROM sku_master_feed)) AS master_file
  FROM day_of o, day_of m
  WHERE o.f IN (SELECT source_file FROM order_pairs) AND m.f IN (SELECT source_file FROM sku_master_feed)
  GROUP BY o.f
),
known AS (SELECT DISTINCT source_file AS known_file, sku, country_code FROM pairs)
SELECT p.source_file, i.master_file, sum(p.records) AS records,
       sum(CASE WHEN k.sku IS NOT NULL THEN p.records ELSE 0 END) AS known_records,
       sum(CASE WHEN k.sku IS NOT NULL THEN p.records ELSE 0 END) / sum(p.records) AS record_coverage,
       sum(p.units)::BIGINT AS units,
       sum(CASE WHEN k.sku IS NOT NULL THEN p.units ELSE 0 END)::BIGINT AS known_units,
       CASE WHEN sum(p.units) <> 0
            THEN sum(CASE WHEN k.sku IS NOT NULL THEN p.units ELSE 0 END) / sum(p.units) END AS unit_coverage
FROM order_pairs p JOIN in_force i USING (source_file)
LEFT JOIN known k ON k.known_file = i.master_file AND k.sku = p.partnumber AND k.country_code = p.country
GROUP BY p.source_file, i.master_file
"""
