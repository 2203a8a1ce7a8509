"""Shared views of the feeds that the analytics build on.

* ``order_records``: open-order lines, one per (source_file, line_no) so a re-delivered
  export is counted once, with cleaned fields, the ship-to country upper-cased and the
  quantity converted by the BIGINT rule of the open-order load.
* ``latest_export``: only the rows of the newest export of a feed. The newest file name
  is a scalar subquery that Spark evaluates once and applies as a scan filter.
* ``location_by_code``, ``product_detail_by_name``, ``master_in_newest_export``: the
  dimension row chosen for each lookup key (smallest or greatest line_no), reduced with
  partial aggregation so the lookup side is one small row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.functions.cleaning import clean, to_bigint, to_decimal
from sparkfeeds.operators.latest import earliest_per_key, latest_per_key
from sparkfeeds.operators.spread import dealt

def latest_export(feed: DataFrame) -> DataFrame:
    """Rows of the feed's newest export (greatest source_file)."""
    newest = feed.select(F.max("source_file")).scalar()
    return feed.where(F.col("source_file") == newest)


def numbered_files(feed: DataFrame) -> DataFrame:
    """(source_file, number, next_file) of the feed's files in time order, numbered from 1.

    One row per file, so the unpartitioned window holds a short list.
    """
    in_order = Window.orderBy("source_file")
    return (
        feed.select("source_file")
        .distinct()
        .select(
            "source_file",
            F.row_number().over(in_order).alias("number"),
            F.lead("source_file").over(in_order).alias("next_file"),
        )
    )


def order_fields(feed: DataFrame) -> DataFrame:
    """Cleaned open-order fields for every feed row, repeats kept."""
    return feed.select(
        "source_file",
        "line_no",
        clean("line_schedule_ship_date").alias("ship_month"),
        clean("product_number").alias("partnumber"),
        F.upper(clean("ship_to_location_country")).alias("country"),
        clean("product_name").alias("product"),
        clean("sales_uom_code").alias("sales_uom_code"),
        clean("standard_uom_code").alias("standard_uom_code"),
        clean("customer_name").alias("customer_name"),
        to_bigint("ordered_quantity_sales_uom").alias("quantity"),
    )


def order_records(
    feed: DataFrame, latest_only: bool = False, fields: tuple[str, ...] | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Open-order records: one per (source_file, line_no), cleaned, with the given fields or all.

    Name the fields wherever few are needed: a shuffle carries all that are there.

    Rows sharing a file and line are exact copies (a re-delivered file), so a
    ``distinct`` over the cleaned fields keeps one of each. Unlike a keyed
    ``dropDuplicates``, which keeps ``first()`` of every string column and so needs a
    sort-based aggregate, ``distinct`` is a hash aggregate on the row itself, combined
    partially before the shuffle. With ``latest_only`` the newest export is selected
    first, so the filter reaches the scan and only that export is shuffled.

    Copies of a line agree in every field. Partitioned ``by`` some of them, the records can be
    grouped by these and more without another shuffle. Copies are then dropped in sort order,
    which takes less memory than two hash tables in one task and serves windows over all fields.
    """
    rows = latest_export(feed) if latest_only else feed
    records = order_fields(rows)
    if fields:
        records = records.select("source_file", "line_no", *fields)
    if not by:
        return records.distinct()
    alike = [*by, *(c for c in records.columns if c not in (*by, "source_file", "line_no")), "source_file"]
    before = F.lag("line_no").over(Window.partitionBy(*dict.fromkeys(alike)).orderBy("line_no"))
    return dealt(records, *by).withColumn("copied", before.eqNullSafe(F.col("line_no"))).where("NOT copied").drop("copied")


def location_by_code(location: DataFrame) -> DataFrame:
    """Per upper-cased clean country code, the location row with the smallest line_no."""
    keyed = location.select(
        F.upper(clean("ml_country_code")).alias("code"),
        "line_no",
        clean("ml_region").alias("region"),
        clean("ml_sub_region").alias("sub_region"),
        clean("ml_cluster").alias("cluster"),
        clean("ml_country").alias("country_name"),
    ).where(F.col("code").isNotNull())
    return earliest_per_key(keyed, ["code"], ["line_no"], ["region", "sub_region", "cluster", "country_name"]).drop(
        "line_no"
    )


def product_detail_by_name(detail: DataFrame) -> DataFrame:
    """Per upper-cased clean product name, the detail row with the smallest line_no."""
    keyed = detail.select(
        F.upper(clean("mpd_product_name")).alias("product_key"),
        "line_no",
        clean("mpd_therapeutic_area").alias("therapeutic_area"),
    ).where(F.col("product_key").isNotNull())
    return earliest_per_key(keyed, ["product_key"], ["line_no"], ["therapeutic_area"]).drop("line_no")


MASTER_ATTRIBUTES = ("product_name", "sku_status", "exclude_flag", "region", "cluster")


def master_in_newest_export(master: DataFrame) -> DataFrame:
    """Per (sku, country code) of the newest master export, the row with the greatest line_no."""
    newest = latest_export(master).select(
        clean("mp_sku").alias("sku"),
        F.upper(clean("mp_country_code")).alias("country_code"),
        "line_no",
        clean("mp_product_name").alias("product_name"),
        clean("mp_sku_status").alias("sku_status"),
        clean("mp_exclude_flag").alias("exclude_flag"),
        clean("mp_region").alias("region"),
        clean("mp_cluster").alias("cluster"),
    ).where(F.col("sku").isNotNull() & F.col("country_code").isNotNull())
    return latest_per_key(newest, ["sku", "country_code"], ["line_no"], MASTER_ATTRIBUTES).drop("line_no")


def uom_factors(uom: DataFrame) -> DataFrame:
    """Unit conversions keyed by (upper product, lower source unit, lower target unit), greatest line_no."""
    keyed = uom.select(
        F.upper(clean("mu_product_name")).alias("product_key"),
        F.lower(clean("mu_uom_src")).alias("uom_src"),
        F.lower(clean("mu_uom_target")).alias("uom_target"),
        "line_no",
        to_decimal("mu_conv_factor").alias("factor"),
    )
    return latest_per_key(keyed, ["product_key", "uom_src", "uom_target"], ["line_no"], ["factor"]).drop("line_no")
