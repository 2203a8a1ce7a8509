"""Feeds landed as Parquet tables: one table per feed, every business column as text.

Each landed table carries two columns from the export itself: ``source_file`` (the
export file name, whose lexical order is its time order) and ``line_no`` (the record's
position in that file). A file delivered twice repeats its rows exactly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FILE_COLUMNS = ("source_file", "line_no")

LOCATION = "location_feed"
PRODUCT_DETAIL = "product_detail_feed"
UOM = "uom_feed"
SKU_MASTER = "sku_master_feed"
REMAP = "remap_feed"
OPEN_ORDERS = "open_order_feed"
FORECAST = "forecast_feed"

FEED_TABLES = (LOCATION, PRODUCT_DETAIL, UOM, SKU_MASTER, REMAP, OPEN_ORDERS, FORECAST)


def feed_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_feed_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one landed feed table from ``source_dir``."""
    return spark.read.parquet(feed_path(source_dir, table))


def business_columns(df: DataFrame) -> list[str]:
    """All columns except the file columns."""
    return [c for c in df.columns if c not in FILE_COLUMNS]


# Business columns of each landed feed table, in export order.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    LOCATION: (
        "ml_country_code",
        "ml_country",
        "ml_sub_region",
        "ml_region",
        "ml_cluster",
        "ml_country_code_copy",
        "ml_country_copy",
        "ml_sub_region_copy",
        "ml_region_copy",
        "ml_cluster_copy",
    ),
    PRODUCT_DETAIL: (
        "mpd_product_name",
        "mpd_brand",
        "mpd_therapeutic_area",
        "mpd_evg_flag",
        "mpd_ftc_flag",
        "mpd_taf_tdf_flag",
        "mpd_npi_mature_flag",
        "mpd_product_name_copy",
        "mpd_brand_copy",
        "mpd_therapeutic_area_copy",
        "mpd_evg_flag_copy",
        "mpd_ftc_flag_copy",
        "mpd_taf_tdf_flag_copy",
        "mpd_npi_mature_flag_copy",
    ),
    UOM: ("mu_product_name", "mu_uom_src", "mu_uom_target", "mu_conv_factor", "mu_note", "Unnamed_6"),
    SKU_MASTER: (
        "mp_part_num_country_code",
        "mp_part_num_country",
        "mp_prod_country",
        "mp_prod_country_code",
        "mp_sub_region",
        "mp_region",
        "mp_country_code",
        "mp_global_sku_segment",
        "mp_region_sku_segment",
        "mp_cluster",
        "mp_sku",
        "mp_country",
        "mp_sku_detail",
        "mp_product_name",
        "mp_primary_uom",
        "mp_mto_mts_flag",
        "mp_partner_flag",
        "mp_tender_flag",
        "mp_sample_flag",
        "mp_other_flag",
        "mp_sku_status",
        "mp_mat_type",
        "mp_exclude_flag",
        "mp_note",
    ),
    REMAP: (
        "mprep_country_src",
        "mprep_product_name_src",
        "mprep_sku_src",
        "mprep_country_target",
        "mprep_product_name_target",
        "mprep_sku_target",
        "mprep_key",
        "mprep_note",
    ),
    OPEN_ORDERS: (
        "line_schedule_ship_date",
        "product_name",
        "product_number",
        "ship_to_location_country",
        "sales_uom_code",
        "standard_uom_code",
        "customer_name",
        "ordered_quantity_sales_uom",
    ),
    FORECAST: (
        "SDATE",
        "LEVEL1",
        "LEVEL2",
        "LEVEL3",
        "LEVEL4",
        "LEVEL5",
        "LEVEL6",
        "LEVEL7",
        "EBS_BH_REQ_QTY_RD",
        "SDATA4",
        "FCST_HYP_FINANCIAL",
        "CEN_INV_ADJUSTMENT",
        "CEN_HYP_TTL_DM_FCST",
        "GIL_TOTAL_DEM_FCST",
        "GIL_HYP_FCST_OVERRIDE",
        "GIL_UPSIDE_FCST_OVERRIDE",
        "GIL_GRAND_TOTAL_FCST",
        "GIL_ADD_GPS_FCST",
        "GIL_ADD_GPS_INV_ADJ",
        "GIL_ANDEAN_FCST",
        "GIL_ANDEAN_INV_ADJ",
        "CREATION_DATE",
        "LAST_UPDATE_DATE",
        "BATCH_ID",
        "PROCESS_FLAG",
        "ERR_MESSAGE",
        "ADDITIONAL_INFO1",
        "ADDITIONAL_INFO2",
        "ADDITIONAL_INFO3",
        "ADDITIONAL_INFO4",
        "ADDITIONAL_INFO5",
        "ADDITIONAL_INFO6",
        "ADDITIONAL_INFO7",
        "ADDITIONAL_INFO8",
        "ADDITIONAL_INFO9",
        "ACTIVE",
        "PUBLISHED_DATE",
        "ETL_ADDED_TS",
        "LOAD_DATE",
    ),
}
