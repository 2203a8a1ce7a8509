"""Declared schemas of the seven demand-planning target tables.

Each table starts with ``row_id``, a BIGINT identity filled when rows are written.
Column order is the declared order; loads conform to it by name.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for item in re.split(r",(?![^()]*\))", ddl):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name.lower()], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "decimal(15,4)": T.DecimalType(15, 4),
}

UOM_CONVERSION = "scv_dim_prod_uom_conversion"
PRODUCTS = "scv_dim_products"
COUNTRY = "scv_dim_country"
REMAP_RULES = "scv_stage_dp_preprocess"
MASTER_PRODUCT = "scv_fact_master_product"
FUTURE_ACTUALS = "scv_stage_future_actuals"
FORECAST = "scv_demantra_staging_data"

_CUSTOM_FIELDS = ", ".join(f"custom_field_{i} string" for i in range(1, 16))
_ADDITIONAL_INFO = ", ".join(f"additional_info{i} string" for i in range(1, 10))

FORECAST_MEASURES: tuple[str, ...] = (
    "ebs_bh_req_qty_rd",
    "sdata4",
    "fcst_hyp_financial",
    "cen_inv_adjustment",
    "cen_hyp_ttl_dm_fcst",
    "gil_total_dem_fcst",
    "gil_hyp_fcst_override",
    "gil_upside_fcst_override",
    "gil_grand_total_fcst",
    "gil_add_gps_fcst",
    "gil_add_gps_inv_adj",
    "gil_andean_fcst",
    "gil_andean_inv_adj",
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    UOM_CONVERSION: _schema(
        "row_id bigint, product_name string, uom_src string, uom_target string, "
        "conv_factor decimal(15,4), note string, source_system string, date_created timestamp"
    ),
    PRODUCTS: _schema(
        "row_id bigint, productid bigint, productname string, therapeuticclass string, "
        "productdesc string, product_family string, evg_flag string, ftc_flag string, "
        "taf_tdf_flag string, npi_mature_flag string, source_system string, valid_from timestamp, "
        "valid_to timestamp, is_valid string, date_created timestamp, created_by string, "
        "lastupdatedby string, lastupdatedon timestamp, dp_alt_product_name string, "
        "patent_expiration_us string, patent_expiration_eu string, is_product_strategy string, "
        "demand_outlook_uom string, mpd_product_name_copy string, mpd_brand_copy string, "
        "mpd_therapeutic_area_copy string, mpd_evg_flag_copy string, mpd_ftc_flag_copy string, "
        "mpd_taf_tdf_flag_copy string, mpd_npi_mature_flag_copy string"
    ),
    COUNTRY: _schema(
        "row_id bigint, countryid bigint, iso_numeric_code bigint, iso_country_code2 string, "
        "iso_country_code3 string, iso_country_name string, iso_country_formal_name string, "
        "region_name string, sub_region_name string, gvault_country_code string, "
        "gvault_country_name string, gpid_country_name string, lastupdatedby string, "
        "lastupdatedon timestamp, source_system string, date_created timestamp, created_by string, "
        "excl_fr_regulatory_constraint string, ml_cluster string, ml_country_code_copy string, "
        "ml_country_copy string, ml_sub_region_copy string, ml_region_copy string, ml_cluster_copy string"
    ),
    REMAP_RULES: _schema(
        "row_id bigint, mprep_country_src string, mprep_product_name_src string, mprep_sku_src string, "
        "mprep_country_target string, mprep_product_name_target string, mprep_sku_target string, "
        "mprep_note string"
    ),
    MASTER_PRODUCT: _schema(
        "row_id bigint, f_mp_id bigint, sku string, country string, sku_detail string, "
        "product_name string, primary_uom string, mto_mts_flag string, partner_flag string, "
        "tender_flag string, sample_flag string, other_flag string, sku_status string, mat_type string, "
        f"exclude_flag string, note string, {_CUSTOM_FIELDS}, date_created timestamp, created_by string, "
        "mp_part_num_country_code string, mp_part_num_country string, mp_prod_country string, "
        "mp_prod_country_code string, mp_sub_region string, mp_region string, mp_country_code string, "
        "mp_global_sku_segment string, mp_region_sku_segment string, mp_cluster string"
    ),
    FUTURE_ACTUALS: _schema(
        "row_id bigint, duedate string, partnumber string, country string, product string, "
        "futureactuals bigint, created_date timestamp, created_by string, modified_date timestamp, "
        "modified_by string, sales_uom_code string, standard_uom_code string, customer_name string"
    ),
    FORECAST: _schema(
        "row_id bigint, sdate timestamp, level1 string, level2 string, level3 string, level4 string, "
        "level5 double, level6 string, level7 string, "
        + ", ".join(f"{m} double" for m in FORECAST_MEASURES)
        + ", creation_date string, last_update_date timestamp, batch_id double, process_flag string, "
        f"err_message string, {_ADDITIONAL_INFO}, active string, published_date timestamp, "
        "etl_added_ts timestamp, load_date timestamp"
    ),
}


def target_schema(table: str, with_row_id: bool = True) -> T.StructType:
    """The declared schema of a target table, optionally without its identity column."""
    schema = TABLE_SCHEMAS[table]
    if with_row_id:
        return schema
    return T.StructType([f for f in schema.fields if f.name != "row_id"])
