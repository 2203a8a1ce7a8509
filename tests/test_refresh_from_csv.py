"""Refreshing every table from CSV exports located through a configuration.

All rows below are made up for the test; they carry the usual dirt of the exports
(padding, missing-value words, quoted commas, a short line).
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from sparkfeeds import feeds
from sparkfeeds.plans import loads
from sparkfeeds.schemas import FORECAST_MEASURES

CONFIG = {
    "directory": "planning_{env}",
    "uom_file": "uom_csv.csv",
    "product_detail_file": "product_detail_csv.csv",
    "location_file": "location_csv.csv",
    "preprocess_file": "preprocess_csv.csv",
    "product_file": "product_csv.csv",
    "future_orders_file": "future_orders_csv.csv",
    "forecast_data_file": "forecastdata.csv",
}

FORECAST_HEADERS = [r.source for r in feeds.FORECAST.rules]

FILES = {
    "uom_csv.csv": "mu_product_name,mu_uom_src,mu_uom_target,mu_conv_factor,mu_note,\n"
    ' Drug A ,pk,ea,1.23455,"note, with comma",x\n'
    "Drug B,cs,ea,abc,NA,\n",
    "product_detail_csv.csv": ",".join(
        ["mpd_product_name", "mpd_brand", "mpd_therapeutic_area", "mpd_evg_flag", "mpd_ftc_flag",
         "mpd_taf_tdf_flag", "mpd_npi_mature_flag"]
        + [f"{c}_copy" for c in ["mpd_product_name", "mpd_brand", "mpd_therapeutic_area", "mpd_evg_flag",
                                 "mpd_ftc_flag", "mpd_taf_tdf_flag", "mpd_npi_mature_flag"]]
    )
    + "\nDrug A,Brand,Virology,Yes,No,Y,NPI,Drug A,Brand,Virology,Yes,No,Y,NPI\n",
    "location_csv.csv": "ml_country_code,ml_country,ml_sub_region,ml_region,ml_cluster,ml_country_code_copy,"
    "ml_country_copy,ml_sub_region_copy,ml_region_copy,ml_cluster_copy\n"
    "NA,Namibia,Africa,EMEA,South,NA,Namibia,Africa,EMEA,South\n"
    "DE,Germany,West,EMEA,DACH,DE, Germany ,West,EMEA,DACH\n",
    "preprocess_csv.csv": "mprep_country_src,mprep_product_name_src,mprep_sku_src,mprep_country_target,"
    "mprep_product_name_target,mprep_sku_target,mprep_key,mprep_note\n"
    "Germany,Drug A,100,Germany,Drug B,200,Germany | Drug A | 100,\n",
    "product_csv.csv": ",".join(
        ["mp_part_num_country_code", "mp_part_num_country", "mp_prod_country", "mp_prod_country_code",
         "mp_sub_region", "mp_region", "mp_country_code", "mp_global_sku_segment", "mp_region_sku_segment",
         "mp_cluster", "mp_sku", "mp_country", "mp_sku_detail", "mp_product_name", "mp_primary_uom",
         "mp_mto_mts_flag", "mp_partner_flag", "mp_tender_flag", "mp_sample_flag", "mp_other_flag",
         "mp_sku_status", "mp_mat_type", "mp_exclude_flag", "mp_note"]
    )
    + '\n100DE,100Germany,Drug AGermany,Drug ADE,West,EMEA,DE,A,B,DACH,0100,Germany,"10 mg, box",Drug A,ea,'
    "MTS,No,No,No,No,Active,FERT,No,\n",
    "future_orders_csv.csv": "line_schedule_ship_date,product_name,product_number,ship_to_location_country,"
    "sales_uom_code,standard_uom_code,customer_name,ordered_quantity_sales_uom\n"
    "2026-03,Drug A,100,de,pk,ea,Clinic One,12.0\n"
    "2026-04,Drug A,100,DE,pk,ea,????????,\"1,200\"\n"
    "2026-05,Drug A\n",
    "forecastdata.csv": ",".join(FORECAST_HEADERS)
    + "\n2026-01-01 00:00:00,100,PG:1,Germany,EMEA, ,Retail,Drug A,"
    + ",".join(["1.5"] * len(FORECAST_MEASURES))
    + ",2025-12-01 10:00:00,00:00.0,7,Y\n",
}


def _write_exports(root: str, env_dir: str, leave_out: tuple[str, ...] = ()) -> None:
    folder = os.path.join(root, env_dir)
    os.makedirs(folder, exist_ok=True)
    for name, text in FILES.items():
        if name in leave_out:
            continue
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(text.encode("latin-1"))


def test_refresh_from_csv_for_prd(spark, scratch):
    _write_exports(os.path.join(scratch, "raw-prd"), "planning_prod")
    config = dict(CONFIG, root=os.path.join(scratch, "raw-{env}"))
    result = loads.refresh_all(spark, loads.feeds_from_config(spark, config, "prd"), "prd", with_forecast=True)
    written = {r.table_name: r.rows_written for r in result.collect()}
    assert written == {
        "scv_dim_prod_uom_conversion": 2,
        "scv_dim_products": 1,
        "scv_dim_country": 2,
        "scv_stage_dp_preprocess": 1,
        "scv_fact_master_product": 1,
        "scv_stage_future_actuals": 3,
        "scv_demantra_staging_data": 1,
    }
    uom = spark.table("planning_prd.scv_dim_prod_uom_conversion").orderBy("product_name").collect()
    assert [(r.product_name, r.uom_src, r.uom_target, str(r.conv_factor), r.note) for r in uom] == [
        ("Drug A", "ea", "ea", "1.2346", "note, with comma"),
        ("Drug B", "ea", "ea", "None", None),
    ]
    country = spark.table("planning_prd.scv_dim_country").orderBy("ml_cluster").collect()
    assert [(r.ml_country_code_copy, r.ml_country_copy) for r in country] == [("DE", "Germany"), (None, "Namibia")]
    orders = spark.table("planning_prd.scv_stage_future_actuals").orderBy("duedate").collect()
    assert [(r.duedate, r.country, r.customer_name, r.futureactuals) for r in orders] == [
        ("2026-03", "de", "Clinic One", 12),
        ("2026-04", "DE", "????????", None),
        ("2026-05", None, None, None),
    ]
    master = spark.table("planning_prd.scv_fact_master_product").first()
    assert master.sku == "0100" and master.sku_detail == "10 mg, box"
    forecast = spark.table("planning_prd.scv_demantra_staging_data").first()
    assert str(forecast.sdate) == "2026-01-01 00:00:00" and forecast.level5 is None and forecast.level6 == "Retail"
    assert forecast.gil_total_dem_fcst == 1.5 and forecast.last_update_date is None and forecast.batch_id == 7.0


def test_configuration_errors(spark, scratch):
    config = dict(CONFIG, root=os.path.join(scratch, "raw-{env}"))
    with pytest.raises(ValueError):
        loads.feeds_from_config(spark, config, "")
    broken = dict(config)
    del broken["uom_file"]
    with pytest.raises(ValueError):
        loads.feeds_from_config(spark, broken, "dev")


def test_missing_file_leaves_all_tables_as_they_were(spark, scratch):
    _write_exports(os.path.join(scratch, "raw-dev"), "planning_dev", leave_out=("future_orders_csv.csv",))
    config = dict(CONFIG, root=os.path.join(scratch, "raw-{env}"))
    with pytest.raises(AnalysisException):
        loads.refresh_all(spark, loads.feeds_from_config(spark, config, "dev"), "csvdev")
    assert not spark.catalog.tableExists("planning_csvdev.scv_dim_prod_uom_conversion")
