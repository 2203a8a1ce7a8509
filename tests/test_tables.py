"""Snapshot tables: atomic replacement, schema keeping, identity and empty refreshes."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from sparkfeeds.operators import columns as ops
from sparkfeeds.operators import tables

SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("qty", T.LongType())]
)


def test_refresh_replaces_rows_and_raises_ids(spark):
    name = "tbl_test.items"
    tables.reset_table(spark, name, SCHEMA)
    first = tables.overwrite_table(spark.createDataFrame([("a", 1), ("b", 2)], "name string, qty bigint"), name, SCHEMA)
    # Columns in another order and a narrower integer type are conformed by name.
    second = tables.overwrite_table(spark.createDataFrame([(3, "c")], "qty int, name string"), name, SCHEMA)
    rows = spark.table(name).collect()
    assert [(r.name, r.qty) for r in rows] == [("c", 3)]
    assert rows[0].row_id > first.max_row_id
    assert second.max_row_id >= rows[0].row_id
    assert [f.name for f in spark.table(name).schema] == ["row_id", "name", "qty"]


def test_failed_write_keeps_previous_rows(spark):
    from pyspark.sql import functions as F

    name = "tbl_test.failing"
    tables.reset_table(spark, name, SCHEMA)
    tables.overwrite_table(spark.createDataFrame([("a", 1)], "name string, qty bigint"), name, SCHEMA)
    bad = spark.createDataFrame([("b", 2)], "name string, qty bigint").withColumn(
        "qty", F.when(F.col("qty") > 0, F.raise_error(F.lit("boom"))).otherwise(F.col("qty")).cast("bigint")
    )
    with pytest.raises(Exception):
        tables.overwrite_table(bad, name, SCHEMA)
    assert [(r.name, r.qty) for r in spark.table(name).collect()] == [("a", 1)]


def test_empty_refresh_is_refused_unless_allowed(spark):
    name = "tbl_test.empty"
    tables.reset_table(spark, name, SCHEMA)
    tables.overwrite_table(spark.createDataFrame([("a", 1)], "name string, qty bigint"), name, SCHEMA)
    empty = spark.createDataFrame([], "name string, qty bigint")
    with pytest.raises(tables.EmptySnapshotError):
        tables.overwrite_table(empty, name, SCHEMA)
    assert spark.table(name).count() == 1
    before = tables.max_row_id(spark, name)
    tables.overwrite_table(empty, name, SCHEMA, allow_empty=True)
    assert spark.table(name).count() == 0
    assert tables.max_row_id(spark, name) == before


def test_conform_refuses_extra_and_lossy_columns(spark):
    body = T.StructType(SCHEMA.fields[1:])
    with pytest.raises(tables.SchemaMismatchError):
        tables.conform_to_table(spark.createDataFrame([("a", 1, "x")], "name string, qty bigint, extra string"), body)
    with pytest.raises(tables.SchemaMismatchError):
        tables.conform_to_table(spark.createDataFrame([("a", 1.5)], "name string, qty double"), body)
    filled = tables.conform_to_table(spark.createDataFrame([(1,)], "qty int"), body)
    assert filled.columns == ["name", "qty"] and tuple(filled.first()) == (None, 1)


def test_map_columns_matches_headers_ignoring_case(spark):
    df = spark.createDataFrame([("x", "y")], "`Ship Date` string, `Qty (Units)` string")
    out = ops.map_columns(df, [("ship date", "duedate"), ("QTY (UNITS)", "quantity_text")])
    assert out.columns == ["duedate", "quantity_text"] and tuple(out.first()) == ("x", "y")
    with pytest.raises(ops.MissingHeaderError):
        ops.map_columns(df, [("absent", "a")])


def test_drop_unnamed_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Unnamed: 1` int, unnamed int, a int")
    assert ops.drop_unnamed(df).columns == ["unnamed", "a"]


def test_feed_options_keep_words_use_strict_casts_and_name_the_unit_column(spark):
    import dataclasses

    from sparkfeeds import feeds
    from sparkfeeds.functions.cleaning import MISSING_WORDS
    from sparkfeeds.plans import loads

    # Made-up location and unit rows for the test.
    location = spark.createDataFrame(
        [("NA", "Namibia", "S", "EMEA", "C", "NA", "Namibia", "S", "EMEA", "C")],
        "ml_country_code string, ml_country string, ml_sub_region string, ml_region string, ml_cluster string, "
        "ml_country_code_copy string, ml_country_copy string, ml_sub_region_copy string, ml_region_copy string, "
        "ml_cluster_copy string",
    )
    keep_na = dataclasses.replace(feeds.LOCATION, missing_words=tuple(w for w in MISSING_WORDS if w != "NA"))
    assert loads.project_feed(location, feeds.LOCATION).first().ml_country_code_copy is None
    assert loads.project_feed(location, keep_na).first().ml_country_code_copy == "NA"

    uom = spark.createDataFrame([("A", "pk", "ea", "abc", None)], "mu_product_name string, mu_uom_src string, "
                                "mu_uom_target string, mu_conv_factor string, mu_note string")
    assert loads.project_feed(uom, feeds.UOM).first().uom_src == "ea"
    assert loads.project_feed(uom, feeds.uom_conversion_spec("mu_uom_src")).first().uom_src == "pk"
    with pytest.raises(Exception):
        loads.project_feed(uom, dataclasses.replace(feeds.UOM, strict=True)).collect()
