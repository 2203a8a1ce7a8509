"""Deliveries compared with what a table holds or held (small feeds made up for the test)."""

from __future__ import annotations

import pytest
from support import SF_SMALL

from sparkfeeds import feeds, jobs
from sparkfeeds.operators.columns import MissingHeaderError
from sparkfeeds.operators.digest import rows_digest
from sparkfeeds.operators.tables import table_exists
from sparkfeeds.plans import loads, renamed_headers


def test_digest_sees_repeats_and_every_cell_but_no_order(spark):
    def digest(rows):
        return rows_digest(spark.createDataFrame(rows, "a string, b string"), ["a", "b"])

    rows = [("x", None), (None, "x"), ("y", "z")]
    assert digest(rows) == digest(rows[::-1])
    others = [rows + rows[:1], rows[:2], [("x", None), ("x", None), ("y", "z")], [("x", ""), *rows[1:]], [("y", None), (None, "x"), ("x", "z")]]
    assert len({digest(r) for r in [rows, *others, []]}) == len(others) + 2


def test_a_table_is_refreshed_only_when_its_feed_changed(spark):
    frames = jobs.feed_frames(spark, SF_SMALL)
    first = loads.refresh_changed_feeds(spark, frames, "only_changed", "2025-07-01 00:00:00").collect()
    assert all(r.refreshed for r in first) and len(first) == 7
    countries = spark.table("planning_only_changed.scv_dim_country").collect()
    frames["remap_feed"] = frames["remap_feed"]().limit(5)
    again = loads.refresh_changed_feeds(spark, frames, "only_changed", "2025-07-02 00:00:00").collect()
    assert {r.table_name: r.rows for r in again if r.refreshed} == {"scv_stage_dp_preprocess": 5}
    assert [r.rows for r in again if not r.refreshed] == [r.rows for r in first if r.table_name != "scv_stage_dp_preprocess"]
    assert spark.table("planning_only_changed.scv_dim_country").collect() == countries


def test_a_load_names_renamed_headers_and_writes_nothing(spark):
    earlier = jobs.feed_frames(spark, SF_SMALL)["remap_feed"]()
    delivered = earlier.withColumnsRenamed({"mprep_sku_src": "Old SKU", "mprep_note": "Remark"})
    with pytest.raises(MissingHeaderError, match="'mprep_sku_src' may be 'Old SKU' .100% alike"):
        loads.load_feed(delivered, feeds.REMAP, "planning_renamed", earlier=earlier)
    assert not table_exists(spark, "planning_renamed.scv_stage_dp_preprocess")


def test_similarity_counts_shared_rows(spark):
    earlier = spark.createDataFrame([("a", "1"), ("a", None), ("b", None), ("c", "NA")], "x string, y string")
    delivered = spark.createDataFrame([("a", None), ("b", None)], "p string, q string")
    found = renamed_headers.header_suggestions(earlier, delivered, ["x", "y"]).collect()
    # x: a in half of both, b in a quarter of the old rows. y: no value in three quarters.
    assert sorted(map(tuple, found)) == [("x", "p", 0.75), ("y", "q", 0.75)]
    assert renamed_headers.header_suggestions(earlier, earlier.limit(0).toDF("p", "q"), ["x"]).first().similarity == 0
