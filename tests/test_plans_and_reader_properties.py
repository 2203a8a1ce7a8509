"""Plan shape of the loads, and the CSV reader against pandas on generated files."""

from __future__ import annotations

import csv
import io
import os

import pandas as pd
import pytest
from hypothesis import strategies as st
from support import SF_MAIN

from sparkfeeds import feeds
from sparkfeeds.plans import loads


@pytest.mark.parametrize("spec", feeds.ALL_FEEDS, ids=[s.name for s in feeds.ALL_FEEDS])
def test_load_plan_is_one_scan_and_one_projection(spark, spec):
    raw = spark.read.parquet(os.path.join(SF_MAIN, f"{spec.name}.parquet"))
    plan = loads.project_feed(raw, spec)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan or "Scan parquet" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_load_reads_only_mapped_columns(spark):
    raw = spark.read.parquet(os.path.join(SF_MAIN, "uom_feed.parquet"))
    plan = loads.project_feed(raw, feeds.UOM)._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):]
    assert "mu_uom_src" not in read_schema.split("]")[0]
    assert "mu_conv_factor" in read_schema


# Cells the exports can hold: Latin-1 letters, commas, quotes, line breaks, spaces.
_CELL = st.text(
    alphabet=st.sampled_from(list("abcXYZ019 ,\"'\n\t;éüß ")), min_size=0, max_size=8
)
