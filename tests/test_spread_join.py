"""Joins of lines to lookups whose frequent keys are split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkfeeds.operators.spread import spread_join


@pytest.fixture
def shuffled_joins(spark):
    """Neither broadcasts nor merged partitions, as with large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lines_of_one_key_meet_in_several_tasks(spark, shuffled_joins):
    number = F.col("id")
    sku = F.when(number % 3 > 0, "hot").when(number % 5 > 0, number.cast("string"))
    lines = spark.range(4000).select(number.alias("line_no"), sku.alias("sku"))
    lookup = lines.groupBy(F.col("sku").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    joined = spread_join(lines, lookup, [("sku", "key")], deal_by="line_no", how="left")
    assert joined.where("sku = 'hot'").select(F.spark_partition_id()).distinct().count() > 1
    plain = lines.join(lookup, lines["sku"] == lookup["key"], "left")
    assert joined.columns == plain.columns
    assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()
