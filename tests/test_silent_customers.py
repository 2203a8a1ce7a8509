"""Alerts on customers who stop ordering, over made-up exports with restarts and second deliveries."""

from __future__ import annotations

import os

import pytest

from sparkfeeds.streaming import silent_customers

SCHEMA = (
    "source_file string, line_no bigint, line_schedule_ship_date string, product_name string, "
    "product_number string, ship_to_location_country string, sales_uom_code string, "
    "standard_uom_code string, customer_name string, ordered_quantity_sales_uom string"
)


def _export(number, customers):
    rows = [(f"x_{number:02}.csv", i, "2025-02", "Drug", "1", "de", "ea", "ea", c, "5") for i, c in enumerate(customers)]
    return rows or [(f"x_{number:02}.csv", 0, None, None, None, None, None, None, None, None)]


@pytest.mark.parametrize("per_batch", [1, 4])
def test_each_silence_is_raised_once_when_it_is_complete(spark, scratch, per_batch):
    # With a silence of 3: A leaves after 0, returns in 5 and leaves for good; B pauses for 2 only.
    present = {"A": {0, 5}, "B": {0, 1, 4, 5, 6, 7, 8, 9}, "C": {7}, "???": {0}}
    exports = [_export(n, [c for c, when in present.items() if n in when]) for n in range(10)]
    landing, out, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "checkpoint"))
    schema = spark.createDataFrame([], SCHEMA).schema
    raised = []
    for low in range(0, 10, per_batch):
        again = exports[max(low - 2, 0) : low]  # delivered a second time
        rows = [r for export in exports[low : low + per_batch] + again for r in export]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
        query = silent_customers.start_silent_customers(spark, landing, out, checkpoint, schema, silence=3)
        query.awaitTermination()
        found = {tuple(r)[2:] for r in silent_customers.read_silences(spark, out).collect()}
        raised.append({(c, last) for c, last, _, _ in found})
    assert found == {("A", "x_00.csv", "x_03.csv", "x_05.csv"), ("A", "x_05.csv", "x_08.csv", None)}
    if per_batch == 1:
        assert [len(r) for r in raised] == [0, 0, 0, 1, 1, 1, 1, 1, 2, 2]


def test_alerts_and_returns_come_from_one_pass(spark, scratch, monkeypatch):
    written, write = {}, silent_customers.write_batch

    def noted(result, output_dir, *args, **options):
        written[os.path.basename(output_dir)] = result._jdf.queryExecution().optimizedPlan().toString()
        write(result, output_dir, *args, **options)

    monkeypatch.setattr(silent_customers, "write_batch", noted)
    landing, out, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "checkpoint"))
    # Customers made up for the test; the line without a customer is no habit.
    rows = [r for n, customers in enumerate((["A", "A", None], ["B", None], [])) for r in _export(n, customers)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(landing)
    schema = spark.createDataFrame([], SCHEMA).schema
    silent_customers.start_silent_customers(spark, landing, out, checkpoint, schema, silence=2).awaitTermination()
    assert [tuple(r)[2:] for r in silent_customers.read_silences(spark, out).collect()] == [("A", "x_00.csv", "x_02.csv", None)]
    # What follows each habit through the exports is computed once and kept for both.
    for part in ("alerts", "appeared"):
        assert "Window" not in written[part].split("InMemoryRelation")[0]
