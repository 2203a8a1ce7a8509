"""Streaming jobs over arriving export files: restarts, re-deliveries and late rows.

The export rows are made up for the test.
"""

from __future__ import annotations

import os

from support import rows_of

from sparkfeeds.plans import forecast as forecast_plans
from sparkfeeds.plans import orders as order_plans
from sparkfeeds.streaming import forecast_current, order_book

ORDER_SCHEMA = (
    "source_file string, line_no bigint, line_schedule_ship_date string, product_name string, "
    "product_number string, ship_to_location_country string, sales_uom_code string, "
    "standard_uom_code string, customer_name string, ordered_quantity_sales_uom string"
)


def _order(file, line, month, sku, country, qty):
    return (file, line, month, "Drug", sku, country, "ea", "ea", "Clinic", qty)


EXPORT_1 = [_order("x_20250107.csv", 2, "2025-02", "1", "DE", "5"), _order("x_20250107.csv", 3, "2025-02", "1", "de", "2.0")]
EXPORT_2 = [_order("x_20250114.csv", 2, "2025-02", "1", "DE", "7"), _order("x_20250114.csv", 5, None, "2", "FR", "NA")]
EXPORT_3 = [_order("x_20250121.csv", 2, "2025-03", "1", "DE", " 1 ")]


def _land(spark, landing, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)


def _run(query):
    query.awaitTermination()
    query.stop()


def test_order_book_totals_survive_restarts_and_redelivery(spark, scratch):
    landing, out, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "checkpoint"))
    schema = spark.createDataFrame([], ORDER_SCHEMA).schema
    arrivals = [EXPORT_1, EXPORT_2 + EXPORT_1, EXPORT_3 + EXPORT_2]
    for rows in arrivals:
        _land(spark, landing, rows, ORDER_SCHEMA)
        _run(order_book.start_order_book_totals(spark, landing, out, checkpoint, schema))
    expected = order_plans.open_orders_by_month_country(spark.createDataFrame(EXPORT_1 + EXPORT_2 + EXPORT_3, ORDER_SCHEMA))
    assert rows_of(order_book.read_results(spark, out)) == rows_of(expected)


def test_order_history_appends_each_line_once(spark, scratch):
    landing, out, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "checkpoint"))
    schema = spark.createDataFrame([], ORDER_SCHEMA).schema
    for rows in ([*EXPORT_1, *EXPORT_1], EXPORT_2, EXPORT_1 + EXPORT_3):
        _land(spark, landing, rows, ORDER_SCHEMA)
        _run(order_book.start_order_history(spark, landing, out, checkpoint, schema))
    history = order_book.read_results(spark, out)
    assert history.count() == len(EXPORT_1) + len(EXPORT_2) + len(EXPORT_3)
    assert history.select("source_file", "line_no").distinct().count() == history.count()


def _forecast_schema():
    from sparkfeeds import feeds

    return "source_file string, line_no bigint, " + ", ".join(f"{r.source} string" for r in feeds.FORECAST.rules)


def _forecast_row(file, line, sdate, sku, total, updated):
    from sparkfeeds import feeds

    values = {r.source: None for r in feeds.FORECAST.rules}
    values.update(SDATE=sdate, LEVEL1=sku, LEVEL3="Germany", GIL_TOTAL_DEM_FCST=total, LAST_UPDATE_DATE=updated)
    return (file, line, *[values[r.source] for r in feeds.FORECAST.rules])


def test_forecast_current_keeps_latest_updates_whatever_the_arrival(spark, scratch):
    landing, versions, quarantine, checkpoint = (
        os.path.join(scratch, p) for p in ("landing", "versions", "quarantine", "checkpoint")
    )
    schema_ddl = _forecast_schema()
    batch_1 = [
        _forecast_row("f_202501.csv", 2, "2025-02-01 00:00:00", "1", "10", "2025-01-05 00:00:00"),
        _forecast_row("f_202501.csv", 3, "00:00.0", "1", "11", "2025-01-05 00:00:00"),
    ]
    batch_2 = [
        _forecast_row("f_202502.csv", 2, "2025-02-01 00:00:00", "1", "12", "2025-02-05 00:00:00"),
        # A late row of the first batch, with an older update time, arriving in the second file.
        _forecast_row("f_202502.csv", 9, "2025-02-01 00:00:00", "1", "9", "2025-01-01 00:00:00"),
        _forecast_row("f_202502.csv", 4, "2025-03-01 00:00:00", "2", "n/a", None),
    ]
    schema = spark.createDataFrame([], schema_ddl).schema
    for rows in (batch_2, batch_1):
        _land(spark, landing, rows, schema_ddl)
        _run(forecast_current.start_forecast_current(spark, landing, versions, quarantine, checkpoint, schema))
    expected = forecast_plans.current_forecast(forecast_plans.forecast_rows(spark.createDataFrame(batch_1 + batch_2, schema_ddl)))
    current = forecast_current.read_current(spark, versions)
    assert rows_of(current) == rows_of(expected)
    assert [r.gil_total_dem_fcst for r in current.where("level1 = '1'").collect()] == [12.0]
    assert forecast_current.read_quarantine(spark, quarantine).count() == 1


def test_parts_of_one_export_may_arrive_in_several_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    schema = spark.createDataFrame([], ORDER_SCHEMA).schema
    lines = [_order("x_20250107.csv", n, "2025-02", str(n % 3), "DE", str(n)) for n in range(30)]
    starts = {"totals": order_book.start_order_book_totals, "history": order_book.start_order_history}
    # Three part files of one export, read one at a time; then a restart and a second delivery.
    for part in (lines[:10], lines[10:20], lines[20:]):
        spark.createDataFrame(part, ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):
        for name, start in starts.items():
            out = os.path.join(scratch, name)
            _run(start(spark, landing, out, f"{out}-checkpoint", schema, max_files_per_trigger=1))
        spark.createDataFrame(lines, ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    everything = spark.createDataFrame(lines, ORDER_SCHEMA)
    totals = order_book.read_results(spark, os.path.join(scratch, "totals"))
    assert rows_of(totals) == rows_of(order_plans.open_orders_by_month_country(everything))
    history = order_book.read_results(spark, os.path.join(scratch, "history"))
    assert rows_of(history) == rows_of(order_book.order_history_rows(everything))


def test_lines_of_an_export_are_compared_in_several_tasks(spark):
    rows = [_order("x_20250107.csv", line, "2025-02", "1", "DE", "5") for line in range(200)]
    history = order_book.order_history_rows(spark.createDataFrame(rows + rows, ORDER_SCHEMA))
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") == plan.count("REPARTITION_BY_NUM") == 1
    assert history.count() == 200
