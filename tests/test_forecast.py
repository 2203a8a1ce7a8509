"""Forecast analytics against their reference SQL."""

from __future__ import annotations

import pytest
from support import DATA_DIRS, assert_matches_sql, rows_of

from sparkfeeds import jobs
from sparkfeeds.plans import forecast

CASES = [
    ("forecast_batch_upsert", forecast.FORECAST_BATCH_UPSERT_SQL),
    ("forecast_totals_rollup", forecast.FORECAST_TOTALS_ROLLUP_SQL),
    ("forecast_measures_long", forecast.FORECAST_MEASURES_LONG_SQL),
    ("forecast_cumulative_by_item", forecast.FORECAST_CUMULATIVE_BY_ITEM_SQL),
    ("forecast_revision_history", forecast.FORECAST_REVISION_HISTORY_SQL),
    ("forecast_error_rows", forecast.FORECAST_ERROR_ROWS_SQL),
    ("forecast_key_duplicates", forecast.FORECAST_KEY_DUPLICATES_SQL),
    ("late_forecast_updates", forecast.LATE_FORECAST_UPDATES_SQL),
    ("forecast_vs_open_orders", forecast.FORECAST_VS_OPEN_ORDERS_SQL),
]


@pytest.mark.parametrize("data_dir", DATA_DIRS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, data_dir):
    if name == "forecast_batch_upsert":
        # The current forecast is persistent: give each data folder its own environment.
        result = jobs.forecast_batch_upsert(spark, data_dir, env=f"fc{DATA_DIRS.index(data_dir)}")
    else:
        result = getattr(jobs, name)(spark, data_dir)
    assert_matches_sql(result, sql, data_dir)


def test_merge_is_idempotent_and_order_free(spark, scratch):
    from support import SF_MAIN

    from sparkfeeds.sources.feed_tables import read_feed_table

    rows = forecast.forecast_rows(read_feed_table(spark, SF_MAIN, "forecast_feed"))
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    empty = forecast.current_forecast(rows).limit(0)
    backwards = empty
    for f in reversed(files):
        backwards = forecast.merge_forecast(backwards, rows.where(rows.source_file == f))
        backwards = spark.createDataFrame(backwards.collect(), backwards.schema)
    twice = forecast.merge_forecast(backwards, rows)
    expected = rows_of(forecast.current_forecast(rows))
    assert rows_of(backwards) == expected
    assert rows_of(twice) == expected
