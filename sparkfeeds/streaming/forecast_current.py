"""Streaming upsert of arriving forecast batch files into the current forecast.

Every micro-batch merges its typed rows into the newest committed version of the
current forecast and writes the result as version ``batch_id``. The merge keeps the
latest update per key, so it is idempotent and independent of arrival order: late rows
with older update times never replace newer ones, and a replayed batch after a restart
writes the same version again. Rows without a valid sdate go to the quarantine output
of the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkfeeds.plans.forecast import CURRENT_COLUMNS, forecast_rows, merge_forecast, quarantine_rows
from sparkfeeds.streaming.common import BATCH_COLUMN, file_stream, read_batches, read_output, write_batch


def latest_version(spark: SparkSession, versions_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version of the current forecast (before a batch id, if given)."""
    written = read_batches(spark, versions_dir, before)
    if written is None:
        return None
    newest = written.select(F.max(BATCH_COLUMN)).first()[0]
    if newest is None:
        return None
    return written.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def start_forecast_current(
    spark: SparkSession,
    landing_dir: str,
    versions_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    file_format: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming current-forecast job."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(quarantine_rows(batch), quarantine_dir, batch_id)
        previous = latest_version(batch.sparkSession, versions_dir, before=batch_id)
        incoming = forecast_rows(batch)
        if previous is None:
            previous = incoming.select(*CURRENT_COLUMNS).limit(0)
        write_batch(merge_forecast(previous, incoming), versions_dir, batch_id)

    stream = file_stream(spark, landing_dir, schema, file_format, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, versions_dir: str) -> DataFrame | None:
    """The current forecast as of the newest committed batch."""
    return latest_version(spark, versions_dir)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame | None:
    return read_output(spark, quarantine_dir)
