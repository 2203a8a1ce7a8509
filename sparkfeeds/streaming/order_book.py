"""Streaming jobs over arriving open-order exports.

``start_order_book_totals`` keeps units on open order per export, ship month and
country up to date: each batch adds the units of the lines it brings, and reading the
result sums them. ``start_order_history`` appends each arriving line, cleaned, to a history
table exactly once. Both skip re-delivered lines and survive restarts (see
``sparkfeeds.streaming.common``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkfeeds import feeds
from sparkfeeds.operators.spread import dealt
from sparkfeeds.plans.loads import project_feed
from sparkfeeds.plans.orders import open_orders_by_month_country
from sparkfeeds.streaming.common import file_stream, read_output, skip_processed, write_batch

#: Files at most that a batch writes for one export.
FILE_PARTS = 16

HISTORY_COLUMNS = (
    "source_file",
    "line_no",
    "duedate",
    "partnumber",
    "country",
    "product",
    "futureactuals",
    "sales_uom_code",
    "standard_uom_code",
    "customer_name",
)


def order_history_rows(orders: DataFrame) -> DataFrame:
    """Open-order lines cleaned as the staging load cleans them, one per file line."""
    cleaned = project_feed(orders, feeds.OPEN_ORDERS, keep=("source_file", "line_no"))
    # Lines repeated by a re-delivery are exact copies, so their cleaned rows are equal. An export's
    # lines are dealt over FILE_PARTS tasks, each of which writes a file of its own for it.
    lines = cleaned.select(*HISTORY_COLUMNS, F.pmod("line_no", F.lit(FILE_PARTS)).alias("part"))
    return dealt(lines, "source_file", "part").distinct().drop("part")


def start_order_book_totals(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    file_format: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming order-book totals job; results accumulate in ``output_dir``.

    The lines counted so far are recorded beside it, in ``<output_dir>_lines``.
    """
    lines_dir = f"{output_dir.rstrip('/')}_lines"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = skip_processed(batch, lines_dir, batch_id).persist()
        write_batch(fresh.select("source_file", "line_no").distinct(), lines_dir, batch_id, by_file=True)
        write_batch(open_orders_by_month_country(fresh), output_dir, batch_id)
        fresh.unpersist()

    stream = file_stream(spark, landing_dir, schema, file_format, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_order_history(
    spark: SparkSession,
    landing_dir: str,
    history_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    file_format: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending arriving exports to the order history in ``history_dir``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = skip_processed(batch, history_dir, batch_id)
        write_batch(order_history_rows(fresh), history_dir, batch_id, by_file=True)

    stream = file_stream(spark, landing_dir, schema, file_format, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_results(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """The rows a streaming order job has produced so far."""
    written = read_output(spark, output_dir)
    if written is None:
        return None
    if "total_quantity" not in written.columns:
        return written.select(*HISTORY_COLUMNS)
    return written.groupBy("source_file", "ship_month", "country").agg(
        F.sum("total_quantity").alias("total_quantity"), F.sum("lines").alias("lines")
    )
