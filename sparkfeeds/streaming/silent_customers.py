"""Streaming alerts on customers who stop ordering an SKU.

Nothing arrives for a customer who is silent, so the clock is the feed itself: every export
that comes in moves it by one, and a batch looks back over as many exports as a silence lasts.
Only the partitions of those exports are read, however long the history is. The job keeps which
habits (SKU, country, customer) each export listed, and can stop and start at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkfeeds.functions import sql_text
from sparkfeeds.plans.records import order_fields
from sparkfeeds.streaming.common import file_stream, read_batches, read_output, write_batch

HABIT = ("partnumber", "country", "customer_name")
#: Exports in a row without a habit that make a silence.
SILENCE = 8


def habits_listed(orders: DataFrame) -> DataFrame:
    """Each habit once per export that lists it. Lines without SKU, country or a readable customer have none."""
    fields = order_fields(orders).select("source_file", *HABIT).dropna(subset=HABIT)
    return fields.where(~F.col("customer_name").rlike(r"^\?+$")).distinct()


def start_silent_customers(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    silence: int = SILENCE,
    file_format: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the alerts; ``<output_dir>/alerts`` gets each one with the export that completes the silence.

    Exports arrive whole and in the order of their names. A second delivery changes nothing.
    """
    exports_dir, listed_dir, alerts_dir, back_dir = (
        f"{output_dir}/{part}" for part in ("exports", "listed", "alerts", "appeared")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, exports_dir, batch_id)
        # One name per export, a few dozen a year.
        known = [] if earlier is None else sorted({r.source_file for r in earlier.select("source_file").collect()})
        arrived = {r.source_file for r in batch.select("source_file").distinct().collect()}
        new = sorted(file for file in arrived if not known or file > known[-1])
        files, first_new = [*known, *new], len(known)
        write_batch(spark.createDataFrame([(f,) for f in new], "source_file string"), exports_dir, batch_id)
        listed = habits_listed(batch.where(F.col("source_file").isin(new))).persist()
        write_batch(listed, listed_dir, batch_id, by_file=True)

        start = max(first_new - silence, 0)
        recent = files[start:]
        before = read_batches(spark, listed_dir, batch_id)
        if before is not None:
            before = before.where(F.col("source_file").isin(recent)).select(listed.columns)
        # Per recent export its number and the export that completes a silence begun there, if it has come.
        numbered = [(f, i, files[i + silence] if i + silence < len(files) else None) for i, f in enumerate(recent, start)]
        numbers = spark.createDataFrame(numbered, "source_file string, number int, alert_export string")
        by_habit = Window.partitionBy(*HABIT).orderBy("number")
        since = F.col("number") - F.lag("number").over(by_habit)
        until = F.lead("number").over(by_habit) - F.col("number")
        # Alerts and returns come from one pass over the habits; only these few rows are kept for both.
        turns = (
            (listed if before is None else before.unionByName(listed))
            .join(F.broadcast(numbers), "source_file")
            .withColumn("appeared", (F.col("number") >= first_new) & F.coalesce(since > silence, F.lit(True)))
            .withColumn("silent", F.col("alert_export").isNotNull() & F.coalesce(until > silence, F.lit(True)))
            .where("appeared OR silent")
            .persist()
        )
        silent = turns.where("silent").select(*HABIT, F.col("source_file").alias("last_export"), "alert_export")
        write_batch(silent, alerts_dir, batch_id)
        write_batch(turns.where("appeared").select(*HABIT, "source_file"), back_dir, batch_id)
        turns.unpersist()
        listed.unpersist()

    stream = file_stream(spark, landing_dir, schema, file_format, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_silences(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Every alert so far, with the first later export that lists the habit again, or NULL."""
    alerts, appeared = (read_output(spark, f"{output_dir}/{part}") for part in ("alerts", "appeared"))
    if alerts is None:
        return None
    back = appeared.select(*(F.col(c).alias(f"back_{c}") for c in HABIT), F.col("source_file").alias("back"))
    same = [F.col(c) == F.col(f"back_{c}") for c in HABIT]
    return (
        alerts.join(back, [*same, F.col("back") > F.col("alert_export")], "left")
        .groupBy(*HABIT, "last_export", "alert_export")
        .agg(F.min("back").alias("returned_export"))
    )


SILENT_CUSTOMERS_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE},
files AS (
  SELECT source_file, row_number() OVER (ORDER BY source_file) AS number
  FROM (SELECT DISTINCT source_file FROM open_order_feed)
),
listed AS (
  SELECT DISTINCT partnumber, country, customer_name, source_file, number
  FROM records JOIN files USING (source_file)
  WHERE partnumber IS NOT NULL AND country IS NOT NULL AND NOT regexp_full_match(customer_name, '[?]+')
),
followed AS (
  SELECT *, lead(number) OVER w AS next_number, lead(source_file) OVER w AS next_file
  FROM listed WINDOW w AS (PARTITION BY partnumber, country, customer_name ORDER BY number)
)
SELECT partnumber, country, customer_name, l.source_file AS last_export, a.source_file AS alert_export,
       next_file AS returned_export
FROM followed l JOIN files a ON a.number = l.number + {SILENCE}
WHERE next_number IS NULL OR next_number > l.number + {SILENCE}
"""
