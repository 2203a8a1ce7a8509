"""Refreshing the open-order table without falling for exports that were cut off in transfer.

An export replaces the whole order table, so half a file would wipe out half of the demand. An
export with far fewer records than those before it is held back: the table stays as it is and
the rows are kept aside for review.
"""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeeds import feeds
from sparkfeeds.plans.loads import load_feed

#: Accepted exports that say how many records to expect, and the least share of them to accept.
RECENT_EXPORTS, LEAST_SHARE = 4, 0.5

LOG_TABLE, HELD_TABLE = "order_exports", "order_exports_held"
_LOG_SCHEMA = "source_file string, records bigint, expected_records double, held_back boolean"


def judge_exports(counts: Mapping[str, int], accepted: Sequence[int] = ()) -> list[tuple[str, int, float | None, bool]]:
    """(file, records, expected records, held back) of exports in name order.

    ``accepted`` holds the record counts of earlier accepted exports, oldest first. Expected is the
    median of the last four accepted ones. An export without records is always held back.
    """
    recent, judged = list(accepted), []
    for file, records in sorted(counts.items()):
        expected = float(statistics.median(recent[-RECENT_EXPORTS:])) if recent else None
        held = records == 0 or (expected is not None and records < LEAST_SHARE * expected)
        if not held:
            recent.append(records)
        judged.append((file, records, expected, held))
    return judged


def refresh_complete_exports(
    arrived: DataFrame, files: Sequence[str], database: str, loaded_at: datetime | str | None = None
) -> DataFrame:
    """Judge the exports that are new, load the newest accepted one and return the log of all exports.

    ``arrived`` holds the rows of the exports named in ``files``; a file may have none. Exports
    already in the log are passed over, so a second delivery changes nothing. Repeated rows
    count and load once. The log is written last: a run that failed before is simply repeated.
    Only the log, one row per file, is read by the driver.
    """
    spark = arrived.sparkSession
    log, held_table = f"{database}.{LOG_TABLE}", f"{database}.{HELD_TABLE}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if not spark.catalog.tableExists(log):
        spark.createDataFrame([], _LOG_SCHEMA).write.saveAsTable(log)
    logged = spark.table(log).orderBy("source_file").collect()
    new = sorted(set(files) - {r.source_file for r in logged})
    if not new:
        return spark.table(log)

    rows = arrived.where(F.col("source_file").isin(new))
    counted = rows.groupBy("source_file").agg(F.count_distinct("line_no").alias("records")).collect()
    counts = dict.fromkeys(new, 0) | {r.source_file: r.records for r in counted}
    judged = judge_exports(counts, [r.records for r in logged if not r.held_back])

    accepted = [file for file, _, _, held in judged if not held]
    if accepted:
        load_feed(rows.where(F.col("source_file") == accepted[-1]).distinct(), feeds.OPEN_ORDERS, database, loaded_at)
    held = {file for file, _, _, held in judged if held}
    if spark.catalog.tableExists(held_table):
        # A run that failed before it wrote the log may have kept some of them already.
        kept = spark.table(held_table).where(F.col("source_file").isin(list(held))).select("source_file").distinct()
        held -= {r.source_file for r in kept.collect()}
    if held:
        aside = rows.where(F.col("source_file").isin(list(held))).distinct()
        aside.write.mode("append").partitionBy("source_file").saveAsTable(held_table)
    spark.createDataFrame(judged, _LOG_SCHEMA).coalesce(1).write.mode("append").saveAsTable(log)
    return spark.table(log)
