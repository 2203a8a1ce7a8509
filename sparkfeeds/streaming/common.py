"""Building blocks shared by the file-driven streaming jobs.

Export files land in a folder; a Structured Streaming file source picks them up in
arrival order. Each job's sink is a ``foreachBatch`` function that writes the batch's
result to ``<output>/batch_id=<n>`` with overwrite. Together with the query's
checkpoint this gives exactly-once results: if the job stops after writing a batch but
before committing it, the restarted query replays the same batch id with the same
files and overwrites the same folder.

An export may arrive in several part files over several batches, and may be delivered
again. So repeats are recognised by (source_file, line_no): a line that an earlier batch
has handled is skipped, a late part of a known file is not. What was handled is kept
partitioned by ``source_file``, so a batch reads only the partitions of its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


def file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A streaming DataFrame over export files arriving in ``landing_dir``."""
    reader = spark.readStream.format(file_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(landing_dir)


def read_batches(spark: SparkSession, output_dir: str, before: int | None = None) -> DataFrame | None:
    """Rows written by committed batches (optionally only those before a batch id)."""
    try:
        written = spark.read.parquet(output_dir)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None  # nothing has been written yet
    if BATCH_COLUMN not in written.columns:
        return None
    if before is not None:
        written = written.where(F.col(BATCH_COLUMN) < before)
    return written


def skip_processed(batch: DataFrame, handled_dir: str, batch_id: int) -> DataFrame:
    """Drop the lines that batches before ``batch_id`` have handled, as ``handled_dir`` records them."""
    handled = read_batches(batch.sparkSession, handled_dir, batch_id)
    if handled is None:
        return batch
    files = [row.source_file for row in batch.select("source_file").distinct().collect()]
    known = handled.where(F.col("source_file").isin(files)).select("source_file", "line_no")
    return batch.join(known, ["source_file", "line_no"], "left_anti")


def write_batch(result: DataFrame, output_dir: str, batch_id: int, by_file: bool = False) -> None:
    """Write one batch's result to its own folder, replacing a partial earlier attempt."""
    writer = result.write.mode("overwrite")
    if by_file:
        writer = writer.partitionBy("source_file")
    writer.parquet(f"{output_dir}/{BATCH_COLUMN}={batch_id}")


def read_output(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Everything the job has written, without the batch column."""
    written = read_batches(spark, output_dir)
    return None if written is None else written.drop(BATCH_COLUMN)
