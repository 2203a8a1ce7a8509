"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sparkfeeds.operators import graph


def written(df: DataFrame) -> DataFrame:
    """The frame, written once as Parquet under ``spark.checkpoint.dir`` and read from there.

    Later steps read the same rows again instead of computing them again, also after a task
    is repeated elsewhere. Unlike a checkpoint this runs the plan a single time.
    """
    spark = df.sparkSession
    path = f"{graph.ensure_checkpoint_dir(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
