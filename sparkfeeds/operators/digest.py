"""Telling whether two frames hold the same rows, without sorting or joining them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeeds.operators.columns import quoted


def rows_digest(df: DataFrame, columns: Sequence[str]) -> tuple:
    """A digest of the rows' multiset: their order doesn't matter, repeats and every cell do.

    Two independent 64-bit hashes of each row are added up, which tasks do on their own.
    """
    # A hash passes over NULL cells, so where they are is hashed too.
    cells = [c for name in columns for c in (quoted(name), quoted(name).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())
