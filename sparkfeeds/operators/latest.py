"""Keyed reductions that pick one row per key by an ordering.

"Latest version of each key" is expressed as ``max(struct(order..., values...))`` in a
``groupBy``. Unlike a window with ``row_number``, this is an ordinary aggregate: Spark
combines it partially on each task before the shuffle, so a key holding a large share
of the rows (a hot SKU, a busy customer) never has to fit in one task's sort buffer.
Grouping treats NULL keys as equal, which is the key semantics the feeds need. In the
struct ordering a NULL field sorts lowest, so "NULL is older than any time" comes free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfeeds.operators.columns import quoted


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], agg) -> DataFrame:
    names = list(dict.fromkeys([*order, *values]))
    packed = F.struct(*(quoted(c).alias(f"f{i}") for i, c in enumerate(names)))
    reduced = df.groupBy(*(quoted(k) for k in keys)).agg(agg(packed).alias("__picked"))
    return reduced.select(
        *(quoted(k) for k in keys),
        *(F.col(f"__picked.f{i}").alias(c) for i, c in enumerate(names)),
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL lowest)."""
    return _pick(df, keys, order, values, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    return _pick(df, keys, order, values, F.min)


def null_safe_join_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition where NULL matches NULL on every key column."""
    condition = F.lit(True)
    for l_name, r_name in pairs:
        condition = condition & left[l_name].eqNullSafe(right[r_name])
    return condition


def upsert_latest(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Merge ``incoming`` rows into ``current``: per key the greatest ``order`` wins.

    Idempotent and order-independent: applying the same batch twice, or batches in any
    order, gives the same table, which is what makes restarts and late files safe.
    """
    columns = list(dict.fromkeys([*keys, *order, *values]))
    both = current.select(*(quoted(c) for c in columns)).unionByName(incoming.select(*(quoted(c) for c in columns)))
    return latest_per_key(both, keys, order, values).select(*(quoted(c) for c in columns))
