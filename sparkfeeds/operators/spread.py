"""Ways to keep the rows that one task holds few: by parts of frequent keys, and by many partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts over which the lines of every key are dealt.
PARTS = 16


def dealt(df: DataFrame, *keys: str | Column) -> DataFrame:
    """The rows partitioned by ``keys`` over all of the session's shuffle partitions.

    Spark merges shuffle partitions by their size on disk. Feed rows compress so well that a
    merged partition can unfold to gigabytes in the sorts and aggregates behind it. Partitions
    dealt here are not merged, and steps grouped by ``keys`` and more need no other shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def spread_join(
    lines: DataFrame, lookup: DataFrame, on: Sequence[tuple[str, str]], deal_by: str, how: str = "inner", parts: int = PARTS
) -> DataFrame:
    """Join many lines to a lookup with one row per key, no task holding all lines of a frequent key.

    Lines are dealt over ``parts`` by their whole number ``deal_by``, and every lookup row is
    repeated for each part. That pays where lookup rows are few beside the lines. Spark's own
    splitting of skewed joins does not apply when the lookup was aggregated on the join key.
    """
    dealt = lines.withColumn("__part", F.pmod(F.coalesce(F.col(deal_by), F.lit(0)), F.lit(parts)).cast("int"))
    repeated = lookup.withColumn("__lookup_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    condition = dealt["__part"] == repeated["__lookup_part"]
    for left, right in on:
        condition = condition & (dealt[left] == repeated[right])
    return dealt.join(repeated, condition, how).drop("__part", "__lookup_part")
