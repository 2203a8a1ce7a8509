"""Following single order lines from export to export, although they carry no id.

A position is a SKU, country, customer and ship month. Between two exports its lines are
paired so that quantities change as little as possible. Pairing equal quantities first never
costs anything, so the lines of one quantity form runs over consecutive exports that windows
find. Only where runs end and others begin is there something to assign.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfeeds.operators.graph import resolve_chains
from sparkfeeds.plans.orders import BOOK_KEY
from sparkfeeds.plans.records import numbered_files, order_records

#: Line numbers of one file are below this.
_LINES_PER_FILE = 1 << 40
_PAIRS = T.ArrayType(T.StructType([T.StructField(side, T.IntegerType()) for side in ("old", "new")]))


def closest_partners(few: list[int], many: list[int]) -> list[int]:
    """For each of ``few`` quantities the place in ``many`` of its partner, at the least total difference.

    Both lists are sorted and ``many`` isn't the shorter one. Partners never cross, so the i-th
    quantity goes to place i + k, where k grows along the list; all k are tried at once.
    """
    a, b = (np.array(values, np.longdouble) for values in (few, many))  # holds any 64-bit number
    spare = len(b) - len(a)
    cost, stays = np.zeros(spare + 1, np.longdouble), []
    for i, value in enumerate(a):
        best = np.minimum.accumulate(cost)
        stays.append(cost <= best)
        cost = best + np.abs(value - b[i : i + spare + 1])
    places, k = [], int(np.argmin(cost)) if len(a) else 0
    for i in range(len(a) - 1, -1, -1):
        places.append(i + k)
        while not stays[i][k]:
            k -= 1
    return places[::-1]


@F.pandas_udf(_PAIRS)
def _pairs(old: pd.Series, new: pd.Series) -> pd.Series:
    """Places (from 0) of the paired quantities in two sorted lists."""

    def pair(earlier, later):
        if len(earlier) <= len(later):
            return [{"old": i, "new": j} for i, j in enumerate(closest_partners(earlier, later))]
        return [{"old": j, "new": i} for i, j in enumerate(closest_partners(later, earlier))]

    return pd.Series([pair(earlier, later) for earlier, later in zip(old, new)])


def line_runs(orders: DataFrame) -> DataFrame:
    """Order lines with the ``run`` of equal lines over consecutive exports they belong to.

    Of several lines alike in position and quantity, the first of one export goes on as the
    first of the next, and so on. ``starts`` and ``ends`` mark a run's first and last line.
    """
    alike = (*BOOK_KEY, "quantity")
    # Partitioned like this, copies are dropped and both windows run without another shuffle.
    lines = order_records(orders, fields=alike, by=alike).join(F.broadcast(numbered_files(orders)), "source_file")
    copies = Window.partitionBy(*alike, "source_file").orderBy("line_no")
    over_exports = Window.partitionBy(*alike, "copy").orderBy("number")
    so_far = over_exports.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lines.withColumn("copy", F.row_number().over(copies))
        .withColumn("starts", F.coalesce(F.lag("number").over(over_exports) != F.col("number") - 1, F.lit(True)))
        .withColumn("ends", F.coalesce(F.lead("number").over(over_exports) != F.col("number") + 1, F.lit(True)))
        .withColumn("line", F.col("number") * _LINES_PER_FILE + F.col("line_no"))
        .withColumn("run", F.last(F.when(F.col("starts"), F.col("line")), ignorenulls=True).over(so_far))
        .drop("copy")
    )


def paired_lines(runs: DataFrame) -> DataFrame:
    """Per export but the first and position where anything changed: its lines, and how old and new runs pair.

    Columns: source_file, the position, ``lines`` (now listed), ``old`` and ``new`` (runs that ended
    before this export or start in it, by quantity, those without one last) and ``pairs`` of them.
    """
    run = F.struct(F.col("quantity").isNull().alias("unknown"), "quantity", "run")
    nothing = F.lit(None).cast("struct<unknown:boolean,quantity:bigint,run:bigint>")
    listed = F.struct("source_file", F.lit(1).alias("line"), nothing.alias("old"), F.when(F.col("starts"), run).alias("new"))
    gone = F.struct(F.col("next_file").alias("source_file"), F.lit(0).alias("line"), run.alias("old"), nothing.alias("new"))
    ended = F.when(F.col("ends") & F.col("next_file").isNotNull(), gone)
    events = runs.where("number > 1 or ends").select(
        *BOOK_KEY, F.inline(F.array_compact(F.array(F.when(F.col("number") > 1, listed), ended)))
    )
    per_position = events.groupBy("source_file", *BOOK_KEY).agg(
        F.sum("line").alias("lines"),
        F.array_sort(F.collect_list("old")).alias("old"),
        F.array_sort(F.collect_list("new")).alias("new"),
    )

    def quantities(runs_of_side: str):
        return F.transform(F.filter(runs_of_side, lambda r: ~r["unknown"]), lambda r: r["quantity"])

    changed = per_position.where((F.size("old") > 0) | (F.size("new") > 0))
    return changed.withColumn("pairs", _pairs(quantities("old"), quantities("new")))


def order_line_changes(paired: DataFrame) -> DataFrame:
    """Lines kept, changed, added and removed per export and position; see ``paired_lines``."""

    def difference(pair):
        old, new = (F.get(side, pair[side])["quantity"].cast("decimal(38,0)") for side in ("old", "new"))
        return F.abs(new - old).cast("decimal(38,0)")

    n_pairs = F.size("pairs").cast("bigint")
    zero = F.lit(0).cast("decimal(38,0)")
    return paired.select(
        "source_file",
        *BOOK_KEY,
        (F.col("lines") - F.size("new")).cast("bigint").alias("lines_kept"),
        n_pairs.alias("lines_changed"),
        (F.size("new") - n_pairs).alias("lines_added"),
        (F.size("old") - n_pairs).alias("lines_removed"),
        F.aggregate(F.transform("pairs", difference), zero, lambda a, b: (a + b).cast("decimal(38,0)")).alias(
            "changed_quantity"
        ),
    )


def order_line_history(runs: DataFrame, paired: DataFrame) -> DataFrame:
    """Every order line of every export with a ``line_id`` that it shares with the lines it was paired with."""
    steps = paired.select(F.explode("pairs").alias("pair"), "old", "new").select(
        F.get("new", F.col("pair.new"))["run"].alias("node"), F.get("old", F.col("pair.old"))["run"].alias("next")
    )
    nodes = steps.select("node").unionByName(steps.select(F.col("next").alias("node"))).distinct()
    first = resolve_chains(steps, nodes).select(F.col("node").alias("run"), "final")
    return runs.join(first, "run", "left").select(
        F.coalesce("final", "run").alias("line_id"), "source_file", "line_no", *BOOK_KEY, "quantity"
    )
