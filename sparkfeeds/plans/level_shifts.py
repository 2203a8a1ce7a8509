"""Months in which the forecast of an SKU in a country moves to a lasting new level."""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfeeds.plans.demand_plan import forecast_lines

#: Months that a level lasts at least.
SHORTEST = 3
#: How much a shift must explain, in units of the noise between neighbouring months.
STRICTNESS = 3.0

_ROUNDING = 1e-9
_SHIFTS = T.ArrayType(
    T.StructType(
        [
            T.StructField("at", T.IntegerType()),
            T.StructField("before", T.DoubleType()),
            T.StructField("after", T.DoubleType()),
        ]
    )
)


def level_starts(values: list[float]) -> list[int]:
    """Places where new levels start, at the least cost.

    Each value costs its squared distance from its level's mean, each shift a price that grows
    with the noise. The best way to cut the first j values is the best way to cut the first i,
    with one level behind it. At equal cost fewer shifts win, then earlier ones.
    """
    n = len(values)
    if n < 2 * SHORTEST:
        return []
    middle = sum(values) / n
    centred = [v - middle for v in values]
    sums, squares = ([0.0, *accumulate(x)] for x in (centred, (v * v for v in centred)))
    price = STRICTNESS * math.log(n) * sum((b - a) ** 2 for a, b in pairwise(values)) / (n - 1) / 2
    alike = _ROUNDING * squares[n]

    best: list[tuple[float, list[int]] | None] = [(-price, [])] + [None] * n
    for j in range(SHORTEST, n + 1):
        for i in range(j - SHORTEST + 1):
            if best[i] is None:
                continue
            spread = squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
            cost, starts = best[i][0] + price + spread, best[i][1] + [i] * (i > 0)
            kept = best[j]
            if kept is None or cost < kept[0] - alike:
                best[j] = (cost, starts)
            elif cost <= kept[0] + alike and (len(starts), starts) < (len(kept[1]), kept[1]):
                best[j] = (min(cost, kept[0]), starts)
    return best[n][1]


@F.pandas_udf(_SHIFTS)
def _shifts(series: pd.Series) -> pd.Series:
    """The shifts of each series of values, with the mean levels around them."""

    def of(values):
        values = list(values)
        bounds = [0, *level_starts(values), len(values)]
        means = [math.fsum(values[a:b]) / (b - a) for a, b in pairwise(bounds)]
        return [{"at": at, "before": a, "after": b} for at, (a, b) in zip(bounds[1:-1], pairwise(means))]

    return series.map(of)


def forecast_level_shifts(forecast: DataFrame) -> DataFrame:
    """One row per shift: sku, country, first month of the new level, and the levels before and after.

    Monthly totals of the forecast in force form the series; months without one are left out.
    A series has one value per month, so it stays short however many lines an SKU has.
    """
    monthly = (
        forecast_lines(forecast)
        .where("sku is not null and country is not null and month is not null")
        .groupBy("sku", "country", "month")
        .agg(F.sum("quantity").alias("quantity"))
        .where("quantity is not null")
    )
    series = monthly.groupBy("sku", "country").agg(F.array_sort(F.collect_list(F.struct("month", "quantity"))).alias("months"))
    values = F.transform("months", lambda m: m["quantity"])
    return (
        series.where(F.size("months") >= 2 * SHORTEST)
        .select("sku", "country", "months", F.explode(_shifts(values)).alias("shift"))
        .select(
            "sku",
            "country",
            F.get("months", F.col("shift.at"))["month"].alias("shift_month"),
            F.col("shift.before").alias("level_before"),
            F.col("shift.after").alias("level_after"),
        )
    )
