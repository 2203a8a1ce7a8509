"""Conversions between any two units of a product, also through other units."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeeds.plans.records import uom_factors

#: How far a conversion may be from the ratio of its units' sizes.
TOLERANCE = 0.001

_ROUNDING = 1e-9


def _fewest_steps(direct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps of the shortest chain between units, and the smallest factor of such chains; 0 where none leads."""
    size = len(direct)
    steps, factors = np.zeros((size, size), int), np.zeros((size, size))
    reached = np.eye(size, dtype=bool)
    latest = np.where(reached, 1.0, np.inf)
    for step in range(1, size):
        # From the pairs found last, one conversion on; infinity stands for no chain.
        following = np.min(latest[:, :, None] * direct[None, :, :], axis=1)
        new = np.isfinite(following) & ~reached
        if not new.any():
            break
        steps[new], factors[new] = step, following[new]
        reached |= new
        latest = np.where(new, following, np.inf)
    return steps, factors


def _contradictory(source: np.ndarray, target: np.ndarray, factor: np.ndarray, size: int, tolerance: float) -> np.ndarray:
    """Per unit: can't the units linked to it be given sizes that all their conversions agree with?

    Each conversion bounds the difference of two logarithms of sizes from both sides. Such
    bounds can all be met unless adding them up around some circle gives less than zero.
    """
    bound = np.full((size, size), np.inf)
    np.fill_diagonal(bound, 0.0)
    np.minimum.at(bound, (source, target), np.log(factor) - np.log1p(-tolerance))
    np.minimum.at(bound, (target, source), np.log1p(tolerance) - np.log(factor))
    for via in range(size):
        bound = np.minimum(bound, bound[:, via, None] + bound[None, via, :])
        # Below zero a circle has been found; more rounds would only make it smaller.
        bound = np.maximum(bound, -1e6)
    circle = np.diagonal(bound) < -_ROUNDING
    return (np.isfinite(bound) & circle[None, :]).any(axis=1)


def _paths_of_product(conversions: pd.DataFrame) -> pd.DataFrame:
    """All pairs of units that one product's conversions link."""
    units = sorted(set(conversions["uom_src"]) | set(conversions["uom_target"]))
    source, target = (np.searchsorted(units, conversions[c]) for c in ("uom_src", "uom_target"))
    factor = conversions["factor"].to_numpy(float)
    direct = np.full((len(units), len(units)), np.inf)
    np.minimum.at(direct, (source, target), factor)
    np.minimum.at(direct, (target, source), 1 / factor)
    steps, factors = _fewest_steps(direct)
    wrong = _contradictory(source, target, factor, len(units), TOLERANCE)
    first, second = np.nonzero(steps)
    units = np.array(units, object)
    return pd.DataFrame(
        {
            "product": conversions["product_key"].iloc[0],
            "uom_from": units[first],
            "uom_to": units[second],
            "steps": steps[first, second].astype("int32"),
            "factor": factors[first, second],
            "consistent": ~wrong[first],
        }
    )


def uom_conversion_paths(uom: DataFrame) -> DataFrame:
    """One row per product and ordered pair of units that a chain of its conversions links.

    A conversion (the latest per product and pair of units) also works backwards. ``factor`` is
    the product along the chain with the fewest ``steps``, the smallest if there are several.
    ``consistent`` is false where the conversions of the linked units contradict each other by
    more than TOLERANCE. A product has one latest conversion per pair of unit codes, so what a
    task holds is bounded by the number of codes, however many records repeat them.
    """
    usable = uom_factors(uom).where(
        (F.col("product_key") != "")
        & (F.col("uom_src") != "")
        & (F.col("uom_target") != "")
        & (F.col("uom_src") != F.col("uom_target"))
        & (F.col("factor") > 0)
    )
    return (
        usable.select("product_key", "uom_src", "uom_target", F.col("factor").cast("double"))
        .groupBy("product_key")
        .applyInPandas(
            _paths_of_product,
            "product string, uom_from string, uom_to string, steps int, factor double, consistent boolean",
        )
    )
