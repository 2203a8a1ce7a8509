"""Small gradient-boosted trees with monotonic constraints, kept as flat node arrays.

Training runs on a bounded table of feature rows. A fitted model is three arrays over
complete trees of one depth, which numpy scores a whole batch at a time and Spark can
evaluate as a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Node n of a tree has children 2n + 1 (value <= threshold) and 2n + 2 (above)."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    value: np.ndarray  # (trees, leaves)
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: tuple[int, ...] | None = None,
    weight: np.ndarray | None = None,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    ridge: float = 2.0,
) -> BoostedTrees:
    """Boost ``trees`` trees on the logistic loss of 0/1 labels ``y``.

    ``monotone`` has one sign per feature: with 1 the score never falls as the feature
    grows, with -1 it never rises, 0 leaves it free. Without rows, or with one class only,
    the model is a constant.
    """
    weight = np.ones(len(y)) if weight is None else weight
    monotone = monotone or (0,) * x.shape[1]
    positive, total = float((weight * y).sum()), float(weight.sum())
    base = float(np.log((positive + 0.5) / (total - positive + 0.5)))
    inner, leaves = 2**depth - 1, 2**depth
    if not 0 < positive < total:
        empty = np.zeros((0, inner))
        return BoostedTrees(empty.astype(int), empty, np.zeros((0, leaves)), base)

    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    # Cut between neighbouring values, so that thresholds do not sit on an observed one.
    cuts = [(c + np.array([np.min(col[col > v], initial=np.inf) for v in c])) / 2 for c, col in zip(cuts, x.T)]
    cuts = [c[np.isfinite(c)] for c in cuts]
    binned = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)])

    def leaf(g, h):
        return -g / (h + ridge)

    def gain(g, h, w):
        return -(g * w + (h + ridge) * w * w / 2)

    score = np.full(len(y), base)
    all_features, all_thresholds, all_values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = weight * (p - y), weight * p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        bounds = [(-np.inf, np.inf)] * (inner + leaves)
        node = np.zeros(len(y), np.int64)
        for n in range(inner):
            here = np.flatnonzero(node == n)
            low, high = bounds[n]
            best = (1e-6, None)
            gh = g[here].sum(), h[here].sum()
            alone = gain(*gh, np.clip(leaf(*gh), low, high)) if len(here) else 0.0
            for f, c in enumerate(cuts):
                if not len(c) or len(here) < 2:
                    continue
                gl = np.cumsum(np.bincount(binned[here, f], g[here], len(c) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[here, f], h[here], len(c) + 1))[:-1]
                gr, hr = gh[0] - gl, gh[1] - hl
                wl, wr = np.clip(leaf(gl, hl), low, high), np.clip(leaf(gr, hr), low, high)
                better = gain(gl, hl, wl) + gain(gr, hr, wr) - alone
                better[(monotone[f] * (wr - wl) < 0) | (hl < 1e-3) | (hr < 1e-3)] = -np.inf
                k = int(np.argmax(better))
                if better[k] > best[0]:
                    best = (better[k], (f, k, (wl[k] + wr[k]) / 2))
            bounds[2 * n + 1] = bounds[2 * n + 2] = (low, high)
            if best[1]:
                f, k, middle = best[1]
                feature[n], threshold[n] = f, cuts[f][k]
                if monotone[f]:
                    below, above = (low, middle), (middle, high)
                    bounds[2 * n + 1], bounds[2 * n + 2] = (below, above) if monotone[f] > 0 else (above, below)
            node[here] = 2 * n + 1 + (x[here, feature[n]] > threshold[n])
        value = np.array(
            [
                rate * float(np.clip(leaf(g[node == n].sum(), h[node == n].sum()), *bounds[n]))
                for n in range(inner, inner + leaves)
            ]
        )
        score += value[node - inner]
        all_features.append(feature)
        all_thresholds.append(threshold)
        all_values.append(value)
    return BoostedTrees(np.array(all_features), np.array(all_thresholds), np.array(all_values), base)
