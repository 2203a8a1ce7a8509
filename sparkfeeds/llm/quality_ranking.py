"""Quality classifier: a Bradley-Terry ranking learnt from pairs of documents.

Each pair says that one document is preferred to another. The model gives a document the
score w . x of its statistics x, such that the odds of preferring i to j are
exp(score_i - score_j); w minimises the logistic loss on the feature differences. A
quantile of the training scores separates acceptable documents from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfeeds.llm import document_statistics as stats
from sparkfeeds.llm import text_batches as tb

#: Labelled documents in a block, within which all pairs are compared.
BLOCK_ROWS = 2_000
#: Steps per unit in which scores are told apart when the threshold is chosen.
SCORE_STEPS = 100


@dataclass(frozen=True)
class Ranking:
    centre: np.ndarray
    scale: np.ndarray
    weight: np.ndarray
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; at least 0.5 where the ranking score reaches the threshold."""
        margin = _terms(x, self.centre, self.scale) @ self.weight - self.threshold
        return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))


def _terms(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features, each with how far it lies from the typical value.

    Both too much and too little of something can speak against a document.
    """
    z = np.clip((x - centre) / scale, -8, 8)
    return np.hstack([z, np.abs(z)])


def _preference_sums(preferred: np.ndarray, other: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Pairs, gradient and curvature of the logistic loss, summed over all pairs of a preferred and another row."""
    p = 1 / (1 + np.exp(np.clip((preferred @ weight)[:, None] - other @ weight, -500, 500)))
    gradient = p.sum(axis=0) @ other - p.sum(axis=1) @ preferred
    p *= 1 - p
    across = preferred.T @ p @ other
    curvature = (preferred.T * p.sum(axis=1)) @ preferred + (other.T * p.sum(axis=0)) @ other - across - across.T
    return np.concatenate([[p.size], gradient, curvature.ravel()])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, labels and feature matrix of every block of a batch."""
    for number, members in zip(batch.column(0).to_pylist(), batch.column(1)):
        members = members.values
        x = members.field("x").flatten().to_numpy().reshape(len(members), -1)
        yield number, members.field("label").to_numpy(), x


def _preference_weights(blocks: DataFrame, centre: np.ndarray, scale: np.ndarray, ridge: float, steps: int = 50) -> np.ndarray:
    """Newton steps on the mean logistic loss over the pairs of all blocks; each step is one pass over them."""
    weight = np.zeros(2 * len(centre))
    for _ in range(steps):

        def sums(batches, weight=weight):
            for batch in batches:
                for number, y, x in _blocks(batch):
                    terms = _terms(x, centre, scale)
                    found = _preference_sums(terms[y == 1], terms[y == 0], weight)
                    yield pa.RecordBatch.from_pydict({"block": [number], "sums": [found.tolist()]})

        # Added up in a fixed order, so that reruns agree to the last digit.
        found = sorted(blocks.mapInArrow(sums, "block bigint, sums array<double>").collect())
        total = np.sum([r.sums for r in found], axis=0)
        pairs, gradient, curvature = total[0], total[1 : 1 + len(weight)], total[1 + len(weight) :]
        gradient = ridge * weight + gradient / max(pairs, 1)
        curvature = curvature.reshape(len(weight), -1) / max(pairs, 1) + ridge * np.eye(len(weight))
        step = np.linalg.solve(curvature, gradient)
        weight = weight - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weight


def _least_errors(blocks: DataFrame, centre: np.ndarray, scale: np.ndarray, weight: np.ndarray) -> float:
    """The score, to 1 / SCORE_STEPS, that separates the labels of all documents with the fewest errors."""

    def steps(batches):
        for batch in batches:
            for _, y, x in _blocks(batch):
                step = np.floor(_terms(x, centre, scale) @ weight * SCORE_STEPS).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"step": step, "label": y})

    counts = blocks.mapInArrow(steps, "step bigint, label int").groupBy("step").agg(F.sum(2 * F.col("label") - 1).alias("more_good"))
    step, more_good = np.array(sorted(map(tuple, counts.collect()))).T
    # Errors if the lowest k steps are rejected, up to a constant.
    errors = np.concatenate([[0], np.cumsum(more_good)])
    least = np.flatnonzero(errors == errors.min())
    k = int(least[len(least) // 2])
    edges = np.concatenate([[step[0] - SCORE_STEPS], step, [step[-1] + SCORE_STEPS]])
    return float((edges[k] + edges[k + 1] + 1) / 2 / SCORE_STEPS)


def fit(docs: DataFrame, labels: DataFrame, ridge: float = 1e-3) -> Ranking:
    """Learn from all documents with a ``quality`` label of 0 or 1.

    The documents are dealt into blocks; in each, every document of label 1 is paired with every
    one of label 0. The threshold is the score that errs least on the labels. With one class only,
    nothing can be ranked: everything gets that class.
    """
    size = len(stats.FEATURES)
    blocks = stats.labelled_blocks(docs, labels, "quality", BLOCK_ROWS).persist()
    members = blocks.select(F.inline("members"))
    good = F.col("label") == 1
    values = [F.when(good, F.col("x")[i]) for i in range(size)]
    found = members.agg(
        F.count_if(good).alias("good"),
        F.count_if(~good).alias("bad"),
        F.array(*(F.percentile_approx(v, 0.5) for v in values)).alias("centre"),
        F.array(*(F.stddev_pop(v) for v in values)).alias("scale"),
    ).first()
    if found.good and found.bad:
        centre, scale = np.array(found.centre), np.maximum(found.scale, 0.02)
        weight = _preference_weights(blocks, centre, scale, ridge)
        ranking = Ranking(centre, scale, weight, _least_errors(blocks, centre, scale, weight))
    else:
        ranking = Ranking(np.zeros(size), np.ones(size), np.zeros(2 * size), 1.0 if found.bad else -1.0)
    blocks.unpersist()
    return ranking


def with_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``docs`` with a column ``quality_score`` (0 to 1; at least 0.5: acceptable) in place of any such column.

    Every whole text is scored, NULL as empty. All other columns and rows stay as they are.
    """
    names = [c for c in docs.columns if c != "quality_score"]
    at = names.index("text")

    def run(batches):
        for batch in batches:
            scores = [ranking.score(stats.features(stats.count_texts(*piece))) for piece in tb.pieces(batch.column(at))]
            scores = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*names, "quality_score"])

    kept = docs.select(*(F.col(f"`{n}`") for n in names))
    schema = T.StructType([*kept.schema.fields, T.StructField("quality_score", T.DoubleType())])
    return kept.mapInArrow(run, schema)
