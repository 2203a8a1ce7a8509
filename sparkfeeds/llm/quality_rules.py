"""Quality rules: fixed limits on document statistics, then boosted trees for the verdict."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeeds.llm import boosted_trees, document_statistics as stats
from sparkfeeds.llm import text_batches as tb

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: More of these never makes a document better; the other features are free.
NEVER_BETTER = ("symbols_per_word", "dup_line_share", "repeat_share")
#: Most labelled documents the trees are fitted on.
MOST_TRAINING_ROWS = 20_000


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING_ROWS) -> boosted_trees.BoostedTrees:
    """Trees that tell documents labelled quality 1 from quality 0 by their statistics."""
    x, y = stats.labelled_features(docs, labels, "quality", most)
    signs = tuple(-1 if name in NEVER_BETTER else 0 for name in stats.FEATURES)
    return boosted_trees.fit(x, y, signs)


def apply_rules(docs: DataFrame, model: boosted_trees.BoostedTrees, threshold: float = 0.5) -> DataFrame:
    """One row per document with its counts and verdict; column ``score`` is the trees' probability.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEAT_PERCENT percent of the
    words stand in repeated windows. kept: not base_failed and score >= threshold. NULL and
    empty texts have zero counts and fail. Other columns of ``docs`` are ignored; repeated
    rows are judged each.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches):
        for batch in batches:
            low = 0
            for data, offsets in tb.pieces(batch.column(1)):
                counts = stats.count_texts(data, offsets)
                score = model.probability(stats.features(counts))
                words, repeats = counts[:, 0], counts[:, 4]
                failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
                columns = [batch.column(0).slice(low, len(counts)), *(pa.array(c) for c in counts[:, :5].T)]
                columns += [pa.array(failed), pa.array(~failed & (score >= threshold)), pa.array(score)]
                low += len(counts)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, "base_failed", "kept", "score"])

    schema = ", ".join(["doc_id bigint", *(f"{n} bigint" for n in names), "base_failed boolean, kept boolean, score double"])
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)
