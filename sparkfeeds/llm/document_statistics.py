"""Counts over whole texts that quality rules and classifiers are built on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeeds.llm import text_batches as tb

#: Words in a window whose repetition within a text counts.
WINDOW_WORDS = 8
#: Documents of the rarer label that a block of labelled documents has on average, at least.
LEAST_OF_EACH_LABEL = 20
#: Blocks that a task works on, on average; every pass over them starts a task per partition.
BLOCKS_IN_PARTITION = 4

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_distinct_words",
)


def _bytes_of(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _bytes_of("#*$%&|<>")
_UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes_of("0123456789")
_MARKS = _bytes_of("!?.,;:\"'()[]{}=+/\\_-~^@`")
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80


_CLASSES = np.column_stack([_CHARACTERS & ~tb.SPACES, _SYMBOLS, _UPPER, _DIGITS, _MARKS]).astype(np.int64)


def _class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the number of word characters, symbols, capitals, digits and punctuation marks."""
    histograms = [np.bincount(data[low:high], minlength=256) for low, high in zip(offsets[:-1], offsets[1:])]
    return (np.array(histograms).reshape(-1, 256) @ _CLASSES).T


def count_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text with the COUNTS.

    Words are runs of anything but ASCII white space. n_dup_lines counts lines that hold a
    word and equal an earlier line; n_repeat_words the words inside any window of
    WINDOW_WORDS words that occurs at least twice in the text. Equality is that of 64-bit
    hashes. A text without words has zeros.
    """
    starts, ends, first_word = tb.word_spans(data, offsets)
    n_words = np.diff(first_word)
    row_of_word = np.repeat(np.arange(len(n_words)), n_words)
    words = tb.span_hashes(data, starts, ends)
    _, seen_word = tb.repeated(words, row_of_word)

    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW_WORDS:
        windows = np.zeros(len(words) - WINDOW_WORDS + 1, np.uint64)
        for k in range(WINDOW_WORDS):
            windows = windows * np.uint64(0xD1342543DE82EF95) + words[k : k + len(windows)]
        inside = np.flatnonzero(row_of_word[: len(windows)] == row_of_word[WINDOW_WORDS - 1 :])
        found, _ = tb.repeated(windows[inside], row_of_word[inside])
        np.add.at(covered, inside[found], 1)
        np.add.at(covered, inside[found] + WINDOW_WORDS, -1)
    repeated_words = np.cumsum(covered)[:-1] > 0

    # Lines: from each line feed (or row start) to the next line feed (or row end).
    feeds = np.flatnonzero(data == 0x0A)
    filled = np.diff(offsets) > 0
    line_starts = np.union1d(offsets[:-1][filled], feeds + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    line_ends = line_ends - (data[line_ends - 1] == 0x0A)
    row_of_line = np.searchsorted(offsets, line_starts, "right") - 1
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, row_of_line = line_starts[with_word], line_ends[with_word], row_of_line[with_word]
    _, seen_line = tb.repeated(tb.span_hashes(data, line_starts, line_ends), row_of_line)

    def lines(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(row_of_line, values, len(n_words)).astype(np.int64)

    characters, symbols, upper, digits, marks = _class_counts(data, offsets)
    return np.column_stack(
        [
            n_words,
            characters,
            symbols,
            lines(seen_line),
            tb.per_row(repeated_words, first_word),
            lines(None),
            upper,
            digits,
            marks,
            n_words - tb.per_row(seen_word, first_word),
        ]
    )


#: Features derived from the counts, in the order of ``features``.
FEATURES = (
    "log_words",
    "word_length",
    "symbols_per_word",
    "dup_line_share",
    "repeat_share",
    "upper_share",
    "digit_share",
    "marks_per_word",
    "distinct_share",
    "words_per_line",
)


def features(counts: np.ndarray) -> np.ndarray:
    """Length-independent ratios of the counts; all finite, zeros for a text without words."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    words, characters = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    lines = np.maximum(c["n_lines"], 1)
    return np.column_stack(
        [
            np.log1p(c["n_words"]),
            c["word_chars"] / words,
            c["n_symbols"] / words,
            c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words,
            c["n_upper"] / characters,
            c["n_digits"] / characters,
            c["n_marks"] / words,
            c["n_distinct_words"] / words,
            np.log1p(c["n_words"] / lines),
        ]
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents, chosen by a hash of doc_id.

    The chosen labels are bounded by ``most``, so they are broadcast, and only their texts move.
    Labels that are NULL are left out. Of documents with the same id and label, the smallest text counts.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(most)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    return labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("doc_id", "text", "label")


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature matrix and labels of a bounded labelled sample, in a fixed order."""

    def with_label(batches):
        for batch in batches:
            rows = [features(count_texts(data, offsets)) for data, offsets in tb.pieces(batch.column(1))]
            if rows:
                x = pa.array(np.concatenate(rows).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), x], ["doc_id", "label", "x"])

    found = sorted(
        labelled_sample(docs, labels, label, most)
        .mapInArrow(with_label, "doc_id bigint, label int, x array<double>")
        .collect()
    )
    x = np.array([r.x for r in found]).reshape(len(found), len(FEATURES))
    return x, np.array([r.label for r in found], float)


def labelled_blocks(docs: DataFrame, labels: DataFrame, label: str, block_rows: int) -> DataFrame:
    """(block, members) with the features of every document labelled 0 or 1, dealt into blocks by a hash of doc_id.

    ``members`` is an array of (label, doc_id, x) in a fixed order. Blocks have about ``block_rows``
    members, more only where that is needed to give each some of the rarer label. Texts are counted
    where they lie; only their features are joined to the labels. Documents with the same id and
    label count once.
    """

    def with_features(batches):
        for batch in batches:
            rows = [features(count_texts(data, offsets)) for data, offsets in tb.pieces(batch.column(1))]
            if rows:
                x = pa.array(np.concatenate(rows).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), x], ["doc_id", "x"])

    known = labels.select(F.col("doc_id").cast("bigint"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    sizes = [r["count"] for r in known.groupBy("label").count().collect()]
    blocks = max(1, min(-(-sum(sizes) // block_rows), min(sizes, default=0) // LEAST_OF_EACH_LABEL))
    counted = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        with_features, "doc_id bigint, x array<double>"
    )
    return (
        counted.join(known, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("x").alias("x"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
        .repartition(-(-blocks // BLOCKS_IN_PARTITION), "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("label", "doc_id", "x"))).alias("members"))
    )
