"""Draw the documents that look most like a target collection, with randomness.

Every word falls into one of a fixed number of buckets. A bucket's gain says how much more
common it is in the target texts than in the corpus; the gains are one small array, and a
document's weight is the mean gain of its words. Adding Gumbel noise to the weights and taking
the highest scores draws without replacement, in proportion to the weights' exponentials.

The scores are ranked by a distributed radix sort from the least to the most significant
digit. Each pass counts the digits of equally large blocks of rows, turns the counts into
offsets with prefix sums, and gives every row its destination. No task sees more than a block
at a time, however many scores are equal.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.llm import staging
from sparkfeeds.llm import text_batches as tb

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
SHARE_PERCENT = 10
SEED = "2024"

#: Of lower-cased UTF-8: digits, letters and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BETWEEN = re.compile(rb"[^0-9a-z\x80-\xff]")
_PART_BYTES = 1 << 20

#: Rows of a block and values of a digit in the sort, as powers of two.
BLOCK_BITS, DIGIT_BITS = 14, 10
_ROW = "doc_id bigint, n_features bigint, weight bigint, score bigint, position bigint"


def _buckets(text: bytes, buckets: int) -> Iterator[np.ndarray]:
    """The buckets of a text's words, a bounded number at a time."""
    text = text.lower()  # of bytes, this changes A-Z only
    low = 0
    while low < len(text):
        cut = _BETWEEN.search(text, low + _PART_BYTES)
        high = cut.start() if cut else len(text)
        yield np.array([zlib.crc32(w) for w in _WORD.findall(text[low:high])], np.int64) % buckets
        low = high


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket.

    Every task adds up its own words; what reaches the driver is one number per bucket.
    """

    def count(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                for found in _buckets(text.as_py() or b"", buckets):
                    totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counts = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    totals = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much likelier the target holds it, rounded down."""
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_features, weight): word count of every whole text and the mean gain of its words, rounded down."""

    def weigh(batches):
        for batch in batches:
            sizes, weights = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                size = total = 0
                for found in _buckets(text.as_py() or b"", len(gain)):
                    size += len(found)
                    total += int(gain[found].sum())
                sizes.append(size)
                weights.append(total // size if size else 0)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        weigh, "doc_id bigint, n_features bigint, weight bigint"
    )


def gumbel_noise(seed: str) -> Column:
    """A thousand times a Gumbel variate, rounded down, from a digest of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("bigint")


def _digits(rows: DataFrame) -> list[Column]:
    """The digits to sort by, least significant first: doc_id upwards, then score downwards.

    Digits in which no rows differ are left out, but for one. A NULL doc_id counts as the greatest.
    """
    # With the sign bit turned, the bits of a number order as the number does.
    doc_id = F.coalesce("doc_id", F.lit((1 << 63) - 1)).bitwiseXOR(F.lit(-(1 << 63)))
    found = rows.agg(F.bit_or(doc_id), F.bit_and(doc_id), F.min("score"), F.max("score")).first()
    any_bit, all_bits, lowest, highest = (value or 0 for value in found)
    mask, digits = (1 << DIGIT_BITS) - 1, []
    for key, varying in ((doc_id, any_bit ^ all_bits), (F.lit(highest) - F.col("score"), highest - lowest)):
        for shift in range(0, 64, DIGIT_BITS):
            if (varying & ((1 << 64) - 1)) >> shift:
                digits.append(F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(mask)).cast("int"))
    return digits or [F.lit(0)]


def _sorted_by_digit(rows: DataFrame, digit: Column) -> DataFrame:
    """One stable pass: ``rows`` with new positions, 0 to n - 1, ordered by a digit and then the old position."""
    rows = rows.withColumn("digit", digit).withColumn("block", F.shiftright("position", BLOCK_BITS))
    counts = rows.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    # Offsets of the digits (a short list), and inside each digit those of its blocks.
    by_digit = counts.groupBy("digit").agg(F.sum("n").alias("all"))
    digit_starts = by_digit.select(
        "digit", (F.sum("all").over(Window.orderBy("digit")) - F.col("all")).alias("digit_start")
    )
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    starts = (
        counts.withColumn("earlier", earlier)
        .join(F.broadcast(digit_starts), "digit")  # one row per digit value
        .select(
            F.col("block").alias("of_block"),
            F.col("digit").alias("value"),
            (F.col("digit_start") + F.col("earlier")).alias("start"),
        )
    )

    def place(block: pa.Table, offsets: pa.Table) -> pa.Table:
        position = block["position"].to_numpy()
        # Positions inside a block are dense: putting each row in its slot restores their order.
        slots = np.full(1 << BLOCK_BITS, -1, np.int64)
        slots[position & ((1 << BLOCK_BITS) - 1)] = np.arange(len(position))
        order = slots[slots >= 0]
        digits = block["digit"].to_numpy()[order].astype(np.uint16)
        first = np.zeros(1 << DIGIT_BITS, np.int64)
        first[offsets["value"].to_numpy()] = offsets["start"].to_numpy()
        by_value = np.argsort(digits, kind="stable")  # a counting sort for 16-bit numbers
        sizes = np.bincount(digits, minlength=1 << DIGIT_BITS)
        before = np.cumsum(sizes) - sizes
        ordered = digits[by_value]
        moved = np.empty(len(order), np.int64)
        moved[order[by_value]] = first[ordered] + np.arange(len(order)) - before[ordered]
        at = block.schema.get_field_index("position")
        return block.set_column(at, "position", pa.array(moved)).drop_columns(["digit", "block"])

    return rows.groupBy("block").cogroup(starts.groupBy("of_block")).applyInArrow(place, _ROW)


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with new positions: 0 for the highest score, and so on; ties go to the smaller doc_id.

    ``rows`` must be written down, each with a position of its own. So is the result of every
    pass, and a lost executor repeats its own part of one pass only.
    """
    for digit in _digits(rows):
        rows = staging.written(_sorted_by_digit(rows, digit))
    return rows


def draw(
    docs: DataFrame,
    target: DataFrame,
    percent: int = SHARE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: str = SEED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; rank is NULL for those not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, those with the
    highest scores. ``rank`` counts from 1. NULL and empty texts have no words and weight 0.
    Repeated rows are scored and drawn each. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    score = F.col("weight") + gumbel_noise(seed)
    # Ids that follow the order of the written rows serve as first positions.
    scored = staging.written(
        weighted(docs, gain).withColumn("score", score).withColumn("position", F.monotonically_increasing_id())
    )
    eligible = F.col("n_features") >= min_words
    order = ranked(scored.where(eligible))
    drawn = percent * order.count() // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    others = scored.where(~eligible).withColumn("rank", F.lit(None).cast("bigint"))
    return order.withColumn("rank", rank).unionByName(others).drop("position")
