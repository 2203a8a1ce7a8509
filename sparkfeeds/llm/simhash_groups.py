"""SimHash near-duplicates: fingerprints, links within a bit distance, groups of documents.

Links are found with a generalised pigeonhole search. The 64 bits are grouped into parts
of correlated bits; each part i gets its own threshold t_i, and two fingerprints within
``distance`` bits must be within t_i bits in some part as long as the sum of (t_i + 1)
exceeds ``distance``. A dynamic program picks the thresholds with the fewest expected
candidates and probes. Fingerprints that share a part (with up to t_i bits masked) meet in
a bucket and are verified on all 64 bits.

Only distinct fingerprints are compared, so copies of a text cost one row. Buckets with
more than ``CROWDED`` fingerprints are not compared pair by pair: see ``_crowded_links``.
"""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkfeeds.llm import text_batches as tb
from sparkfeeds.operators.graph import connected_components, materialize

BITS = 64
#: Buckets up to this many fingerprints are verified pair by pair.
CROWDED = 64
#: Writing and moving one probe costs about as much as verifying this many candidates.
PROBE_COST = 8.0


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words are split at ASCII white space, every shingle counts as
    often as it occurs, and a bit is set when more than half of the hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    else:
        shingles, count = [b" ".join(words)], 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for low in range(0, count, 1 << 16):
        part = np.unpackbits(hashes[low : low + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed 64-bit number.

    NULL and empty texts have fingerprint 0. Rows are kept as they are, repeated ones too.
    """

    def run(batches):
        for batch in batches:
            found = []
            texts = tb.text_column(batch.column(1)).cast(pa.large_binary())
            for text in texts:
                found.append(text_fingerprint(text.as_buffer().to_pybytes(), shingle_words))
            values = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def _with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with the fingerprint of each text in a last column, own_fingerprint."""

    def run(batches):
        for batch in batches:
            texts = tb.text_column(batch.column(batch.num_columns - 1)).cast(pa.large_binary())
            found = [text_fingerprint(text.as_buffer().to_pybytes(), shingle_words) for text in texts]
            values = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], [*names, "own_fingerprint"])

    names = docs.columns
    schema = StructType([*docs.schema.fields, StructField("own_fingerprint", LongType())])
    return docs.select("*", F.col("text").cast("string").alias("own_text")).mapInArrow(run, schema)


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, share of ones per bit, correlation of every two bits) over all fingerprints."""

    def run(batches):
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            for low in range(0, len(values), 1 << 16):
                part = np.ascontiguousarray(values[low : low + (1 << 16)]).view(np.uint8).reshape(-1, 8)
                bits = np.unpackbits(part, axis=1, bitorder="little").astype(np.float32)
                total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["together"])

    sums = (
        prints.select("fingerprint")
        .mapInArrow(run, "together array<bigint>")
        .select(F.posexplode("together").alias("cell", "together"))
        .groupBy("cell")
        .agg(F.sum("together").alias("together"))
        .collect()
    )
    together = np.zeros(BITS * BITS)
    for cell, count in sums:
        together[cell] = count
    together = together.reshape(BITS, BITS)
    rows = prints.count()
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    return rows, share, (together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)


def correlated_parts(correlation: np.ndarray, count: int) -> list[list[int]]:
    """Group the bits into ``count`` parts of nearly equal size, correlated bits together.

    Correlated bits carry less information each; kept together they spoil one part
    instead of all, and the thresholds can then avoid that part.
    """
    left = set(range(len(correlation)))
    strength = np.abs(correlation) - np.eye(len(correlation))
    parts = []
    for remaining in range(count, 0, -1):
        size = math.ceil(len(left) / remaining)
        part = [max(left, key=lambda b: (strength[b, sorted(left)].sum(), -b))]
        left -= set(part)
        while len(part) < size:
            part.append(max(left, key=lambda b: (strength[b, part].sum(), -b)))
            left -= {part[-1]}
        parts.append(sorted(part))
    return parts


def best_thresholds(parts: list[list[int]], share: np.ndarray, rows: int, distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds with sum of (t_i + 1) = distance + 1, found by dynamic programming.

    The cost of threshold t in a part is the expected number of pairs within t bits there
    (each bit differing with its own probability) plus the probes it takes. -1 leaves the
    part out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        differs = 2 * share[part] * (1 - share[part])
        within = np.zeros(distance + 2)
        within[0] = 1.0
        for p in differs:
            within[1:] = within[1:] * (1 - p) + within[:-1] * p
            within[0] *= 1 - p
        cost = [0.0] + [
            rows * rows / 2 * within[: t + 1].sum() + PROBE_COST * rows * math.comb(len(part), t)
            for t in range(distance + 1)
        ]
        grown: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for used in range(distance + 2 - spent):
                option = (so_far + cost[used], [*chosen, used - 1])
                if spent + used not in grown or option < grown[spent + used]:
                    grown[spent + used] = option
        best = grown
    return best[distance + 1]


def bucket_masks(rows: int, share: np.ndarray, correlation: np.ndarray, distance: int) -> list[int]:
    """Bit masks whose masked values make the buckets: every part, less up to t_i of its bits."""
    plans = []
    for count in range(1, distance + 2):
        parts = correlated_parts(correlation, count)
        cost, thresholds = best_thresholds(parts, share, rows, distance)
        plans.append((cost, count, parts, thresholds))
    _, _, parts, thresholds = min(plans)
    return [
        sum(1 << b for b in part if b not in dropped)
        for part, threshold in zip(parts, thresholds)
        if threshold >= 0
        for dropped in combinations(part, threshold)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _near(a, b, distance: int):
    return F.bit_count(a.bitwiseXOR(b)) <= distance


def _crowded_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links among the fingerprints of crowded buckets, without comparing pairs.

    Two fingerprints within 2r bits have a common neighbour within r bits of both. Each
    fingerprint is sent to all its neighbours within r = ceil(distance / 2) bits; those
    that meet are chained in order and each step is verified. For an even distance all that
    meet are within it, so a chain keeps them connected; a neighbourhood is small, and
    so is every group, however many near copies there are.
    """
    reach = math.ceil(distance / 2)
    flips = [_signed(sum(1 << b for b in bits)) for r in range(reach + 1) for bits in combinations(range(BITS), r)]
    met = (
        prints.select("fingerprint", F.explode(F.array(*(F.lit(f) for f in flips))).alias("flip"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place"))
        .groupBy("place")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .where(F.size("members") > 1)
    )
    return _pairs_in(met, distance) if distance % 2 else met.select(
        F.explode(F.expr("slice(members, 2, size(members) - 1)")).alias("a"), F.col("members")[0].alias("b")
    )


def _pairs_in(groups: DataFrame, distance: int) -> DataFrame:
    """Verified pairs within small arrays of fingerprints."""
    return (
        groups.select("members", F.explode("members").alias("a"))
        .select("a", F.explode(F.filter("members", lambda m: (m > F.col("a")) & _near(m, F.col("a"), distance))).alias("b"))
    )


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect exactly the distinct ``fingerprint`` values within ``distance`` bits.

    Not every pair is returned, but any two fingerprints within the distance are connected
    through the links, and every link is between fingerprints within the distance.
    """
    rows, share, correlation = bit_agreement(prints)
    masks = bucket_masks(rows, share, correlation, distance)
    keyed = prints.select(
        "fingerprint", F.posexplode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("part", "mask")
    ).select("fingerprint", "part", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    shared = materialize(keyed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    members = materialize(keyed.join(shared, ["part", "key"]))
    small = (
        members.where(F.col("size") <= CROWDED)
        .groupBy("part", "key")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    crowded = members.where(F.col("size") > CROWDED).select("fingerprint").distinct()
    return _pairs_in(small, distance).unionByName(_crowded_links(crowded, distance)).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint and the smallest doc_id of its group.

    Documents are linked when their fingerprints differ in at most ``distance`` bits, and a
    group is everything reachable through links. Texts without words (NULL, empty, blank)
    have fingerprint 0 and are linked like any other. Repeated rows give repeated rows; an
    empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    return _groups(docs, shingle_words, distance).select("doc_id", "fingerprint", "component_id")


def _groups(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """The groups, with the fingerprint that stands for each: one of its smallest doc_id."""
    found = materialize(fingerprints(docs, shingle_words))
    prints = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(links(prints, distance), "a", "b")
    joined = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    first = F.when(F.col("first_id").isNotNull(), F.struct("first_id", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min(first).alias("first"))
    named = materialize(
        joined.join(smallest, "component").select(
            "fingerprint", F.col("first.first_id").alias("component_id"), F.col("first.fingerprint").alias("kept")
        )
    )
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "kept")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The documents with one left of each near-duplicate group: the one with the smallest doc_id.

    Columns are those of ``docs``. Different texts under one doc_id are told apart by their
    fingerprints. Rows without a doc_id cannot be named in a group and stay, but for repeats.
    """
    dropped = (
        _groups(docs, shingle_words, distance)
        .where("doc_id != component_id or fingerprint != kept")
        .select(F.col("doc_id").alias("dropped_id"), F.col("fingerprint").alias("dropped_fingerprint"))
        .distinct()
    )
    marked = _with_fingerprint(docs, shingle_words)
    same = (marked["doc_id"] == dropped["dropped_id"]) & (marked["own_fingerprint"] == dropped["dropped_fingerprint"])
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text"))
    kept = marked.join(dropped, same, "left_anti").withColumn("unnamed_text", unnamed)
    return kept.dropDuplicates(["doc_id", "own_fingerprint", "unnamed_text"]).select(*docs.columns)
