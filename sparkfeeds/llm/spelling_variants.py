"""Group the spellings of a word that differ by one character.

Two words one edit apart share all of their bigrams but those that the edit touches, and it
can't touch two bigrams that don't overlap. So each word picks two such bigrams, its pivots,
among its rarest ones (its prefix), at the lowest total frequency. Of any two near words one
has a pivot that is in the other's prefix, at nearly the same position. Joining pivots with
prefixes thus finds every near pair; the edit distance then decides.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeeds.llm import staging
from sparkfeeds.llm import text_batches as tb
from sparkfeeds.operators import graph

MIN_LENGTH = 5
MIN_COUNT = 3
#: One run in this many loses a character, which gives the corpus spellings to find.
NOISE = 97

_RUN = re.compile("[a-zÀ-ÿ]+")
_OUTSIDE = re.compile("[^a-zÀ-ÿ]")
_PART_CHARACTERS = 1 << 20
#: Characters of text whose words a task counts before it passes the counts on.
_FLUSH_CHARACTERS = 16 << 20

_PREFIX = 3  # bigrams that two non-overlapping ones can always be chosen from
#: How an edit elsewhere moves a bigram: (difference in length, difference in position).
_SHIFTS = ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, noise: int = NOISE) -> DataFrame:
    """(word, n): how often each word of at least ``min_length`` characters occurs in all texts.

    Words are runs of Latin letters with A-Z in lower case. Where ``noise`` divides the checksum
    of document id and run, one character is left out, as a typing error would.
    """

    def count(batches):
        totals, seen = defaultdict(int), 0
        for batch in batches:
            texts = tb.text_column(batch.column(1))
            for at in range(len(texts)):
                text = texts[at].as_py().encode().lower().decode()  # of bytes, this changes A-Z only
                doc_id = batch.column(0)[at].as_py()
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                low = 0
                while low < len(text):
                    cut = _OUTSIDE.search(text, low + _PART_CHARACTERS)
                    high = cut.start() if cut else len(text)
                    for run, n in Counter(_RUN.findall(text[low:high])).items():
                        h = zlib.crc32(run.encode(), start)
                        if h % noise == 0:
                            gone = h % len(run)
                            run = run[:gone] + run[gone + 1 :]
                        if len(run) >= min_length:
                            totals[run] += n
                    seen += high - low
                    low = high
                    if seen >= _FLUSH_CHARACTERS:
                        yield _counted(totals)
                        totals, seen = defaultdict(int), 0
        yield _counted(totals)

    parts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return parts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(totals: dict[str, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["word", "n"]
    )


def prefix_and_pivots(word: str, frequency: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Positions of a word's rarest bigrams, and of the two of them that serve as pivots.

    The prefix has three bigrams, and one more if it is the third one again, one place on.
    Over the positions in order, the cheapest bigram that ends before the current one starts
    is known; the best pair so far needs nothing else.
    """
    ranked = sorted((frequency[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
    cost, gram, last = ranked[_PREFIX - 1]
    prefix = [r for r in ranked[: _PREFIX + 1] if r <= (cost, gram, last + 1)]
    by_position = sorted((i, c) for c, _, i in prefix[:_PREFIX])
    best = cheapest = None
    free = 0  # how many bigrams end before the current one starts
    for at, cost in by_position:
        while by_position[free][0] + 2 <= at:
            cheapest = min(filter(None, (cheapest, (by_position[free][1], by_position[free][0]))))
            free += 1
        if cheapest is not None and (best is None or cost + cheapest[0] < best[0]):
            best = (cost + cheapest[0], cheapest[1], at)
    return [i for _, _, i in prefix], best[1:]


def _letters(word: str) -> int:
    """A bit for each letter modulo 64: one edit changes two bits at most."""
    bits = 0
    for letter in set(word):
        bits |= 1 << (ord(letter) & 63)
    return bits - (1 << 64) if bits >> 63 else bits


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all ordered pairs of words one inserted, deleted or replaced character apart.

    ``words`` has distinct words (word, n) of at least four characters.
    """
    # Bigrams of 90 letters: 8,100 at most.
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))
    frequency = {r[0]: r[1] for r in words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()}
    number = {gram: i for i, gram in enumerate(sorted(frequency))}
    names = ["pivot", "gram", "length", "at", "word", "n", "letters"]

    def index(batches):
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                prefix, pivots = prefix_and_pivots(word, frequency)
                letters, length = _letters(word), len(word)
                rows += [(False, number[word[i : i + 2]], length, i, word, n, letters) for i in prefix]
                rows += [
                    (True, number[word[i : i + 2]], length + longer, i + later, word, n, letters)
                    for i in pivots
                    for longer, later in _SHIFTS
                ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    indexed = staging.written(
        words.select("word", "n").mapInArrow(
            index, "pivot boolean, gram bigint, length bigint, at bigint, word string, n bigint, letters bigint"
        )
    )
    pivots = indexed.where("pivot").alias("a")
    prefixes = indexed.where("not pivot").alias("b")
    same_place = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("gram", "length", "at")]
    few_letters_differ = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2
    one_edit = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    found = pivots.join(prefixes, [*same_place, few_letters_differ, one_edit])
    a, b = (F.struct(F.col(f"{side}.word").alias("word"), F.col(f"{side}.n").alias("n")) for side in "ab")
    pairs = found.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    return both.select(
        F.col("col.a.word").alias("word"),
        F.col("col.a.n").alias("n"),
        F.col("col.b.word").alias("near"),
        F.col("col.b.n").alias("near_n"),
    )


def spelling_groups(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word that occurs ``min_count`` times.

    ``form`` is the most frequent near word (on a tie the smallest) if it is at least twice as
    frequent as the word, else NULL; ``root`` is where the word's forms end, the word itself if it
    has none. NULL and empty texts have no words; repeated documents count each.
    """
    words = staging.written(word_counts(docs).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= 2 * F.col("n")
    formed = staging.written(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(frequent, -F.col("best.order")).alias("form_n"),
        )
    )
    # Only words with a form move on, and only they can be passed through.
    steps = formed.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("next"))
    nodes = steps.select("node").unionByName(steps.select(F.col("next").alias("node"))).distinct()
    ends = graph.resolve_chains(steps, nodes).select(F.col("node").alias("word"), F.col("final").alias("root"))
    return formed.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
