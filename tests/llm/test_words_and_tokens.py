"""Spelling variants, target sampling and token counts against brute-force versions.

The small texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from sentencepiece import sentencepiece_model_pb2
from support import DATA_DIRS, SF_MAIN

from sparkfeeds.llm import queries, spelling_variants, target_sampling, token_counts

ODD_TEXTS = [
    None,
    "",
    "   ",
    "spelling speling spellin spelling spelling spelling spellings " * 3,
    "Größe größe grösse Grösse ÄRGER ärger " * 4,
    "aaaaaaaa aaaaaaaaa aaaaaaaab " * 3,
    "x" * 3_000_000,
    "words here " * 60_000,
    "a  b   c\t\n d ▁e▁ </s><s> \x00 日本語 🙂 ",
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with repeated rows, a NULL id and extra columns named like results."""
    rows = [(i, t, 1, "kept") for i, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], 1, "kept"), (None, "no id", 1, "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, word string")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, v or 0) for v in r))


def near_by_deletion(words):
    """Words one edit apart: one is the other less a character, or both are alike without the same position."""
    near, alike = defaultdict(set), defaultdict(set)
    for word in words:
        for k in range(len(word)):
            shorter = word[:k] + word[k + 1 :]
            alike[k, shorter].add(word)
            if shorter in words:
                near[word].add(shorter)
                near[shorter].add(word)
    for same in alike.values():
        for word in same:
            near[word] |= same - {word}
    return near


def plain_spelling_groups(docs):
    words = Counter()
    for doc_id, text in docs:
        for run in re.findall("[a-zÀ-ÿ]+", lower(text)):
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            words[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = near_by_deletion({w: n for w, n in words.items() if len(w) < 1000})
    form = {}
    for word, n in words.items():
        best = min(((-words[w], w) for w in near[word]), default=(0, None))
        form[word] = best[1] if -best[0] >= 2 * n else None
    rows = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_spelling_groups_equal_brute_force(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    expected = plain_spelling_groups(docs.select("doc_id", "text").collect())
    assert ordered(queries.spelling_variants_of_words(spark, data_dir).collect()) == ordered(expected)


def test_spelling_groups_of_odd_texts(spark, odd):
    expected = plain_spelling_groups(odd.select("doc_id", "text").collect())
    found = spelling_variants.spelling_groups(odd).collect()
    assert {r["word"]: tuple(r) for r in found} == {r[0]: r for r in expected}
    assert {r["word"]: r["form"] for r in found}["speling"] == "spelling"
    assert spelling_variants.spelling_groups(odd.limit(0)).count() == 0


def test_pivots_do_not_overlap_and_are_cheapest():
    frequency = Counter({"ab": 5, "bc": 1, "cd": 2, "de": 9, "ef": 4})
    prefix, pivots = spelling_variants.prefix_and_pivots("abcdef", frequency)
    # Rarest first: bc at 1, cd at 2, ef at 4. bc and cd overlap; bc and ef cost 5, cd and ef 6.
    assert prefix == [1, 2, 4] and pivots == (1, 4)


def plain_draw(docs, target, percent=10):
    def buckets(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))]

    found = [(doc_id, buckets(text)) for doc_id, text in docs]
    s, t = Counter(b for _, bs in found for b in bs), Counter(b for text in target for b in buckets(text))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for doc_id, bs in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in bs)
        weight = weight // len(bs) if bs else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(bs), weight, weight + noise))
    long_enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = percent * len(long_enough) // 100
    ranks = [(*r, i + 1 if i < drawn else None) for i, r in enumerate(long_enough)]
    return ranks + [(*r, None) for r in rows if r[1] < 20]


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_draw_equals_brute_force(spark, data_dir):
    docs, target = (spark.read.parquet(os.path.join(data_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    expected = plain_draw(docs.select("doc_id", "text").collect(), [r[0] for r in target.select("text").collect()])
    assert ordered(queries.documents_like_benchmark(spark, data_dir).collect()) == ordered(expected)


def test_draw_of_odd_texts_and_ids(spark, odd):
    # Ids beyond 32 bits, negative ones and many equal rows: every digit and every tie matters.
    ids = [-5, -(1 << 62), 0, 3, 1 << 40, (1 << 62) + 1, None] * 40
    docs = spark.createDataFrame([(i, "one two three " * 8) for i in ids], "doc_id long, text string")
    target = spark.createDataFrame([("two",), (None,)], "text string")
    found = target_sampling.draw(docs, target, percent=100).collect()
    assert ordered(found) == ordered(plain_draw([(i, "one two three " * 8) for i in ids], ["two", None], 100))
    expected = plain_draw(odd.select("doc_id", "text").collect(), ["two", None], 50)
    assert ordered(target_sampling.draw(odd, target, percent=50).collect()) == ordered(expected)
    assert target_sampling.draw(odd.limit(0), target).count() == 0


@pytest.fixture(scope="module")
def counter():
    return token_counts.load(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))


def test_token_counts_equal_the_library(spark, odd, counter):
    docs = spark.read.parquet(os.path.join(SF_MAIN, "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(odd.select("doc_id", "text"))
    expected = [
        (i, len((t or "").encode()), len(counter.processor.encode(t or ""))) for i, t in docs.select("doc_id", "text").collect()
    ]
    assert ordered(token_counts.count_tokens(docs, counter).collect()) == ordered(expected)
    assert token_counts.count_tokens(odd.limit(0), counter).count() == 0


@pytest.mark.parametrize("change", ["joined spaces", "own piece"])
def test_models_whose_words_depend_on_each_other_are_left_to_the_library(counter, change):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(counter.model)
    if change == "joined spaces":
        proto.normalizer_spec.remove_extra_whitespaces = True
    else:
        proto.pieces[5000].type = 4  # matched before any merge
    changed = token_counts.TokenCounter(proto.SerializeToString())
    texts = ["two  words " * 20, f"x{proto.pieces[5000].piece}x", ""]
    assert changed.single is None
    assert changed.count(texts).tolist() == [len(changed.processor.encode(t)) for t in texts]
