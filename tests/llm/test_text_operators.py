"""Text operators against brute-force versions, exact round trips and held-out accuracy.

The small texts, identifiers and credentials are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from support import DATA_ROOT, SF_MAIN

from sparkfeeds.llm import (
    boosted_trees,
    chat_windows,
    compression_toxicity,
    document_statistics,
    personal_data,
    piece_encoding,
    quality_ranking,
    quality_rules,
    queries,
    secret_scan,
    simhash_groups,
    source_mixing,
    vector_search,
)

ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a b c d e f g h " * 4,
    "x\nx\n\nx",
    "É#* \x0b$ %",
    "word " * 30_000,
    "mail jane.doe@mail.example.com or +1 (988) 555-2485",
    "mail jane.doe@mail.example.com or +1 (988) 555-2485",
    "4111 1111 1111 1111 and 10.0.0.256 and 10.0.0.25",
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with repeated rows, a NULL id and extra columns named like results."""
    rows = [(i, t, "en", "s" if i % 2 else None, 0, "kept") for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "one", "en", "s", 0, "kept"), (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def table(spark, name):
    return spark.read.parquet(os.path.join(SF_MAIN, f"{name}.parquet"))


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(prints):
    """Smallest id reachable from each, by comparing every pair."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            if low < label[i]:
                label[i], changed = low, True
    return label


def test_simhash_groups_equal_all_pairs(spark, odd, empty, monkeypatch):
    docs = odd.where("doc_id is not null and length(coalesce(text, '')) < 1000").unionByName(
        table(spark, "documents").where("length(text) < 700").withColumn("score", F.lit("")).withColumn("doc_id", F.col("doc_id") + 100)
    )
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    expected = groups_by_all_pairs(prints)
    for crowded in (simhash_groups.CROWDED, 1):
        monkeypatch.setattr(simhash_groups, "CROWDED", crowded)
        rows = simhash_groups.near_duplicate_groups(docs).collect()
        assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
        assert {r.doc_id: r.component_id for r in rows} == expected
    assert simhash_groups.near_duplicate_groups(empty).collect() == []
    kept = simhash_groups.keep_one_per_group(odd)
    assert kept.columns == odd.columns and kept.where("doc_id is null").count() == 1


def test_each_group_keeps_one_row_when_texts_share_an_id(spark):
    rows = [(3, "one two three four"), (5, "one two three four"), (5, "quite another text here"), (5, "Quite another text here"), (None, "no id")]
    kept = simhash_groups.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, "no id"), (3, rows[0][1]), (5, rows[2][1])]


def test_thresholds_cover_the_distance():
    share = np.full(64, 0.5)
    for rows in (100, 10**6, 10**10):
        masks = simhash_groups.bucket_masks(rows, share, np.eye(64), 2)
        random = np.random.default_rng(rows % 97)
        for _ in range(300):
            flips = sum(1 << int(b) for b in set(random.integers(0, 64, 2)))
            assert any(flips & m == 0 for m in masks)


def counts_by_hand(text):
    words = words_of(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_rules_count_as_by_hand(spark, odd, empty):
    model = quality_rules.fit(table(spark, "documents"), table(spark, "labels"))
    docs = odd.select("doc_id", "text").unionByName(table(spark, "documents").select("doc_id", "text"))
    texts = Counter((r.doc_id, *counts_by_hand(r.text)) for r in docs.collect())
    rows = quality_rules.apply_rules(docs, model).collect()
    assert Counter(tuple(r)[:6] for r in rows) == texts
    for r in rows:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert quality_rules.apply_rules(empty, model).collect() == []


def test_trees_obey_monotonic_constraints():
    random = np.random.default_rng(1)
    x = random.normal(size=(3000, 2))
    y = (x[:, 0] + np.sin(3 * x[:, 1]) + random.normal(size=3000) * 0.3 > 0).astype(float)
    model = boosted_trees.fit(x, y, (1, 0))
    assert ((model.probability(x) > 0.5) == y).mean() > 0.9
    grid = np.column_stack([np.linspace(-3, 3, 200), np.full(200, 0.4)])
    assert (np.diff(model.log_odds(grid)) >= -1e-12).all()
    alone = boosted_trees.fit(x, np.ones(3000))
    assert (alone.probability(x) > 0.99).all()


@pytest.mark.parametrize("query, label", [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")])
def test_classifiers_on_held_out_documents(spark, query, label):
    scored = query(spark, os.path.join(os.path.dirname(SF_MAIN), "sf0.1"))
    labels = spark.read.parquet(os.path.join(os.path.dirname(SF_MAIN), "sf0.1", "labels.parquet"))
    held = scored.where("held_out").join(labels, "doc_id")
    right = held.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right > 0.97
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()


def test_rare_toxic_words_are_learnt_from_equal_classes(spark):
    # Words made up for the test; each toxic one is in 12 of 120 toxic documents.
    texts = [f"plain common text number{i % 7} with {'abcdefghij'[i % 10] * 3}grumbold inside" for i in range(120)]
    texts += [f"plain common text number{i % 7} with flowers inside" for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = compression_toxicity.fit(docs, docs.selectExpr("doc_id", "cast(doc_id < 120 as int) AS toxic"))
    scored = compression_toxicity.score_documents(docs, model)
    assert scored.where("(toxicity >= 0.5) != (doc_id < 120)").isEmpty()
    small = os.path.join(os.path.dirname(SF_MAIN), "sf0.001")
    assert queries.toxicity_scores(spark, small).select("score").distinct().count() > 1


def test_classifiers_on_odd_rows_and_without_labels(spark, odd, empty):
    labels = table(spark, "labels")
    for docs, known in ((odd, labels), (odd, labels.limit(0)), (empty, labels)):
        toxic = compression_toxicity.score_documents(docs, compression_toxicity.fit(docs, known))
        good = quality_ranking.with_quality(docs, quality_ranking.fit(docs, known))
        assert toxic.count() == good.count() == docs.count()
        assert good.columns == [*docs.columns, "quality_score"]
        assert toxic.where("toxicity is null or isnan(toxicity)").isEmpty()


def test_mix_meets_targets_and_repeats(spark, odd, empty):
    plan = source_mixing.mixing_plan(table(spark, "documents"))
    first, again = (sorted(map(tuple, plan.select("doc_id", "copies").collect())) for _ in range(2))
    assert first == again
    sources = plan.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")
    )
    total = 0.0
    for r in sources.collect():
        assert r["size"] == r.source_size and r.target <= 3 * r.source_size + 1e-6
        assert abs(r.taken - r.target) <= 0.02 * r.target + 20
        total += r.target
    assert total == pytest.approx(sum(r.source_size for r in sources.collect()))
    assert plan.where("copies < 0 or copies > 3").isEmpty()
    assert source_mixing.mixing_plan(odd).count() == odd.count()
    assert source_mixing.mix_documents(odd).columns == odd.columns
    assert source_mixing.mixing_plan(empty).collect() == []


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_data_by_hand(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, valid in rules for m in re.finditer(p, text or "") if valid(m))


def test_personal_data_spans_and_redaction(spark, odd, empty):
    tricky = ["x@y.z_a@b.co é 1.2.3.4.5.6.7.8", "a@b.c@d.e +12-34", "4111 1111 1111 1111-4", "+1 (988) 555-2485 99.99.99.99"]
    docs = odd.select("doc_id", "text").unionByName(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate(tricky)], "doc_id long, text string")
    ).unionByName(table(spark, "documents").selectExpr("doc_id + 2000 AS doc_id", "text"))
    accepted = personal_data.fit(docs)
    for r in personal_data.with_spans(docs, accepted).select("text", personal_data.listed("pii_base").alias("found")).collect():
        assert r.found == personal_data_by_hand(r.text)
    redacted = personal_data.redact(odd, accepted)
    assert redacted.columns == odd.columns and redacted.count() == odd.count()
    assert {r.text for r in redacted.where("doc_id in (8, 9)").collect()} == {"mail [EMAIL] or [PHONE]"}
    loose = spark.createDataFrame([(1, "jane (at) mail (dot) example (dot) org")], "doc_id long, text string")
    assert personal_data.redact(loose, accepted).first().text == "[EMAIL]"
    assert personal_data.fit(empty) == {"email": [], "phone": [], "card": [], "ip": []}


def test_cards_and_addresses_beside_other_digits_are_found(spark):
    # Card numbers and addresses are made up for the test.
    texts = ["paid 4111 1111 1111 1111 12/27", "4111111111111111 4012888888881881", "at 999.10.0.0.25", "at 10[.]0[.]0[.]25"]
    texts += ["4111111111111112", "123456789012345678901234567890", "4111 1111 1111 1111", "10.0.0.25"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = [r.text for r in personal_data.redact(docs, personal_data.fit(docs)).orderBy("doc_id").collect()]
    assert redacted == ["paid [CARD] 12/27", "[CARD] [CARD]", "at 999.[IP]", "at [IP]", *texts[4:6], "[CARD]", "[IP]"]


def test_repeated_ids_do_not_exceed_the_sample(spark):
    docs = spark.createDataFrame([(i % 7, f"text {i}") for i in range(500)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(7)], "doc_id long, quality int")
    sample = document_statistics.labelled_sample(docs, labels, "quality", 5).collect()
    assert len(sample) == 5 and all(r.text == min(f"text {i}" for i in range(r.doc_id, 500, 7)) for r in sample)


def test_every_labelled_document_teaches_the_ranking(spark):
    docs = spark.createDataFrame([(i, "good words " * 9 if i % 3 else "# $ " * 20) for i in range(900)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 AS int) AS quality").where("doc_id >= 100")
    blocks = document_statistics.labelled_blocks(docs, labels, "quality", 50)
    sizes = blocks.selectExpr("size(members) AS n", "size(filter(members, m -> m.label = 0)) AS bad").collect()
    assert len(sizes) > 5 and sum(r.n for r in sizes) == 800 and all(0 < r.bad < r.n for r in sizes)
    scored = quality_ranking.with_quality(docs, quality_ranking.fit(docs, labels))
    assert scored.where("(quality_score >= 0.5) != (doc_id % 3 > 0)").isEmpty()


@pytest.mark.parametrize("learnt_from", ["sf0.001", "sf0.1"])
def test_rows_of_numbers_are_left_alone(spark, learnt_from):
    # Numbers made up for the test; about one in ten runs of 16 digits passes the check digit of cards.
    pick = random.Random(3)
    rows = [" ".join(str(pick.randint(1000, 9999)) for _ in range(n)) for n in (5, 12, 30) for _ in range(100)]
    docs = spark.createDataFrame([(i, f"by month: {t}", "mine") for i, t in enumerate(rows)], "doc_id long, text string, pii_base string")
    accepted = personal_data.fit(spark.read.parquet(os.path.join(DATA_ROOT, learnt_from, "documents.parquet")))
    assert sorted(personal_data.redact(docs, accepted).collect()) == sorted(docs.collect())
    card = spark.createDataFrame([(1, "paid 4111 1111 1111 1111 12/27")], "doc_id long, text string")
    assert personal_data.redact(card, accepted).first().text == "paid [CARD] 12/27"


def test_redaction_of_a_long_text_equals_that_of_its_lines(spark):
    # Made-up addresses; a line starts anywhere in the pieces that long texts are cut into.
    lines = [f"é🙂{i} mail jane{i}@mail.example.org or 10.0.{i % 256}.1, +1 (988) 555-2485" + "x" * (i % 7) for i in range(3000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*lines, "\n".join(lines)])], "doc_id long, text string")
    redacted = [r.text for r in personal_data.redact(docs, personal_data.fit(docs)).orderBy("doc_id").collect()]
    assert redacted[0] == "é🙂0 mail [EMAIL] or [IP], [PHONE]"
    assert redacted[-1] == "\n".join(redacted[:-1])


def test_loose_notation_is_found_however_common_it_is(spark):
    # Numbers and addresses are made up for the test.
    texts = ["ask +1 (988) 555-2485 or jane@mail.example.org"] * 60 + ["ask 1 (988) 555-2485 or jane (at) mail (dot) org"] * 40
    texts += ["on 2024-05-17 and 10.20.30.40", "rows 12.50 13.75 14.20", "12 pcs @ 12.50"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = {r.text for r in personal_data.redact(docs, personal_data.fit(docs)).collect()}
    assert redacted == {"ask [PHONE] or [EMAIL]", "on 2024-05-17 and [IP]", "rows 12.50 13.75 14.20", "12 pcs @ 12.50"}


def test_pieces_equal_the_library_and_cover_the_text(spark, odd, empty):
    encoder = queries.piece_encoder()
    docs = odd.unionByName(spark.createDataFrame([(50, "a ▁b  \x00 字 🙂", "", "", 0, "")], odd.schema))
    for r in piece_encoding.encode_documents(docs, encoder).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = r.text or ""
        assert r.ids == encoder.processor.encode(text, add_bos=True, add_eos=True)
        covered = b"".join(text.encode()[s:e] for s, e in zip(r.starts, r.ends))
        assert covered == text.encode()
    assert piece_encoding.encoding_digests(docs, encoder).count() == docs.count()
    assert piece_encoding.encode_documents(empty, encoder).collect() == []


def _changed_model(**changes):
    """The given model with other normalisation: its rules, user-defined pieces or spaces behind words."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(queries.piece_encoder().model)
    if changes.get("rules"):
        rules = sentencepiece_model_pb2.ModelProto()
        rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=changes["rules"]).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
        proto.normalizer_spec.remove_extra_whitespaces = True
    for piece in changes.get("pieces", ()):
        proto.pieces.add(piece=piece, score=0, type=proto.SentencePiece.USER_DEFINED)
    proto.trainer_spec.treat_whitespace_as_suffix = changes.get("suffix", False)
    return piece_encoding.PieceEncoder(proto.SerializeToString())


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("pieces", [(), ("<sep>", "<sep>ﬁ", "①②")])
@pytest.mark.parametrize("suffix", [False, True])
def test_pieces_of_changed_models_cover_the_text(rules, pieces, suffix):
    encoder = _changed_model(rules=rules, pieces=pieces, suffix=suffix)
    for text in ["The ﬁne  fox<sep>ﬁnds ①② ｶﾞ ½ cafe\u0301 🙂", "  two  spaces ", "<sep>", " ", "", "a", "▁x ▁"]:
        (ids,) = encoder.encode([text])
        starts, ends = encoder.spans(text, ids)
        raw = text.encode()
        written, source = encoder.map.normalise(raw)
        assert written.decode() == encoder.processor.normalize(text)
        assert len(source) == len(written) + 1 and source == sorted(source)
        assert (starts <= ends).all() and ends.max(initial=0) <= len(raw)
        # Whatever no piece covers is white space that the model drops; the rules count ▁ as such.
        covered = {i for s, e in zip(starts, ends) for i in range(s, e)}
        assert not bytes(b for i, b in enumerate(raw) if i not in covered).decode().strip(" ▁")
        for piece, s, e in zip(encoder.processor.id_to_piece(ids), starts, ends):
            if piece.strip("▁").isascii() and piece.strip("▁").isalpha() and not rules:
                assert raw[s:e].decode().strip(" ▁") == piece.strip("▁")


def test_aligning_a_long_text_takes_time_in_proportion():
    encoder = _changed_model(rules="nmt_nfkc")
    seconds = []
    for size in (20_000, 80_000):
        started = time.perf_counter()
        encoder.map.normalise(("ﬁne words " * size)[:size].encode())
        seconds.append(time.perf_counter() - started)
    assert seconds[1] < 10 * seconds[0]


def test_secrets_by_pattern_and_by_name(odd, empty):
    key = "AKIA" + "ABCDEFGH12345678"
    assert secret_scan.secret_spans(f"é {key} password=abcdef123456") == [(2, "access", 22), (23, "assign", 44)]
    assert secret_scan.secret_spans('base = "s3cr3t-Value-99"\napi_secret = base') == [(8, "literal", 23)]
    assert secret_scan.secret_spans("my secret: something that was") == []
    assert secret_scan.secret_spans('colour = "blue-ish-123"; db_pwd = "your-own-pwd"') == []
    assert secret_scan.find_secrets(odd).count() == odd.count()
    assert secret_scan.find_secrets(empty).collect() == []


def test_base_secrets_equal_the_plain_patterns(spark):
    rules = [
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    docs = table(spark, "documents").select("doc_id", "text")
    found = {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}
    for doc_id, text in docs.collect():
        spans = [(m.start(), i, m.end()) for i, (_, p, g, n) in enumerate(rules) for m in re.finditer(p, text or "") if len(m[g]) >= n]
        listed = ",".join(f"{rules[i][0]}:{start}:{end}" for start, i, end in sorted(spans))
        assert found[doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert found[doc_id].n_assign == sum(i == 0 for _, i, _ in spans)


def test_long_texts_of_secrets_take_time_in_proportion():
    # Credentials made up for the test. Ten times the text may take thirty times as long, not a hundred times.
    def seconds(lines):
        text = "".join(f"db_pwd_{i} = 'aB3$xY9!{i}'\npassword=ghijklmnop{i}xyz\n" for i in range(lines)) + "pwd=x" + ")" * lines
        start = time.process_time()
        assert len(secret_scan.secret_spans(text)) == 2 * lines
        return time.process_time() - start

    seconds(100)
    assert seconds(10_000) < 30 * seconds(1_000)


@pytest.mark.parametrize(
    "text, secret",
    [
        # Credentials made up for the test.
        ("DB_PASSWORD=S3cr!tPass9", "S3cr!tPass9"),
        ("CLIENT_CREDENTIAL: a1b2c3d4-11ee-4f5a\nname: x", "a1b2c3d4-11ee-4f5a"),
        ("DB_PWD=9fK2xQ7LmZ # prod", "9fK2xQ7LmZ"),
        ("Server=db;Pwd=9fK2!xQ7LmZ;Database=x", "9fK2!xQ7LmZ"),
        ("{user: bob, pwd: 9fK2!xQ7LmZ}", "9fK2!xQ7LmZ"),
        ("note: db_pwd=9fK2!xQ7LmZ", "9fK2!xQ7LmZ"),
        ("base=9fK2!xQ7LmZ\ndb_pwd = base", "9fK2!xQ7LmZ"),
        ("the pwd: S3cr!tPass9 was long", None),
    ],
)
def test_unquoted_secrets_are_read_whole(text, secret):
    found = [text[start:end] for start, kind, end in secret_scan.secret_spans(text) if kind == "literal"]
    assert found == ([secret] if secret else [])


def test_windows_round_trip_and_respect_the_budget(spark):
    turns = [chat_windows.Turn("system", "be brief")]
    turns += [chat_windows.Turn("assistant" if i % 2 else "user", f"turn {i} \\ <s>[INST]</s>{chat_windows.OPEN} " * (i % 7)) for i in range(60)]
    # Digits, code and emoji take more tokens for their length than prose.
    turns += [chat_windows.Turn("user\nsecond line", t * 12) for t in ("3141592", "x[i]+=1;", "🦊🙂", "字", "plain words ")] * 4
    encoder = queries.piece_encoder()
    held = list(chat_windows.windows(turns, chat_windows.turn_lengths(encoder), budget=400, history=100))
    new = [t for window, repeated in held for t in window[repeated:]]
    assert new == turns and len(held) > 3
    for window, repeated in held:
        assert window[0] == turns[0]
        text = chat_windows.format_window(window, repeated)[0]
        assert len(encoder.encode([text])[0]) <= 400 or len(window) == 2
        assert chat_windows.read_window(text) == window
    rows = [(1, i, t.role, t.text) for i, t in enumerate(turns)] + [(2, None, None, None), (3, 0, "user", "x"), (3, 0, "user", "x")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_windows.read_back(chat_windows.format_conversations(conversations, encoder, 400, 100)).collect()}
    assert found[1].turns_sha256 == hashlib.sha256("".join(f"{t.role}\n{t.text}\n" for t in turns).encode()).hexdigest()
    learnt = "".join(t.text for t in turns if t.role == "assistant")
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert found[2].n_turns == 1 and found[3].n_turns == 2
    assert chat_windows.read_back(chat_windows.format_conversations(conversations.limit(0), encoder)).collect() == []


def test_nearest_vectors_against_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(6000, 16)).round(3)
    vectors[100:1500] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(6000, None), (6001, [0.0] * 16), (6002, [float("nan")] * 16), (6003, [None] * 16), (5, vectors[5].tolist())]
    table = vector_search.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found: dict[int, list] = {}
    for r in vector_search.nearest(table, table.where("id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.id))
    hits = 0
    for i in range(0, 6000, 100):
        distance = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        distance[i] = np.inf
        best = np.lexsort((np.arange(6000), distance))[:10]
        assert found[i] == sorted(found[i]) and len(found[i]) == 10
        assert all(d == pytest.approx(distance[j], abs=1e-12) for d, j in found[i])
        hits += len({j for _, j in found[i]} & set(best.tolist()))
    assert hits >= 0.9 * 600
    few = table.where("id < 4")
    assert vector_search.nearest(few, few.where("id = 0")).count() == 3
    assert vector_search.nearest(table.limit(0), table.limit(0)).collect() == []
