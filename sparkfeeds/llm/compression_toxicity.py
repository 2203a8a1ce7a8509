"""Toxicity by compression distance: which of two dictionaries compresses a text's words better.

One zstandard dictionary holds what is typical of toxic text, the other what is common in
ordinary text. Every word of a document is a window: it is compressed with both, and the
number of bytes that the toxic dictionary saves says how much the word resembles toxic
text. A document's score is a calibrated function of how many windows save at least
1, 2, ... bytes.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeeds.llm import text_batches as tb
from sparkfeeds.llm.document_statistics import labelled_sample

#: Most labelled documents the dictionaries and thresholds are learnt from.
MOST_TRAINING_ROWS = 20_000
#: Most entries of each dictionary.
TOXIC_ENTRIES, ORDINARY_ENTRIES = 2000, 1500
#: How far (in standard errors) toxic documents must use an entry more often than others:
#: the values to choose from. A word in three toxic documents only passes the last one.
TYPICAL = (1.7, 2.5, 3.5, 5.0, 7.0)
#: The choice is made on documents that a dictionary has not seen: each part of the labelled
#: ones is judged with dictionaries of the other parts.
PARTS = 3
#: Savings in bytes at which windows are counted.
SAVINGS = np.arange(1, 7)

_WORD = re.compile(r"\w+")
#: Beginnings of words up to these lengths can be entries, so that inflected forms match.
_STARTS = (7, 8, 9, 10)
#: Both dictionaries end with the lead, and every window stands between lead and tail. Then
#: every window pays the fixed cost of a match, and its last bytes can match too: without
#: them the codec stores windows this short as they are.
_LEAD, _TAIL = bytes(range(0xC0, 0xE0)), bytes(range(0xE0, 0xEA))
_PARAMETERS = {
    "window_log": 17,
    "chain_log": 16,
    "hash_log": 15,
    "search_log": 5,
    "min_match": 5,
    "target_length": 32,
    "strategy": zstandard.STRATEGY_LAZY2,
    "write_checksum": False,
    "write_content_size": False,
    "write_dict_id": False,
}
#: Distinct windows whose savings a worker remembers.
_REMEMBERED = 400_000


def _windows(text: str) -> Counter:
    return Counter(_WORD.findall(text.lower()))


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weight: np.ndarray = field(default_factory=lambda: np.zeros(len(SAVINGS) * 2 + 2))

    def __post_init__(self):
        self._saved: dict[str, int] = {}
        self._compressors = None

    def __reduce__(self):
        return _model, (self.toxic, self.ordinary, tuple(self.weight))

    def _lengths(self, words: list[str]) -> list[np.ndarray]:
        """Compressed length of each word with the ordinary and with the toxic dictionary."""
        if self._compressors is None:
            self._compressors = [
                zstandard.ZstdCompressor(
                    compression_params=zstandard.ZstdCompressionParameters(**_PARAMETERS),
                    dict_data=zstandard.ZstdCompressionDict(d + _LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                )
                for d in (self.ordinary, self.toxic)
            ]
        windows = [_LEAD + f" {w} ".encode() + _TAIL for w in words]
        lengths = np.array([len(w) for w in windows], np.uint64)
        spans = np.column_stack([np.cumsum(lengths) - lengths, lengths]).astype(np.uint64)
        held = zstandard.BufferWithSegments(b"".join(windows), spans.tobytes())
        return [
            np.fromiter(map(len, c.multi_compress_to_buffer(held, threads=1)), np.int64, len(words))
            for c in self._compressors
        ]

    def counts(self, texts: list[str]) -> np.ndarray:
        """Per text: windows that save at least each of SAVINGS, and all windows."""
        found = [_windows(t) for t in texts]
        if len(self._saved) > _REMEMBERED:
            self._saved.clear()
        new = list({w for windows in found for w in windows if w not in self._saved})
        if new:
            ordinary, toxic = self._lengths(new)
            self._saved.update(zip(new, np.clip(ordinary - toxic, 0, SAVINGS[-1]).tolist()))
        saved = self._saved
        table = np.zeros((len(texts), SAVINGS[-1] + 1))
        for row, windows in enumerate(found):
            for word, count in windows.items():
                table[row, saved[word]] += count
        above = table[:, ::-1].cumsum(axis=1)[:, ::-1]
        return np.column_stack([above[:, 1:], above[:, 0]])

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(counts) @ self.weight, -700, 700)))


_models: dict[tuple, ToxicityModel] = {}


def _model(toxic: bytes, ordinary: bytes, weight: tuple) -> ToxicityModel:
    """A worker keeps the last models, and with them the savings they have worked out."""
    key = (toxic, ordinary, weight)
    if key not in _models:
        if len(_models) >= PARTS:
            _models.clear()
        _models[key] = ToxicityModel(toxic, ordinary, np.array(weight))
    return _models[key]


def _inputs(counts: np.ndarray) -> np.ndarray:
    above, total = counts[:, :-1], counts[:, -1:]
    return np.hstack([np.log1p(above), np.sqrt(above / np.maximum(total, 1)), np.log1p(total), np.ones_like(total)])


def _entry_counts(sample: DataFrame) -> DataFrame:
    """Documents of the sample with a word or word start, by entry: ordinary and toxic ones.

    Columns n0_k and n1_k leave out part k; with k = PARTS they count the whole sample.
    """

    def run(batches):
        found: dict[tuple[int, int], Counter] = {}
        for batch in batches:
            texts = tb.text_column(batch.column(1)).to_pylist()
            for text, label, part in zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                entries = {""}  # counts the documents
                for word in _windows(text):
                    whole = f" {word} "
                    entries.add(whole)
                    entries.update(whole[:n] for n in _STARTS if n < len(whole))
                found.setdefault((label, part), Counter()).update(entries)
        for (label, part), counts in found.items():
            entries = list(counts)
            for low in range(0, len(entries), 50_000):
                held = entries[low : low + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(held, pa.string()),
                        pa.array([label] * len(held), pa.int32()),
                        pa.array([part] * len(held), pa.int32()),
                        pa.array([counts[e] for e in held], pa.int64()),
                    ],
                    ["entry", "label", "part", "n"],
                )

    def total(label: int, left_out: int):
        counted = (F.col("label") == label) & (F.col("part") != left_out)
        return F.sum(F.when(counted, F.col("n")).otherwise(0)).alias(f"n{label}_{left_out}")

    return (
        sample.mapInArrow(run, "entry string, label int, part int, n bigint")
        .groupBy("entry")
        .agg(*(total(label, part) for part in range(PARTS + 1) for label in (0, 1)))
        .where(f"n0_{PARTS} + n1_{PARTS} >= 3")
    )


def _dictionaries(entries: DataFrame, left_out: int) -> list[tuple[bytes, bytes]]:
    """The toxic and the ordinary dictionary for each value of TYPICAL, learnt without one part."""
    counts = entries.select("entry", F.col(f"n0_{left_out}").alias("n0"), F.col(f"n1_{left_out}").alias("n1"))
    totals = counts.where("entry = ''").first()
    if totals is None or not totals.n0 or not totals.n1:
        return [(b"", b"")] * len(TYPICAL)
    share = (F.col("n0") + F.col("n1")) / F.lit(totals.n0 + totals.n1)
    excess = (F.col("n1") / totals.n1 - F.col("n0") / totals.n0) / F.sqrt(
        share * (1 - share) * (1 / totals.n0 + 1 / totals.n1) + 1e-12
    )
    listed = counts.where("entry != '' and n0 + n1 >= 3").select("entry", "n0", "n1", excess.alias("excess"))
    typical = (
        listed.where(F.col("excess") > min(TYPICAL)).orderBy(F.desc("excess"), "entry").limit(TOXIC_ENTRIES).collect()
    )
    common = (
        listed.where((F.col("excess") < 2) & F.col("entry").endswith(" "))
        .orderBy(F.desc("n0"), "entry")
        .limit(ORDINARY_ENTRIES)
        .collect()
    )
    # The codec looks at the end of a dictionary first, so the strongest entries stand last.
    found = []
    for least in TYPICAL:
        toxic = _without_starts([e for e in typical if e.excess > least])
        ordinary = [e.entry for e in common if e.excess <= least]
        found.append(("".join(reversed(toxic)).encode(), "".join(reversed(ordinary)).encode()))
    return found


def _without_starts(typical: list) -> list[str]:
    """The entries without word starts that are nearly always the same word: they add nothing to it."""
    longest: dict[str, int] = {}
    for e in typical:
        for n in _STARTS:
            if n < len(e.entry):
                longest[e.entry[:n]] = max(longest.get(e.entry[:n], 0), e.n1)
    return [e.entry for e in typical if longest.get(e.entry, -1) < 0.7 * e.n1]


def _calibrated(counts: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the score for these counts and labels, and their logistic loss."""
    x = _inputs(counts)
    weight = np.zeros(x.shape[1])
    weight[-1] = np.log((y.sum() + 0.01) / (len(y) - y.sum() + 0.01))
    ridge = np.full(len(weight), 1.0)
    ridge[-1] = 1e-6
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        gradient = x.T @ (p - y) + ridge * weight
        curvature = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        weight = weight - step / max(1.0, np.abs(step).max() / 4)
    return weight, float(np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ weight)).sum() + (ridge * weight**2).sum() / 2)


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING_ROWS) -> ToxicityModel:
    """Learn dictionaries and thresholds from the ``toxic`` labels of at most ``most`` documents.

    How typical an entry must be is the value of TYPICAL that predicts unseen documents best.
    With no label, or only one class, every document gets the share of toxic labels (0
    without labels) as its score.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part")
    sample = labelled_sample(docs, labels, "toxic", most).select("doc_id", "text", "label", part).persist()
    entries = _entry_counts(sample).persist()
    *partial, whole = (_dictionaries(entries, k) for k in range(PARTS + 1))
    entries.unpersist()
    best, least_loss = None, np.inf
    for n, (toxic, ordinary) in enumerate(whole):
        if not toxic:
            continue
        found = sorted(_counted(sample, [ToxicityModel(*dictionaries[n]) for dictionaries in partial]).collect())
        weight, loss = _calibrated(np.array([r.counts for r in found]), np.array([r.label for r in found], float))
        if loss < least_loss:
            best, least_loss = ToxicityModel(toxic, ordinary, weight), loss
    if best is None:
        shares = sample.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
        best = ToxicityModel(b"", b"")
        best.weight[-1] = np.log((shares.toxic + 0.01) / (shares.n - shares.toxic + 0.01)) if shares.n else -5.0
    sample.unpersist()
    return best


def _counted(sample: DataFrame, models: list[ToxicityModel]) -> DataFrame:
    """Counts of every document of the sample by the model of its part."""

    def run(batches):
        for batch in batches:
            parts = batch.column(3).to_numpy()
            for part, model in enumerate(models):
                rows = batch.filter(pa.array(parts == part))
                counts = _batch_counts(rows.column(1), model)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(2), pa.array(counts.tolist(), pa.list_(pa.float64()))],
                    ["doc_id", "label", "counts"],
                )

    return sample.mapInArrow(run, "doc_id bigint, label int, counts array<double>")


def _batch_counts(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    texts = tb.text_column(column)
    parts = [model.counts(texts.slice(low, 256).to_pylist()) for low in range(0, len(texts), 256)]
    return np.concatenate(parts) if parts else np.zeros((0, len(SAVINGS) + 1))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, toxicity) of every whole text; 0 to 1, higher is more likely toxic.

    NULL and empty texts have no windows and get the score of a text in which nothing
    resembles toxic text. Other columns are ignored; repeated rows are scored each.
    """

    def run(batches):
        for batch in batches:
            scores = model.score(_batch_counts(batch.column(1), model))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "toxicity"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, toxicity double"
    )
