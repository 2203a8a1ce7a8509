"""Token counts of whole texts without encoding most of their words.

In a model whose pieces hold spaces only in front, no merge crosses the start of a word, so a
text is a sequence of independent words, each with the spaces before it. ``TokenCounter``
proves once, by encoding every vocabulary string alone, which words are a single token. Those
are counted by lookup; only the remaining words are merged by the library, and repeated ones
are remembered up to a fixed amount of text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from sparkfeeds.llm import text_batches as tb

_WORD = re.compile(" *[^ ]+| +")
_WORD_START = re.compile("(?<=[^ ]) ")
_USER_DEFINED = 4

#: Characters whose words are looked up together.
PART_CHARACTERS = 1 << 20
#: Characters of merged words that a worker remembers before it starts anew.
MOST_REMEMBERED = 4 << 20


class TokenCounter:
    """Counts a model's tokens. Travels to workers as the model's bytes and its proven words."""

    def __init__(self, model: bytes, single: frozenset[str] | None = None):
        self.model = model
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.single = self._single_tokens() if single is None else single
        #: Token counts by word: the proven ones and those merged so far, with the latter's characters.
        self.merged, self.merged_size = dict.fromkeys(self.single or (), 1), 0

    def __reduce__(self):
        return TokenCounter, (self.model, self.single)

    def _single_tokens(self) -> frozenset[str] | None:
        """Words, with their leading spaces, that the model encodes as one token.

        None if words of this model aren't independent: it rewrites texts, has pieces that
        match before any merge, or pieces that go on into the next word.
        """
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model)
        rules = proto.normalizer_spec
        independent = (
            proto.trainer_spec.model_type == proto.trainer_spec.BPE
            and rules.add_dummy_prefix
            and rules.escape_whitespaces
            and not (rules.precompiled_charsmap or rules.remove_extra_whitespaces)
            and not proto.trainer_spec.treat_whitespace_as_suffix
            and any(p.piece == "▁" for p in proto.pieces)
            and not any(p.type == _USER_DEFINED or re.search("[^▁]▁", p.piece) for p in proto.pieces)
        )
        if not independent:
            return None
        words = [p.piece.replace("▁", " ") for p in proto.pieces if p.piece.startswith("▁")]
        # A lone space can't be encoded alone, as the model adds none to an empty text. It is a piece.
        return frozenset(w for w, ids in zip(words, self._merged(words)) if len(ids) == 1 or w == " ")

    def _merged(self, words: list[str]) -> list[list[int]]:
        """Tokens of words that begin with a space, which the model itself puts in front of a text."""
        return self.processor.encode([w[1:] for w in words], num_threads=1)

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each whole text, without begin and end."""
        if self.single is None:
            return np.array([len(ids) for ids in self.processor.encode(texts, num_threads=1)], np.int64)
        totals = np.zeros(len(texts), np.int64)
        group, size = [], 0
        for row, text in enumerate(texts):
            for part in _parts(" " + text.replace("▁", " ")) if text else ():
                group.append((row, _WORD.findall(part)))
                size += len(part)
                if size >= PART_CHARACTERS:
                    self._add(totals, group)
                    group, size = [], 0
        self._add(totals, group)
        return totals

    def _add(self, totals: np.ndarray, group: list[tuple[int, list[str]]]) -> None:
        """Add the tokens of some texts' words to the texts' totals."""
        if self.merged_size > MOST_REMEMBERED:
            self.merged, self.merged_size = dict.fromkeys(self.single, 1), 0
        new = list({w for _, words in group for w in words if w not in self.merged})
        self.merged.update(zip(new, map(len, self._merged(new))))
        self.merged_size += sum(map(len, new))
        for row, words in group:
            totals[row] += sum(map(self.merged.__getitem__, words))


def _parts(text: str, size: int = PART_CHARACTERS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut only where a word starts."""
    low = 0
    while low < len(text):
        cut = _WORD_START.search(text, low + size)
        high = cut.start() if cut else len(text)
        yield text[low:high]
        low = high


def load(path: str) -> TokenCounter:
    """The counter of a model in a file that the driver can read."""
    with open(path, "rb") as file:
        return TokenCounter(file.read())


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text.

    NULL and empty texts have 0 of both. Repeated rows are counted each; other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            texts = tb.text_column(batch.column(1))
            low = 0
            for _, offsets in tb.pieces(texts):
                part = texts.slice(low, len(offsets) - 1)
                columns = [
                    batch.column(0).slice(low, len(part)),
                    pa.array(np.diff(offsets)),
                    pa.array(counter.count(part.to_pylist())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])
                low += len(part)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
