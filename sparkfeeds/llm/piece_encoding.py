"""SentencePiece encoding that maps every piece back to the bytes it came from.

A model rewrites a text before it splits it: its compiled character map replaces the
longest matching prefix again and again, white space may be joined, and a space may be put
in front. ``CharacterMap`` applies those rules and records for every byte of the result
where it came from; piece lengths then give each piece's span in the original text.
"""

from __future__ import annotations

import hashlib
import re
from itertools import accumulate, dropwhile

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from sparkfeeds.llm import text_batches as tb

#: How models write a space inside pieces.
MARK = "▁".encode()

_UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 2, 3, 4, 6


class CharacterMap:
    """Normalisation rules of a model, with the source position of every byte they write.

    The compiled map is a length, a double-array trie of 32-bit units and the replacement
    strings, each closed by a zero byte. A trie unit holds a label (low 8 bits), a flag for
    "a key ends here" (bit 8) and the distance to its children (bits 10 and up, times 256
    if bit 9 is set); a key's value is the position of its replacement.
    """

    def __init__(self, proto):
        spec = proto.normalizer_spec
        blob = spec.precompiled_charsmap
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.replacements = blob[4 + size :]
        # A model adds a space in front of the text, or behind it if its pieces end with spaces.
        suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.space_before, self.space_after = spec.add_dummy_prefix and not suffix, spec.add_dummy_prefix and suffix
        # Pieces that a user defined are never rewritten; the longest one at a position counts.
        kept = sorted((p.piece.encode() for p in proto.pieces if p.type == _USER_DEFINED), key=len, reverse=True)
        self.kept = re.compile(b"|".join(map(re.escape, kept))) if kept else None
        self.join_spaces = spec.remove_extra_whitespaces
        self.space = MARK if spec.escape_whitespaces else b" "

    @property
    def keeps_text(self) -> bool:
        """True if all that changes is how spaces are written."""
        return not self.units and not self.join_spaces

    def _longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest key at a position and its replacement; else one character as it is."""
        if self.kept and (found := self.kept.match(text, at)):
            return len(found[0]), found[0]
        best = (0, b"")
        if self.units:
            unit = self.units[0]
            node = (unit >> 10) << ((unit & 512) >> 6)
            for end in range(at, len(text)):
                byte = text[end]
                node ^= byte
                unit = self.units[node] if node < len(self.units) else 0
                if unit & 0x800000FF != byte:
                    break
                node ^= (unit >> 10) << ((unit & 512) >> 6)
                if unit >> 8 & 1:
                    value = self.units[node] & 0x7FFFFFFF
                    best = (end + 1 - at, self.replacements[value : self.replacements.index(b"\0", value)])
        if best[0]:
            return best
        lead = text[at]
        length = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return length, text[at : at + length]

    def normalise(self, text: bytes) -> tuple[bytes, list[int]]:
        """The rewritten text, and for each of its bytes (and its end) the source position."""
        steps, at = [], 0
        while at < len(text):
            length, written = self._longest(text, at)
            steps.append((at, written))
            at += length
        if self.join_spaces:
            steps = list(dropwhile(lambda step: not step[1].strip(b" "), steps))
        out, source = bytearray(), []
        if steps and self.space_before:
            out += self.space
            source += [steps[0][0]] * len(self.space)
        after_space = self.join_spaces
        for at, written in steps:
            if after_space:
                written = written.lstrip(b" ")
            for byte in written:
                piece = self.space if byte == 0x20 else bytes([byte])
                out += piece
                source += [at] * len(piece)
            if written:
                after_space = self.join_spaces and written.endswith(b" ")
        end = len(text)
        while self.join_spaces and out.endswith(self.space) and len(out) > 0:
            end = source[len(out) - len(self.space)]
            del out[-len(self.space) :], source[-len(self.space) :]
        if steps and self.space_after:
            out += self.space
            source += [end] * len(self.space)
        return bytes(out), [*source, end]


class PieceEncoder:
    """A model with its character map. Travels to workers as the model's bytes."""

    def __init__(self, model: bytes):
        self.model = model
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.map = CharacterMap(proto)
        kinds = [p.type for p in proto.pieces]
        self.silent = np.array([k == _CONTROL for k in kinds])
        self.varies = np.array([k == _UNKNOWN for k in kinds])
        # Bytes of the original that a piece covers if all that changed is how spaces are written.
        self.width = np.array(
            [
                1 if p.type == _BYTE else 0 if p.type == _CONTROL else len(p.piece.encode().replace(MARK, b" "))
                for p in proto.pieces
            ]
        )

    def __reduce__(self):
        return _encoder, (self.model,)

    def encode(self, texts: list[str], begin: bool = True, end: bool = True) -> list[list[int]]:
        """Token ids of each text, with the begin and end ids if asked for."""
        return self.processor.encode(texts, add_bos=begin, add_eos=end, num_threads=1)

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte in ``text`` of each piece that ``encode`` gave for it.

        Begin and end ids cover nothing. Where one source character became several pieces
        (byte pieces of a rewritten character), each of them covers what they share.
        """
        raw, ids = text.encode(), np.array(ids, np.int64)
        if self.map.keeps_text and not self.varies[ids].any() and MARK not in raw:
            ends = np.cumsum(self.width[ids])
            if raw and self.map.space_before:
                ends = np.maximum(ends - 1, 0)
            ends = np.minimum(ends, len(raw))
            return np.concatenate([[0], ends[:-1]]), ends
        written, source = self.map.normalise(raw)
        covered = ~self.silent[ids]
        lengths = np.zeros(len(ids), np.int64)
        surfaces = self.processor.encode(text, out_type=str)
        bytes_only = self.width[ids[covered]] == 1
        lengths[covered] = [
            1 if single and s.startswith("<0x") else len(s.encode()) for s, single in zip(surfaces, bytes_only)
        ]
        ends = np.array(list(accumulate(lengths.tolist())), np.int64)
        if len(ends) and ends[-1] != len(written):
            raise ValueError("the pieces do not add up to the normalised text")
        source = np.array(source)
        return source[ends - lengths], source[ends]

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


_encoders: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """A worker loads a model once."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def load(path: str) -> PieceEncoder:
    """The model in a file that the driver can read."""
    with open(path, "rb") as file:
        return PieceEncoder(file.read())


def _slices(batch: pa.RecordBatch, at: int):
    """Parts of a batch with a bounded amount of text."""
    low = 0
    for _, offsets in tb.pieces(batch.column(at)):
        part = batch.slice(low, len(offsets) - 1)
        low += len(offsets) - 1
        yield part, tb.text_column(part.column(at)).to_pylist()


def encode_documents(docs: DataFrame, encoder: PieceEncoder) -> DataFrame:
    """(doc_id, ids, starts, ends): token ids of every whole text and the bytes each covers.

    Begin and end ids are included. NULL and empty texts have those two only. Other columns
    are ignored; repeated rows are encoded each.
    """

    def run(batches):
        for batch in batches:
            for part, texts in _slices(batch, 1):
                ids = encoder.encode(texts)
                spans = [encoder.spans(t, i) for t, i in zip(texts, ids)]
                bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                flat = [
                    np.concatenate([np.asarray(v, np.int32) for v in values])
                    for values in (ids, [s for s, _ in spans], [e for _, e in spans])
                ]
                lists = [pa.ListArray.from_arrays(bounds, pa.array(v, pa.int32())) for v in flat]
                yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"
    )


def encoding_digests(docs: DataFrame, encoder: PieceEncoder, with_ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, n_bytes_covered) of every whole text, and its ids if asked for.

    Fingerprints of what ``encode_documents`` returns and of the text decoded from it, for
    comparing corpora without moving token ids: ids as little-endian 32-bit numbers, the
    decoded text as UTF-8. n_bytes_covered is where the last piece ends.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_bytes_covered", *(["ids"] if with_ids else [])]

    def run(batches):
        for batch in batches:
            for part, texts in _slices(batch, 1):
                rows = []
                for text, ids in zip(texts, encoder.encode(texts)):
                    _, ends = encoder.spans(text, ids)
                    rows.append(
                        (
                            len(ids),
                            hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                            hashlib.sha256(encoder.decode(ids).encode()).hexdigest(),
                            int(ends.max(initial=0)),
                            *([np.array(ids, np.int32)] if with_ids else []),
                        )
                    )
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c) for c in zip(*rows))], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, n_bytes_covered bigint"
        + (", ids array<int>" if with_ids else ""),
    )
