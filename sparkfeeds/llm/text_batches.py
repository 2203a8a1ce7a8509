"""Vectorised work on the texts of an Arrow batch: one byte buffer with row offsets.

Operators that look at every byte of every text run inside ``mapInArrow``. They see a
batch's texts as one array of UTF-8 bytes and work on it with numpy, a few megabytes at a
time, so memory stays bounded by the largest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

PIECE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def text_column(column: pa.Array) -> pa.Array:
    """The column as large strings with nulls read as empty texts."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of consecutive rows, about PIECE_BYTES at a time, never part of a text."""
    column = text_column(column)
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + PIECE_BYTES, "right")) - 1
        high = min(max(high, low + 1), len(column))
        yield data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (n + 1 values)."""
    inside = ~SPACES[data]
    row_starts = offsets[:-1][offsets[:-1] < len(data)]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[row_starts] = inside[row_starts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    before_next = row_starts[row_starts > 0] - 1
    ends[before_next] = inside[before_next]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds`` (n + 1 of them)."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit mixing step, so that sums and products of hashes stay independent."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes wherever they stand.

    One pass of prefix sums serves all spans: the sum of byte codes times powers of an odd
    base between two positions, divided by the power at the start.
    """
    global _powers, _inverse_powers
    if len(_powers) <= len(data):
        count = max(len(data) + 1, PIECE_BYTES)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, _BASE)]), dtype=np.uint64)
        _inverse_powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, inverse)]), dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _inverse_powers[starts] + (ends - starts).astype(np.uint64))


def repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does its row hold it more than once, and is it a repetition.

    Of equal keys in a row all but one count as repetitions.
    """
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    combined = mixed(keys + rows.astype(np.uint64) * _BASE)
    order = np.argsort(combined)
    ordered = combined[order]
    same = ordered[1:] == ordered[:-1]
    again = np.concatenate([[False], same])
    found, repetition = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    found[order] = again | np.concatenate([same, [False]])
    repetition[order] = again
    return found, repetition
