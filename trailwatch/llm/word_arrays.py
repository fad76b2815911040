"""Words and word windows of many texts at once, as NumPy arrays.

Splitting and hashing run over the bytes of a whole Arrow text column, so their cost is a
few array passes per byte and not a Python call per word. Equal words always have equal
64-bit hashes, on every machine and in every batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text taken through the arrays at once; a longer document is taken alone. Each byte
# needs dozens in arrays, which a Python worker keeps for its next task.
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_WINDOW_BASE = 0xC2B2AE3D27D4EB4F

#: Bytes between words: space and \t \n \v \f \r.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Every ASCII character but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so unequal values stay unequal)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES_FOLDED = _BYTE_VALUES.copy()
_BYTE_VALUES_FOLDED[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(-(-n // SLICE_BYTES) * SLICE_BYTES + 1, base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= 8 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def _spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash of each values[start:end], from one running sum."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(base, n), out=sums[1:])
    inverse = _power_table(pow(base, -1, 1 << 64), n + 1)
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of consecutive texts; text i has the words first[i] to first[i + 1]."""

    data: np.ndarray    # bytes of the texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words within one text."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        text = self.text_of_word()
        at = np.flatnonzero(text[: n - size + 1] == text[size - 1:])
        return at, _spans_hash(self.hashes, at, at + size, _WINDOW_BASE)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and where each value starts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``limit`` bytes each, or a single text."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high
        low = high


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE,
               fold_case: bool = False) -> Words:
    """Split texts at the bytes marked in ``between``. With ``fold_case``, A-Z hash as a-z."""
    inside = ~between[data]
    begins, lasts = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    lasts[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    lasts[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(lasts) + 1
    values = (_BYTE_VALUES_FOLDED if fold_case else _BYTE_VALUES)[data]
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _spans_hash(values, starts, ends, _BASE))


def words_by_slice(column: pa.Array, between: np.ndarray = WHITE_SPACE,
                   fold_case: bool = False, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Words of a text column, a slice of texts (low, high) at a time."""
    data, offsets = column_bytes(column)
    for low, high in slices(offsets, limit):
        part = offsets[low: high + 1]
        yield low, high, find_words(data[part[0]: part[-1]], part - part[0], between, fold_case)
