"""Words of whole Arrow columns as numpy arrays, without a Python object per word.

A text column is one buffer of UTF-8 bytes plus offsets.  Word boundaries come
from a byte table, and a word's hash from prefix sums of ``T[byte] * P**i``
(modulo 2**64): the difference of two prefixes, shifted back by ``P**-start``,
depends on the word's bytes alone.  The same prefixes give the hash of any
leading part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: ASCII white space: space and the control characters 9 to 13.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    b = np.arange(256)
    if lower:
        b = np.where((b >= 65) & (b <= 90), b + 32, b)
    return mixed((b + 1).astype(np.uint64))


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    have = _powers[kind]
    if len(have) < n:
        step = np.full(max(n, 1 << 16), _BASE if kind == "up" else _INVERSE, np.uint64)
        step[0] = 1
        have = _powers[kind] = np.multiply.accumulate(step)
    return have[:n]


def text_blocks(column: pa.Array, most: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of runs of rows of about ``most`` bytes.

    A text longer than that is a run of its own; null counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    n = len(column)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    a = 0
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
        yield a, b, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        a = b


class Words:
    """Words of a run of texts: ``start``, ``end`` (bytes), ``first`` (each text's first word) and hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = WHITE_SPACE, lower: bool = True):
        inside = ~apart[data]
        opens, closes = inside.copy(), inside.copy()
        if len(data):
            opens[1:] &= ~inside[:-1]
            closes[:-1] &= ~inside[1:]
            cut = offsets[1:-1]
            cut = cut[(cut > 0) & (cut < len(data))]
            opens[cut] = inside[cut]
            closes[cut - 1] = inside[cut - 1]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.per_text = np.diff(self.first)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[lower][data] * _power("up", len(data)), out=self._sums[1:])
        self._back = _power("down", len(data) + 1)[self.start]

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``length`` bytes (the whole word if shorter)."""
        end = self.end if length is None else np.minimum(self.end, self.start + length)
        return mixed((self._sums[end] - self._sums[self.start]) * self._back + (end - self.start).astype(np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the offsets of each text's runs, repeats included.

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    w, first, n = words.hashes(), words.first, words.per_text
    runs = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    at = np.concatenate([[0], np.cumsum(runs)])
    if not at[-1]:
        return np.zeros(0, np.uint64), at
    begin = np.repeat(first[:-1] - at[:-1], runs) + np.arange(at[-1])
    stop = np.repeat(first[1:], runs)
    out = np.zeros(at[-1], np.uint64)
    for k in range(size):
        here = begin + k
        word = w[np.minimum(here, len(w) - 1)]
        out = out * _BASE + np.where(here < stop, word, np.uint64(0))
    return mixed(out), at


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))
