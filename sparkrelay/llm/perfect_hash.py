"""A minimal perfect hash: every key of a fixed set has a number of its own, from 0, without gaps.

Keys are hashed into a bit array twice their number.  Bits that one key alone
reaches are set; the other keys go on to the next, smaller array.  A key's number
is the count of set bits before its own.  That takes about 4 bits a key.
"""

from __future__ import annotations

import numpy as np

from .textbytes import mixed


def _place(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Where keys fall in the array of a level; each level has a hash function of its own."""
    own = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mixed(keys.astype(np.uint64) ^ own) % np.uint64(bits)).astype(np.int64)


class PerfectHash:
    """Built from ``levels`` (bits of each array) and ``words`` (all arrays, 64 bits a word)."""

    def __init__(self, levels: np.ndarray, words: np.ndarray):
        self.levels, self.words = levels, words
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.size = int(self._before[-1])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct integer ``keys``."""
        levels, words = [], []
        while len(keys):
            bits = 64 * -(-2 * len(keys) // 64)
            at = _place(keys, len(levels), bits)
            alone = np.bincount(at, minlength=bits) == 1
            levels.append(bits)
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(np.array(levels, np.int64), np.concatenate(words) if words else np.zeros(0, np.uint64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or any number, for keys outside the set."""
        out, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, bits in enumerate(self.levels.tolist()):
            at = _place(keys[left], level, bits) + base
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = self._before[at[hit] >> 6] + below[hit]
            left, base = left[~hit], base + bits
        return out
