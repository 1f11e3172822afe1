"""A minimal perfect hash: n distinct 64-bit keys to the numbers 0 to n - 1.

Keys that share a bit of a level's table move on to the next level; a key that
has a bit to itself is numbered by the set bits before it. About three bits a
key are stored, and never the keys.
"""

from __future__ import annotations

import numpy as np


def mix64(x: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed, invertible 64-bit hash of ``x`` for each ``seed``."""
    with np.errstate(over="ignore"):
        x = x.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        sizes, words = [], []
        while len(keys):
            size = 64 * (1 + len(keys) * 3 // 128)
            at = mix64(keys, len(sizes)) % np.uint64(size)
            users = np.bincount(at.astype(np.int64), minlength=size)
            sizes.append(size)
            words.append(np.packbits(users == 1, bitorder="little").view("<u8"))
            keys = keys[users[at.astype(np.int64)] > 1]
        return cls(np.array(sizes, np.int64), np.concatenate(words) if words else np.zeros(0, "<u8"))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number. A key never built in gets -1 or any number."""
        found, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = (mix64(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[base + at // 64], (at % 64).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.ranks[base + at // 64] + before)[hit]
            open_, base = open_[~hit], base + size // 64
        return found
