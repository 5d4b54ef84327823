"""A minimal perfect hash over 64-bit keys: n keys get the numbers 0 to n - 1."""

from __future__ import annotations

import numpy as np

from reelgrid.llm.text import mix64


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of bits for distinct ``keys`` (unsigned 64-bit).

    On every level the keys that share their place with no other set its bit and are done; the rest
    go on to the next. About 3 bits a key are set or spent.
    """
    levels = []
    while len(keys):
        size = (len(keys) * 5 // 4 + 8) // 8 * 8
        place = _place(keys, len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little"))
        keys = keys[~alone[place]]
    return levels


class MinimalHash:
    """Looks up keys in the levels that build() made; a key takes a constant number of steps."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ones = np.concatenate([[0], *(np.bitwise_count(x) for x in levels)]).cumsum()
        self.ranks, at = [], 0
        for level in levels:
            self.ranks.append(ones[at : at + len(level)])
            at += len(level)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for a key that was not built in."""
        keys = np.asarray(keys, np.uint64)
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for i, (level, ranks) in enumerate(zip(self.levels, self.ranks)):
            place = _place(keys[open_], i, 8 * len(level))
            byte, bit = level[place >> 3], (place & 7).astype(np.uint8)
            hit = (byte >> bit & 1).astype(bool)
            below = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            out[open_[hit]] = (ranks[place >> 3] + below)[hit]
            open_ = open_[~hit]
        return out
