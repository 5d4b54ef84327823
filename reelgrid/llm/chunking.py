"""Content-defined cuts: places in a text that depend only on the bytes just before them."""

from __future__ import annotations

from functools import cache

import numpy as np

from reelgrid.llm.text import mix64

#: The hash that decides on a cut covers this many bytes before it.
WINDOW = 16


@cache
def _gear() -> np.ndarray:
    return (mix64(np.arange(256, dtype=np.uint64) + np.uint64(0x1234567)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash ``h = 2 h + gear[byte]`` after every byte, modulo 2**32.

    Only the last 16 bytes count. They are summed by doubling: windows of 1, 2, 4 and 8 bytes give those of
    twice the length.
    """
    h = _gear()[data]
    width = 1
    while width < WINDOW:
        longer = h.copy()
        longer[width:] += h[:-width] << np.uint32(width)
        h, width = longer, 2 * width
    return h


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    least, have = h, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def least_cuts(data: np.ndarray, at: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut where the gear hash is the least within ``reach`` bytes on both sides.

    Chunks are then about ``2 * reach`` bytes long and seldom much longer. Of equal hashes the first counts,
    so a long run of one byte is not cut. Texts end chunks, and a cut depends on bytes of its own text only.
    Returns the chunks' starts and ends.
    """
    edges = [at[:-1][at[:-1] < at[1:]]]
    if len(data) > 2 * reach + 1:
        h = gear_hashes(data)
        around, middle = _least(h, reach), h[reach : len(h) - reach]
        cuts = np.flatnonzero((middle < around[: len(middle)]) & (middle <= around[reach + 1 :])) + reach + 1
        text = np.searchsorted(at, cuts, side="right") - 1
        edges.append(cuts[(cuts - at[text] >= WINDOW + reach) & (cuts + reach <= at[text + 1])])
    starts = np.unique(np.concatenate(edges))
    return starts, np.append(starts[1:], len(data))
