"""Hashes of byte strings inside texts, and the places that all occurrences of a repeated string agree on."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: Length of the strings among which each window chooses its anchor.
GRAM = 32


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64, for i up to ``size``."""
    up = np.full(size + 1, BASE, np.uint64)
    down = np.full(size + 1, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, out=up), np.cumprod(down, out=down)


class StringHashes:
    """64-bit hashes of any strings within ``data``, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(1 << max(len(data), 1 << 19).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """The hashes of ``data[start:end]``."""
        found = (self.sums[ends] - self.sums[starts]) * self.down[: len(self.sums)][starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ found >> np.uint64(32)


def anchored_runs(
    hashes: StringHashes, offsets: np.ndarray, width: int, gram: int = GRAM
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``width`` items that share their anchor, inside the texts between ``offsets``.

    A window's anchor is the first of its strings of ``gram`` items with the smallest hash, so
    equal windows have equal anchors at equal places, whatever surrounds them.  Returns the
    first and last start of the windows of each run, and the anchors' places.
    """
    size = int(offsets[-1])
    if size < width:
        return (np.zeros(0, np.int64),) * 3
    bits = np.uint64(size.bit_length())
    least = hashes.of(slice(0, size - gram + 1), slice(gram, size + 1)) >> bits << bits
    least |= np.arange(len(least), dtype=np.uint64)
    reach, grams = 1, width - gram + 1
    while reach < grams:
        step = min(reach, grams - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    inside = np.ones(len(anchor), bool)
    for end in offsets[1:-1]:
        inside[max(end - width + 1, 0) : end] = False
    change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change, [len(anchor)]]) - 1
    kept = inside[first]
    return first[kept], last[kept], anchor[first[kept]]
