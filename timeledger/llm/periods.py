"""Finds stretches of words that repeat themselves, such as a phrase typed over and over.

A run is a stretch of words that equals itself when shifted by its period, has room for two
periods at least, and can't be made longer.  Each text is searched on its own, all at once:

- periods under ``SMALL`` show by comparing each word with those just after it;
- for longer ones, each scale picks places by the smallest hash around them, so that equal
  surroundings pick equal places (a string synchronising set); two picked places with equal
  surroundings propose their distance as a period;
- no places are picked where words repeat with a much smaller period.  Two such regions that
  touch propose the periods that bring the one in step with the other.

Every proposal is then extended as far as it holds, by comparing hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.arrays import blocks, spread
from timeledger.llm.shipping import map_arrow
from timeledger.llm.windows import StringHashes
from timeledger.llm.words import Words, covered

#: Periods up to here are found by direct comparison; the first scale starts here.
SMALL = 9
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
BLOCK = 1 << 20
RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


def shared_length(hashes: StringHashes, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words (``room`` at most) are equal from places ``a`` and ``b`` on, or before them."""
    length = np.zeros(len(a), np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step := step >> 1:
        more = np.flatnonzero(length + step <= room)
        long = length[more] + step
        first, second = (a[more] - long, b[more] - long) if back else (a[more], b[more])
        length[more[hashes.of(first, first + long) == hashes.of(second, second + long)]] += step
    return length


def least_around(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of each ``count`` consecutive values."""
    reach = 1
    while reach < count:
        step = min(reach, count - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


class RunFinder:
    """Collects the runs of all texts of a block; runs are rows of start, end and period."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        self.codes, self.offsets = codes, offsets
        self.hashes = StringHashes(codes)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self.runs = np.zeros((0, 3), np.int64)

    def add(self, runs: np.ndarray) -> None:
        """Keep new runs; of several periods of one stretch the smallest."""
        runs = np.concatenate([self.runs, runs[runs[:, 1] - runs[:, 0] >= 2 * runs[:, 2]]])
        runs = runs[np.lexsort(runs.T[::-1])]
        fresh = np.ones(len(runs), bool)
        fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        self.runs = runs[fresh]

    def compare_neighbours(self, period: int) -> None:
        same = np.zeros(max(len(self.codes) - period, 0) + 2, np.int8)
        same[1:-1] = (self.codes[period:] == self.codes[:-period]) & (self.text[period:] == self.text[:-period])
        change = np.diff(same)
        first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        self.add(np.column_stack([first, last + period, np.full(len(first), period)]))

    def extend(self, a: np.ndarray, b: np.ndarray) -> None:
        """Add the runs that places ``a`` and ``b`` of the same texts, one period apart, belong to."""
        pairs = np.unique(np.column_stack([a, b]), axis=0)
        a, b = pairs.T
        left = shared_length(self.hashes, a, b, a - self.offsets[self.text[a]], True)
        right = shared_length(self.hashes, a, b, self.offsets[self.text[b] + 1] - b, False)
        self.add(np.column_stack([a - left, b + right, b - a]))

    def compare_picked(self, scale: int) -> None:
        """Propose periods from 3 to 6 times ``scale``."""
        size = np.diff(self.offsets)
        place = np.flatnonzero(np.repeat(size >= 6 * scale, size))
        if len(place) <= 2 * scale:
            return
        end = len(self.codes)
        name = self.hashes.of(place, np.minimum(place + scale, end))
        start, stop, period = self.runs.T
        dense = (period <= scale // 3) & (stop - start >= scale)
        name[covered(start[dense], stop[dense] - scale + 1, end)[place]] = NONE
        least = least_around(name, scale + 1)
        picked = (least != NONE) & ((least == name[: len(least)]) | (least == name[scale:]))
        picked = place[: len(least)][picked]
        around = self.hashes.of(picked, np.minimum(picked + 2 * scale, end))
        order = np.lexsort([picked, around])
        picked, around = picked[order], around[order]
        found, apart = [], 1
        while apart < len(picked):
            distance = picked[apart:] - picked[:-apart]
            near = (around[apart:] == around[:-apart]) & (distance < 6 * scale)
            if not near.any():
                break
            near = np.flatnonzero(near & (distance >= 3 * scale))
            found.append(np.column_stack([picked[near], picked[near + apart]]))
            apart += 1
        if found:
            a, b = np.concatenate(found).T
            same = self.text[a] == self.text[b]
            self.extend(a[same], b[same])

    def compare_regions(self, least: int, most: int) -> None:
        """Propose multiples of the periods from ``least`` up to ``most``, shifted where two of their regions touch."""
        start, stop, period = self.runs.T
        regions = self.runs[(period >= least) & (period < most) & (stop - start >= 6 * period)]
        regions = regions[np.lexsort([regions[:, 0], regions[:, 2]])]
        touch = (regions[1:, 2] == regions[:-1, 2]) & (regions[1:, 0] <= regions[:-1, 1])
        touch &= self.text[regions[1:, 0]] == self.text[regions[:-1, 0]]
        left, right = regions[:-1][touch], regions[1:][touch]
        if not len(left):
            return
        period = left[:, 2]

        def phase(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The hash of the smallest turn of each region's repeated words, and where it begins."""
            at = spread(first, period)
            turn = self.hashes.of(at, at + np.repeat(period, period))
            begin = np.cumsum(period) - period
            smallest = np.minimum.reduceat(turn, begin)
            hit = np.flatnonzero(turn == np.repeat(smallest, period))
            return smallest, at[hit[np.searchsorted(hit, begin)]]

        (name, here), (other, there) = phase(left[:, 0]), phase(right[:, 0])
        shift = (there - here) % period
        count = np.where(name == other, np.minimum(left[:, 1] - left[:, 0], right[:, 1] - right[:, 0]) // period + 2, 0)
        pair = np.repeat(np.arange(len(left)), count)
        distance = shift[pair] + period[pair] * spread(np.zeros(len(left), np.int64), count)
        a = np.maximum(left[pair, 0], right[pair, 0] - distance)
        fits = (distance > 6 * period[pair]) & (a + distance < right[pair, 1])
        self.extend(a[fits], (a + distance)[fits])

    def search(self) -> np.ndarray:
        for period in range(1, SMALL):
            self.compare_neighbours(period)
        self.compare_regions(1, SMALL)
        scale, longest = SMALL // 3, int(np.diff(self.offsets).max(initial=0))
        while 6 * scale <= longest:
            self.compare_picked(scale)
            self.compare_regions(3 * scale, 6 * scale)
            scale *= 2
        return self.runs


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per row of ``docs``: doc_id, runs (start, length, period; by start, then period) and ``collapsed``.

    Starts count words from 0.  Runs have ``least`` words or more.  ``collapsed`` is the
    text without the words that lie in a run after its first period, with one space between
    words.  Null, empty and short texts have no runs; rows that repeat are searched alike.
    """

    def search(batches):
        for batch in batches:
            for rows, data, offsets in blocks(batch.column("text"), BLOCK):
                words = Words.of(data, offsets)
                finder = RunFinder(words.hashes(), words.offsets)
                start, stop, period = (runs := finder.search())[runs[:, 1] - runs[:, 0] >= least].T
                text = finder.text[start]
                order = np.lexsort([period, start])
                fields = [(start - words.offsets[text])[order], (stop - start)[order], period[order]]
                ends = np.searchsorted(text[order], np.arange(len(words.offsets)))
                found = pa.StructArray.from_arrays([*map(pa.array, fields)], ["start", "length", "period"])
                gone = covered(start + period, stop, len(words.starts))
                columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), words.joined(~gone)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], *columns], ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(texts, search, RUNS)
