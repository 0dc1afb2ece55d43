"""Packs tokenised documents into as few training sequences as possible.

Only lengths decide how pieces share sequences, and a length is at most the
capacity.  So the tasks cut documents into pieces and count the lengths, the
driver plans the sequences from these counts (a table as small as the capacity,
whatever the corpus), and a join gives every piece its place.

The plan treats large items first: a sequence holds at most two pieces of over a
third of its capacity, so these are matched greedily, the longest with the
longest that still fits.  Shorter pieces then go, longest first, where they leave
the smallest gap.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.llm.arrays import blocks
from timeledger.llm.shipping import map_arrow
from timeledger.llm.word_pieces import with_end, word_pieces
from timeledger.sources.sinks import write_and_reload

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, in_task long"
PLACES = "length int, first long, pieces long, stacked long, sequence long, place long"


class Plan:
    """Which pieces of each length share a sequence, for whole runs of equal sequences at once."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.placed: dict[int, int] = defaultdict(int)
        self.rows: list[tuple[int, int, int, int, int, int]] = []
        self.gaps: list[int] = []  # sorted
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: first sequence, how many

    def put(self, length: int, pieces: int, stacked: int, sequence: int, place: int) -> None:
        """The next ``pieces`` of this length: ``stacked`` in each sequence from ``sequence`` on."""
        self.rows.append((length, self.placed[length], pieces, stacked, sequence, place))
        self.placed[length] += pieces

    def leave(self, gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if not self.runs[gap]:
                insort(self.gaps, gap)
            self.runs[gap].append((sequence, count))

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def match_large(self, counts: dict[int, int]) -> None:
        left = {length: n for length, n in counts.items() if 3 * length > self.capacity}
        lengths = sorted(left)
        while lengths:
            long = lengths[-1]
            fits = bisect_right(lengths, self.capacity - long)
            if not fits:
                first = self.open(left[long])
                self.put(long, left[long], 1, first, 0)
                self.leave(self.capacity - long, first, left[long])
                left[long] = 0
            elif (mate := lengths[fits - 1]) == long and left[long] > 1:
                pairs = left[long] // 2
                first = self.open(pairs)
                self.put(long, 2 * pairs, 2, first, 0)
                self.leave(self.capacity - 2 * long, first, pairs)
                left[long] -= 2 * pairs
            elif mate == long and fits == 1:
                first = self.open(1)
                self.put(long, 1, 1, first, 0)
                self.leave(self.capacity - long, first, 1)
                left[long] = 0
            else:
                mate = lengths[fits - 2] if mate == long else mate
                pairs = min(left[long], left[mate])
                first = self.open(pairs)
                self.put(long, pairs, 1, first, 0)
                self.put(mate, pairs, 1, first, long)
                self.leave(self.capacity - long - mate, first, pairs)
                left[long] -= pairs
                left[mate] -= pairs
                if not left[mate]:
                    lengths.remove(mate)
            if not left[long]:
                lengths.remove(long)

    def fill_gaps(self, length: int, pieces: int) -> None:
        while pieces:
            at = bisect_left(self.gaps, length)
            if at == len(self.gaps):
                gap, each = self.capacity, self.capacity // length
                count = -(-pieces // each)
                sequence = self.open(count)
            else:
                gap = self.gaps[at]
                each = gap // length
                sequence, count = self.runs[gap].pop()
                if not self.runs[gap]:
                    self.gaps.pop(at)
            full = min(count, pieces // each)
            if full:
                self.put(length, full * each, each, sequence, self.capacity - gap)
                self.leave(gap - each * length, sequence, full)
                pieces -= full * each
            if full < count and pieces:  # the last of them, in one more sequence
                self.put(length, pieces, pieces, sequence + full, self.capacity - gap)
                self.leave(gap - pieces * length, sequence + full, 1)
                full, pieces = full + 1, 0
            self.leave(gap, sequence + full, count - full)


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """A plan for ``counts[length]`` pieces of each length."""
    plan = Plan(capacity)
    plan.match_large(counts)
    for length in sorted(counts, reverse=True):
        if 3 * length <= capacity:
            plan.fill_gaps(length, counts[length])
    return plan


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece, numbered within its task and length; ``docs`` needs ``doc_id`` and ``text``."""

    def cut(batches):
        encoder, task, seen = word_pieces(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows, data, offsets in blocks(batch.column("text")):
                ids, ends = with_end(*encoder.encode(data, offsets), end_id)
                sizes = np.diff(ends)
                each = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), each)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(ends[doc] + start, length, strict=True)]
                in_task = np.empty(len(doc), np.int64)
                order = np.argsort(length, kind="stable")
                found, first, times = np.unique(length[order], return_index=True, return_counts=True)
                in_task[order] = np.arange(len(doc)) - np.repeat(first - seen[found], times)
                seen[found] += times
                columns = [
                    batch.column("doc_id")[rows].take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int32()),
                    pa.array(crc, pa.int64()),
                    pa.array(np.full(len(doc), task), pa.int32()),
                    pa.array(in_task),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(texts, cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Give every document a place in sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; only those longer than the
    capacity are cut, into full pieces and a rest.  Returns per piece: doc_id,
    piece (from 0), start (tokens of the document before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit integers), sequence_id and
    offset (its place there; sequences have no gaps).  A null or empty text is a
    piece of one token, repeated rows are packed one by one, other columns are
    left out, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = write_and_reload(spark, cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    by_length = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(plan_sequences(by_length, capacity).rows, PLACES)
    rank = F.col("before") + F.col("in_task") - F.col("first")
    return (
        pieces.join(before, ["length", "task"])
        .join(F.broadcast(places), "length")  # as many rows as lengths share sequences
        .where((rank >= 0) & (rank < F.col("pieces")))
        .select(
            "doc_id",
            "piece",
            "start",
            F.col("length").cast("long").alias("length"),
            "ids_crc32",
            (F.col("sequence") + F.floor(rank / F.col("stacked"))).cast("long").alias("sequence_id"),
            (F.col("place") + rank % F.col("stacked") * F.col("length")).cast("long").alias("offset"),
        )
    )
