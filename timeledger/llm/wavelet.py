"""Token ids of a corpus in compressed files that answer questions without being unpacked.

Documents are dealt into ranges of ``doc_id``; each range is cut into shards of
whole documents, and a shard holds its tokens as a wavelet matrix: one plane of
bits for each bit of an id, from the highest on, where each plane is ordered by
the bits before it.  Counting set bits before a place (rank) and finding the n-th
one (select) then give any token, how often an id occurs before a place, and where
it occurs.  A shard is one row of a Parquet table, so Spark's writers and readers
carry it to any store.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeledger.llm.arrays import blocks
from timeledger.llm.shipping import map_arrow
from timeledger.llm.word_pieces import with_end, word_pieces

SHARDS = "range int, shard int, first long, tokens long, doc_ids array<long>, ends array<long>, planes array<binary>"
TOKENS = "doc_id long, range int, in_range long, n_tokens long, ids binary"
#: Places that one numpy step looks up.
SELECTED = 1 << 16


@dataclass
class WaveletMatrix:
    """A sequence of unsigned integers as bit planes, the highest bit first."""

    size: int
    planes: list[np.ndarray]  # packed bits, padded to whole 64-bit words

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        if len(ids) and int(ids.max()) >> bits:
            raise ValueError(f"{ids.max()} does not fit in {bits} bits")
        rest = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for level in reversed(range(bits)):
            bit = (rest >> level & 1).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % 8)))
            rest = np.concatenate([rest[~bit], rest[bit]])
        return cls(len(ids), planes)

    def __post_init__(self):
        words = [np.bitwise_count(p.view(np.uint64)) for p in self.planes]
        self.before = [np.concatenate([[0], np.cumsum(w, dtype=np.int64)]) for w in words]
        self.zeros = [self.size - int(b[-1]) for b in self.before]

    def _rank(self, level: int, place: int) -> int:
        """Set bits of a plane before ``place``."""
        word, rest = divmod(place, 64)
        inside = self.planes[level][8 * word : 8 * word + 8].view(np.uint64) if rest else np.zeros(1, np.uint64)
        return int(self.before[level][word]) + (int(inside[0]) & (1 << rest) - 1).bit_count()

    def _select(self, level: int, bit: int, n: np.ndarray) -> np.ndarray:
        """The places of the n-th (from 0) bits of this value in a plane."""
        before = self.before[level] if bit else np.arange(len(self.before[level])) * 64 - self.before[level]
        word = np.searchsorted(before, n, "right") - 1
        found = np.unpackbits(self.planes[level].reshape(-1, 8)[word], axis=1, bitorder="little") == bit
        nth = np.cumsum(found, axis=1, dtype=np.uint8) == (n - before[word] + 1)[:, None]
        return 64 * word + nth.argmax(axis=1)

    def _steps(self, value: int) -> list[int]:
        return [value >> level & 1 for level in reversed(range(len(self.planes)))]

    def access(self, place: int) -> int:
        """The value at a place."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[place // 8]) >> place % 8 & 1, self._rank(level, place)
            value, place = value << 1 | bit, self.zeros[level] + ones if bit else place - ones
        return value

    def _span(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie under the last plane."""
        if value >> len(self.planes):
            return 0, 0
        start = 0
        for level, bit in enumerate(self._steps(value)):
            ones = self._rank(level, start), self._rank(level, end)
            start, end = (self.zeros[level] + n if bit else at - n for at, n in zip((start, end), ones, strict=True))
        return start, end

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs before ``end``."""
        start, end = self._span(value, end)
        return end - start

    def select(self, value: int, n: int) -> int:
        """The place where ``value`` occurs for the n-th time (from 0); IndexError if it doesn't."""
        if not 0 <= n < self.rank(value, self.size):
            raise IndexError(n)
        return int(self.select_all(value, n, n + 1)[0])

    def select_all(self, value: int, first: int, last: int) -> np.ndarray:
        """``select`` for all n from ``first`` to before ``last``, which must exist."""
        places = self._span(value, self.size)[0] + np.arange(first, last)
        for level, bit in reversed([*enumerate(self._steps(value))]):
            places = self._select(level, bit, places - self.zeros[level] * bit)
        return places

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (plane, zeros) in enumerate(reversed([*zip(self.planes, self.zeros, strict=True)])):
            bit = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            upper = np.empty_like(out)
            upper[~bit] = out[:zeros]
            upper[bit] = out[zeros:] | (1 << level)
            out = upper
        return out.astype("<u4")


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) in ascending order of ``doc_id`` into a new ``folder``.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Equal doc_ids are ordered by text, a null doc_id comes first.  Shards have as
    many planes as the largest id of the vocabulary needs.  Other columns are left out.
    """

    def encode(batches):
        encoder, task, shard, first = word_pieces(tokenizer), TaskContext.get().partitionId(), 0, 0
        bits = max(end_id, *encoder.tokenizer.get_vocab().values()).bit_length()
        for batch in batches:
            for rows, data, offsets in blocks(batch.column("text")):
                ids, ends = with_end(*encoder.encode(data, offsets), end_id)
                planes = [p.tobytes() for p in WaveletMatrix.build(ids, bits).planes]
                columns = [[task], [shard], [first], [len(ids)], [batch.column("doc_id")[rows].to_pylist()], [ends[1:]], [planes]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, SHARD_TYPES, strict=True)], [f.split()[0] for f in SHARDS.split(", ")]
                )
                shard, first = shard + 1, first + len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_arrow(ordered, encode, SHARDS).write.option("compression", "zstd").parquet(folder)


SHARD_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]


def range_starts(shards: DataFrame) -> DataFrame:
    """For each range the tokens of all ranges before it."""
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    ranges = shards.groupBy("range").agg(F.sum("tokens").alias("n"))
    return ranges.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("range_start"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: doc_id, start (tokens of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                planes = [np.frombuffer(p, np.uint8) for p in row["planes"]]
                ids = WaveletMatrix(row["tokens"], planes).values().tobytes()
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(np.full(len(ends), row["range"]), pa.int32()),
                    pa.array(starts + row["first"]),
                    pa.array(ends - starts),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in TOKENS.split(", ")])

    shards = spark.read.schema(SHARDS).parquet(folder)
    return (
        map_arrow(shards, decode, TOKENS)
        .join(F.broadcast(range_starts(shards)), "range")
        .select("doc_id", (F.col("range_start") + F.col("in_range")).alias("start"), "n_tokens", "ids")
    )


def search(spark: SparkSession, folder: str, answer: Callable, schema: str) -> DataFrame:
    """The pairs of columns that ``answer`` yields for the start, size and planes of each shard of a folder."""
    names = [c.split()[0] for c in schema.split(", ")]

    def look(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for columns in answer(row["start"], row["tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]]):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    shards = spark.read.schema(SHARDS).parquet(folder)
    placed = shards.join(F.broadcast(range_starts(shards)), "range")
    return map_arrow(placed.select((F.col("range_start") + F.col("first")).alias("start"), "tokens", "planes"), look, schema)


def tokens_at(spark: SparkSession, folder: str, places: list[int]) -> DataFrame:
    """place and id of the tokens at ``places``, counted from 0 over the whole folder; places beyond its end are left out."""
    asked = np.unique(np.array(places, np.int64))

    def answer(start, size, planes):
        inside = asked[(asked >= start) & (asked < start + size)]
        if len(inside):
            matrix = WaveletMatrix(size, planes)
            yield inside, [matrix.access(int(place) - start) for place in inside]

    return search(spark, folder, answer, "place long, id long")


def count_ids(spark: SparkSession, folder: str, ids: list[int]) -> DataFrame:
    """id and n (how often it occurs in the folder) of each of ``ids``."""
    asked = sorted({*ids})

    def answer(start, size, planes):
        matrix = WaveletMatrix(size, planes)
        yield asked, [matrix.rank(i, size) for i in asked]

    counts = search(spark, folder, answer, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    every = spark.createDataFrame([(i,) for i in asked], "id long")
    return every.join(counts, "id", "left").select("id", F.coalesce("n", F.lit(0)).alias("n"))


def find_ids(spark: SparkSession, folder: str, ids: list[int]) -> DataFrame:
    """id and place of every token that is one of ``ids``; places are those of ``tokens_at``."""
    asked = sorted({*ids})

    def answer(start, size, planes):
        matrix = WaveletMatrix(size, planes)
        for i in asked:
            n = matrix.rank(i, size)
            for first in range(0, n, SELECTED):
                places = matrix.select_all(i, first, min(first + SELECTED, n))
                yield np.full(len(places), i), start + places

    return search(spark, folder, answer, "id long, place long")
