"""Mines hard negatives: vectors of another label that score nearly as well as the best of an anchor's own label.

The index is an inverted multi-index.  Both halves of the vectors have a small codebook, and
a cell holds the vectors with the same two codewords.  How far a codeword's halves lie from it
at most bounds what anything in a cell can score.  An anchor visits cells from the highest
bound down until what it found proves that no other cell can add to it.  As cells lie on
many machines, it does so in two steps: the first cells give it scores to beat, and then it
is sent to all other cells that may beat them.  So results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.llm.shipping import map_arrow
from timeledger.sources.sinks import write_and_reload

#: Vectors of a cell, or anchors, that one task compares at a time.
BLOCK = 8192
#: An anchor's first step ends after cells with so many vectors.
FIRST_STEP = 4096
LOWEST, HIGHEST = -(1 << 62), 1 << 62
PART = ["first", "second", "chunk", "slice"]
CELLS = "id long, label long, vector array<long>, anchor boolean, first int, second int, near double, close double"
ANCHORS = "id long, label long, vector array<long>, low array<long>, high array<long>, floor long, slice int"


def matrix(column: pa.Array | pa.ChunkedArray, size: int, kind: type = float) -> np.ndarray:
    """Rows of a column of lists of at most ``size`` numbers; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    counts = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size), kind)
    out[np.arange(size) < counts[:, None]] = column.flatten().to_numpy()
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of integers; floating point is faster where it is exact."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] < 1 << 53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (half @ book.T * -2 + (book**2).sum(axis=1)).argmin(axis=1)


@dataclass
class MultiIndex:
    size: int
    codebooks: list[np.ndarray]
    radii: list[np.ndarray]  # the largest distance from each codeword to a half that has it
    counts: np.ndarray  # vectors in each cell

    @classmethod
    def fit(cls, sample: np.ndarray, codewords: int, rounds: int = 10) -> MultiIndex:
        """Codebooks by k-means for both halves of the sampled vectors; nothing is in the cells yet."""
        size, books = sample.shape[1], []
        for half in (sample[:, : size // 2], sample[:, size // 2 :]):
            book = np.unique(half, axis=0)
            book = book[np.linspace(0, len(book) - 1, min(codewords, len(book))).astype(int)]
            for _ in range(rounds):
                word = nearest(half, book)
                count, total = np.bincount(word, minlength=len(book)), np.zeros_like(book)
                np.add.at(total, word, half)
                book = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], book)
            books.append(book)
        return cls(size, books, [np.zeros(len(b)) for b in books], np.zeros([len(b) for b in books], np.int64))

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, : self.size // 2], vectors[:, self.size // 2 :]]

    def chunks(self) -> np.ndarray:
        """The parts of BLOCK vectors or so that each cell is cut into."""
        return -(-self.counts // BLOCK)

    def visit(self, vector: np.ndarray, high: int) -> Iterator[tuple[float, int, int]]:
        """The cells that may hold scores up to ``high``, from the highest bound down, with the bound."""
        most, least = [], []
        for half, book, radius in zip(self.halves(vector[None]), self.codebooks, self.radii, strict=True):
            # A little more than the radius, against rounding.
            middle, reach = book @ half[0], np.linalg.norm(half) * (radius * (1 + 1e-9) + 1e-6) + 1e-3
            most.append(middle + reach)
            least.append(middle - reach)
        one, two = (np.argsort(-m, kind="stable") for m in most)
        bound = lambda i, j: -(most[0][one[i]] + most[1][two[j]])
        heap = [(bound(0, 0), 0, 0)]
        while heap:
            best, i, j = heapq.heappop(heap)
            if j + 1 < len(two):
                heapq.heappush(heap, (bound(i, j + 1), i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (bound(i + 1, 0), i + 1, 0))
            first, second = int(one[i]), int(two[j])
            if self.counts[first, second] and least[0][first] + least[1][second] <= high:
                yield -best, first, second


def build_index(vectors: DataFrame, codewords: int, sample: int) -> tuple[DataFrame, MultiIndex] | None:
    """The stored vectors with their cells, and the index; None if there are no vectors."""
    size, rows = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    if not rows:
        return None
    number = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    chosen = vectors.where(number <= 1_200_000 * sample / rows).select("vector").limit(sample).toArrow()
    index = MultiIndex.fit(matrix(chosen.column(0), size) if chosen.num_rows else np.zeros((1, size)), codewords)

    def assign(batches):
        for batch in batches:
            halves = index.halves(matrix(batch.column("vector"), size))
            words = [nearest(h, b) for h, b in zip(halves, index.codebooks, strict=True)]
            away = [np.linalg.norm(h - b[w], axis=1) for h, b, w in zip(halves, index.codebooks, words, strict=True)]
            columns = [pa.array(c, t) for c, t in zip(words + away, [pa.int32()] * 2 + [pa.float64()] * 2, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [c.split()[0] for c in CELLS.split(", ")])

    cells = write_and_reload(vectors.sparkSession, map_arrow(vectors, assign, CELLS), "cells")
    # One row for each cell, codewords ** 2 at most.
    for cell in cells.groupBy("first", "second").agg(F.max("near"), F.max("close"), F.count("*")).collect():
        first, second, near, close, index.counts[first, second] = cell
        index.radii[0][first] = max(index.radii[0][first], near)
        index.radii[1][second] = max(index.radii[1][second], close)
    chunks = F.array(*map(F.lit, np.maximum(index.chunks(), 1).ravel().tolist()))
    chunks = chunks[F.col("first") * index.counts.shape[1] + F.col("second")]
    return cells.drop("near", "close").withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int")), index


def send_out(anchors: DataFrame, index: MultiIndex, first_step: bool) -> DataFrame:
    """Each anchor with the parts of cells that it visits in the first step, or after it down to its ``floor``."""
    chunks = index.chunks()

    def visit(batches):
        for batch in batches:
            vectors, rows = matrix(batch.column("vector"), index.size), []
            for row, high in enumerate(batch.column("high").to_pylist()):
                seen, floor = 0, batch.column("floor")[row].as_py()
                for bound, first, second in index.visit(vectors[row], max(high)):
                    early = seen < FIRST_STEP
                    seen += index.counts[first, second]
                    if bound < floor or (first_step and not early):
                        break
                    if early == first_step:
                        rows += [(row, first, second, chunk) for chunk in range(chunks[first, second])]
            row, *part = np.array(rows, np.int32).reshape(-1, 4).T
            columns = [c.take(pa.array(row)) for c in batch.columns]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, part)], [*batch.schema.names, *PART[:3]])

    return map_arrow(anchors, visit, f"{ANCHORS}, first int, second int, chunk int")


def best_in_parts(cells: DataFrame, visits: DataFrame, size: int, slices: int, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best ``other`` vectors in each range of scores of each anchor, for every part of a cell that it visits."""

    def search(visits: pa.Table, cell: pa.Table) -> pa.Table:
        found = [np.zeros((0, 4), np.int64)]
        cell = cell.sort_by("id")
        other, label, vectors = cell["id"].to_numpy(), cell["label"].to_numpy(), matrix(cell["vector"], size)
        for start in range(0, visits.num_rows if len(other) else 0, 512):
            part = visits.slice(start, 512)
            scores, own = products(matrix(part["vector"], size), vectors), part["id"].to_numpy()
            usable = (part["label"].to_numpy()[:, None] == label) == same_label
            usable &= (own[:, None] != other) & (scores >= part["floor"].to_numpy()[:, None])
            ranges = part["low"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
            low, high = (matrix(part[c], ranges.max(), np.int64) for c in ("low", "high"))
            for place in range(ranges.max()):
                fits = usable & (scores >= low[:, [place]]) & (scores <= high[:, [place]]) & (ranges > place)[:, None]
                if count < len(other):
                    ranked = np.where(fits, scores, LOWEST)
                    fits &= ranked >= np.partition(ranked, -count, axis=1)[:, [-count]]
                row, at = np.nonzero(fits)
                order = np.lexsort([at, -scores[row, at], row])
                row, at = row[order], at[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < count
                row, at = row[best], at[best]
                found.append(np.column_stack([own[row], np.full(len(row), place), other[at], scores[row, at]]))
        return pa.table(list(np.concatenate(found).T), ["id", "place", "other", "score"])

    cells = cells.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    together = visits.groupBy(*PART).cogroup(cells.groupBy(*PART))
    return together.applyInArrow(search, "id long, place long, other long, score long")


def search_index(cells: DataFrame, index: MultiIndex, anchors: DataFrame, slices: int, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best ``other`` vectors in each range of scores of each anchor, with their ``rank``."""
    order = Window.partitionBy("id", "place").orderBy(F.desc("score"), "other")
    best = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    look = lambda anchors, first: best_in_parts(
        cells, send_out(anchors, index, first), index.size, slices, same_label, count
    )
    found = write_and_reload(cells.sparkSession, best(look(anchors, True)), "first-found")
    # What a range still lacks scores more than the last it has, if it is full.
    last = found.where(F.col("rank") == count).select("id", F.col("place").cast("int").alias("place"), "score")
    floors = anchors.select("id", F.posexplode("low").alias("place", "low")).join(last, ["id", "place"], "left")
    floors = floors.groupBy("id").agg(F.min(F.greatest("score", "low")).alias("floor"))
    raised = anchors.drop("floor").join(floors, "id").select(*anchors.columns)
    return best(found.drop("rank").union(look(raised, False)))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    codewords: int = 8,
    sample: int = 20_000,
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) for which ``anchors`` holds.

    Scores are inner products of the embeddings in whole ``scale``-ths, rounded down, and must
    fit in 64 bits; ties go to the smaller vec_id.  For each anchor and each of its best ``positives``
    other rows of the same label, returns the best ``negatives`` rows of other labels that score
    from ``least`` to ``most`` percent of the positive: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.  A positive that scores below 0 has none.

    Rows with a null id or label, a null vector or any null or non-finite component take no
    part; of rows that share an id only the smallest does.  Shorter vectors count as ending in
    zeros.  The codebooks are fitted on at most ``sample`` vectors; all are in the index.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fields = F.struct(F.col("label").cast("long").alias("label"), "embedding", F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(fields).alias("row"))
    whole = F.transform("row.embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.select("id", "row.label", whole.alias("vector"), "row.anchor")
    built = build_index(rows, codewords, sample)
    if built is None:
        columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], columns)
    cells, index = built
    asking = cells.where("anchor")
    slices = max(1, -(-asking.count() // BLOCK))
    slice_of = F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice")
    bound = lambda value: F.array(F.lit(value).cast("long"))
    cells = cells.drop("anchor")
    asking = asking.select(
        "id", "label", "vector", bound(LOWEST).alias("low"), bound(HIGHEST).alias("high"), F.lit(LOWEST).alias("floor"), slice_of
    )
    near = search_index(cells, index, asking, slices, True, positives).where("score >= 0")
    near = near.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "other", "score"))).alias("positives"))
    near = write_and_reload(cells.sparkSession, near, "positives")
    # ``div`` keeps whole numbers; scores aren't negative here.
    ranges = near.select(
        "id",
        F.expr(f"transform(positives, p -> (p.score * {least} + 99) div 100)").alias("low"),
        F.expr(f"transform(positives, p -> p.score * {most} div 100)").alias("high"),
    )
    asking = asking.drop("low", "high").join(ranges, "id").withColumn("floor", F.array_min("low"))
    asking = asking.select(*(c.split()[0] for c in ANCHORS.split(", ")))
    hard = search_index(cells, index, asking, slices, False, negatives).join(near, "id")
    positive = F.col("positives")[F.col("place").cast("int")]
    return hard.select(
        F.col("id").alias("anchor_id"), positive["other"].alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
