"""Grades how severe the insults in a text are, by cumulative-link ordinal regression.

A text is the set of those of its words that tell grades apart best.  One weight for
each word is shared by all thresholds between neighbouring grades: the chance that the
grade is at most k is the logistic function of threshold k less the sum of the weights.
The fit is Fisher scoring, whose sums over rows each task adds up for its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.shipping import map_arrow
from timeledger.sources.sinks import write_and_reload

WORD = re.compile(r"[^\W\d_]+")
STEM = 4
#: Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 500_000


def words_of(text: str | None) -> set[str]:
    """The different words of a text in lower case, and the first letters of each, which inflected forms share."""
    words = set(WORD.findall((text or "").lower()))
    return words | {word[:STEM] + "-" for word in words if len(word) > STEM}


def word_counts(labelled: DataFrame) -> DataFrame:
    """For each word the rows that have it (``rows``), and those of them with a grade above 0 (``graded``)."""

    def hand_on(rows: Counter, graded: Counter) -> pa.RecordBatch:
        columns = [pa.array([*rows], pa.string()), pa.array([*rows.values()], pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, pa.array([graded[w] for w in rows], pa.int64())], ["word", "rows", "graded"])

    def count(batches):
        rows, graded = Counter(), Counter()
        for batch in batches:
            for text, grade in zip(batch.column("text").to_pylist(), batch.column("grade").to_pylist(), strict=True):
                found = words_of(text)
                rows.update(found)
                if grade:
                    graded.update(found)
                if len(rows) > COUNTED_WORDS:
                    yield hand_on(rows, graded)
                    rows, graded = Counter(), Counter()
        yield hand_on(rows, graded)

    counted = map_arrow(labelled.select("text", "grade"), count, "word string, rows long, graded long")
    return counted.groupBy("word").agg(F.sum("rows").alias("rows"), F.sum("graded").alias("graded"))


def telling_words(labelled: DataFrame, counts: DataFrame, size: int, least: int = 3) -> list[str]:
    """The ``size`` words, in ``least`` rows or more, whose presence depends most on the grade (by chi-square)."""
    total = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum((F.col("grade") > 0).cast("int")), F.lit(0)).alias("graded")).first()
    expected = F.col("rows") * total.graded / max(total.n, 1)
    surprise = (F.col("graded") - expected) ** 2 / F.greatest(expected, F.lit(1e-9))
    best = counts.where(F.col("rows") >= least).orderBy(surprise.desc(), "word").limit(size)
    return sorted(r.word for r in best.collect())


@dataclass
class SeverityModel:
    column: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray  # rising, one fewer than grades

    def matrix(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.column)), np.float32)
        for row, text in zip(out, texts, strict=True):
            row[[self.column[w] for w in self.column.keys() & words_of(text)]] = 1
        return out

    def at_most(self, rows: np.ndarray) -> np.ndarray:
        """The chance that the grade is at most 0, 1, ..., for each row."""
        return 1 / (1 + np.exp(np.clip((rows @ self.weights)[:, None] - self.thresholds, -30, 30)))


def information(rows: np.ndarray, grades: np.ndarray, model: SeverityModel) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and expected curvature of the log-likelihood by weights and thresholds."""
    below = model.at_most(rows)
    slope = below * (1 - below)
    chance = np.maximum(np.diff(below, axis=1, prepend=0, append=1), 1e-9)
    steps = len(model.thresholds)
    # How the chance of each grade (second axis) changes with each threshold (last axis).
    change = np.zeros((len(rows), steps + 1, steps))
    for k in range(steps):
        change[:, k, k], change[:, k + 1, k] = slope[:, k], -slope[:, k]
    own = np.arange(len(rows)), grades
    pull = change[own] / chance[own][:, None]
    curve = np.einsum("rgk,rgl->rkl", change, change / chance[:, :, None])
    across = -rows.T @ curve.sum(axis=2)
    gradient = np.concatenate([-rows.T @ pull.sum(axis=1), pull.sum(axis=0)])
    words = (rows * curve.sum(axis=(1, 2))[:, None]).T @ rows
    return gradient, np.block([[words, across], [across.T, curve.sum(axis=0)]])


def fit_severity(
    labelled: DataFrame, counts: DataFrame, words: int, ridge: float = 0.05, rounds: int = 25
) -> SeverityModel | None:
    """A model of ``grade`` (0, 1, ...) given ``text`` by its most telling ``words``.

    ``counts`` are the word counts of ``labelled``.  None if no row has a grade above 0, or none has 0.
    """
    count = {r.grade: r.n for r in labelled.groupBy("grade").agg(F.count("*").alias("n")).collect()}
    if len(count) < 2 or 0 not in count:
        return None
    share = np.cumsum([count.get(g, 0) + 0.5 for g in range(max(count) + 1)])
    share = share[:-1] / share[-1]
    column = {word: i for i, word in enumerate(telling_words(labelled, counts, words))}
    model = SeverityModel(column, np.zeros(len(column)), np.log(share / (1 - share)))

    def rows_of(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = model.matrix(batch.column("text").to_pylist())
            present = pa.array([np.flatnonzero(r) for r in rows], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([present, batch.column("grade")], ["present", "grade"])

    known = map_arrow(labelled.select("text", "grade"), rows_of, "present array<long>, grade int")
    known = known.groupBy("present", "grade").agg(F.count("*").alias("times"))  # most texts have few of the words
    known = write_and_reload(labelled.sparkSession, known.coalesce(8), "graded")

    def add_up(batches):
        size = len(model.weights) + len(model.thresholds)
        total = np.zeros((size + 1, size))
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                part = batch.slice(i, 4096)
                rows = np.zeros((part.num_rows, len(column)))
                for row, present in zip(rows, part.column("present").to_pylist(), strict=True):
                    row[present] = 1
                times = part.column("times").to_numpy()
                for n in np.unique(times):
                    same = times == n
                    gradient, curve = information(rows[same], part.column("grade").to_numpy()[same], model)
                    total += n * np.vstack([gradient, curve])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    for _ in range(rounds):
        total = sum(np.frombuffer(r.sums) for r in map_arrow(known, add_up, "sums binary").toLocalIterator())
        total = total.reshape(-1, len(column) + len(model.thresholds))
        penalty = np.array([ridge] * len(column) + [1e-6] * len(model.thresholds))
        now = np.concatenate([model.weights, model.thresholds])
        step = np.linalg.solve(total[1:] + np.diag(penalty), total[0] - penalty * now)
        step *= min(1, 2 / max(np.abs(step).max(), 1e-12))
        model.weights = now[: len(column)] + step[: len(column)]
        model.thresholds = np.maximum.accumulate(now[len(column) :] + step[len(column) :])
        if np.abs(step).max() < 1e-2:
            break
    return model


def spread_grades(labelled: DataFrame, counts: DataFrame, top: int = 3) -> DataFrame:
    """``labelled`` with grades from 1 to ``top`` where grade, which only tells texts without insults (0) from others, is above 0.

    Such a text has as high a grade as it has different words that occur almost only in texts like it.
    """
    strong = counts.where("rows >= 3 and graded >= 0.9 * rows").select("word", F.lit(1).alias("strong"))

    def split(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                words = [words_of(text) for text in part.column("text").to_pylist()]
                row = part.column("row").take(pa.array(np.repeat(np.arange(len(words)), [len(w) for w in words])))
                yield pa.RecordBatch.from_arrays([row, pa.array([w for ws in words for w in ws], pa.string())], ["row", "word"])

    # Stored, as numbers given to rows may differ when they are given again.
    rows = write_and_reload(
        labelled.sparkSession, labelled.where("grade > 0").withColumn("row", F.monotonically_increasing_id()), "graded-texts"
    )
    found = map_arrow(rows.select("row", "text"), split, "row long, word string").join(strong, "word")
    found = found.groupBy("row").agg(F.count("*").alias("n"))
    grade = F.least(F.coalesce("n", F.lit(1)), F.lit(top)).cast("int").alias("grade")
    graded = rows.join(found, "row", "left").select("doc_id", "text", grade)
    graded = graded.union(labelled.where("grade <= 0").select("doc_id", "text", "grade"))
    return write_and_reload(labelled.sparkSession, graded, "graded-texts")


def labelled_texts(docs: DataFrame, grades: DataFrame, max_labels: int) -> DataFrame:
    """doc_id, text and grade of at most about ``max_labels`` rows, chosen by a hash of doc_id, as a stored table."""
    known = grades.select(F.col("doc_id").cast("long"), F.col("grade").cast("int")).dropna()
    part = min(1.0, max_labels / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # ``max_labels`` bounds the labels, so that the texts can stay where they are.
    known = texts.join(F.broadcast(known), "doc_id").select("doc_id", "text", "grade")
    return write_and_reload(docs.sparkSession, known, "labelled")


def grade_severity(
    docs: DataFrame, grades: DataFrame, max_labels: int = 50_000, words: int = 512, top: int | None = None
) -> DataFrame:
    """doc_id, severity (the expected grade) and toxic (a grade above 0 is likelier than not) of every row.

    ``grades`` has doc_id and grade (0, 1, ...; rows with null in either are left out).  If they only
    tell toxic texts (1) from others, ``top`` spreads them: toxic texts then get grades up to it by how
    many words they have that hardly occur in others.  The model is fitted on at most about
    ``max_labels`` labels, chosen by a hash of doc_id, and has a weight for each of the
    ``words`` words or stems that tell most about the grade; others don't count.  A null or
    empty text has no words and gets the severity of a text without any telling word;
    repeated rows are graded alike.  Without grades both of and above 0 all severities are 0.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    labelled = labelled_texts(docs, grades, max_labels)
    # Spreading grades doesn't change which are above 0, so the counts hold for both uses.
    counts = write_and_reload(docs.sparkSession, word_counts(labelled), "word-counts")
    model = fit_severity(spread_grades(labelled, counts, top) if top else labelled, counts, words)
    if model is None:
        return texts.select("doc_id", F.lit(0.0).alias("severity"), F.lit(False).alias("toxic"))

    def grade(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                part = batch.slice(i, 4096)
                below = model.at_most(model.matrix(part.column("text").to_pylist()))
                columns = [part.column("doc_id"), pa.array((1 - below).sum(axis=1)), pa.array(below[:, 0] < 0.5)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "toxic"])

    return map_arrow(texts, grade, "doc_id long, severity double, toxic boolean")
