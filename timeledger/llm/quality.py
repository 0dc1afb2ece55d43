"""Scores texts for quality from statistics of their characters, words and lines.

A kernel model, fitted without ever comparing two documents: random Fourier features
turn the statistics of a text into coordinates whose products approximate a Gaussian
kernel, and ridge regression on them needs only sums over rows, which each task adds up
for its own.  The sums are kept by fold, so every labelled row is also scored by a model
that has not seen it; isotonic regression on these scores turns any score into the
chance that the label is 1.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.shipping import map_arrow
from timeledger.sources.sinks import write_and_reload

#: Kinds of bytes whose share of a text is a statistic.
BYTE_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:'\"-()", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~"]
KIND_OF_BYTE = np.array([[b in kind for kind in BYTE_KINDS] for b in range(256)], float)
STATISTICS = len(BYTE_KINDS) + 6
FOLDS = 5
BINS = 1000


def statistics(text: str) -> list[float]:
    """Shares of kinds of bytes, size, length of words, and how much words and lines repeat; an empty text has zeros."""
    data = np.frombuffer(text.encode(), np.uint8)
    words, lines = text.split(), text.split("\n")
    if not words:
        return [0.0] * STATISTICS
    times = Counter(words)
    return [
        *np.sqrt(np.bincount(data, minlength=256) @ KIND_OF_BYTE / len(data)),
        np.log(len(words)),
        np.log(len(data) / len(words)),
        np.log(len(times)) / np.log(len(words) + 1),
        max(times.values()) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``statistics`` of every row."""

    def measure(batches):
        for batch in batches:
            found = pa.array([statistics(text) for text in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "statistics"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(texts, measure, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """``weights`` has one column for each fold, fitted without it, and a last one fitted on all rows."""

    centre: np.ndarray
    width: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None  # rising raw scores, and the chance at each
    chance: np.ndarray | None = None

    def coordinates(self, values: pa.Array) -> np.ndarray:
        rows = values.flatten().to_numpy().reshape(-1, len(self.centre))
        scaled = np.clip((rows - self.centre) / self.width, -4, 4)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(rows), 1))])

    def score(self, values: pa.Array) -> np.ndarray:
        return np.interp(self.coordinates(values) @ self.weights[:, -1], self.raw, self.chance)


def rising(positions: np.ndarray, counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: pools neighbours until the positive share rises; the pools' mean positions and shares."""
    pools: list[np.ndarray] = []
    for position, count, positive in zip(positions, counts, positives, strict=True):
        pools.append(np.array([position * count, count, positive], float))
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] += last
    place, count, positive = np.array(pools).T
    return place / count, positive / count


def fit_quality(labelled: DataFrame, features: int = 256, ridge: float = 1e-3, seed: int = 7) -> QualityModel | None:
    """A model of ``label`` (0 or 1) given ``statistics``; None if the rows don't have both labels.

    ``labelled`` also needs ``fold``, an integer from 0 to FOLDS - 1.
    """
    columns = [F.col("statistics")[i] for i in range(STATISTICS)]
    summary = labelled.agg(F.min("label"), F.max("label"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if summary[0] == summary[1]:
        return None
    centre, width = np.array(summary[2:], float).reshape(2, -1)
    random = np.random.default_rng(seed)
    directions = random.normal(size=(STATISTICS, features)) / np.sqrt(STATISTICS)
    model = QualityModel(centre, np.maximum(width, 1e-6), directions, random.uniform(0, 2 * np.pi, features))

    def add_up(batches):
        total = np.zeros((FOLDS, features + 1, features + 2))
        for batch in batches:
            x = model.coordinates(batch.column("statistics"))
            both = np.column_stack([x, batch.column("label").to_numpy()])
            fold = batch.column("fold").to_numpy()
            for i in range(FOLDS):
                total[i] += x[fold == i].T @ both[fold == i]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    sums = sum(np.frombuffer(r.sums) for r in map_arrow(labelled, add_up, "sums binary").toLocalIterator())
    sums = sums.reshape(FOLDS, features + 1, features + 2)
    fits = [*(sums.sum(axis=0) - sums), sums.sum(axis=0)]
    penalty = np.diag([ridge] * features + [1e-9])
    model.weights = np.column_stack([np.linalg.solve(s[:, :-1] + penalty * max(s[-1, -2], 1), s[:, -1]) for s in fits])

    def unseen(batches):
        for batch in batches:
            raw = model.coordinates(batch.column("statistics")) @ model.weights
            own = raw[np.arange(len(raw)), batch.column("fold").to_numpy()]
            bins = pa.array(np.round(np.clip(own, -1, 2) * BINS).astype(np.int32))
            yield pa.RecordBatch.from_arrays([bins, batch.column("label").cast(pa.int32())], ["bin", "label"])

    bins = map_arrow(labelled, unseen, "bin int, label int").groupBy("bin").agg(F.count("*"), F.sum("label"))
    place, count, positive = np.array(sorted(map(tuple, bins.collect())), float).T  # 3 * BINS rows at most
    model.raw, model.chance = rising(place / BINS, count, positive)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 500_000) -> DataFrame:
    """doc_id and score (0 to 1, the chance of label 1) of every row of ``docs``.

    ``labels`` has doc_id and label (0, 1; rows with null in either are left out).  The model is
    fitted on at most about ``max_labels`` of them, chosen by a hash of doc_id.  Null and
    empty texts are scored by their statistics, which are zeros; repeated rows are scored
    alike.  If ``labels`` doesn't hold both values for these documents, every score is 0.5.
    """
    measured = write_and_reload(docs.sparkSession, text_statistics(docs), "statistics")
    known = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int")).dropna()
    part = min(1.0, max_labels / max(known.count(), 1))
    number = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)).cast("int")
    labelled = measured.join(known.where(number < part * 1_000_000), "doc_id").withColumn("fold", number % FOLDS)
    labelled = write_and_reload(docs.sparkSession, labelled.select("statistics", "label", "fold").coalesce(16), "labelled")
    model = fit_quality(labelled)
    if model is None:
        return measured.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches):
        for batch in batches:
            scores = pa.array(model.score(batch.column("statistics")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return map_arrow(measured, score, "doc_id long, score double")
