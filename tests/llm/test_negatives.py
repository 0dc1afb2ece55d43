"""Hard negatives against brute force, with clustered vectors, ties, copies and unusable rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from timeledger.llm import negatives
from timeledger.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, first string, score int"


def expected(rows, every):
    rows = sorted((r for r in rows if r[0] is not None and r[2] is not None and r[1] and np.isfinite(np.array(r[1], float)).all()))
    ids, labels = [r[0] for r in rows], [r[2] for r in rows]
    vectors = np.zeros((len(rows), 6), int)
    for vector, row in zip(vectors, rows, strict=True):
        vector[: len(row[1])] = np.floor(256 * np.array(row[1], np.float32).astype(float))
    for i, anchor in enumerate(ids):
        scores = (vectors @ vectors[i]).tolist()
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if j != i and labels[j] == labels[i]][:5] if anchor % every == 0 else []:
            fits = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            yield from ((anchor, ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(fits[:3], 1))


def test_hard_negatives(spark, monkeypatch):
    """Small blocks and a short first step, so that cells are cut up and the second step has work."""
    monkeypatch.setattr(negatives, "BLOCK", 16)
    monkeypatch.setattr(negatives, "FIRST_STEP", 20)
    draw = random.Random(8)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.3) for x in draw.choice(centres)], draw.randrange(3), "x", i) for i in range(300)]
    rows += [(i, centres[0], i % 3, None, None) for i in range(300, 340)]
    rows += [(400, [1.0, 0.5], 1, None, 0), (405, [0.0] * 6, 2, None, 0), (410, None, 1, None, 0), (415, [1.0] * 6, None, None, 0)]
    rows += [(420, [float("nan")] * 6, 1, None, 0), (425, [None] * 6, 1, None, 0), (None, [1.0] * 6, 1, None, 0)]
    usable = [r for r in rows if r[1] is None or None not in r[1]]
    vectors = spark.createDataFrame([*rows, rows[5]], SCHEMA)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, codewords=4)
    assert sorted(map(tuple, found.collect())) == sorted(expected(usable, 5))


def test_no_vectors(spark):
    found = mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0)
    assert found.count() == 0 and found.columns[0] == "anchor_id"


def test_large_numbers_multiply_exactly():
    left = np.array([[2.0**30, 1.0]])
    assert negatives.products(left, left).tolist() == [[2**60 + 1]]
