"""Classifiers by their accuracy on labels they have not seen, and fingerprints by what an edit changes."""

import os

import numpy as np
from pyspark.sql import functions as F

from timeledger.llm import jobs
from timeledger.llm.fingerprints import changed_sections, fingerprint, likeness, merkle_tree
from timeledger.llm.quality import rising, score_quality
from timeledger.llm.toxicity import grade_severity, spread_grades, word_counts
from tests.conftest import scale_dir


def test_quality_on_held_out_labels(spark, sf_dir):
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    seen = jobs.score_quality(spark, sf_dir).where("held_out").join(labels, "doc_id")
    right, total = seen.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * total


def test_toxic_words_raise_severity(spark):
    """The words and grades are made up for this test; half of the rows are not among the labels."""
    bad, words = ["zorp", "blick"], "stone water light north garden paper"
    rows = [(i, f"{words} {' '.join(bad[: i % 3])} number {i}", i % 3) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    found = grade_severity(docs.drop("grade"), docs.where("doc_id < 120")).join(docs, "doc_id").where("doc_id >= 120").collect()
    mean = [np.mean([r.severity for r in found if r.grade == g]) for g in range(3)]
    assert mean[0] < 0.3 < 0.7 < mean[1] < 1.3 < 1.7 < mean[2]
    assert all(r.toxic == (r.grade > 0) for r in found)


def test_toxicity_on_unseen_labels(spark):
    """On the largest tables, as the smaller ones have few toxic texts to learn from."""
    folder = scale_dir("0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", F.col("toxic").alias("grade"))
    unseen = jobs.held_out(F.col("doc_id"))
    found = grade_severity(docs, labels.where(~unseen), top=3).join(labels.where(unseen), "doc_id")
    caught, toxic, false, clean = found.agg(
        F.sum(F.expr("int(toxic and grade = 1)")), F.sum("grade"), F.sum(F.expr("int(toxic and grade = 0)")), F.sum(1 - F.col("grade"))
    ).first()
    assert caught >= 0.8 * toxic and false <= 0.01 * clean, (caught, toxic, false, clean)


def test_all_telling_words_count(spark):
    """The words are made up for this test: 150 of them, three in each text of label 1; one such text has none."""
    words = [a + b for a in "bcdfghjklm" for b in "abcdefghijklmno"]
    rows = [(i, " ".join(words[i % 50 * 3 :][:3]), 1) for i in range(150)] + [(150, "", 1), (151, "plain text", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    found = {r.doc_id: r.grade for r in spread_grades(docs, word_counts(docs)).collect()}
    assert found == {i: 3 for i in range(150)} | {150: 1, 151: 0}


def test_models_take_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(None, 1), (3, None)], "doc_id long, label int")
    none = labels.where("false")
    for known in (labels, none):
        grades = known.withColumnRenamed("label", "grade")
        scores = score_quality(docs, known).collect()
        assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
        assert grade_severity(docs, grades).where("severity >= 0").count() == docs.count()
        assert score_quality(no_docs, known).count() == grade_severity(no_docs, grades).count() == 0


def test_isotonic_pools():
    place, share = rising(np.arange(4.0), np.array([2, 2, 2, 2]), np.array([0, 2, 1, 2]))
    assert share.tolist() == [0, 0.75, 1] and place.tolist() == [0, 1.5, 3]


def test_merkle_trees(spark, docs, odd_texts):
    tree = merkle_tree(F.col("text"))
    prints = {r.doc_id: r.p for r in docs.select("doc_id", fingerprint(tree).alias("p")).collect()}
    for i, a in enumerate(odd_texts):
        for j, b in enumerate(odd_texts):
            assert (prints[i] == prints[j]) == ((a or "") == (b or ""))
    pair = ("First line. More of it.\nSecond line.\nThird.", "First line. More of it.\nSecond, changed.\nThird.")
    a, b = merkle_tree(F.col("a")), merkle_tree(F.col("b"))
    row = spark.createDataFrame([pair], "a string, b string").select(changed_sections(a, b), likeness(a, b), likeness(a, a)).first()
    assert row[0] == [1] and 0.5 < row[1] < 1 and row[2] == 1
