"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept and decides which of them
go on; the last one gives every document its place in the training sequences.  Between
two stages the documents are written and read again, so a lost executor costs no more
than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.llm import jobs
from timeledger.llm.exact_dedup import drop_copies
from timeledger.llm.packing import pack_documents
from timeledger.llm.repeats import drop_repeats
from timeledger.llm.simhash import drop_near_copies
from timeledger.sources.sinks import write_and_reload


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents go that are likelier junk than not."""
    best = jobs.quality_scores(spark, docs, folder).groupBy("doc_id").agg(F.max("score").alias("score"))
    return docs.join(best.where("score < 0.5"), "doc_id", "left_anti").select(*docs.columns)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies stays."""
    return drop_near_copies(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 200 bytes that still occur more than once are cut out of the texts."""
    return drop_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return pack_documents(docs, jobs.vocabulary("word_bpe_49k.json"), jobs.CONTEXT)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_copies", remove_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = write_and_reload(spark, stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
