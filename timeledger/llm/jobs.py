"""Corpus jobs over a folder with a ``documents`` table.

Each takes a Spark session and the folder, runs an operator over the whole table and
returns its result.  Vocabulary files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.llm import byte_bpe, exact_dedup, packing, passages, quality, repeats, simhash, token_counts, toxicity, wavelet
from timeledger.sources.sinks import fresh_path

CONTEXT = 4096


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of the labels is never learnt from, so that scores can be tested on it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and quality score of ``docs``, learnt from the labels of ``folder`` that aren't held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return quality.score_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality_scores(spark, documents(spark, folder), folder).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How severe the insults in each document are, and whether it counts as toxic.

    The labels only say whether a text is toxic.  Toxic ones get grade 1, 2 or 3 by how many
    different words they have that hardly occur outside of toxic texts.
    """
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.grade_severity(docs, labels, top=3)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it exceeds a model's context."""
    counted = token_counts.count_tokens(documents(spark, folder), vocabulary("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, folder), ranks), ranks)
    digest = lambda column: F.sha2(column, 256).alias(f"{column}_sha256")
    return decoded.select("doc_id", "n_tokens", digest("ids"), digest("decoded"))


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, white space aside, and which of them stays."""
    docs = documents(spark, folder).withColumn("text_sha256", exact_dedup.text_digest(F.col("text")))
    return exact_dedup.find_copies(docs, ("text_sha256",))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return packing.pack_documents(documents(spark, folder), vocabulary("word_bpe_49k.json"), CONTEXT)


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and check them: each document's place and checksum as read back."""
    target = fresh_path(spark, "tokens")
    wavelet.write_tokens(documents(spark, folder), target, vocabulary("word_bpe_49k.json"))
    return wavelet.read_tokens(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    return simhash.link_near_copies(documents(spark, folder))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur more than once."""
    kept = repeats.remove_repeats(documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    kept = passages.remove_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
