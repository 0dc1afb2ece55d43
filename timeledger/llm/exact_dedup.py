"""Finds copies of documents that differ in white space at most.

Equality is decided step by step: rows that share their length with another are
compared by a hash of their first characters, and only rows that share that too have
their whole text hashed.  Which pairs of length and first characters are shared is
kept in a bit set of fixed size, so that texts stream past it and are never shuffled;
where two pairs meet in a bit, some more texts are hashed, which changes no result.
Every count is summed within the tasks first, so a text that a third of all rows
share costs one row for each task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeledger.sources.sinks import write_and_reload

PREFIX = 64
#: 64-bit words of the bit set.
FILTER_WORDS = 1 << 16


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return reduce(lambda t, white: F.replace(t, F.lit(white), F.lit("")), " \n\t\v\f\r", text)


def text_digest(text: Column) -> Column:
    return F.sha2(normalised(text), 256)


def shared_beginnings(docs: DataFrame) -> DataFrame:
    """The bit set (``word``, ``bits``) of the pairs of length and first characters that several texts share."""
    text = normalised(F.col("text"))
    # Only hashes go past here, as the joins and groups below may shuffle their rows.
    rows = docs.select(F.char_length(text).alias("length"), F.xxhash64(F.substring(text, 1, PREFIX)).alias("prefix"))
    lengths = rows.groupBy("length").agg(F.count("*").alias("rows")).where("rows > 1").select("length")
    rows = rows.join(lengths, "length", "left_semi")
    prefixes = rows.groupBy("length", "prefix").agg(F.count("*").alias("rows")).where("rows > 1")
    words = prefixes.groupBy(
        F.pmod(F.xxhash64("length", "prefix"), F.lit(FILTER_WORDS)).alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, cast(pmod(shiftright(xxhash64(length, prefix), 20), 64) as int)))").alias("bits"))
    return write_and_reload(docs.sparkSession, words, "beginnings")


def with_shared(rows: DataFrame, words: DataFrame) -> DataFrame:
    """``rows`` (with a normalised ``text``) and their ``length``, ``prefix`` and whether the bit set has these (``shared``)."""
    rows = rows.withColumn("length", F.char_length("text")).withColumn("prefix", F.xxhash64(F.substring("text", 1, PREFIX)))
    rows = rows.withColumn("word", F.pmod(F.xxhash64("length", "prefix"), F.lit(FILTER_WORDS)))
    shared = "bits is not null and getbit(bits, cast(pmod(shiftright(xxhash64(length, prefix), 20), 64) as int)) = 1"
    return rows.join(F.broadcast(words), "word", "left").withColumn("shared", F.expr(shared))  # FILTER_WORDS rows at most


#: Of equal texts, the row that stays: the longest, then the smallest id (null last).
STAYS = "min(named_struct('chars', -n_chars, 'no_id', doc_id is null, 'id', doc_id)).id"


def find_copies(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept, and the columns named in ``keep``.

    Texts are equal when they are identical without ASCII white space; a null text
    counts as empty.  Of equal texts the one with the most characters stays, then that
    with the smallest ``doc_id`` (null last).  Rows that repeat a ``doc_id`` with an equal
    text count one by one and are marked alike.  An empty table gives no rows.
    """
    rows = docs.select(
        "doc_id",
        *keep,
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
        normalised(F.col("text")).alias("text"),
    )
    rest = F.when(F.col("shared"), F.sha2("text", 256)).otherwise(F.lit(""))
    marked = with_shared(rows, shared_beginnings(docs)).select("doc_id", *keep, "n_chars", "length", "prefix", rest.alias("digest"))
    marked = write_and_reload(docs.sparkSession, marked, "copies")
    same = ["length", "prefix", "digest"]
    groups = marked.groupBy(*same).agg(
        F.count("*").alias("group_size"),
        F.expr(STAYS).alias("keep_id"),
    )
    return marked.join(groups, same).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *keep
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Texts are equal, and one stays, as in :func:`find_copies`; of rows that repeat both text and
    ``doc_id``, any one stays.  Texts that share no beginning with another pass without being
    hashed or shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), normalised(F.col("text")).alias("text"))
    rows = with_shared(rows, shared_beginnings(docs))
    alone = rows.where(~F.col("shared")).select("row.*")
    others = rows.where("shared").select("row", F.col("row.doc_id").alias("doc_id"), F.sha2("text", 256).alias("digest"))
    chars = F.coalesce(F.char_length("row.text"), F.lit(0))
    marks = write_and_reload(docs.sparkSession, others.select("doc_id", "digest", chars.alias("n_chars")), "copies")
    best = marks.groupBy("digest").agg(F.expr(STAYS).alias("doc_id"))
    same = lambda left, right: left.doc_id.eqNullSafe(right.doc_id) & (left.digest == right.digest)
    repeated = marks.groupBy("doc_id", "digest").agg(F.count("*").alias("rows")).where("rows > 1").drop("rows")
    if repeated.isEmpty():
        return alone.unionByName(others.join(best, same(others, best), "left_semi").select("row.*"))
    kept = others.join(best, same(others, best), "left_semi").dropDuplicates(["doc_id", "digest"])
    return alone.unionByName(kept.select("row.*"))
