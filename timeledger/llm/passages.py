"""Removes every passage of a given number of words that occurs more than once.

All suffixes that begin a passage (a window of that many words) would fill one large suffix
tree, whose deep internal nodes are the repeated passages.  Only its parts are ever built:

- the rarest-looking few words of a window, its anchor, are the prefix that decides where it
  belongs.  Equal windows have equal anchors at equal places.  Neighbouring windows with the same
  anchor travel together as one stretch of text;
- an anchor that occurs once leads to a single leaf, so its windows go nowhere;
- equal stretches share one path, so they are counted and only one of them goes on;
- anchors with few different stretches are put together to groups that fit in memory, and
  each group's subtree is built down to the depth of a window;
- an anchor with many different stretches takes whole windows as prefixes instead.  Such a
  subtree is a single node, so that counting suffices and no task holds them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.arrays import blocks, spread
from timeledger.llm.repeats import NO_ID, TEXT, flat_spans, possibly_shared, record, with_spans
from timeledger.llm.shipping import map_arrow
from timeledger.llm.windows import StringHashes, anchored_runs
from timeledger.llm.words import Words, covered
from timeledger.sources.sinks import write_and_reload

#: Words of an anchor.
ANCHOR = 8
#: Different stretches that an anchor may have before its windows are counted one by one.
MANY = 2_000
#: Stretches whose subtree is built at once.
GROUP = 20_000
BLOCK = 1 << 20
RUNS = "doc_id long, digest long, first int, last int, core long, hull long"
STRETCHES = "doc_id long, digest long, first int, last int, core long, many int, text binary"


def stretches(texts: DataFrame, width: int) -> DataFrame:
    """Runs of windows with one anchor: the words they start at, and hashes of the anchor (``core``) and of all their words (``hull``)."""

    def find(batches):
        for batch in batches:
            for rows, data, offsets in blocks(batch.column("text"), BLOCK):
                words = Words.of(data, offsets)
                hashes = StringHashes(words.hashes())
                first, last, anchor = anchored_runs(hashes, words.offsets, width, ANCHOR)
                text = np.searchsorted(words.offsets, first, "right") - 1
                ids = (batch.column(c)[rows].take(pa.array(text)) for c in TEXT)
                start = words.offsets[text]
                yield record(RUNS, *ids, first - start, last - start, hashes.of(anchor, anchor + ANCHOR), hashes.of(first, last + width))

    return map_arrow(texts, find, RUNS)


def cut_stretches(texts: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """The words of each stretch in ``places``."""

    def cut(batches):
        for batch in batches:
            for rows, data, offsets in blocks(batch.column("text"), BLOCK):
                part = batch.slice(rows.start, rows.stop - rows.start)
                words = Words.of(data, offsets)
                row, at = flat_spans(part.column("spans"))
                begin = words.starts[words.offsets[row] + at["first"]]
                end = words.ends[words.offsets[row] + at["last"] + width - 1]
                text = pa.array([data[a:b].tobytes() for a, b in zip(begin, end, strict=True)], pa.binary())
                ids = (part.column(c).take(pa.array(row)) for c in TEXT)
                yield record(STRETCHES, *ids, at["first"], at["last"], at["core"], at["many"], text)

    return map_arrow(with_spans(texts, places, TEXT, ["first", "last", "core", "many"]), cut, STRETCHES)


def under_deep_nodes(codes: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Which ``suffixes`` of ``codes`` share their first ``depth`` items with another.

    Ranks the suffixes by their first 1, 2, 4, ... items.  Equal ranks are one node of the
    suffix tree at that depth, with the suffixes as leaves below it.
    """
    node, level = np.unique(codes, return_inverse=True)[1], 1
    while level < depth:
        step = min(level, depth - level)
        node = np.unique(node[:-step] * (int(node.max()) + 1) + node[step:], return_inverse=True)[1]
        level += step
    node = node[suffixes]
    return np.bincount(node, minlength=1)[node] > 1


def windows_of(batch: pa.RecordBatch | pa.Table, width: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a batch of stretches, and the row and first word of all windows."""
    text = batch.column("text")
    text = text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text
    (_, data, offsets), = blocks(text, 1 << 62)
    words = Words.of(data, offsets)
    count = np.diff(words.offsets) - width + 1
    return words, np.repeat(np.arange(len(count)), count), spread(words.offsets[:-1], count)


def repeated_windows(found: DataFrame, width: int) -> DataFrame:
    """The windows of these stretches that occur in more than one of them: ``first`` and ``last`` are the same word."""
    spans = "doc_id long, digest long, first int, last int"
    groups = max(1, found.count() // GROUP)

    def search(group: pa.Table) -> pa.Table:
        words, row, start = windows_of(group, width)
        deep = under_deep_nodes(words.hashes(), start, width)
        row, start = row[deep], start[deep]
        place = pa.array(start - words.offsets[row] + group["first"].to_numpy()[row], pa.int32())
        return pa.table([group[c].take(pa.array(row)) for c in TEXT] + [place, place], [*TEXT, "first", "last"])

    few = found.where("many = 0").groupBy(F.pmod("core", F.lit(groups))).applyInArrow(search, spans)

    def split(batches):
        for batch in batches:
            if batch.num_rows:
                words, row, start = windows_of(batch, width)
                window = StringHashes(words.hashes()).of(start, start + width)
                place = start - words.offsets[row] + batch.column("first").to_numpy()[row]
                yield record(f"{spans}, window long", *(batch.column(c).take(pa.array(row)) for c in TEXT), place, place, window)

    windows = write_and_reload(found.sparkSession, map_arrow(found.where("many = 1"), split, f"{spans}, window long"), "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("rows")).where("rows > 1")
    return few.union(windows.join(again, "window", "left_semi").drop("window"))


def remove_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and kept (the other words, one space between them, as UTF-8).

    Words are what white space separates, letter for letter.  A word goes if ``width``
    consecutive words that include it also start anywhere else, in this text or another, overlaps
    included; all are judged on the input.  Null texts count as empty, and texts of fewer
    words stay whole.  Rows that repeat a document are repeats of each other.
    """
    if width <= ANCHOR:
        raise ValueError(f"width must be over {ANCHOR}")
    spark = docs.sparkSession
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(
        F.coalesce(doc_id, F.lit(NO_ID)).alias("doc_id"),
        F.xxhash64("doc_id", "text").alias("digest"),
        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"),
    )
    runs = write_and_reload(spark, possibly_shared(stretches(texts, width)), "stretches")
    kinds = runs.groupBy("core", "hull").agg(F.count("*").alias("rows"), *(F.first(c).alias(c) for c in [*TEXT, "first", "last"]))
    kinds = write_and_reload(spark, kinds, "kinds")
    whole = runs.join(kinds.where("rows > 1").select("core", "hull"), ["core", "hull"], "left_semi")
    several = kinds.groupBy("core").agg((F.count("*") > MANY).cast("int").alias("many"), F.count("*").alias("kinds")).where("kinds > 1")
    places = kinds.join(several, "core").select(*TEXT, "first", "last", "core", "many")
    found = write_and_reload(spark, cut_stretches(texts, places, width), "stretches")
    spans = whole.select(*TEXT, "first", "last").union(repeated_windows(found, width))

    def remove(batches):
        for batch in batches:
            for rows, data, offsets in blocks(batch.column("text"), BLOCK):
                words = Words.of(data, offsets)
                row, at = flat_spans(batch.column("spans")[rows])
                begin = words.offsets[row]
                gone = covered(begin + at["first"], begin + at["last"] + width, len(words.starts))
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.offsets])
                columns = [pa.array(np.diff(words.offsets)), pa.array(removed), words.joined(~gone)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], *columns], ["doc_id", "n_words", "n_removed", "kept"])

    marked = with_spans(texts, spans, TEXT, ["first", "last"], "left")
    kept = map_arrow(marked, remove, "doc_id long, n_words long, n_removed long, kept binary")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
