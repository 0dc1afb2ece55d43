"""Removes every passage of a given length that occurs more than once, to the byte.

Windows (strings of that length) that share their anchor form runs; equal windows lie in
runs with equal anchors.  So runs are compared by anchor only:

- a run whose whole span occurs again is repeated as a whole (the inside of copies);
- an anchor with only one kind of span has nothing else to find;
- for others, one span of each kind is cut out of its text.  Anchors are put together to
  groups that fit in memory, in which single windows are compared;
- the windows of an anchor with very many kinds of spans are counted by Spark instead.

So the work beyond hashing each text once follows the edges of repeated passages, not
their number of copies, and no task ever holds a group of unbounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.arrays import blocks, spread
from timeledger.llm.shipping import map_arrow
from timeledger.llm.windows import GRAM, StringHashes, anchored_runs
from timeledger.sources.sinks import write_and_reload

#: Texts are identified by both; rows equal in both have equal texts and lose the same bytes.
TEXT = ["doc_id", "digest"]
SPANS = "doc_id long, digest long, first int, last int"
RUNS = f"{SPANS}, core long, hull long"
PIECES = f"{SPANS}, core long, many int, text binary"
#: Stands for a null doc_id, which joins would lose.
NO_ID = -(1 << 63)
#: Kinds of spans that an anchor may have before Spark counts its windows.
MANY = 20_000
#: Spans whose windows are compared at once.
GROUP = 20_000
BLOCK = 1 << 19
#: 64-bit words of the bit set that tells which anchors occur again.
FILTER_WORDS = 1 << 17


def record(schema: str, *columns) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    kinds = [types[c.split()[1]] for c in schema.split(", ")]
    as_array = lambda c, kind: c if isinstance(c, pa.Array) else pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(kind)
    return pa.RecordBatch.from_arrays([as_array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def first_runs(texts: DataFrame, width: int) -> DataFrame:
    """The runs of every text, with hashes of their anchors (``core``) and spans (``hull``)."""

    def find(batches):
        for batch in batches:
            for rows, data, offsets in blocks(batch.column("text"), BLOCK):
                hashes = StringHashes(data)
                first, last, anchor = anchored_runs(hashes, offsets, width)
                text = np.searchsorted(offsets, first, "right") - 1
                doc_id, digest = (batch.column(c)[rows].take(pa.array(text)) for c in TEXT)
                start = offsets[text]
                core, hull = hashes.of(anchor, anchor + GRAM), hashes.of(first, last + width)
                yield record(RUNS, doc_id, digest, first - start, last - start, core, hull)

    return map_arrow(texts, find, RUNS)


def possibly_shared(runs: DataFrame) -> DataFrame:
    """``runs`` without most of those whose core occurs once; a bit set of fixed size tells."""
    word, bit = F.pmod("core", F.lit(FILTER_WORDS)), "shiftleft(1L, int(pmod(shiftright(core, 20), 64)))"
    shared = runs.groupBy("core").agg(F.count("*").alias("rows")).where("rows > 1")
    words = shared.groupBy(word.alias("word")).agg(F.expr(f"bit_or({bit})").alias("bits"))
    # FILTER_WORDS rows at most
    marked = runs.withColumn("word", word).join(F.broadcast(words), "word")
    return marked.where(f"bits & {bit} != 0").drop("word", "bits")


def flat_spans(spans: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row of each span in a column of lists, and the fields of all spans."""
    row = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(int))
    flat = spans.flatten()
    return row, {f.name: flat.field(f.name).to_numpy().astype(np.int64) for f in flat.type}


def with_spans(texts: DataFrame, places: DataFrame, keys: list[str], fields: list[str], how: str = "inner") -> DataFrame:
    """``texts`` with their places as an array, as long as a text has runs at most."""
    spans = places.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias("spans"))
    return texts.join(spans, keys, how)


def cut_pieces(texts: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """The bytes that the runs in ``places`` span."""

    def cut(batches):
        for batch in batches:
            row, at = flat_spans(batch.column("spans"))
            data = [t.as_buffer() for t in batch.column("text")]
            found = [data[r][a : b + width].to_pybytes() for r, a, b in zip(row, at["first"], at["last"], strict=True)]
            ids = (batch.column(c).take(pa.array(row)) for c in TEXT)
            yield record(PIECES, *ids, *at.values(), pa.array(found, pa.binary()))

    return map_arrow(with_spans(texts, places, TEXT, ["first", "last", "core", "many"]), cut, PIECES)


def windows_of(pieces: pa.RecordBatch | pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all windows of the pieces: the row, the start in the whole text and the hash.

    Pieces are hashed a block at a time, as that takes many times the memory of their bytes.
    """
    text, first = pieces.column("text"), pieces.column("first").to_numpy()
    found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint64))]
    for rows, data, offsets in blocks(text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text, BLOCK):
        count = np.diff(offsets) - width + 1
        row, start = np.repeat(np.arange(len(count)), count), spread(offsets[:-1], count)
        place = start - offsets[row] + first[rows][row]
        found.append(((row + rows.start).astype(np.int32), place.astype(np.int32), StringHashes(data).of(start, start + width)))
    row, start, window = map(np.concatenate, zip(*found, strict=True))
    return row, start, window


def occur_again(values: np.ndarray) -> np.ndarray:
    """The positions of all values that aren't the only one of their kind."""
    order = np.argsort(values)
    ordered = values[order]
    same = np.flatnonzero(ordered[1:] == ordered[:-1])
    again = np.zeros(len(values), bool)
    again[order[same]] = again[order[same + 1]] = True
    return np.flatnonzero(again)


def repeated_windows(pieces: DataFrame, width: int) -> DataFrame:
    """Runs of windows that occur in more than one of the (different) pieces."""
    groups = max(1, pieces.count() // GROUP)

    def compare(group: pa.Table) -> pa.Table:
        row, start, window = windows_of(group, width)
        again = occur_again(window)
        ends = np.ones(len(again) + 1, bool)
        ends[1:-1] = (np.diff(again) > 1) | (np.diff(row[again]) > 0)
        first, last = again[ends[:-1]], again[ends[1:]]
        ids = [group[c].take(pa.array(row[first])) for c in TEXT]
        return pa.table([*ids, pa.array(start[first], pa.int32()), pa.array(start[last], pa.int32())], [*TEXT, "first", "last"])

    def split(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                row, start, window = windows_of(part := batch.slice(i, 1024), width)
                yield record(f"{SPANS}, window long", *(part.column(c).take(pa.array(row)) for c in TEXT), start, start, window)

    few = pieces.where("many = 0").groupBy(F.pmod("core", F.lit(groups))).applyInArrow(compare, SPANS)
    windows = map_arrow(pieces.where("many = 1"), split, f"{SPANS}, window long")
    windows = write_and_reload(pieces.sparkSession, windows, "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("rows")).where("rows > 1")
    return few.union(windows.join(again, "window", "left_semi").drop("window"))


def with_cut_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` (a flag for each byte of a text) with all bytes of the characters that it takes a part of."""
    first = (data & 0xC0) != 0x80
    first[0] = True
    first = np.flatnonzero(first)
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(first, append=len(data)))


def cut_out(docs: DataFrame, width: int, keep: list[str], whole_characters: bool = False) -> DataFrame:
    """The result of ``remove_repeats`` with the columns to keep in a struct ``row``.

    With ``whole_characters``, ``kept`` also lacks the rest of each character that a removed run cuts.
    """
    if width <= GRAM:
        raise ValueError(f"width must be over {GRAM}")
    spark = docs.sparkSession
    with_row = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.xxhash64("doc_id", "text").alias("digest"),
        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"),
        F.struct(*keep).alias("row"),
    )
    texts = with_row.drop("row")
    # Hashing the texts twice is cheaper than storing the runs of all of them.
    runs = write_and_reload(spark, possibly_shared(first_runs(texts, width)), "runs")
    kinds = runs.groupBy("core", "hull").agg(F.count("*").alias("rows"), *(F.first(c).alias(c) for c in [*TEXT, "first", "last"]))
    kinds = write_and_reload(spark, kinds, "kinds")
    whole = runs.join(kinds.where("rows > 1").select("core", "hull"), ["core", "hull"], "left_semi")
    several = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    several = several.select("core", (F.col("kinds") > MANY).cast("int").alias("many"))
    places = kinds.join(several, "core").select(*TEXT, "first", "last", "core", "many")
    pieces = write_and_reload(spark, cut_pieces(texts, places, width), "pieces")
    ranges = whole.select(*TEXT, "first", "last").union(repeated_windows(pieces, width))

    def remove(batches):
        for batch in batches:
            texts, spans = batch.column("text"), batch.column("spans")
            rows = []
            for text, span in zip(texts, spans, strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if not span.is_valid:
                    rows.append((len(data), 0, 0, data.tobytes()))
                    continue
                covered = np.zeros(len(data) + 1, np.int64)
                np.add.at(covered, span.values.field("first").to_numpy(), 1)
                np.add.at(covered, span.values.field("last").to_numpy() + width, -1)
                gone = np.cumsum(covered[:-1]) > 0
                begins = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                left_out = with_cut_characters(data, gone) if whole_characters else gone
                rows.append((len(data), int(gone.sum()), begins, data[~left_out].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = with_spans(with_row, ranges, TEXT, ["first", "last"], "left")
    row = f"row {with_row.schema['row'].dataType.simpleString()}"
    return map_arrow(marked, remove, f"{row}, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the other bytes).

    Texts are taken as UTF-8.  A byte goes if a string of ``width`` bytes that covers it
    also starts anywhere else, in this text or another, overlaps included; all strings are
    judged on the input.  Null texts count as empty, and texts shorter than ``width`` stay
    whole.  Rows that repeat a document are repeats of each other.
    """
    return cut_out(docs, width, ["doc_id"]).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def drop_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """``docs`` with the rest of each text; ``n_chars``, if there is one, is counted anew.

    Of a character that a removed passage cuts, no part stays.  Texts without such a passage
    stay as they are, but for bytes that aren't UTF-8, which become U+FFFD.
    """
    others = [c for c in docs.columns if c != "text"]
    rest = F.expr("make_valid_utf8(cast(kept as string))")
    rest = cut_out(docs, width, others, whole_characters=True).select("row.*", rest.alias("text"))
    if "n_chars" in others:
        rest = rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)
