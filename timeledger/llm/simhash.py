"""Links documents whose texts are nearly alike by 64-bit fingerprints of their words.

Fingerprints of few differing bits are found by pigeonring filtering.  Of four segments
in a ring, some chain of neighbours, from a segment on, keeps within its share of the
distance at every length: with at most three bits in all, none differs in the first
segment, one at most in the first two, and two in the first three.  The first two steps
make the keys by which Spark brings candidates together; the others prune them before
the full comparison.  Only different fingerprints are compared, large groups in tiles
of bounded size, and each tile returns links that connect its members, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.components import connected_components
from timeledger.llm.shipping import map_arrow
from timeledger.sources.sinks import write_and_reload

SEED = 42
SEGMENTS, SEGMENT_BITS = 4, 16
#: Fingerprints of one key that are compared in one step.
TILE = 1024


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set where it is set in over half the hashes of the text's word sequences."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [0, *accumulate(len(w) + 1 for w in words)]
    spans = zip(ends, [e - 1 for e in ends[min(shingle, len(words)) :]], strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (the bits of an unsigned integer) of every row."""

    def compute(batches):
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes(), shingle) for t in batch.column("text")]
            found = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(texts, compute, "doc_id long, fingerprint long")


def chain_keys(prints: DataFrame) -> DataFrame:
    """Keys that two fingerprints share if a chain begins with an equal segment and one bit's difference.

    One differing bit leaves three quarters of the second segment equal, so there is a
    key for each segment and each quarter left out.  ``turned`` is the fingerprint with
    the chain's first segment in its lowest bits.
    """
    starts = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))
    quarters = F.explode(F.sequence(F.lit(0), F.lit(3)))
    turn = "if(start = 0, fingerprint, shiftrightunsigned(fingerprint, 16 * start) | shiftleft(fingerprint, 64 - 16 * start))"
    key = "(turned & 4294967295L & ~shiftleft(15L, 16 + 4 * quarter)) | shiftleft(cast(4 * start + quarter as bigint), 32)"
    turned = prints.select("fingerprint", starts.alias("start")).withColumn("turned", F.expr(turn))
    return turned.select("start", "turned", quarters.alias("quarter")).select("start", "turned", F.expr(key).alias("key"))


def close_pairs(group: np.ndarray, turned: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within a group (equal neighbours in ``group``) that pass the chain and the distance."""
    left, right, step = [], [], 1
    at = np.arange(len(group) - 1)
    while len(at := at[at + step < len(group)]) and len(at := at[group[at] == group[at + step]]):
        differ, near = turned[at] ^ turned[at + step], at
        for length in range(2, SEGMENTS + 1):
            bits = np.uint64((1 << SEGMENT_BITS * length) - 1)
            passed = np.bitwise_count(differ & bits) <= length * distance // SEGMENTS
            differ, near = differ[passed], near[passed]
        left.append(near)
        right.append(near + step)
        step += 1
    return np.concatenate([*left, np.zeros(0, np.int64)]), np.concatenate([*right, np.zeros(0, np.int64)])


def joined_links(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each position the smallest one that the pairs connect it to."""
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted batches dealt anew, so that rows of equal ``key`` stay together."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest:
        yield rest


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the different fingerprints with at most ``distance`` differing bits."""
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"distance must be from 0 to {SEGMENTS - 1}")

    def link(batches):
        for table in whole_groups(batches, "tile"):
            start, turned = table.column("start").to_numpy(), table.column("turned").to_numpy().view(np.uint64)
            root = joined_links(len(turned), *close_pairs(table.column("tile").to_numpy(), turned, distance))
            linked = np.flatnonzero(root != np.arange(len(root)))
            shift = (SEGMENT_BITS * start[linked]).astype(np.uint64)
            back = lambda x: (x << shift | np.where(shift > 0, x >> (np.uint64(64) - shift) % np.uint64(64), 0)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(back(turned[linked])), pa.array(back(turned[root[linked]]))], ["a", "b"]
            )

    keys = chain_keys(prints)
    sizes = keys.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    # A group of n tiles meets as pairs of tiles; a small one is a single tile, paired with itself.
    tiles = F.ceil(F.col("rows") / TILE).cast("int")
    placed = keys.join(sizes, "key").withColumn("tiles", tiles)
    placed = placed.withColumn("own", F.pmod(F.xxhash64("turned"), F.col("tiles")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    tiled = placed.select(pair.alias("tile"), "start", "turned")
    return map_arrow(tiled.repartition("tile").sortWithinPartitions("tile"), link, "a long, b long").distinct()


def link_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Words are what ASCII white space separates, with A-Z in lower case; a fingerprint
    sums up all sequences of ``shingle`` words, repeats included, or the whole text if it
    has fewer.  Null and empty texts have fingerprint zero.  Texts are linked if their
    fingerprints differ in at most ``distance`` bits, and ``component_id`` is the smallest
    doc_id that links lead to (null only if no row there has one).  Repeated rows stay.
    """
    spark = docs.sparkSession
    rows = write_and_reload(spark, fingerprints(docs, shingle), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(link_fingerprints(prints, distance))
    rooted = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = write_and_reload(spark, rooted, "roots")
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with the first document of each group of linked texts, all columns unchanged."""
    stay = link_near_copies(docs, shingle, distance).where("doc_id <=> component_id")
    stay = stay.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(stay, docs.doc_id.eqNullSafe(F.col("_id")), "left_semi")
