"""Dense sequence numbers and running sums over rows in order, without a task that holds a whole owner.

New ledger ids continue each owner's sequence in a given order.  A plain
``row_number().over(partitionBy(owner))`` would sort an owner's rows in one
task, and one owner (a shared team account) may hold a large share of all
rows, even of one day.  So the rows are cut into slices: ranges of the sorted
table, whose borders Spark picks so that they are about equally large, whoever
the rows belong to.  What each slice holds is counted, a small window over the
counts gives every owner's offset in each slice, and the place within the slice
finishes the number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.sources.sinks import write_and_reload


def in_slices(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with the number of each row's slice (``_slice``) and its place in the whole order (``_place``).

    Slices follow each other in ``order``, and so do places, with gaps between slices.  The
    result is stored, as the borders may differ when they are picked again.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ordered.withColumn("_place", F.monotonically_increasing_id())
    stored = write_and_reload(df.sparkSession, placed, "slices")
    return stored.withColumn("_slice", F.shiftright("_place", 33))


def number_rows(
    df: DataFrame,
    by: list[str],
    order: list[str],
    out: str,
    base: str | None = None,
    chunk: list[str] | None = None,
) -> DataFrame:
    """Add ``out`` = ``base`` + rank of the row within ``by`` ordered by ``order``.

    ``base`` (a column constant within ``by``) is added to the rank; without it ranks
    count from 1.  ``chunk`` names columns that already cut the rows into small parts,
    such as ranges of unique ids: sorting by ``chunk`` then ``order`` must equal sorting by
    ``order``.  The rows then needn't be stored in slices.
    """
    before = lambda part: Window.partitionBy(*by).orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    rows_before = lambda part: F.coalesce(F.sum("_rows").over(before(part)), F.lit(0))
    if chunk is None:
        df = in_slices(df, [*by, *order])
        starts = df.groupBy(*by, "_slice").agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        offsets = starts.select(*by, "_slice", (rows_before(["_slice"]) - F.col("_first") + 1).alias("_offset"))
        ranked = df.join(offsets, [*by, "_slice"]).withColumn(out, F.col("_offset") + F.col("_place"))
    else:
        counts = df.groupBy(*by, *chunk).agg(F.count("*").alias("_rows"))
        offsets = counts.select(*by, *chunk, rows_before(chunk).alias("_offset"))
        local: Column = F.row_number().over(Window.partitionBy(*by, *chunk).orderBy(*order))
        ranked = df.withColumn("_place", local).join(offsets, [*by, *chunk])
        ranked = ranked.withColumn(out, F.col("_offset") + F.col("_place"))
    if base is not None:
        ranked = ranked.withColumn(out, F.col(out) + F.col(base))
    return ranked.withColumn(out, F.col(out).cast("long")).drop("_offset", "_place", "_slice")
