"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.sources.sinks import write_and_reload


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest node around: larger neighbours of each node, or smaller ones."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(turned) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    hung = around.join(least, "a")
    if large:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return hung.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node (``node``) and the smallest node it is connected to (``root``).

    ``links`` has two columns of the same integer type.  Each round hangs nodes on
    smaller ones and is written to the checkpoint folder; the rounds grow with the
    logarithm of the number of nodes.  No links give no rows.
    """
    spark = links.sparkSession
    links = links.toDF("a", "b").where("a != b").distinct()
    state = None
    while True:
        links = write_and_reload(spark, _star(_star(links, True), False), "links")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        state = found
