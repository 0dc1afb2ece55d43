"""Timer events that reach a live stream late, and what they change about finished timers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.model import TIMER_EVENTS, Policy
from timeledger.operators.timers import close_timers, distinct_events, pair_timers
from timeledger.streaming.timers import ENTRY_COLUMNS

ALLOWED = dt.timedelta(hours=24)


def late_events(events: DataFrame, receipts: DataFrame, allowed: dt.timedelta = ALLOWED) -> DataFrame:
    """Events that first arrived more than ``allowed`` after they happened, each ``seq`` once.

    ``events`` may be a stream.  Its state then holds the numbers of late events only.
    """
    first = receipts.groupBy("seq").agg(F.min("arrived_at").alias("arrived_at"))
    late = events.join(first, "seq").where(F.col("arrived_at") > F.col("ts") + F.lit(allowed))
    return late.select(*TIMER_EVENTS.names, "arrived_at").dropDuplicates(["seq"])


def stream_late_events(
    spark: SparkSession, source: str, receipts: DataFrame, output: str, checkpoint: str, allowed: dt.timedelta = ALLOWED
) -> DataFrame:
    """Read all new events under ``source`` as a stream and append the late ones to the table ``output``."""
    late = late_events(spark.readStream.schema(TIMER_EVENTS).parquet(source), receipts, allowed)
    writer = late.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(late.schema).parquet(output)


def timer_corrections(
    events: DataFrame, late: DataFrame, categories: DataFrame, tasks: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Entries to withdraw from, and to add to, those made without the ``late`` events.

    Only owners with late events can have any, so only their events are paired.
    """
    events = distinct_events(events.join(late.select("owner_id").distinct(), "owner_id", "left_semi"))

    def entries(some: DataFrame) -> DataFrame:
        return close_timers(pair_timers(some), some, categories, tasks, policy).select(*ENTRY_COLUMNS)

    live = entries(events.join(late.select("seq"), "seq", "left_anti")).withColumn("side", F.lit(-1))
    true = entries(events).withColumn("side", F.lit(1))
    changes = live.unionByName(true).groupBy(*ENTRY_COLUMNS).agg(F.sum("side").alias("side")).where("side != 0")
    change = F.when(F.col("side") > 0, "add").otherwise("withdraw")
    return changes.select(change.alias("change"), *ENTRY_COLUMNS)
