"""Timers that ran at the same time, whose hours reports count more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.functions.numbering import in_slices

HOUR = 3_600_000_000


def double_counted_hours(time_log: DataFrame) -> DataFrame:
    """Per owner and day: the timers that ran, their hours added up, and the hours on the clock during which any ran.

    A timer is a fact with a start and a later end.  Time past midnight belongs to the day on
    which it passes.  Within a day, a timer adds to the clock what lies after the end of all
    timers that started before it.  That end is carried over slices of the sorted timers, so that
    no task holds all timers of a day.
    """
    timers = time_log.where("end_ts > start_ts").select("owner_id", "start_ts", "end_ts")
    last_day = F.expr("to_date(end_ts - INTERVAL 0.000001 SECOND)")
    parts = timers.withColumn("date", F.explode(F.sequence(F.to_date("start_ts"), last_day)))
    # Microseconds since the day began.
    of_day = lambda ts: F.expr(f"timestampdiff(MICROSECOND, cast(date AS timestamp_ntz), {ts})")
    parts = parts.select(
        "owner_id", "date",
        F.greatest(of_day("start_ts"), F.lit(0)).alias("start"),
        F.least(of_day("end_ts"), F.lit(24 * HOUR)).alias("end"),
    )
    parts = in_slices(parts, ["owner_id", "date", "start", "end"])
    day = ["owner_id", "date"]
    earlier = lambda window: F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    slices = parts.groupBy(*day, "_slice").agg(F.max("end").alias("end"))
    slices = slices.select(*day, "_slice", earlier(Window.partitionBy(*day).orderBy("_slice")).alias("_before"))
    within = earlier(Window.partitionBy(*day, "_slice").orderBy("_place"))
    parts = parts.withColumn("_within", within).join(slices, [*day, "_slice"])
    reached = F.greatest("start", "_within", "_before")
    hours = lambda micros: F.sum(micros) / F.lit(float(HOUR))
    return parts.groupBy(*day).agg(
        F.count("*").alias("timers"),
        hours(F.col("end") - F.col("start")).alias("timer_hours"),
        hours(F.greatest(F.col("end") - reached, F.lit(0))).alias("clock_hours"),
    )
