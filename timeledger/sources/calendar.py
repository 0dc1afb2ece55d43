"""Exported calendar events assigned to days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALENDAR_COLUMNS = [
    "owner_id", "event_id", "date", "start_ts", "end_ts", "duration_min", "subject", "categories",
    "busy_status", "all_day",
]


def calendar_days(appointments: DataFrame, on=None) -> DataFrame:
    """Events that lie within one day, with that ``date``.

    An event belongs to the date of its start when it ends no later than the
    next midnight; events crossing midnight belong to no day.  Re-exported
    copies of an event count once.  ``on`` keeps one date (a range filter on
    ``start_ts``, pushed to the scan).
    """
    events = appointments
    if on is not None:
        day = on if isinstance(on, dt.date) else dt.date.fromisoformat(str(on))
        start = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
        end = F.lit(f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
        events = events.where((F.col("start_ts") >= start) & (F.col("start_ts") < end))
    events = events.distinct().withColumn("date", F.to_date("start_ts"))
    midnight = F.date_add("date", 1).cast("timestamp_ntz")
    return events.where(F.col("end_ts") <= midnight).select(*CALENDAR_COLUMNS)
