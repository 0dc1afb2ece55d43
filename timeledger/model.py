"""Schemas, policy settings and the ledger holder.

A ledger is four tables: ``time_log`` (facts), ``categories`` (work modes),
``tasks`` (accounts charged) and ``sessions`` (one lineage row per commit).
Facts and sessions are keyed by ``(owner_id, id)``; the two dimensions are
shared by all owners and keyed by ``id``.
"""

from __future__ import annotations

import getpass
import platform
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIME_LOG = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("comment", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
])

DIMENSION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_key", T.StringType()),
    T.StructField("name", T.StringType()),
])

SESSIONS = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("input_type", T.StringType()),
])

ENTRY_LINES = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("entered_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

APPOINTMENTS = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("duration_min", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("busy_status", T.IntegerType()),
    T.StructField("all_day", T.BooleanType()),
])

OVERRIDES = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

TIMER_EVENTS = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
    T.StructField("args", T.StringType()),
])

TIMER_RECEIPTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

TIMESHEET_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "time_log": TIME_LOG,
    "categories": DIMENSION,
    "tasks": DIMENSION,
    "sessions": SESSIONS,
    "replica_time_log": TIME_LOG,
    "replica_tasks": DIMENSION,
    "replica_sessions": SESSIONS,
    "entry_lines": ENTRY_LINES,
    "appointments": APPOINTMENTS,
    "overrides": OVERRIDES,
    "timer_events": TIMER_EVENTS,
    "timer_receipts": TIMER_RECEIPTS,
    "timesheet_files": TIMESHEET_FILES,
}

FACT_COLUMNS = [f.name for f in TIME_LOG.fields]
SESSION_COLUMNS = [f.name for f in SESSIONS.fields]
DIMENSION_COLUMNS = [f.name for f in DIMENSION.fields]


@dataclass(frozen=True)
class Policy:
    """Scalar settings shared by every owner.

    The defaults are the stock configuration: entries of at most 9 hours,
    default category key 2 and task key ``d``, task ``i`` is incidental
    (overhead), a deep-work goal of 300 hours a year, and calendar events
    that are all-day, free (0) or out of office (3) are skipped.
    """

    max_entry_hours: float = 9.0
    default_category: int = 2
    default_task: str = "d"
    incidental_tasks: tuple[str, ...] = ("i",)
    deep_work_category: str = "Deep Work"
    deep_work_goal_hours: float = 300.0
    skip_all_day: bool = True
    skip_subjects: tuple[str, ...] = ()
    skip_busy_statuses: tuple[int, ...] = (0, 3)
    minor_mode_threshold: float = 0.005

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)


@dataclass(frozen=True)
class Origin:
    """What makes new sessions: the program's version, its user and the platform it runs on."""

    app_version: str | None = None
    user: str = field(default_factory=getpass.getuser)
    platform: str = field(default_factory=platform.system)


@dataclass(frozen=True)
class Ledger:
    """The four ledger tables as DataFrames."""

    time_log: DataFrame
    categories: DataFrame
    tasks: DataFrame
    sessions: DataFrame = field(default=None)

    def with_(self, **changes) -> "Ledger":
        return replace(self, **changes)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``{folder}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_ledger(spark: SparkSession, folder: str, prefix: str = "") -> Ledger:
    """Load a ledger stored as Parquet tables in ``folder``.

    ``prefix`` selects a copy stored beside the master (``replica_``); a copy
    shares the master's ``categories``, which are one list for everybody.
    """
    return Ledger(
        time_log=read_table(spark, folder, f"{prefix}time_log"),
        categories=read_table(spark, folder, "categories"),
        tasks=read_table(spark, folder, f"{prefix}tasks"),
        sessions=read_table(spark, folder, f"{prefix}sessions"),
    )
