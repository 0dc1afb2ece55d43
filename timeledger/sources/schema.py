"""Loading ledger extracts written by older schema versions.

Version 0 had ``tasks.key`` (now ``user_key``) and no ``categories.user_key``
or ``sessions.input_type``; version 1 added those; version 2 added
``time_log.start_ts`` and ``end_ts``.  Upgrading renames and adds typed NULL
columns by name, so extracts of every version union with current tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.model import DIMENSION, SESSIONS, TIME_LOG, Ledger

CURRENT_VERSION = 2
_SCHEMAS = {"time_log": TIME_LOG, "tasks": DIMENSION, "categories": DIMENSION, "sessions": SESSIONS}


def table_version(df: DataFrame, table: str) -> int:
    """The schema version a single table's columns show (the highest it can be)."""
    cols = set(df.columns)
    if table == "tasks":
        return 0 if "key" in cols and "user_key" not in cols else CURRENT_VERSION
    if table == "categories":
        return 0 if "user_key" not in cols else CURRENT_VERSION
    if table == "sessions":
        return 0 if "input_type" not in cols else CURRENT_VERSION
    if table == "time_log":
        return 1 if not {"start_ts", "end_ts"} <= cols else CURRENT_VERSION
    raise ValueError(f"unknown ledger table {table!r}")


def ledger_version(ledger: Ledger) -> int:
    """A ledger's version: the lowest version any of its tables shows."""
    tables = {"time_log": ledger.time_log, "tasks": ledger.tasks, "categories": ledger.categories}
    if ledger.sessions is not None:
        tables["sessions"] = ledger.sessions
    return min(table_version(df, name) for name, df in tables.items())


def upgrade_table(df: DataFrame, table: str) -> DataFrame:
    """Bring one table to the current schema: rename ``key``, add missing columns as NULL.

    Columns are matched by name and cast to the current types; a current
    table passes through unchanged, so upgrading twice changes nothing.
    """
    if table == "tasks" and "key" in df.columns and "user_key" not in df.columns:
        df = df.withColumnRenamed("key", "user_key")
    schema = _SCHEMAS[table]
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def upgrade_ledger(ledger: Ledger) -> tuple[Ledger, int]:
    """Upgrade every table of a ledger; returns the ledger and its source version."""
    version = ledger_version(ledger)
    upgraded = Ledger(
        time_log=upgrade_table(ledger.time_log, "time_log"),
        categories=upgrade_table(ledger.categories, "categories"),
        tasks=upgrade_table(ledger.tasks, "tasks"),
        sessions=None if ledger.sessions is None else upgrade_table(ledger.sessions, "sessions"),
    )
    return upgraded, version


def combine_versions(extracts: list[Ledger]) -> DataFrame:
    """Upgraded facts of several extracts, tagged with ``source_version``."""
    out = None
    for extract in extracts:
        upgraded, version = upgrade_ledger(extract)
        tagged = upgraded.time_log.withColumn("source_version", F.lit(version).cast("int"))
        out = tagged if out is None else out.unionByName(tagged)
    return out
