"""Reconciling a diverged replica of a ledger with its master.

Conflicts are a keyed symmetric difference: each table is full-outer joined
with its replica on its key, comparing columns by name with NULL equal to
NULL.  Merging appends the replica's version of every conflicting fact to
the master under a new id, together with the conflicting sessions and tasks
those copies use, so both versions survive.  Inputs are never modified: the
merged master and the pruned replica are new snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.functions.numbering import number_rows
from timeledger.model import DIMENSION_COLUMNS, FACT_COLUMNS, SESSION_COLUMNS, Ledger
from timeledger.sources.schema import upgrade_table

KEYS = {
    "time_log": ["owner_id", "id"],
    "sessions": ["owner_id", "id"],
    "tasks": ["id"],
    "categories": ["id"],
}
COLUMNS = {
    "time_log": FACT_COLUMNS,
    "sessions": SESSION_COLUMNS,
    "tasks": DIMENSION_COLUMNS,
    "categories": DIMENSION_COLUMNS,
}
# Ids per chunk when new ids follow the replica's id order.
ID_CHUNK = 4096


def diff_table(master: DataFrame, replica: DataFrame, table: str, lookback: int | None = None) -> DataFrame:
    """Keys whose rows differ or exist on one side only, within the replica's range.

    For owner-keyed tables only owners present in the replica are compared,
    up to each owner's largest replica id; for dimensions up to the
    replica's largest id.  ``lookback`` keeps only the last ``lookback`` ids
    of that range.
    """
    keys = KEYS[table]
    cols = [c for c in COLUMNS[table] if c not in keys]
    m = upgrade_table(master, table)
    r = upgrade_table(replica, table)
    owner_keyed = "owner_id" in keys
    if owner_keyed:
        bounds = r.groupBy("owner_id").agg(F.max("id").alias("_max_id"))
        m = m.join(bounds, "owner_id")
        r = r.join(bounds, "owner_id")
    else:
        bound = r.agg(F.max("id")).scalar()
        m = m.withColumn("_max_id", bound)
        r = r.withColumn("_max_id", bound)
    in_range = F.col("id") <= F.col("_max_id")
    if lookback is not None:
        in_range = in_range & (F.col("id") > F.col("_max_id") - F.lit(int(lookback)))
    m = m.where(in_range).select(*keys, *[F.col(c).alias(f"_m_{c}") for c in cols], F.lit(True).alias("_in_m"))
    r = r.where(in_range).select(*keys, *[F.col(c).alias(f"_r_{c}") for c in cols], F.lit(True).alias("_in_r"))
    joined = m.join(r, keys, "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"_m_{c}").eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    kind = (
        F.when(F.col("_in_m").isNull(), F.lit("replica_only"))
        .when(F.col("_in_r").isNull(), F.lit("master_only"))
        .when(~same, F.lit("changed"))
    )
    out = joined.select(
        F.lit(table).alias("table_name"),
        (F.col("owner_id") if owner_keyed else F.lit(None).cast("long")).alias("owner_id"),
        "id",
        kind.alias("kind"),
    )
    return out.where(F.col("kind").isNotNull())


def find_conflicts(master: Ledger, replica: Ledger, lookback: int | None = None) -> DataFrame:
    """Conflicting keys of every ledger table: ``table_name, owner_id, id, kind``."""
    parts = [diff_table(getattr(master, t), getattr(replica, t), t, lookback) for t in KEYS]
    return reduce(DataFrame.unionByName, parts)


def conflict_details(master: Ledger, replica: Ledger, conflicts: DataFrame) -> DataFrame:
    """Both versions of every conflicting fact side by side, for review before a merge.

    One row per conflicting ``time_log`` key with its ``kind``, the names of
    the columns that differ, and each side's values (``master_*`` and
    ``replica_*``; NULL on the side that lacks the row).
    """
    cols = [c for c in FACT_COLUMNS if c not in KEYS["time_log"]]
    keys = conflicts.where(F.col("table_name") == "time_log").select("owner_id", "id", "kind")
    m = upgrade_table(master.time_log, "time_log").select(
        "owner_id", "id", *[F.col(c).alias(f"master_{c}") for c in cols]
    )
    r = upgrade_table(replica.time_log, "time_log").select(
        "owner_id", "id", *[F.col(c).alias(f"replica_{c}") for c in cols]
    )
    joined = keys.join(m, ["owner_id", "id"], "left").join(r, ["owner_id", "id"], "left")
    changed = F.array_compact(
        F.array(*[
            F.when(~F.col(f"master_{c}").eqNullSafe(F.col(f"replica_{c}")), F.lit(c)) for c in cols
        ])
    )
    differing = F.when(F.col("kind") == "changed", F.array_join(changed, ","))
    return joined.select(
        "owner_id", "id", "kind", differing.alias("changed_columns"),
        *[f"master_{c}" for c in cols], *[f"replica_{c}" for c in cols],
    )


def conflict_summary(conflicts: DataFrame) -> DataFrame:
    return conflicts.groupBy("table_name", "kind").agg(F.count(F.lit(1)).alias("conflicts"))


def _copied_keys(conflicts: DataFrame, table: str) -> DataFrame:
    return conflicts.where(
        (F.col("table_name") == table) & F.col("kind").isin("changed", "replica_only")
    ).select("owner_id", F.col("id").alias("old_id"))


def copy_conflicts(master: Ledger, replica: Ledger, conflicts: DataFrame) -> DataFrame:
    """The replica's version of every changed or replica-only fact, under a new id.

    New ids continue each owner's master sequence in replica id order; the
    values are the replica's, unchanged; ``old_id`` is the replica id.
    """
    keys = _copied_keys(conflicts, "time_log")
    rows = upgrade_table(replica.time_log, "time_log").withColumnRenamed("id", "old_id").join(
        keys, ["owner_id", "old_id"], "left_semi"
    )
    base = master.time_log.groupBy("owner_id").agg(F.max("id").alias("_base"))
    numbered = number_rows(
        rows.join(base, "owner_id", "left")
        .withColumn("_base", F.coalesce("_base", F.lit(0)))
        .withColumn("_chunk", F.floor(F.col("old_id") / ID_CHUNK)),
        by=["owner_id"], order=["old_id"], chunk=["_chunk"], out="id", base="_base",
    )
    return numbered.select(*FACT_COLUMNS, "old_id")


@dataclass(frozen=True)
class Merge:
    """The merged master: existing rows plus the copied facts, sessions and tasks."""

    time_log: DataFrame
    sessions: DataFrame
    tasks: DataFrame
    copied_facts: DataFrame
    new_sessions: DataFrame
    new_tasks: DataFrame
    conflicts: DataFrame


def merge_replica(master: Ledger, replica: Ledger, conflicts: DataFrame | None = None) -> Merge:
    """Merge a replica into the master so both versions of every conflict survive.

    Conflicting sessions and tasks are copied once, and only when a copied
    fact uses them; the copied facts are repointed to those copies.  A task
    key the master already holds stays with the master row.
    """
    if conflicts is None:
        conflicts = find_conflicts(master, replica)
    facts = copy_conflicts(master, replica, conflicts)
    used_sessions = facts.select("owner_id", F.col("session_id").alias("old_id")).distinct()
    session_rows = (
        upgrade_table(replica.sessions, "sessions")
        .withColumnRenamed("id", "old_id")
        .join(_copied_keys(conflicts, "sessions"), ["owner_id", "old_id"], "left_semi")
        .join(used_sessions, ["owner_id", "old_id"], "left_semi")
    )
    session_base = master.sessions.groupBy("owner_id").agg(F.max("id").alias("_base"))
    new_sessions = number_rows(
        session_rows.join(session_base, "owner_id", "left")
        .withColumn("_base", F.coalesce("_base", F.lit(0)))
        .withColumn("_chunk", F.floor(F.col("old_id") / ID_CHUNK)),
        by=["owner_id"], order=["old_id"], chunk=["_chunk"], out="id", base="_base",
    )
    used_tasks = facts.select(F.col("task_id").alias("old_id")).where(F.col("old_id").isNotNull()).distinct()
    task_rows = (
        upgrade_table(replica.tasks, "tasks")
        .withColumnRenamed("id", "old_id")
        .join(_copied_keys(conflicts, "tasks").select("old_id"), "old_id", "left_semi")
        .join(used_tasks, "old_id", "left_semi")
    )
    master_keys = master.tasks.where(F.col("user_key").isNotNull()).select(
        F.col("user_key").alias("_held")
    ).distinct()
    task_base = master.tasks.agg(F.coalesce(F.max("id"), F.lit(-1))).scalar()
    new_tasks = number_rows(
        task_rows.withColumn("_all", F.lit(0))
        .withColumn("_base", task_base)
        .withColumn("_chunk", F.floor(F.col("old_id") / ID_CHUNK)),
        by=["_all"], order=["old_id"], chunk=["_chunk"], out="id", base="_base",
    ).drop("_all").join(master_keys, F.col("user_key") == F.col("_held"), "left").withColumn(
        "user_key", F.when(F.col("_held").isNull(), F.col("user_key"))
    )
    session_map = new_sessions.select(
        "owner_id", F.col("old_id").alias("session_id"), F.col("id").alias("_new_session")
    )
    task_map = new_tasks.select(F.col("old_id").alias("task_id"), F.col("id").alias("_new_task"))
    repointed = (
        facts.join(session_map, ["owner_id", "session_id"], "left")
        .join(task_map, "task_id", "left")
        .withColumn("session_id", F.coalesce("_new_session", "session_id"))
        .withColumn("task_id", F.coalesce("_new_task", "task_id"))
    )
    return assemble_merge(
        master,
        repointed.select(*FACT_COLUMNS, "old_id"),
        new_sessions.select(*SESSION_COLUMNS, "old_id"),
        new_tasks.select(*DIMENSION_COLUMNS, "old_id"),
        conflicts,
    )


def assemble_merge(
    master: Ledger, copied_facts: DataFrame, new_sessions: DataFrame, new_tasks: DataFrame, conflicts: DataFrame
) -> Merge:
    """The merged tables as the master's rows plus the copied rows."""
    return Merge(
        time_log=master.time_log.select(*FACT_COLUMNS).unionByName(copied_facts.select(*FACT_COLUMNS)),
        sessions=master.sessions.select(*SESSION_COLUMNS).unionByName(new_sessions.select(*SESSION_COLUMNS)),
        tasks=master.tasks.select(*DIMENSION_COLUMNS).unionByName(new_tasks.select(*DIMENSION_COLUMNS)),
        copied_facts=copied_facts,
        new_sessions=new_sessions,
        new_tasks=new_tasks,
        conflicts=conflicts,
    )


def prune_replica(replica: Ledger, copied_facts: DataFrame) -> DataFrame:
    """The replica's facts without those the merge copied into the master."""
    copied = copied_facts.select("owner_id", F.col("old_id").alias("id"))
    return upgrade_table(replica.time_log, "time_log").join(copied, ["owner_id", "id"], "left_anti")
