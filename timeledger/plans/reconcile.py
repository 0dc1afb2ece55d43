"""Replica reconciliation as a job: find, merge, write the master, then prune the replica."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from timeledger.model import Ledger
from timeledger.operators import reconcile as R
from timeledger.sources import sinks


@dataclass(frozen=True)
class Reconciled:
    time_log: DataFrame
    sessions: DataFrame
    tasks: DataFrame
    pruned_replica: DataFrame
    conflicts: DataFrame
    paths: dict


def reconcile_replica(spark: SparkSession, master: Ledger, replica: Ledger, lookback: int | None = None) -> Reconciled:
    """Merge ``replica`` into ``master`` and write both new snapshots.

    The conflicts are stored first (and reused, so they are found once), with
    their number per table.  The merged master is then written whole, and only
    after that the pruned replica, so an interruption never loses a fact.
    ``paths`` names the folders of ``conflicts``, ``conflict_summary``,
    ``ledger`` (the merged master) and ``replica_time_log``.
    """
    paths = {}
    paths["conflicts"] = sinks.write_table(R.find_conflicts(master, replica, lookback), sinks.fresh_path(spark, "conflicts"))
    conflicts = spark.read.parquet(paths["conflicts"])
    paths["conflict_summary"] = sinks.write_table(R.conflict_summary(conflicts), sinks.fresh_path(spark, "conflict_summary"))
    merged = R.merge_replica(master, replica, conflicts)
    parts = {}
    for name, df in (("copied_facts", merged.copied_facts), ("copied_sessions", merged.new_sessions),
                     ("copied_tasks", merged.new_tasks)):
        parts[name] = sinks.write_and_reload(spark, df, name)
    merged = R.assemble_merge(master, parts["copied_facts"], parts["copied_sessions"], parts["copied_tasks"], conflicts)
    stored, paths["ledger"] = sinks.save_ledger(
        spark, master.with_(time_log=merged.time_log, sessions=merged.sessions, tasks=merged.tasks)
    )
    paths["replica_time_log"] = sinks.write_table(
        R.prune_replica(replica, parts["copied_facts"]), sinks.fresh_path(spark, "replica_time_log")
    )
    return Reconciled(
        time_log=stored.time_log,
        sessions=stored.sessions,
        tasks=stored.tasks,
        pruned_replica=spark.read.parquet(paths["replica_time_log"]),
        conflicts=conflicts,
        paths=paths,
    )
