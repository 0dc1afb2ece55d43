"""Calendar exports to ledger facts: one batch and one session per owner and day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.functions.numbering import number_rows
from timeledger.model import Ledger, Origin, Policy
from timeledger.operators import calendar as C
from timeledger.operators import ledger as L
from timeledger.operators.entries import resolve_keys
from timeledger.sources.calendar import calendar_days
from timeledger.sources.sinks import keep_lazy


def staged_calendar(
    appointments: DataFrame, overrides: DataFrame, ledger: Ledger, policy: Policy = Policy(), on=None
) -> DataFrame:
    """Calendar entries after the policy filters, labels and typed replies."""
    kept = C.filter_calendar(calendar_days(appointments, on), policy)
    entries = C.calendar_to_entries(kept, ledger.categories, policy)
    return C.apply_overrides(entries, overrides, ledger.categories, ledger.tasks, policy)


@dataclass(frozen=True)
class CalendarImport:
    time_log: DataFrame
    sessions: DataFrame
    new_facts: DataFrame
    new_sessions: DataFrame
    rejects: DataFrame


def ingest_calendar(
    appointments: DataFrame,
    overrides: DataFrame,
    ledger: Ledger,
    policy: Policy = Policy(),
    on=None,
    materialize=keep_lazy,
    origin: Origin = Origin(),
) -> CalendarImport:
    """Commit accepted calendar entries as new facts, one session per owner-day."""
    applied = materialize(staged_calendar(appointments, overrides, ledger, policy, on), "calendar_entries")
    accepted = applied.where(F.col("reject_reason").isNull()).withColumn(
        "task", F.coalesce(F.col("task"), F.lit(policy.default_task))
    )
    days = accepted.groupBy("owner_id", "date").agg(F.max("end_ts").alias("ts"))
    new_sessions = materialize(number_rows(
        L.with_owner_base(days, ledger.sessions), by=["owner_id"], order=["date"], chunk=["date"], out="id",
        base="_base",
    ).select(
        "owner_id", "id", "date",
        *L.origin_columns(origin),
        "ts",
        F.lit("user").alias("input_type"),
    ), "new_sessions")
    facts = (
        resolve_keys(accepted, ledger.categories, ledger.tasks)
        .join(new_sessions.select("owner_id", "date", F.col("id").alias("session_id")), ["owner_id", "date"])
        .withColumnRenamed("start_ts", "_order_ts")
        .drop("end_ts")
    )
    fresh = L.new_facts(facts, ledger.time_log, order=["date", "_order_ts", "event_id"])
    new_facts = materialize(L.as_facts(fresh), "new_facts")
    return CalendarImport(
        time_log=ledger.time_log.select(*L.FACT_COLUMNS).unionByName(new_facts),
        sessions=L.append_sessions(ledger.sessions, new_sessions.drop("date")),
        new_facts=new_facts,
        new_sessions=new_sessions,
        rejects=applied.where(F.col("reject_reason").isNotNull()),
    )
