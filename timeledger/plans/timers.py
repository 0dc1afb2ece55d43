"""Timer events to ledger facts: finished timers and timers still open."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.functions.numbering import number_rows
from timeledger.model import Ledger, Origin, Policy
from timeledger.operators import ledger as L
from timeledger.operators import timers as TM
from timeledger.operators.entries import resolve_keys
from timeledger.sources.sinks import keep_lazy


@dataclass(frozen=True)
class TimerImport:
    time_log: DataFrame
    sessions: DataFrame
    new_facts: DataFrame
    new_sessions: DataFrame
    finished: DataFrame


def _in_order(finished: DataFrame, pairs: DataFrame, events: DataFrame, ledger: Ledger) -> DataFrame:
    """Finished entries and starts left open, with what orders them: ``_ts`` and ``_seq`` of the stop, or of an open start."""
    open_starts = TM.start_timers(events, ledger.categories, ledger.tasks).join(
        pairs.where("open").select(F.col("start_seq").alias("seq")), "seq", "left_semi"
    )
    done = finished.drop("start_seq").withColumnRenamed("stop_seq", "_seq").withColumn("_ts", F.col("end_ts"))
    still_open = open_starts.withColumnRenamed("seq", "_seq").withColumns(
        {"date": F.to_date("start_ts"), "end_ts": F.lit(None).cast("timestamp_ntz"), "_ts": F.col("start_ts")}
    )
    return done.unionByName(still_open, allowMissingColumns=True)


def _sessions(facts: DataFrame, origin: Origin) -> DataFrame:
    """The ``command`` session of each fact."""
    return facts.select(
        "owner_id", F.col("session_id").alias("id"),
        *L.origin_columns(origin),
        F.col("_ts").alias("ts"),
        F.lit("command").alias("input_type"),
    )


def ingest_timer_events(
    timer_events: DataFrame, ledger: Ledger, policy: Policy = Policy(), materialize=keep_lazy, origin: Origin = Origin()
) -> TimerImport:
    """Finished timers become facts; starts left open become zero-hour open timers.

    Every fact gets its own ``command`` session (``ts`` = its end, or its
    start while open); ids follow the ``(ts, seq)`` order of the stop, or of
    the start for open timers.  Cancelled starts give nothing.
    """
    events = materialize(TM.distinct_events(timer_events), "timer_events")
    pairs = TM.pair_timers(events)
    finished = TM.close_timers(pairs, events, ledger.categories, ledger.tasks, policy)
    entries = materialize(_in_order(finished, pairs, events, ledger), "timer_entries")
    entries = resolve_keys(entries, ledger.categories, ledger.tasks)
    # Facts and their sessions are numbered in the same order, so one rank serves both.
    ranked = number_rows(entries, by=["owner_id"], order=["_ts", "_seq"], out="_rank")
    ranked = L.with_owner_base(L.with_owner_base(ranked, ledger.time_log, "_fact_base"), ledger.sessions, "_session_base")
    ranked = materialize(
        ranked.withColumn("id", F.col("_fact_base") + F.col("_rank")).withColumn(
            "session_id", F.col("_session_base") + F.col("_rank")
        ),
        "timer_facts",
    )
    new_sessions = _sessions(ranked, origin)
    new_facts = L.as_facts(ranked)
    return TimerImport(
        time_log=ledger.time_log.select(*L.FACT_COLUMNS).unionByName(new_facts),
        sessions=L.append_sessions(ledger.sessions, new_sessions),
        new_facts=new_facts,
        new_sessions=new_sessions,
        finished=finished,
    )


def finish_open_timers(
    timer_events: DataFrame, ledger: Ledger, policy: Policy = Policy(), materialize=keep_lazy, origin: Origin = Origin()
) -> TimerImport:
    """Like :func:`ingest_timer_events`, but stops and cancels also close timers that the ledger has running.

    A running timer that a stop closes keeps its id and start and becomes a finished fact with
    a new session; a cancelled one goes, and its id is not given again; the others stay as they
    are.  ``new_facts`` has the finished and the added facts.
    """
    events = materialize(TM.distinct_events(timer_events), "timer_events")
    running = materialize(TM.running_timers(ledger), "running_timers")
    pairs = materialize(TM.pair_with_running(events, running), "timer_pairs")
    started = TM.close_timers(pairs, events, ledger.categories, ledger.tasks, policy)
    finished = started.unionByName(TM.finish_running(pairs, running, events, ledger, policy), allowMissingColumns=True)
    entries = materialize(_in_order(finished, pairs, events, ledger), "timer_entries")
    # A timer that keeps its own category or task has no key for it, only the id.
    entries = entries.withColumns({
        "category": F.when(F.col("own_category").isNull(), F.col("category")),
        "task": F.when(F.col("own_task").isNull(), F.col("task")),
    })
    entries = resolve_keys(entries, ledger.categories, ledger.tasks).withColumns({
        "category_id": F.coalesce("own_category", "category_id"), "task_id": F.coalesce("own_task", "task_id"),
    })
    order = ["_ts", "_seq"]
    based = L.with_owner_base(entries, ledger.sessions, "_session_base")
    facts = materialize(number_rows(based, by=["owner_id"], order=order, out="session_id", base="_session_base"), "timer_sessions")
    added = L.new_facts(facts.where("id IS NULL").drop("id"), ledger.time_log, order)
    new_facts = materialize(L.as_facts(facts.where("id IS NOT NULL")).unionByName(L.as_facts(added)), "timer_facts")
    new_sessions = _sessions(facts, origin)

    # Only facts that look like running timers are compared with the closed ones; the others pass.
    may_run = F.coalesce((F.col("duration") == 0) & F.col("end_ts").isNull() & F.col("start_ts").isNotNull(), F.lit(False))
    closed = pairs.where("start_seq < 0 AND NOT open").select("owner_id", (F.col("start_seq") - TM.BEFORE_EVENTS).alias("id"))
    before = ledger.time_log.select(*L.FACT_COLUMNS)
    kept = before.where(~may_run).unionByName(before.where(may_run).join(closed, ["owner_id", "id"], "left_anti").select(*L.FACT_COLUMNS))
    return TimerImport(
        time_log=kept.unionByName(new_facts),
        sessions=L.append_sessions(ledger.sessions, new_sessions),
        new_facts=new_facts,
        new_sessions=new_sessions,
        finished=finished,
    )
