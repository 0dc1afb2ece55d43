"""Start/stop timers: pairing, finished entries and open timers.

Timers nest: a stop or cancel closes the most recently opened timer that is
still open, and one with nothing open is ignored.  Instead of replaying a
stack, pairing uses the stack depth as a running sum:

1. ``step`` is +1 for a start and -1 for a stop or cancel; ``run`` is its
   running sum in ``(ts, seq)`` order;
2. the depth after an event is ``run - least(0, running min of run)``,
   which absorbs stops with nothing to close;
3. a start sits at its depth and a stop or cancel at the depth before it
   (0 means nothing to close, so it is ignored);
4. at any level starts and ends alternate, so the event following a start
   at its level is the end that closes it.

The events are sorted once and cut into slices of about equal size, whoever they belong to
(:func:`timeledger.functions.numbering.in_slices`).  The running sums are computed per owner and
slice, then shifted by a small per-owner window over the slices' totals: how many timers a slice
leaves open and how many of its stops close earlier ones.  The "next event at this level" is found
per owner, level and slice, with a window over the slices only for events whose successor lies in
a later one.  So one owner's events, even those of a single day, are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.functions import elapsed_hours
from timeledger.functions.numbering import in_slices
from timeledger.model import Ledger, Policy
from timeledger.operators.entries import parse_entry_text

# Stands in for "no earlier day": larger than any running sum of steps.
_BIG = 1 << 62


def distinct_events(timer_events: DataFrame) -> DataFrame:
    """Timer events with redelivered ``seq`` rows counted once.

    A redelivered event is an exact copy, so a hash distinct (with map-side
    combining) keeps one.
    """
    return timer_events.distinct()


def parse_timer_args(events: DataFrame, categories: DataFrame, tasks: DataFrame) -> DataFrame:
    """Category, task and comment of each event's arguments, read as the line ``'0 ' + args``."""
    parsed = parse_entry_text(
        events, F.concat(F.lit("0 "), F.coalesce(F.col("args"), F.lit(""))), categories, tasks
    )
    return parsed.drop("duration")


def start_timers(events: DataFrame, categories: DataFrame, tasks: DataFrame) -> DataFrame:
    """Zero-duration staged entries for the start events, with no defaults applied."""
    starts = events.where(F.col("action") == "start")
    return parse_timer_args(starts, categories, tasks).select(
        "owner_id", "seq", F.col("ts").alias("start_ts"), F.lit(0.0).alias("duration"), "category", "task", "comment"
    )


def _depths(events: DataFrame) -> DataFrame:
    """Stack depth before and after every event, per owner in ``(ts, seq)`` order."""
    step = F.when(F.col("action") == "start", F.lit(1)).otherwise(F.lit(-1))
    e = in_slices(events.select("owner_id", "seq", "ts", "action"), ["owner_id", "ts", "seq"])
    e = e.withColumn("_step", step).drop("_place")
    in_slice = Window.partitionBy("owner_id", "_slice").orderBy("ts", "seq")
    running = in_slice.rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("_local_run", F.sum("_step").over(running))
    e = e.withColumn("_local_min", F.min("_local_run").over(running))
    slices = e.groupBy("owner_id", "_slice").agg(
        F.sum("_step").alias("_sum"), F.min("_local_run").alias("_slice_min")
    )
    before = Window.partitionBy("owner_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    slices = slices.withColumn("_abs_min", F.col("_offset") + F.col("_slice_min"))
    slices = slices.withColumn("_prior_min", F.min("_abs_min").over(before))
    e = e.join(slices.select("owner_id", "_slice", "_offset", "_prior_min"), ["owner_id", "_slice"])
    run = F.col("_offset") + F.col("_local_run")
    run_min = F.least(F.coalesce(F.col("_prior_min"), F.lit(_BIG)), F.col("_offset") + F.col("_local_min"))
    e = e.withColumn("depth", run - F.least(F.lit(0), run_min))
    start_depth = F.col("_offset") - F.least(F.lit(0), F.coalesce(F.col("_prior_min"), F.lit(0)))
    e = e.withColumn("depth_before", F.coalesce(F.lag("depth").over(in_slice), start_depth))
    level = F.when(F.col("action") == "start", F.col("depth")).otherwise(F.col("depth_before"))
    return e.withColumn("level", level).drop("_offset", "_prior_min", "_local_run", "_local_min", "_step")


def pair_timers(events: DataFrame) -> DataFrame:
    """Each start with the stop or cancel that closes it (NULL while open).

    ``events`` must already hold each ``seq`` once (:func:`distinct_events`).
    """
    leveled = _depths(events).where(F.col("level") > 0)
    in_part = Window.partitionBy("owner_id", "level", "_slice").orderBy("ts", "seq")
    leveled = (
        leveled.withColumn("_next_seq", F.lead("seq").over(in_part))
        .withColumn("_next_action", F.lead("action").over(in_part))
    )
    firsts = leveled.groupBy("owner_id", "level", "_slice").agg(
        F.min_by(F.struct("seq", "action"), F.struct("ts", "seq")).alias("_first")
    )
    following = Window.partitionBy("owner_id", "level").orderBy("_slice")
    firsts = firsts.select(
        "owner_id", "level", "_slice", F.lead("_first").over(following).alias("_later_first")
    )
    starts = leveled.where(F.col("action") == "start").join(firsts, ["owner_id", "level", "_slice"])
    next_seq = F.coalesce(F.col("_next_seq"), F.col("_later_first.seq"))
    next_action = F.when(F.col("_next_seq").isNotNull(), F.col("_next_action")).otherwise(
        F.col("_later_first.action")
    )
    closes = next_action.isNotNull() & (next_action != "start")
    return starts.select(
        "owner_id",
        F.col("seq").alias("start_seq"),
        F.when(closes, next_seq).alias("end_seq"),
        F.when(closes, next_action).alias("end_action"),
        (~F.coalesce(closes, F.lit(False))).alias("open"),
    )


def close_timers(
    pairs: DataFrame, events: DataFrame, categories: DataFrame, tasks: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Finished entries for pairs closed by a stop, dated on the stop day.

    Hours are the elapsed time, uncapped.  Category and task come from the
    stop, else the start, else the defaults; the non-empty comments are
    joined, start first (NULL when both are empty).
    """
    joined = join_pairs(pairs, events, {"args": "_args"})
    for side in "01":
        parsed = parse_timer_args(joined.withColumnRenamed(f"_args{side}", "args"), categories, tasks)
        joined = parsed.drop("args").withColumnsRenamed({name: f"{short}{side}" for name, short in PARSED.items()})
    return finish_pairs(joined, policy)


#: The parsed arguments of a timer event, and what they are called in a pair, before 0 (start) or 1 (stop).
PARSED = {"category": "_c", "task": "_t", "comment": "_m"}


def join_pairs(pairs: DataFrame, events: DataFrame, fields: dict[str, str] = PARSED) -> DataFrame:
    """The pairs closed by a stop, with the times and ``fields`` of both events."""
    closed = pairs.where(F.col("end_action") == "stop").select(
        "owner_id", "start_seq", F.col("end_seq").alias("stop_seq")
    )
    for side, seq, ts in (("0", "start_seq", "start_ts"), ("1", "stop_seq", "end_ts")):
        own = [F.col(name).alias(f"{short}{side}") for name, short in fields.items()]
        closed = closed.join(events.select(F.col("seq").alias(seq), F.col("ts").alias(ts), *own), seq)
    return closed


def finish_pairs(joined: DataFrame, policy: Policy = Policy(), keep: dict[str, Column] | None = None) -> DataFrame:
    """Entries from start-stop pairs carrying both events' parsed arguments.

    ``joined`` has ``owner_id, start_seq, stop_seq, start_ts, end_ts`` and the
    start's (``_c0, _t0, _m0``) and stop's (``_c1, _t1, _m1``) category, task
    and comment.  ``keep`` names further columns of the result.
    """
    comment = F.concat_ws(
        " ", F.when(F.col("_m0") != "", F.col("_m0")), F.when(F.col("_m1") != "", F.col("_m1"))
    )
    return joined.select(
        "owner_id",
        "start_seq",
        "stop_seq",
        "start_ts",
        "end_ts",
        F.to_date("end_ts").alias("date"),
        elapsed_hours("start_ts", "end_ts").alias("duration"),
        F.coalesce("_c1", "_c0", F.lit(policy.default_category)).cast("int").alias("category"),
        F.coalesce("_t1", "_t0", F.lit(policy.default_task)).alias("task"),
        F.when(comment != "", comment).alias("comment"),
        *[column.alias(name) for name, column in (keep or {}).items()],
    )


def open_timer_facts(ledger: Ledger) -> DataFrame:
    """Facts that are open timers: zero hours, no end and a ``command`` session."""
    commands = ledger.sessions.where(F.col("input_type") == "command").select(
        "owner_id", F.col("id").alias("session_id")
    )
    return ledger.time_log.where((F.col("duration") == 0) & F.col("end_ts").isNull()).join(
        commands, ["owner_id", "session_id"], "left_semi"
    )


#: Running timers of the ledger pair as starts with these numbers plus their id, so that they come before all events of their time.
BEFORE_EVENTS = -(1 << 62)


def running_timers(ledger: Ledger) -> DataFrame:
    """The ledger's open timers that have a start time, with the ``seq`` that they pair by."""
    timers = open_timer_facts(ledger).where(F.col("start_ts").isNotNull())
    return timers.withColumn("seq", F.col("id") + F.lit(BEFORE_EVENTS))


def pair_with_running(events: DataFrame, running: DataFrame) -> DataFrame:
    """:func:`pair_timers` over ``events`` with the ledger's ``running`` timers as earlier starts."""
    starts = running.select("owner_id", "seq", F.col("start_ts").alias("ts"), F.lit("start").alias("action"))
    return pair_timers(starts.unionByName(events.select("owner_id", "seq", "ts", "action")))


def finish_running(
    pairs: DataFrame, running: DataFrame, events: DataFrame, ledger: Ledger, policy: Policy = Policy()
) -> DataFrame:
    """The running timers that a stop closed, as finished entries that keep their ``id``.

    A category or task typed with the stop replaces the timer's own.  The timer keeps its
    own (``own_category``, ``own_task``, ids) if they can still be typed, which takes a row with a key;
    otherwise it gets the default keys.
    """
    stops = parse_timer_args(events.where("action = 'stop'"), ledger.categories, ledger.tasks).select(
        "owner_id", F.col("seq").alias("stop_seq"), F.col("ts").alias("end_ts"),
        F.col("category").alias("_c1"), F.col("task").alias("_t1"), F.col("comment").alias("_m1"),
    )
    closed = pairs.where((F.col("start_seq") < 0) & (F.col("end_action") == "stop")).select(
        "owner_id", F.col("start_seq").alias("seq"), F.col("end_seq").alias("stop_seq")
    )
    closed = running.drop("end_ts").join(closed, ["owner_id", "seq"]).join(stops, ["owner_id", "stop_seq"])
    for own, table in (("category", ledger.categories), ("task", ledger.tasks)):
        keyed = table.where(F.col("user_key").isNotNull()).select(F.col("id").alias(f"{own}_id"), F.lit(True).alias(f"_{own}"))
        closed = closed.join(keyed, f"{own}_id", "left")
    return finish_pairs(
        closed.withColumnsRenamed({"seq": "start_seq", "comment": "_m0"}).withColumns({
            "_c0": F.lit(None).cast("int"), "_t0": F.lit(None).cast("string"),
        }),
        policy,
        keep={
            "id": F.col("id"),
            "own_category": F.when(F.col("_c1").isNull() & F.col("_category"), F.col("category_id")),
            "own_task": F.when(F.col("_t1").isNull() & F.col("_task"), F.col("task_id")),
        },
    )


def latest_open_timer(ledger: Ledger) -> DataFrame:
    """Per owner, the open timer with the largest id (an aggregate, not a sort)."""
    latest = open_timer_facts(ledger).groupBy("owner_id").agg(
        F.max(F.struct("id", "date", "start_ts", "category_id", "task_id", "comment")).alias("_t")
    )
    return latest.select("owner_id", "_t.id", "_t.date", "_t.start_ts", "_t.category_id", "_t.task_id", "_t.comment")


def cancel_timers(ledger: Ledger, events: DataFrame) -> DataFrame:
    """The ledger without the latest open timer of every owner who cancelled a timer."""
    cancelling = events.where(F.col("action") == "cancel").select("owner_id").distinct()
    doomed = latest_open_timer(ledger).join(cancelling, "owner_id", "left_semi").select("owner_id", "id")
    return ledger.time_log.join(doomed, ["owner_id", "id"], "left_anti")
