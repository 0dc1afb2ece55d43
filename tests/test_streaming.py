"""The timer stream equals the batch pairing, across restarts and late arrivals."""

import datetime as dt
import random

import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.fixtures import dims
from timeledger.model import TIMER_EVENTS
from timeledger.operators import timers as TM
from timeledger.sources import sinks
from timeledger.streaming import timers as stream

T0 = dt.datetime(2024, 1, 1, 8, 0)


def made_up_events():
    """Random timer events made up for the test."""
    rng = random.Random(11)
    rows = []
    seq = 0
    for owner in range(1, 6):
        t = T0
        for _ in range(40):
            seq += 1
            t += dt.timedelta(hours=rng.choice([1, 5, 26]))
            action = rng.choices(["start", "stop", "cancel"], [5, 4, 1])[0]
            rows.append((owner, seq, t, action, rng.choice(["", "3 i x", "d y", None])))
    # Some events arrive late: their seq (arrival) comes after events with a later ts.
    late = rng.sample(range(len(rows)), 15)
    for i in late:
        owner, _, t, action, args = rows[i]
        seq += 1
        rows[i] = (owner, seq, t, action, args)
    rows += [rows[j] for j in rng.sample(range(len(rows)), 10)]
    return rows


def batch_rows(events, cats, tasks):
    distinct = TM.distinct_events(events)
    return spark_rows(TM.close_timers(TM.pair_timers(distinct), distinct, cats, tasks), stream.ENTRY_COLUMNS)


@pytest.mark.parametrize("days", [30, 1])
def test_stream_equals_batch_across_restarts(spark, days):
    """With one day of lateness, most owners have events that come later than that."""
    cats, tasks = dims(spark)
    events = spark.createDataFrame(made_up_events(), TIMER_EVENTS)
    run_dir = sinks.fresh_path(spark, "stream-test")
    streamed = stream.replay_timer_events(
        spark, events, run_dir, cats, tasks, increments=3, allowed_lateness=dt.timedelta(days=days)
    )
    assert_same_rows(spark_rows(streamed, stream.ENTRY_COLUMNS), batch_rows(events, cats, tasks))


def test_resuming_after_a_read_repeats_nothing(spark):
    cats, tasks = dims(spark)
    at = lambda day: T0 + dt.timedelta(days=day)
    first = [(1, 1, at(0), "start", None), (1, 2, at(1), "stop", None), (2, 3, at(0), "start", None), (2, 4, at(400), "start", None)]
    # Owner 2's stop comes over a year late and closes the timer that was open then.
    second = [(1, 5, at(200), "start", None), (1, 6, at(201), "stop", None), (2, 7, at(2), "stop", None)]
    run_dir = sinks.fresh_path(spark, "stream-test")
    source, output, checkpoint = (f"{run_dir}/{name}" for name in ("source", "entries", "checkpoint"))
    found = []
    for rows in (first, second):
        spark.createDataFrame(rows, TIMER_EVENTS).write.mode("append").parquet(source)
        stream.start_timer_stream(spark, source, output, checkpoint, cats, tasks).awaitTermination()
        entries = stream.read_timer_entries(spark, source, output, checkpoint, cats, tasks)
        found.append(sorted((r.start_seq, r.stop_seq) for r in entries.collect()))
    assert found == [[(1, 2)], [(1, 2), (3, 7), (5, 6)]]


def test_second_deliveries_of_settled_events_are_not_late(spark):
    """Owner 1's first events are delivered again long after they were applied; owner 2 has a truly late stop."""
    cats, tasks = dims(spark)
    at = lambda day: T0 + dt.timedelta(days=day)
    first = [(1, 1, at(0), "start", None), (1, 2, at(1), "stop", None), (1, 3, at(2), "start", None), (1, 4, at(3), "cancel", None),
             (1, 5, at(4), "stop", None), (1, 6, at(5), "start", None), (1, 7, at(100), "start", None),
             (2, 8, at(0), "start", None), (2, 9, at(2), "start", None), (2, 11, at(100), "start", None)]
    second = [*first[:6], (2, 10, at(1), "stop", None)]
    run_dir = sinks.fresh_path(spark, "stream-test")
    for rows in (first, second):
        spark.createDataFrame(rows, TIMER_EVENTS).write.mode("append").parquet(f"{run_dir}/source")
        stream.start_timer_stream(
            spark, f"{run_dir}/source", f"{run_dir}/entries", f"{run_dir}/checkpoint", cats, tasks
        ).awaitTermination()
    settled = spark.read.schema(stream.PAIRS).parquet(f"{run_dir}/entries")
    assert settled.where("kind = 'late'").count() == 7
    late = stream.late_owners(settled, stream.unsettled_events(spark, f"{run_dir}/checkpoint"))
    assert [r.owner_id for r in late.collect()] == [2]


def test_one_very_busy_owner(spark):
    """Thousands of events of one owner within a few days, most of them waiting between restarts."""
    cats, tasks = dims(spark)
    rng = random.Random(3)
    rows = [(7, i, T0 + dt.timedelta(seconds=i * 60 + rng.randrange(90_000)), rng.choice(["start", "stop"]), None) for i in range(4000)]
    events = spark.createDataFrame(rows, TIMER_EVENTS)
    streamed = stream.replay_timer_events(
        spark, events, sinks.fresh_path(spark, "stream-test"), cats, tasks, allowed_lateness=dt.timedelta(days=2)
    )
    assert_same_rows(spark_rows(streamed, stream.ENTRY_COLUMNS), batch_rows(events, cats, tasks))


def test_no_events(spark):
    cats, tasks = dims(spark)
    none = spark.createDataFrame([], TIMER_EVENTS)
    found = stream.replay_timer_events(spark, none, sinks.fresh_path(spark, "stream-test"), cats, tasks)
    assert found.count() == 0 and found.columns == stream.ENTRY_COLUMNS
