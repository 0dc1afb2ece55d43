"""Timer nesting, finished entries and open timers; pairing against a plain stack."""

import datetime as dt
import random

from tests.fixtures import dims, fact, ledger
from timeledger.functions.numbering import in_slices, number_rows
from timeledger.model import TIMER_EVENTS
from timeledger.operators import timers as TM
from timeledger.plans.timers import finish_open_timers, ingest_timer_events
from timeledger.sources.sinks import store_in

T0 = dt.datetime(2024, 6, 10, 9, 0)


def events(spark, rows):
    return TM.distinct_events(spark.createDataFrame(rows, TIMER_EVENTS))


def test_nesting(spark):
    rows = [(1, 1, T0, "stop", ""), (1, 2, T0 + dt.timedelta(minutes=1), "start", "A"),
            (1, 3, T0 + dt.timedelta(minutes=2), "start", "B"), (1, 4, T0 + dt.timedelta(minutes=3), "stop", ""),
            (1, 5, T0 + dt.timedelta(minutes=4), "stop", ""), (1, 6, T0 + dt.timedelta(minutes=5), "start", "C")]
    got = {r.start_seq: (r.end_seq, r.open) for r in TM.pair_timers(events(spark, rows)).collect()}
    assert got == {2: (5, False), 3: (4, False), 6: (None, True)}


def test_late_arrival_pairs_by_time(spark):
    rows = [(1, 1, T0, "start", "A"), (1, 2, T0 + dt.timedelta(hours=2), "stop", ""),
            (1, 3, T0 + dt.timedelta(hours=1), "start", "B"), (1, 3, T0 + dt.timedelta(hours=1), "start", "B")]
    got = {r.start_seq: r.end_seq for r in TM.pair_timers(events(spark, rows)).collect()}
    assert got == {1: None, 3: 2}


def test_stop_on_the_next_day(spark):
    cats, tasks = dims(spark)
    start = dt.datetime(2024, 6, 10, 23, 30)
    rows = [(1, 1, start, "start", "3 i late work"), (1, 2, start + dt.timedelta(minutes=90), "stop", "d wrap up")]
    ev = events(spark, rows)
    [r] = TM.close_timers(TM.pair_timers(ev), ev, cats, tasks).collect()
    assert (r.duration, r.date, r.category, r.task, r.comment) == (1.5, dt.date(2024, 6, 11), 3, "d", "late work wrap up")


def test_empty_comments_give_null(spark):
    cats, tasks = dims(spark)
    rows = [(1, 1, T0, "start", None), (1, 2, T0 + dt.timedelta(hours=1), "stop", "")]
    ev = events(spark, rows)
    [r] = TM.close_timers(TM.pair_timers(ev), ev, cats, tasks).collect()
    assert (r.comment, r.category, r.task) == (None, 2, "d")


def stack_pairs(rows):
    out = {}
    by_owner = {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[2], r[1])):
        by_owner.setdefault(r[0], []).append(r)
    for owner_rows in by_owner.values():
        stack = []
        for owner, seq, ts, action, _ in owner_rows:
            if action == "start":
                stack.append(seq)
                out[seq] = None
            elif stack:
                out[stack.pop()] = seq
    return out


def test_pairing_equals_a_stack_on_random_streams(spark):
    # Made-up random timer streams, with redelivered events.
    rng = random.Random(7)
    rows = []
    seq = 0
    for owner in range(1, 40):
        t = T0
        for _ in range(rng.randint(0, 60)):
            seq += 1
            t += dt.timedelta(hours=rng.choice([0.5, 3, 20, 30]))
            action = rng.choices(["start", "stop", "cancel"], [5, 4, 1])[0]
            rows.append((owner, seq, t, action, ""))
    for _ in range(len(rows) // 10):
        rows.append(rng.choice(rows))
    got = {r.start_seq: r.end_seq for r in TM.pair_timers(events(spark, rows)).collect()}
    assert got == stack_pairs(rows)


def test_latest_open_timer_and_cancel(spark):
    sessions = [(1, 1, None, "u", "p", T0, "command"), (1, 2, None, "u", "p", T0, "user"), (2, 3, None, "u", "p", T0, "command")]
    led = ledger(spark, [
        fact(1, 1, "2024-06-10", 0.0, session_id=1, start=T0), fact(1, 2, "2024-06-10", 0.0, session_id=1, start=T0),
        fact(1, 3, "2024-06-10", 0.0, session_id=2, start=T0), fact(2, 4, "2024-06-10", 0.0, session_id=3, start=T0),
    ], sessions=sessions)
    assert sorted((r.owner_id, r.id) for r in TM.latest_open_timer(led).collect()) == [(1, 2), (2, 4)]
    cancels = spark.createDataFrame([(1, 9, T0, "cancel", "")], TIMER_EVENTS)
    assert sorted(r.id for r in TM.cancel_timers(led, cancels).collect()) == [1, 3, 4]


def test_pairing_of_one_crowded_day(spark):
    """Thousands of made-up events of one owner on one day, cut into several slices."""
    rng = random.Random(9)
    rows = [(1, i, T0 + dt.timedelta(seconds=rng.randrange(30_000)), rng.choice(["start", "stop", "cancel", "start"]), "") for i in range(5000)]
    rows += [(2, 9000 + i, T0 + dt.timedelta(seconds=i), rng.choice(["start", "stop"]), "") for i in range(50)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        slices = in_slices(events(spark, rows), ["owner_id", "ts", "seq"]).where("owner_id = 1").select("_slice").distinct().count()
        got = {r.start_seq: r.end_seq for r in TM.pair_timers(events(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert slices > 2 and got == stack_pairs(rows)


def test_numbering_of_one_crowded_day(spark):
    """Ids of one owner's rows count up in order, though several tasks number them."""
    rng = random.Random(10)
    rows = [(1, T0 + dt.timedelta(seconds=rng.randrange(500)), i, 40) for i in range(3000)] + [(2, T0, i, 7) for i in range(5)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "owner_id long, ts timestamp_ntz, seq long, base long")
        found = number_rows(df, by=["owner_id"], order=["ts", "seq"], out="id", base="base").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for owner, base in ((1, 40), (2, 7)):
        own = sorted((r.ts, r.seq, r.id) for r in found if r.owner_id == owner)
        assert [r[2] for r in own] == [*range(base + 1, base + 1 + len(own))]


def replay_with_running(facts, rows, top_session):
    """Each owner's events against a stack that the ledger's running timers are on; facts by (owner, id)."""
    out = {(f[0], f[1]): (f[3], f[4], f[5], f[6], f[7], f[9]) for f in facts}
    for owner in {r[0] for r in rows}:
        running = [(f[8], 0, f[1], "start", f) for f in facts if f[0] == owner and f[3] == 0]
        stack, made = [], []
        for ts, late, seq, action, what in sorted(
            running + [(r[2], 1, r[1], r[3], r[4]) for r in set(rows) if r[0] == owner], key=lambda e: e[:3]
        ):
            if action == "start":
                stack.append((ts, late, seq, what))
            elif stack:
                begun, is_event, number, start = stack.pop()
                if action == "cancel":
                    out.pop((owner, number), None) if not is_event else None
                else:
                    made.append((ts, seq, begun, None if is_event else number, start, what))
        made += [(ts, seq, ts, None, what, None) for ts, is_event, seq, what in stack if is_event]
        top = max((f[1] for f in facts if f[0] == owner), default=0)
        for place, (ts, seq, begun, number, start, stop) in enumerate(sorted(made, key=lambda m: m[:2]), 1):
            session = top_session + place
            hours = (ts - begun).total_seconds() / 3600
            if number is None:
                top += 1
                ids = (None, None) if stop is None else (0, 1)
                out[owner, top] = (hours, *ids, session, " ".join(filter(None, [start, stop])) or (None if stop is not None else ""), None if stop is None else ts)
            else:
                own = start[4] if start[4] in (0, 1, 2) else 0, start[5] if start[5] in (0, 1) else 1
                out[owner, number] = (hours, *own, session, " ".join(filter(None, [start[7], stop])) or None, ts)
    return out


def test_running_timers_are_finished_as_on_a_stack(spark):
    """Made-up random events and running timers; some timers start at the time of an event, some have unknown codes."""
    rng = random.Random(4)
    hour = lambda: T0 + dt.timedelta(hours=rng.randrange(40))
    facts, rows = [], []
    for owner in range(1, 25):
        facts += [
            fact(owner, i, T0.date(), 0.0, rng.choice([0, 2, 77, None]), rng.choice([0, 5, None]), 1, rng.choice([None, "", "plan"]), hour())
            for i in range(1, rng.randint(1, 6))
        ]
        facts.append(fact(owner, 9, T0.date(), 2.0, session_id=2, start=T0, end=T0))
        rows += [(owner, 100 * owner + i, hour(), rng.choice(["start", "stop", "stop", "cancel"]), rng.choice(["", "word"])) for i in range(rng.randint(0, 9))]
    sessions = [(owner, i, None, "u", "p", T0, kind) for owner in range(1, 25) for i, kind in ((1, "command"), (2, "user"))]
    tasks = [(0, "i", "Incidental"), (1, "d", "Default Task"), (5, None, "Retired")]
    led = ledger(spark, facts, tasks=tasks, sessions=sessions)
    result = finish_open_timers(spark.createDataFrame(rows + rows[:9], TIMER_EVENTS), led, materialize=store_in(spark))
    got = {(r.owner_id, r.id): (r.duration, r.category_id, r.task_id, r.session_id, r.comment, r.end_ts) for r in result.time_log.collect()}
    assert got == replay_with_running(facts, rows, top_session=2)
    made = result.sessions.where("id > 2")
    assert made.count() == result.new_facts.count() == made.where("input_type = 'command'").distinct().count()


def test_a_stop_with_codes_replaces_those_of_a_running_timer(spark):
    sessions = [(1, 4, None, "u", "p", T0, "command")]
    led = ledger(spark, [fact(1, 3, "2024-06-10", 0.0, 1, 1, 4, "draft", T0)], sessions=sessions)
    stop = spark.createDataFrame([(1, 8, T0 + dt.timedelta(hours=15.5), "stop", "4 i sent")], TIMER_EVENTS)
    [r] = finish_open_timers(stop, led).time_log.collect()
    assert tuple(r) == (1, 3, dt.date(2024, 6, 11), 15.5, 2, 0, 5, "draft sent", T0, T0 + dt.timedelta(hours=15.5))


def test_without_running_timers_events_are_loaded_as_usual(spark):
    led = ledger(spark, [fact(1, 3, "2024-06-10", 1.0)])
    rows = [(1, i, T0 + dt.timedelta(hours=i), action, "3 x") for i, action in enumerate(["stop", "start", "start", "stop", "start", "cancel"])]
    loaded = [plan(spark.createDataFrame(rows, TIMER_EVENTS), led).time_log.collect() for plan in (finish_open_timers, ingest_timer_events)]
    assert sorted(map(str, loaded[0])) == sorted(map(str, loaded[1])) and len(loaded[0]) == 3
