"""Reports over time on small ledgers with hand-worked results."""

import datetime as dt
import random
from collections import Counter, defaultdict

from tests.fixtures import fact, ledger
from timeledger.operators import history, overlaps
from timeledger.operators.reports import weekly_timecard

TASKS = [(0, "i", "Incidental"), (1, None, "Build"), (2, "b", "Build"), (3, "t", "Test"), (4, None, None), (5, None, None)]
MONDAYS = [dt.date(2024, 1, 1) + dt.timedelta(weeks=n) for n in range(8)]


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_changes_between_weeks(spark):
    facts = [fact(1, 1, "2024-01-02", 3.0), fact(1, 2, "2024-01-09", 5.0, task_id=3), fact(1, 3, "2024-01-30", 1.0)]
    card = weekly_timecard(ledger(spark, facts, tasks=TASKS))
    changes = history.weekly_timecard_history(card).collect()
    found = {(r.week_start, r.task_id): (r.task, r.adjusted_hours, r.previous_hours, r.change) for r in changes}
    assert found == {
        (MONDAYS[0], 1): ("Build", 3.0, None, None),
        (MONDAYS[1], 1): ("Build", 0.0, 3.0, -3.0),
        (MONDAYS[1], 3): ("Test", 5.0, 0.0, 5.0),
        (MONDAYS[4], 1): ("Build", 1.0, None, None),
    }


def test_runs_of_missing_weeks(spark):
    facts = [
        fact(1, 1, "2024-01-02", 3.0, task_id=None), fact(1, 2, "2024-01-21", 5.0), fact(1, 3, "2024-01-30", 0.0),
        fact(2, 1, "2024-02-20", 1.0), fact(3, 1, "2024-02-11", 1.0), fact(3, 2, "2024-02-12", 1.0),
    ]
    missing = history.unreported_weeks(ledger(spark, facts), dt.date(2024, 2, 11))
    assert rows(missing, "owner_id", "first_week", "last_week", "weeks") == [
        (1, MONDAYS[0], MONDAYS[1], 2), (1, MONDAYS[3], MONDAYS[5], 3),
    ]


def test_planned_beside_logged(spark):
    planned = spark.createDataFrame(
        [(1, MONDAYS[0], 1.0, 4), (1, MONDAYS[0], 2.0, 4), (1, MONDAYS[0], 0.5, 99)],
        "owner_id long, date date, duration double, category int",
    )
    log = ledger(spark, [fact(1, 1, "2024-01-07", 2.5, category_id=2), fact(1, 2, "2024-01-08", 1.0)])
    assert rows(history.planned_vs_logged(planned, log), "week_start", "category", "planned_hours", "logged_hours") == [
        (MONDAYS[0], "", 0.5, 0.0), (MONDAYS[0], "Meetings", 3.0, 2.5), (MONDAYS[1], "Deep Work", 0.0, 1.0),
    ]


def test_late_facts_restate_their_week(spark):
    made = [dt.datetime(2024, 1, 7, 23, 59, 59), dt.datetime(2024, 1, 8)]
    sessions = [(1, n + 1, None, "kim", "plan9", ts, "user") for n, ts in enumerate(made)]
    facts = [
        fact(1, 1, "2024-01-02", 3.0), fact(1, 2, "2024-01-07", 1.0, task_id=0, session_id=2),
        fact(1, 3, "2024-01-07", 1.0, task_id=3, session_id=2), fact(1, 4, "2024-01-09", 1.0, session_id=9),
    ]
    found = history.restated_timecards(ledger(spark, facts, tasks=TASKS, sessions=sessions))
    assert rows(found, "week_start", "task_id", "reported_hours", "current_hours", "late_facts") == [
        (MONDAYS[0], 0, 0.0, 0.0, 2), (MONDAYS[0], 1, 3.0, 3.75, 2), (MONDAYS[0], 3, 0.0, 1.25, 2),
    ]


def test_deep_work_goal_is_reached_and_lost(spark):
    """150 hours on each of two days: met from the second until the first drops out, 366 days after it."""
    facts = [fact(1, 1, "2023-01-01", 1.0, category_id=1), fact(1, 2, "2023-02-01", 150.0), fact(1, 3, "2023-03-01", 100.0),
             fact(1, 4, "2023-03-01", 50.0), fact(1, 5, "2023-03-01", float("nan")), fact(2, 1, "2025-01-01", 400.0)]
    day = dt.date.fromisoformat
    periods = history.deep_work_goal_periods(ledger(spark, facts), day("2024-12-31"))
    assert rows(periods, "owner_id", "first_day", "last_day", "goal_met", "recent_hours") == [
        (1, day("2023-01-01"), day("2023-02-28"), False, 150.0),
        (1, day("2023-03-01"), day("2024-02-01"), True, 300.0),
        (1, day("2024-02-02"), day("2024-12-31"), False, 0.0),
    ]


def test_double_counted_hours(spark):
    """Timers made up for the test, in many slices, against the minutes of each day."""
    rng = random.Random(4)
    begin = dt.datetime(2024, 3, 1)
    facts, minutes, hours, timers = [], defaultdict(set), Counter(), Counter()
    for i in range(400):
        start = begin + dt.timedelta(minutes=rng.randrange(6 * 1440))
        length = rng.choice([0, 1, 30, 90, 2000])
        facts.append(fact(i % 2, i, start.date(), 1.0, start=start, end=start + dt.timedelta(minutes=length)))
        ran = [start + dt.timedelta(minutes=m) for m in range(length)]
        for at in ran:
            minutes[i % 2, at.date()].add(at)
            hours[i % 2, at.date()] += 1
        timers.update({(i % 2, at.date()) for at in ran})
    facts.append(fact(1, 999, "2024-03-01", 1.0, start=begin))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = overlaps.double_counted_hours(ledger(spark, facts).time_log).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = {(r.owner_id, r.date): (r.timers, round(r.timer_hours * 60), round(r.clock_hours * 60)) for r in found}
    assert found == {key: (timers[key], hours[key], len(minutes[key])) for key in minutes}
