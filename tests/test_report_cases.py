"""Timecard, work modes and deep work on literal ledgers."""

import datetime as dt

from tests.fixtures import fact, ledger
from timeledger.model import Policy
from timeledger.operators import reports

TASKS = [(0, "i", "Incidental"), (1, "d", "Default Task"), (2, "a", "Project A"), (3, "b", "Project B")]


def test_a_week_is_monday_to_sunday(spark):
    hours = {"2024-03-10": 1.0, "2024-03-11": 2.0, "2024-03-17": 4.0, "2024-03-18": 8.0}
    led = ledger(spark, [fact(1, i, day, h, task_id=0) for i, (day, h) in enumerate(hours.items())])
    [row] = reports.task_totals(led, on=dt.date(2024, 3, 14)).collect()
    assert (row.week_start, row.hours, row.week_hours) == (dt.date(2024, 3, 11), 6.0, 6.0)


def test_reallocation_spreads_overhead(spark):
    led = ledger(spark, [
        fact(1, 1, "2024-06-10", 6.0, task_id=2), fact(1, 2, "2024-06-11", 2.0, task_id=3),
        fact(1, 3, "2024-06-12", 2.0, task_id=0),
    ], tasks=TASKS)
    rows = {r.task: r for r in reports.weekly_timecard(led).collect()}
    assert (rows["Project A"].adjusted_hours, rows["Project A"].share) == (7.5, 0.75)
    assert (rows["Project B"].adjusted_hours, rows["Project B"].share) == (2.5, 0.25)
    assert (rows["Incidental"].hours, rows["Incidental"].adjusted_hours, rows["Incidental"].share) == (2.0, 0.0, 0.0)
    assert sum(r.adjusted_hours for r in rows.values()) == rows["Project A"].week_hours == 10.0


def test_all_incidental_week(spark):
    led = ledger(spark, [fact(1, 1, "2024-06-10", 3.0, task_id=0)], tasks=TASKS)
    [row] = reports.weekly_timecard(led).collect()
    assert (row.hours, row.adjusted_hours, row.share) == (3.0, 0.0, 0.0)


def test_zero_hour_task_in_all_incidental_week(spark):
    led = ledger(spark, [fact(1, 1, "2024-06-10", 3.0, task_id=0), fact(1, 2, "2024-06-10", 0.0, task_id=2)], tasks=TASKS)
    rows = {r.task: r for r in reports.weekly_timecard(led).collect()}
    assert rows["Project A"].share is None and rows["Project A"].adjusted_hours is None


def test_non_positive_weeks_and_missing_tasks_give_no_rows(spark):
    led = ledger(spark, [
        fact(1, 1, "2024-06-10", -2.0, task_id=2), fact(1, 2, "2024-06-17", 3.0, task_id=None),
        fact(1, 3, "2024-06-17", 1.0, task_id=99),
    ], tasks=TASKS)
    assert reports.weekly_timecard(led).count() == 0
    assert reports.task_totals(led).count() == 1


def test_fold_minor_modes(spark):
    modes = spark.createDataFrame(
        [(1, dt.date(2024, 6, 10), "A", 994.0, 0.994), (1, dt.date(2024, 6, 10), "B", 3.0, 0.003),
         (1, dt.date(2024, 6, 10), "C", 3.0, 0.003), (2, dt.date(2024, 6, 10), "A", 997.0, 0.997),
         (2, dt.date(2024, 6, 10), "B", 3.0, 0.003)],
        "owner_id long, week_start date, category string, hours double, share double",
    )
    rows = sorted((r.owner_id, r.category, r.hours) for r in reports.fold_minor_modes(modes, 0.005).collect())
    assert rows == [(1, "A", 994.0), (1, "Other", 6.0), (2, "A", 997.0)]


def test_real_other_category_is_added_to_the_fold(spark):
    modes = spark.createDataFrame(
        [(1, dt.date(2024, 6, 10), "A", 90.0, 0.9), (1, dt.date(2024, 6, 10), "Other", 9.0, 0.09),
         (1, dt.date(2024, 6, 10), "B", 1.0, 0.01)],
        "owner_id long, week_start date, category string, hours double, share double",
    )
    rows = {r.category: r.hours for r in reports.fold_minor_modes(modes, 0.05).collect()}
    assert rows == {"A": 90.0, "Other": 10.0}


def test_work_modes_shares_add_up(spark):
    led = ledger(spark, [fact(1, 1, "2024-06-12", 1.0, category_id=0), fact(1, 2, "2024-06-12", 5.0, category_id=1, task_id=None)])
    rows = reports.work_modes(led).collect()
    assert sum(r.hours for r in rows) == 6.0 and abs(sum(r.share for r in rows) - 1.0) < 1e-12


def test_deep_work_windows(spark):
    as_of = dt.date(2025, 1, 15)
    empty = ledger(spark, [fact(1, 1, "2024-01-01", 2.0, category_id=1)])
    [row] = reports.deep_work(empty, Policy(), as_of).collect()
    assert (row.total_hours, row.recent_hours, row.goal_met) == (0.0, 0.0, False)
    led = ledger(spark, [
        fact(1, 1, "2019-02-01", 40.25), fact(1, 2, as_of.isoformat(), 3.5),
        fact(1, 3, (as_of - dt.timedelta(days=365)).isoformat(), 2.0),
        fact(1, 4, (as_of - dt.timedelta(days=366)).isoformat(), 7.0),
    ])
    [row] = reports.deep_work(led, Policy(deep_work_goal_hours=5.5), as_of).collect()
    assert row.total_hours == 52.75 and row.recent_hours == 5.5 and row.goal_met


def test_daily_log_positions_and_empty_days(spark):
    led = ledger(spark, [
        fact(1, 5, "2024-06-12", 1.0), fact(1, 3, "2024-06-12", 5.0, category_id=1),
        fact(1, 9, "2024-06-13", 0.0), fact(1, 10, "2024-06-12", 2.0, task_id=None),
    ])
    rows = reports.daily_log(led).orderBy("position").collect()
    assert [(r.id, r.position, r.day_hours) for r in rows] == [(3, 1, 6.0), (5, 2, 6.0)]


def test_orphans(spark):
    led = ledger(spark, [fact(1, 1, "2024-06-12", 1.0), fact(1, 2, "2024-06-12", 1.0, task_id=None, category_id=77)],
                 sessions=[(1, 1, "v", "u", "p", dt.datetime(2024, 6, 12), "user")])
    [row] = reports.ledger_orphans(led).collect()
    assert (row.id, row.missing_task, row.missing_category, row.missing_session) == (2, True, True, False)
