"""Ready-to-run jobs over a folder of ledger tables.

Each job takes a Spark session and the folder holding the Parquet tables
(``time_log.parquet``, ``tasks.parquet`` ...) and returns its result as a
DataFrame.  Jobs that persist something write to a fresh folder under the
session's checkpoint directory (see :mod:`timeledger.sources.sinks`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.model import Ledger, Origin, Policy, load_ledger, read_table
from timeledger.operators import calendar as calendar_ops
from timeledger.operators import codes
from timeledger.operators import entries as entry_ops
from timeledger.operators import history
from timeledger.operators import ledger as ledger_ops
from timeledger.operators import overlaps
from timeledger.operators import reconcile as reconcile_ops
from timeledger.operators import reports
from timeledger.operators import timers as timer_ops
from timeledger.plans import calendar as calendar_plan
from timeledger.plans import inbox
from timeledger.plans import load as load_plan
from timeledger.plans import reconcile as reconcile_plan
from timeledger.plans import timers as timer_plan
from timeledger.plans import timesheets as sheets
from timeledger.plans import typed_lines as typed
from timeledger.sources import exports
from timeledger.sources import sinks
from timeledger.sources import timesheets as csv_source
from timeledger.sources.calendar import calendar_days as _calendar_days
from timeledger.streaming import late as late_timers
from timeledger.streaming import timers as timer_stream

# The cursor date of the one-week and one-day reports when none is given:
# a Wednesday in the middle of the ledger's activity.
CURSOR_DATE = dt.date(2024, 6, 12)
# The reporting date of the deep-work report when none is given: the last
# day of the ledger's activity year.
REPORT_DATE = dt.date(2024, 12, 31)
# The last day of the ledger's last full week, up to which missing timecards are listed.
LAST_FULL_WEEK = dt.date(2024, 12, 29)
# When the inbox is loaded, besides a last time with all that has arrived.
LOAD_TIMES = (dt.datetime(2023, 7, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1))
# What the sessions of a full load say about who made them.
LOADER = Origin(app_version="0.10.0", user="ledger-load", platform="linux")


def weekly_timecard(spark: SparkSession, folder: str, on=None) -> DataFrame:
    return reports.weekly_timecard(load_ledger(spark, folder), Policy(), on=on)


def timecard_one_week(spark: SparkSession, folder: str, on=CURSOR_DATE) -> DataFrame:
    return reports.weekly_timecard(load_ledger(spark, folder), Policy(), on=on)


def task_totals(spark: SparkSession, folder: str, on=None) -> DataFrame:
    return reports.task_totals(load_ledger(spark, folder), on=on)


def work_modes(spark: SparkSession, folder: str, on=None) -> DataFrame:
    return reports.work_modes(load_ledger(spark, folder), on=on)


def fold_minor_modes(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    policy = Policy()
    limit = policy.minor_mode_threshold if threshold is None else threshold
    return reports.fold_minor_modes(reports.work_modes(load_ledger(spark, folder)), limit)


def deep_work(spark: SparkSession, folder: str, as_of=REPORT_DATE) -> DataFrame:
    return reports.deep_work(load_ledger(spark, folder), Policy(), as_of=as_of)


def daily_log(spark: SparkSession, folder: str, on=None) -> DataFrame:
    return reports.daily_log(load_ledger(spark, folder), on=on)


def daily_log_one_day(spark: SparkSession, folder: str, on=CURSOR_DATE) -> DataFrame:
    return reports.daily_log(load_ledger(spark, folder), on=on)


def denormalize_log(spark: SparkSession, folder: str) -> DataFrame:
    return reports.denormalize_log(load_ledger(spark, folder))


def ledger_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ledger_orphans(load_ledger(spark, folder))


def weekly_timecard_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.weekly_timecard_history(weekly_timecard(spark, folder))


def unreported_weeks(spark: SparkSession, folder: str, as_of=LAST_FULL_WEEK) -> DataFrame:
    return history.unreported_weeks(load_ledger(spark, folder), as_of)


def deep_work_goal_periods(spark: SparkSession, folder: str, as_of=REPORT_DATE) -> DataFrame:
    return history.deep_work_goal_periods(load_ledger(spark, folder), as_of)


def planned_vs_logged(spark: SparkSession, folder: str) -> DataFrame:
    return history.planned_vs_logged(calendar_to_entries(spark, folder), load_ledger(spark, folder))


def restated_timecards(spark: SparkSession, folder: str) -> DataFrame:
    return history.restated_timecards(load_ledger(spark, folder))


def merge_duplicate_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with one task per name is written whole; returns its time_log."""
    stored, _ = sinks.save_ledger(spark, codes.merge_duplicate_tasks(load_ledger(spark, folder)))
    return stored.time_log


# ---------------------------------------------------------------- typed lines


# Hours a day's typed batch is scaled to by the scaling job.
SCALE_TARGET_HOURS = 8.0


def _typed_lines(spark: SparkSession, folder: str):
    ledger = load_ledger(spark, folder)
    lines = typed.stage_typed_lines(read_table(spark, folder, "entry_lines"), ledger.categories, ledger.tasks)
    return ledger, lines


def resolve_dates(spark: SparkSession, folder: str) -> DataFrame:
    _, lines = _typed_lines(spark, folder)
    return lines.dated.select("owner_id", "batch_id", "seq", "is_date_line", "entry_date", "date_reject")


def parse_entries(spark: SparkSession, folder: str) -> DataFrame:
    _, lines = _typed_lines(spark, folder)
    return lines.validated.select("owner_id", "batch_id", "seq", "duration", "category", "task", "comment")


def validate_entries(spark: SparkSession, folder: str) -> DataFrame:
    _, lines = _typed_lines(spark, folder)
    sinks.write_table(typed.rejected_lines(lines), sinks.fresh_path(spark, "rejected_lines"))
    return lines.validated.select("owner_id", "batch_id", "seq", "duration", "reject_reason", "kept")


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    _, lines = _typed_lines(spark, folder)
    return lines.staged.select(
        "owner_id", "batch_id", "seq", "date", "duration", "category", "task", "comment",
        "category_name", "task_name",
    )


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    _, lines = _typed_lines(spark, folder)
    return lines.staged.select("owner_id", "batch_id", "seq", "category_id", "task_id")


def scale_durations(spark: SparkSession, folder: str, target: float = SCALE_TARGET_HOURS) -> DataFrame:
    _, lines = _typed_lines(spark, folder)
    return entry_ops.scale_durations(lines.staged, target).select(
        "owner_id", "batch_id", "seq", "duration", "scaled_duration"
    )


def batch_totals(spark: SparkSession, folder: str) -> DataFrame:
    _, lines = _typed_lines(spark, folder)
    return entry_ops.batch_totals(lines.staged)


def record_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The new sessions; ``sessions`` with them is written whole to a fresh folder."""
    ledger, lines = _typed_lines(spark, folder)
    stored = sinks.write_and_reload(
        spark,
        ledger_ops.record_sessions(ledger.sessions, lines.batches.where("kept"), "user"),
        "new_sessions",
    )
    sinks.write_table(ledger_ops.append_sessions(ledger.sessions, stored), sinks.fresh_path(spark, "sessions"))
    return stored.select("owner_id", "id", "batch_id", "ts", "input_type")


def ingest_typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The time_log after committing the typed lines of a folder to the ledger in it."""
    return inbox.commit_typed_lines(spark, read_table(spark, folder, "entry_lines"), folder)[0]


def typed_lines_timecard(spark: SparkSession, folder: str) -> DataFrame:
    ledger = load_ledger(spark, folder)
    result = typed.ingest_typed_lines(
        read_table(spark, folder, "entry_lines"), ledger, materialize=sinks.store_in(spark)
    )
    return reports.weekly_timecard(ledger.with_(time_log=result.time_log), Policy())


# ----------------------------------------------------------------- timesheets


def read_timesheet_csv(spark: SparkSession, folder: str) -> DataFrame:
    files = read_table(spark, folder, "timesheet_files")
    return csv_source.read_timesheet_csv(files).select(*csv_source.RECORD_COLUMNS)


def import_summary(spark: SparkSession, folder: str) -> DataFrame:
    files = read_table(spark, folder, "timesheet_files")
    return csv_source.import_summary(csv_source.read_timesheet_csv(files))


def register_names(spark: SparkSession, folder: str) -> DataFrame:
    ledger = load_ledger(spark, folder)
    records = csv_source.read_timesheet_csv(read_table(spark, folder, "timesheet_files"))
    new_tasks, new_categories = sheets.new_dimension_names(records, ledger)
    sinks.write_table(ledger.tasks.unionByName(new_tasks), sinks.fresh_path(spark, "tasks"))
    sinks.write_table(ledger.categories.unionByName(new_categories), sinks.fresh_path(spark, "categories"))
    return new_tasks.select(F.lit("task").alias("dim"), "id", "name").unionByName(
        new_categories.select(F.lit("category").alias("dim"), "id", "name")
    )


def ingest_timesheets(spark: SparkSession, folder: str) -> DataFrame:
    ledger = load_ledger(spark, folder)
    result = sheets.ingest_timesheets(
        read_table(spark, folder, "timesheet_files"), ledger, materialize=sinks.store_in(spark)
    )
    sinks.write_table(result.rejects, sinks.fresh_path(spark, "rejected_records"))
    stored, _ = sinks.save_ledger(spark, Ledger(result.time_log, result.categories, result.tasks, result.sessions))
    return stored.time_log


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    path = sinks.fresh_path(spark, "csv_export")
    if not exports.export_csv(reports.denormalize_log(load_ledger(spark, folder)), path):
        return spark.createDataFrame([], exports.EXPORTED)
    return exports.read_back_csv_export(spark, path)


def export_tsv(spark: SparkSession, folder: str) -> DataFrame:
    _, lines = _typed_lines(spark, folder)
    stored = sinks.write_and_reload(spark, exports.tsv_lines(lines.staged), "tsv_lines")
    exports.export_tsv(stored, sinks.fresh_path(spark, "tsv_export"))
    return stored


# ------------------------------------------------------------------- calendar


# Subjects the calendar import skips: private events that are not work.
SKIPPED_SUBJECTS = ("Lunch", "Commute")
CALENDAR_POLICY = Policy(skip_subjects=SKIPPED_SUBJECTS)


def calendar_days(spark: SparkSession, folder: str, on=None) -> DataFrame:
    return _calendar_days(read_table(spark, folder, "appointments"), on)


def filter_calendar(spark: SparkSession, folder: str) -> DataFrame:
    days = _calendar_days(read_table(spark, folder, "appointments"))
    return calendar_ops.filter_calendar(days, CALENDAR_POLICY)


def calendar_to_entries(spark: SparkSession, folder: str) -> DataFrame:
    kept = calendar_ops.filter_calendar(_calendar_days(read_table(spark, folder, "appointments")), CALENDAR_POLICY)
    entries = calendar_ops.calendar_to_entries(kept, read_table(spark, folder, "categories"), CALENDAR_POLICY)
    return entries.select("owner_id", "event_id", "date", "duration", "category", "comment")


def _applied(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_plan.staged_calendar(
        read_table(spark, folder, "appointments"), read_table(spark, folder, "overrides"),
        load_ledger(spark, folder), CALENDAR_POLICY,
    )


def apply_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return _applied(spark, folder).select(
        "owner_id", "event_id", "date", "duration", "category", "task", "comment", "reject_reason"
    )


def calendar_preview(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_ops.calendar_preview(_applied(spark, folder))


def ingest_calendar(spark: SparkSession, folder: str) -> DataFrame:
    ledger = load_ledger(spark, folder)
    result = calendar_plan.ingest_calendar(
        read_table(spark, folder, "appointments"), read_table(spark, folder, "overrides"),
        ledger, CALENDAR_POLICY, materialize=sinks.store_in(spark),
    )
    sinks.write_table(result.rejects, sinks.fresh_path(spark, "rejected_replies"))
    stored, _ = sinks.save_ledger(spark, ledger.with_(time_log=result.time_log, sessions=result.sessions))
    return stored.time_log


# --------------------------------------------------------------------- timers


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return timer_ops.distinct_events(read_table(spark, folder, "timer_events"))


def start_timers(spark: SparkSession, folder: str) -> DataFrame:
    return timer_ops.start_timers(
        _events(spark, folder), read_table(spark, folder, "categories"), read_table(spark, folder, "tasks")
    )


def pair_timers(spark: SparkSession, folder: str) -> DataFrame:
    return timer_ops.pair_timers(_events(spark, folder))


def close_timers(spark: SparkSession, folder: str) -> DataFrame:
    events = _events(spark, folder)
    return timer_ops.close_timers(
        timer_ops.pair_timers(events), events, read_table(spark, folder, "categories"),
        read_table(spark, folder, "tasks"),
    )


def latest_open_timer(spark: SparkSession, folder: str) -> DataFrame:
    return timer_ops.latest_open_timer(load_ledger(spark, folder))


def cancel_timers(spark: SparkSession, folder: str) -> DataFrame:
    ledger = load_ledger(spark, folder)
    remaining = timer_ops.cancel_timers(ledger, read_table(spark, folder, "timer_events"))
    return sinks.write_and_reload(spark, remaining, "time_log")


def ingest_timer_events(spark: SparkSession, folder: str) -> DataFrame:
    ledger = load_ledger(spark, folder)
    result = timer_plan.ingest_timer_events(
        read_table(spark, folder, "timer_events"), ledger, materialize=sinks.store_in(spark)
    )
    stored, _ = sinks.save_ledger(spark, ledger.with_(time_log=result.time_log, sessions=result.sessions))
    return stored.time_log


def finish_open_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Timer events loaded into a ledger whose running timers they may finish; returns the facts of the ledger written."""
    ledger = load_ledger(spark, folder)
    events = read_table(spark, folder, "timer_events")
    result = timer_plan.finish_open_timers(events, ledger, materialize=sinks.store_in(spark))
    stored, _ = sinks.save_ledger(spark, ledger.with_(time_log=result.time_log, sessions=result.sessions))
    return stored.time_log


def double_counted_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of timers against hours on the clock, in the ledger with the folder's timer events."""
    events = read_table(spark, folder, "timer_events")
    result = timer_plan.ingest_timer_events(events, load_ledger(spark, folder), materialize=sinks.store_in(spark))
    return overlaps.double_counted_hours(result.time_log)


# ------------------------------------------------------------ all that arrived


def load_arrivals(spark: SparkSession, folder: str, origin: Origin = LOADER) -> DataFrame:
    """Commit typed lines, timesheets, calendar events and timers; returns the sessions made, with their facts and hours."""
    loaded = load_plan.load_arrivals(
        load_ledger(spark, folder),
        {name: read_table(spark, folder, name) for name in load_plan.ARRIVALS},
        CALENDAR_POLICY,
        materialize=sinks.store_in(spark),
        origin=origin,
        committed=sinks.read_if_written(spark, f"{folder}/{inbox.COMMITTED}"),
    )
    for name, rejects in loaded.rejects.items():
        sinks.write_table(rejects, sinks.fresh_path(spark, f"rejected_{name}"))
    sinks.save_ledger(spark, loaded.ledger, {inbox.COMMITTED: loaded.committed})
    return loaded.sessions_made


def scheduled_loads(spark: SparkSession, folder: str, times: tuple[dt.datetime, ...] = LOAD_TIMES) -> DataFrame:
    """Typed lines and timesheets loaded at each of ``times`` and once more at the end; returns the sessions that each run made.

    Every run finds the whole inbox up to its time again, and commits only what is new.
    """
    lines, files = (read_table(spark, folder, name) for name in ("entry_lines", "timesheet_files"))
    made = []
    for run, before in enumerate([*times, None], 1):
        loaded = inbox.load_inbox(spark, folder, lines, files, before)
        folder = loaded.folder
        made.append(loaded.sessions_made.select(
            F.lit(run).alias("run"), "owner_id", "id", "ts", "input_type", "facts", "hours"
        ))
    return reduce(DataFrame.unionByName, made)


# ------------------------------------------------------------------ replicas


def _ledgers(spark: SparkSession, folder: str):
    return load_ledger(spark, folder), load_ledger(spark, folder, prefix="replica_")


def find_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    master, replica = _ledgers(spark, folder)
    return reconcile_ops.find_conflicts(master, replica)


def conflict_details(spark: SparkSession, folder: str) -> DataFrame:
    master, replica = _ledgers(spark, folder)
    return reconcile_ops.conflict_details(master, replica, reconcile_ops.find_conflicts(master, replica))


def conflict_summary(spark: SparkSession, folder: str) -> DataFrame:
    master, replica = _ledgers(spark, folder)
    return reconcile_ops.conflict_summary(reconcile_ops.find_conflicts(master, replica))


def copy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    master, replica = _ledgers(spark, folder)
    return reconcile_ops.copy_conflicts(master, replica, reconcile_ops.find_conflicts(master, replica))


def reconcile_replica(spark: SparkSession, folder: str) -> DataFrame:
    master, replica = _ledgers(spark, folder)
    return reconcile_plan.reconcile_replica(spark, master, replica).time_log


def prune_replica(spark: SparkSession, folder: str) -> DataFrame:
    master, replica = _ledgers(spark, folder)
    return reconcile_plan.reconcile_replica(spark, master, replica).pruned_replica


def merged_timecard(spark: SparkSession, folder: str) -> DataFrame:
    master, replica = _ledgers(spark, folder)
    merged = reconcile_ops.merge_replica(master, replica)
    return reports.weekly_timecard(master.with_(time_log=merged.time_log, tasks=merged.tasks), Policy())


# ----------------------------------------------------------------- streaming


def stream_timers(spark: SparkSession, folder: str, increments: int = 3) -> DataFrame:
    run_dir = sinks.fresh_path(spark, "timer_stream")
    return timer_stream.replay_timer_events(
        spark,
        read_table(spark, folder, "timer_events"),
        run_dir,
        read_table(spark, folder, "categories"),
        read_table(spark, folder, "tasks"),
        increments=increments,
    )


def stream_timers_late(spark: SparkSession, folder: str) -> DataFrame:
    """The events that arrived over a day late, read as a stream and appended to a table."""
    run_dir = sinks.fresh_path(spark, "late_timers")
    # A stream takes a table of a single file only by a pattern.
    return late_timers.stream_late_events(
        spark, f"{folder}/timer_events.{{parquet}}", read_table(spark, folder, "timer_receipts"),
        f"{run_dir}/events", f"{run_dir}/checkpoint",
    )


def backfill_late_timers(spark: SparkSession, folder: str) -> DataFrame:
    """What the late events change about the entries of the live stream."""
    events = read_table(spark, folder, "timer_events")
    late = sinks.write_and_reload(
        spark, late_timers.late_events(events, read_table(spark, folder, "timer_receipts")), "late_events"
    )
    return late_timers.timer_corrections(
        events, late, read_table(spark, folder, "categories"), read_table(spark, folder, "tasks")
    )
