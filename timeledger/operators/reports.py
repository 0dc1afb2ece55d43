"""Reports over a ledger: timecards, work modes, deep work and daily logs.

Every report runs for all owners and all periods at once.  ``on=`` narrows a
report to the week (or day) containing a date; the filter is a range on the
raw ``date`` column, so it reaches the Parquet scan.

Dimension joins are equi-joins on a small shared table; Spark broadcasts
them when its size estimate (or AQE's measured size) is under the broadcast
threshold and shuffles otherwise.  Windows are partitioned by owner and
week (or day), never by owner alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.functions import week_start
from timeledger.functions.numbering import number_rows
from timeledger.model import Ledger, Policy

# Ids per numbering chunk when facts of one owner-day are ranked by id.
ID_CHUNK = 4096

TIMECARD_COLUMNS = [
    "owner_id", "week_start", "task_id", "task", "hours", "adjusted_hours", "share", "week_hours",
]


def _as_date(on) -> dt.date:
    if isinstance(on, dt.datetime):
        return on.date()
    if isinstance(on, dt.date):
        return on
    return dt.date.fromisoformat(str(on))


def facts_in_week(time_log: DataFrame, on=None) -> DataFrame:
    """Facts of the Monday-to-Sunday week containing ``on`` (all facts when None)."""
    if on is None:
        return time_log
    day = _as_date(on)
    monday = day - dt.timedelta(days=day.weekday())
    return time_log.where(
        (F.col("date") >= F.lit(monday)) & (F.col("date") <= F.lit(monday + dt.timedelta(days=6)))
    )


def facts_on_day(time_log: DataFrame, on=None) -> DataFrame:
    if on is None:
        return time_log
    return time_log.where(F.col("date") == F.lit(_as_date(on)))


def _week_task_hours(ledger: Ledger, policy: Policy, on=None) -> DataFrame:
    """Hours per owner, week and task id, inner-joined to tasks.

    Facts are aggregated first (partially, before the shuffle) and only the
    aggregate meets the tasks table, so the join never sees a hot task id's
    raw facts.
    """
    tasks = ledger.tasks.select(
        F.col("id").alias("task_id"),
        F.col("name").alias("task"),
        F.coalesce(F.col("user_key").isin(list(policy.incidental_tasks)), F.lit(False)).alias("incidental"),
    )
    hours = (
        facts_in_week(ledger.time_log, on)
        .where(F.col("task_id").isNotNull())
        .groupBy("owner_id", week_start("date").alias("week_start"), "task_id")
        .agg(F.sum("duration").alias("hours"))
    )
    return hours.join(tasks, "task_id").select("owner_id", "week_start", "task_id", "task", "incidental", "hours")


def task_totals(ledger: Ledger, on=None, policy: Policy = Policy()) -> DataFrame:
    """Hours per owner, week and task, with the week total, before reallocation."""
    week = Window.partitionBy("owner_id", "week_start")
    return (
        _week_task_hours(ledger, policy, on)
        .withColumn("week_hours", F.sum("hours").over(week))
        .select("owner_id", "week_start", "task_id", "task", "hours", "week_hours")
    )


def weekly_timecard(ledger: Ledger, policy: Policy = Policy(), on=None) -> DataFrame:
    """Weekly timecard with incidental (overhead) hours spread pro rata.

    Per owner-week with total T and incidental hours I: an ordinary task gets
    ``share = hours / (T - I)`` and ``adjusted_hours = hours + I * share``
    (both NULL when T = I); an incidental task keeps its hours with share and
    adjusted hours 0.  Weeks whose total is not positive give no rows.
    """
    week = Window.partitionBy("owner_id", "week_start")
    hours = F.col("hours")
    total = F.col("week_hours")
    overhead = F.col("_overhead")
    rows = (
        _week_task_hours(ledger, policy, on)
        .select(
            "*",
            F.sum(hours).over(week).alias("week_hours"),
            F.coalesce(F.sum(F.when(F.col("incidental"), hours)).over(week), F.lit(0.0)).alias("_overhead"),
        )
        .where(total > 0)
    )
    share = (
        F.when(F.col("incidental"), F.lit(0.0))
        .when(total == overhead, F.lit(None).cast("double"))
        .otherwise(hours / (total - overhead))
    )
    rows = rows.withColumn("share", share)
    adjusted = (
        F.when(F.col("incidental"), F.lit(0.0))
        .when(total == overhead, F.lit(None).cast("double"))
        .otherwise(hours + overhead * F.col("share"))
    )
    return rows.withColumn("adjusted_hours", adjusted).select(*TIMECARD_COLUMNS)


def work_modes(ledger: Ledger, on=None) -> DataFrame:
    """Hours and share of the week per category name, per owner and week.

    Facts without a task still count; ids sharing a name add up.
    """
    categories = ledger.categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category")
    )
    week = Window.partitionBy("owner_id", "week_start")
    by_id = (
        facts_in_week(ledger.time_log, on)
        .where(F.col("category_id").isNotNull())
        .groupBy("owner_id", week_start("date").alias("week_start"), "category_id")
        .agg(F.sum("duration").alias("hours"))
    )
    modes = (
        by_id.join(categories, "category_id")
        .groupBy("owner_id", "week_start", "category")
        .agg(F.sum("hours").alias("hours"))
        .withColumn("_total", F.sum("hours").over(week))
    )
    share = F.when(F.col("_total") != 0, F.try_divide(F.col("hours"), F.col("_total")))
    return modes.select("owner_id", "week_start", "category", "hours", share.alias("share"))


def fold_minor_modes(modes: DataFrame, threshold: float = 0.005, other: str = "Other") -> DataFrame:
    """Fold modes whose share is below ``threshold`` into ``Other``.

    A real category called ``Other`` is added to the folded modes.  Rows
    still below the threshold afterwards (``Other`` included) are dropped and
    shares are not renormalised.  Owner-weeks with no share (total 0) give
    no rows.
    """
    label = F.when(F.col("share") < F.lit(threshold), F.lit(other)).otherwise(F.col("category"))
    return (
        modes.where(F.col("share").isNotNull())
        .groupBy("owner_id", "week_start", label.alias("category"))
        .agg(F.sum("hours").alias("hours"), F.sum("share").alias("share"))
        .where(F.col("share") >= F.lit(threshold))
    )


def deep_work(ledger: Ledger, policy: Policy = Policy(), as_of=None) -> DataFrame:
    """Deep-work hours per owner, all time and since ``as_of`` minus 365 days.

    One row per owner with any fact; owners without deep work get 0.0.
    ``as_of`` defaults to today.
    """
    as_of = _as_date(as_of) if as_of is not None else dt.date.today()
    cutoff = as_of - dt.timedelta(days=365)
    deep_ids = ledger.categories.where(F.col("name") == F.lit(policy.deep_work_category)).select(
        F.col("id").alias("category_id"), F.lit(True).alias("_deep")
    )
    facts = ledger.time_log.select("owner_id", "date", "duration", "category_id").join(
        deep_ids, "category_id", "left"
    )
    deep = F.coalesce(F.col("_deep"), F.lit(False))
    goal = float(policy.deep_work_goal_hours)
    return (
        facts.groupBy("owner_id")
        .agg(
            F.coalesce(F.sum(F.when(deep, F.col("duration"))), F.lit(0.0)).alias("total_hours"),
            F.coalesce(
                F.sum(F.when(deep & (F.col("date") >= F.lit(cutoff)), F.col("duration"))), F.lit(0.0)
            ).alias("recent_hours"),
        )
        .select(
            "owner_id",
            "total_hours",
            "recent_hours",
            F.lit(goal).alias("goal_hours"),
            (F.col("recent_hours") >= F.lit(goal)).alias("goal_met"),
        )
    )


def denormalize_log(ledger: Ledger) -> DataFrame:
    """Facts with task and category names; a NULL or dangling id drops the fact."""
    tasks = ledger.tasks.select(F.col("id").alias("task_id"), F.col("name").alias("task"))
    categories = ledger.categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category")
    )
    return (
        ledger.time_log.join(tasks, "task_id")
        .join(categories, "category_id")
        .select("owner_id", "id", "date", "duration", "task", "category", "comment")
    )


def daily_log(ledger: Ledger, on=None) -> DataFrame:
    """Each owner's entries per day in id order, with names and the day's total.

    Owner-days whose total is 0 give no rows.  The day total is an aggregate
    and positions come from chunked numbering, so a very busy owner-day is
    never held in one window.
    """
    rows = denormalize_log(ledger.with_(time_log=facts_on_day(ledger.time_log, on)))
    totals = rows.groupBy("owner_id", "date").agg(F.sum("duration").alias("day_hours")).where(
        F.coalesce(F.col("day_hours"), F.lit(0.0)) != 0
    )
    kept = rows.join(totals, ["owner_id", "date"]).withColumn("_chunk", F.floor(F.col("id") / ID_CHUNK))
    numbered = number_rows(kept, by=["owner_id", "date"], order=["id"], chunk=["_chunk"], out="position")
    return numbered.select(
        "owner_id", "date", F.col("position").cast("int").alias("position"), "id", "duration", "task",
        "category", "comment", "day_hours",
    )


def ledger_orphans(ledger: Ledger) -> DataFrame:
    """Facts whose task, category or session reference is missing."""
    tasks = ledger.tasks.select(F.col("id").alias("task_id"), F.lit(True).alias("_task"))
    categories = ledger.categories.select(F.col("id").alias("category_id"), F.lit(True).alias("_cat"))
    sessions = ledger.sessions.select(
        "owner_id", F.col("id").alias("session_id"), F.lit(True).alias("_session")
    )
    facts = (
        ledger.time_log.select("owner_id", "id", "task_id", "category_id", "session_id")
        .join(tasks, "task_id", "left")
        .join(categories, "category_id", "left")
        .join(sessions, ["owner_id", "session_id"], "left")
    )
    out = facts.select(
        "owner_id",
        "id",
        F.col("_task").isNull().alias("missing_task"),
        F.col("_cat").isNull().alias("missing_category"),
        F.col("_session").isNull().alias("missing_session"),
    )
    return out.where(F.col("missing_task") | F.col("missing_category") | F.col("missing_session"))
