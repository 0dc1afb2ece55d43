"""Timecards over time: change between weeks, missing weeks, late restatements, and plans against logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.functions import week_start
from timeledger.model import Ledger, Policy
from timeledger.operators.reports import weekly_timecard, work_modes

# Smaller changes are rounding errors of sums.
NO_CHANGE = 1e-9


def of_week(value: Column) -> Column:
    """An aggregate over all rows of the owner's week."""
    return value.over(Window.partitionBy("owner_id", "week_start"))


def weekly_timecard_history(timecard: DataFrame) -> DataFrame:
    """Each week's adjusted hours per task beside those of the calendar week before.

    A task missing on one side counts as 0 there; without any timecard in the week before,
    ``previous_hours`` and ``change`` are NULL.
    """
    hours = F.coalesce("adjusted_hours", F.lit(0.0))
    nothing = F.lit(None).cast("double")
    # Every row is also the previous one of the week after it.
    sides = F.array(
        F.struct(F.col("week_start"), hours.alias("now"), nothing.alias("before")),
        F.struct(F.date_add("week_start", 7).alias("week_start"), nothing.alias("now"), hours.alias("before")),
    )
    tasks = (
        timecard.select("owner_id", "task_id", "task", F.inline(sides))
        .groupBy("owner_id", "week_start", "task_id")
        .agg(F.max("task").alias("task"), F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn("_reported", of_week(F.count("now")) > 0)
        .withColumn("_compared", of_week(F.count("before")) > 0)
        .where("_reported")
    )
    now = F.coalesce("now", F.lit(0.0))
    before = F.when(F.col("_compared"), F.coalesce("before", F.lit(0.0)))
    change = F.when(F.abs(now - before) < NO_CHANGE, F.lit(0.0)).otherwise(now - before)
    return tasks.select(
        "owner_id", "week_start", "task_id", "task",
        now.alias("adjusted_hours"), before.alias("previous_hours"), change.alias("change"),
    )


def unreported_weeks(ledger: Ledger, as_of: dt.date, policy: Policy = Policy()) -> DataFrame:
    """Unbroken runs of weeks without a timecard, from each owner's first fact to the week of ``as_of``."""
    last = week_start(F.lit(as_of))
    owners = ledger.time_log.groupBy("owner_id").agg(week_start(F.min("date")).alias("_start")).where(F.col("_start") <= last)
    reported = weekly_timecard(ledger, policy).select("owner_id", "week_start").where(F.col("week_start") <= last).distinct()
    # The week before the first and the week after the last one enclose all runs.
    ends = owners.select("owner_id", F.explode(F.array(F.date_sub("_start", 7), F.date_add(last, 7))).alias("week_start"))
    previous = F.lag("week_start").over(Window.partitionBy("owner_id").orderBy("week_start"))
    gaps = reported.unionByName(ends).withColumn("_previous", previous)
    weeks = F.datediff("week_start", "_previous") / 7 - 1
    return gaps.select(
        "owner_id",
        F.date_add("_previous", 7).alias("first_week"),
        F.date_sub("week_start", 7).alias("last_week"),
        weeks.cast("long").alias("weeks"),
    ).where("weeks > 0")


def planned_vs_logged(calendar_entries: DataFrame, ledger: Ledger) -> DataFrame:
    """Hours planned in the calendar and hours logged, per owner, week and work mode."""
    names = ledger.categories.groupBy("user_key").agg(F.min_by("name", "id").alias("name"))
    planned = (
        calendar_entries.groupBy("owner_id", week_start("date").alias("week_start"), F.col("category").cast("string").alias("user_key"))
        .agg(F.sum("duration").alias("planned"))
        .join(names, "user_key", "left")
        .select("owner_id", "week_start", F.coalesce("name", F.lit("")).alias("category"), "planned", F.lit(None).cast("double").alias("logged"))
    )
    logged = work_modes(ledger).select(
        "owner_id", "week_start", "category", F.lit(None).cast("double").alias("planned"), F.col("hours").alias("logged")
    )
    return planned.unionByName(logged).groupBy("owner_id", "week_start", "category").agg(
        F.coalesce(F.sum("planned"), F.lit(0.0)).alias("planned_hours"),
        F.coalesce(F.sum("logged"), F.lit(0.0)).alias("logged_hours"),
    )


def restated_timecards(ledger: Ledger, policy: Policy = Policy()) -> DataFrame:
    """Timecards that facts committed after the end of their week have changed: as reported then, and now."""
    sessions = ledger.sessions.groupBy("owner_id", F.col("id").alias("session_id")).agg(F.max("ts").alias("_committed"))
    facts = ledger.time_log.select("owner_id", "session_id", "task_id", "duration", week_start("date").alias("week_start"))
    late = F.coalesce(F.col("_committed") >= F.date_add("week_start", 7).cast("timestamp_ntz"), F.lit(False))
    sums = (
        facts.join(sessions, ["owner_id", "session_id"], "left")
        .withColumn("_late", late)
        .groupBy("owner_id", "week_start", "task_id")
        .agg(
            F.sum("duration").alias("current"),
            F.sum(F.when(~F.col("_late"), F.col("duration"))).alias("reported"),
            F.count_if(~F.col("_late")).alias("_in_time"),
            F.count_if("_late").alias("_late"),
        )
        .join(ledger.tasks.select(F.col("id").alias("task_id")), "task_id", "left_semi")
        .withColumn("late_facts", of_week(F.sum("_late")))
        .where("late_facts > 0")
    )

    def timecard(rows: DataFrame, hours: str) -> DataFrame:
        log = rows.select("owner_id", "task_id", F.col("week_start").alias("date"), F.col(hours).alias("duration"))
        card = weekly_timecard(ledger.with_(time_log=log), policy)
        return card.select("owner_id", "week_start", "task_id", "task", F.coalesce("adjusted_hours", F.lit(0.0)).alias(hours))

    both = timecard(sums, "current").join(
        timecard(sums.where("_in_time > 0"), "reported"), ["owner_id", "week_start", "task_id", "task"], "full"
    )
    return both.join(sums.select("owner_id", "week_start", "task_id", "late_facts"), ["owner_id", "week_start", "task_id"]).select(
        "owner_id", "week_start", "task_id", "task",
        F.coalesce("reported", F.lit(0.0)).alias("reported_hours"),
        F.coalesce("current", F.lit(0.0)).alias("current_hours"),
        "late_facts",
    )


def deep_work_goal_periods(ledger: Ledger, as_of: dt.date, policy: Policy = Policy()) -> DataFrame:
    """Unbroken periods in which an owner met, or missed, the yearly deep-work goal, up to ``as_of``.

    A day counts the deep-work hours of the 365 days before it and its own.  That sum only
    changes when hours are added and 366 days later, so only those days are looked at: a
    few rows for each owner, however many facts they have.
    """
    deep = ledger.categories.where(F.col("name") == policy.deep_work_category).select(F.col("id").alias("category_id"))
    facts = ledger.time_log.where(F.abs("duration") < float("inf")).join(deep, "category_id", "left_semi")
    hours = facts.groupBy("owner_id", "date").agg(F.sum("duration").alias("hours"))
    changes = F.array(
        F.struct(F.col("date").alias("day"), F.col("hours").alias("change")),
        F.struct(F.date_add("date", 366).alias("day"), (-F.col("hours")).alias("change")),
    )
    first = ledger.time_log.groupBy("owner_id").agg(F.min("date").alias("day")).withColumn("change", F.lit(0.0))
    days = hours.select("owner_id", F.inline(changes)).unionByName(first).where(F.col("day") <= F.lit(as_of))
    days = days.groupBy("owner_id", "day").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("owner_id").orderBy("day")
    days = days.select(
        "owner_id",
        "day",
        F.sum("change").over(order).alias("recent"),
        F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(as_of)).alias("until"),
    ).withColumn("goal_met", F.col("recent") >= policy.deep_work_goal_hours - 1e-6)
    turned = F.coalesce(F.col("goal_met") != F.lag("goal_met").over(order), F.lit(True))
    periods = days.withColumn("turned", turned.cast("int")).withColumn("period", F.sum("turned").over(order))
    recent = F.max_by("recent", "day")
    return periods.groupBy("owner_id", "period").agg(
        F.min("day").alias("first_day"),
        F.max("until").alias("last_day"),
        F.first("goal_met").alias("goal_met"),
        F.when(F.abs(recent) < NO_CHANGE, 0.0).otherwise(recent).alias("recent_hours"),
    ).drop("period")
