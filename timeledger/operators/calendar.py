"""Calendar events to staged entries: policy filters, labels and typed replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.model import Policy
from timeledger.operators.entries import parse_entry_text, reject_reason


def filter_calendar(days: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Drop all-day events, events with a skipped subject and skipped busy statuses."""
    keep = F.lit(True)
    if policy.skip_all_day:
        keep = keep & ~F.col("all_day")
    if policy.skip_subjects:
        keep = keep & ~F.coalesce(F.col("subject").isin(*policy.skip_subjects), F.lit(False))
    if policy.skip_busy_statuses:
        keep = keep & ~F.col("busy_status").isin(*policy.skip_busy_statuses)
    return days.where(keep)


def label_categories(categories: DataFrame) -> DataFrame:
    """Category name to its integer key, for keyed rows (first row by id for a repeated name)."""
    keyed = categories.where(F.col("user_key").isNotNull())
    return keyed.groupBy(F.col("name").alias("_label")).agg(
        F.min_by("user_key", "id").try_cast("int").alias("_label_key")
    )


def calendar_to_entries(kept: DataFrame, categories: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Hours from minutes, subject as comment, category from the first label.

    The first comma-separated label, outer spaces removed, must equal a keyed
    category's name exactly; otherwise the default category is used.
    """
    label = F.trim(F.substring_index(F.coalesce(F.col("categories"), F.lit("")), ",", 1))
    return (
        kept.withColumn("_label", label)
        .join(label_categories(categories), "_label", "left")
        .select(
            "owner_id",
            "event_id",
            "date",
            "start_ts",
            "end_ts",
            (F.col("duration_min") / 60.0).alias("duration"),
            F.coalesce(F.col("_label_key"), F.lit(policy.default_category)).cast("int").alias("category"),
            F.coalesce(F.col("subject"), F.lit("")).alias("comment"),
        )
    )


def apply_overrides(
    entries: DataFrame,
    overrides: DataFrame,
    categories: DataFrame,
    tasks: DataFrame,
    policy: Policy = Policy(),
) -> DataFrame:
    """Apply typed replies to calendar entries.

    No reply or a blank one accepts the event; ``0`` drops it; any other
    reply is an entry line whose duration, category and non-empty comment
    replace the event's, and whose task is used.  A rejected reply keeps its
    ``reject_reason`` with NULL values.  Entries ending at 0 hours are dropped.
    """
    # Replies sharing an event_id are exact copies, so a hash distinct keeps one.
    replies = overrides.select("event_id", F.col("line").alias("_reply")).distinct()
    joined = entries.join(replies, "event_id", "left")
    blank = F.col("_reply").isNull() | (F.trim(F.col("_reply")) == "")
    typed = parse_entry_text(
        joined.withColumnRenamed("duration", "_event_duration")
        .withColumnRenamed("category", "_event_category")
        .withColumnRenamed("comment", "_event_comment"),
        F.coalesce(F.col("_reply"), F.lit("")),
        categories,
        tasks,
    )
    reason = F.when(~blank, reject_reason(F.col("duration"), policy))
    typed = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    out = typed.select(
        "owner_id",
        "event_id",
        "date",
        "start_ts",
        "end_ts",
        F.when(blank, F.col("_event_duration")).when(ok, F.col("duration")).alias("duration"),
        F.when(blank, F.col("_event_category"))
        .when(ok, F.coalesce(F.col("category"), F.col("_event_category")))
        .alias("category"),
        F.when(~blank & ok, F.col("task")).alias("task"),
        F.when(blank, F.col("_event_comment"))
        .when(ok, F.when(F.col("comment") != "", F.col("comment")).otherwise(F.col("_event_comment")))
        .alias("comment"),
        "reject_reason",
    )
    return out.where(F.col("duration").isNull() | (F.col("duration") != 0))


def calendar_preview(applied: DataFrame) -> DataFrame:
    """Per owner and day: entries that would be committed and their hours (2 decimals)."""
    return (
        applied.where(F.col("reject_reason").isNull())
        .groupBy("owner_id", "date")
        .agg(F.count(F.lit(1)).alias("entries"), F.round(F.sum("duration"), 2).alias("hours"))
    )
