"""Typed shorthand entries: dates, grammar, validation, defaults and scaling.

A typed line is ``duration [category key] [task key] [comment]`` or a date
command (``d`` or ``date`` with nothing, a day offset or an ISO date).  The
rows of one typing session share a ``batch_id`` and are ordered by ``seq``.

Everything here is column expressions, window functions over one batch and
equi-joins with the keyed rows of the two dimensions; the keyed rows are a
short code list (task keys are single characters), so those joins are
broadcast by Spark's size check.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.functions import INTEGER_PATTERN, parse_integer, parse_number, strip_whitespace
from timeledger.model import Policy

DATE_COMMANDS = ("d", "date")
# ISO calendar date, four-digit year.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FIRST_DATE = "0001-01-01"


def distinct_lines(entry_lines: DataFrame) -> DataFrame:
    """Typed lines with repeated ``(batch_id, seq)`` rows counted once.

    Repeated rows are exact copies, so a hash distinct keeps one.  The lines
    are hash-partitioned by ``batch_id`` first; the distinct and every later
    window over a batch reuse that partitioning instead of shuffling again.
    """
    return entry_lines.repartition("batch_id").distinct()


def _batch_window() -> Window:
    return Window.partitionBy("batch_id").orderBy("seq")


def resolve_dates(lines: DataFrame) -> DataFrame:
    """The entry date in force for every line, after the batch's date commands.

    Adds ``is_date_line``, ``entry_date`` and ``date_reject``
    (``invalid_date``/``future_date``) to de-duplicated lines.
    """
    head = F.split(F.col("line"), " ", 2)
    command = F.get(head, 0)
    arg = F.trim(F.coalesce(F.get(head, 1), F.lit("")))
    today = F.to_date("entered_at")
    is_date = F.coalesce(command.isin(*DATE_COMMANDS), F.lit(False))
    offset = parse_integer(arg)
    iso = F.when(arg.rlike(ISO_DATE_PATTERN), F.try_to_date(arg, "yyyy-MM-dd"))
    is_int = arg.rlike(INTEGER_PATTERN)
    is_past = is_int & (offset <= 0) & (offset >= F.date_diff(F.lit(FIRST_DATE).cast("date"), today))
    target = (
        F.when(arg == "", today)
        .when(is_past, F.date_add(today, offset.cast("int")))
        .when(~is_int, iso)
    )
    reject = (
        F.when(arg == "", F.lit(None).cast("string"))
        .when(is_int & (offset.isNull() | (offset > 0)) & ~arg.startswith("-"), F.lit("future_date"))
        .when(is_past, F.lit(None).cast("string"))
        .when(is_int, F.lit("invalid_date"))
        .when(iso.isNull(), F.lit("invalid_date"))
        .when(iso > today, F.lit("future_date"))
    )
    dated = lines.select(
        "*",
        is_date.alias("is_date_line"),
        F.when(is_date, reject).alias("date_reject"),
        F.when(is_date, target).alias("_target"),
    )
    accepted = F.when(F.col("is_date_line") & F.col("date_reject").isNull(), F.col("_target"))
    in_force = F.last(accepted, ignorenulls=True).over(
        _batch_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return dated.withColumn("entry_date", F.coalesce(in_force, today)).drop("_target")


def _category_keys(categories: DataFrame) -> DataFrame:
    return (
        categories.select(parse_integer("user_key").alias("_cat_key"))
        .where(F.col("_cat_key").isNotNull())
        .distinct()
    )


def _task_keys(tasks: DataFrame) -> DataFrame:
    return tasks.select(F.col("user_key").alias("_task_key")).where(F.col("_task_key").isNotNull()).distinct()


def parse_entry_text(df: DataFrame, text: str | Column, categories: DataFrame, tasks: DataFrame) -> DataFrame:
    """Split entry text into ``duration``, ``category``, ``task`` and ``comment``.

    Tokens are the text split on single spaces, empty tokens kept.  Token 0
    is the duration (NULL when it is not a number, and then so is the rest).
    The first rule that matches decides the rest:

    1. no token 1: no category, task or comment;
    2. token 1 is a known category and token 2 a known task: both;
       the comment starts at token 3;
    3. token 1 is a known category: the comment starts at token 2;
    4. token 1 is a known task: the comment starts at token 2;
    5. otherwise the comment starts at token 1.

    A known category is an integer equal to a category key; a known task is
    a token whose lower case is a task key.  The comment is the remaining
    tokens joined by spaces with outer white space removed.
    """
    t = F.col(text) if isinstance(text, str) else text
    tokens = F.split(t, " ", -1)
    tok1 = F.get(tokens, 1)
    tok2 = F.get(tokens, 2)
    cat_keys = _category_keys(categories)
    task_keys = _task_keys(tasks)
    staged = (
        df.withColumn("_tokens", tokens)
        .withColumn("_tok1_int", parse_integer(tok1))
        .withColumn("_tok1_low", F.lower(tok1))
        .withColumn("_tok2_low", F.lower(tok2))
        .join(cat_keys.select(F.col("_cat_key").alias("_tok1_int"), F.lit(True).alias("_is_cat1")), "_tok1_int", "left")
        .join(task_keys.select(F.col("_task_key").alias("_tok1_low"), F.lit(True).alias("_is_task1")), "_tok1_low", "left")
        .join(task_keys.select(F.col("_task_key").alias("_tok2_low"), F.lit(True).alias("_is_task2")), "_tok2_low", "left")
    )
    n = F.size("_tokens")
    cat1 = F.coalesce(F.col("_is_cat1"), F.lit(False))
    task1 = F.coalesce(F.col("_is_task1"), F.lit(False))
    task2 = F.coalesce(F.col("_is_task2"), F.lit(False))
    duration = parse_number(F.get(F.col("_tokens"), 0))
    one = n <= 1
    rule2 = ~one & cat1 & task2
    rule3 = ~one & cat1 & ~task2
    rule4 = ~one & ~cat1 & task1
    comment_from = F.when(one, n).when(rule2, F.lit(3)).when(rule3 | rule4, F.lit(2)).otherwise(F.lit(1))
    rest = F.slice(F.col("_tokens"), comment_from + 1, F.greatest(n - comment_from, F.lit(0)))
    valid = duration.isNotNull()
    category = F.when(valid & (rule2 | rule3), F.col("_tok1_int").cast("int"))
    task = F.when(valid & rule2, F.col("_tok2_low")).when(valid & rule4, F.col("_tok1_low"))
    comment = F.when(valid, strip_whitespace(F.array_join(rest, " ")))
    return staged.select(
        *[c for c in df.columns],
        duration.alias("duration"),
        category.alias("category"),
        task.alias("task"),
        comment.alias("comment"),
    )


def parse_entries(dated_lines: DataFrame, categories: DataFrame, tasks: DataFrame) -> DataFrame:
    """Parse every line that is neither empty nor a date command."""
    entries = dated_lines.where((F.col("line") != "") & ~F.col("is_date_line"))
    return parse_entry_text(entries, "line", categories, tasks)


def reject_reason(duration: Column, policy: Policy) -> Column:
    """The first failed check of a parsed duration, or NULL."""
    return (
        F.when(duration.isNull(), F.lit("not_a_number"))
        .when(F.isnan(duration), F.lit("nan"))
        .when(duration > F.lit(policy.max_entry_hours), F.lit("too_long"))
        .when(duration < 0, F.lit("negative"))
    )


def validate_entries(parsed: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add ``reject_reason`` and ``kept`` (valid and not zero hours)."""
    reason = reject_reason(F.col("duration"), policy)
    return parsed.withColumn("reject_reason", reason).withColumn(
        "kept", F.col("reject_reason").isNull() & (F.col("duration") != 0)
    )


def keyed_categories(categories: DataFrame) -> DataFrame:
    return categories.where(F.col("user_key").isNotNull()).select(
        F.col("user_key").alias("_cat_text"),
        F.col("id").alias("category_id"),
        F.col("name").alias("category_name"),
    )


def keyed_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.where(F.col("user_key").isNotNull()).select(
        F.col("user_key").alias("task"),
        F.col("id").alias("task_id"),
        F.col("name").alias("task_name"),
    )


def resolve_keys(entries: DataFrame, categories: DataFrame, tasks: DataFrame, names: bool = False) -> DataFrame:
    """Add ``category_id`` and ``task_id`` for the entries' ``category`` and ``task`` keys.

    A key matches the dimension row holding it (the category integer written
    as text); keys are unique where present, so at most one row matches.  An
    unknown key gives NULL and the entry stays.  With ``names`` the rows'
    names are added as ``category_name`` and ``task_name`` too.
    """
    cats = keyed_categories(categories)
    tks = keyed_tasks(tasks)
    if not names:
        cats, tks = cats.drop("category_name"), tks.drop("task_name")
    return (
        entries.withColumn("_cat_text", F.col("category").cast("string"))
        .join(cats, "_cat_text", "left")
        .join(tks, "task", "left")
        .drop("_cat_text")
    )


def apply_defaults(
    entries: DataFrame, categories: DataFrame, tasks: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Kept entries with default category and task filled in and their names and ids.

    ``date`` comes from ``entry_date``.  Names are '' and ids NULL when no
    dimension row holds the key.
    """
    kept = entries.where(F.col("kept")).withColumn("date", F.col("entry_date"))
    filled = kept.withColumn(
        "category", F.coalesce(F.col("category"), F.lit(policy.default_category))
    ).withColumn("task", F.coalesce(F.col("task"), F.lit(policy.default_task)))
    named = resolve_keys(filled, categories, tasks, names=True)
    return named.withColumn("category_name", F.coalesce("category_name", F.lit(""))).withColumn(
        "task_name", F.coalesce("task_name", F.lit(""))
    )


def check_target(target: float) -> float:
    value = float(target)
    if not math.isfinite(value) or value <= 0:
        raise ValueError(f"scale target must be a finite positive number of hours, got {target!r}")
    return value


def scale_durations(staged: DataFrame, target: float) -> DataFrame:
    """Scale each batch pro rata to ``target`` hours: ``d + (T - S) * d / S``.

    Batches summing to 0 or already to ``target`` are unchanged.
    """
    t = F.lit(check_target(target))
    total = F.sum("duration").over(Window.partitionBy("batch_id"))
    d = F.col("duration")
    s = F.col("_batch_sum")
    return (
        staged.withColumn("_batch_sum", total)
        .withColumn(
            "scaled_duration",
            F.when((s == 0) | (s == t), d).otherwise(d + (t - s) * d / s),
        )
        .drop("_batch_sum")
    )


def batch_totals(staged: DataFrame) -> DataFrame:
    """Each staged entry plus one total row per batch, rounded to 2 decimals."""
    entries = staged.select(
        "owner_id", "batch_id", "seq", F.lit("entry").alias("level"), "duration"
    )
    batches = staged.groupBy("owner_id", "batch_id").agg(
        F.round(F.sum("duration"), 2).alias("duration")
    ).select("owner_id", "batch_id", F.lit(None).cast("long").alias("seq"), F.lit("batch").alias("level"), "duration")
    return entries.unionByName(batches)
