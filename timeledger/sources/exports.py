"""Exports: CSV timesheets per owner and tab-separated staged entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from timeledger.sources.timesheets import read_timesheet_files, read_timesheet_folder, timesheet_records

CSV_HEADER = ["Date", "Duration", "Task", "Category", "Comment"]
#: Records in a file at most; an import reads each file as one text.
FILE_RECORDS = 100_000


def csv_export_rows(denormalized: DataFrame) -> DataFrame:
    """The export columns: ISO date, duration, task, category and comment ('' for NULL)."""
    return denormalized.select(
        "owner_id",
        F.date_format("date", "yyyy-MM-dd").alias("Date"),
        F.col("duration").cast("string").alias("Duration"),
        F.col("task").alias("Task"),
        F.col("category").alias("Category"),
        F.coalesce(F.col("comment"), F.lit("")).alias("Comment"),
    )


def export_csv(denormalized: DataFrame, path: str) -> int:
    """Write one CSV timesheet folder per owner (``owner_id=<id>``) under ``path``.

    Fields are quoted only when they hold a comma, a quote or a line break,
    quotes are doubled and text is written verbatim.  Owners with many records get
    several files.  Returns the number of records written, which is counted as they are.
    """
    written = Observation("written")
    rows = csv_export_rows(denormalized).hint("rebalance", "owner_id")
    (
        rows.observe(written, F.count("*").alias("rows"))
        .write.mode("errorifexists")
        .partitionBy("owner_id")
        .option("maxRecordsPerFile", FILE_RECORDS)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return written.get["rows"]


#: What ``read_back_csv_export`` returns.
EXPORTED = "owner_id long, date string, duration string, task string, category string, comment string"


def read_back_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """The records of an export read back as text (header skipped), with ``owner_id``."""
    raw = timesheet_records(read_timesheet_folder(spark, path), skip_rows=1)
    return raw.select(
        "owner_id",
        F.get("fields", 0).alias("date"),
        F.get("fields", 1).alias("duration"),
        F.get("fields", 2).alias("task"),
        F.get("fields", 3).alias("category"),
        F.coalesce(F.get("fields", 4), F.lit("")).alias("comment"),
    )


def reimport_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """The export parsed by the timesheet reader (header skipped), as an import would see it."""
    return read_timesheet_files(spark, path, skip_rows=1)


def tsv_lines(staged: DataFrame) -> DataFrame:
    """One tab-separated line per staged entry: date, duration, task, category, comment."""
    fields = [
        F.date_format("date", "yyyy-MM-dd"),
        F.col("duration").cast("string"),
        F.col("task_name"),
        F.col("category_name"),
        F.col("comment"),
    ]
    return staged.select(
        "owner_id", "batch_id", "seq", F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields]).alias("line")
    )


def export_tsv(lines: DataFrame, path: str) -> None:
    """Write tab-separated lines as text files, one folder per owner."""
    lines.select("owner_id", F.col("line").alias("value")).hint("rebalance", "owner_id").write.mode(
        "errorifexists"
    ).partitionBy("owner_id").text(path)
