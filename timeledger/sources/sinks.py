"""Where and how job outputs are written.

Outputs go to fresh folders under the session's checkpoint directory (the
shared folder a cluster names in ``spark.checkpoint.dir``), never over an
input.  Reading a written table back also cuts the lineage of long plans.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from timeledger.model import SCHEMAS, Ledger, load_ledger

log = logging.getLogger(__name__)


def work_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; a single machine gets a private one if none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    private = tempfile.mkdtemp(prefix="timeledger-")
    log.warning("spark.checkpoint.dir is not set; using %s", private)
    spark.sparkContext.setCheckpointDir(private)
    return spark.sparkContext.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name for output ``name``."""
    return f"{work_dir(spark).rstrip('/')}/timeledger/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path``, which must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return the stored table."""
    path = write_table(df, fresh_path(spark, name))
    return spark.read.parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def save_ledger(
    spark: SparkSession, ledger: Ledger, records: dict[str, DataFrame] | None = None
) -> tuple[Ledger, str]:
    """Write all tables of ``ledger`` whole to one fresh folder; returns the stored ledger and the folder.

    The folder can be read with :func:`timeledger.model.load_ledger`.  ``records`` are further
    tables by file name, such as what the ledger already includes.  The facts are written
    last, so a ledger that has them is complete.
    """
    folder = fresh_path(spark, "ledger")
    for name, table in (records or {}).items():
        write_table(table, f"{folder}/{name}")
    for name in ("categories", "tasks", "sessions", "time_log"):
        write_table(getattr(ledger, name).select(*SCHEMAS[name].names), f"{folder}/{name}.parquet")
    log.info("ledger written to %s", folder)
    return load_ledger(spark, folder), folder


def keep_lazy(df: DataFrame, name: str) -> DataFrame:
    """A materialisation hook that keeps the plan lazy (nothing is written)."""
    return df


def store_in(spark: SparkSession):
    """A materialisation hook that stores each intermediate under the checkpoint directory.

    Plans call the hook on intermediates that several outputs share, so the
    shared work runs once and later stages start from a stored table.
    """

    def materialize(df: DataFrame, name: str) -> DataFrame:
        return write_and_reload(spark, df, name)

    return materialize
