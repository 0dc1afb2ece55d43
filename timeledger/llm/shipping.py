"""Sends this package to the executors, where it need not be installed."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGE = Path(__file__).resolve().parents[1]


def map_arrow(rows: DataFrame, function, schema: str) -> DataFrame:
    """``rows.mapInArrow``, with this package on the import path of the tasks."""
    context = rows.sparkSession.sparkContext
    name = f"{PACKAGE.name}-package.zip"
    if not any(file.endswith(name) for file in context.listFiles):
        path = f"{tempfile.mkdtemp()}/{name}"
        with zipfile.ZipFile(path, "w") as archive:
            for source in PACKAGE.rglob("*.py"):
                archive.write(source, source.relative_to(PACKAGE.parent))
        context.addPyFile(path)
    return rows.mapInArrow(function, schema)
