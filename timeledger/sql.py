"""Reference SQL statements kept beside the operators.

Each ``<name>.sql`` file next to an operator module states, in plain SQL
over the ledger tables, what the operator of that name returns.  The test
suite runs them in DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))


def reference_sql(name: str) -> str:
    matches = list(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()
