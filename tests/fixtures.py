"""Small literal inputs for the operator tests; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from timeledger.model import DIMENSION, SESSIONS, TIME_LOG, Ledger

# The stock code list: work modes 2-4 and tasks i (incidental) and d.
CATEGORIES = [(0, "2", "Deep Work"), (1, "3", "Email"), (2, "4", "Meetings")]
TASKS = [(0, "i", "Incidental"), (1, "d", "Default Task")]


def dims(spark, categories=CATEGORIES, tasks=TASKS):
    return spark.createDataFrame(categories, DIMENSION), spark.createDataFrame(tasks, DIMENSION)


def fact(owner, fid, date, duration, category_id=0, task_id=1, session_id=1, comment=None, start=None, end=None):
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    return (owner, fid, date, duration, category_id, task_id, session_id, comment, start, end)


def ledger(spark, facts, categories=CATEGORIES, tasks=TASKS, sessions=None):
    cats, tks = dims(spark, categories, tasks)
    sess = spark.createDataFrame(sessions or [], SESSIONS)
    return Ledger(time_log=spark.createDataFrame(facts, TIME_LOG), categories=cats, tasks=tks, sessions=sess)
