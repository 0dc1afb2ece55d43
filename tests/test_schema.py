"""Loading extracts of older schema versions beside current tables."""

import datetime as dt

from timeledger.model import Ledger
from timeledger.sources.schema import ledger_version, upgrade_ledger, upgrade_table

DAY = dt.date(2024, 6, 12)


def test_version_zero_extract(spark):
    # Made-up version 0 extract: tasks still call the key column "key", columns in another order.
    facts = spark.createDataFrame([(1, 2, DAY, 1.5, 0, 1, 7, "x")],
                                  "owner_id long, id long, date date, duration double, category_id long, task_id long, session_id long, comment string")
    tasks = spark.createDataFrame([("Incidental", "i", 0)], "name string, key string, id long")
    cats = spark.createDataFrame([(0, "Deep Work")], "id long, name string")
    sessions = spark.createDataFrame([(1, 7, "0.1", "u", "p", dt.datetime(2024, 6, 12, 9))],
                                     "owner_id long, id long, app_version string, user string, platform string, ts timestamp_ntz")
    old = Ledger(time_log=facts, categories=cats, tasks=tasks, sessions=sessions)
    assert ledger_version(old) == 0
    new, version = upgrade_ledger(old)
    assert version == 0
    assert [tuple(r) for r in new.tasks.collect()] == [(0, "i", "Incidental")]
    assert [tuple(r) for r in new.categories.collect()] == [(0, None, "Deep Work")]
    assert new.sessions.collect()[0].input_type is None
    row = new.time_log.collect()[0]
    assert (row.start_ts, row.end_ts, row.comment) == (None, None, "x")
    again, again_version = upgrade_ledger(new)
    assert again_version == 2
    assert again.time_log.collect() == new.time_log.collect()
    assert upgrade_table(new.tasks, "tasks").collect() == new.tasks.collect()
