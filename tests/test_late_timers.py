"""Late timer events on small tables with hand-worked results."""

import datetime as dt

from tests.fixtures import dims
from timeledger.model import TIMER_EVENTS, TIMER_RECEIPTS
from timeledger.sources import sinks
from timeledger.streaming import late


def test_late_events_and_their_corrections(spark):
    at = lambda hour: dt.datetime(2024, 5, 6) + dt.timedelta(hours=hour)
    rows = [
        (1, 1, at(8), "start", None), (1, 2, at(9), "stop", None), (1, 3, at(12), "stop", ""),
        (2, 4, at(8), "start", None), (2, 5, at(9), "stop", None), (2, 5, at(9), "stop", None),
    ]
    receipts = [(1, at(8)), (2, at(34)), (2, at(33.5)), (3, at(12)), (4, at(32)), (5, at(90)), (5, at(10)), (6, at(99))]
    receipts = spark.createDataFrame(receipts, TIMER_RECEIPTS)
    run_dir = sinks.fresh_path(spark, "late-test")
    # Each event arrives in a run of its own, the last one twice.
    for row in rows:
        spark.createDataFrame([row], TIMER_EVENTS).write.mode("append").parquet(f"{run_dir}/source")
    for _ in range(2):
        found = late.stream_late_events(spark, f"{run_dir}/source", receipts, f"{run_dir}/late", f"{run_dir}/checkpoint")
        assert [(r.seq, r.args, r.arrived_at) for r in found.collect()] == [(2, None, at(33.5))]
    changes = late.timer_corrections(spark.createDataFrame(rows, TIMER_EVENTS), found, *dims(spark)).collect()
    assert sorted((r.change, r.start_seq, r.stop_seq, r.duration) for r in changes) == [("add", 1, 2, 1.0), ("withdraw", 1, 3, 4.0)]
