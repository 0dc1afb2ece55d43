"""Conflict detection and merging on literal master and replica ledgers."""

import datetime as dt

from tests.fixtures import fact, ledger
from timeledger.operators import reconcile as R

TS = dt.datetime(2024, 6, 1)


def test_equal_rows_with_nulls_do_not_conflict(spark):
    rows = [fact(1, 1, "2024-06-01", 1.0, comment=None), fact(1, 2, "2024-06-01", 2.0, comment="x")]
    master, replica = ledger(spark, rows), ledger(spark, rows)
    assert R.find_conflicts(master, replica).count() == 0


def test_kinds_and_range(spark):
    master = ledger(spark, [fact(1, 1, "2024-06-01", 1.0), fact(1, 2, "2024-06-01", 2.0), fact(1, 9, "2024-06-01", 2.0),
                            fact(2, 1, "2024-06-01", 1.0)])
    replica = ledger(spark, [fact(1, 1, "2024-06-01", 1.5), fact(1, 3, "2024-06-01", 1.0), fact(1, 5, "2024-06-01", 1.0)])
    got = sorted((r.owner_id, r.id, r.kind) for r in R.find_conflicts(master, replica).where("table_name = 'time_log'").collect())
    assert got == [(1, 1, "changed"), (1, 2, "master_only"), (1, 3, "replica_only"), (1, 5, "replica_only")]


def test_shared_conflicting_session_is_copied_once(spark):
    m_sessions = [(1, 1, "v1", "u", "p", TS, "user"), (1, 2, "v1", "u", "p", TS, "user")]
    r_sessions = [(1, 1, "v1", "u", "p", TS, "user"), (1, 2, "v2", "u", "p", TS, "user")]
    master = ledger(spark, [fact(1, 1, "2024-06-01", 1.0, session_id=1), fact(1, 2, "2024-06-01", 1.0, session_id=2)],
                    sessions=m_sessions)
    replica = ledger(spark, [fact(1, 1, "2024-06-01", 1.0, session_id=1), fact(1, 2, "2024-06-02", 1.0, session_id=2),
                             fact(1, 3, "2024-06-02", 4.0, session_id=2)], sessions=r_sessions)
    merged = R.merge_replica(master, replica)
    copies = sorted((r.id, r.session_id) for r in merged.copied_facts.collect())
    assert copies == [(3, 3), (4, 3)]
    assert sorted(r.id for r in merged.sessions.collect()) == [1, 2, 3]
    assert merged.time_log.count() == 4
    pruned = sorted(r.id for r in R.prune_replica(replica, merged.copied_facts).collect())
    assert pruned == [1]


def test_copied_task_keeps_a_master_key_with_the_master(spark):
    tasks_m = [(0, "i", "Incidental"), (1, "d", "Default Task")]
    tasks_r = [(0, "i", "Incidental"), (1, "d", "Default Task"), (2, "d", "Renamed default")]
    master = ledger(spark, [fact(1, 1, "2024-06-01", 1.0)], tasks=tasks_m)
    replica = ledger(spark, [fact(1, 1, "2024-06-01", 1.0), fact(1, 2, "2024-06-01", 1.0, task_id=2)], tasks=tasks_r)
    merged = R.merge_replica(master, replica)
    assert sorted((r.id, r.user_key, r.name) for r in merged.tasks.collect())[-1] == (2, None, "Renamed default")
    assert [r.task_id for r in merged.copied_facts.collect()] == [2]


def test_conflict_details_name_the_changed_columns(spark):
    master = ledger(spark, [fact(1, 1, "2024-06-01", 1.0, comment="a"), fact(1, 2, "2024-06-01", 2.0)])
    replica = ledger(spark, [fact(1, 1, "2024-06-01", 1.5, comment="b"), fact(1, 3, "2024-06-01", 1.0)])
    rows = {r.id: r for r in R.conflict_details(master, replica, R.find_conflicts(master, replica)).collect()}
    assert rows[1].kind == "changed" and rows[1].changed_columns == "duration,comment"
    assert (rows[1].master_duration, rows[1].replica_duration) == (1.0, 1.5)
    assert rows[2].kind == "master_only" and rows[2].replica_date is None
    assert rows[3].kind == "replica_only" and rows[3].master_date is None
