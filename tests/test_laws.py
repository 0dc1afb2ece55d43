"""Laws the jobs keep, checked on the sf0.01 sample tables."""

from pyspark.sql import functions as F

from timeledger.model import FACT_COLUMNS, load_ledger
from timeledger.operators import reconcile as R
from timeledger.operators import reports


def test_timecard_conserves_hours(spark, sf_dir):
    card = reports.weekly_timecard(load_ledger(spark, sf_dir))
    weeks = card.groupBy("owner_id", "week_start").agg(
        F.sum("adjusted_hours").alias("adjusted"),
        F.first("week_hours").alias("total"),
        F.sum("share").alias("shares"),
        F.max(F.col("share") != 0).alias("has_ordinary"),
    )
    bad = weeks.where(
        F.col("has_ordinary") & ((F.abs(F.col("adjusted") - F.col("total")) > 1e-6) | (F.abs(F.col("shares") - 1) > 1e-9))
    )
    assert bad.count() == 0


def test_merge_keeps_master_rows_and_loses_no_fact(spark, sf_dir):
    master, replica = load_ledger(spark, sf_dir), load_ledger(spark, sf_dir, prefix="replica_")
    conflicts = R.find_conflicts(master, replica)
    merged = R.merge_replica(master, replica, conflicts)
    assert master.time_log.exceptAll(merged.time_log.select(*FACT_COLUMNS)).count() == 0
    copied = merged.copied_facts
    pruned = R.prune_replica(replica, copied)
    assert pruned.count() + copied.count() == replica.time_log.count()
    wanted = conflicts.where("table_name = 'time_log' AND kind IN ('changed', 'replica_only')").count()
    assert copied.count() == wanted
