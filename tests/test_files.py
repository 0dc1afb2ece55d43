"""CSV timesheets: quoting rules, reject reasons and an export that imports back unchanged."""

import datetime as dt
import os
from dataclasses import replace

from tests.fixtures import fact, ledger
from timeledger.operators import reports
from timeledger.plans import jobs
from timeledger.sources import exports, sinks

UPLOADED = dt.datetime(2024, 7, 1, 9, 0)


def test_export_imports_back_unchanged(spark):
    # Made-up comments covering every quoting case.
    comments = [None, "", "plain", "comma, inside", 'quote "here"', "line\nbreak", "  padded  ", "Ünïcode ✓"]
    facts = [fact(1 + i % 2, i + 1, "2024-06-12", 0.1 * (i + 1), comment=c) for i, c in enumerate(comments)]
    led = ledger(spark, facts)
    path = sinks.fresh_path(spark, "export-test")
    assert exports.export_csv(reports.denormalize_log(led), path) == len(facts)
    assert sorted(p for p in os.listdir(path.replace("file:", "")) if p.startswith("owner_id=")) == ["owner_id=1", "owner_id=2"]
    back = exports.reimport_csv_export(spark, path)
    assert back.where("reject_reason IS NOT NULL").count() == 0
    got = sorted((r.owner_id, r.date, r.duration, r.task, r.category, r.comment) for r in back.collect())
    want = sorted((f[0], f[2], f[3], "Default Task", "Deep Work", f[7] or "") for f in facts)
    assert got == want


def test_long_exports_are_cut_into_files(spark, monkeypatch):
    monkeypatch.setattr(exports, "FILE_RECORDS", 10)
    led = ledger(spark, [fact(1, i, "2024-06-12", 1.0, comment=f"{i}, with\nbreak") for i in range(45)])
    path = sinks.fresh_path(spark, "export-test")
    assert exports.export_csv(reports.denormalize_log(led), path) == 45
    assert len([f for f in os.listdir(f"{path.replace('file:', '')}/owner_id=1") if f.endswith(".csv")]) >= 5
    back = exports.read_back_csv_export(spark, path)
    assert sorted(r.comment for r in back.collect()) == sorted(f"{i}, with\nbreak" for i in range(45))


def test_export_of_an_empty_ledger(spark, small_dir, monkeypatch):
    load = jobs.load_ledger
    monkeypatch.setattr(jobs, "load_ledger", lambda *args: replace(load(*args), time_log=load(*args).time_log.where("false")))
    assert jobs.export_csv(spark, small_dir).collect() == []
