"""Typed-line grammar, validation, dates and scaling on literal cases."""

import datetime as dt

import pytest

from tests.fixtures import dims
from timeledger.model import ENTRY_LINES, Policy
from timeledger.operators import entries as E

AS_OF = dt.datetime(2024, 6, 12, 9, 0, 0)


def parse(spark, lines):
    rows = [(1, 1, i + 1, AS_OF, line) for i, line in enumerate(lines)]
    cats, tasks = dims(spark)
    dated = E.resolve_dates(E.distinct_lines(spark.createDataFrame(rows, ENTRY_LINES)))
    out = E.validate_entries(E.parse_entries(dated, cats, tasks)).orderBy("seq").collect()
    return [(r.duration, r.category, r.task, r.comment, r.reject_reason, r.kept) for r in out]


def test_grammar_of_accepted_lines(spark):
    cases = {
        "2.25 3 d wrote release notes": (2.25, 3, "d", "wrote release notes"),
        "6 4": (6.0, 4, None, ""),
        "+4e-1 D": (0.4, None, "d", ""),
        "5. 77 d": (5.0, None, None, "77 d"),
        "1.5 d 3 calls, 2 mails": (1.5, None, "d", "3 calls, 2 mails"),
        "0 3 D": (0.0, 3, "d", ""),
    }
    assert [g[:4] for g in parse(spark, [*cases])] == [*cases.values()]


def test_rejected_lines_and_zero_hours(spark):
    cases = {
        "12.5 3": "too_long", "+Infinity": "too_long", "-.5 d": "negative", "-NaN": "nan", "four 3 d": "not_a_number",
        "8\n": "not_a_number", "8.99": None, "0.0 d": None,
    }
    got = parse(spark, [*cases])
    assert [g[4] for g in got] == [*cases.values()]
    assert [g[5] for g in got] == [False] * 6 + [True, False]


def test_grammar_edge_cases(spark):
    got = parse(spark, ["1 I x", "1 2.5 x", "1 i 2 x", "1d x", "1  2 i", "2 99 i x", "1 +2 d x"])
    assert got[0][:4] == (1.0, None, "i", "x")
    assert got[1][:4] == (1.0, None, None, "2.5 x")
    assert got[2][:4] == (1.0, None, "i", "2 x")
    assert got[3][4] == "not_a_number"
    assert got[4][:4] == (1.0, None, None, "2 i")
    assert got[5][:4] == (2.0, None, None, "99 i x")
    assert got[6][:4] == (1.0, 2, "d", "x")


def test_empty_lines_give_no_entry(spark):
    assert parse(spark, ["", "1"]) == [(1.0, None, None, "", None, True)]


def test_date_commands(spark):
    today = AS_OF.date()
    cases = [  # argument, the date in force after it, why it is refused
        ("-30", dt.date(2024, 5, 13), None),
        ("+3", dt.date(2024, 5, 13), "future_date"),
        ("2024-02-29", dt.date(2024, 2, 29), None),
        ("2023-02-29", dt.date(2024, 2, 29), "invalid_date"),
        ("2024-06-13", dt.date(2024, 2, 29), "future_date"),
        ("-700001", today - dt.timedelta(days=700001), None),
        (str((dt.date.min - today).days), dt.date.min, None),
        (str((dt.date.min - today).days - 1), dt.date.min, "invalid_date"),
        ("yesterday", dt.date.min, "invalid_date"),
        ("", today, None),
    ]
    rows = [(1, 1, i, AS_OF, f"date {arg}") for i, (arg, _, _) in enumerate(cases)]
    dated = E.resolve_dates(E.distinct_lines(spark.createDataFrame(rows, ENTRY_LINES))).orderBy("seq").collect()
    assert [(r.entry_date, r.date_reject) for r in dated] == [c[1:] for c in cases]


def test_first_lines_use_their_own_day(spark):
    rows = [(1, 7, 1, AS_OF, "1 x"), (1, 7, 2, AS_OF + dt.timedelta(days=1), "d"), (1, 7, 3, AS_OF, "2 y")]
    dated = E.resolve_dates(E.distinct_lines(spark.createDataFrame(rows, ENTRY_LINES))).orderBy("seq").collect()
    assert [r.entry_date for r in dated] == [AS_OF.date(), AS_OF.date() + dt.timedelta(days=1)] * 1 + [AS_OF.date() + dt.timedelta(days=1)]


def staged(spark, durations):
    rows = [(1, 1, i + 1, dt.date(2024, 6, 12), d, 2, "d", "x") for i, d in enumerate(durations)]
    return spark.createDataFrame(
        rows, "owner_id long, batch_id long, seq long, date date, duration double, category int, task string, comment string"
    )


@pytest.mark.parametrize(
    "durations,target,expected",
    [
        ([1.5, 0.5, 3], 10, [3, 1, 6]),
        ([4, 4, 2], 5, [2, 2, 1]),
        ([7.25], 7.25, [7.25]),
        ([], 8, []),
    ],
)
def test_scaling(spark, durations, target, expected):
    got = [r.scaled_duration for r in E.scale_durations(staged(spark, [float(d) for d in durations]), target).orderBy("seq").collect()]
    assert got == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("target", [-7.5, 0.0, float("nan"), float("-inf")])
def test_scaling_rejects_bad_targets(spark, target):
    with pytest.raises(ValueError):
        E.scale_durations(staged(spark, [8.0]), target)


def test_defaults_and_names(spark):
    rows = [(1, 1, 1, AS_OF, "1"), (1, 1, 2, AS_OF, "2 3 x"), (1, 1, 3, AS_OF, "1 9 z")]
    cats, tasks = dims(spark)
    dated = E.resolve_dates(E.distinct_lines(spark.createDataFrame(rows, ENTRY_LINES)))
    out = E.apply_defaults(E.validate_entries(E.parse_entries(dated, cats, tasks)), cats, tasks, Policy()).orderBy("seq").collect()
    assert [(r.category, r.task, r.category_name, r.task_name) for r in out] == [
        (2, "d", "Deep Work", "Default Task"),
        (3, "d", "Email", "Default Task"),
        (2, "d", "Deep Work", "Default Task"),
    ]
    assert out[2].comment == "9 z"


def test_batch_totals_round_half_away_from_zero(spark):
    out = E.batch_totals(staged(spark, [1.0, 1.675])).where("level = 'batch'").collect()
    assert out[0].duration == 2.68
