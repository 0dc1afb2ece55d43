"""Calendar days, policy filters, labels and typed replies on literal events."""

import datetime as dt

from tests.fixtures import dims
from timeledger.model import APPOINTMENTS, OVERRIDES, Policy
from timeledger.operators import calendar as C
from timeledger.sources.calendar import calendar_days

DAY = dt.date(2022, 6, 3)


def event(eid, hh, mm, minutes, subject, label, status, all_day=False, day=DAY):
    start = dt.datetime.combine(day, dt.time(hh, mm))
    return (1, eid, start, start + dt.timedelta(minutes=minutes), minutes, subject, label, status, all_day)


def test_policy_chooses_events(spark):
    """Free time, absences, whole days and skipped subjects give no entry; busy, tentative and remote work do."""
    rows = [
        event(11, 7, 30, 45, "Stand-up", "Email", 2), event(12, 9, 0, 20, "Maybe", "Deep Work", 1),
        event(13, 9, 30, 50, "Gym", "Email", 0), event(14, 12, 0, 30, "Dentist", "Email", 3),
        event(15, 14, 0, 90, "From home", "Meetings", 4), event(16, 0, 0, 1440, "Fair", "Email", 2, True),
        event(17, 16, 0, 15, "Coffee", "Email", 2),
    ]
    cats, _ = dims(spark)
    policy = Policy(skip_subjects=("Coffee",))
    days = calendar_days(spark.createDataFrame(rows, APPOINTMENTS))
    entries = C.calendar_to_entries(C.filter_calendar(days, policy), cats, policy).orderBy("event_id").collect()
    assert [(r.event_id, r.duration, r.category) for r in entries] == [(11, 0.75, 3), (12, 20 / 60, 2), (15, 1.5, 4)]


def test_midnight_boundary(spark):
    rows = [event(1, 23, 0, 60, "a", None, 2), event(2, 23, 0, 90, "b", None, 2)]
    kept = [r.event_id for r in calendar_days(spark.createDataFrame(rows, APPOINTMENTS)).collect()]
    assert kept == [1]


def test_empty_skip_list_skips_nothing(spark):
    rows = [event(1, 9, 0, 30, "", "Email", 2), event(2, 10, 0, 30, None, "Email", 2)]
    days = calendar_days(spark.createDataFrame(rows, APPOINTMENTS))
    assert C.filter_calendar(days, Policy()).count() == 2


def test_labels_and_unknowns(spark):
    cats, _ = dims(spark)
    rows = [event(1, 9, 0, 30, "a", " Email , Meetings", 2), event(2, 10, 0, 30, "b", "email", 2),
            event(3, 11, 0, 30, "c", "Email;Meetings", 2), event(4, 12, 0, 30, None, "", 2)]
    got = C.calendar_to_entries(calendar_days(spark.createDataFrame(rows, APPOINTMENTS)), cats).orderBy("event_id").collect()
    assert [(r.category, r.comment) for r in got] == [(3, "a"), (2, "b"), (2, "c"), (2, "")]


def test_replies(spark):
    cats, tasks = dims(spark)
    rows = [event(i, 8 + i, 0, 74, f"e{i}", "Deep Work", 2) for i in range(1, 7)]
    replies = [(1, 2, "0"), (1, 3, "2 3 i call"), (1, 4, "  "), (1, 5, "hi"), (1, 6, "1.5"), (1, 99, "3")]
    days = calendar_days(spark.createDataFrame(rows, APPOINTMENTS))
    entries = C.calendar_to_entries(days, cats)
    out = {r.event_id: r for r in C.apply_overrides(entries, spark.createDataFrame(replies, OVERRIDES), cats, tasks).collect()}
    assert sorted(out) == [1, 3, 4, 5, 6]
    assert (out[1].duration, out[1].category, out[1].task, out[1].comment) == (74 / 60, 2, None, "e1")
    assert (out[3].duration, out[3].category, out[3].task, out[3].comment) == (2.0, 3, "i", "call")
    assert out[4].comment == "e4" and out[4].reject_reason is None
    assert out[5].reject_reason == "not_a_number" and out[5].duration is None
    assert (out[6].duration, out[6].comment) == (1.5, "e6")
