"""The timer state machine of each owner, run by Spark's ``transformWithState``.

An event settles once its owner has another that is so much newer that none before it can
still arrive in time.  Settled events are applied in ``(ts, seq)`` order: a start opens a
timer, a stop or cancel closes the newest one open.  Every event that waits and every open
timer is a state entry of its own, so a batch reads and writes only those that it adds,
settles or closes, however much an owner has waiting.  Waiting events are found by the
hour: ``hours`` names the last event of each hour, and each event names the one before it.

Times are microseconds since 1970 without a time zone.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

HOUR = 3_600_000_000
DETAILS = ["category", "task", "comment"]
#: ``kind`` is stop or cancel, or ignored for one of these with nothing open, or late.
SETTLED = (
    "owner_id long, start_seq long, stop_seq long, start_us long, end_us long, "
    "_c0 int, _t0 string, _m0 string, _c1 int, _t1 string, _m1 string, kind string"
)
WAITING = "us long, action string, category int, task string, comment string, before long"
OPEN = "seq long, us long, category int, task string, comment string"


def settled(owner: int, opened: tuple | None, event: tuple, kind: str) -> Row:
    """An output row for ``event`` and the open timer that it closes, both as (us, seq, action, details...)."""
    start_us, start_seq, _, *before = opened or (None,) * 6
    us, seq, _, *after = event
    names = [column.split()[0] for column in SETTLED.split(", ")]
    return Row(**dict(zip(names, (owner, start_seq, seq, start_us, us, *before, *after, kind), strict=True)))


class TimerProcessor(StatefulProcessor):
    """Rows in have ``owner_id, us, seq, action`` and the event's details; rows out are ``SETTLED``."""

    def __init__(self, lateness: int):
        self.lateness = lateness

    def init(self, handle) -> None:
        self.progress = handle.getValueState("progress", "newest long, us long, seq long, depth long")
        self.hours = handle.getMapState("hours", "hour long", "seq long")
        self.waiting = handle.getMapState("waiting", "seq long", WAITING)
        self.open = handle.getMapState("open", "level long", OPEN)

    def due(self, hours: dict[int, int], horizon: int) -> Iterator[tuple]:
        """Take the waiting events up to ``horizon`` out of the state."""
        for hour in [h for h in hours if h * HOUR <= horizon]:
            seq, later = hours.pop(hour), []
            while seq is not None:
                us, action, *details, before = self.waiting.getValue((seq,))
                if us <= horizon:
                    self.waiting.removeKey((seq,))
                    yield us, seq, action, *details
                else:
                    later.append((us, seq, action, *details))
                seq = before
            self.hours.removeKey((hour,))
            self.hold(hours, later)

    def hold(self, hours: dict[int, int], events: list[tuple]) -> None:
        """Let events wait in the state."""
        for us, seq, action, *details in events:
            hour = us // HOUR
            self.waiting.updateValue((seq,), (us, action, *details, hours.get(hour)))
            hours[hour] = seq
        for hour in {event[0] // HOUR for event in events}:
            self.hours.updateValue((hour,), (hours[hour],))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        owner = key[0]
        newest, *last, depth = self.progress.get() or (None, None, None, 0)
        # As many as the allowed lateness has hours.
        hours = {hour: seq for (hour,), (seq,) in self.hours.iterator()} if newest is not None else {}
        fresh = {}
        for row in rows:
            event = (row.us, row.seq, row.action, row.category, row.task, row.comment)
            if last[0] is not None and event[:2] <= tuple(last):
                yield settled(owner, None, event, "late")
            elif row.seq not in fresh and not (row.us // HOUR in hours and self.waiting.containsKey((row.seq,))):
                fresh[row.seq] = event
                newest = row.us if newest is None else max(newest, row.us)
        if not fresh:
            return
        horizon = newest - self.lateness
        events = sorted([*self.due(hours, horizon), *(e for e in fresh.values() if e[0] <= horizon)], key=lambda e: e[:2])
        self.hold(hours, [e for e in fresh.values() if e[0] > horizon])
        opened = []  # timers opened by this batch; those before it are in the state
        for event in events:
            if event[2] == "start":
                opened.append(event)
            elif opened:
                yield settled(owner, opened.pop(), event, event[2])
            elif depth:
                seq, us, *details = self.open.getValue((depth,))
                self.open.removeKey((depth,))
                depth -= 1
                yield settled(owner, (us, seq, "start", *details), event, event[2])
            else:
                yield settled(owner, None, event, "ignored")
        for us, seq, _, *details in opened:
            depth += 1
            self.open.updateValue((depth,), (seq, us, *details))
        if events:
            last = events[-1][:2]
        self.progress.update((newest, *last, depth))

    def close(self) -> None:
        """Nothing is held outside of the state."""
