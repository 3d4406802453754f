"""Speed shifts and recovered messages on made-up rows."""

import random
import struct
from datetime import datetime, timedelta

import pytest

from roadpulse.operators.analytics import speed_shifts

START = datetime(2026, 3, 1)


def split_by_trial(windows):
    """The best split of (time, speed) rows, by trying each."""
    hours = {}
    for t, x in windows:
        hours.setdefault(t.hour, []).append(x)
    rows = sorted((t, x - sum(hours[t.hour]) / len(hours[t.hour])) for t, x in windows)
    squares = lambda d: sum((x - sum(d) / len(d)) ** 2 for x in d)
    values = [d for _, d in rows]
    best = min(range(20, len(rows) - 19), key=lambda i: squares(values[:i]) + squares(values[i:]))
    a, b = values[:best], values[best:]
    return (rows[best][0], len(a), len(b), sum(b) / len(b) - sum(a) / len(a), 1 - (squares(a) + squares(b)) / squares(values))


def test_shifts_match_a_trial_of_every_split(spark):
    rng = random.Random(1)
    speeds = {"drop": lambda i: 50 - 15 * (i >= 70), "rise": lambda i: 20 + 9 * (i >= 25), "steady": lambda i: 40}
    windows = {s: [(START + timedelta(minutes=47 * i), float(round(f(i) + rng.gauss(0, 4) + 10 * (i % 3 == 0))))
                   for i in range(100)] for s, f in speeds.items()}
    rows = [(s, t, x) for s, own in windows.items() for t, x in own]
    rows += [("drop", START - timedelta(hours=1), x) for x in (float("nan"), float("inf"), None)]
    rows += [("flat", START + timedelta(hours=i), 33.3) for i in range(60)]
    rows += [("short", START + timedelta(hours=i), float(i)) for i in range(39)]
    table = spark.createDataFrame(rows, "segment_id string, window_start timestamp, avg_speed float")
    found = {r.segment_id: tuple(r)[1:] for r in speed_shifts(table, min_explained=0).collect()}
    assert found.keys() == windows.keys()
    for s, own in windows.items():
        t, *numbers = split_by_trial(own)
        assert found[s][0] == t and found[s][1:] == pytest.approx(numbers)
    assert speed_shifts(table, min_explained=1.0).count() == 0
