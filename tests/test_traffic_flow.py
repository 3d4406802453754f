"""Trips, spreading congestion, forecasts and missing roads against plain
computations on made-up rows."""

import random
from datetime import datetime, timedelta

from roadpulse.operators import forecast, quality
from roadpulse.operators.analytics import congestion_episodes, congestion_spread

START = datetime(2026, 3, 1)
at = lambda seconds: START + timedelta(seconds=seconds)


def history(spark, rows):
    return spark.createDataFrame([(s, at(t), at(t + 60), 10.0, status) for s, t, status in rows],
                                 "segment_id string, window_start timestamp, window_end timestamp, avg_speed float, status string")


def test_episodes_break_at_every_other_distance(spark):
    last = history(spark, [("a", t, "congested") for t in (0, 10, 60, 90, 120, 180)] + [("a", 150, "slow")])
    found = {(r.episode_start, r.windows) for r in congestion_episodes(last).collect()}
    assert found == {(at(0), 1), (at(10), 1), (at(60), 3), (at(180), 1)}


def test_spread_matches_a_search_through_all_episodes(spark):
    rng = random.Random(5)
    starts = {(f"s{rng.randint(0, 5)}", 30 * rng.randint(0, 200)) for _ in range(150)}
    pairs = [("s0", "s1"), ("s1", "s2"), ("s0", "s9"), ("s3", "s4"), ("s8", "s9")]
    expected = set()
    for a, b in pairs + [(b, a) for a, b in pairs]:
        own = [t for s, t in starts if s == a]
        delays = [min((u - t for s, u in starts if s == b and 0 < u - t <= 300), default=None) for t in own]
        hits = [d for d in delays if d]
        if own:
            expected.add((a, b, len(own), len(hits), len(hits) / len(own), round(sum(hits) / len(hits), 6) if hits else None))
    episodes = spark.createDataFrame([(s, at(t)) for s, t in starts], "segment_id string, episode_start timestamp")
    found = congestion_spread(episodes, spark.createDataFrame(pairs, "segment_a string, segment_b string"))
    assert {(*r[:5], r[5] and round(r[5], 6)) for r in found.collect()} == expected


def test_backtest_counts_cases_and_learns_from_earlier_windows_only(spark):
    # Before the cut slow always follows clear; after it clear stays clear.
    before = [("a", 30 * i, "slow" if i % 2 else "clear") for i in range(200)]
    after = [("b", 10_000 + 30 * i, "clear") for i in range(5)] + [("b", 10_150, None), ("b", 10_180, "slow"), ("b", 10_300, "slow")]
    found = forecast.backtest(history(spark, before + after), at(8000)).collect()
    assert {tuple(r) for r in found} == {("clear", 4, 4, 0), ("slow", 1, 0, 0)}
    untaught = forecast.backtest(history(spark, after), at(8000)).collect()
    assert {tuple(r) for r in untaught} == {("clear", 4, 4, 4), ("slow", 1, 0, 0)}


def test_unmapped_roads_by_square(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("A", 10.004, -0.001, 10.0, "unknown"), (" a ", 10.009, -0.009, nan, "unknown"), (None, 10.0, -0.01, 20.0, "unknown"),
            ("b", 90.0, 180.0, inf, "unknown"), ("b", 90.1, 0.0, 1.0, "unknown"), ("b", nan, 0.0, 1.0, "unknown"), ("b", 10.0, 0.0, 1.0, "s1")]
    pings = spark.createDataFrame(rows, "vehicle_id string, latitude double, longitude double, speed float, segment_id string")
    assert {tuple(r) for r in quality.unmapped_roads(pings).collect()} == {(1000, -1, 3, 1, 15.0), (9000, 18000, 1, 1, None)}
