"""Expected rows of the plain operators, each on a few made-up rows."""

from datetime import datetime, timedelta

from roadpulse.operators import analytics, cleaning, history, matching
from roadpulse.plans import storage
from roadpulse.sources.tables import TABLE_SCHEMAS

NAN, START = float("nan"), datetime(2026, 3, 1, 23, 59, 30)
at = lambda seconds: START + timedelta(seconds=seconds)
HISTORY = ("segment_id string, window_start timestamp, window_end timestamp, avg_speed float, vehicle_count int, "
           "status string, processing_time timestamp, epoch bigint")
STATE = "segment_id string, avg_speed double, vehicle_count int, status string, window_end string"
SEGMENTS = "segment_id string, ord int, name string, lat double, lon double"


def values(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def windows(spark, *rows):
    """Rows of (segment, start, speed, count, status, epoch)."""
    return spark.createDataFrame([(s, None if t is None else at(t), None if t is None else at(t + 60), x, n, st, at(500), e)
                                  for s, t, x, n, st, e in rows], HISTORY)


def test_incomplete_pings_lack_a_value_not_a_number(spark):
    rows = [(at(0), 1.0, 1.0, 1.0), (None, 2.0, 1.0, 1.0), (at(0), None, 1.0, 1.0), (at(0), 4.0, None, 1.0),
            (at(0), 5.0, 1.0, None), (at(0), 6.0, NAN, NAN)]
    pings = spark.createDataFrame(rows, "event_time timestamp, latitude double, longitude double, speed float")
    assert values(cleaning.drop_incomplete(pings), "latitude") == [(1.0,), (6.0,)]


def test_plausible_speeds_lie_inside_both_bounds(spark):
    pings = spark.createDataFrame([(x,) for x in (-1.0, 0.0, 0.5, 149.5, 150.0, NAN, None)], "speed float")
    assert values(cleaning.plausible_speed(pings)) == [(0.5,), (149.5,)]


def test_catalogue_columns_join_by_exact_id(spark):
    segments = spark.createDataFrame([("a", 1, "Main", 10.0, 20.0)], SEGMENTS)
    matched = spark.createDataFrame([("a", 1), ("A", 2), ("unknown", 3)], "segment_id string, n int")
    on_road = matching.drop_unmatched(matched)
    assert sorted(values(on_road, "n")) == [(1,), (2,)]
    assert sorted(values(matching.enrich_segments(on_road, segments), "n", "name", "segment_lat", "segment_lon")) == [
        (1, "Main", 10.0, 20.0), (2, None, None, None)]


def test_batch_counts_tell_repeats_from_revisions(spark):
    rows = [("a", 0, 1.0, 1, "slow", 1), ("a", 0, 1.0, 1, "slow", 1), ("a", 0, 2.0, 2, "slow", 1), ("b", 0, 1.0, 1, None, 1),
            ("a", 0, 1.0, 1, "slow", 2)]
    assert sorted(values(history.batch_counts(windows(spark, *rows)))) == [(1, 4, 2, 2, 1), (2, 1, 1, 1, 0)]


def test_one_segment_or_all(spark):
    table = windows(spark, ("a", 0, 1.0, 1, "slow", 1), ("A", 0, 1.0, 1, "slow", 1))
    assert [sorted(values(history.segment_filter(table, s), "segment_id")) for s in ("a", "", None, "b")] == [
        [("a",)], [("A",), ("a",)], [("A",), ("a",)], []]


def test_summary_is_ordered_by_time_segment_and_status(spark):
    rows = [("b", 0, 1.0, 1, "slow", 1), ("a", 90, 3.0, 1, "slow", 1), ("a", 0, 2.0, 2, "slow", 1), ("a", 0, 4.0, 3, None, 1),
            ("a", 20, 5.0, 4, "slow", 1)]
    found = history.rollup(windows(spark, *rows).repartition(4), "2026-03-01T00:00:00", "2026-03-03T00:00:00", "minute")
    first, second = START.replace(second=0), START.replace(second=0) + timedelta(minutes=2)
    assert values(found) == [(first, "a", None, 4.0, 3), (first, "a", "slow", 3.5, 6), (first, "b", "slow", 1.0, 1),
                             (second, "a", "slow", 3.0, 1)]


def test_anomalies_stand_out_from_their_hour(spark):
    rows = [("a", -30 * i, 40.0 + i % 2, 1, "slow", 1) for i in range(1, 40)] + [("a", 0, 90.0, 1, "clear", 1)]
    rows += [("b", -30 * i, 40.0 + 50 * (i == 3), 1, "slow", 1) for i in range(19)]
    assert values(analytics.speed_anomalies(windows(spark, *rows)), "segment_id", "avg_speed") == [("a", 90.0)]


def test_catalogue_counts_points_of_each_line(spark, scratch):
    rows = [{"segment_id": "a", "ord": 1, "lat": 10.0, "lon": 20.0, "name": "Main", "geometry": [[10.0, 20.0], [10.1, 20.1]]},
            {"segment_id": "b", "ord": 2, "lat": 11.0, "lon": 21.0, "name": None, "geometry": []}]
    spark.createDataFrame(rows, TABLE_SCHEMAS["road_segments"]).write.parquet(f"{scratch}/road_segments.parquet")
    assert sorted(values(storage.segment_catalog(spark, scratch))) == [("a", 1, 10.0, 20.0, "Main", 2), ("b", 2, 11.0, 21.0, None, 0)]
