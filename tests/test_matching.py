"""Nearest-segment matching against a brute-force nested loop."""

import math

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from roadpulse.config import EARTH_RADIUS_KM
from roadpulse.functions.geo import haversine_km, is_finite
from roadpulse.operators.matching import matchable_segments, nearest_segment, segment_neighbors

SEG_SCHEMA = "segment_id string, ord bigint, lat double, lon double"
PING_SCHEMA = "pid bigint, latitude double, longitude double"


def brute_force(spark, pings, segs, radius=1.0):
    rows = pings.crossJoin(F.broadcast(segs)).filter(is_finite("latitude") & is_finite("longitude"))
    rows = rows.withColumn("d", haversine_km("latitude", "longitude", "lat", "lon")).filter(F.col("d") < radius)
    best = rows.groupBy("pid").agg(F.min(F.struct("d", "ord", "segment_id")).alias("b"))
    return {r["pid"]: r["b"]["segment_id"] for r in best.collect()}


def check(spark, seg_rows, ping_rows):
    segs = spark.createDataFrame(seg_rows, SEG_SCHEMA)
    pings = spark.createDataFrame(ping_rows, PING_SCHEMA)
    expected = brute_force(spark, pings, segs)
    got = {r["pid"]: r["segment_id"] for r in nearest_segment(pings, segs).collect()}
    assert len(got) == len(ping_rows)
    for pid, _, _ in ping_rows:
        assert got[pid] == expected.get(pid, "unknown"), pid


def test_fixture_edge_cases(spark):
    segs = [("segment_1", 1, 10.98, 106.75), ("segment_2", 2, 10.94, 106.81), ("segment_3", 3, 10.96, 106.78)]
    pings = spark.createDataFrame(
        [(1, 10.9889, 106.75), (2, 10.989, 106.75), (3, float("nan"), 106.75), (4, None, 106.75),
         (5, 10.98, float("inf"))], PING_SCHEMA)
    got = {r["pid"]: r["segment_id"] for r in
           nearest_segment(pings, spark.createDataFrame(segs, SEG_SCHEMA)).collect()}
    assert got == {1: "segment_1", 2: "unknown", 3: "unknown", 4: "unknown", 5: "unknown"}


def test_ties_and_later_closer(spark):
    segs = [("a", 1, 50.0, 4.0), ("b", 2, 50.0, 4.0), ("c", 3, 50.001, 4.0)]
    pings = [(1, 49.999, 4.0), (2, 50.0009, 4.0)]
    check(spark, segs, pings)
    got = {r["pid"]: r["segment_id"] for r in nearest_segment(
        spark.createDataFrame(pings, PING_SCHEMA), spark.createDataFrame(segs, SEG_SCHEMA)).collect()}
    assert got == {1: "a", 2: "c"}


coord = st.floats(min_value=-0.02, max_value=0.02, allow_nan=False)


@settings(max_examples=15, deadline=None)
@given(base_lat=st.sampled_from([0.0, 52.0, -33.9, 64.5, 89.995, -89.99]),
       base_lon=st.sampled_from([4.0, 179.995, -179.998, 0.0]),
       seg_offsets=st.lists(st.tuples(coord, coord), min_size=1, max_size=12),
       ping_offsets=st.lists(st.tuples(coord, coord), min_size=1, max_size=25))
def test_grid_join_equals_brute_force(spark, base_lat, base_lon, seg_offsets, ping_offsets):
    def wrap(lon):
        return ((lon + 180.0) % 360.0) - 180.0
    segs = [(f"s{i}", i, max(-90.0, min(90.0, base_lat + a)), wrap(base_lon + b))
            for i, (a, b) in enumerate(seg_offsets)]
    pings = [(i, max(-90.0, min(90.0, base_lat + a)), wrap(base_lon + b))
             for i, (a, b) in enumerate(ping_offsets)]
    check(spark, segs, pings)


def test_segment_neighbors(spark):
    segs = spark.createDataFrame([("a", 1, 50.0, 4.0), ("b", 2, 50.0, 4.0), ("c", 3, 50.005, 4.0),
                                  ("d", 4, 50.5, 4.0)], SEG_SCHEMA)
    got = {(r[0], r[1]): r[2] for r in segment_neighbors(segs).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert got[("a", "b")] == 0.0
    assert math.isclose(got[("a", "c")], 0.5559746, rel_tol=1e-5)


def test_segments_due_north_match_up_to_the_radius(spark):
    km = 180 / (math.pi * EARTH_RADIUS_KM)
    segments = spark.createDataFrame([("a", 1, 52.0, 4.0)], "segment_id string, ord bigint, lat double, lon double")
    pings = spark.createDataFrame([(i, 52.0 + d * km, 4.0) for i, d in enumerate((0.999999, -0.999999, 1.000001, -1.000001))],
                                  "i int, latitude double, longitude double")
    found = nearest_segment(pings, segments).orderBy("i").collect()
    assert [r.segment_id for r in found] == ["a", "a", "unknown", "unknown"]


def test_segments_with_one_centre_count_once(spark):
    segments = spark.createDataFrame([(f"s{i}", i, 52.0 + i % 2 / 1000, 4.0) for i in range(100, 0, -1)], SEG_SCHEMA)
    pings = spark.createDataFrame([(1, 52.0, 4.0), (2, 52.001, 4.0)], PING_SCHEMA)
    # 100 segments would be too many to send to every task, their two centres are not.
    matched = nearest_segment(pings, segments, broadcast_limit=2)
    assert "strategy=broadcast" in matched._jdf.queryExecution().optimizedPlan().toString()
    assert {r.pid: r.segment_id for r in matched.collect()} == {1: "s2", 2: "s1"}
    assert [tuple(r)[:2] for r in segment_neighbors(matchable_segments(segments)).collect()] == [("s1", "s2")]
