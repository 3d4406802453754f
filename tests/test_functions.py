"""Scalar expressions: time parsing, labels, rounding, distance, formatting."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.formatting import one_decimal_half_up_text, round_half_even, state_fields
from roadpulse.functions.geo import haversine_km
from roadpulse.functions.status import classify_status, status_color
from roadpulse.functions.timeparse import parse_event_time


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2026-02-28T22:00:02.226000", datetime(2026, 2, 28, 22, 0, 2, 226000)),
    ("2026-02-28T22:00:02", datetime(2026, 2, 28, 22, 0, 2)),
    ("2026-02-28 22:00:02.5", datetime(2026, 2, 28, 22, 0, 2, 500000)),
    ("2026-02-28T22:00:02Z", datetime(2026, 2, 28, 22, 0, 2)),
    ("2026-02-28T23:00:02+01:00", datetime(2026, 2, 28, 22, 0, 2)),
    ("  2026-02-28T22:00:02  ", datetime(2026, 2, 28, 22, 0, 2)),
    ("2026-02-30T25:61:00", None), ("2026-02-30T10:00:00", None), ("bad", None), ("", None),
    ("N/A", None), ("null", None), (None, None), ("28-02-2026 22:00:00", None),
    ("2026-02-28T22:00:02.1234567", None), ("2026-02-28", None),
])
def test_parse_event_time(spark, text, expected):
    # The session zone must not matter: text without a zone is UTC.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = one(spark, parse_event_time(F.col("t")), text, "t string")
    assert got == expected


@pytest.mark.parametrize("speed,label", [
    (45.01, "clear"), (45.0, "slow"), (20.01, "slow"), (20.0, "congested"), (0.0, "congested"),
    (-1.0, "congested"), (None, None), (float("nan"), None),
])
def test_classify_status(spark, speed, label):
    assert one(spark, classify_status(F.col("s")), speed, "s double") == label


def test_status_color(spark):
    rows = spark.createDataFrame([("clear",), ("slow",), ("congested",), ("unknown",), (None,)], "s string")
    got = [r[0] for r in rows.select(status_color("s")).collect()]
    assert got == ["green", "orange", "red", "grey", "grey"]


# Halves are decided on the value scaled by 100 in double arithmetic:
# 2.675 * 100 is exactly 267.5 and goes to the even 268.
@pytest.mark.parametrize("x,expected", [(20.125, 20.12), (20.135, 20.14), (0.0, 0.0), (1.005, 1.0),
                                        (2.675, 2.68), (-20.125, -20.12)])
def test_round_half_even(spark, x, expected):
    assert one(spark, round_half_even(F.col("x")), x, "x double") == expected


@pytest.mark.parametrize("x,expected", [(41.25, "41.3"), (41.15, "41.1"), (0.15, "0.1"), (0.05, "0.1"),
                                        (7.0, "7.0"), (53.96, "54.0"), (-41.25, "-41.3"), (0.0, "0.0")])
def test_one_decimal_half_up(spark, x, expected):
    assert one(spark, one_decimal_half_up_text(F.col("x")), x, "x double") == expected


def test_haversine_fixture_distances(spark):
    # Segment centres 1, 2 and 3 of the sample catalogue.
    df = spark.createDataFrame([(10.98, 106.75, 10.94, 106.81), (10.98, 106.75, 10.96, 106.78)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(7.917415, abs=1e-6)
    assert got[1] == pytest.approx(3.958616, abs=1e-6)


def test_haversine_nan_and_antimeridian(spark):
    df = spark.createDataFrame([(float("nan"), 0.0, 0.0, 0.0), (0.0, 179.999, 0.0, -179.999)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert math.isnan(got[0])
    assert got[1] == pytest.approx(0.2224, abs=1e-3)


def test_state_fields(spark):
    df = spark.createDataFrame(
        [(20.125, None, None, datetime(2026, 3, 1, 0, 1, 30)), (float("nan"), 3, "slow", None),
         (0.0, 2, "clear", datetime(2026, 3, 1))],
        "avg_speed float, vehicle_count int, status string, window_end timestamp")
    got = [tuple(r) for r in df.select(*state_fields()).collect()]
    assert got[0] == (20.12, 0, "unknown", "2026-03-01T00:01:30")
    assert got[1] == (None, 3, "slow", None)
    assert got[2] == (0.0, 2, "clear", "2026-03-01T00:00:00")
