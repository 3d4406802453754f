"""Data-quality reports over the landed pings and the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.config import MAX_PLAUSIBLE_KMH, MIN_PLAUSIBLE_KMH, UNKNOWN_SEGMENT
from roadpulse.functions.geo import is_finite
from roadpulse.operators.cleaning import vehicle_key
from roadpulse.sources.tables import RAW_PING_FIELDS


def ping_duplicates(pings: DataFrame) -> DataFrame:
    """Groups of two or more landed rows with the same six ping fields
    (nulls equal, NaN equal to NaN): copies, distinct arrivals, first and
    last arrival."""
    return (pings.groupBy(*RAW_PING_FIELDS)
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.countDistinct("arrival_time").alias("arrivals"),
                      F.min("arrival_time").alias("first_arrival"),
                      F.max("arrival_time").alias("last_arrival"))
                 .filter(F.col("copies") >= 2))


def _with_share(counts: DataFrame, key: str) -> DataFrame:
    # The counts table has one row per reason or bucket, so the total is a
    # window over a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(key, "rows", (F.col("rows") / total).cast("double").alias("share"))


def ingest_reasons(matched_all: DataFrame) -> DataFrame:
    """The first reason that keeps each typed, matched ping out of the
    windows, or 'ok'.  ``segment_id`` is null for rows that never reached
    matching."""
    lat, lon, speed = F.col("latitude"), F.col("longitude"), F.col("speed")
    plausible = (speed > MIN_PLAUSIBLE_KMH) & (speed < MAX_PLAUSIBLE_KMH) & ~F.isnan(speed)
    reason = (F.when(F.col("event_time").isNull(), "bad_time")
               .when(lat.isNull() | lon.isNull(), "no_position")
               .when(speed.isNull(), "no_speed")
               .when(~(is_finite(lat) & is_finite(lon)), "bad_position")
               .when(F.col("segment_id") == F.lit(UNKNOWN_SEGMENT), "off_road")
               .when(~plausible, "implausible_speed")
               .otherwise("ok"))
    return matched_all.select(reason.alias("reason"))


def reason_counts(reasons: DataFrame) -> DataFrame:
    counts = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return _with_share(counts, "reason")


def late_arrival_profile(typed: DataFrame) -> DataFrame:
    """Delay from device event time to broker arrival, in buckets."""
    delay = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    s = 1_000_000
    bucket = (F.when(delay < 0, "ahead").when(delay < 10 * s, "0-10s").when(delay < 60 * s, "10-60s")
               .when(delay < 600 * s, "1-10min").when(delay < 3600 * s, "10-60min")
               .otherwise("60min+"))
    counts = (typed.filter(F.col("event_time").isNotNull())
                   .groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows")))
    return _with_share(counts, "bucket")


def unmapped_roads(matched: DataFrame) -> DataFrame:
    """Pings without a segment by squares of 0.01 degrees, to find roads that the
    catalogue lacks.  Positions off the globe are left out; the mean is over
    finite speeds."""
    lost = matched.filter((F.col("segment_id") == UNKNOWN_SEGMENT) & F.col("latitude").between(-90, 90)
                          & F.col("longitude").between(-180, 180))
    square = lambda name: F.floor(F.col(name) * F.lit(100.0)).cast("bigint")
    return (lost.groupBy(square("latitude").alias("cell_lat"), square("longitude").alias("cell_lon"))
                .agg(F.count(F.lit(1)).alias("pings"), F.countDistinct(vehicle_key()).alias("vehicles"),
                     F.avg(F.when(is_finite("speed"), F.col("speed").cast("double"))).alias("mean_speed")))
