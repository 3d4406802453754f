"""Quality, trip, sketch and congestion-analytics jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import (analytics, cleaning, forecast, history as hist, matching,
                                 quality, routes, sketches, trips, zones)
from roadpulse.plans import pings
from roadpulse.session import use_utc
from roadpulse.sources.tables import read_history, read_pings, read_segments

# The backtest of the forecast learns from the windows before this time.
LEARN_BEFORE = datetime(2026, 2, 15)


def _last(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return hist.last_revision(read_history(spark, root))


def ping_duplicates(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return quality.ping_duplicates(read_pings(spark, root))


def ingest_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed pings by the first reason that keeps them out of the windows."""
    typed = pings.typed_pings(spark, root)
    complete = cleaning.drop_incomplete(typed).select("event_time", "latitude", "longitude", "speed")
    matched = matching.nearest_segment(complete, read_segments(spark, root))
    incomplete = typed.filter(~(F.col("event_time").isNotNull() & F.col("latitude").isNotNull()
                                & F.col("longitude").isNotNull() & F.col("speed").isNotNull())) \
                      .select("event_time", "latitude", "longitude", "speed",
                              F.lit(None).cast("string").alias("segment_id"))
    return quality.reason_counts(quality.ingest_reasons(matched.unionByName(incomplete)))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_profile(pings.typed_pings(spark, root))


def vehicle_trip_speed(spark: SparkSession, root: str) -> DataFrame:
    return trips.trip_steps(pings.cleaned_pings(spark, root))


def gps_jump_flags(spark: SparkSession, root: str) -> DataFrame:
    return trips.jump_flags(vehicle_trip_speed(spark, root))


def trip_od_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips between every origin and destination segment."""
    return trips.trip_od_matrix(pings.on_road_pings(spark, root))


def congestion_spread(spark: SparkSession, root: str) -> DataFrame:
    """How often congestion on a segment is followed by it on a neighbour."""
    return analytics.congestion_spread(congestion_episodes(spark, root),
                                       matching.segment_neighbors(read_segments(spark, root)))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often the forecast is right on the last two weeks, which it has not
    learned from."""
    return forecast.backtest(_last(spark, root), LEARN_BEFORE)


def vehicle_activity(spark: SparkSession, root: str) -> DataFrame:
    return trips.vehicle_activity(pings.on_road_pings(spark, root))


def approx_distinct_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_vehicles(pings.on_road_pings(spark, root))


def speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.speed_percentiles(pings.on_road_pings(spark, root))


def heavy_hitter_vehicles(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return sketches.heavy_hitters(read_pings(spark, root).select("vehicle_id"))


def segment_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.segment_hourly_profile(_last(spark, root))


def congestion_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.congestion_share_daily(_last(spark, root))


def top_congested_segments(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_congested_segments(_last(spark, root))


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.congestion_episodes(_last(spark, root))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.status_transitions(_last(spark, root))


def speed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return analytics.speed_anomalies(_last(spark, root))


def congestion_zones(spark: SparkSession, root: str) -> DataFrame:
    segs = read_segments(spark, root)
    return zones.congestion_zones(_last(spark, root), segs, matching.segment_neighbors(segs))


def status_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.status_forecast(_last(spark, root))


def speed_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When the usual speed of each segment changed most, to date roadworks,
    new signals or closures and measure their effect."""
    return analytics.speed_shifts(_last(spark, root))


def route_matching(spark: SparkSession, root: str) -> DataFrame:
    """The most plausible sequence of segments for every trip."""
    return routes.match_routes(pings.on_road_pings(spark, root), read_segments(spark, root))


def congestion_cost(spark: SparkSession, root: str) -> DataFrame:
    """What slow traffic costs per segment and hour, to see where relief pays."""
    return routes.congestion_cost(route_matching(spark, root))


def reachable_segments(spark: SparkSession, root: str) -> DataFrame:
    """Which segments vehicles reach from which within five minutes, for dispatch
    and service areas."""
    # Routes hold no other segments.
    neighbors = matching.segment_neighbors(matching.matchable_segments(read_segments(spark, root)))
    return routes.reachable_segments(routes.segment_links(route_matching(spark, root), neighbors))
