"""Approximate aggregates for very large ping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.cleaning import vehicle_key


def approx_distinct_vehicles(on_road: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per segment and hour: exact ping count and a HyperLogLog++ estimate of
    distinct vehicles (relative standard deviation ``rsd``)."""
    return (on_road.groupBy("segment_id", F.date_trunc("hour", "event_time").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("pings"),
                        F.approx_count_distinct(vehicle_key(), rsd).alias("vehicles_est")))


def speed_percentiles(on_road: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per segment and hour: approximate median and 85th-percentile speed
    (quantile sketches merged across tasks; rank error about n/accuracy)."""
    rows = on_road.filter(~F.isnan("speed"))
    q = F.percentile_approx("speed", [0.5, 0.85], accuracy)
    return (rows.groupBy("segment_id", F.date_trunc("hour", "event_time").alias("hour"))
                .agg(F.count(F.lit(1)).alias("pings"), q.alias("_q"))
                .select("segment_id", "hour", "pings", F.col("_q")[0].alias("p50"),
                        F.col("_q")[1].alias("p85")))


def heavy_hitters(pings: DataFrame, share: float = 0.01) -> DataFrame:
    """Vehicle ids holding at least ``share`` of all rows with an id.

    Counts are exact: a grouped count combines each id on every task before
    the shuffle, so a hot id costs one row per task.  The total is summed
    over the per-id counts, not over the rows again.
    """
    counts = (pings.filter(F.col("vehicle_id").isNotNull())
                   .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("pings_est")))
    n = counts.agg(F.sum("pings_est")).first()[0] or 0
    return counts.filter(F.col("pings_est") >= F.lit(share * n))
