"""Congestion zones: connected groups of neighbouring congested segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.config import STATUS_CONGESTED
from roadpulse.operators.components import connected_components

def congestion_zones(last: DataFrame, segments: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Per window start and congested catalogue segment: zone_id (least ord
    in its zone) and zone_size.

    Two congested segments of the same window are linked when they are
    neighbours (centres under the radius); zones are the connected components
    of the links of all windows at once, so chains of any length join.
    """
    cong = (last.filter(F.col("status") == STATUS_CONGESTED)
                .select("window_start", "segment_id")
                .join(segments.select("segment_id", "ord"), "segment_id"))
    node = F.struct("window_start", "ord")
    a = cong.select("window_start", F.col("segment_id").alias("segment_a"), node.alias("a"))
    b = cong.select("window_start", F.col("segment_id").alias("segment_b"), node.alias("b"))
    links = (a.join(neighbors.select("segment_a", "segment_b"), "segment_a")
              .join(b, ["window_start", "segment_b"]).select("a", "b"))
    zones = connected_components(links).select(
        F.col("node.window_start").alias("window_start"), F.col("node.ord").alias("ord"),
        F.col("component.ord").alias("zone_id"))
    labels = (cong.join(zones, ["window_start", "ord"], "left")
                  .select("window_start", "segment_id", F.coalesce("zone_id", "ord").alias("zone_id")))
    size = labels.groupBy("window_start", "zone_id").agg(F.count(F.lit(1)).alias("zone_size"))
    return (labels.join(size, ["window_start", "zone_id"])
                  .select("window_start", "segment_id", "zone_id", "zone_size"))
