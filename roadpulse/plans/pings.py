"""Jobs over the landed GPS pings: typing, cleaning, matching and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.geo import haversine_km
from roadpulse.operators import cleaning, matching, quality, windows
from roadpulse.session import use_utc
from roadpulse.sources.tables import read_pings, read_segments

MATCH_COLUMNS = ["vehicle_id", "event_time", "arrival_time", "latitude", "longitude", "speed"]


def typed_pings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return cleaning.type_pings(cleaning.spread(read_pings(spark, root)))


def cleaned_pings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_incomplete(typed_pings(spark, root))


def matched_pings(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned pings with their nearest segment ('unknown' when none)."""
    pings = cleaned_pings(spark, root).select(*MATCH_COLUMNS)
    return matching.nearest_segment(pings, read_segments(spark, root))


def on_road_pings(spark: SparkSession, root: str) -> DataFrame:
    return matching.drop_unmatched(matched_pings(spark, root))


def type_pings(spark: SparkSession, root: str) -> DataFrame:
    return typed_pings(spark, root)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return cleaned_pings(spark, root)


def plausible_speed(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.plausible_speed(cleaned_pings(spark, root))


def nearest_segment(spark: SparkSession, root: str) -> DataFrame:
    return matched_pings(spark, root)


def drop_unmatched(spark: SparkSession, root: str) -> DataFrame:
    return on_road_pings(spark, root)


def enrich_segments(spark: SparkSession, root: str) -> DataFrame:
    enriched = matching.enrich_segments(on_road_pings(spark, root), read_segments(spark, root))
    return enriched.select("vehicle_id", "event_time", "latitude", "longitude", "speed",
                           "segment_id", "name", "segment_lat", "segment_lon")


def haversine_to_reported(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each ping to the centre of the segment its device reported.

    A null coordinate gives +Infinity, a NaN one NaN.
    """
    use_utc(spark)
    pings = read_pings(spark, root).select("vehicle_id", "arrival_time", "segment_id_actual",
                                           "latitude", "longitude")
    catalogue = read_segments(spark, root)
    segs = catalogue.select(F.col("segment_id").alias("segment_id_actual"),
                            F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    joined = pings.join(F.broadcast(segs) if matching.fits_broadcast(catalogue) else segs, "segment_id_actual")
    d = haversine_km("latitude", "longitude", "_lat", "_lon")
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    return joined.select("vehicle_id", "arrival_time", "segment_id_actual", "latitude", "longitude",
                         F.when(missing, F.lit(float("inf"))).otherwise(d).alias("distance_km"))


def match_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per reported segment: how many pings the matcher put on the same
    segment, on another one, or on none."""
    use_utc(spark)
    pings = cleaning.drop_incomplete(cleaning.type_pings(read_pings(spark, root)))
    pings = pings.filter(F.col("segment_id_actual").isNotNull()).select(
        "segment_id_actual", "latitude", "longitude")
    m = matching.nearest_segment(pings, read_segments(spark, root))
    unmatched = F.col("segment_id") == F.lit("unknown")
    same = ~unmatched & (F.col("segment_id") == F.col("segment_id_actual"))
    return m.groupBy("segment_id_actual").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count(F.when(same, 1)).alias("same"),
        F.count(F.when(~unmatched & ~same, 1)).alias("other"),
        F.count(F.when(unmatched, 1)).alias("unmatched"))


def segment_neighbors(spark: SparkSession, root: str) -> DataFrame:
    return matching.segment_neighbors(read_segments(spark, root))


def sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    w = windows.sliding_windows(on_road_pings(spark, root))
    return w.select("vehicle_id", "event_time", "segment_id", "speed", "window_start", "window_end")


def window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Congestion per segment and sliding one-minute window over all landed pings."""
    return windows.window_stats(on_road_pings(spark, root))


def distinct_vehicles_window(spark: SparkSession, root: str) -> DataFrame:
    """Ping count next to the number of distinct (normalised) vehicle ids.

    A task keeps every vehicle of its windows, so the number of tasks follows the
    number of pings.
    """
    w = windows.sliding_windows(on_road_pings(spark, root))
    tasks = max(cleaning.tasks_for(read_pings(spark, root).count()), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (w.select("segment_id", "window_start", "window_end", cleaning.vehicle_key().alias("_v"))
             .repartition(tasks, "segment_id", "window_start", "window_end")
             .groupBy("segment_id", "window_start", "window_end")
             .agg(F.count(F.lit(1)).alias("pings"), F.countDistinct("_v").alias("vehicles")))


def silent_segments(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue segments that no matched ping landed on."""
    used = on_road_pings(spark, root).select("segment_id").distinct()
    segs = read_segments(spark, root).select("segment_id", "ord", "name")
    return segs.join(used, "segment_id", "left_anti")


def unmapped_roads(spark: SparkSession, root: str) -> DataFrame:
    """Squares where vehicles drive although no segment is near."""
    return quality.unmapped_roads(matched_pings(spark, root))
