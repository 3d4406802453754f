"""Nearest-segment matching and other catalogue joins.

Matching is an equi-join on a spatial grid instead of a nested loop: every
segment is copied into the grid cells from which a ping could lie within the
match radius, the copies are folded into one candidate array per cell, and
each ping is left-joined to the array of its own cell.  The ping side is
neither aggregated nor ranked, so the same plan runs on a stream, and each
ping yields exactly one output row.

Cells are ``LAT_STEP`` degrees high, so a segment within the radius lies at
most one row away.  Their width in longitude depends on the row: it is the
largest longitude difference that two points within the radius can have at
the row's most poleward latitude, widened so that a whole number of columns
tiles the 360° circle.  Columns wrap at the 180° meridian and collapse to a
single column near the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import (BROADCAST_SEGMENT_LIMIT, EARTH_RADIUS_KM, MATCH_RADIUS_KM,
                              UNKNOWN_SEGMENT)
from roadpulse.functions.geo import haversine_km, is_finite


def _lat_step(radius_km: float) -> float:
    """Cell height in degrees: at least 0.01° and more than the radius."""
    return max(0.01, math.degrees(radius_km / EARTH_RADIUS_KM) * 1.01)


def _row(lat: Column, step: float) -> Column:
    return F.floor(lat / F.lit(step)).cast("bigint")


def _columns_in_row(row: Column, step: float, radius_km: float) -> Column:
    """Number of longitude columns of a grid row (1 near the poles)."""
    edge = F.greatest(F.abs(row * F.lit(step)), F.abs((row + 1) * F.lit(step)))
    phi = F.least(F.lit(90.0), edge + F.lit(step))
    ratio = F.lit(math.sin(radius_km / (2 * EARTH_RADIUS_KM))) / F.cos(F.radians(phi))
    width = F.degrees(F.lit(2.0) * F.asin(F.least(F.lit(1.0), ratio))) * F.lit(1.001)
    n = F.floor(F.lit(360.0) / width)
    return F.when(n < 3, F.lit(1)).otherwise(n).cast("bigint")


def _column(lon: Column, ncols: Column) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) * ncols / F.lit(360.0)), ncols).cast("bigint")


def with_point_cell(df: DataFrame, lat, lon, row_col: str, col_col: str,
                    radius_km: float = MATCH_RADIUS_KM) -> DataFrame:
    """Add the grid cell (row, column) of a point; null for a non-finite coordinate."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    step = _lat_step(radius_km)
    ok = is_finite(lat) & is_finite(lon)
    return (df.withColumn(row_col, F.when(ok, _row(lat, step)))
              .withColumn(col_col, _column(lon, _columns_in_row(F.col(row_col), step, radius_km))))


def segment_cell_copies(segments: DataFrame, radius_km: float = MATCH_RADIUS_KM) -> DataFrame:
    """One row per segment and grid cell from which a ping could reach it."""
    step = _lat_step(radius_km)
    base = segments.select("segment_id", "ord", "lat", "lon", _row(F.col("lat"), step).alias("_r"))
    rows = base.select("*", F.explode(F.array(*[F.col("_r") + F.lit(d) for d in (-1, 0, 1)]))
                       .alias("cell_row"))
    rows = rows.withColumn("_n", _columns_in_row(F.col("cell_row"), step, radius_km))
    rows = rows.withColumn("_c", _column(F.col("lon"), F.col("_n")))
    cols = F.array_distinct(F.array(*[F.pmod(F.col("_c") + F.lit(d), F.col("_n")) for d in (-1, 0, 1)]))
    return rows.select("segment_id", "ord", "lat", "lon", "cell_row",
                       F.explode(cols).alias("cell_col"))


def matchable_segments(segments: DataFrame) -> DataFrame:
    """Of the segments with one centre, the one with the lowest ``ord``.

    The others are as far from every ping, so none is ever matched to them.
    """
    return (segments.groupBy("lat", "lon").agg(F.min(F.struct("ord", "segment_id")).alias("_s"))
                    .select("_s.ord", "_s.segment_id", "lat", "lon"))


def segment_candidates(segments: DataFrame, radius_km: float = MATCH_RADIUS_KM) -> DataFrame:
    """Candidate array per grid cell: (ord, segment_id, lat, lon) of every
    segment a ping in that cell could be matched to."""
    copies = segment_cell_copies(segments, radius_km)
    cand = F.struct("ord", "segment_id", F.radians("lat").alias("phi"),
                    F.radians("lon").alias("lam"), F.cos(F.radians("lat")).alias("cos_phi"))
    return (copies.groupBy("cell_row", "cell_col")
                  .agg(F.collect_list(cand).alias("candidates")))


def fits_broadcast(segments: DataFrame, limit: int = BROADCAST_SEGMENT_LIMIT) -> bool:
    """Whether the catalogue is small enough to broadcast to every task."""
    return segments.limit(limit + 1).count() <= limit


def _score_candidates(pings: DataFrame, segments: DataFrame, radius_km: float, lat_col: str, lon_col: str,
                      broadcast_limit: int, fields: tuple = ()) -> tuple[DataFrame, Column]:
    """The pings joined to the candidates of their cell, and those within reach
    as an array of structs: km, ord, segment_id and further ``fields``.

    The candidate table is broadcast when the catalogue holds at most
    ``broadcast_limit`` centres; larger catalogues use a shuffle join, where
    adaptive execution splits hot cells.  For a stream, the candidates stay on the
    executors, dealt by cell: a micro-batch only moves its pings to them.
    """
    segments = matchable_segments(segments)
    cands = (segment_candidates(segments, radius_km)
             .withColumnRenamed("cell_row", "_cell_row").withColumnRenamed("cell_col", "_cell_col"))
    if pings.isStreaming:
        cores = segments.sparkSession.sparkContext.defaultParallelism
        cands = cands.repartition(cores, "_cell_row", "_cell_col").persist().hint("shuffle_hash")
    elif fits_broadcast(segments, broadcast_limit):
        cands = F.broadcast(cands)
    keyed = with_point_cell(pings, lat_col, lon_col, "_cell_row", "_cell_col", radius_km)
    joined = keyed.join(cands, on=["_cell_row", "_cell_col"], how="left")
    # Per-ping and per-candidate terms of the haversine formula are computed
    # once, outside the per-candidate loop; the values are bit-identical to
    # haversine_km.
    joined = (joined.withColumn("_phi", F.radians(lat_col)).withColumn("_lam", F.radians(lon_col))
                    .withColumn("_cos_phi", F.cos(F.col("_phi"))))
    phi, lam, cos_phi = F.col("_phi"), F.col("_lam"), F.col("_cos_phi")

    def km(c):
        a = (F.pow(F.sin((c["phi"] - phi) / 2), 2)
             + cos_phi * c["cos_phi"] * F.pow(F.sin((c["lam"] - lam) / 2), 2))
        return F.lit(2.0 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))

    # Two points are at least as far apart as their latitudes, so most candidates
    # drop out before their distance is computed.
    reach = F.lit(radius_km / EARTH_RADIUS_KM * 1.001)
    scored = F.transform(
        F.filter("candidates", lambda c: F.abs(c["phi"] - phi) <= reach),
        lambda c: F.struct(km(c).alias("km"), *[c[f].alias(f) for f in ("ord", "segment_id", *fields)]))
    return joined, F.filter(scored, lambda x: x["km"] < F.lit(radius_km))


def nearest_segment(pings: DataFrame, segments: DataFrame, radius_km: float = MATCH_RADIUS_KM,
                    lat_col: str = "latitude", lon_col: str = "longitude",
                    out_col: str = "segment_id",
                    broadcast_limit: int = BROADCAST_SEGMENT_LIMIT) -> DataFrame:
    """Add ``out_col``: the nearest segment centre strictly within ``radius_km``.

    Equal distances go to the lower ``ord``.  No segment in range, or a null,
    NaN or infinite coordinate, gives 'unknown'.  One row out per row in.
    """
    joined, near = _score_candidates(pings, segments, radius_km, lat_col, lon_col, broadcast_limit)
    best = F.coalesce(F.array_min(near)["segment_id"], F.lit(UNKNOWN_SEGMENT))
    # The one-element explode evaluates the scoring once per ping: a filter on
    # the result (as in drop_unmatched) would otherwise be pushed below the
    # projection and score every candidate a second time.
    return joined.select(*pings.columns, F.explode(F.array(best)).alias(out_col))


def segments_in_range(pings: DataFrame, segments: DataFrame, radius_km: float = MATCH_RADIUS_KM,
                      broadcast_limit: int = BROADCAST_SEGMENT_LIMIT) -> DataFrame:
    """Add ``in_range``: every segment strictly within ``radius_km`` in order of
    ``ord``, with its distance and the terms of its centre (ord, km, segment_id,
    phi, lam, cos_phi).  Of segments with one centre only the first counts."""
    joined, near = _score_candidates(pings, segments, radius_km, "latitude", "longitude", broadcast_limit,
                                     ("phi", "lam", "cos_phi"))
    fields = ("ord", "km", "segment_id", "phi", "lam", "cos_phi")
    return joined.select(*pings.columns, F.array_sort(F.transform(near, lambda s: F.struct(
        *[s[f].alias(f) for f in fields]))).alias("in_range"))


def drop_unmatched(matched: DataFrame, col: str = "segment_id") -> DataFrame:
    """Drop pings that matched no segment."""
    return matched.filter(F.col(col) != F.lit(UNKNOWN_SEGMENT))


def enrich_segments(matched: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the segment's name and centre (``segment_lat``, ``segment_lon``).

    A left join on the exact segment id: ids missing from the catalogue keep
    their row with nulls.
    """
    dim = segments.select("segment_id", "name", F.col("lat").alias("segment_lat"),
                          F.col("lon").alias("segment_lon"))
    if fits_broadcast(segments):
        dim = F.broadcast(dim)
    return matched.join(dim, "segment_id", "left")


def segment_neighbors(segments: DataFrame, radius_km: float = MATCH_RADIUS_KM) -> DataFrame:
    """Unordered pairs of distinct segments whose centres are strictly within
    ``radius_km``; ``segment_a`` is the one with the lower ``ord``.

    Each centre is joined, by its own grid cell, to the segment copies of that
    cell, so only nearby pairs are ever formed.
    """
    points = with_point_cell(
        segments.select(F.col("segment_id").alias("segment_a"), F.col("ord").alias("ord_a"),
                        F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a")),
        "lat_a", "lon_a", "cell_row", "cell_col", radius_km)
    copies = segment_cell_copies(segments, radius_km).select(
        "cell_row", "cell_col", F.col("segment_id").alias("segment_b"),
        F.col("ord").alias("ord_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    pairs = points.join(copies, ["cell_row", "cell_col"]).filter(F.col("ord_a") < F.col("ord_b"))
    dist = haversine_km("lat_a", "lon_a", "lat_b", "lon_b")
    return (pairs.withColumn("distance_km", dist)
                 .filter(F.col("distance_km") < F.lit(radius_km))
                 .select("segment_a", "segment_b", "distance_km"))
