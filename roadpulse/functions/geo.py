"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.config import EARTH_RADIUS_KM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in decimal degrees.

    a = sin²(Δlat/2) + cos lat1 · cos lat2 · sin²(Δlon/2) and
    d = 2R · atan2(√a, √(1−a)).  Longitudes are not wrapped: the sine of the
    half difference already treats the 180° meridian correctly.  NaN inputs
    give NaN and null inputs give null.
    """
    p1, l1, p2, l2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2))
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def is_finite(c) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
