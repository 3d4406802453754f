"""Rounding and text formats of the client-facing state record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.config import STATUS_UNKNOWN

# Text format of a window end in the state record: ISO date and time, no zone.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def round_half_even(x, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even (20.125 gives 20.12).

    Spark's ``round`` takes halves up, so the value is scaled and passed to
    ``rint``.
    """
    c = F.col(x) if isinstance(x, str) else x
    scale = float(10 ** places)
    return F.rint(c.cast("double") * scale) / scale


def iso_seconds_text(ts) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in the session zone (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, ISO_SECONDS)


def state_fields(avg_speed="avg_speed", vehicle_count="vehicle_count", status="status",
                 window_end="window_end") -> list[Column]:
    """The four fields of a state record, formatted for clients.

    avg_speed: the stored float as double, two places, halves to even, NaN to
    null (0.0 stays 0.0); vehicle_count: null to 0; status: null to
    'unknown'; window_end: ISO text without zone.
    """
    s = F.col(avg_speed).cast("double")
    return [
        F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(round_half_even(s)).alias("avg_speed"),
        F.coalesce(F.col(vehicle_count).cast("int"), F.lit(0)).alias("vehicle_count"),
        F.coalesce(F.col(status), F.lit(STATUS_UNKNOWN)).alias("status"),
        iso_seconds_text(window_end).alias("window_end"),
    ]


def state_struct(avg_speed="avg_speed", vehicle_count="vehicle_count", status="status",
                 window_end="window_end") -> Column:
    """The formatted state record as one struct column."""
    return F.struct(*state_fields(avg_speed, vehicle_count, status, window_end))


def one_decimal_half_up_text(x) -> Column:
    """Text of a double rounded to one decimal, halves up (away from zero),
    decided on the exact binary value: 41.25 gives '41.3' but 41.15, stored
    as 41.149999..., gives '41.1'.

    20·|x| is computed exactly as the sum s + e of two doubles (both
    products are power-of-two scalings, and the error of their sum is
    recovered with Knuth's two-sum), so the floor of 10·|x| + 0.5 is exact.
    """
    c = F.col(x) if isinstance(x, str) else x
    a = F.abs(c.cast("double"))
    p, q = a * F.lit(16.0), a * F.lit(4.0)
    s = p + q
    bb = s - p
    e = (p - (s - bb)) + (q - bb)
    fs = F.floor(s).cast("double")
    floor_z = F.when(s == fs, F.when(e < 0, s - 1).otherwise(s)).otherwise(fs)
    tenths = F.floor((floor_z + 1) / 2).cast("bigint")
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, (tenths / 10).cast("bigint").cast("string"), F.lit("."),
                    (tenths % 10).cast("string"))
