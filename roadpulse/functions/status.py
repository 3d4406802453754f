"""Congestion labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.config import (CLEAR_ABOVE, DEFAULT_COLOR, SLOW_ABOVE, STATUS_CLEAR,
                              STATUS_COLORS, STATUS_CONGESTED, STATUS_SLOW)


def classify_status(speed, clear_above: float = CLEAR_ABOVE, slow_above: float = SLOW_ABOVE,
                    null_label: str | None = None) -> Column:
    """Label a mean speed: above ``clear_above`` clear, above ``slow_above`` slow,
    otherwise congested.

    Null and NaN give ``null_label`` (null by default).  They are tested first
    because Spark orders NaN above every number, so an unguarded comparison
    would call a NaN mean clear.
    """
    s = F.col(speed) if isinstance(speed, str) else speed
    missing = F.lit(null_label) if null_label is not None else F.lit(None).cast("string")
    return (F.when(s.isNull() | F.isnan(s), missing)
            .when(s > clear_above, F.lit(STATUS_CLEAR))
            .when(s > slow_above, F.lit(STATUS_SLOW))
            .otherwise(F.lit(STATUS_CONGESTED)))


def status_color(status) -> Column:
    """Board colour of a status; anything other than the three labels is grey."""
    s = F.col(status) if isinstance(status, str) else status
    colors = F.create_map(*[F.lit(x) for kv in STATUS_COLORS.items() for x in kv])
    return F.coalesce(F.try_element_at(colors, s), F.lit(DEFAULT_COLOR))
