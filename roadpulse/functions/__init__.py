"""Column expressions shared by the traffic operators.

Everything here builds native Spark ``Column`` expressions, so the work runs
inside the JVM under whole-stage code generation.
"""

from roadpulse.functions.geo import haversine_km, is_finite
from roadpulse.functions.status import classify_status, status_color
from roadpulse.functions.timeparse import parse_event_time
from roadpulse.functions.formatting import round_half_even, iso_seconds_text, state_struct

__all__ = [
    "haversine_km", "is_finite", "status_color", "parse_event_time",
    "round_half_even", "iso_seconds_text", "state_struct",
]
