"""Device timestamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date, 'T' or one space, hh:mm:ss, an optional fraction of up to six
# digits and an optional 'Z' or ±hh:mm offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def parse_event_time(text) -> Column:
    """Read device time text as a UTC timestamp.

    Surrounding white space is ignored.  Text without a zone is taken as UTC,
    whatever the session time zone; an offset is applied.  Other shapes,
    impossible dates and times, empty text and null give null.
    """
    t = F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"^\s+|\s+$", "")
    zone = F.regexp_extract(t, ISO_TIMESTAMP, 2)
    with_zone = F.when(zone == "", F.concat(t, F.lit("Z"))).otherwise(t)
    return F.when(t.rlike(ISO_TIMESTAMP), with_zone.try_cast("timestamp"))
