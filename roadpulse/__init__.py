"""roadpulse: road-traffic congestion analytics on Apache Spark.

Vehicle GPS pings are decoded, cleaned, snapped to the nearest road segment,
aggregated over sliding event-time windows and labelled clear, slow or
congested.  The results feed a live per-segment state table, an append-only
window history and an hourly-partitioned archive, and are summarised by
minute, hour or day.  Every step is a DataFrame transformation that works the
same on a batch DataFrame and on a Structured Streaming DataFrame.
"""

__version__ = "0.1.0"
