"""Sliding event-time windows and per-window congestion statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.config import CLEAR_ABOVE, SLOW_ABOVE, WINDOW_DURATION, WINDOW_SLIDE
from roadpulse.functions.status import classify_status


def sliding_window(time_col: str = "event_time", duration: str = WINDOW_DURATION,
                   slide: str = WINDOW_SLIDE):
    """Half-open, epoch-aligned windows [s, s + duration) starting every ``slide``."""
    return F.window(time_col, duration, slide)


def sliding_windows(matched: DataFrame, time_col: str = "event_time",
                    duration: str = WINDOW_DURATION, slide: str = WINDOW_SLIDE) -> DataFrame:
    """One row per ping and window containing its event time (two per ping
    with the default one-minute windows sliding by 30 s)."""
    w = sliding_window(time_col, duration, slide)
    return (matched.withColumn("_w", w)
                   .withColumn("window_start", F.col("_w.start"))
                   .withColumn("window_end", F.col("_w.end"))
                   .drop("_w"))


def label_windows(agg: DataFrame, clear_above: float = CLEAR_ABOVE,
                  slow_above: float = SLOW_ABOVE, keep: tuple = ()) -> DataFrame:
    """Turn raw window aggregates into window statistics.

    ``agg`` holds ``window`` (struct of start and end), ``segment_id``,
    ``mean_speed`` (double) and ``pings``.  The status is taken from the
    double mean, then the mean is narrowed to float and the count to int.
    Columns named in ``keep`` are carried in front.
    """
    return agg.select(
        *keep, "segment_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("mean_speed").cast("float").alias("avg_speed"),
        F.col("pings").cast("int").alias("vehicle_count"),
        classify_status(F.col("mean_speed"), clear_above, slow_above).alias("status"),
    )


def window_aggregates(matched: DataFrame, time_col: str = "event_time",
                      duration: str = WINDOW_DURATION, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Mean speed (double) and ping count per sliding window and segment.

    The count is of pings, repeats included, not of distinct vehicles.
    Spark plans a partial aggregate before the shuffle, so a busy segment is
    pre-combined on every task.
    """
    return (matched.groupBy(sliding_window(time_col, duration, slide).alias("window"), "segment_id")
                   .agg(F.avg(F.col("speed").cast("double")).alias("mean_speed"),
                        F.count(F.lit(1)).alias("pings")))


def window_stats(matched: DataFrame, time_col: str = "event_time",
                 duration: str = WINDOW_DURATION, slide: str = WINDOW_SLIDE,
                 clear_above: float = CLEAR_ABOVE, slow_above: float = SLOW_ABOVE) -> DataFrame:
    """Per segment and sliding window: avg_speed, vehicle_count and status."""
    return label_windows(window_aggregates(matched, time_col, duration, slide),
                         clear_above, slow_above)
