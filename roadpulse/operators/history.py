"""Reads over the append-only window history.

The history holds one row per window and micro-batch that changed it, so a
window usually has several revisions, and replayed batches repeat rows.
Summaries reduce it to the last revision of each window first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import RETENTION_MONTHS
from roadpulse.functions.formatting import round_half_even
from roadpulse.functions.timeparse import parse_event_time

HISTORY_COLUMNS = ["segment_id", "window_start", "window_end", "avg_speed", "vehicle_count",
                   "status", "processing_time", "epoch"]

# Bucket sizes of the history summary, as date_trunc units.
ROLLUP_LEVELS = ("minute", "hour", "day")


def utc_time(value) -> Column:
    """A timestamp literal from ISO text (no zone means UTC) or a Column."""
    if isinstance(value, Column):
        return value
    return parse_event_time(F.lit(str(value)))


def year_month(ts: Column) -> Column:
    """The ``yyyymm`` partition key of a timestamp."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def last_revision(history: DataFrame) -> DataFrame:
    """Final revision of each (segment_id, window_start).

    The greatest epoch wins; among replays of that epoch the latest
    processing_time.  Rows without a window start are left out.  Segment and
    window start come from the grouping, so filters on them reach the scan.
    """
    cols = [c for c in HISTORY_COLUMNS if c in history.columns]
    row = F.struct(*cols)
    order = F.struct("epoch", "processing_time")
    return (history.filter(F.col("window_start").isNotNull())
                   .groupBy("segment_id", "window_start")
                   .agg(F.max_by(row, order).alias("_r"))
                   .select(*[c if c in ("segment_id", "window_start") else F.col("_r")[c].alias(c) for c in cols]))


def time_range(history: DataFrame, start_time, end_time) -> DataFrame:
    """Windows wholly inside [start_time, end_time]:
    window_start >= start_time and window_end <= end_time.

    When the history carries its ``yyyymm`` partition column, the range is
    also stated on it, so whole months outside the range are never listed or
    read.
    """
    start, end = utc_time(start_time), utc_time(end_time)
    # No window ends before it starts, so the end bounds the start as well.
    cond = (F.col("window_start") >= start) & (F.col("window_start") <= end) & (F.col("window_end") <= end)
    if "yyyymm" in history.columns:
        cond = (F.col("yyyymm") >= year_month(start)) & (F.col("yyyymm") <= year_month(end)) & cond
    return history.filter(cond)


def segment_filter(history: DataFrame, segment_id: str | None) -> DataFrame:
    """One segment (exact, case-sensitive), or all when it is null or empty."""
    if segment_id is None or segment_id == "":
        return history
    return history.filter(F.col("segment_id") == F.lit(segment_id))


def retention_keep(as_of, months: int = RETENTION_MONTHS) -> Column:
    """True for rows still inside the retention period on ``as_of``.

    A row expires when the date of its window start plus ``months`` calendar
    months (clamped to the month's end), at midnight, is no later than
    ``as_of``.  Rows without a window start are kept.
    """
    expiry = F.add_months(F.to_date("window_start"), months).cast("timestamp")
    return F.col("window_start").isNull() | (expiry > utc_time(as_of))


def retention(history: DataFrame, as_of, months: int = RETENTION_MONTHS) -> DataFrame:
    """History rows that survive the retention rule on ``as_of``."""
    return history.filter(retention_keep(as_of, months))


def partition_keys(history: DataFrame) -> DataFrame:
    """Archive keys year, month, day, hour and the history key yyyymm (UTC)."""
    ws = F.col("window_start")
    return (history.filter(ws.isNotNull())
                   .select("segment_id", "window_start", "epoch",
                           F.year(ws).alias("year"), F.month(ws).alias("month"),
                           F.dayofmonth(ws).alias("day"), F.hour(ws).alias("hour"),
                           year_month(ws).alias("yyyymm")))


def rollup(history: DataFrame, start_time, end_time, level: str = "minute",
           segment_id: str | None = None, order: bool = True) -> DataFrame:
    """History summary per time bucket, segment and status.

    ``history`` should already be reduced to the rows to count (normally the
    last revisions).  Windows wholly inside the range are grouped by
    ``date_trunc(level, window_start)``, segment and status (null status is a
    group of its own).  avg_speed_agg is the unweighted mean of the window
    means, rounded to 2 places with halves to even; total_vehicles sums the
    window counts, so overlapping windows count a ping twice.
    """
    if level not in ROLLUP_LEVELS:
        raise ValueError(f"agg_level must be one of {ROLLUP_LEVELS}, not {level!r}")
    rows = segment_filter(time_range(history, start_time, end_time), segment_id)
    out = (rows.groupBy(F.date_trunc(level, "window_start").alias("agg_time"), "segment_id", "status")
               .agg(F.avg(F.col("avg_speed").cast("double")).alias("_mean"),
                    F.sum("vehicle_count").cast("bigint").alias("total_vehicles"))
               .select("agg_time", "segment_id", "status",
                       round_half_even("_mean").alias("avg_speed_agg"), "total_vehicles"))
    return out.orderBy("agg_time", "segment_id", "status") if order else out


def batch_counts(history: DataFrame) -> DataFrame:
    """Rows, segments, windows and replayed rows written per epoch."""
    value = F.struct("segment_id", "window_start", "window_end", "avg_speed", "vehicle_count",
                     "status")
    return (history.groupBy("epoch")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.countDistinct("segment_id").alias("segments"),
                        F.countDistinct(F.struct("segment_id", "window_start")).alias("windows"),
                        F.countDistinct(value).alias("_distinct"))
                   .select("epoch", "rows", "segments", "windows",
                           (F.col("rows") - F.col("_distinct")).alias("replayed")))
