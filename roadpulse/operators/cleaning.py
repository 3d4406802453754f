"""Typing and cleaning of landed pings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import MAX_PLAUSIBLE_KMH, MIN_PLAUSIBLE_KMH
from roadpulse.functions.timeparse import parse_event_time

# Pings that a task types and matches; that takes a few seconds.
ROWS_PER_TASK = 100_000


def type_pings(raw: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add ``event_time`` parsed from the device time text and narrow speed to float.

    Every row is kept; unparseable times give a null event time.
    """
    return (raw.withColumn("speed", F.col("speed").cast("float"))
               .withColumn("event_time", parse_event_time(time_col)))


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Drop pings lacking event time, latitude, longitude or speed.

    Only nulls are dropped; NaN values pass (``dropna`` would drop them too).
    """
    return typed.filter(F.col("event_time").isNotNull() & F.col("latitude").isNotNull()
                        & F.col("longitude").isNotNull() & F.col("speed").isNotNull())


def plausible_speed(pings: DataFrame, low: float = MIN_PLAUSIBLE_KMH,
                    high: float = MAX_PLAUSIBLE_KMH) -> DataFrame:
    """Keep pings with low < speed < high, both strict; NaN is removed."""
    s = F.col("speed")
    return pings.filter((s > low) & (s < high) & ~F.isnan(s))


def vehicle_key(col: str = "vehicle_id") -> Column:
    """Vehicle identity: the id trimmed and lower-cased; null or empty gives null."""
    v = F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return F.when(v != "", v)


def tasks_for(rows: int) -> int:
    """Number of tasks in which each handles a bounded number of pings."""
    return -(-rows // ROWS_PER_TASK)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input over more tasks before row-heavy work, if it was read
    into fewer partitions than the cluster has cores (one small file, say) or into
    large ones.

    No task then grows with the table.  Inputs that already have enough
    partitions, and streaming inputs, are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Counting the rows of Parquet files only reads their footers.
    by_size = tasks_for(df.count())
    if df.rdd.getNumPartitions() >= max(min_partitions or cores, by_size):
        return df
    return df.repartition(max(2 * cores, by_size))
