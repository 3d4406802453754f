"""Compares the history that a stream leaves with the batch statistics, and
repairs the windows that lost late pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sinks import history as history_sink
from roadpulse.streaming.replay import final_windows

# Repairs are stored under epochs that no stream reaches, so that none of its
# micro-batches, new or replayed, can overwrite them.
FIRST_REPAIR_EPOCH = 1 << 40


def differing_windows(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Windows whose last revision counts fewer pings than the batch statistics,
    or that the history lacks.

    Per segment and window: count, speed and status on both sides, and how many
    pings were dropped.
    """
    value = lambda side: [F.col("vehicle_count").alias(f"{side}_count"), F.col("avg_speed").alias(f"{side}_avg_speed"),
                          F.col("status").alias(f"{side}_status")]
    last = final_windows(history).select("segment_id", "window_start", *value("stream"))
    both = batch.select("segment_id", "window_start", "window_end", *value("batch")).join(
        last, ["segment_id", "window_start"], "left")
    both = both.withColumn("stream_count", F.coalesce("stream_count", F.lit(0)))
    return (both.withColumn("dropped", F.col("batch_count") - F.col("stream_count")).filter(F.col("dropped") != 0)
                .select("segment_id", "window_start", "window_end", "batch_count", "stream_count", "dropped",
                        "batch_avg_speed", "stream_avg_speed", "batch_status", "stream_status"))


def repair_history(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Appends the batch statistics of every differing window to the history at
    ``path`` and returns the epoch they are stored under.

    Earlier revisions stay as they are.  A repair of a history that agrees with
    the batch appends nothing.
    """
    history = history_sink.read_history_store(spark, path)
    newest = history.agg(F.max("epoch")).first()[0] or 0
    epoch = max(newest + 1, FIRST_REPAIR_EPOCH)
    wrong = differing_windows(batch, history).select(
        "segment_id", "window_start", "window_end", F.col("batch_avg_speed").alias("avg_speed"),
        F.col("batch_count").alias("vehicle_count"), F.col("batch_status").alias("status"))
    history_sink.write_history(wrong, path, epoch=epoch)
    return epoch
