"""The live congestion stream.

Messages (Kafka, or landed log files of the same layout) are decoded,
typed, cleaned and snapped to road segments; a two-minute watermark bounds
the state of the sliding-window aggregation, which runs in update mode, so
every micro-batch emits the running statistics of the windows it changed.
Each micro-batch is persisted once and handed to the state table, the
history and the archive, in that order; an empty batch writes nothing, and
a sink error fails the batch so that it is retried, not lost.  The query is
named and checkpointed under ``<checkpoint_base>/<name>``, so a restart
resumes offsets and window state, and a replayed epoch overwrites its own
output in every sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.config import TRIGGER_SECONDS, WATERMARK_DELAY
from roadpulse.operators import cleaning, matching, windows
from roadpulse.sinks import archive as archive_sink
from roadpulse.sinks import history as history_sink
from roadpulse.sinks import state as state_sink

# The aggregation is the only stateful step.  If Spark knows this, it drops late
# pings by the watermark of their own micro-batch; else that lags by one.
ONE_STATEFUL_STEP = "spark.sql.streaming.statefulOperator.allowMultiple"

# State versions kept of those that a run has written; a replayed epoch starts
# from the version before it.
KEPT_STATES = 5


def window_revisions(raw_pings: DataFrame, segments: DataFrame,
                     watermark: str = WATERMARK_DELAY, plausible_only: bool = False) -> DataFrame:
    """Streaming window statistics of raw pings (the six ping fields).

    Only cleaned, matched pings reach the watermark, so junk never advances
    it.  ``plausible_only`` also drops speeds outside (0, 150) km/h.  Every
    micro-batch reports how many pings landed and how many matched.
    """
    raw_pings = raw_pings.observe("landed", F.count(F.lit(1)).alias("rows"))
    typed = cleaning.drop_incomplete(cleaning.type_pings(raw_pings))
    if plausible_only:
        typed = cleaning.plausible_speed(typed)
    typed = typed.select("vehicle_id", "event_time", "latitude", "longitude", "speed")
    on_road = matching.drop_unmatched(matching.nearest_segment(typed, segments)).observe(
        "matched", F.count(F.lit(1)).alias("rows"), F.max("event_time").alias("latest"))
    agg = windows.window_aggregates(on_road.withWatermark("event_time", watermark))
    return windows.label_windows(agg)


class FanOut:
    """foreachBatch handler writing state, history and archive per epoch.

    ``epoch_of`` turns the number of a micro-batch into the epoch it is stored
    under, where these differ.  ``with_archive=False`` leaves out the archive.
    """

    def __init__(self, out_root: str, epoch_of: Callable[[int], int] = int, with_archive: bool = True):
        self.state = f"{out_root}/state"
        self.history = f"{out_root}/history"
        self.archive = f"{out_root}/archive"
        self.errors = f"{out_root}/errors"
        self.epoch_of = epoch_of
        self.with_archive = with_archive
        self.state_epochs: list[int] = []
        self.batch_rows: dict[int, int] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        epoch = self.epoch_of(batch_id)
        batch = batch.withColumn("epoch", F.lit(epoch).cast("bigint")).persist()
        try:
            rows, unplaced = batch.agg(F.count("*"), F.count_if(F.col("window_start").isNull())).first()
            self.batch_rows[epoch] = rows
            if rows:
                self.write_state(batch, epoch)
                self.write_history(batch, epoch)
                if self.with_archive:
                    self.write_archive(batch, epoch)
            if unplaced:
                archive_sink.write_quarantine(batch.withColumn("processing_time", history_sink.insert_time()), self.errors)
        finally:
            batch.unpersist()

    def write_state(self, batch: DataFrame, epoch: int) -> None:
        state_sink.write_state(batch.sparkSession, batch, self.state, epoch=epoch)
        self.state_epochs.append(epoch)
        if len(self.state_epochs) > KEPT_STATES:
            state_sink.drop_version(batch.sparkSession, self.state, self.state_epochs.pop(0))

    def write_history(self, batch: DataFrame, epoch: int) -> None:
        history_sink.write_history(batch, self.history)

    def write_archive(self, batch: DataFrame, epoch: int) -> None:
        archive_sink.write_archive(batch, self.archive)


class HistoryOnly(FanOut):
    """Keeps the history of the windows and nothing else."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        epoch = self.epoch_of(batch_id)
        history_sink.write_history(batch.withColumn("epoch", F.lit(epoch).cast("bigint")), self.history)


def start(revisions: DataFrame, out_root: str, checkpoint_base: str,
          query_name: str = "congestion", trigger_seconds: int | None = TRIGGER_SECONDS,
          available_now: bool = False, sink: FanOut | None = None) -> tuple[StreamingQuery, FanOut]:
    """Start the named, checkpointed update-mode query with the fan-out sink."""
    revisions.sparkSession.conf.set(ONE_STATEFUL_STEP, "false")
    sink = sink or FanOut(out_root)
    writer = (revisions.writeStream.outputMode("update").queryName(query_name)
              .option("checkpointLocation", f"{checkpoint_base}/{query_name}")
              .foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start(), sink


def start_console(revisions: DataFrame, rows_per_batch: int = 20) -> StreamingQuery:
    """Prints the windows that each micro-batch updated, for debugging; ends with
    the rows that are there now."""
    revisions.sparkSession.conf.set(ONE_STATEFUL_STEP, "false")
    return (revisions.writeStream.outputMode("update").format("console").option("truncate", "false")
                     .option("numRows", rows_per_batch).trigger(availableNow=True).start())
