"""Streaming jobs over the landed ping log.

Some run the live job over the log, one trigger interval per micro-batch
(:mod:`roadpulse.streaming.landed`).  Where only the result matters, or Spark
does not hand it out (late pings), all epochs are computed at once with
:mod:`roadpulse.streaming.replay` and written through the same sinks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import cleaning, matching, repair, state, windows
from roadpulse.session import new_output_root, use_utc
from roadpulse.sinks import archive as archive_sink
from roadpulse.sinks import history as history_sink
from roadpulse.sinks import state as state_sink
from roadpulse.sinks.history import WINDOW_COLUMNS
from roadpulse.sources.tables import read_pings, read_segments
from roadpulse.streaming import job, landed, replay

STREAM_COLUMNS = ["epoch", "vehicle_id", "event_time", "latitude", "longitude", "speed"]


def landed_with_epochs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    pings = cleaning.spread(read_pings(spark, root))
    return pings.withColumn("epoch", replay.micro_batch("arrival_time"))


def matched_with_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, matched pings with their micro-batch number."""
    typed = cleaning.drop_incomplete(cleaning.type_pings(landed_with_epochs(spark, root))).select(*STREAM_COLUMNS)
    return matching.drop_unmatched(matching.nearest_segment(typed, read_segments(spark, root)))


def live_revisions(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, Callable[[int], int]]:
    """The live job over the landed pings, and the epoch of each micro-batch."""
    own = landed.stream_session(spark)
    stream, epoch_of = landed.stream_epochs(landed_with_epochs(own, root), f"{out}/landing")
    return job.window_revisions(stream, read_segments(own, root)), epoch_of


def live_history(spark: SparkSession, root: str) -> DataFrame:
    """The history that the live job leaves."""
    use_utc(spark)
    out = new_output_root(spark, "stream")
    revisions, epoch_of = live_revisions(spark, root, out)
    sink = job.HistoryOnly(out, epoch_of)
    landed.run(revisions, sink, out)
    return history_sink.read_history_store(spark, sink.history)


def stream_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Window revisions per micro-batch, as the update-mode stream emits them."""
    return live_history(spark, root).select("epoch", *WINDOW_COLUMNS)


def stream_equals_batch(spark: SparkSession, root: str) -> DataFrame:
    """Windows in which the stream counted fewer pings than the batch job."""
    batch = windows.window_stats(matched_all(spark, root))
    return repair.differing_windows(batch, live_history(spark, root)).drop("window_end")


def history_late_repair(spark: SparkSession, root: str) -> DataFrame:
    """Stores the history that the stream leaves, repairs it, and returns the
    rows that the repair appended."""
    path = new_output_root(spark, "repair") + "/history"
    history_sink.write_history(replay.revisions(matched_with_epochs(spark, root)), path)
    epoch = repair.repair_history(spark, path, windows.window_stats(matched_all(spark, root)))
    return (history_sink.read_history_store(spark, path).filter(F.col("epoch") == epoch)
                        .select(*WINDOW_COLUMNS, "epoch"))


def stream_late_data(spark: SparkSession, root: str) -> DataFrame:
    return replay.late_pairs(matched_with_epochs(spark, root))


def watermark_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Input, watermark and late pings of each micro-batch, as the stream reports
    them while it runs."""
    use_utc(spark)
    out = new_output_root(spark, "figures")
    revisions, epoch_of = live_revisions(spark, root, out)
    streams, figures, sink = revisions.sparkSession.streams, landed.BatchFigures(), job.HistoryOnly(out, epoch_of)
    streams.addListener(figures)
    try:
        landed.run(revisions, sink, out)
        figures.ended.wait()
    finally:
        streams.removeListener(figures)
    return landed.batch_report(figures, epoch_of, history_sink.read_history_store(spark, sink.history))


def stream_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """State after the last micro-batch, written as the state table.

    Versions are written per epoch from the previous version plus the epoch's
    revisions; here every epoch's newest window per segment is folded at once,
    which yields the same final version.
    """
    revs = replay.revisions(matched_with_epochs(spark, root))
    return replay.latest_state(revs)


def board_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far the status on the live board can be trusted."""
    matched = matched_with_epochs(spark, root)
    return state.board_accuracy(replay.revisions(matched), matched)


def fan_out(spark: SparkSession, revs: DataFrame, out_root: str) -> dict:
    """Write revisions of any number of epochs to state, history and archive,
    in that order; returns the table paths."""
    paths = {"state": f"{out_root}/state", "history": f"{out_root}/history",
             "archive": f"{out_root}/archive", "errors": f"{out_root}/errors"}
    revs = revs.persist()
    try:
        first, last = revs.agg(F.min("epoch"), F.max("epoch")).first()
        if last is None:
            return paths
        # The newest window per segment over all these epochs, merged into the
        # state as it was before the first of them, is the state after the last.
        previous = state_sink.read_state(spark, paths["state"], before_epoch=int(first))
        state_sink.write_state(spark, revs.select(*WINDOW_COLUMNS, "epoch"), paths["state"],
                               epoch=int(last), previous=previous)
        history_sink.write_history(revs, paths["history"])
        archive_sink.write_archive_and_quarantine(
            revs.withColumn("processing_time", history_sink.insert_time()),
            paths["archive"], paths["errors"])
    finally:
        revs.unpersist()
    return paths


def sink_fanout(spark: SparkSession, root: str) -> DataFrame:
    """History table after the stream: one row per revision with its epoch."""
    revs = replay.revisions(matched_with_epochs(spark, root))
    paths = fan_out(spark, revs, new_output_root(spark, "fanout"))
    return history_sink.read_history_store(spark, paths["history"]).select(
        "epoch", *WINDOW_COLUMNS)


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """All landed pings as one batch (epoch 0) into history and archive."""
    use_utc(spark)
    stats = windows.window_stats(matched_all(spark, root)).withColumn("epoch", F.lit(0).cast("bigint"))
    out = new_output_root(spark, "backfill")
    history_sink.write_history(stats, f"{out}/history")
    archive_sink.write_archive_and_quarantine(
        stats.withColumn("processing_time", history_sink.insert_time()), f"{out}/archive", f"{out}/errors")
    return history_sink.read_history_store(spark, f"{out}/history").select(*WINDOW_COLUMNS, "epoch")


def matched_all(spark: SparkSession, root: str) -> DataFrame:
    from roadpulse.plans.pings import on_road_pings
    return on_road_pings(spark, root)


class StopsOnce(job.FanOut):
    """Fails once, in the middle of an epoch: its state is written, its history is
    not."""

    stop_at: int | None = None

    def write_history(self, batch: DataFrame, epoch: int) -> None:
        if epoch == self.stop_at:
            self.stop_at = None
            raise InterruptedError(f"stopped while writing epoch {epoch}")
        super().write_history(batch, epoch)


def stream_restart(spark: SparkSession, root: str, stop_after: int = 80) -> DataFrame:
    """Stops the stream in the micro-batch after the first ``stop_after``, starts
    it again from its checkpoint, and returns the history, which equals that of
    one uninterrupted run."""
    use_utc(spark)
    out = new_output_root(spark, "restart")
    revisions, epoch_of = live_revisions(spark, root, out)
    sink = StopsOnce(out, epoch_of, with_archive=False)
    sink.stop_at = epoch_of(stop_after)
    try:
        landed.run(revisions, sink, out)
    except StreamingQueryException:
        if sink.stop_at is not None:
            raise
        landed.run(revisions, sink, out)
    return history_sink.read_history_store(spark, sink.history).select("epoch", *WINDOW_COLUMNS)
