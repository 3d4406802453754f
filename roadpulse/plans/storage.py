"""Jobs that exercise the history, archive and quarantine writers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import matching
from roadpulse.plans import pings
from roadpulse.session import new_output_root, use_utc
from roadpulse.sinks import archive as archive_sink
from roadpulse.sinks import history as history_sink
from roadpulse.sources.tables import read_history, read_segments

# Archive hours ending before this time are closed and get compacted.
COMPACT_CLOSED_BEFORE = datetime(2026, 2, 28, 21, 0, 0)


def segment_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The road-segment catalogue with the size of each display polyline."""
    return read_segments(spark, root).select("segment_id", "ord", "lat", "lon", "name",
                                             F.size("geometry").cast("int").alias("points"))


def sink_history(spark: SparkSession, root: str, epoch: int = 7) -> DataFrame:
    """Write all window statistics as one epoch, twice; one copy remains."""
    use_utc(spark)
    stats = pings.window_stats(spark, root)
    path = new_output_root(spark, "history") + "/history"
    history_sink.write_history(stats, path, epoch=epoch)
    history_sink.write_history(stats, path, epoch=epoch)
    rows = history_sink.read_history_store(spark, path).filter(F.col("epoch") == epoch)
    return rows.select(*history_sink.WINDOW_COLUMNS, "processing_time", "epoch", "yyyymm")


def _archive_history(spark: SparkSession, root: str) -> dict:
    use_utc(spark)
    out = new_output_root(spark, "archive")
    paths = {"archive": f"{out}/archive", "errors": f"{out}/errors"}
    archive_sink.write_archive_and_quarantine(read_history(spark, root), paths["archive"], paths["errors"])
    return paths


def sink_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every history row under its hour and epoch; read it back."""
    return _archive_columns(archive_sink.read_archive(spark, _archive_history(spark, root)["archive"]))


def sink_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows without a window start, held per epoch; read back."""
    return archive_sink.read_quarantine(spark, _archive_history(spark, root)["errors"])


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the closed hours of the archive; read it back afterwards."""
    paths = _archive_history(spark, root)
    archive_sink.compact_archive(spark, paths["archive"], COMPACT_CLOSED_BEFORE)
    return _archive_columns(archive_sink.read_archive(spark, paths["archive"]))


def _archive_columns(df: DataFrame) -> DataFrame:
    return df.select(*archive_sink.WINDOW_COLUMNS, "epoch", "year", "month", "day", "hour")
