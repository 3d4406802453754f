"""The live Structured Streaming job against its batch replay, on a scripted
stream of micro-batches, including late data and a restart."""

import os
from datetime import datetime, timedelta

import pytest

from roadpulse.operators import windows
from roadpulse.plans import streams
from roadpulse.sources.tables import GPS_PINGS_SCHEMA, RAW_PING_SCHEMA, ROAD_SEGMENTS_SCHEMA
from roadpulse.streaming import job

SEGMENT = ("segment_1", 1, 10.98, 106.75, "Ngã tư 550 Area", [(10.985, 106.75), (10.975, 106.75)])

# One segment, one file per micro-batch: (event time of day, speed) per ping.
SCRIPT = [
    [("00:00:10", 10.0), ("00:00:40", 30.0)],
    [("00:00:50", 80.0)],
    [("00:03:15", 50.0)],
    [("00:03:16", 50.0)],
    [("00:00:45", 20.0), ("00:00:05", 99.0)],
]

# Emitted (window start, mean, count) per micro-batch.
EXPECTED = [
    {("2023-12-31 23:59:30", 10.0, 1), ("2024-01-01 00:00:00", 20.0, 2), ("2024-01-01 00:00:30", 30.0, 1)},
    {("2024-01-01 00:00:00", 40.0, 3), ("2024-01-01 00:00:30", 55.0, 2)},
    {("2024-01-01 00:02:30", 50.0, 1), ("2024-01-01 00:03:00", 50.0, 1)},
    {("2024-01-01 00:02:30", 50.0, 2), ("2024-01-01 00:03:00", 50.0, 2)},
    {("2024-01-01 00:00:30", 43.333, 3)},
]


def batch_rows(i):
    return [("xe_001", f"2024-01-01T{t}", 10.98, 106.75, s, "segment_1") for t, s in SCRIPT[i]]


def as_sets(rows_by_epoch):
    out = []
    for epoch in sorted(rows_by_epoch):
        out.append({(r["window_start"].strftime("%Y-%m-%d %H:%M:%S"), round(r["avg_speed"], 3),
                     r["vehicle_count"]) for r in rows_by_epoch[epoch]})
    return out


def by_epoch(df):
    rows = {}
    for r in df.collect():
        rows.setdefault(r["epoch"], []).append(r)
    return rows


def run_live(spark, scratch, batches, stop_after=None):
    src, out, chk = (os.path.join(scratch, d) for d in ("src", "out", "chk"))
    segs = spark.createDataFrame([SEGMENT], ROAD_SEGMENTS_SCHEMA)

    def start():
        stream = (spark.readStream.schema(RAW_PING_SCHEMA).option("maxFilesPerTrigger", "1")
                  .parquet(src))
        return job.start(job.window_revisions(stream, segs), out, chk, query_name="congestion",
                         trigger_seconds=None)[0]

    os.makedirs(src, exist_ok=True)
    q = start()
    try:
        for i in batches:
            spark.createDataFrame(batch_rows(i), RAW_PING_SCHEMA).coalesce(1) \
                .write.mode("append").parquet(src)
            q.processAllAvailable()
            if stop_after is not None and i == stop_after:
                q.stop()
                q = start()
                q.processAllAvailable()
    finally:
        q.stop()
    return out


@pytest.fixture
def landed(spark, scratch):
    """The scripted pings as a landed table, one trigger interval for each micro-batch."""
    rows = [(*r, datetime(2024, 1, 1, 1) + timedelta(seconds=90 * i)) for i in range(len(SCRIPT)) for r in batch_rows(i)]
    spark.createDataFrame(rows, GPS_PINGS_SCHEMA).write.parquet(f"{scratch}/gps_pings.parquet")
    spark.createDataFrame([SEGMENT], ROAD_SEGMENTS_SCHEMA).write.parquet(f"{scratch}/road_segments.parquet")
    return scratch


def test_stream_stopped_between_two_writes_loses_nothing(spark, landed):
    for stop in (0, 2, len(SCRIPT) - 1):
        assert as_sets(by_epoch(streams.stream_restart(spark, landed, stop))) == EXPECTED


def test_differences_and_repair_of_late_windows(spark, landed):
    wrong = {(r.window_start.strftime("%H:%M:%S"), r.batch_count, r.stream_count, r.dropped)
             for r in streams.stream_equals_batch(spark, landed).collect()}
    assert wrong == {("00:00:00", 5, 3, 2), ("23:59:30", 2, 1, 1)}
    appended = streams.history_late_repair(spark, landed).collect()
    assert {(r.window_start.strftime("%H:%M:%S"), r.vehicle_count) for r in appended} == {(t, n) for t, n, *_ in wrong}


def test_console_prints_every_updated_window(spark, scratch):
    segments = spark.createDataFrame([SEGMENT], ROAD_SEGMENTS_SCHEMA)
    spark.createDataFrame(batch_rows(0), RAW_PING_SCHEMA).coalesce(1).write.parquet(f"{scratch}/src")
    stream = spark.readStream.schema(RAW_PING_SCHEMA).parquet(f"{scratch}/src")
    query = job.start_console(job.window_revisions(stream, segments))
    query.awaitTermination()
    assert query.recentProgress[0].sink.numOutputRows == 3
