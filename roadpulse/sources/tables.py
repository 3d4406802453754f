"""Schemas and readers of the landed traffic tables.

Tables are read with declared schemas, never inferred, so types stay stable
(for example ``epoch`` stays a 64-bit integer) and only the requested columns
are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadpulse.session import table_path

# The six fields of a raw ping, in Avro field order.
RAW_PING_FIELDS = ["vehicle_id", "timestamp", "latitude", "longitude", "speed", "segment_id_actual"]

RAW_PING_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("segment_id_actual", T.StringType()),
])

GPS_PINGS_SCHEMA = T.StructType(RAW_PING_SCHEMA.fields + [
    T.StructField("arrival_time", T.TimestampType()),
])

POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

ROAD_SEGMENTS_SCHEMA = T.StructType([
    T.StructField("segment_id", T.StringType()),
    T.StructField("ord", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("geometry", T.ArrayType(POINT)),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

WINDOW_STATS_SCHEMA = T.StructType([
    T.StructField("segment_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_speed", T.FloatType()),
    T.StructField("vehicle_count", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

HISTORY_SCHEMA = T.StructType(WINDOW_STATS_SCHEMA.fields + [
    T.StructField("processing_time", T.TimestampType()),
    T.StructField("epoch", T.LongType()),
])

STATE_DUMP_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

ROLLUP_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("segment_id", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("agg_level", T.StringType()),
])

# State record shown to clients and kept per segment.
STATE_SCHEMA = T.StructType([
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("vehicle_count", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("window_end", T.StringType()),
])

TABLE_SCHEMAS = {
    "gps_pings": GPS_PINGS_SCHEMA,
    "road_segments": ROAD_SEGMENTS_SCHEMA,
    "ping_messages": MESSAGE_SCHEMA,
    "window_history": HISTORY_SCHEMA,
    "segment_state": STATE_DUMP_SCHEMA,
    "rollup_requests": ROLLUP_REQUESTS_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_pings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gps_pings")


def read_segments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "road_segments")


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ping_messages")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_history")


def read_state_dump(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_state")


def read_rollup_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rollup_requests")
