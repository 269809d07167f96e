"""Declared schemas of the telemetry tables.

Schemas are always passed to readers: inference would turn ``metrics`` into a
wide struct and read zero-padded partition values such as ``03`` as integers.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PARTITION_COLUMNS = ["year", "month", "day"]

LOCATION = StructType(
    [
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("district", StringType()),
    ]
)

# One raw event as landed by the ingest path, plus the arrival-date partitions.
RAW_EVENT = StructType(
    [
        StructField("device_id", StringType()),
        StructField("device_type", StringType()),
        StructField("location", LOCATION),
        StructField("timestamp", StringType()),
        StructField("metrics", MapType(StringType(), DoubleType())),
        StructField("status", StringType()),
        StructField("processed_at", StringType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("day", StringType()),
    ]
)

# The raw zone as a table of lines: one row per JSON line of an object.
RAW_LINES = StructType(
    [
        StructField("object_key", StringType()),
        StructField("line", StringType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("day", StringType()),
    ]
)

# The processed table: one row per event and metric, partitioned by event date.
READINGS = StructType(
    [
        StructField("device_id", StringType()),
        StructField("device_type", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("district", StringType()),
        StructField("event_timestamp", TimestampType()),
        StructField("metric_name", StringType()),
        StructField("metric_value", DoubleType()),
        StructField("status", StringType()),
        StructField("processed_at", TimestampType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("day", StringType()),
    ]
)

READING_COLUMNS = [f.name for f in READINGS.fields]

REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

STREAM_RECORDS = StructType(
    [
        StructField("sequence_number", LongType()),
        StructField("partition_key", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("data", StringType()),
    ]
)

OPS_METRICS = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("source", StringType()),
        StructField("metric", StringType()),
        StructField("value", DoubleType()),
    ]
)

FUNCTION_LOGS = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("source", StringType()),
        StructField("message", StringType()),
    ]
)

JOB_EVENTS = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("body", StringType()),
    ]
)

SUBSCRIBERS = StructType(
    [
        StructField("protocol", StringType()),
        StructField("endpoint", StringType()),
    ]
)

REPLIES = StructType(
    [
        StructField("request_id", LongType()),
        StructField("status_code", IntegerType()),
        StructField("message", StringType()),
        StructField("partition_key", StringType()),
        StructField("payload", StringType()),
        StructField("timestamp_added", BooleanType()),
    ]
)

ALARM_STATES = StructType(
    [
        StructField("alarm", StringType()),
        StructField("period_start", TimestampType()),
        StructField("value", DoubleType()),
        StructField("state", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "telemetry_readings": READINGS,
    "telemetry_raw": RAW_LINES,
    "telemetry_requests": REQUESTS,
    "stream_records": STREAM_RECORDS,
    "ops_metrics": OPS_METRICS,
    "function_logs": FUNCTION_LOGS,
    "job_events": JOB_EVENTS,
    "alert_subscribers": SUBSCRIBERS,
}
