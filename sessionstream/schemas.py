"""Declared record schemas. Nothing in the job infers a schema from data."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A message as the feed delivers it: the JSON payload and its event-time attribute.
MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("publish_time", TimestampType()),
        StructField("ts", StringType()),
        StructField("value", StringType()),
    ]
)

# The nine required payload fields of a ride point, in schema order. The order
# decides which error code a payload with several problems gets.
RIDE_EVENT_FIELDS: tuple[tuple[str, str], ...] = (
    ("ride_id", "string"),
    ("point_idx", "int"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("timestamp", "timestamp"),
    ("meter_reading", "double"),
    ("meter_increment", "double"),
    ("ride_status", "string"),
    ("passenger_count", "int"),
)

_SPARK_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
}

RIDE_EVENT_SCHEMA = StructType([StructField(n, _SPARK_TYPES[t]) for n, t in RIDE_EVENT_FIELDS])

# Typed ride points with their window clock (ts) and arrival clock (publish_time).
RIDE_POINT_SCHEMA = StructType(
    list(RIDE_EVENT_SCHEMA.fields)
    + [StructField("ts", TimestampType()), StructField("publish_time", TimestampType())]
)

SESSION_RECORD_SCHEMA = StructType(
    [
        StructField("session_id", StringType()),
        StructField("begin_timestamp", TimestampType()),
        StructField("end_timestamp", TimestampType()),
        StructField("count_events", IntegerType()),
        StructField("begin_status", StringType()),
        StructField("end_status", StringType()),
        StructField("window_id", StringType()),
        StructField("trigger_info", StringType()),
    ]
)
SESSION_COLUMNS = [f.name for f in SESSION_RECORD_SCHEMA.fields]

# A row of the routed session tables: the record plus its shard and ingestion day.
SESSION_TABLE_SCHEMA = StructType(
    list(SESSION_RECORD_SCHEMA.fields)
    + [StructField("shard", StringType()), StructField("ingest_date", DateType())]
)
SESSION_TABLE_COLUMNS = [f.name for f in SESSION_TABLE_SCHEMA.fields]

# A session revision as it reaches the sink.
SESSION_CHANGE_SCHEMA = StructType(
    [StructField("change_seq", LongType())]
    + list(SESSION_RECORD_SCHEMA.fields)
    + [StructField("arrival_time", TimestampType())]
)

PARSE_ERROR_SCHEMA = StructType(
    [
        StructField("input_data", StringType()),
        StructField("error_message", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)
PARSE_ERROR_COLUMNS = [f.name for f in PARSE_ERROR_SCHEMA.fields]

# Declared schemas of the stored tables the jobs read.
TABLE_SCHEMAS = {
    "ride_messages": MESSAGE_SCHEMA,
    "ride_points": RIDE_POINT_SCHEMA,
    "session_store": SESSION_TABLE_SCHEMA,
    "session_changes": SESSION_CHANGE_SCHEMA,
    "parse_error_log": PARSE_ERROR_SCHEMA,
}

TRIGGER_EARLY = "EARLY"
TRIGGER_ON_TIME = "ON_TIME"
TRIGGER_LATE = "LATE"
# Timing labels in rank order: a later label wins a tie between equal versions.
TRIGGER_ORDER = (TRIGGER_EARLY, TRIGGER_ON_TIME, TRIGGER_LATE)

TERMINAL_STATUS = "dropoff"
