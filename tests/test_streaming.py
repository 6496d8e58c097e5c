"""Streaming jobs on small built inputs: each batch is one file, read one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sessionstream.operators.revisions import replay_revisions
from sessionstream.operators.upsert import merge_versions
from sessionstream.operators.validate import error_records, typed_events
from sessionstream.plans.tables import new_database
from sessionstream.schemas import SESSION_COLUMNS, SESSION_TABLE_SCHEMA
from sessionstream.sources import  read_table_stream
from sessionstream.streaming.sessions import session_revisions_stream

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 8, 4, 0, 0, tzinfo=UTC)
FAR = dt.datetime(2200, 1, 1, tzinfo=UTC)

POINT_ARROW = pa.schema(
    [
        ("ride_id", pa.string()),
        ("point_idx", pa.int32()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("ride_status", pa.string()),
        ("ts", pa.timestamp("us", tz="UTC")),
        ("publish_time", pa.timestamp("us", tz="UTC")),
        ("end_of_input", pa.bool_()),
    ]
)
POINT_DDL = (
    "ride_id string, point_idx int, timestamp timestamp, ride_status string, ts timestamp, "
    "publish_time timestamp, end_of_input boolean"
)

# Arrival batches of (ride, seconds after BASE, status); batch i arrives in minute i.
BATCHES = [
    [("a", 0, "pickup"), ("b", 5, "pickup"), ("a", 10, "enroute")],
    [("a", 25, "enroute"), ("c", 40, "pickup"), ("b", 30, "dropoff")],
    [("a", 3, "late"), ("c", 70, "enroute"), ("a", 50, "enroute")],
    [("b", 1, "expired"), ("a", 90, "dropoff"), ("c", 71, "dropoff"), ("c", 71, "dropoff")],
    [("d", 200, "pickup"), ("a", 60, "late")],
]


def _write_batches(folder: str, batches, first: int = 0, marker: bool = True) -> None:
    index = first
    for rows in batches:
        data = {
            "ride_id": [r[0] for r in rows],
            "point_idx": list(range(len(rows))),
            "timestamp": [BASE + dt.timedelta(seconds=r[1]) for r in rows],
            "ride_status": [r[2] for r in rows],
            "ts": [BASE + dt.timedelta(seconds=r[1]) for r in rows],
            "publish_time": [BASE + dt.timedelta(minutes=index, seconds=30)] * len(rows),
            "end_of_input": [False] * len(rows),
        }
        _write_file(folder, index, pa.table(data, schema=POINT_ARROW))
        index += 1
    if marker:
        data = {"ride_id": [""], "point_idx": [0], "timestamp": [FAR], "ride_status": [""], "ts": [FAR],
                "publish_time": [FAR], "end_of_input": [True]}
        _write_file(folder, index, pa.table(data, schema=POINT_ARROW))


def _write_file(folder: str, index: int, table: pa.Table) -> None:
    path = os.path.join(folder, f"batch={index:04d}")
    os.makedirs(path, exist_ok=True)
    name = os.path.join(path, "part.parquet")
    pq.write_table(table, name)
    os.utime(name, (1_700_000_000 + index, 1_700_000_000 + index))


def _batch_points(spark, batches):
    rows = []
    for i, batch in enumerate(batches):
        for j, (ride, sec, status) in enumerate(batch):
            t = BASE + dt.timedelta(seconds=sec)
            rows.append((ride, j, t, status, t, BASE + dt.timedelta(minutes=i, seconds=30), False))
    return spark.createDataFrame(rows, POINT_DDL)


def _stream(spark, folder):
    return read_table_stream(spark, folder, POINT_DDL, files_per_batch=1)


def test_invalid_parameters_are_rejected(spark):
    points = _batch_points(spark, BATCHES[:1])
    for gap, lateness in ((0, 10), (-1, 10), (30, -1)):
        try:
            session_revisions_stream(points.withColumn("x", F.lit(1)), gap_seconds=gap, lateness_seconds=lateness)
        except ValueError:
            continue
        raise AssertionError("accepted invalid parameters")


def _assert_whole_job(spark, messages, errors, tables):
    """The tables hold what a bounded replay of all messages gives."""
    columns = SESSION_COLUMNS + ["shard"]
    revisions = replay_revisions(typed_events(messages, carry=("message_id", "publish_time")), window_time="event_time")
    changes = revisions.select(F.lit(0).cast("long").alias("change_seq"), *SESSION_COLUMNS, F.current_timestamp().alias("arrival_time"))
    expected = merge_versions(spark.createDataFrame([], SESSION_TABLE_SCHEMA), changes).select(*columns)
    assert sorted(map(repr, tables.read().select(*columns).collect())) == sorted(map(repr, expected.collect()))
    assert errors.read().count() == error_records(messages).count() > 0
