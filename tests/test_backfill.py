"""The bounded rebuild from the whole message history, against a plain-Python computation."""

from __future__ import annotations

import datetime as dt
import json

import brute_force as bf

from pyspark.sql import functions as F

from sessionstream.functions.routing import shard_of
from sessionstream.operators.validate import typed_events
from sessionstream.plans.backfill import backfill_tables, ride_sessions_backfill
from sessionstream.plans.tables import new_database
from sessionstream.sinks.tables import ErrorTable, SessionTables
from sessionstream.sources import read_table

GAP = 30_000_000


def _fmt(us: int) -> str:
    t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{(us // 1000) % 1000:03d}Z"


def test_backfill_keeps_the_biggest_session_per_ride(spark, small_dir):
    events = {}
    for r in read_table(spark, small_dir, "ride_messages").collect():
        if bf.error_code(r.value, r.ts) is not None:
            continue
        doc = json.loads(r.value)
        events.setdefault(doc["ride_id"], []).append(
            (bf.event_time_micros(r.ts), bf.iso_instant_micros(doc["timestamp"]), doc["point_idx"], doc["ride_status"])
        )
    expected = {}
    for ride, rows in events.items():
        sid = bf.gap_sessions([t for t, _, _, _ in rows], GAP)
        sessions = {}
        for row, s in zip(rows, sid):
            sessions.setdefault(s, []).append(row)
        best = None
        for members in sessions.values():
            first = min((pt, o, st) for _, pt, o, st in members)
            last = min((-pt, o, st) for _, pt, o, st in members)
            window = f"[{_fmt(min(t for t, *_ in members))}..{_fmt(max(t for t, *_ in members) + GAP)})"
            key = (len(members), -last[0], window)
            if best is None or key > best[0]:
                best = (key, (len(members), first[0], -last[0], first[2], last[2], window))
        expected[ride] = best[1]
    got = {
        r.session_id: (r.count_events, bf.utc_micros(r.begin_timestamp), bf.utc_micros(r.end_timestamp),
                       r.begin_status, r.end_status, r.window_id)
        for r in ride_sessions_backfill(spark, small_dir).collect()
    }
    assert got == expected
    rows = ride_sessions_backfill(spark, small_dir).collect()
    assert {r.trigger_info for r in rows} == {"ON_TIME"}
    assert len({r.ingest_date for r in rows}) == 1


def test_backfill_keeps_a_stored_higher_version(spark, small_dir):
    database, _ = new_database(spark, "test_backfill")
    tables, errors = SessionTables(spark, database).create_if_needed(), ErrorTable(spark, database).create_if_needed()
    stored = read_table(spark, small_dir, "session_store").limit(1).withColumn("count_events", F.lit(1_000_000))
    messages = read_table(spark, small_dir, "ride_messages")
    ride = typed_events(messages).first().ride_id
    tables.replace_all(stored.withColumn("session_id", F.lit(ride)).withColumn("shard", shard_of("session_id")))
    backfill_tables(messages, tables, errors, dt.date(2026, 3, 9))
    assert [r.count_events for r in tables.read().where(F.col("session_id") == ride).collect()] == [1_000_000]
