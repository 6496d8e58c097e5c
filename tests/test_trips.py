"""The trip table against a plain-Python version of its rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute_force as bf

from sessionstream.operators.sessions import trips
from sessionstream.operators.validate import typed_events
from sessionstream.plans.backfill import ride_trips
from sessionstream.sources import read_table

GAP = 30_000_000


def expected_trips(events) -> Counter:
    rides = defaultdict(list)
    for e in events:
        rides[e.ride_id].append(e)
    found = Counter()
    for ride, rows in rides.items():
        sessions = defaultdict(list)
        for row, number in zip(rows, bf.gap_sessions([bf.utc_micros(r.event_time) for r in rows], GAP), strict=True):
            sessions[number].append(row)
        for session in sessions.values():
            def others(r):
                return (r.point_idx, r.ride_status.encode(), r.latitude, r.longitude, r.meter_reading, r.passenger_count)

            begin = min(session, key=lambda r: (r.timestamp, others(r)))
            last = max(r.timestamp for r in session)
            end = min((r for r in session if r.timestamp == last), key=others)
            seconds = (bf.utc_micros(end.timestamp) - bf.utc_micros(begin.timestamp)) / 1_000_000
            found[
                ride, begin.timestamp, end.timestamp, seconds, begin.latitude, begin.longitude, end.latitude, end.longitude,
                end.meter_reading, end.passenger_count, begin.ride_status, end.ride_status,
            ] += 1
    return found


def without_window(df) -> Counter:
    return Counter(tuple(r) for r in df.drop("window_id").collect())


def test_trips_equal_brute_force(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = ride_trips(spark, folder)
        assert without_window(got) == expected_trips(typed_events(read_table(spark, folder, "ride_messages")).collect())
        assert got.select("session_id", "window_id").distinct().count() == got.count()


def test_copies_and_order_change_nothing(spark, small_dir):
    events = typed_events(read_table(spark, small_dir, "ride_messages")).drop("message_id")
    assert without_window(trips(events)) == without_window(trips(events.union(events).orderBy("meter_reading")))


def test_no_events_give_no_trips(spark, small_dir):
    assert trips(typed_events(read_table(spark, small_dir, "ride_messages")).limit(0)).count() == 0
