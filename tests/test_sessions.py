"""Bounded gap sessions: boundary, ties, copies, hot keys, and brute-force checks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import brute_force as bf
from pyspark.sql import functions as F

from sessionstream.operators import sessions
from sessionstream.plans import sessions as session_jobs
from sessionstream.schemas import RIDE_POINT_SCHEMA
from sessionstream.sources import read_table

BASE = dt.datetime(2026, 3, 8, 4, 0, 0, tzinfo=dt.timezone.utc)


def _points(spark, rows):
    """rows: (ride_id, point_idx, seconds after BASE, status[, payload seconds])."""
    out = []
    for r in rows:
        ride, idx, sec, status = r[:4]
        payload = r[4] if len(r) > 4 else sec
        t = BASE + dt.timedelta(seconds=sec)
        out.append((ride, idx, 40.7, -73.9, BASE + dt.timedelta(seconds=payload), 0.0, 0.0, status, 1, t, t))
    return spark.createDataFrame(out, RIDE_POINT_SCHEMA)


def _summaries(spark, rows, gap=30, bucket=60):
    return sessions.session_summaries(_points(spark, rows), gap_seconds=gap, bucket_seconds=bucket)


def test_boundary_is_half_open(spark):
    one = _summaries(spark, [("a", 0, 0, "pickup"), ("a", 1, 29.999, "dropoff")]).collect()
    two = _summaries(spark, [("a", 0, 0, "pickup"), ("a", 1, 30, "dropoff")]).collect()
    assert len(one) == 1 and one[0].count_events == 2
    assert len(two) == 2


def test_ties_use_order_then_status(spark):
    rows = _summaries(spark, [("a", 2, 0, "b"), ("a", 1, 0, "a"), ("a", 1, 0, "c")]).collect()
    assert len(rows) == 1
    assert rows[0].begin_status == "a" and rows[0].end_status == "a"


def test_copies_count_and_dropoff_does_not_close(spark):
    rows = _summaries(spark, [("a", 0, 0, "pickup"), ("a", 0, 0, "pickup"), ("a", 1, 5, "dropoff"),
                              ("a", 2, 10, "enroute")]).collect()
    assert len(rows) == 1 and rows[0].count_events == 4 and rows[0].end_status == "enroute"


def test_two_clocks(spark):
    rows = _summaries(spark, [("a", 0, 0, "x", 500), ("a", 1, 10, "y", 100)]).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.window_end - r.window_start == dt.timedelta(seconds=40)
    assert r.begin_timestamp == (BASE + dt.timedelta(seconds=100)).replace(tzinfo=None)
    assert r.begin_status == "y" and r.end_status == "x"


def test_long_dense_session_crosses_many_buckets(spark):
    # One ride with a point every 7 s for two hours: one session over 120 buckets,
    # next to a ride split by a pause, whatever the bucket size.
    dense = [("hot", i, 7 * i, "enroute") for i in range(1030)]
    split = [("b", 0, 0, "pickup"), ("b", 1, 20, "enroute"), ("b", 2, 200, "pickup"), ("b", 3, 229.5, "dropoff")]
    for bucket in (1, 60, 3600):
        rows = sorted(_summaries(spark, dense + split, bucket=bucket).collect(), key=lambda r: (r.ride_id, r.window_start))
        assert [(r.ride_id, r.count_events) for r in rows] == [("b", 2), ("b", 2), ("hot", 1030)]


def test_windows_per_point_match_brute_force(spark, odd_dir):
    points = read_table(spark, odd_dir, "ride_points")
    got = Counter(
        (r.ride_id, bf.utc_micros(r.ts), bf.utc_micros(r.window_start), bf.utc_micros(r.window_end))
        for r in sessions.assign_session_windows(points).collect()
    )
    by_ride = {}
    for r in points.select("ride_id", "ts").collect():
        by_ride.setdefault(r.ride_id, []).append(bf.utc_micros(r.ts))
    expected = Counter()
    for ride, times in by_ride.items():
        sid = bf.gap_sessions(times, 30_000_000)
        bounds = {}
        for t, s in zip(times, sid):
            lo, hi = bounds.get(s, (t, t))
            bounds[s] = (min(lo, t), max(hi, t))
        for t, s in zip(times, sid):
            expected[(ride, t, bounds[s][0], bounds[s][1] + 30_000_000)] += 1
    assert got == expected


def test_reordering_input_changes_nothing(spark, small_dir):
    points = read_table(spark, small_dir, "ride_points")
    a = sessions.session_summaries(points).collect()
    b = sessions.session_summaries(points.orderBy(F.rand(7)).repartition(5)).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_counts_sum_to_rows(spark, odd_dir):
    counts = session_jobs.session_event_count(spark, odd_dir).agg(F.sum("count_events")).first()[0]
    assert counts == read_table(spark, odd_dir, "ride_points").count()


def test_split_rides_against_records(spark, small_dir):
    records = session_jobs.session_records(spark, small_dir).collect()
    by_ride = {}
    for r in records:
        by_ride.setdefault(r.session_id, []).append(r)
    expected = {}
    for ride, rs in by_ride.items():
        if len(rs) < 2:
            continue
        kept = max(rs, key=lambda r: (r.count_events, r.end_timestamp, r.window_id))
        expected[ride] = (len(rs), kept.window_id, kept.count_events,
                          sum(r.count_events for r in rs) - kept.count_events, kept.end_status)
    got = {r.ride_id: (r.sessions, r.kept_window_id, r.kept_count, r.lost_events, r.kept_end_status)
           for r in session_jobs.split_rides(spark, small_dir).collect()}
    assert got == expected


def test_partial_sessions_compare_exact_text(spark):
    recs = sessions.session_records(_summaries(spark, [("a", 0, 0, "dropoff"), ("b", 0, 0, "Dropoff"),
                                                       ("c", 0, 0, "dropoff ")]))
    got = {r.session_id: r.is_partial for r in sessions.partial_sessions(recs).collect()}
    assert got == {"a": False, "b": True, "c": True}


def test_duration_uses_payload_time(spark):
    recs = sessions.session_records(_summaries(spark, [("a", 0, 0, "x", 0), ("a", 1, 10, "y", 754.321)]))
    assert sessions.session_duration(recs).first().duration_seconds == 754.321
