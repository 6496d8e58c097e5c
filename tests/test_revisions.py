"""Early, on-time and late revisions replayed from arrival, checked case by case and by brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import brute_force as bf
import pytest

from sessionstream.operators.revisions import arrival_status, replay_revisions
from sessionstream.schemas import RIDE_POINT_SCHEMA
from sessionstream.sources import read_table

BASE = dt.datetime(2026, 3, 8, 4, 0, 0, tzinfo=dt.timezone.utc)


def _points(spark, rows):
    """rows: (ride_id, seconds after BASE, arrival minute, status)."""
    out = []
    for i, (ride, sec, minute, status) in enumerate(rows):
        t = BASE + dt.timedelta(seconds=sec)
        arrival = BASE + dt.timedelta(minutes=minute, seconds=30)
        out.append((ride, i, 40.7, -73.9, t, 0.0, 0.0, status, 1, t, arrival))
    return spark.createDataFrame(out, RIDE_POINT_SCHEMA)


def _log(spark, rows, gap=30, lateness=10):
    revs = replay_revisions(_points(spark, rows), gap_seconds=gap, lateness_seconds=lateness)
    return sorted(revs.collect(), key=lambda r: (r.session_id, r.revision_seq))


def test_three_points_give_five_revisions(spark):
    # Three points, each in its own arrival batch; gap 60 s, no lateness.
    rows = [("1", 0, 0, "pickup"), ("1", 20, 1, "dropoff"), ("2", 1020, 2, "dropoff")]
    log = _log(spark, rows, gap=60, lateness=0)
    got = Counter((r.session_id, r.count_events, r.begin_status, r.end_status, r.trigger_info, r.window_id) for r in log)
    w1 = "[2026-03-08T04:00:00.000Z..2026-03-08T04:01:00.000Z)"
    w12 = "[2026-03-08T04:00:00.000Z..2026-03-08T04:01:20.000Z)"
    w2 = "[2026-03-08T04:17:00.000Z..2026-03-08T04:18:00.000Z)"
    assert got == Counter(
        {
            ("1", 1, "pickup", "pickup", "EARLY", w1): 1,
            ("1", 2, "pickup", "dropoff", "EARLY", w12): 1,
            ("1", 2, "pickup", "dropoff", "ON_TIME", w12): 1,
            ("2", 1, "dropoff", "dropoff", "EARLY", w2): 1,
            ("2", 1, "dropoff", "dropoff", "ON_TIME", w2): 1,
        }
    )


def test_late_row_within_lateness(spark):
    # 0 arrives first; W reaches 35 (ON_TIME at [0, 30)); then 2 arrives: LATE, window [0, 32).
    rows = [("a", 0, 0, "p"), ("z", 35, 1, "q"), ("a", 2, 2, "r")]
    log = [r for r in _log(spark, rows) if r.session_id == "a"]
    assert [r.trigger_info for r in log] == ["EARLY", "ON_TIME", "LATE"]
    assert log[-1].window_id == "[2026-03-08T04:00:00.000Z..2026-03-08T04:00:32.000Z)" and log[-1].count_events == 2


def test_late_row_reopens_session(spark):
    # 0; W = 35 gives ON_TIME; then 20 arrives and pushes the end to 50 > W: EARLY, later ON_TIME again.
    rows = [("a", 0, 0, "p"), ("z", 35, 1, "q"), ("a", 20, 2, "r")]
    log = [r for r in _log(spark, rows) if r.session_id == "a"]
    assert [r.trigger_info for r in log] == ["EARLY", "ON_TIME", "EARLY", "ON_TIME"]
    assert log[2].window_id == "[2026-03-08T04:00:00.000Z..2026-03-08T04:00:50.000Z)"


def test_expired_row_is_dropped(spark):
    # A row at 0 arriving when W = 40 is expired: it is in no session.
    rows = [("z", 40, 0, "q"), ("a", 0, 1, "p")]
    assert [r.session_id for r in _log(spark, rows)] == ["z", "z"]
    status = {r.ride_id: r.arrival_state for r in arrival_status(_points(spark, rows)).collect()}
    assert status == {"z": "open", "a": "expired"}


def test_behind_watermark_but_open_is_early(spark):
    # 10 arrives at W = 20: its window [10, 40) is still open.
    rows = [("z", 20, 0, "q"), ("a", 10, 1, "p")]
    log = [r for r in _log(spark, rows) if r.session_id == "a"]
    assert log[0].trigger_info == "EARLY"


def test_bridge_merges_two_sessions(spark):
    # 0 and 50 are separate sessions until 25 arrives; lateness 30 keeps [0, 30) alive at W = 50.
    rows = [("a", 0, 0, "x"), ("a", 50, 0, "y"), ("a", 25, 1, "z")]
    log = _log(spark, rows, lateness=30)
    assert [r.trigger_info for r in log] == ["EARLY", "EARLY", "ON_TIME", "EARLY", "ON_TIME"]
    last = log[-1]
    assert last.window_id == "[2026-03-08T04:00:00.000Z..2026-03-08T04:01:20.000Z)" and last.count_events == 3
    finals = [r for r in log if r.is_final]
    assert len(finals) == 1 and finals[0].trigger_info == "ON_TIME" and finals[0].count_events == 3


def test_forgotten_session_is_not_bridged(spark):
    # With lateness 10, [0, 30) is forgotten at W = 50, so 25 joins only [50, 80).
    rows = [("a", 0, 0, "x"), ("a", 50, 0, "y"), ("a", 25, 1, "z")]
    finals = sorted((r.window_id, r.count_events) for r in _log(spark, rows) if r.is_final)
    assert finals == [("[2026-03-08T04:00:00.000Z..2026-03-08T04:00:30.000Z)", 1),
                      ("[2026-03-08T04:00:25.000Z..2026-03-08T04:01:20.000Z)", 2)]


def _assert_equals_brute_force(points, batch_seconds=60, late_wait_seconds=0):
    rows = [
        dict(key=r.ride_id, t=bf.utc_micros(r.ts), pt=bf.utc_micros(r.timestamp), order=r.point_idx,
             status=r.ride_status, arrival=bf.utc_micros(r.publish_time))
        for r in points.collect()
    ]
    log = bf.replay_revisions(rows, 30_000_000, 10_000_000, batch_seconds * 1_000_000, late_wait_seconds * 1_000_000)
    expected = Counter(
        (e["key"], e["count"], e["begin_pt"], e["begin_status"], e["end_pt"], e["end_status"], e["trigger"],
         e["batch"], e["final"], e["end"] - e["start"])
        for e in log
    )
    revisions = replay_revisions(points, batch_seconds=batch_seconds, late_wait_seconds=late_wait_seconds)
    got = Counter(
        (r.session_id, r.count_events, bf.utc_micros(r.begin_timestamp), r.begin_status,
         bf.utc_micros(r.end_timestamp), r.end_status, r.trigger_info, bf.utc_micros(r.batch_minute),
         r.is_final, _window_length(r.window_id))
        for r in revisions.collect()
    )
    assert got == expected
    return log


def test_matches_row_level_brute_force(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        _assert_equals_brute_force(read_table(spark, folder, "ride_points"))


def test_a_far_off_date_stops_nothing(spark):
    """One device reports the year 9998; all that arrives later is late for its time."""
    rows = [("a", 0, 0, "p"), ("far", 251_500_000_000, 1, "p"), ("a", 20, 2, "q"), ("b", 251_500_000_010, 3, "p"), ("c", 5, 4, "p")]
    log = _assert_equals_brute_force(_points(spark, rows))
    assert {e["key"] for e in log} == {"a", "far", "b"}


def test_late_rows_wait_on_the_arrival_clock(spark, small_dir):
    log = _assert_equals_brute_force(read_table(spark, small_dir, "ride_points"), batch_seconds=1, late_wait_seconds=10)
    assert any(e["trigger"] == "LATE" for e in log)


def test_a_waiting_row_comes_at_the_latest_when_its_session_expires(spark):
    rows = [("a", 0, 0, "p"), ("z", 35, 1, "q"), ("a", 2, 2, "r"), ("z", 43, 3, "q"), ("z", 50, 4, "q")]
    log = _assert_equals_brute_force(_points(spark, rows), late_wait_seconds=6000)
    late = [e for e in log if e["trigger"] == "LATE"]
    assert [(e["key"], e["count"]) for e in late] == [("a", 2)] and late[0]["batch"] is not None


@pytest.mark.parametrize("wait", [1, 4, 60])
def test_waiting_joins_late_rows_in_every_order(spark, wait):
    """Many late points: waiting rows merge, expire, reopen and stay until the end."""
    draw = random.Random(wait)
    points = []
    for i in range(400):
        second = i // 4
        t = BASE + dt.timedelta(seconds=second - draw.choice([0, 0, 5, 31, 33, 35, 38, 39]))
        points.append((f"{second // 30}{draw.choice('ab')}", i, 40.7, -73.9, t, 0.0, 0.0, "p", 1, t, BASE + dt.timedelta(seconds=second)))
    _assert_equals_brute_force(spark.createDataFrame(points, RIDE_POINT_SCHEMA), batch_seconds=1, late_wait_seconds=wait)


def _parse_bound(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)


def _window_length(window_id: str) -> int:
    start, end = window_id[1:-1].split("..")
    delta = _parse_bound(end) - _parse_bound(start)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def test_late_firing_delay_holds_late_rows(spark):
    # 0 is on time at W = 35; 2 arrives late. With a 5 s delay its LATE row waits until
    # the watermark reaches 40, which happens only after 45 has been seen.
    rows = [("a", 0, 0, "p"), ("z", 35, 1, "q"), ("a", 2, 2, "r"), ("z", 45, 3, "q"), ("y", 100, 4, "q")]
    points = _points(spark, rows)

    def log_of(delay):
        revs = replay_revisions(points, late_delay_seconds=delay).where("session_id = 'a'").collect()
        return [(r.trigger_info, r.batch_minute and r.batch_minute.minute) for r in sorted(revs, key=lambda r: r.revision_seq)]

    assert log_of(0) == [("EARLY", 0), ("ON_TIME", 2), ("LATE", 2)]
    assert log_of(5) == [("EARLY", 0), ("ON_TIME", 2), ("LATE", 4)]


def test_late_firing_delay_does_not_change_final_rows(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        points = read_table(spark, folder, "ride_points")
        cols = ["session_id", "window_id", "count_events", "begin_status", "end_status", "trigger_info"]
        finals = [Counter(tuple(r) for r in replay_revisions(points, late_delay_seconds=d).where("is_final")
                          .select(*cols).collect()) for d in (0, 7)]
        assert finals[0] == finals[1]
