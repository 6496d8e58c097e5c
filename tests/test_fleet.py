"""Fleet reports against plain-Python versions of their rules."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from compare import assert_same_rows
from sessionstream.operators import fleet
from sessionstream.operators.sessions import assign_session_windows, session_summaries
from sessionstream.operators.upsert import latest_by_version
from sessionstream.schemas import SESSION_COLUMNS
from sessionstream.sources import read_table

RANK = {"EARLY": 0, "ON_TIME": 1, "LATE": 2}


def test_open_rides_match_a_count_at_every_start(spark, medium_dir):
    summaries = session_summaries(read_table(spark, medium_dir, "ride_points")).persist()
    spans = [tuple(r) for r in summaries.selectExpr("ride_id", "unix_micros(window_start)", "unix_micros(window_end)").collect()]
    minute = 60_000_000
    expected = {}
    for m in {m for _, start, end in spans for m in range(start // minute, (end - 1) // minute + 1)}:
        inside = [s for s in spans if s[1] < (m + 1) * minute and s[2] > m * minute]
        instants = {max(start, m * minute) for _, start, _ in inside}
        peak = max(sum(start <= at < end for _, start, end in inside) for at in instants)
        expected[m * minute] = (len({s[0] for s in inside}), peak)
    got = fleet.open_rides_by_minute(summaries).selectExpr("unix_micros(minute)", "open_rides", "peak_rides").collect()
    assert {r[0]: (r[1], r[2]) for r in got} == expected and len(got) == len(expected)


def test_trip_distances_match_a_walk_along_the_points(spark, medium_dir):
    points = read_table(spark, medium_dir, "ride_points")
    trips = defaultdict(list)
    for r in assign_session_windows(points).collect():
        trips[r.ride_id, r.window_start].append((r.timestamp, r.point_idx, r.latitude, r.longitude))
    got = {(r.ride_id, r.window_start): r for r in fleet.trip_distances(points.repartition(3)).collect()}
    assert got.keys() == trips.keys()
    for key, stops in trips.items():
        stops.sort()
        length = 0.0
        for (*_, lat_a, lon_a), (*_, lat_b, lon_b) in zip(stops, stops[1:]):
            a, b, turn = math.radians(lat_a), math.radians(lat_b), math.radians(lon_b - lon_a)
            h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(turn / 2) ** 2
            length += 2 * 6371 * math.asin(math.sqrt(h))
        seconds = (stops[-1][0] - stops[0][0]).total_seconds()
        assert got[key].distance_km == pytest.approx(length, abs=1e-9)
        assert got[key].duration_seconds == pytest.approx(seconds)
        assert got[key].average_kmh == (pytest.approx(length / seconds * 3600, abs=1e-6) if seconds else None)


def test_history_matches_revisions_applied_one_by_one(spark, odd_dir, medium_dir):
    for folder in (odd_dir, medium_dir):
        changes = read_table(spark, folder, "session_changes")
        arrivals = defaultdict(list)
        for r in changes.collect():
            arrivals[r.session_id, r.arrival_time].append(r)
        spans, best = defaultdict(list), {}
        for (ride, at), rows in sorted(arrivals.items(), key=lambda item: item[0][1]):
            version, row = max(
                ((r.count_events, r.end_timestamp, RANK.get(r.trigger_info, -1), r.window_id, r.change_seq), r) for r in rows)
            if ride not in best or version > best[ride]:
                best[ride] = version
                spans[ride].append((*[row[c] for c in SESSION_COLUMNS], at))
        expected = [(*row, after) for rows in spans.values() for row, after in zip(rows, [r[-1] for r in rows[1:]] + [None])]
        history = fleet.session_history(changes).persist()
        assert_same_rows([tuple(r) for r in history.collect()], expected)
        current = history.where("valid_to IS NULL").select(*SESSION_COLUMNS).collect()
        assert_same_rows([tuple(r) for r in current], [tuple(r) for r in latest_by_version(changes).select(*SESSION_COLUMNS).collect()])
