"""Reports over the feed and tables, checked against plain-Python computations on the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import brute_force as bf

from sessionstream.plans import messages as message_jobs
from sessionstream.plans import revisions as revision_jobs
from sessionstream.plans import sessions as session_jobs
from sessionstream.plans import tables as table_jobs
from sessionstream.sources import read_table

HOUR = 3_600_000_000
MINUTE = 60_000_000


def _floor(us, unit):
    return us - us % unit


def test_error_codes_by_hour(spark, medium_dir):
    rows = read_table(spark, medium_dir, "ride_messages").collect()
    per_hour, per_code = Counter(), Counter()
    for r in rows:
        hour = _floor(bf.utc_micros(r.publish_time), HOUR)
        per_hour[hour] += 1
        code = bf.error_code(r.value, r.ts)
        if code:
            per_code[(hour, code)] += 1
    got = {(bf.utc_micros(r.hour), r.error_code): (r.row_count, r.hour_messages, r.share)
           for r in message_jobs.error_codes_by_hour(spark, medium_dir).collect()}
    assert got == {k: (n, per_hour[k[0]], n / per_hour[k[0]]) for k, n in per_code.items()}


def test_every_rejected_payload_is_listed(spark, odd_dir):
    expected = defaultdict(list)
    for r in read_table(spark, odd_dir, "ride_messages").collect():
        code, at = bf.error_code(r.value, r.ts), bf.utc_micros(r.publish_time)
        if code:
            expected[(_floor(at, HOUR), code, r.value)].append((at, r.message_id))
    got = {(bf.utc_micros(r.hour), r.error_code, r.input_data):
           (r.row_count, r.messages, bf.utc_micros(r.first_seen), bf.utc_micros(r.last_seen))
           for r in message_jobs.error_payload_samples(spark, odd_dir).collect()}
    assert got == {k: (len(v), len({i for _, i in v}), min(v)[0], max(v)[0]) for k, v in expected.items()}


def test_redelivery_report(spark, odd_dir):
    rows = read_table(spark, odd_dir, "ride_messages").collect()
    ids_by_pair = defaultdict(set)
    for r in rows:
        ids_by_pair[(r.value, r.ts)].add(r.message_id)
    hours = defaultdict(lambda: [0, set(), set()])
    for r in rows:
        h = hours[_floor(bf.utc_micros(r.publish_time), HOUR)]
        h[0] += 1
        h[1].add(r.message_id)
        if len(ids_by_pair[(r.value, r.ts)]) > 1:
            h[2].add(r.message_id)
    expected = {k: (v[0], len(v[1]), v[0] - len(v[1]), len(v[2])) for k, v in hours.items()}
    got = {bf.utc_micros(r.hour): (r.row_count, r.messages, r.redelivered_rows, r.retried_messages)
           for r in message_jobs.redelivery_report(spark, odd_dir).collect()}
    assert got == expected


def test_clock_skew_once_per_message(spark, odd_dir):
    got = message_jobs.clock_skew_report(spark, odd_dir).collect()
    assert len({r.message_id for r in got}) == len(got)
    for r in got:
        assert r.skew_ms == (bf.utc_micros(r.event_time) - bf.utc_micros(r.payload_time)) // 1000 != 0


def test_parse_instant(spark, small_dir):
    rows = {r.message_id: r for r in read_table(spark, small_dir, "ride_messages").collect()}
    got = message_jobs.parse_instant(spark, small_dir).collect()
    expected_ids = Counter()
    for mid, r in rows.items():
        try:
            doc = bf.parse_strict(r.value)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("timestamp"), str):
            expected_ids[mid] += 1
    counts = Counter(r.message_id for r in read_table(spark, small_dir, "ride_messages").collect())
    assert Counter(r.message_id for r in got) == Counter({m: counts[m] for m in expected_ids})
    for r in got:
        assert bf.utc_micros(r.instant) == bf.iso_instant_micros(r.timestamp_text)
        assert r.minute_of_hour == (None if r.instant is None else r.instant.minute)


def test_active_rides_estimate_within_bound(spark, medium_dir):
    exact = defaultdict(set)
    rows = Counter()
    for r in read_table(spark, medium_dir, "ride_points").collect():
        hour = _floor(bf.utc_micros(r.ts), HOUR)
        exact[hour].add(r.ride_id)
        rows[hour] += 1
    for r in session_jobs.approx_active_rides_per_hour(spark, medium_dir).collect():
        n = len(exact[bf.utc_micros(r.hour)])
        assert abs(r.rides_estimate - n) <= (1 if n < 20 else 0.05 * n)
        assert r.exact_rows == rows[bf.utc_micros(r.hour)]


def test_duration_quantiles_within_rank_error(spark, medium_dir):
    durations = defaultdict(list)
    for r in session_jobs.session_summary(spark, medium_dir).collect():
        durations[bf.utc_micros(r.window_start) // HOUR].append(
            (bf.utc_micros(r.end_timestamp) - bf.utc_micros(r.begin_timestamp)) / 1e6)
    for r in session_jobs.approx_duration_quantiles(spark, medium_dir).collect():
        values = sorted(durations[bf.utc_micros(r.hour) // HOUR])
        n = len(values)
        assert r.sessions == n

        def exact(q):
            q = min(max(q, 1 / n), 1.0)
            return values[math.ceil(q * n) - 1]

        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert exact(q - 0.01) <= got <= exact(q + 0.01) and got in values


def test_arrival_profile_and_dropped_rows(spark, odd_dir):
    points = read_table(spark, odd_dir, "ride_points").collect()
    batch_max = defaultdict(lambda: None)
    for r in points:
        b = _floor(bf.utc_micros(r.publish_time), MINUTE)
        t = bf.utc_micros(r.ts)
        batch_max[b] = t if batch_max[b] is None else max(batch_max[b], t)
    marks, running = {}, None
    for b in sorted(batch_max):
        marks[b] = running
        running = batch_max[b] if running is None else max(running, batch_max[b])
    profile, dropped = defaultdict(lambda: [0, 0, 0]), Counter()
    for r in points:
        t, w = bf.utc_micros(r.ts), marks[_floor(bf.utc_micros(r.publish_time), MINUTE)]
        state = 0 if w is None or w < t + 30_000_000 else (1 if w < t + 40_000_000 else 2)
        profile[_floor(t, HOUR)][state] += 1
        if state == 2:
            dropped[(r.ride_id, r.point_idx, t, w)] += 1
    got = {bf.utc_micros(r.hour): [r.open_rows, r.late_rows, r.expired_rows]
           for r in revision_jobs.arrival_lateness_profile(spark, odd_dir).collect()}
    assert got == dict(profile)
    got_dropped = Counter((r.ride_id, r.point_idx, bf.utc_micros(r.ts), bf.utc_micros(r.watermark))
                          for r in revision_jobs.allowed_lateness(spark, odd_dir).collect())
    assert got_dropped == dropped


def test_unfinished_rides(spark, medium_dir):
    rank = {"EARLY": 0, "ON_TIME": 1, "LATE": 2}
    best = {}
    for r in read_table(spark, medium_dir, "session_store").collect():
        key = (r.count_events, r.end_timestamp, rank.get(r.trigger_info, -1), r.window_id, r.end_status)
        if r.session_id not in best or key > best[r.session_id][0]:
            best[r.session_id] = (key, r)
    expected = {sid: (r.shard, r.end_status, r.count_events, r.end_timestamp)
                for sid, (_, r) in best.items() if r.end_status != "dropoff"}
    got = {r.session_id: (r.shard, r.end_status, r.count_events, r.end_timestamp)
           for r in table_jobs.unfinished_rides(spark, medium_dir).collect()}
    assert got == expected


def test_routes_and_destinations(spark, small_dir):
    for r in table_jobs.route_by_key(spark, small_dir).collect():
        first = r.session_id[:1]
        shard = first.lower() if first.isascii() and first.isalnum() else "_"
        assert (r.shard, r.table_name) == (shard, f"sessions_{shard}")
    for r in table_jobs.destination_name(spark, small_dir).collect():
        assert r.destination.startswith("rides.sessions_") and len(r.destination) == len("rides.sessions_") + 1
