"""Versioned upserts, routed tables, retention and the revision log, against plain-Python results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from sessionstream.operators import upsert
from sessionstream.plans import tables as table_jobs
from sessionstream.schemas import SESSION_COLUMNS, SESSION_TABLE_COLUMNS
from sessionstream.sinks.tables import ErrorTable, RevisionLog, SessionTables
from sessionstream.sources import read_table

RANK = {"EARLY": 0, "ON_TIME": 1, "LATE": 2}


def _shard(session_id: str) -> str:
    first = session_id[:1]
    return first.lower() if first and first.isascii() and first.isalnum() else "_"


def _expected_upsert(store_rows, change_rows):
    best, stored_day, first_arrival = {}, {}, {}
    for r in store_rows:
        key = (r.count_events, r.end_timestamp, RANK.get(r.trigger_info, -1), r.window_id, 0, -1, r.end_status)
        if r.session_id not in best or key > best[r.session_id][0]:
            best[r.session_id] = (key, r)
        stored_day[r.session_id] = min(stored_day.get(r.session_id, r.ingest_date), r.ingest_date)
    for r in change_rows:
        key = (r.count_events, r.end_timestamp, RANK.get(r.trigger_info, -1), r.window_id, 1, r.change_seq, r.end_status)
        if r.session_id not in best or key > best[r.session_id][0]:
            best[r.session_id] = (key, r)
        first_arrival[r.session_id] = min(first_arrival.get(r.session_id, r.arrival_time), r.arrival_time)
    out = []
    for sid, (_, r) in best.items():
        day = stored_day.get(sid) or first_arrival[sid].date()
        out.append(tuple(getattr(r, c) for c in SESSION_COLUMNS) + (_shard(sid), day))
    return out


def test_latest_by_version_ignores_replays_and_order(spark, medium_dir):
    changes = read_table(spark, medium_dir, "session_changes")
    once = upsert.latest_by_version(changes).select(*SESSION_COLUMNS, "change_seq").collect()
    shuffled = changes.unionByName(changes.sample(fraction=0.5, seed=3)).orderBy(F.rand(11))
    again = upsert.latest_by_version(shuffled).select(*SESSION_COLUMNS, "change_seq").collect()
    assert Counter(map(tuple, once)) == Counter(map(tuple, again))
    assert len(once) == changes.select("session_id").distinct().count()


def test_merge_versions_matches_brute_force(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        store = read_table(spark, folder, "session_store")
        changes = read_table(spark, folder, "session_changes")
        got = upsert.merge_versions(store, changes).collect()
        assert_same_rows([tuple(r) for r in got], _expected_upsert(store.collect(), changes.collect()))


def test_table_upsert_rewrites_partitions_correctly(spark, small_dir):
    store = read_table(spark, small_dir, "session_store")
    changes = read_table(spark, small_dir, "session_changes")
    database, folder = table_jobs.new_database(spark, "test_upsert")
    tables = table_jobs.load_session_tables(spark, store, database)
    first_day = {r.session_id: r.day for r in store.groupBy("session_id").agg(F.min("ingest_date").alias("day")).collect()}
    tables.upsert(changes)
    expected = upsert.merge_versions(store, changes).collect()
    assert_same_rows([tuple(r) for r in tables.read().select(*SESSION_TABLE_COLUMNS).collect()],
                     [tuple(r) for r in expected])
    # Replaying the same revisions changes nothing.
    tables.upsert(changes.orderBy(F.rand(5)))
    assert_same_rows([tuple(r) for r in tables.read().select(*SESSION_TABLE_COLUMNS).collect()],
                     [tuple(r) for r in expected])
    # Stored rows never move out of the day partition of their first insert.
    moved = [r for r in tables.read().collect() if r.session_id in first_day and r.ingest_date != first_day[r.session_id]]
    assert not moved
    views = tables.refresh_shard_views()
    assert all(spark.table(v).where(F.col("shard") != v.rsplit(".sessions_", 1)[-1]).count() == 0 for v in views[:3])


def test_rebuild_from_log_is_idempotent(spark, small_dir):
    changes = read_table(spark, small_dir, "session_changes")
    database, folder = table_jobs.new_database(spark, "test_rebuild")
    tables = SessionTables(spark, database).create_if_needed()
    log = RevisionLog(spark, f"{folder}/log")
    log.write(changes, 0)
    log.write(changes.limit(50), 1)
    log.rebuild(tables)
    first = tables.read().collect()
    log.rebuild(tables)
    assert Counter(map(tuple, first)) == Counter(map(tuple, tables.read().collect()))
    assert len(first) == changes.select("session_id").distinct().count()


def test_expire_drops_whole_old_days(spark, small_dir):
    store = read_table(spark, small_dir, "session_store")
    database, _ = table_jobs.new_database(spark, "test_expire")
    tables = table_jobs.load_session_tables(spark, store, database)
    tables.expire(dt.date(2026, 3, 9), 365)
    kept = tables.read().select(*SESSION_TABLE_COLUMNS).collect()
    expected = store.where(F.col("ingest_date") > F.lit(dt.date(2025, 3, 9))).collect()
    assert_same_rows([tuple(r) for r in kept], [tuple(r) for r in expected])


def test_error_table_appends_without_rewriting(spark, small_dir):
    errors_in = read_table(spark, small_dir, "parse_error_log")
    database, _ = table_jobs.new_database(spark, "test_errors")
    table = ErrorTable(spark, database).create_if_needed()
    table.append(errors_in, load_id="existing")
    table.append(errors_in.limit(3), load_id="batch-1")
    table.append(errors_in.limit(3), load_id="batch-1")
    table.append(errors_in.limit(0), load_id="batch-2")
    assert table.read().count() == errors_in.count() + 3


def test_stale_report_matches_brute_force(spark, medium_dir):
    store = read_table(spark, medium_dir, "session_store").collect()
    changes = read_table(spark, medium_dir, "session_changes")
    got = {r.change_seq: (r.best_before, r.stale) for r in upsert.stale_changes(
        read_table(spark, medium_dir, "session_store"), changes, seq_bucket_width=8).collect()}
    stored = {}
    for r in store:
        stored[r.session_id] = max(stored.get(r.session_id, r.count_events), r.count_events)
    deliveries = {r.change_seq: r for r in changes.collect()}
    expected = {}
    for seq, r in deliveries.items():
        earlier = [d.count_events for s, d in deliveries.items() if d.session_id == r.session_id and s < seq]
        candidates = earlier + ([stored[r.session_id]] if r.session_id in stored else [])
        best = max(candidates) if candidates else None
        expected[seq] = (best, best is not None and r.count_events < best)
    assert got == expected


def test_ingest_partitions_keep_first_day(spark, medium_dir):
    store = read_table(spark, medium_dir, "session_store")
    changes = read_table(spark, medium_dir, "session_changes")
    got = {r.session_id: (r.shard, r.ingest_date) for r in upsert.ingest_partitions(store, changes).collect()}
    merged = {r.session_id: (r.shard, r.ingest_date) for r in upsert.merge_versions(store, changes).collect()}
    assert all(merged[k] == v for k, v in got.items())


def test_upserted_tables_have_one_row_per_id_where_stored_ids_repeat(spark, odd_dir):
    store = read_table(spark, odd_dir, "session_store")
    changes = read_table(spark, odd_dir, "session_changes")
    got = [tuple(r) for r in table_jobs.upsert_sessions(spark, odd_dir).collect()]
    assert_same_rows(got, _expected_upsert(store.collect(), changes.collect()))


def _stored(tables):
    return [tuple(r) for r in tables.read().select(*SESSION_TABLE_COLUMNS).collect()]


def test_an_upsert_that_breaks_off_leaves_the_old_rows(spark, odd_dir, monkeypatch):
    store, changes = read_table(spark, odd_dir, "session_store"), read_table(spark, odd_dir, "session_changes")
    database, _ = table_jobs.new_database(spark, "test_broken")
    tables = table_jobs.load_session_tables(spark, store, database)
    before = tables.live_folders()

    def crash(folders):
        raise RuntimeError("made-up crash after the new rows are written")

    batch = changes.unionByName(upsert.repairs(store))
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(tables, "_switch", crash)
        tables.upsert(batch, all_shards=True)
    left = tables._folders() - before
    assert left
    assert_same_rows(_stored(tables), [tuple(r) for r in store.select(*SESSION_TABLE_COLUMNS).collect()])
    open_reader = tables.read()
    tables.upsert(batch, all_shards=True)
    assert_same_rows(_stored(tables), _expected_upsert(store.collect(), changes.collect()))
    assert not left & tables._folders()
    # A reader that began before the switch still finds all its rows.
    assert open_reader.count() == store.count()
    # Nothing changes when the batch comes again: no folder is written.
    after = tables.live_folders()
    assert tables.upsert(batch).count() == 0
    assert tables.live_folders() == after


def test_upsert_reports_what_it_changed(spark):
    at = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)

    def revision(seq, ride, count, status, trigger="ON_TIME"):
        return (seq, ride, at, at + dt.timedelta(seconds=count), count, "pickup", status, "w", trigger, at)

    columns = ["change_seq", *SESSION_COLUMNS, "arrival_time"]
    schema = ", ".join(f"{c} {t}" for c, t in zip(columns, ["long", "string", "timestamp", "timestamp", "int"] + ["string"] * 4 + ["timestamp"]))
    database, _ = table_jobs.new_database(spark, "test_report")
    tables = SessionTables(spark, database).create_if_needed()
    first = [revision(1, "grows", 2, "enroute"), revision(2, "stale", 5, "dropoff"), revision(3, "label", 1, "pickup", "EARLY")]
    assert tables.upsert(spark.createDataFrame(first, schema)).where("previous IS NULL").count() == 3
    second = [revision(4, "grows", 4, "dropoff"), revision(5, "stale", 3, "enroute"), revision(6, "label", 1, "pickup"), revision(7, "new", 3, "pickup")]
    changed = tables.upsert(spark.createDataFrame(second, schema))
    assert {r.session_id for r in changed.collect()} == {"grows", "label", "new"}
    assert {tuple(r) for r in upsert.corrected_rides(changed).collect()} == {
        ("grows", 2, 4, 2, "enroute", "dropoff"), ("new", None, 3, 3, None, "pickup")}


def test_compacted_log_keeps_every_row_once(spark, odd_dir):
    changes = read_table(spark, odd_dir, "session_changes").withColumn("part", F.abs(F.hash("session_id")) % 4).persist()
    _, folder = table_jobs.new_database(spark, "test_compact")
    log = RevisionLog(spark, f"{folder}/log")
    parts = [changes.where(F.col("part") == i).drop("part") for i in range(4)]
    for batch_id in (0, 1, 2):
        log.write(parts[batch_id], batch_id)
    assert log.compact() == 2 == log.compact()
    log.write(parts[1], 1)
    log.write(parts[3], 3)
    rows = Counter(map(tuple, changes.drop("part").collect()))
    assert Counter(map(tuple, log.read().collect())) == rows
    assert log.compact() == 3
    assert Counter(map(tuple, log.read().collect())) == rows
    # The batches' own folders are there, but no longer read.
    assert log.read().select(F.input_file_name()).distinct().count() == 2


def test_compacted_error_table_keeps_every_row_once(spark, odd_dir, monkeypatch):
    rows = read_table(spark, odd_dir, "parse_error_log")
    database, _ = table_jobs.new_database(spark, "test_compact_errors")
    table = ErrorTable(spark, database).create_if_needed()
    for load in "ab":
        table.append(rows, load_id=load)
    twice = Counter(map(tuple, rows.unionByName(rows).collect()))
    # A made-up crash between the merged rows and their record.
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("crash")))
        table.compact()
    assert Counter(map(tuple, table.read().collect())) == twice
    assert (table.compact(), table.compact()) == (2, 0)
    table.append(rows, load_id="a")
    assert Counter(map(tuple, table.read().collect())) == twice
