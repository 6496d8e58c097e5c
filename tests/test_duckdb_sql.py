"""Queries with DuckDB SQL return exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from sessionstream.plans import sessions, tables
from sessionstream.plans.oracle import duckdb_sql

JOBS = {
    "session_summary": sessions.session_summary,
    "session_event_count": sessions.session_event_count,
    "session_begin": sessions.session_begin,
    "session_end": sessions.session_end,
    "status_values": sessions.status_values,
    "key_events": sessions.key_events,
    "change_records": tables.change_records,
    "latest_by_version": tables.latest_by_version,
    "sessions_per_shard_day": tables.sessions_per_shard_day,
    "error_log_daily": tables.error_log_daily,
    "expire_partitions": tables.expire_partitions,
    "pause_profile": sessions.pause_profile,
}
TABLES = ["ride_points", "ride_messages", "session_store", "session_changes", "parse_error_log"]


def test_every_statement_has_a_job():
    assert set(duckdb_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    got = JOBS[name](spark, tables_dir)
    expected = duckdb_rows(tables_dir, duckdb_sql()[name], TABLES)
    assert_same_rows([tuple(r) for r in got.collect()], expected)
