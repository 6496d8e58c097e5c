"""Rebuild the session tables from the whole message history in one bounded run.

Every message is treated as on time: nothing is late or dropped. Sessions use
the message event time (``ts``) as window clock and the payload time for begin
and end; the one-row-per-ride table keeps each ride's session with the most
events, then the later end, then the larger window id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionstream.config import checkpointed
from sessionstream.operators import sessions, upsert, validate
from sessionstream.plans.tables import new_database
from sessionstream.schemas import SESSION_COLUMNS, SESSION_TABLE_COLUMNS, TRIGGER_ON_TIME
from sessionstream.sinks.tables import ErrorTable, SessionTables
from sessionstream.sources import read_table, spread

GAP_SECONDS = 30


def history_revisions(events: DataFrame, run_date: dt.date, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """The largest session of each ride in a history of typed events, as revisions that arrive on ``run_date``."""
    summaries = sessions.session_summaries(
        events,
        key="ride_id",
        window_time="event_time",
        payload_time="timestamp",
        order="point_idx",
        status="ride_status",
        gap_seconds=gap_seconds,
    )
    kept = sessions.keep_one_per_key(sessions.session_records(summaries, trigger=TRIGGER_ON_TIME), key="session_id")
    arrival = F.lit(dt.datetime.combine(run_date, dt.time(), dt.timezone.utc))
    return kept.select(F.lit(0).cast("bigint").alias("change_seq"), *SESSION_COLUMNS, arrival.alias("arrival_time"))


def backfill_tables(
    messages: DataFrame,
    tables: SessionTables,
    errors: ErrorTable,
    run_date: dt.date,
    gap_seconds: float = GAP_SECONDS,
) -> None:
    """Write error rows for invalid messages, and upsert session rows: a stored higher version stays."""
    errors.append(validate.error_records(messages), load_id=f"backfill-{run_date.isoformat()}")
    tables.upsert(history_revisions(validate.typed_events(messages), run_date, gap_seconds))


def correct_from_history(messages: DataFrame, tables: SessionTables, run_date: dt.date) -> DataFrame:
    """Upsert the sessions of the whole message history, and say which rides that changed.

    A stream drops events that come too late; the history has them. Stored sessions with as many
    events or more stay, so correcting again changes nothing.
    """
    return upsert.corrected_rides(tables.upsert(history_revisions(validate.typed_events(messages), run_date)))


def ride_sessions_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rows and one-row-per-ride session tables from all messages, written to a new database."""
    database, _ = new_database(spark, "backfill")
    tables = SessionTables(spark, database).create_if_needed()
    errors = ErrorTable(spark, database).create_if_needed()
    today = dt.datetime.now(dt.timezone.utc).date()
    backfill_tables(spread(read_table(spark, tables_dir, "ride_messages")), tables, errors, today)
    tables.refresh_shard_views()
    return tables.read().select(*SESSION_TABLE_COLUMNS)


def ride_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table of the whole message history: places, duration, final meter reading and passengers.

    A ride that pauses for 30 s or longer gives several trips. Payloads are parsed once.
    """
    messages = spread(read_table(spark, tables_dir, "ride_messages"))
    return sessions.trips(checkpointed(validate.typed_events(messages)), gap_seconds=GAP_SECONDS)
