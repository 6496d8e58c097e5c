"""SQL for DuckDB stating what some queries return, independently of Spark.

Each statement reads the stored tables registered as views under their names.
Tests run them against the Spark results.
"""

from __future__ import annotations

# Gap sessions of ride points: a new session when ts is at least 30 s after the previous ts.
SESSIONS_CTE = """
WITH marked AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY ride_id ORDER BY ts) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY ride_id ORDER BY ts) >= INTERVAL 30 SECOND
                 THEN 1 ELSE 0 END AS new_session
  FROM ride_points
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY ride_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM marked
), summary AS (
  SELECT ride_id, min(ts) AS window_start, max(ts) + INTERVAL 30 SECOND AS window_end,
         count(*)::INTEGER AS count_events,
         min("timestamp") AS begin_timestamp, max("timestamp") AS end_timestamp,
         arg_min(ride_status, (epoch_us("timestamp"), point_idx, ride_status)) AS begin_status,
         arg_min(ride_status, (-epoch_us("timestamp"), point_idx, ride_status)) AS end_status
  FROM numbered GROUP BY ride_id, sid
)
"""

SESSION_SUMMARY_SQL = SESSIONS_CTE + """
SELECT ride_id, window_start, window_end, count_events, begin_timestamp, end_timestamp, begin_status, end_status
FROM summary
"""

SESSION_EVENT_COUNT_SQL = SESSIONS_CTE + "SELECT ride_id, window_start, count_events FROM summary"

SESSION_BEGIN_SQL = SESSIONS_CTE + "SELECT ride_id, window_start, begin_timestamp, begin_status FROM summary"

SESSION_END_SQL = SESSIONS_CTE + "SELECT ride_id, window_start, end_timestamp, end_status FROM summary"

STATUS_VALUES_SQL = """
SELECT ride_status, count(*) AS row_count, count(DISTINCT ride_id) AS rides FROM ride_points GROUP BY ride_status
"""

KEY_EVENTS_SQL = "SELECT ride_id AS session_id, point_idx, ts, ride_status FROM ride_points"

CHANGE_RECORDS_SQL = """
SELECT change_seq, session_id, 'UPSERT' AS mutation_type, lower(printf('%x', count_events)) AS version
FROM session_changes
"""

# Highest in count, end time, timing rank, window id, then change_seq.
LATEST_BY_VERSION_SQL = """
SELECT session_id, begin_timestamp, end_timestamp, count_events, begin_status, end_status, window_id,
       trigger_info, change_seq
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY session_id
      ORDER BY count_events DESC, end_timestamp DESC,
               CASE trigger_info WHEN 'EARLY' THEN 0 WHEN 'ON_TIME' THEN 1 WHEN 'LATE' THEN 2 ELSE -1 END DESC,
               window_id DESC, change_seq DESC) AS rn
  FROM session_changes)
WHERE rn = 1
"""

SESSIONS_PER_SHARD_DAY_SQL = """
SELECT shard, ingest_date, count(*) AS row_count, count(DISTINCT session_id) AS sessions,
       sum(count_events)::BIGINT AS events,
       count(*) FILTER (WHERE end_status IS DISTINCT FROM 'dropoff') AS partial_rows
FROM session_store GROUP BY shard, ingest_date
"""

ERROR_LOG_DAILY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS row_count,
       count(DISTINCT input_data) AS payloads,
       count(*) - count(DISTINCT (input_data, error_message, "timestamp")) AS repeated_rows
FROM parse_error_log GROUP BY 1
"""

EXPIRE_PARTITIONS_SQL = """
SELECT * FROM session_store WHERE ingest_date > DATE '2025-03-09'
"""


# Pauses between consecutive points of each ride (by ts), binned, per UTC hour of the later point.
PAUSE_PROFILE_SQL = """
WITH pauses AS (
  SELECT ts, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ride_id ORDER BY ts)) AS pause
  FROM ride_points
)
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour,
       CASE WHEN pause < 1000000 THEN '0-1s' WHEN pause < 10000000 THEN '1-10s'
            WHEN pause < 30000000 THEN '10-30s' WHEN pause < 300000000 THEN '30-300s' ELSE '>=300s' END AS pause_bin,
       count(*) AS pauses
FROM pauses WHERE pause IS NOT NULL GROUP BY 1, 2
"""


def duckdb_sql() -> dict[str, str]:
    return {
        "session_summary": SESSION_SUMMARY_SQL,
        "session_event_count": SESSION_EVENT_COUNT_SQL,
        "session_begin": SESSION_BEGIN_SQL,
        "session_end": SESSION_END_SQL,
        "status_values": STATUS_VALUES_SQL,
        "key_events": KEY_EVENTS_SQL,
        "change_records": CHANGE_RECORDS_SQL,
        "latest_by_version": LATEST_BY_VERSION_SQL,
        "sessions_per_shard_day": SESSIONS_PER_SHARD_DAY_SQL,
        "error_log_daily": ERROR_LOG_DAILY_SQL,
        "expire_partitions": EXPIRE_PARTITIONS_SQL,
        "pause_profile": PAUSE_PROFILE_SQL,
    }
