"""Jobs over typed ride points (``ride_points``): bounded sessions and their reports.

Bounded jobs treat every point as on time: sessions are the gap sessions of all
points, gap 30 s on the ``ts`` window clock, per exact ``ride_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionstream.functions.time import format_window_id
from sessionstream.operators import fleet, monitoring, sessions
from sessionstream.sources import read_table

GAP_SECONDS = 30


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_points")


def _summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_summaries(_points(spark, tables_dir), gap_seconds=GAP_SECONDS)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_records(_summaries(spark, tables_dir))


def key_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point keyed by its exact ride id, the session key."""
    p = _points(spark, tables_dir)
    return p.select(F.col("ride_id").alias("session_id"), "point_idx", "ts", "ride_status")


def format_window_id_of_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's own window ``[ts, ts + gap)`` rendered as a window id."""
    p = _points(spark, tables_dir)
    own_end = F.timestamp_micros(F.unix_micros("ts") + F.lit(GAP_SECONDS * 1_000_000))
    return p.select("ride_id", "ts", format_window_id("ts", own_end).alias("own_window_id"))


def session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with the session window it belongs to."""
    assigned = sessions.assign_session_windows(_points(spark, tables_dir), gap_seconds=GAP_SECONDS)
    return assigned.select("ride_id", "point_idx", "ts", "window_start", "window_end")


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summaries(spark, tables_dir).select(
        "ride_id",
        "window_start",
        "window_end",
        "count_events",
        "begin_timestamp",
        "end_timestamp",
        "begin_status",
        "end_status",
    )


def session_begin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summaries(spark, tables_dir).select("ride_id", "window_start", "begin_timestamp", "begin_status")


def session_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summaries(spark, tables_dir).select("ride_id", "window_start", "end_timestamp", "end_status")


def session_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summaries(spark, tables_dir).select("ride_id", "window_start", "count_events")


def session_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir)


def session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_duration(_records(spark, tables_dir))


def partial_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.partial_sessions(_records(spark, tables_dir))


def split_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.split_rides(_records(spark, tables_dir))


def status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.status_values(_points(spark, tables_dir))


def approx_active_rides_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_active_rides_per_hour(_points(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _summaries(spark, tables_dir)
    durations = s.select(
        "window_start",
        ((F.unix_millis("end_timestamp") - F.unix_millis("begin_timestamp")) / F.lit(1000.0)).alias(
            "duration_seconds"
        ),
    )
    return monitoring.approx_duration_quantiles(durations)


def pause_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pauses between consecutive points of each ride per UTC hour, binned around the 30 s gap."""
    return monitoring.pause_profile(_points(spark, tables_dir), gap_seconds=GAP_SECONDS)


def open_rides_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides under way in each minute, and the most at one instant, to see the load on the fleet and its peaks."""
    return fleet.open_rides_by_minute(_summaries(spark, tables_dir))


def trip_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far and how fast each trip went."""
    return fleet.trip_distances(_points(spark, tables_dir), gap_seconds=GAP_SECONDS)
