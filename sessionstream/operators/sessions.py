"""Gap-based sessions on bounded data.

A session of a key is a maximal run of its events, ordered by the window clock,
in which each event is less than ``gap`` after the previous one. Its window is
``[first time, last time + gap)``: events exactly one gap apart start a new
session, events 29.999 s apart or at equal times do not.

Begin and end come from a second clock, the payload time. Ties use a stable
rule that does not depend on arrival order: the begin status is that of the
event least in ``(payload time, order, status)``; the end status that of the
event with the greatest payload time, then the least order, then the least
status. Statuses compare as binary text. Every event counts, copies included.

Plan, built to survive one key holding a third of all rows:

1. Collapse events with equal ``(key, time)``. They always share a session, and
   the aggregate combines map-side, so copies never travel as rows.
2. Cut each key's timeline into fixed buckets (default 60 s) and find the
   islands inside each ``(key, bucket)`` with a window function. One task
   sees at most one bucket of one key, whatever the data volume.
3. Chain the islands ("pieces") of each key in time order. A key has at most
   ``span / bucket * (bucket / gap + 1)`` pieces, so this step is bounded by
   the time span, not by the number of events.

All summary values are mergeable (count, min/max, min of ordered structs), so
every step uses built-in aggregates and stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionstream.functions.time import format_window_id, seconds_between
from sessionstream.schemas import TERMINAL_STATUS, TRIGGER_ON_TIME

DEFAULT_GAP_SECONDS = 30
DEFAULT_BUCKET_SECONDS = 60
MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_gap(gap_seconds: float) -> int:
    if gap_seconds <= 0:
        raise ValueError("the session gap must be positive")
    return int(round(gap_seconds * MICROS))


def summary_inputs(
    df: DataFrame,
    key: Column | str = "ride_id",
    window_time: Column | str = "ts",
    payload_time: Column | str = "timestamp",
    order: Column | str = "point_idx",
    status: Column | str = "ride_status",
) -> DataFrame:
    """Narrow an event frame to what session summaries need (internal column names).

    ``_first`` and ``_last`` are ordered structs whose minimum picks the begin
    and end event by the tie rules above.
    """
    pt = F.unix_micros(_col(payload_time))
    return df.select(
        _col(key).alias("_key"),
        F.unix_micros(_col(window_time)).alias("_t"),
        F.struct(pt.alias("t"), _col(order).alias("o"), _col(status).alias("s")).alias("_first"),
        F.struct((-pt).alias("t"), _col(order).alias("o"), _col(status).alias("s")).alias("_last"),
    ).where(F.col("_t").isNotNull())


def islands(inputs: DataFrame, group_cols: list[str], gap_us: int) -> DataFrame:
    """Maximal runs of ``_t`` per group in which consecutive times are less than the gap apart.

    Returns one row per run: group columns, ``_piece`` (run number in the
    group), ``_start``/``_stop`` (first and last time), ``_n`` (events) and the
    least ``_first``/``_last`` structs.
    """
    collapsed = inputs.groupBy(*group_cols, "_t").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_first").alias("_first"), F.min("_last").alias("_last")
    )
    w = Window.partitionBy(*group_cols).orderBy("_t")
    previous = F.lag("_t").over(w)
    starts = collapsed.withColumn("_new", (previous.isNull() | (F.col("_t") - previous >= gap_us)).cast("int"))
    numbered = starts.withColumn(
        "_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*group_cols, "_piece").agg(
        F.min("_t").alias("_start"),
        F.max("_t").alias("_stop"),
        F.sum("_n").alias("_n"),
        F.min("_first").alias("_first"),
        F.min("_last").alias("_last"),
    )


def session_pieces(inputs: DataFrame, gap_seconds: float, bucket_seconds: float) -> DataFrame:
    """Per-bucket islands, each labelled with its key's session (``_sid``) and session bounds."""
    gap_us = _check_gap(gap_seconds)
    bucket_us = int(round(bucket_seconds * MICROS))
    bucketed = inputs.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_us)))
    pieces = islands(bucketed, ["_key", "_bucket"], gap_us)
    w = Window.partitionBy("_key").orderBy("_start", "_bucket")
    previous_stop = F.lag("_stop").over(w)
    chained = pieces.withColumn(
        "_new", (previous_stop.isNull() | (F.col("_start") - previous_stop >= gap_us)).cast("int")
    ).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_session = Window.partitionBy("_key", "_sid")
    return chained.withColumn("_window_start", F.min("_start").over(per_session)).withColumn(
        "_window_stop", F.max("_stop").over(per_session)
    )


def _summaries_from_pieces(pieces: DataFrame, gap_us: int, key_name: str) -> DataFrame:
    sessions = pieces.groupBy("_key", "_sid").agg(
        F.min("_start").alias("_start"),
        F.max("_stop").alias("_stop"),
        F.sum("_n").alias("_n"),
        F.min("_first").alias("_first"),
        F.min("_last").alias("_last"),
    )
    return sessions.select(
        F.col("_key").alias(key_name),
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_stop") + F.lit(gap_us)).alias("window_end"),
        F.col("_n").cast("int").alias("count_events"),
        F.timestamp_micros("_first.t").alias("begin_timestamp"),
        F.timestamp_micros(-F.col("_last.t")).alias("end_timestamp"),
        F.col("_first.s").alias("begin_status"),
        F.col("_last.s").alias("end_status"),
    )


def session_summaries(
    df: DataFrame,
    key: str = "ride_id",
    window_time: str = "ts",
    payload_time: str = "timestamp",
    order: str = "point_idx",
    status: str = "ride_status",
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per session: key, window bounds, event count, begin/end times and statuses."""
    gap_us = _check_gap(gap_seconds)
    inputs = summary_inputs(df, key, window_time, payload_time, order, status)
    return _summaries_from_pieces(session_pieces(inputs, gap_seconds, bucket_seconds), gap_us, key)


def assign_session_windows(
    df: DataFrame,
    key: str = "ride_id",
    window_time: str = "ts",
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every event with the ``window_start``/``window_end`` of the session it belongs to.

    Events join the pieces of their own ``(key, bucket)``; a bucket holds at
    most ``bucket / gap + 1`` pieces, so the join fans out only that far and a
    hot key is spread over its buckets.
    """
    gap_us = _check_gap(gap_seconds)
    bucket_us = int(round(bucket_seconds * MICROS))
    inputs = df.select(
        F.col(key).alias("_key"),
        F.unix_micros(F.col(window_time)).alias("_t"),
        F.struct(F.lit(0).alias("t"), F.lit(0).alias("o"), F.lit("").alias("s")).alias("_first"),
        F.struct(F.lit(0).alias("t"), F.lit(0).alias("o"), F.lit("").alias("s")).alias("_last"),
    ).where(F.col("_t").isNotNull())
    pieces = session_pieces(inputs, gap_seconds, bucket_seconds).select(
        F.col("_key").alias("_p_key"),
        F.col("_bucket").alias("_p_bucket"),
        F.col("_start").alias("_p_start"),
        F.col("_stop").alias("_p_stop"),
        "_window_start",
        "_window_stop",
    )
    events = df.withColumn("_e_t", F.unix_micros(F.col(window_time))).withColumn(
        "_e_bucket", F.floor(F.col("_e_t") / F.lit(bucket_us))
    )
    joined = events.join(
        pieces,
        (events[key] == pieces["_p_key"])
        & (events["_e_bucket"] == pieces["_p_bucket"])
        & events["_e_t"].between(pieces["_p_start"], pieces["_p_stop"]),
        "inner",
    )
    return joined.withColumn("window_start", F.timestamp_micros("_window_start")).withColumn(
        "window_end", F.timestamp_micros(F.col("_window_stop") + F.lit(gap_us))
    ).drop("_e_t", "_e_bucket", "_p_key", "_p_bucket", "_p_start", "_p_stop", "_window_start", "_window_stop")


def session_records(summaries: DataFrame, key: str = "ride_id", trigger: str = TRIGGER_ON_TIME) -> DataFrame:
    """Render summaries as the eight-column session record (final rows are on time)."""
    return summaries.select(
        F.col(key).alias("session_id"),
        "begin_timestamp",
        "end_timestamp",
        F.col("count_events").cast("int").alias("count_events"),
        "begin_status",
        "end_status",
        format_window_id("window_start", "window_end").alias("window_id"),
        F.lit(trigger).alias("trigger_info"),
    )


def session_duration(records: DataFrame) -> DataFrame:
    """Trip length in seconds from the first to the last payload time of each session."""
    return records.select(
        "session_id", "window_id", seconds_between("begin_timestamp", "end_timestamp").alias("duration_seconds")
    )


def is_partial(end_status: Column | str, terminal_status: str = TERMINAL_STATUS) -> Column:
    """A session is partial until its end status is exactly the terminal status."""
    return ~F.coalesce(_col(end_status) == F.lit(terminal_status), F.lit(False))


def partial_sessions(records: DataFrame, terminal_status: str = TERMINAL_STATUS) -> DataFrame:
    return records.select(
        "session_id", "window_id", "end_status", is_partial("end_status", terminal_status).alias("is_partial")
    )


def keep_one_per_key(records: DataFrame, key: str = "session_id") -> DataFrame:
    """The session a one-row-per-key table keeps: most events, then later end, then larger window id."""
    best = F.max(
        F.struct(
            F.col("count_events").alias("count_events"),
            F.col("end_timestamp").alias("end_timestamp"),
            F.col("window_id").alias("window_id"),
            F.struct(*[F.col(c) for c in records.columns if c != key]).alias("row"),
        )
    ).alias("_best")
    return records.groupBy(key).agg(best).select(key, "_best.row.*")


def split_rides(records: DataFrame) -> DataFrame:
    """Rides cut into several sessions by long pauses, and the events a one-row table loses."""
    per_ride = records.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("count_events").cast("bigint")).alias("_all_events"),
        F.max(F.struct("count_events", "end_timestamp", "window_id", "end_status")).alias("_kept"),
    )
    return per_ride.where(F.col("sessions") >= 2).select(
        F.col("session_id").alias("ride_id"),
        "sessions",
        F.col("_kept.window_id").alias("kept_window_id"),
        F.col("_kept.count_events").cast("bigint").alias("kept_count"),
        (F.col("_all_events") - F.col("_kept.count_events")).alias("lost_events"),
        F.col("_kept.end_status").alias("kept_end_status"),
    )


def merge_session_summaries(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial summaries into whole ones.

    Empty partials (count 0) are skipped, counts add, and the outer endpoints win
    with their statuses: begin from the partial least in ``(begin time, begin
    order, begin status)``, end from the partial with the greatest end time,
    then least order, then least status. The result does not depend on how the
    events were split into partials.
    """
    useful = partials.where(F.col("count_events") > 0)
    merged = useful.groupBy(*keys).agg(
        F.sum("count_events").alias("_n"),
        F.min(F.struct("begin_timestamp", "begin_order", "begin_status")).alias("_first"),
        F.min(
            F.struct(
                (-F.unix_micros("end_timestamp")).alias("t"),
                F.col("end_order").alias("o"),
                F.col("end_status").alias("s"),
            )
        ).alias("_last"),
    )
    return merged.select(
        *keys,
        F.col("_n").cast("int").alias("count_events"),
        F.col("_first.begin_timestamp").alias("begin_timestamp"),
        F.timestamp_micros(-F.col("_last.t")).alias("end_timestamp"),
        F.col("_first.begin_status").alias("begin_status"),
        F.col("_last.s").alias("end_status"),
    )


def trips(
    events: DataFrame,
    key: str = "ride_id",
    window_time: str = "event_time",
    gap_seconds: float = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """One row per session with where it began and ended, how long it took, and what the meter said.

    The begin and end rows are those with the smallest and the largest payload time. Of several,
    the one with the smallest other values counts, so copies and input order change nothing. Each
    session is reduced where its rows are read, so a ride with very many rows moves as few ones.
    ``events`` are typed ride events, read twice; rows without event time belong to no trip.
    """
    others = ["point_idx", "ride_status", "latitude", "longitude", "meter_reading", "passenger_count"]
    at = F.unix_micros("timestamp")
    ends = (
        assign_session_windows(events, key, window_time, gap_seconds)
        .groupBy(F.col(key).alias("session_id"), "window_start", "window_end")
        .agg(
            F.min(F.struct(at.alias("at"), *others)).alias("begin"),
            F.min(F.struct((-at).alias("at"), *others)).alias("end"),
        )
    )
    return ends.select(
        "session_id",
        format_window_id("window_start", "window_end").alias("window_id"),
        F.timestamp_micros("begin.at").alias("begin_timestamp"),
        F.timestamp_micros(-F.col("end.at")).alias("end_timestamp"),
        ((-F.col("end.at") - F.col("begin.at")) / MICROS).alias("duration_seconds"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("begin", "end") for c in ("latitude", "longitude")],
        "end.meter_reading",
        "end.passenger_count",
        *[F.col(f"{side}.ride_status").alias(f"{side}_status") for side in ("begin", "end")],
    )
