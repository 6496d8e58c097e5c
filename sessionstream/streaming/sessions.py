"""Sessions on streams: early, on-time and late revisions with keyed state.

Spark's streaming ``session_window`` cannot emit early revisions (it refuses
update mode) and merges events exactly one gap apart, so revisions come from
``applyInPandasWithState`` running the per-key state machine of
:mod:`sessionstream.operators.session_state`.

Watermark. The stream declares a watermark delay of ``gap + lateness`` on the
window clock, so Spark's watermark plus that delay is ``W``, the largest event
time of earlier micro-batches. Spark then drops rows with ``t + gap +
lateness < W`` before they reach the state function, which drops the rest of
the expired rows (``= W``) itself. Rows behind the watermark whose session is
still open are kept.

State per key is only its live sessions (a few numbers each), evicted once the
watermark passes their window end plus the allowed lateness. One event-time
timer per key fires on-time rows and evictions for keys without new data.

An idle stream never moves the watermark. A bounded replay ends with an
end-of-input marker row whose time lies beyond all data: the following
micro-batch fires every pending on-time row and final row, and marker rows
themselves never enter a session.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from sessionstream.functions.time import format_window_id
from sessionstream.operators.session_state import KeyTimeline, LiveSession, Revision, merge_pieces, pieces_from_rows
from sessionstream.operators.sessions import MICROS

KIND_REVISION = "revision"
KIND_FINAL = "final"

SESSIONS_SCHEMA = (
    "starts array<bigint>, stops array<bigint>, counts array<bigint>, "
    "first_t array<bigint>, first_o array<int>, first_s array<string>, "
    "last_t array<bigint>, last_o array<int>, last_s array<string>, triggers array<string>, "
    "late_due array<bigint>"
)
STATE_SCHEMA = f"{SESSIONS_SCHEMA}, next_seq bigint"
# Stands for "no LATE row held back" in the state arrays.
NOT_DUE = -(2**62)
OUTPUT_SCHEMA = (
    "session_id string, _start bigint, _end bigint, _n bigint, _f_t bigint, _f_s string, "
    "_l_t bigint, _l_s string, trigger_info string, kind string, _seq bigint"
)
# The watermark column reaches the state function as a pandas timestamp, whose
# range is narrower than Spark's; the session rules use the exact ``_t``, so the
# watermark column is clamped to that range.
PANDAS_MIN_TIME = dt.datetime(1678, 1, 1, tzinfo=dt.timezone.utc)
PANDAS_MAX_TIME = dt.datetime(2262, 4, 1, tzinfo=dt.timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_columns(live: list[LiveSession]) -> tuple:
    """Live sessions as the arrays in which state holds them."""
    return (
        [s.start for s in live],
        [s.stop for s in live],
        [s.count for s in live],
        [s.first[0] for s in live],
        [s.first[1] for s in live],
        [s.first[2] for s in live],
        [s.last[0] for s in live],
        [s.last[1] for s in live],
        [s.last[2] for s in live],
        [s.trigger for s in live],
        [NOT_DUE if s.late_due is None else s.late_due for s in live],
    )


def from_columns(columns: tuple) -> list[LiveSession]:
    return [
        LiveSession(a, b, c, (d, e, f), (g, h, i), trigger=j, late_due=None if k == NOT_DUE else k)
        for a, b, c, d, e, f, g, h, i, j, k in zip(*columns, strict=True)
    ]


def load_sessions(state: GroupState) -> tuple[list[LiveSession], int]:
    if not state.exists:
        return [], 0
    *columns, next_seq = state.get
    return from_columns(columns), int(next_seq)


def save_sessions(state: GroupState, timeline: KeyTimeline) -> None:
    state.update((*to_columns(timeline.live), timeline.next_seq))


def session_state_fn(gap_us: int, lateness_us: int, emit_revisions: bool = True, late_delay_us: int = 0):
    """The state function for ``applyInPandasWithState`` (times in microseconds)."""
    delay_us = gap_us + lateness_us

    def advance(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spark_watermark_ms = state.getCurrentWatermarkMs()
        watermark = None if spark_watermark_ms <= 0 else spark_watermark_ms * 1000 + delay_us
        sessions, next_seq = load_sessions(state)
        timeline = KeyTimeline(gap_us, lateness_us, sessions, next_seq, late_delay=late_delay_us)
        finished = list(timeline.fire(watermark))
        if not state.hasTimedOut:
            # Arrow hands a key's rows over in bounded chunks; each chunk is folded
            # into merged pieces at once, so a hot key's micro-batch is never held
            # whole in memory.
            pieces: list = []
            for chunk in chunks:
                rows = chunk[~chunk["_eoi"].fillna(False).astype(bool)]
                if watermark is not None:
                    rows = rows[rows["_t"] + delay_us > watermark]
                if not len(rows):
                    continue
                times = rows["_t"].tolist()
                firsts = list(zip(rows["_pt"].tolist(), rows["_o"].tolist(), rows["_s"].tolist()))
                lasts = [(-pt, o, s) for pt, o, s in firsts]
                pieces = merge_pieces(pieces + pieces_from_rows(times, firsts, lasts, gap_us), gap_us)
            timeline.add(pieces, watermark, None)
        if timeline.live:
            save_sessions(state, timeline)
            deadline = timeline.next_deadline()
            timeout_ms = math.ceil((deadline - delay_us) / 1000) - 1
            state.setTimeoutTimestamp(max(timeout_ms, spark_watermark_ms, 1))
        elif state.exists:
            state.remove()
        frame = output_frame([(key[0], timeline.revisions if emit_revisions else [], finished)], gap_us)
        if frame is not None:
            yield frame

    return advance


def output_frame(keys: list[tuple[str, list[Revision], list[LiveSession]]], gap_us: int) -> pd.DataFrame | None:
    """Each key's revisions and final rows, if there are any."""
    out = []
    for key, revisions, finished in keys:
        out += [(key, r.start, r.end, r.count, r.first, r.last, r.trigger, KIND_REVISION, r.seq) for r in revisions]
        out += [(key, f.start, f.end(gap_us), f.count, f.first, f.last, f.trigger, KIND_FINAL, -1) for f in finished]
    if not out:
        return None
    ids, start, end, count, first, last, trigger, kind, seq = zip(*out)
    return pd.DataFrame(
        {
            "session_id": ids,
            "_start": start,
            "_end": end,
            "_n": count,
            "_f_t": [f[0] for f in first],
            "_f_s": [f[2] for f in first],
            "_l_t": [x[0] for x in last],
            "_l_s": [x[2] for x in last],
            "trigger_info": trigger,
            "kind": kind,
            "_seq": seq,
        }
    )


def session_revisions_stream(
    points: DataFrame,
    key: str = "ride_id",
    window_time: str = "ts",
    payload_time: str = "timestamp",
    order: str = "point_idx",
    status: str = "ride_status",
    gap_seconds: float = 30,
    lateness_seconds: float = 10,
    end_marker: str | None = None,
    emit_revisions: bool = True,
    late_delay_seconds: float = 0,
) -> DataFrame:
    """Streaming revisions and final rows of gap sessions per key.

    Returns a streaming frame with the eight session columns plus ``kind``:
    ``revision`` rows (EARLY, ON_TIME, LATE as they happen) and ``final`` rows
    (each session once, when it can no longer change, with the timing of its
    last revision). ``end_marker`` names a boolean column that flags
    end-of-input marker rows. ``late_delay_seconds`` holds LATE rows back until
    the watermark has moved that far (0: emit in the batch of the late data).
    """
    if gap_seconds <= 0:
        raise ValueError("the session gap must be positive")
    if lateness_seconds < 0:
        raise ValueError("the allowed lateness must not be negative")
    if late_delay_seconds < 0:
        raise ValueError("the late-firing delay must not be negative")
    gap_us = int(round(gap_seconds * MICROS))
    lateness_us = int(round(lateness_seconds * MICROS))
    late_delay_us = int(round(late_delay_seconds * MICROS))
    delay_ms = (gap_us + lateness_us) // 1000
    marker = _col(end_marker) if end_marker else F.lit(False)
    narrow = points.select(
        _col(key).alias("_key"),
        F.least(F.greatest(_col(window_time), F.lit(PANDAS_MIN_TIME)), F.lit(PANDAS_MAX_TIME)).alias("_event_time"),
        F.unix_micros(_col(window_time)).alias("_t"),
        F.unix_micros(_col(payload_time)).alias("_pt"),
        F.coalesce(_col(order).cast("int"), F.lit(-(2**31))).alias("_o"),
        F.coalesce(_col(status), F.lit("")).alias("_s"),
        marker.cast("boolean").alias("_eoi"),
    ).where(F.col("_t").isNotNull())
    watermarked = narrow.withWatermark("_event_time", f"{delay_ms} milliseconds")
    out = watermarked.groupBy("_key").applyInPandasWithState(
        session_state_fn(gap_us, lateness_us, emit_revisions, late_delay_us),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        "EventTimeTimeout",
    )
    return session_rows(out)


def session_rows(out: DataFrame) -> DataFrame:
    """The state function's output with the session columns and ``kind``."""
    return out.select(
        "session_id",
        F.timestamp_micros("_f_t").alias("begin_timestamp"),
        F.timestamp_micros(-F.col("_l_t")).alias("end_timestamp"),
        F.col("_n").cast("int").alias("count_events"),
        F.col("_f_s").alias("begin_status"),
        F.col("_l_s").alias("end_status"),
        format_window_id(F.timestamp_micros("_start"), F.timestamp_micros("_end")).alias("window_id"),
        "trigger_info",
        "kind",
    )

