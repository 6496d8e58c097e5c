"""Early, on-time and late session revisions, replayed from arrival order on bounded data.

Arrival is replayed in batches of one arrival-clock unit (default one minute of
``publish_time``). A batch's watermark ``W`` is the largest window-clock time
of all earlier batches. The rules are those of
:mod:`sessionstream.operators.session_state`.

Plan:

1. Each row gets its batch; a small table of batches (one row per arrival
   minute, bounded by the time span) gives each batch's watermark.
2. Rows whose own window has expired on arrival are dropped.
3. Kept rows are reduced in Spark to islands per ``(key, batch)`` with the same
   skew-safe steps as bounded sessions, so a hot key reaches step 4 as at most
   a few pieces per batch, not as raw rows.
4. ``applyInArrow`` per key runs the state machine over the key's pieces in
   batch order. Its input per key is bounded by the number of batches the key
   appears in.
5. On-time rows fire at the first batch whose watermark reaches the window end.
   Watermarks only grow, so each task finds that batch by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionstream.config import checkpointed
from sessionstream.functions.time import format_window_id
from sessionstream.operators.session_state import KeyTimeline, Piece
from sessionstream.operators.sessions import MICROS, islands

DEFAULT_LATENESS_SECONDS = 10
DEFAULT_BATCH_SECONDS = 60
MOST_BATCHES = 20_000_000  # 38 years of minutes: every task holds all batches, 16 bytes each
# Stands for "no watermark yet": below every real time, so it never drops,
# fires or forgets anything.
NO_WATERMARK = -(2**62)
# Orders a missing point index before every real one, as Spark orders nulls first.
MISSING_ORDER = -(2**31)

PIECE_COLUMNS = ["_start", "_stop", "_n", "_f_t", "_f_o", "_f_s", "_l_t", "_l_o", "_l_s"]
REPLAY_SCHEMA = (
    "_key string, _start long, _end long, _n long, _f_t long, _f_s string, _l_t long, _l_s string, "
    "trigger_info string, _batch long, _seq long, _final boolean"
)


REPLAY_ARROW_SCHEMA = pa.schema(
    [
        ("_key", pa.string()),
        ("_start", pa.int64()),
        ("_end", pa.int64()),
        ("_n", pa.int64()),
        ("_f_t", pa.int64()),
        ("_f_s", pa.string()),
        ("_l_t", pa.int64()),
        ("_l_s", pa.string()),
        ("trigger_info", pa.string()),
        ("_batch", pa.int64()),
        ("_seq", pa.int64()),
        ("_final", pa.bool_()),
    ]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_micros(gap_seconds: float, lateness_seconds: float) -> tuple[int, int]:
    if gap_seconds <= 0:
        raise ValueError("the session gap must be positive")
    if lateness_seconds < 0:
        raise ValueError("the allowed lateness must not be negative")
    return int(round(gap_seconds * MICROS)), int(round(lateness_seconds * MICROS))


def replay_inputs(
    points: DataFrame,
    key: str = "ride_id",
    window_time: str = "ts",
    payload_time: str = "timestamp",
    order: str = "point_idx",
    status: str = "ride_status",
    arrival: str = "publish_time",
    batch_seconds: float = DEFAULT_BATCH_SECONDS,
) -> DataFrame:
    """Rows narrowed to key, window time, tie structs and arrival batch (micros)."""
    batch_us = int(round(batch_seconds * MICROS))
    pt = F.unix_micros(_col(payload_time))
    o = F.coalesce(_col(order).cast("int"), F.lit(MISSING_ORDER))
    s = F.coalesce(_col(status), F.lit(""))
    arrival_us = F.unix_micros(_col(arrival))
    return points.select(
        _col(key).alias("_key"),
        F.unix_micros(_col(window_time)).alias("_t"),
        F.struct(pt.alias("t"), o.alias("o"), s.alias("s")).alias("_first"),
        F.struct((-pt).alias("t"), o.alias("o"), s.alias("s")).alias("_last"),
        (arrival_us - F.pmod(arrival_us, F.lit(batch_us))).alias("_batch"),
    ).where(F.col("_t").isNotNull() & F.col("_batch").isNotNull())


def batch_watermarks(inputs: DataFrame) -> DataFrame:
    """One row per arrival batch: ``_wm``, the largest time of earlier batches (NULL for the first).

    The table has one row per batch, bounded by the arrival time span, so the
    ordered window over it runs in a single small task.
    """
    per_batch = inputs.groupBy("_batch").agg(F.max("_t").alias("_bmax"))
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.withColumn("_wm", F.max("_bmax").over(earlier))


def all_watermarks(inputs: DataFrame) -> DataFrame:
    """``batch_watermarks`` of a whole replay: stored, and small enough to be sent to all tasks."""
    marks = checkpointed(batch_watermarks(inputs).select("_batch", "_wm"))
    if marks.count() > MOST_BATCHES:
        raise ValueError(f"more than {MOST_BATCHES} arrival batches: replay a shorter time, or take longer batches")
    return marks


class ArrivalClock:
    """All arrival batches and their watermarks, in order."""

    def __init__(self, marks: DataFrame):
        table = marks.select("_batch", F.coalesce("_wm", F.lit(NO_WATERMARK)).alias("_wm")).toArrow().sort_by("_batch")
        self.batches, self.watermarks = (table.column(c).to_numpy() for c in ("_batch", "_wm"))

    def released(self, watermarks: list[int], dues: list[int | None]) -> list[int | None]:
        """The first batch whose watermark, or else whose arrival time, is reached; None after the last batch."""
        at = np.searchsorted(self.watermarks, np.array(watermarks, np.int64))
        never = np.iinfo(np.int64).max
        at = np.minimum(at, np.searchsorted(self.batches, np.array([never if d is None else d for d in dues], np.int64)))
        return [int(self.batches[i]) if i < len(self.batches) else None for i in at]


def kept_condition(gap_us: int, lateness_us: int) -> Column:
    """A row is kept unless its own window expired on arrival: ``t + gap + lateness <= W``."""
    return F.col("_wm").isNull() | (F.col("_t") + F.lit(gap_us + lateness_us) > F.col("_wm"))


def _replay_key_fn(gap_us: int, lateness_us: int, late_delay_us: int, late_wait_us: int, clock):
    def replay(table: pa.Table) -> pa.Table:
        # Plain lists: the state machine is sequential, and per-cell access to
        # columnar data would cost more than the rules themselves.
        batches, marks = table.column("_batch").to_pylist(), table.column("_wm").to_pylist()
        columns = [table.column(c).to_pylist() for c in PIECE_COLUMNS]
        starts = columns[0]
        order = sorted(range(len(batches)), key=lambda i: (batches[i], starts[i]))
        timeline = KeyTimeline(gap_us, lateness_us, late_delay=late_delay_us, late_wait=late_wait_us)
        pos = 0
        while pos < len(order):
            batch, wm = batches[order[pos]], marks[order[pos]]
            watermark = None if wm == NO_WATERMARK else wm
            pieces = []
            while pos < len(order) and batches[order[pos]] == batch:
                start, stop, n, f_t, f_o, f_s, l_t, l_o, l_s = (col[order[pos]] for col in columns)
                pieces.append(Piece(start, stop, n, (f_t, f_o, f_s), (l_t, l_o, l_s)))
                pos += 1
            timeline.fire(watermark, batch)
            timeline.add(pieces, watermark, batch)
        timeline.close()
        revs = timeline.revisions
        released = [r for r in revs if r.batch is None]
        found = clock.value.released([r.fire_at for r in released], [r.due_at for r in released])
        for r, batch in zip(released, found, strict=True):
            r.batch = batch
        key = table.column("_key")[0].as_py()
        return pa.table(
            {
                "_key": [key] * len(revs),
                "_start": [r.start for r in revs],
                "_end": [r.end for r in revs],
                "_n": [r.count for r in revs],
                "_f_t": [r.first[0] for r in revs],
                "_f_s": [r.first[2] for r in revs],
                "_l_t": [r.last[0] for r in revs],
                "_l_s": [r.last[2] for r in revs],
                "trigger_info": [r.trigger for r in revs],
                "_batch": [r.batch for r in revs],
                "_seq": [r.seq for r in revs],
                "_final": [r.final for r in revs],
            },
            schema=REPLAY_ARROW_SCHEMA,
        )

    return replay


def replay_revisions(
    points: DataFrame,
    key: str = "ride_id",
    window_time: str = "ts",
    payload_time: str = "timestamp",
    order: str = "point_idx",
    status: str = "ride_status",
    arrival: str = "publish_time",
    gap_seconds: float = 30,
    lateness_seconds: float = DEFAULT_LATENESS_SECONDS,
    batch_seconds: float = DEFAULT_BATCH_SECONDS,
    late_delay_seconds: float = 0,
    late_wait_seconds: float = 0,
) -> DataFrame:
    """The full revision log of bounded input replayed by arrival.

    ``late_delay_seconds`` holds LATE rows back until the watermark has moved
    that far past the batch that brought the late data (0: emit at once).
    ``late_wait_seconds`` holds them back on the arrival clock instead: until a batch that
    arrives so much later, or until the session expires. Late data that arrives while a row
    waits goes into the same row.

    Columns: the eight session record columns, ``batch_minute`` (arrival batch
    start; NULL for rows of the final flush), ``is_final`` (the session's last
    revision as it finally stands) and ``revision_seq`` (emission order within
    the key).
    """
    gap_us, lateness_us = checked_micros(gap_seconds, lateness_seconds)
    inputs = replay_inputs(points, key, window_time, payload_time, order, status, arrival, batch_seconds)
    marks = all_watermarks(inputs)
    kept = inputs.join(F.broadcast(marks), "_batch").where(kept_condition(gap_us, lateness_us))
    pieces = islands(kept.withColumn("_wm", F.coalesce("_wm", F.lit(NO_WATERMARK))), ["_key", "_batch", "_wm"], gap_us)
    flat = pieces.select(
        "_key",
        "_batch",
        "_wm",
        "_start",
        "_stop",
        "_n",
        F.col("_first.t").alias("_f_t"),
        F.col("_first.o").alias("_f_o"),
        F.col("_first.s").alias("_f_s"),
        F.col("_last.t").alias("_l_t"),
        F.col("_last.o").alias("_l_o"),
        F.col("_last.s").alias("_l_s"),
    )
    late_delay_us = int(round(late_delay_seconds * MICROS))
    if late_delay_us < 0:
        raise ValueError("the late-firing delay must not be negative")
    clock = points.sparkSession.sparkContext.broadcast(ArrivalClock(marks))
    late_wait_us = int(round(late_wait_seconds * MICROS))
    revisions = flat.groupBy("_key").applyInArrow(
        _replay_key_fn(gap_us, lateness_us, late_delay_us, late_wait_us, clock), REPLAY_SCHEMA
    )
    return revisions.select(
        F.col("_key").alias("session_id"),
        F.timestamp_micros("_f_t").alias("begin_timestamp"),
        F.timestamp_micros(-F.col("_l_t")).alias("end_timestamp"),
        F.col("_n").cast("int").alias("count_events"),
        F.col("_f_s").alias("begin_status"),
        F.col("_l_s").alias("end_status"),
        format_window_id(F.timestamp_micros("_start"), F.timestamp_micros("_end")).alias("window_id"),
        "trigger_info",
        F.timestamp_micros("_batch").alias("batch_minute"),
        F.col("_final").alias("is_final"),
        F.col("_seq").alias("revision_seq"),
    )


def arrival_status(
    points: DataFrame,
    window_time: str = "ts",
    arrival: str = "publish_time",
    gap_seconds: float = 30,
    lateness_seconds: float = DEFAULT_LATENESS_SECONDS,
    batch_seconds: float = DEFAULT_BATCH_SECONDS,
) -> DataFrame:
    """Every row with its batch watermark and whether its own window was open, late or expired.

    Adds ``watermark`` (timestamp, NULL in the first batch) and ``arrival_state``
    (``open``: no watermark or below ``t + gap``; ``late``: ``t + gap <= W <
    t + gap + lateness``; ``expired``: ``t + gap + lateness <= W``).
    """
    gap_us, lateness_us = checked_micros(gap_seconds, lateness_seconds)
    batch_us = int(round(batch_seconds * MICROS))
    arrival_us = F.unix_micros(F.col(arrival))
    rows = points.withColumn("_t", F.unix_micros(F.col(window_time))).withColumn(
        "_batch", arrival_us - F.pmod(arrival_us, F.lit(batch_us))
    )
    marks = all_watermarks(rows.select("_batch", "_t").where(F.col("_t").isNotNull()))
    joined = rows.join(F.broadcast(marks), "_batch", "left")
    own_end = F.col("_t") + F.lit(gap_us)
    state = (
        F.when(F.col("_wm").isNull() | (F.col("_wm") < own_end), F.lit("open"))
        .when(F.col("_wm") < own_end + F.lit(lateness_us), F.lit("late"))
        .otherwise(F.lit("expired"))
    )
    return joined.withColumn("watermark", F.timestamp_micros("_wm")).withColumn("arrival_state", state).drop(
        "_t", "_batch", "_wm"
    )
