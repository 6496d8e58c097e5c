"""Sessions on streams that carry many arrival minutes in one micro-batch.

What is early, on time, late or expired depends on the watermark of the minute in which a row
arrived. A micro-batch costs about a second whatever it holds, so one for each minute is too slow
when a job catches up. Two queries do it instead, with the same rows as minute by minute:

1. ``start_minute_pieces`` gives every minute its own watermark (the largest time of all earlier
   minutes, also of earlier micro-batches), drops expired rows, and reduces the others to short
   pieces per ride and minute. A hot ride is already small after this step.
2. ``minute_revisions`` keeps the live sessions of each ride as state and replays its pieces
   minute by minute. Rides share state in groups, since a call of the state function costs
   milliseconds whatever it holds, far more than a ride's few pieces do.

A minute whose rows come in two micro-batches counts as two arrivals.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from sessionstream.config import place
from sessionstream.operators.revisions import (
    DEFAULT_LATENESS_SECONDS,
    NO_WATERMARK,
    PIECE_COLUMNS,
    batch_watermarks,
    checked_micros,
    kept_condition,
    replay_inputs,
)
from sessionstream.operators.session_state import KeyTimeline, Piece
from sessionstream.operators.sessions import MICROS, islands
from sessionstream.streaming.sessions import (
    OUTPUT_SCHEMA,
    SESSIONS_SCHEMA,
    from_columns,
    output_frame,
    session_rows,
    to_columns,
)
from sessionstream.streaming.trigger import Trigger

PIECES_SCHEMA = (
    "_key string, _batch long, _wm long, _reached long, _start long, _stop long, _n long, "
    "_f_t long, _f_o int, _f_s string, _l_t long, _l_o int, _l_s string"
)
RIDE_GROUPS = 1024
# Spark's own watermark only wakes rides without new data. It trails by this much, so that no
# piece is ever behind it, and runs within what Spark and pandas can both hold: from just after
# 1970 to the end of input, which closes every session whatever its time.
TRAIL_MS = 1000
FIRST_MS = 2 * TRAIL_MS
END_MS = 9_200_000_000_000
LAST_MS = END_MS - 10 * TRAIL_MS


def start_minute_pieces(
    points: DataFrame,
    path: str,
    checkpoint: str,
    name: str = "minute_pieces",
    window_time: str = "ts",
    arrival: str = "publish_time",
    gap_seconds: float = 30,
    lateness_seconds: float = DEFAULT_LATENESS_SECONDS,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Reduce a point stream to pieces of sessions per ride and arrival minute, in a folder of Parquet files.

    Each micro-batch adds one folder. A repeated micro-batch leaves the first one's as it is, since
    readers may have planned its files.
    """
    def cut(batch: DataFrame, batch_id: int) -> None:
        inputs = replay_inputs(batch, window_time=window_time, arrival=arrival).persist()
        write_pieces(inputs, batch_id, path, gap_seconds, lateness_seconds)
        inputs.unpersist()

    checked_micros(gap_seconds, lateness_seconds)
    writer = points.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(cut)
    return (trigger or Trigger()).apply(writer).start()


def write_pieces(inputs: DataFrame, batch_id: int, path: str, gap_seconds: float, lateness_seconds: float) -> None:
    """Add the folder of one micro-batch, of which ``inputs`` are the points (see ``replay_inputs``). They are read twice."""
    gap_us, lateness_us = checked_micros(gap_seconds, lateness_seconds)
    before = inputs.sparkSession.read.parquet(f"{path}/_reached/{batch_id - 1}").first()[0] if batch_id else None
    before = F.lit(before).cast("long")
    marks = batch_watermarks(inputs).select(
        "_batch", F.greatest("_wm", before).alias("_wm"), F.greatest("_wm", before, "_bmax").alias("_reached")
    )
    place(marks.agg(F.greatest(F.max("_reached"), before).alias("reached")).coalesce(1), f"{path}/_reached", str(batch_id))
    # One row per arrival minute: sent to all tasks, so that points are not shuffled by minute, most of them in a few.
    kept = inputs.join(F.broadcast(marks), "_batch").where(kept_condition(gap_us, lateness_us))
    kept = kept.withColumn("_wm", F.coalesce("_wm", F.lit(NO_WATERMARK)))
    pieces = islands(kept, ["_key", "_batch", "_wm", "_reached"], gap_us)
    flat = [F.col(f"_{side}.{field}").alias(f"_{side[0]}_{field}") for side in ("first", "last") for field in "tos"]
    place(pieces.select("_key", "_batch", "_wm", "_reached", "_start", "_stop", "_n", *flat), path, f"batch-{batch_id}")


def end_input(spark: SparkSession, path: str) -> None:
    """Say that no more points follow the pieces in ``path``, so that every open session closes."""
    end = spark.range(1).select(F.lit("").alias("_key"), F.lit(0).cast("long").alias("_n"))
    # Not null, since pandas holds whole numbers beside nulls as inexact ones.
    rest = [F.lit(0).cast(kind).alias(name) for name, kind in map(str.split, PIECES_SCHEMA.split(", ")) if name not in end.columns]
    place(end.select("*", *rest), path, "end")


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The pieces in a folder as a stream; all that is there comes in one micro-batch."""
    return spark.readStream.schema(PIECES_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def _replay_fn(gap_us: int, lateness_us: int, late_delay_us: int):
    def advance(_: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now_ms = state.getCurrentWatermarkMs()
        live, minutes = defaultdict(list), defaultdict(lambda: defaultdict(list))
        if state.exists:
            rides, *columns = state.get
            for ride, session in zip(rides, from_columns(columns), strict=True):
                live[ride].append(session)
        reached = (now_ms + TRAIL_MS) * 1000 if now_ms > FIRST_MS - TRAIL_MS else NO_WATERMARK
        if not state.hasTimedOut:
            for chunk in chunks:
                rows = chunk[chunk["_n"] > 0]
                for ride, wm, minute, start, stop, n, f_t, f_o, f_s, l_t, l_o, l_s in zip(
                    *(rows[c].tolist() for c in ["_key", "_wm", "_batch", *PIECE_COLUMNS]), strict=True
                ):
                    piece = Piece(int(start), int(stop), int(n), (int(f_t), int(f_o), f_s), (int(l_t), int(l_o), l_s))
                    minutes[ride][int(wm), int(minute)].append(piece)
                    reached = max(reached, int(wm))
        ended = state.hasTimedOut and now_ms >= END_MS - TRAIL_MS
        out, kept, due = [], [], []
        for ride in live.keys() | minutes.keys():
            timeline = KeyTimeline(gap_us, lateness_us, live.get(ride), late_delay=late_delay_us)
            finished = []
            for (wm, _), pieces in sorted(minutes[ride].items(), key=lambda minute: minute[0]):
                watermark = None if wm == NO_WATERMARK else wm
                finished += timeline.fire(watermark)
                timeline.add(pieces, watermark, None)
            if ended:
                timeline.close()
                finished += timeline.finished
            elif reached != NO_WATERMARK:
                # Minutes without pieces of this ride move the watermark too.
                finished += timeline.fire(reached)
            out.append((ride, timeline.revisions, finished))
            if timeline.live:
                kept += [(ride, session) for session in timeline.live]
                due.append(timeline.next_deadline())
        if kept:
            state.update(([ride for ride, _ in kept], *to_columns([session for _, session in kept])))
            due_ms = math.ceil(min(due) / 1000) - TRAIL_MS - 1
            state.setTimeoutTimestamp(max(min(due_ms, LAST_MS), now_ms, FIRST_MS - TRAIL_MS))
        elif state.exists:
            state.remove()
        frame = output_frame(out, gap_us)
        if frame is not None:
            yield frame

    return advance


def minute_revisions(
    pieces: DataFrame,
    gap_seconds: float = 30,
    lateness_seconds: float = DEFAULT_LATENESS_SECONDS,
    late_delay_seconds: float = 0,
    ride_groups: int = RIDE_GROUPS,
) -> DataFrame:
    """Revisions and final rows of the sessions that a stream of pieces makes up.

    The columns are those of ``session_revisions_stream``. Gap and lateness must be those that the
    pieces were made with. A task holds the pieces of one of ``ride_groups`` groups at a time; a
    query that goes on from a checkpoint needs the number it began with.
    """
    gap_us, lateness_us = checked_micros(gap_seconds, lateness_seconds)
    reached_ms = F.least(F.greatest(F.floor(F.col("_reached") / 1000), F.lit(FIRST_MS)), F.lit(LAST_MS))
    timed = pieces.withColumn("_event_time", F.timestamp_millis(F.when(F.col("_n") > 0, reached_ms).otherwise(F.lit(END_MS))))
    out = (
        timed.withColumn("_group", F.pmod(F.hash("_key"), F.lit(ride_groups)))
        .withWatermark("_event_time", f"{TRAIL_MS} milliseconds")
        .groupBy("_group")
        .applyInPandasWithState(
            _replay_fn(gap_us, lateness_us, int(round(late_delay_seconds * MICROS))),
            OUTPUT_SCHEMA,
            f"rides array<string>, {SESSIONS_SCHEMA}",
            "append",
            "EventTimeTimeout",
        )
    )
    return session_rows(out)
