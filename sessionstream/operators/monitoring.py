"""Health reports over the feed, the error table and the session tables.

Each report is a few built-in aggregates. Where a distinct count meets a
possibly hot group, the data is first reduced by a grouping that combines
map-side, so no task receives a hot group's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionstream.functions.time import utc_date, utc_hour
from sessionstream.operators.sessions import is_partial
from sessionstream.operators.upsert import current_rows
from sessionstream.operators.validate import rows_where, with_error_code
from sessionstream.schemas import TERMINAL_STATUS

# percentile_approx accuracy: rank error at most 1/accuracy = 0.0001.
QUANTILE_ACCURACY = 10_000
# approx_count_distinct relative standard deviation (HyperLogLog++).
DISTINCT_RSD = 0.01


def error_codes_by_hour(messages: DataFrame) -> DataFrame:
    """Per UTC publish hour and error code: rows with the code, all rows of the hour, and the share."""
    checked = with_error_code(messages).select(utc_hour("publish_time").alias("hour"), "error_code")
    per_code = checked.groupBy("hour", "error_code").agg(F.count(F.lit(1)).alias("row_count"))
    hourly = per_code.withColumn("hour_messages", F.sum("row_count").over(Window.partitionBy("hour")))
    return hourly.where(F.col("error_code").isNotNull()).select(
        "hour",
        "error_code",
        "row_count",
        "hour_messages",
        (F.col("row_count") / F.col("hour_messages")).alias("share"),
    )


def error_payloads(messages: DataFrame) -> DataFrame:
    """Every rejected payload per UTC publish hour and error code: how often, and when first and last.

    Copies of a message count in ``row_count`` and once in ``messages``. A null message id is no message.
    """
    checked = with_error_code(messages)
    columns = [F.col(c) for c in ("error_code", "message_id", "publish_time")]
    columns += [utc_hour("publish_time").alias("hour"), F.col("value").alias("input_data")]
    rejected = rows_where(checked, F.col("error_code").isNotNull(), columns)
    payload = ["hour", "error_code", "input_data"]
    per_message = rejected.groupBy(*payload, "message_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("publish_time").alias("_first"), F.max("publish_time").alias("_last")
    )
    return per_message.groupBy(*payload).agg(
        F.sum("_rows").alias("row_count"),
        F.count("message_id").alias("messages"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )


def clock_skew(typed: DataFrame) -> DataFrame:
    """Valid messages whose event-time attribute and payload time differ, once per message id."""
    skewed = typed.where(F.col("event_time") != F.col("timestamp")).select(
        "message_id",
        "ride_id",
        "event_time",
        F.col("timestamp").alias("payload_time"),
        (F.unix_millis("event_time") - F.unix_millis("timestamp")).alias("skew_ms"),
    )
    return skewed.dropDuplicates(["message_id"])


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per UTC publish hour: rows, distinct messages, redelivered copies and publisher retries.

    A retry is a message whose ``(value, ts)`` pair also occurs under another
    message id anywhere in the feed; a null ``ts`` equals a null ``ts``.
    """
    pairs = messages.groupBy("value", "ts").agg(
        (F.min("message_id") != F.max("message_id")).alias("_retried")
    )
    flagged = messages.join(
        pairs.withColumnRenamed("value", "_p_value").withColumnRenamed("ts", "_p_ts"),
        (F.col("value") == F.col("_p_value")) & F.col("ts").eqNullSafe(F.col("_p_ts")),
        "inner",
    )
    per_message = flagged.groupBy(utc_hour("publish_time").alias("hour"), "message_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("_retried").cast("int")).alias("_retried")
    )
    return per_message.groupBy("hour").agg(
        F.sum("_rows").alias("row_count"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("redelivered_rows"),
        F.sum("_retried").cast("bigint").alias("retried_messages"),
    )


def error_log_daily(errors: DataFrame) -> DataFrame:
    """Per UTC day of the error time: rows, distinct payloads and repeated deliveries."""
    triples = errors.groupBy(
        utc_date("timestamp").alias("day"), "input_data", "error_message", "timestamp"
    ).agg(F.count(F.lit(1)).alias("_rows"))
    payloads = triples.groupBy("day", "input_data").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_triples")
    )
    return payloads.groupBy("day").agg(
        F.sum("_rows").alias("row_count"),
        F.count(F.lit(1)).alias("payloads"),
        (F.sum("_rows") - F.sum("_triples")).alias("repeated_rows"),
    )


def status_values(points: DataFrame) -> DataFrame:
    """Every status text exactly as seen, with its rows and distinct rides."""
    per_ride = points.groupBy("ride_status", "ride_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_ride.groupBy("ride_status").agg(
        F.sum("_rows").alias("row_count"), F.count(F.lit(1)).alias("rides")
    )


def approx_active_rides_per_hour(points: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct rides per UTC hour of ``ts`` (HyperLogLog++), with the exact row count."""
    return points.groupBy(utc_hour("ts").alias("hour")).agg(
        F.approx_count_distinct("ride_id", rsd).cast("double").alias("rides_estimate"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_duration_quantiles(durations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50/p90/p99 of session duration per UTC hour of the window start."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return durations.groupBy(utc_hour("window_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    ).select(
        "hour",
        "sessions",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# Upper bounds (exclusive, seconds) of the pause bins; the session gap is added as a bound.
PAUSE_BOUNDS_SECONDS = (1, 10, 300)


def pause_profile(
    points: DataFrame,
    key: str = "ride_id",
    time: str = "ts",
    gap_seconds: float = 30,
    bucket_seconds: float = 60,
) -> DataFrame:
    """Pauses between consecutive points of each key, per UTC hour of the later point, in bins.

    Bins are ``[0, 1 s)``, ``[1 s, 10 s)``, ``[10 s, gap)``, ``[gap, 5 min)`` and
    ``5 min and more``, so the pauses that split sessions are the last two.
    Equal times give zero pauses. Like bounded sessions, consecutive pairs are
    found inside ``(key, bucket)`` groups of collapsed times, and the pairs
    that cross buckets come from per-bucket first and last times, so a hot key
    never lands in one task.
    """
    micros = 1_000_000
    bucket_us = int(round(bucket_seconds * micros))
    times = points.select(F.col(key).alias("_key"), F.unix_micros(F.col(time)).alias("_t")).where(
        F.col("_t").isNotNull()
    )
    collapsed = times.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_us))).groupBy(
        "_key", "_bucket", "_t"
    ).agg(F.count(F.lit(1)).alias("_n"))
    in_bucket = Window.partitionBy("_key", "_bucket").orderBy("_t")
    within = collapsed.withColumn("_pause", F.col("_t") - F.lag("_t").over(in_bucket))
    pairs = within.where(F.col("_pause").isNotNull()).select("_t", "_pause", F.lit(1).cast("bigint").alias("_pairs"))
    copies = collapsed.where(F.col("_n") > 1).select(
        "_t", F.lit(0).cast("bigint").alias("_pause"), (F.col("_n") - 1).alias("_pairs")
    )
    edges = collapsed.groupBy("_key", "_bucket").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    by_bucket = Window.partitionBy("_key").orderBy("_bucket")
    crossing = edges.withColumn("_pause", F.col("_first") - F.lag("_last").over(by_bucket)).where(
        F.col("_pause").isNotNull()
    ).select(F.col("_first").alias("_t"), "_pause", F.lit(1).cast("bigint").alias("_pairs"))
    bounds = sorted({*PAUSE_BOUNDS_SECONDS, gap_seconds})
    label = F.lit(f">={bounds[-1]:g}s")
    for upper, lower in reversed(list(zip(bounds, [0, *bounds[:-1]]))):
        label = F.when(F.col("_pause") < F.lit(int(upper * micros)), F.lit(f"{lower:g}-{upper:g}s")).otherwise(label)
    all_pauses = pairs.unionByName(copies).unionByName(crossing)
    return all_pauses.groupBy(
        utc_hour(F.timestamp_micros("_t")).alias("hour"), label.alias("pause_bin")
    ).agg(F.sum("_pairs").alias("pauses"))


def sessions_per_shard_day(store: DataFrame, terminal_status: str = TERMINAL_STATUS) -> DataFrame:
    """Rows, distinct sessions, events and partial rows per shard and ingestion day."""
    per_id = store.groupBy("shard", "ingest_date", "session_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("count_events").cast("bigint")).alias("_events"),
        F.count_if(is_partial("end_status", terminal_status)).alias("_partial"),
    )
    return per_id.groupBy("shard", "ingest_date").agg(
        F.sum("_rows").alias("row_count"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("_events").alias("events"),
        F.sum("_partial").alias("partial_rows"),
    )


def unfinished_rides(store: DataFrame, terminal_status: str = TERMINAL_STATUS) -> DataFrame:
    """Stored rides whose current row is still partial."""
    current = current_rows(store)
    return current.where(is_partial("end_status", terminal_status)).select(
        "session_id", "shard", "end_status", "count_events", "end_timestamp"
    )
