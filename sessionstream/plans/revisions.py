"""Jobs that replay ride points by arrival: the revision log and its views.

Arrival batches are publish minutes; gap 30 s, allowed lateness 10 s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionstream.config import work_folder
from sessionstream.functions.time import utc_hour
from sessionstream.operators import revisions
from sessionstream.schemas import SESSION_COLUMNS
from sessionstream.sources import read_table

GAP_SECONDS = 30
LATENESS_SECONDS = 10
LATE_WAIT_SECONDS = 10
FINAL_PARTS = 64
LOG_COLUMNS = SESSION_COLUMNS + ["batch_minute"]


def revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = read_table(spark, tables_dir, "ride_points")
    return revisions.replay_revisions(points, gap_seconds=GAP_SECONDS, lateness_seconds=LATENESS_SECONDS)


def accumulating_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision: EARLY rows for open sessions, ON_TIME at the watermark, LATE within lateness.

    The log is written with one folder per batch, named by its minute in epoch milliseconds
    (``final`` for what the end of the input releases), and read back.
    """
    log = revision_log(spark, tables_dir).select(*LOG_COLUMNS)
    folder = work_folder(spark, "revision_log")
    batch = F.coalesce(F.unix_millis("batch_minute").cast("string"), F.lit("final"))
    # Every ride still open has rows in the final batch, so several tasks write that one.
    part = F.when(F.col("batch_minute").isNull(), F.pmod(F.xxhash64("session_id"), F.lit(FINAL_PARTS))).otherwise(0)
    log.withColumn("batch", batch).repartition("batch", part).write.partitionBy("batch").parquet(folder)
    return spark.read.schema(log.schema).parquet(folder)


def early_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_log(spark, tables_dir).select(*LOG_COLUMNS).where(F.col("trigger_info") == "EARLY")


def on_time_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_log(spark, tables_dir).select(*LOG_COLUMNS).where(F.col("trigger_info") == "ON_TIME")


def late_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_log(spark, tables_dir).select(*LOG_COLUMNS).where(F.col("trigger_info") == "LATE")


def late_firing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision log by arrival seconds, with LATE rows held back for ten seconds of arrival time.

    Late points that arrive close together so give one correction instead of one each.
    ``batch_time`` is the second that emits the row, null for what the end of the input releases.
    """
    points = read_table(spark, tables_dir, "ride_points")
    log = revisions.replay_revisions(
        points, gap_seconds=GAP_SECONDS, lateness_seconds=LATENESS_SECONDS, batch_seconds=1, late_wait_seconds=LATE_WAIT_SECONDS
    )
    return log.select(*SESSION_COLUMNS, F.col("batch_minute").alias("batch_time"))


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session as it finally stands after replaying arrival; dropped rows are in none."""
    return revision_log(spark, tables_dir).where("is_final").select(*SESSION_COLUMNS)


def revision_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions and distinct sessions per UTC hour of the batch and timing label."""
    log = revision_log(spark, tables_dir).select(*LOG_COLUMNS)
    per_session = log.groupBy(
        utc_hour("batch_minute").alias("hour"), "trigger_info", "session_id", "window_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy("hour", "trigger_info").agg(
        F.sum("_n").alias("revisions"), F.count(F.lit(1)).alias("sessions")
    )


def allowed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points dropped because their own window had expired when they arrived."""
    points = read_table(spark, tables_dir, "ride_points")
    status = revisions.arrival_status(points, gap_seconds=GAP_SECONDS, lateness_seconds=LATENESS_SECONDS)
    expired_at = F.timestamp_micros(F.unix_micros("ts") + F.lit((GAP_SECONDS + LATENESS_SECONDS) * 1_000_000))
    return status.where(F.col("arrival_state") == "expired").select(
        "ride_id", "point_idx", "ts", "publish_time", "watermark", expired_at.alias("expired_at")
    )


def arrival_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of ts: points whose own window was open, late or expired on arrival."""
    points = read_table(spark, tables_dir, "ride_points")
    status = revisions.arrival_status(points, gap_seconds=GAP_SECONDS, lateness_seconds=LATENESS_SECONDS)
    return status.groupBy(utc_hour("ts").alias("hour")).agg(
        F.count_if(F.col("arrival_state") == "open").alias("open_rows"),
        F.count_if(F.col("arrival_state") == "late").alias("late_rows"),
        F.count_if(F.col("arrival_state") == "expired").alias("expired_rows"),
    )
