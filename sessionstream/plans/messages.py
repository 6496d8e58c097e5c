"""Jobs over the raw message feed (``ride_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionstream.functions.time import event_time_from_attribute, parse_iso_instant, utc_minute_of_hour
from sessionstream.operators import monitoring, validate
from sessionstream.sources import read_table, spread


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "ride_messages"))


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's event time from its ``ts`` attribute, never from the payload or arrival."""
    m = _messages(spark, tables_dir)
    return m.select("message_id", "ts", event_time_from_attribute("ts").alias("event_time"))


def parse_instant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload's timestamp text as a UTC instant in milliseconds, with its UTC minute of the hour.

    Only payloads that are JSON objects holding a string ``timestamp`` take part.
    """
    m = validate.with_payload(_messages(spark, tables_dir), payload_col="_doc")
    with_text = m.select(
        "message_id",
        F.expr("schema_of_variant(variant_get(_doc, '$.timestamp'))").alias("_type"),
        F.expr("variant_get(_doc, '$.timestamp', 'string')").alias("timestamp_text"),
    ).where(F.col("_type") == F.lit("STRING"))
    instant = parse_iso_instant("timestamp_text")
    return with_text.select(
        "message_id",
        "timestamp_text",
        instant.alias("instant"),
        utc_minute_of_hour(instant).alias("minute_of_hour"),
    )


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its error code, NULL when valid."""
    return validate.validate_messages(_messages(spark, tables_dir))


def split_valid_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message once, labelled with the output it goes to: ``valid`` or ``invalid``."""
    checked = validate.with_error_code(_messages(spark, tables_dir))
    return checked.select(
        "message_id",
        F.when(F.col("error_code").isNull(), F.lit("valid")).otherwise(F.lit("invalid")).alias("output"),
    )


def typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages as typed ride events with their event time."""
    return validate.typed_events(_messages(spark, tables_dir))


def error_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One error record per invalid message."""
    return validate.error_records(_messages(spark, tables_dir))


def parse_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.parse_outcome_counts(_messages(spark, tables_dir))


def error_codes_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.error_codes_by_hour(_messages(spark, tables_dir))


def error_payload_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected payloads of each hour and error code, in full, to find out what publishers send wrong."""
    return monitoring.error_payloads(_messages(spark, tables_dir))


def clock_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.clock_skew(validate.typed_events(_messages(spark, tables_dir)))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.redelivery_report(_messages(spark, tables_dir))
