"""Scalar column functions on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sessionstream.functions import (
    change_version,
    destination_name,
    event_time_from_attribute,
    format_window_id,
    parse_iso_instant,
    shard_of,
    trigger_rank,
    utc_date,
    utc_hour,
    utc_minute_of_hour,
)

UTC = dt.timezone.utc


def _one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_iso_instant_truncates_to_milliseconds(spark):
    rows = _one_column(
        spark,
        [
            "2020-03-27T21:32:51.48098-04:00",
            "2026-03-04T21:32:51.9999-05:00",
            "2026-03-04T21:32:51.123456789Z",
            "2026-03-04T21:32:51+05:30",
            "2019-09-09T11:42:48.33739-04:00",
        ],
    )
    got = [r[0] for r in rows.select(parse_iso_instant("v")).collect()]
    assert got == [
        dt.datetime(2020, 3, 28, 1, 32, 51, 480000),
        dt.datetime(2026, 3, 5, 2, 32, 51, 999000),
        dt.datetime(2026, 3, 4, 21, 32, 51, 123000),
        dt.datetime(2026, 3, 4, 16, 2, 51),
        dt.datetime(2019, 9, 9, 15, 42, 48, 337000),
    ]


def test_parse_iso_instant_rejects_other_forms(spark):
    bad = ["nope", "2026-03-04", "2026-03-04 21:32:51Z", "2026-03-04T21:32:51", " 2026-03-04T21:32:51Z",
           "2026-13-04T21:32:51Z", "0000-00-00", "2026-03-04T21:32Z", "2026-03-04T21:32:51.5+0530", "", None]
    got = [r[0] for r in _one_column(spark, bad).select(parse_iso_instant("v")).collect()]
    assert got == [None] * len(bad)


def test_event_time_accepts_epoch_millis_and_rejects_unusable(spark):
    rows = _one_column(spark, ["1772895726614", "n/a", "", "0000-00-00", None, "2026-03-07T12:00:00.5Z", " 12"])
    got = [r[0] for r in rows.select(event_time_from_attribute("v")).collect()]
    assert got[0] == dt.datetime(2026, 3, 7, 15, 2, 6, 614000)
    assert got[1:5] == [None, None, None, None]
    assert got[5] == dt.datetime(2026, 3, 7, 12, 0, 0, 500000)
    assert got[6] is None


def test_window_id_is_utc_with_three_millisecond_digits(spark):
    rows = spark.createDataFrame([(dt.datetime(2026, 3, 2, 10, 0, 0, 500000, tzinfo=UTC),)], "t timestamp")
    end = F.timestamp_micros(F.unix_micros("t") + F.lit(30_000_000))
    assert rows.select(format_window_id("t", end)).first()[0] == "[2026-03-02T10:00:00.500Z..2026-03-02T10:00:30.500Z)"


def test_window_id_ignores_session_time_zone(spark):
    rows = spark.createDataFrame([(dt.datetime(2019, 9, 9, 15, 42, 48, 337000, tzinfo=UTC),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = rows.select(format_window_id("t", "t"), utc_hour("t").cast("string"), utc_date("t"),
                          utc_minute_of_hour("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == "[2019-09-09T15:42:48.337Z..2019-09-09T15:42:48.337Z)"
    assert row[2] == dt.date(2019, 9, 9)
    assert row[3] == 42


def test_shards_and_destinations(spark):
    ids = ["3f", "A1", "-x", "", "B07e", "Ωmega", "zz"]
    rows = _one_column(spark, ids).select(shard_of("v"), destination_name("v", "rides")).collect()
    assert [r[0] for r in rows] == ["3", "a", "_", "_", "b", "_", "z"]
    assert rows[4][1] == "rides.sessions_b"


def test_change_version_is_lower_case_hex(spark):
    rows = spark.createDataFrame([(10,), (16,), (255,), (1,)], "c int").select(change_version("c")).collect()
    assert [r[0] for r in rows] == ["a", "10", "ff", "1"]


def test_trigger_rank_orders_labels(spark):
    rows = _one_column(spark, ["EARLY", "ON_TIME", "LATE"]).select(trigger_rank("v")).collect()
    assert [r[0] for r in rows] == [0, 1, 2]
