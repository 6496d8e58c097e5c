"""Message validation: three good messages and a broken one, the edge cases, and a brute-force check."""

from __future__ import annotations

import json

import brute_force as bf
from pyspark.sql import functions as F

from sessionstream.operators import validate
from sessionstream.schemas import MESSAGE_SCHEMA
from sessionstream.sources import read_table


def _payload(**overrides):
    base = {
        "ride_id": "1",
        "point_idx": 1,
        "latitude": 40.780210000000004,
        "longitude": -73.97139,
        "timestamp": "2019-09-09T11:42:48.33739-04:00",
        "meter_reading": 5.746939,
        "meter_increment": 0.03591837,
        "ride_status": "pickup",
        "passenger_count": 2,
    }
    base.update(overrides)
    return base


M1 = json.dumps(_payload())
M2 = json.dumps(
    _payload(latitude=40.180210000000004, longitude=-73.17139, timestamp="2019-09-09T11:43:08.33739-04:00",
             ride_status="dropoff")
).replace('"meter_reading": 5.746939', '"meter_reading": 6')
M3 = json.dumps(_payload(ride_id="2", point_idx=2, timestamp="2019-09-09T11:59:48.33739-04:00", ride_status="dropoff"))
# Made up for the test: a message that was cut off midway.
M4 = M3[: len(M3) // 2]


def _messages(spark, payloads, ts):
    return spark.createDataFrame([(i, None, ts[i], p) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)


def test_three_good_messages_and_a_broken_one(spark):
    msgs = _messages(spark, [M1, M2, M3, M4], ts=["2019-09-09T11:42:48.33739-04:00"] * 4)
    valid, invalid = validate.split_valid_invalid(msgs)
    assert valid.count() == 3 and invalid.count() == 1
    typed = validate.typed_events(msgs).orderBy("message_id").collect()
    assert [r.ride_id for r in typed] == ["1", "1", "2"]
    assert [r.ride_status for r in typed] == ["pickup", "dropoff", "dropoff"]
    assert [r.timestamp.minute for r in typed] == [42, 43, 59]
    assert typed[1].meter_reading == 6.0
    assert invalid.first().error_code == "malformed_json"


def _codes(spark, payloads, ts="2019-09-09T11:42:48Z"):
    msgs = spark.createDataFrame([(i, None, ts, p) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)
    return [r.error_code for r in validate.validate_messages(msgs).orderBy("message_id").collect()]


def test_schema_violations_get_stable_codes(spark):
    no_lat = _payload()
    del no_lat["latitude"]
    # Made up for the test: payloads broken in one way each.
    payloads = [
        json.dumps(no_lat),
        json.dumps(_payload(latitude=None)),
        json.dumps(_payload(ride_id=7)),
        json.dumps(_payload(point_idx="1")),
        json.dumps(_payload(point_idx=1.5)),
        json.dumps(_payload(point_idx=2147483648)),
        json.dumps(_payload(meter_reading="NaN")),
        json.dumps(_payload(passenger_count=True)),
        json.dumps(_payload(ride_status=["pickup"])),
        "",
        "null",
        "[]",
        "   ",
        '"pickup"',
        "{}",
        json.dumps(_payload(extra_field={"nested": [1, 2]})),
        json.dumps(_payload(timestamp="nope")),
        json.dumps(_payload(timestamp="2019-09-09T11:42:48")),
        json.dumps(_payload(timestamp=1568043768)),
        json.dumps(_payload()) + " trailing",
        json.dumps(_payload()) + "]",
        json.dumps(_payload(Ride_Id="x")),
        json.dumps(_payload(point_idx=1.0)),
    ]
    assert _codes(spark, payloads) == [
        "missing_field:latitude",
        "null_field:latitude",
        "wrong_type:ride_id",
        "wrong_type:point_idx",
        "wrong_type:point_idx",
        "wrong_type:point_idx",
        "wrong_type:meter_reading",
        "wrong_type:passenger_count",
        "wrong_type:ride_status",
        "malformed_json",
        "not_an_object",
        "not_an_object",
        "malformed_json",
        "not_an_object",
        "missing_field:ride_id",
        None,
        "bad_timestamp:timestamp",
        "bad_timestamp:timestamp",
        "wrong_type:timestamp",
        "malformed_json",
        "malformed_json",
        None,
        "wrong_type:point_idx",
    ]


def test_first_failure_in_schema_order_wins(spark):
    p = _payload(latitude=None, ride_status=None)
    del p["meter_reading"]
    assert _codes(spark, [json.dumps(p)]) == ["null_field:latitude"]


def test_unusable_event_time_is_its_own_code(spark):
    assert _codes(spark, [json.dumps(_payload())], ts="n/a") == ["bad_event_time"]
    assert _codes(spark, [json.dumps(_payload())], ts="1568043768337") == [None]


def test_error_records_keep_payload_and_event_time(spark):
    msgs = spark.createDataFrame([(1, None, "2019-09-09T11:42:48.5Z", "  broken{"), (2, None, None, "{}")],
                                 MESSAGE_SCHEMA)
    rows = validate.error_records(msgs).orderBy("input_data").collect()
    assert [(r.input_data, r.error_message) for r in rows] == [("  broken{", "malformed_json"),
                                                               ("{}", "missing_field:ride_id")]
    assert rows[0].timestamp.microsecond == 500000 and rows[1].timestamp is None


def test_matches_brute_force_on_odd_and_small_tables(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        msgs = read_table(spark, folder, "ride_messages")
        checked = validate.with_error_code(msgs).select("ts", "value", "error_code", "event_time").collect()
        for r in checked:
            assert r.error_code == bf.error_code(r.value, r.ts), (r.value[:120], r.ts)
            assert bf.utc_micros(r.event_time) == bf.event_time_micros(r.ts)
        typed = validate.typed_events(msgs).join(msgs.select("message_id", "value"), "message_id").collect()
        for r in typed:
            for name, value in bf.typed_doubles(r.value).items():
                assert getattr(r, name) == value


def test_outputs_partition_the_input(spark, odd_dir):
    msgs = read_table(spark, odd_dir, "ride_messages")
    valid, invalid = validate.split_valid_invalid(msgs)
    counts = validate.parse_outcome_counts(msgs).first()
    assert valid.count() + invalid.count() == msgs.count() == counts.total_count
    assert counts.valid_count == valid.count()
    # Copies of a message land on the same side.
    sides = validate.with_error_code(msgs).groupBy("message_id").agg(
        F.countDistinct(F.col("error_code").isNull()).alias("sides")
    )
    assert sides.where("sides > 1").count() == 0


def test_too_large_numbers_and_trailing_line_feeds_do_not_stop_the_job(spark):
    """Payloads made up for this test: a number beyond a double's range, and times followed by a line feed."""
    good = (
        '{"ride_id": "r", "point_idx": 1, "latitude": 1e400, "longitude": 2.5, "timestamp": "2026-03-08T00:00:00Z",'
        ' "meter_reading": 1, "meter_increment": 0.1, "ride_status": "enroute", "passenger_count": 1}'
    )
    late = good.replace('00:00Z"', '00:00Z\\n"')
    rows = [(1, "2026-03-08T00:00:00Z", good), (2, "2026-03-08T00:00:00Z\n", good), (3, "1772928000000\n", good), (4, "2026-03-08T00:00:00Z", late)]
    messages = spark.createDataFrame(rows, "message_id bigint, ts string, value string")
    codes = {r.message_id: r.error_code for r in validate.validate_messages(messages).collect()}
    assert codes == {1: None, 2: "bad_event_time", 3: "bad_event_time", 4: "bad_timestamp:timestamp"}
    [event] = validate.typed_events(messages).collect()
    assert event.latitude == float("inf") and event.meter_reading == 1.0


def test_only_the_asked_fields_are_read_and_all_are_checked(spark):
    # The second payload is made up for this test: a field that is not asked for has the wrong type.
    msgs = _messages(spark, [M1, json.dumps(_payload(latitude="north")), M4], ts=["2019-09-09T11:42:48Z"] * 3)
    some = validate.typed_events(msgs, fields=("ride_id", "timestamp"))
    assert some.columns == ["message_id", "ride_id", "timestamp", "event_time"]
    assert some.collect() == validate.typed_events(msgs).select(*some.columns).collect()
    assert [r.message_id for r in some.collect()] == [0]


def test_one_check_gives_both_events_and_errors(spark, small_dir):
    messages = read_table(spark, small_dir, "ride_messages")
    both = validate.events_and_errors(messages, carry=("message_id",), fields=("ride_id", "timestamp")).persist()
    events = validate.typed_events(messages, fields=("ride_id", "timestamp"))
    for side, expected in (("event", events), ("error", validate.error_records(messages))):
        got = both.where(F.col(side).isNotNull()).select(f"{side}.*")
        assert got.columns == expected.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect())) != []
    assert both.count() == messages.count()
