"""Scalar column functions: instants, window ids, routing and versions."""

from sessionstream.functions.routing import (
    change_version,
    destination_name,
    shard_of,
    shard_table_name,
    trigger_rank,
)
from sessionstream.functions.time import (
    event_time_from_attribute,
    format_utc_millis,
    format_window_id,
    parse_iso_instant,
    seconds_between,
    truncate_millis,
    utc_date,
    utc_floor,
    utc_hour,
    utc_minute,
    utc_minute_of_hour,
)

__all__ = [
    "change_version",
    "destination_name",
    "event_time_from_attribute",
    "format_utc_millis",
    "format_window_id",
    "parse_iso_instant",
    "seconds_between",
    "shard_of",
    "shard_table_name",
    "trigger_rank",
    "truncate_millis",
    "utc_date",
    "utc_floor",
    "utc_hour",
    "utc_minute",
    "utc_minute_of_hour",
]
