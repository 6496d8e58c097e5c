"""Time columns: parsing instants, UTC truncation and the window id text.

Everything here is a built-in column expression, so it stays inside whole-stage
code generation. UTC results are computed from epoch milliseconds, so they do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with 'T', seconds, an optional 1-9 digit fraction and an
# offset (Z, +hh:mm or -hh:mm). Anything else is not an instant, nor is one with a line feed after it.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
# An event-time attribute made only of decimal digits is epoch milliseconds.
EPOCH_MILLIS_PATTERN = r"^[0-9]+\z"
# 9999-12-31T23:59:59.999Z, the last instant a Spark timestamp can hold.
MAX_EPOCH_MILLIS = 253402300799999

MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_millis(t: Column | str) -> Column:
    """Truncate (never round) a timestamp to whole milliseconds."""
    return F.date_trunc("millisecond", _col(t))


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 text with an offset -> UTC timestamp in whole milliseconds, else NULL.

    The pattern guard rejects forms the cast would accept (space instead of
    'T', no offset, a date alone, surrounding blanks); the cast then rejects
    impossible dates and times.
    """
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), truncate_millis(text.try_cast("timestamp")))


def event_time_from_attribute(ts: Column | str) -> Column:
    """The message's event time from its ``ts`` attribute, in whole milliseconds.

    Accepts an ISO-8601 instant with offset or a string of digits read as epoch
    milliseconds; anything else (null, blank, padded, date only, no offset,
    impossible dates) gives NULL.
    """
    ts = _col(ts)
    millis = ts.try_cast("bigint")
    return F.when(ts.rlike(ISO_INSTANT_PATTERN), truncate_millis(ts.try_cast("timestamp"))).when(
        ts.rlike(EPOCH_MILLIS_PATTERN) & millis.between(0, MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )


def _floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a bigint by a positive constant."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def utc_floor(t: Column | str, unit_millis: int) -> Column:
    """Truncate a timestamp to a whole UTC unit (minute, hour, ...)."""
    ms = F.unix_millis(_col(t))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(unit_millis)))


def utc_minute(t: Column | str) -> Column:
    return utc_floor(t, MILLIS_PER_MINUTE)


def utc_hour(t: Column | str) -> Column:
    return utc_floor(t, MILLIS_PER_HOUR)


def utc_date(t: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(_floor_div(F.unix_millis(_col(t)), MILLIS_PER_DAY).cast("int"))


def utc_minute_of_hour(t: Column | str) -> Column:
    ms = F.unix_millis(_col(t))
    return _floor_div(F.pmod(ms, F.lit(MILLIS_PER_HOUR)), MILLIS_PER_MINUTE).cast("int")


def _two_digits(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def format_utc_millis(t: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    ms = F.unix_millis(_col(t))
    ms_of_day = F.pmod(ms, F.lit(MILLIS_PER_DAY))
    day = F.date_from_unix_date(_floor_div(ms, MILLIS_PER_DAY).cast("int")).cast("string")
    hours = _floor_div(ms_of_day, MILLIS_PER_HOUR)
    minutes = _floor_div(F.pmod(ms_of_day, F.lit(MILLIS_PER_HOUR)), MILLIS_PER_MINUTE)
    seconds = _floor_div(F.pmod(ms_of_day, F.lit(MILLIS_PER_MINUTE)), 1000)
    millis = F.lpad(F.pmod(ms_of_day, F.lit(1000)).cast("string"), 3, "0")
    return F.concat(
        day,
        F.lit("T"),
        _two_digits(hours),
        F.lit(":"),
        _two_digits(minutes),
        F.lit(":"),
        _two_digits(seconds),
        F.lit("."),
        millis,
        F.lit("Z"),
    )


def format_window_id(start: Column | str, end: Column | str) -> Column:
    """The job's window id: ``[<start>..<end>)`` with both bounds in UTC milliseconds."""
    return F.concat(F.lit("["), format_utc_millis(start), F.lit(".."), format_utc_millis(end), F.lit(")"))


def seconds_between(begin: Column | str, end: Column | str) -> Column:
    """``end - begin`` in seconds with millisecond precision, as a double."""
    return (F.unix_millis(_col(end)) - F.unix_millis(_col(begin))) / F.lit(1000.0)
