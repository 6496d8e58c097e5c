"""Check message payloads against the ride schema and split them into events and errors.

Every message gets exactly one stable error code, or none. The first failure in
this order wins:

``malformed_json``        the payload is not one complete JSON value (empty, blank, broken,
                          or followed by more text)
``not_an_object``         valid JSON that is not an object
``missing_field:<f>``     a required field is absent (names are case-sensitive)
``null_field:<f>``        a required field is JSON null
``wrong_type:<f>``        a field has the wrong JSON type: strings for ``ride_id``,
                          ``ride_status`` and ``timestamp``; integer literals in 32-bit range for
                          ``point_idx`` and ``passenger_count``; numbers for the four doubles
``bad_timestamp:timestamp`` the payload time is not ISO-8601 with 'T', seconds and offset
``bad_event_time``        the payload is valid but the ``ts`` attribute is unusable

Fields are checked in schema order, each through the steps above. Unknown
fields, spacing and field order do not matter. Parsing uses Spark's variant
functions, which never fail a row, so bad input cannot fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionstream.functions.time import event_time_from_attribute, parse_iso_instant
from sessionstream.schemas import RIDE_EVENT_FIELDS

MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"
BAD_EVENT_TIME = "bad_event_time"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Internal column names; dropped before any result leaves this module.
_DOC = "_payload_doc"
_TOP = "_payload_top"
_WELL_FORMED = "_payload_well_formed"
_EVENT_TIME = "event_time"


def _field(name: str) -> str:
    return f"_f_{name}"


def _field_type(name: str) -> str:
    return f"_t_{name}"


def _variant_field(name: str) -> Column:
    return F.expr(f"variant_get({_TOP}, '$.{name}')")


def _parsed(messages: DataFrame, value_col: str) -> DataFrame:
    """Parse each payload once into a variant, with the checks that need the raw text.

    Spark's JSON reader stops after the first complete value and ignores what
    follows. Wrapping the payload as ``[payload]`` and requiring exactly one
    element catches trailing text, except text that closes the wrapper with
    ``]``; payloads holding a ``]`` therefore also go through an object wrapper,
    which rejects exactly that case.
    """
    v = F.col(value_col)
    doc = F.try_parse_json(F.concat(F.lit("["), v, F.lit("]")))
    closes_early = F.when(
        F.instr(v, "]") > 0,
        F.expr(f"json_object_keys(concat('{{\"k\":', `{value_col}`, '}}'))").isNull(),
    ).otherwise(F.lit(False))
    # Each look into the array copies the payload, so its element is taken once.
    first = messages.withColumn(_DOC, doc).withColumn(_TOP, F.expr(f"variant_get({_DOC}, '$[0]')"))
    well_formed = F.col(_TOP).isNotNull() & F.expr(f"variant_get({_DOC}, '$[1]')").isNull() & ~closes_early
    return first.withColumn(_WELL_FORMED, well_formed).withColumn(_TOP, F.when(F.col(_WELL_FORMED), F.col(_TOP)))


def with_payload(messages: DataFrame, value_col: str = "value", payload_col: str = "payload") -> DataFrame:
    """Add the payload as a variant, NULL unless it is exactly one JSON object."""
    df = _parsed(messages, value_col)
    is_object = F.col(value_col).rlike(r"^[ \t\n\r]*\{")
    return df.withColumn(payload_col, F.when(is_object, F.col(_TOP))).drop(_DOC, _TOP, _WELL_FORMED)


def with_error_code(
    messages: DataFrame,
    value_col: str = "value",
    ts_col: str = "ts",
    code_col: str = "error_code",
    keep_fields: bool = False,
) -> DataFrame:
    """Add ``error_code`` (NULL when valid) and ``event_time`` to each message.

    With ``keep_fields`` the per-field variants stay on the frame (as internal
    columns) so that :func:`typed_events` can read them without parsing again.
    """
    df = _parsed(messages, value_col)
    df = df.withColumn(_EVENT_TIME, event_time_from_attribute(F.col(ts_col)))
    for name, _ in RIDE_EVENT_FIELDS:
        df = df.withColumn(_field(name), _variant_field(name))
        df = df.withColumn(_field_type(name), F.expr(f"schema_of_variant({_field(name)})"))

    is_object = F.col(value_col).rlike(r"^[ \t\n\r]*\{")
    code = F.when(~F.col(_WELL_FORMED), F.lit(MALFORMED_JSON)).when(~is_object, F.lit(NOT_AN_OBJECT))
    for name, kind in RIDE_EVENT_FIELDS:
        field, field_type = F.col(_field(name)), F.col(_field_type(name))
        code = code.when(field.isNull(), F.lit(f"missing_field:{name}"))
        code = code.when(field_type == F.lit("VOID"), F.lit(f"null_field:{name}"))
        if kind == "int":
            as_long = F.expr(f"try_variant_get({_field(name)}, '$', 'bigint')")
            ok = (field_type == F.lit("BIGINT")) & as_long.between(INT32_MIN, INT32_MAX)
        elif kind == "double":
            ok = field_type.isin("BIGINT", "DOUBLE") | field_type.startswith("DECIMAL")
        else:
            ok = field_type == F.lit("STRING")
        code = code.when(~ok, F.lit(f"wrong_type:{name}"))
        if kind == "timestamp":
            text = F.expr(f"variant_get({_field(name)}, '$', 'string')")
            code = code.when(parse_iso_instant(text).isNull(), F.lit(f"bad_timestamp:{name}"))
    code = code.when(F.col(_EVENT_TIME).isNull(), F.lit(BAD_EVENT_TIME))
    df = df.withColumn(code_col, code)
    internal = [_DOC, _TOP, _WELL_FORMED] + [_field_type(n) for n, _ in RIDE_EVENT_FIELDS]
    if not keep_fields:
        internal += [_field(n) for n, _ in RIDE_EVENT_FIELDS]
    return df.drop(*internal)


def rows_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """The rows of ``df`` where ``condition`` holds, projected to ``columns``.

    A plain filter on a column derived from the payload would be pushed below
    the projections that parse it, with the parse inlined once per field. Packing
    each kept row into a one-element array and expanding it keeps the condition
    on the already parsed row, so each payload is parsed once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def validate_messages(messages: DataFrame, id_col: str = "message_id") -> DataFrame:
    """One row per message, copies kept: its id and error code (NULL when valid)."""
    return with_error_code(messages).select(id_col, "error_code")


def split_valid_invalid(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two complementary outputs: (valid messages, invalid messages), each with its code.

    Both come from one checked frame, so every message lands on exactly one side.
    """
    checked = with_error_code(messages)
    columns = [F.col(c) for c in checked.columns]
    return (
        rows_where(checked, F.col("error_code").isNull(), columns),
        rows_where(checked, F.col("error_code").isNotNull(), columns),
    )


def _typed_columns(fields: tuple[str, ...] | None) -> list[Column]:
    """The ride fields in ``fields`` (None: all nine) as their types. Only valid messages can be read so."""
    cols = []
    for name, kind in RIDE_EVENT_FIELDS:
        if fields is not None and name not in fields:
            continue
        f = _field(name)
        if kind == "string":
            cols.append(F.expr(f"variant_get({f}, '$', 'string')").alias(name))
        elif kind == "int":
            cols.append(F.expr(f"variant_get({f}, '$', 'int')").alias(name))
        elif kind == "double":
            # A number that the parser kept as a double is taken as it is, also when it is too large
            # for one. Of any other number, its own text, read as a double, is the nearest double.
            number = F.when(F.expr(f"schema_of_variant({f})") == "DOUBLE", F.expr(f"try_variant_get({f}, '$', 'double')"))
            cols.append(number.otherwise(F.expr(f"to_json({f})").try_cast("double")).alias(name))
        else:
            cols.append(parse_iso_instant(F.expr(f"variant_get({f}, '$', 'string')")).alias(name))
    return cols


def typed_events(
    messages: DataFrame, carry: tuple[str, ...] = ("message_id",), fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Valid messages projected to the nine typed ride fields, or those in ``fields``, plus ``event_time``.

    All nine are checked in any case; reading one as its type takes further time.

    Strings are unescaped JSON strings kept as they are; integers and doubles are
    the JSON numbers (an integer literal for a double becomes e.g. ``6.0``); the
    payload ``timestamp`` is the UTC instant truncated to milliseconds.
    """
    checked = with_error_code(messages, keep_fields=True)
    cols = [*(F.col(c) for c in carry), *_typed_columns(fields), F.col(_EVENT_TIME)]
    return rows_where(checked, F.col("error_code").isNull(), cols)


def events_and_errors(messages: DataFrame, carry: tuple[str, ...], fields: tuple[str, ...] | None = None) -> DataFrame:
    """Every message checked once: the columns of ``typed_events`` in ``event``, or those of ``error_records`` in ``error``.

    The other of the two is null. Keep the frame (``persist``) before taking both apart, or payloads are parsed for each.
    """
    checked = with_error_code(messages, keep_fields=True)
    event = F.struct(*carry, *_typed_columns(fields), _EVENT_TIME)
    valid = F.col("error_code").isNull()
    return checked.select(F.when(valid, event).alias("event"), F.when(~valid, F.struct(*_error_columns())).alias("error"))


def _error_columns() -> list[Column]:
    return [
        F.col("value").alias("input_data"),
        F.col("error_code").alias("error_message"),
        F.col(_EVENT_TIME).alias("timestamp"),
    ]


def error_records(messages: DataFrame) -> DataFrame:
    """One error record per invalid message: raw payload, code and event time from ``ts``.

    The payload is kept byte for byte; the time is the message's event time, never
    the wall clock, and NULL when ``ts`` is unusable.
    """
    checked = with_error_code(messages)
    return rows_where(checked, F.col("error_code").isNotNull(), _error_columns())


def parse_outcome_counts(messages: DataFrame) -> DataFrame:
    """Valid, invalid and total message counts over the whole input."""
    checked = with_error_code(messages).select("error_code")
    return checked.agg(
        F.count_if(F.col("error_code").isNull()).alias("valid_count"),
        F.count_if(F.col("error_code").isNotNull()).alias("invalid_count"),
        F.count(F.lit(1)).alias("total_count"),
    )
