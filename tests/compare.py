"""Row-multiset comparison of Spark results with DuckDB or plain Python results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp()) * 1_000_000 + value.microsecond
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_counter(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(got, expected, limit: int = 5) -> None:
    g, e = rows_counter(got), rows_counter(expected)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:limit]}; unexpected e.g. {list(extra)[:limit]}"
    )
