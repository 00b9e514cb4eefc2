"""Row-set comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, show: int = 5) -> None:
    left, right = rows_of_spark(df), rows_of_duck(con, sql)
    only_spark, only_duck = left - right, right - left
    assert not only_spark and not only_duck, (
        f"spark rows {sum(left.values())}, duckdb rows {sum(right.values())}; "
        f"only in spark {list(only_spark.items())[:show]}; only in duckdb "
        f"{list(only_duck.items())[:show]}")
