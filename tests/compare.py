"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLE_NAMES = [
    "people", "athletes", "teams", "sport_positions", "roster", "ratios", "ingredients",
    "meals", "ingredients_in_meals", "addresses", "deliveries", "selections",
    "custom_meal_ingredients", "meal_timeframes", "accommodative_meals", "athlete_accommodations",
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem",
]

_connections: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``source_dir``."""
    if source_dir not in _connections:
        con = duckdb.connect()
        for name in TABLE_NAMES:
            path = os.path.join(source_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _connections[source_dir] = con
    return _connections[source_dir]


def normalise(value, digits: int = 9):
    if isinstance(value, float):
        if value != value:
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df: DataFrame, digits: int = 9) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in df.collect())


def sql_rows(source_dir: str, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row)
                   for row in duck(source_dir).execute(sql).fetchall())


def _close(a: tuple, b: tuple, rel: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > rel * max(abs(x), abs(y), 1e-300):
                return False
        elif x != y:
            return False
    return True


def assert_same(df: DataFrame, source_dir: str, sql: str, digits: int = 9, rel: float = 2e-8) -> int:
    """Assert that ``df`` and the SQL give the same bag of rows; returns the row count.

    Floats are compared to ``digits`` significant digits; rows still unmatched then pair up
    when every float is within relative tolerance ``rel`` and all other values are equal.
    """
    got, want = rows_of(df, digits), sql_rows(source_dir, sql, digits)
    only_got, only_want = list((got - want).elements()), list((want - got).elements())
    for row in list(only_got):
        match = next((w for w in only_want if _close(row, w, rel)), None)
        if match is not None:
            only_got.remove(row)
            only_want.remove(match)
    if only_got or only_want:
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"only in Spark {only_got[:5]}; only in SQL {only_want[:5]}")
    return sum(got.values())


def assert_columns(df: DataFrame, spec: str) -> None:
    """Assert the result's column names and types, written as ``"a bigint, b string"``."""
    want = [tuple(part.strip().split(" ", 1)) for part in spec.split(", ")]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == [(n, t.strip()) for n, t in want], got
