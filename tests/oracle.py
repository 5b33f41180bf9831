"""Comparing a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value.is_finite() else str(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _split(row):
    """(exact part, float part) of a normalized row."""
    exact = tuple(v if not isinstance(v, float) else "<f>" for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _grouped(rows):
    groups: dict = {}
    for row in rows:
        exact, floats = _split(tuple(_norm(v) for v in row))
        groups.setdefault(exact, []).append(floats)
    return {k: sorted(v) for k, v in groups.items()}


def _close(a, b) -> bool:
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(df, con, sql: str, columns: list[str] | None = None) -> None:
    """The Spark frame and the SQL result hold the same rows, any order.

    Non-float values must be equal; floats match within a relative 1e-9.
    """
    if columns is not None:
        assert df.columns == columns, f"columns {df.columns} != {columns}"
    got = _grouped(spark_rows(df))
    want = _grouped(duck_rows(con, sql))
    missing = [k for k in want if k not in got or len(got[k]) < len(want[k])]
    extra = [k for k in got if k not in want or len(want[k]) < len(got[k])]
    assert not missing and not extra, (
        f"{len(missing)} row groups missing, e.g. {missing[:3]}; "
        f"{len(extra)} unexpected, e.g. {extra[:3]}")
    bad = [k for k in want if not all(_close(a, b) for a, b in zip(got[k], want[k]))]
    assert not bad, f"float values differ for {bad[:3]}: {[(got[k], want[k]) for k in bad[:2]]}"
