"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("price_lines", "price_files", "manifest_entries", "feeds", "assets")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _same(got, expected) -> bool:
    """Equal, but for the last digits of floating-point sums, which depend on the order of summing."""
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-12, abs_tol=1e-9)
    return got == expected


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def compare(df, con, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree)."""
    problems = []
    cols, expected = rows_of_duck(con, sql)
    if list(df.columns) != list(cols):
        problems.append(f"columns {df.columns} != {cols}")
    got = rows_of_spark(df)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    if len(got) != len(expected):
        problems.append(f"rows {len(got)} != {len(expected)}")
    bad = [(g, e) for g, e in zip(got, expected) if not all(map(_same, g, e))]
    if bad:
        problems.append(f"{len(bad)} differing rows, first: {bad[:3]}")
    return problems
