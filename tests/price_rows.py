"""Price lines and file tables built by the tests."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

LINE_SCHEMA = (
    "path string, line_no long, sno double, name string, symbol string, date string, high double, "
    "low double, open double, close double, volume double, marketcap double, arrived_at timestamp"
)
FILE_SCHEMA = "path string, feed_id long, size_bytes long, modified_at timestamp, header string"


def ts(day: str, hour: int = 1) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)


def make_lines(spark, rows):
    """Price lines from (asset, date text, high, low, close) tuples, optionally followed by
    arrived_at, line_no and feed number. The values are made up for the tests."""
    out = []
    counters: dict[str, int] = {}
    for r in rows:
        asset, date, high, low, close = r[:5]
        arrived = r[5] if len(r) > 5 else None
        line_no = r[6] if len(r) > 6 else None
        feed = r[7] if len(r) > 7 else 1
        path = f"feeds/fd{feed:05d}/coin_{asset}.csv"
        counters[path] = counters.get(path, 1) + 1
        if line_no is None:
            line_no = counters[path]
        if arrived is None:
            arrived = ts("2026-07-01")
        out.append(
            (path, line_no, float(line_no - 1), asset, asset[:3].upper(), date, high, low, close, close, 100.0,
             1000.0, arrived)
        )
    return spark.createDataFrame(out, LINE_SCHEMA)


HEADER = "SNo,Name,Symbol,Date,High,Low,Open,Close,Volume,Marketcap"


def make_files(spark, lines_df):
    paths = sorted(r["path"] for r in lines_df.select("path").distinct().collect())
    rows = [(p, int(p.split("/")[1][2:]), 100, ts("2026-07-01"), HEADER) for p in paths]
    return spark.createDataFrame(rows, FILE_SCHEMA)
