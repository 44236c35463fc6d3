"""Parsing, cleaning and the one-line-per-day preference, on lines made up for the test."""

from __future__ import annotations

import datetime as dt

from price_rows import make_files, make_lines, ts
from pricepanel.functions.columns import parse_date_text
from pricepanel.functions.stats import mean_2dp
from pricepanel.operators.features import build_features
from pricepanel.sources import tables


def test_date_forms(spark):
    texts = ["2021-01-30 23:59:59", "2021-01-30", "2021-01-30T00:00:00Z", "30/01/2021", "", None,
             "2021-02-30", "2021-1-30", " 2021-01-30", "20210130"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_date_text("d")).collect()]
    day = dt.date(2021, 1, 30)
    assert got == [day, day, day, None, None, None, None, None, None, None]


def test_nan_counts_as_null_and_zero_close_stays(spark):
    nan = float("nan")
    lines = make_lines(spark, [
        ("A", "2021-01-01", 2.0, 1.0, 1.0),
        ("A", "2021-01-02", nan, 1.0, nan),  # NaN close: dropped
        ("A", "2021-01-03", 2.0, nan, 0.0),  # zero close stays, NaN low gives no range
        ("A", "2021-01-04", 2.0, 1.0, -1.0),
    ])
    f = build_features(lines, make_files(spark, lines)).orderBy("date").collect()
    assert [str(r.date) for r in f] == ["2021-01-01", "2021-01-03", "2021-01-04"]
    assert f[1].low is None and f[1].range_pct is None and f[1].return_pct == -100.0
    assert f[2].prev_close == 0.0 and f[2].return_pct is None


def test_latest_arrival_wins_then_line_then_close(spark):
    early, late = ts("2021-01-02"), ts("2021-03-01")
    lines = make_lines(spark, [
        ("A", "2021-01-01", 2.0, 1.0, 10.0, early, 2),
        ("A", "2021-01-02 23:59:59", 2.0, 1.0, 11.0, early, 3),
        ("A", "2021-01-02", 2.0, 1.0, 12.0, late, 3),   # correction, later arrival
        ("A", "2021-01-03", 2.0, 1.0, 13.0, early, 4),
        ("A", "2021-01-03", 2.0, 1.0, 14.0, early, 9),  # same arrival, larger line number
        ("A", "2021-01-04", 2.0, 1.0, 15.0, early, 5),
        ("A", "2021-01-04", 2.0, 1.0, 16.0, early, 5),  # full tie: larger close
        ("A", "2021-01-05", 2.0, 1.0, None, late, 6),   # later line without close is dropped first
        ("A", "2021-01-05", 2.0, 1.0, 17.0, early, 6),
    ])
    f = build_features(lines, make_files(spark, lines)).orderBy("date").collect()
    assert [r.close for r in f] == [10.0, 12.0, 14.0, 16.0, 17.0]
    assert f[1].return_pct == 20.0


def test_rounding_half_away_from_zero(spark):
    lines = make_lines(spark, [
        ("A", "2021-01-01", 1.0, 1.0, 100000.0),
        ("A", "2021-01-02", 1.0, 1.0, 100004.0),
        ("A", "2021-01-03", 1.0, 1.0, 100008.0),
        ("A", "2021-01-04", 1.0, 1.0, 100018.0),
    ])
    f = build_features(lines, make_files(spark, lines))
    a = [r.return_pct for r in f.where("asset = 'A'").orderBy("date").collect()]
    assert a == [None, 0.0, 0.0, 0.01]
    # Means of 2-place values that land on a tie round away from zero, whatever the partitioning.
    vals = spark.createDataFrame([(1, 0.01), (1, 0.02), (2, -0.01), (2, -0.02)], "g int, r double").repartition(4)
    got = {r.g: r.m for r in vals.groupBy("g").agg(mean_2dp("r").alias("m")).collect()}
    assert got == {1: 0.02, 2: -0.02}


def test_quarantine_split_is_exhaustive(spark, tmp_out):
    lines = make_lines(spark, [
        ("A", "2021-01-01", 1.0, 1.0, 1.0),
        ("A", "01/02/2021", 1.0, 1.0, 1.0),
        ("A", None, 1.0, 1.0, None),
        ("A", "2021-01-03", 1.0, 1.0, float("nan")),
        ("A", "2021-01-04", 1.0, 1.0, -5.0),
    ])
    clean, bad = tables.split_quarantine(lines)
    assert clean.count() == 2
    assert sorted(r.reason for r in bad.collect()) == ["bad_date", "bad_date", "no_close"]
    path = f"{tmp_out}/lines"
    assert sorted(map(repr, tables.write_quarantine(lines, path).collect())) == sorted(map(repr, bad.collect()))
    assert spark.read.parquet(f"{path}/state=clean").count() == 2


def test_union_panels_by_name(spark):
    a = spark.createDataFrame([(1.0, "d", "p", 1)], "close double, date string, path string, line_no long")
    b = spark.createDataFrame([("p", 1, "d", 1.0, 5.0)], "path string, line_no long, date string, close double, volume double")
    out = tables.union_panels(a, b, a).select("path", "line_no", "date", "close", "volume").collect()
    assert len(out) == 3
    assert sorted((r.volume is None) for r in out) == [False, True, True]


def test_calendar_labels(spark):
    from pricepanel.operators.features import calendar_features

    days = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2023, 3, 5),), (None,)], "date date")
    got = {str(r.date): (r.day_of_week, r.day_name, r.month_name) for r in calendar_features(days).collect()}
    assert got == {"2024-02-29": (5, "Quinta", "Fevereiro"), "2023-03-05": (1, "Domingo", "Março")}
