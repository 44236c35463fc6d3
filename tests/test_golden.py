"""Golden values on a 16-line panel: Alpha has a NULL close, Flat is constant and ends early,
Zero has a zero price. The benchmark is Bitcoin. All prices are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from price_rows import make_files, make_lines
from pricepanel.operators import comovement, seasonality, summary, volatility
from pricepanel.operators.features import build_features

N = None
PANEL = [
    ("Alpha", "2021-01-29", 11, 10, 10.0),
    ("Alpha", "2021-01-30", 12, 10, 12.0),
    ("Alpha", "2021-01-31", 12, 9, N),
    ("Alpha", "2021-02-01", 12, 8, 9.0),
    ("Alpha", "2021-02-02", 10, 9, 9.9),
    ("Bitcoin", "2021-01-29", 105, 95, 100.0),
    ("Bitcoin", "2021-01-30", 112, 100, 110.0),
    ("Bitcoin", "2021-01-31", 110, 88, 99.0),
    ("Bitcoin", "2021-02-01", 120, 96, 118.8),
    ("Bitcoin", "2021-02-02", 121, 110, 118.8),
    ("Flat", "2021-01-29", 1, 1, 1.0),
    ("Flat", "2021-01-30", 1, 1, 1.0),
    ("Flat", "2021-01-31", 1, 1, 1.0),
    ("Flat", "2021-02-01", 1, 1, 1.0),
    ("Zero", "2021-02-01", 1, 0, 0.0),
    ("Zero", "2021-02-02", 5, 4, 5.0),
]


@pytest.fixture(scope="module")
def feats(spark):
    rows = [(a, d, float(h), float(lo), c) for a, d, h, lo, c in PANEL]
    lines = make_lines(spark, rows)
    return build_features(lines, make_files(spark, lines)).cache()


def d(s):
    return dt.date.fromisoformat(s)


def test_feature_rows(feats):
    got = {(r.asset, str(r.date)): (r.prev_close, r.return_pct, r.range_pct) for r in feats.collect()}
    assert len(got) == 15
    assert got[("Alpha", "2021-01-29")] == (None, None, 10.0)
    assert got[("Alpha", "2021-02-01")] == (12.0, -25.0, 50.0)  # spans the dropped day
    assert got[("Alpha", "2021-02-02")] == (9.0, 10.0, 11.11)
    assert got[("Bitcoin", "2021-01-29")] == (None, None, 10.53)
    assert got[("Bitcoin", "2021-02-02")] == (118.8, 0.0, 10.0)
    assert got[("Zero", "2021-02-01")] == (None, None, None)  # zero low
    assert got[("Zero", "2021-02-02")] == (0.0, None, 25.0)  # zero previous close


def test_rolling_volatility(feats):
    w30 = {(r.asset, str(r.date)): r.rolling_volatility_pct for r in volatility.rolling_volatility(feats, 30).collect()}
    w3 = {(r.asset, str(r.date)): r.rolling_volatility_pct for r in volatility.rolling_volatility(feats, 3).collect()}
    assert w30[("Alpha", "2021-02-01")] == 31.82 and w30[("Alpha", "2021-02-02")] == 23.63
    assert w30[("Bitcoin", "2021-01-31")] == 14.14 and w30[("Bitcoin", "2021-02-02")] == 12.91
    assert w3[("Bitcoin", "2021-02-02")] == 15.28
    assert w30[("Flat", "2021-01-31")] == 0.0 and w30[("Flat", "2021-01-30")] is None
    assert w30[("Zero", "2021-02-02")] is None
    with pytest.raises(ValueError):
        volatility.rolling_volatility(feats, 1)


def test_seasonality(feats):
    monthly = [tuple(r) for r in seasonality.monthly_seasonality(feats).collect()]
    assert monthly == [(1, "Janeiro", 4.0, 11.4, 8), (2, "Fevereiro", 1.0, 16.73, 7)]
    weekday = {r.day_of_week: (r.day_name, r.mean_return_pct, r.volatility_pct, r.observations)
               for r in seasonality.weekday_seasonality(feats).collect()}
    assert weekday[1] == ("Domingo", -5.0, 7.07, 2)
    assert weekday[2] == ("Segunda", -1.67, 22.55, 4)
    assert weekday[3] == ("Terça", 5.0, 7.07, 3)
    assert weekday[6] == ("Sexta", None, None, 3)
    assert weekday[7] == ("Sábado", 10.0, 10.0, 3)


def test_comovement_and_correlation(feats):
    aligned = comovement.align_to_benchmark(feats, "Bitcoin")
    cm = [(r.asset, r.cross_moment, r.mean_return_pct, r.benchmark_mean_return_pct)
          for r in comovement.benchmark_comovement(aligned).collect()]
    assert cm == [("Flat", 0.0, 0.0, 6.67), ("Alpha", -100.0, 1.67, 10.0), ("Zero", None, None, 10.0)]
    corr = {r.asset: (r.covariance, r.correlation) for r in comovement.benchmark_correlation(aligned).collect()}
    assert corr["Flat"] == (0.0, None)
    assert corr["Alpha"] == (-175.0, -0.7406)
    assert corr["Zero"] == (None, None)
    assert comovement.align_to_benchmark(feats, "Nobody").count() == 0


def test_summary_and_extremes(feats):
    s = [(r.asset, r.trading_days, r.mean_return_pct, r.volatility_pct, r.max_close, r.min_close)
         for r in volatility.asset_summary(feats).collect()]
    assert s == [
        ("Alpha", 4, 1.67, 23.63, 12.0, 9.0),
        ("Bitcoin", 5, 5.0, 12.91, 118.8, 99.0),
        ("Flat", 4, 0.0, 0.0, 1.0, 1.0),
        ("Zero", 2, None, None, 5.0, 0.0),
    ]
    assert [r.asset for r in volatility.volatility_ranking(volatility.asset_summary(feats)).collect()] == [
        "Alpha", "Bitcoin", "Flat", "Zero"]
    cov = summary.panel_coverage(feats).first()
    assert (cov.first_date, cov.last_date, cov.row_count) == (d("2021-01-29"), d("2021-02-02"), 15)
    assert summary.period_count(feats).first().periods == 2
    latest = [(r.asset, r.rolling_volatility_pct) for r in volatility.most_volatile_latest(feats).collect()]
    assert latest == [("Alpha", 23.63), ("Bitcoin", 12.91)]
    gains = [(r.asset, str(r.date), r.return_pct) for r in volatility.top_gains(feats, 2).collect()]
    assert gains == [("Alpha", "2021-01-30", 20.0), ("Bitcoin", "2021-02-01", 20.0)]
    losses = [(r.asset, str(r.date), r.return_pct) for r in volatility.top_losses(feats, 2).collect()]
    assert losses == [("Alpha", "2021-02-01", -25.0), ("Bitcoin", "2021-01-31", -10.0)]


def test_volatility_classes_and_trends(spark):
    summary_rows = spark.createDataFrame(
        [(1, "a", 0.1), (1, "b", 3.8), (1, "c", 4.3), (1, "d", 5.1), (1, "e", 8.5), (1, "f", None), (1, "g", 1.0)],
        "feed_id long, asset string, volatility_pct double",
    )
    got = {r.asset: r.volatility_class for r in volatility.volatility_classes(summary_rows).collect()}
    assert got == {"a": "stable", "b": "moderate", "c": "moderate", "d": "high", "e": "extreme", "f": None,
                   "g": "moderate"}
    monthly = spark.createDataFrame(
        [(1, "Janeiro", 0.5), (2, "Fevereiro", -0.1), (3, "Março", 0.0), (4, "Abril", None)],
        "month int, month_name string, mean_return_pct double",
    )
    trends = {r.month: r.trend for r in seasonality.monthly_trend_labels(monthly).collect()}
    assert trends == {1: "up", 2: "down", 3: "flat", 4: None}
