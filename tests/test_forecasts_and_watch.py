"""Portfolios, forecasts and standing warnings against plain Python. All prices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from price_rows import LINE_SCHEMA, make_files, make_lines, ts
from pricepanel import jobs
from pricepanel.operators import forecast, portfolio, volatility
from pricepanel.operators.features import build_features
from pricepanel.operators.quality import feed_disagreement
from pricepanel.streaming import ingest, watch

DAY = dt.date(2025, 11, 20)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def random_lines(spark, seed: int, days: int, every: int = 1):
    """Lines of 3 assets on 4 feeds, some wrong, late or corrected."""
    rng, rows = random.Random(seed), []
    for feed in (1, 2, 3, 4):
        for asset in "ABC":
            price = 100.0
            for n in range(0, days, every):
                price *= rng.choice([0.8, 0.95, 1.0, 1.06, 1.2])
                close = rng.choice([price] * 12 + [0.0, None, -1.0])
                if asset != "C" or n % 70 < 25:  # C pauses for more than a month
                    day = str(DAY + dt.timedelta(n))
                    rows.append((asset, day, None, None, close, ts("2026-05-01", rng.randint(0, 20)), None, feed))
                    if rng.random() < 0.1:
                        rows.append((asset, day, None, None, price * 1.3, ts("2026-06-01", rng.randint(0, 20)), None, feed))
    return make_lines(spark, rows)


def test_portfolios_weigh_members_by_calm(spark):
    lines = random_lines(spark, 1, 160)
    features = build_features(lines, make_files(spark, lines))
    months = defaultdict(list)
    for r in sorted(map(tuple, volatility.rolling_volatility(features).select("feed_id", "asset", "date", "close", "rolling_volatility_pct").collect())):
        months[r[0], r[1], r[2].year * 12 + r[2].month - 1].append(r[3:])
    want, levels = {}, defaultdict(lambda: (1.0, 1.0))
    for feed, number in sorted({(f, n) for f, _, n in months}):
        members = []
        for asset in "ABC":
            close, risk = months.get((feed, asset, number - 1), [(0, None)])[-1]
            if close > 0 and risk:
                later = [c for c, _ in months.get((feed, asset, number), []) if c > 0]
                members.append((later[-1] / close if later else 1.0, 1 / risk))
        if members:
            growth = (sum(g * w for g, w in members) / sum(w for _, w in members), statistics.fmean(g for g, _ in members))
            levels[feed] = tuple(a * b for a, b in zip(levels[feed], growth))
            want[feed, number // 12, number % 12 + 1] = (len(members), *growth, *levels[feed])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in portfolio.risk_balanced_portfolio_backtest(features).collect()}
    assert got.keys() == want.keys() and {v[0] for v in want.values()} == {1, 2, 3}
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9)


def test_outlook_looks_30_rows_ahead_and_forecasts_do_not(spark):
    lines = random_lines(spark, 2, 150)
    features = build_features(lines, make_files(spark, lines)).where("asset = 'A'")
    series = defaultdict(list)
    for r in sorted(map(tuple, volatility.rolling_volatility(features).select("feed_id", "date", "rolling_volatility_pct").collect())):
        series[r[0]].append(r[1:])
    want = [
        (feed, day, v, *(rows[i + 30][::-1] if i + 30 < len(rows) else (None, None)))
        for feed, rows in series.items() for i, (day, v) in enumerate(rows) if i >= 30 and v is not None
    ]
    outlook = forecast.volatility_outlook(features)
    assert rows_of(outlook.select("feed_id", "date", "current_pct", "actual_pct", "actual_date")) == sorted(want, key=str)
    until = DAY + dt.timedelta(100)
    inputs = ["feed_id", "date", *forecast.INPUTS]
    cut = forecast.volatility_outlook(features.where(F.col("date") <= F.lit(until)))
    assert rows_of(cut.select(*inputs)) == rows_of(outlook.where(F.col("date") <= F.lit(until)).select(*inputs))


def test_forecasts_beat_the_current_volatility(spark, data_dir, tmp_out):
    root = str(data_dir / "sf0.01")
    forecasts = jobs.volatility_forecast_run(spark, root, f"{tmp_out}/model").cache()
    errors = forecast.forecast_errors(forecasts).first()
    assert errors.forecasts > 1000 and errors.forecast_error < errors.current_error
    assert forecasts.where("forecast_pct is null or forecast_pct < 0 or isnan(forecast_pct)").isEmpty()


def test_nothing_to_learn_from_leaves_the_current_volatility(spark, tmp_out):
    lines = random_lines(spark, 3, 60)
    features = build_features(lines, make_files(spark, lines))
    rows = forecast.volatility_forecast_run(features, f"{tmp_out}/model", DAY).collect()
    assert rows and all(r.forecast_pct == r.current_pct for r in rows)


@pytest.fixture(scope="module")
def watched(spark, tmp_path_factory):
    """Lines in three deliveries, the later ones with late and corrected days, and their file table."""
    lines = random_lines(spark, 4, 300, every=9).withColumn("part", F.pmod(F.hash("path", "date", "close"), F.lit(3))).cache()
    folder = str(tmp_path_factory.mktemp("run"))
    for part in range(3):
        lines.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{folder}/part={part}")
    return folder, lines.drop("part"), make_files(spark, lines)


def deliveries(spark, folder: str, parts: str):
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part={parts}/*.parquet")


def test_drawdown_alerts_follow_late_lines_and_a_restart(spark, watched, tmp_out):
    folder, lines, files = watched
    for parts in ("[01]", "*"):  # stopped after two deliveries, then started again
        query = watch.start_drawdown_alerts(deliveries(spark, folder, parts), lambda: files, tmp_out, 20.0, {"availableNow": True})
        ingest.run_until_caught_up([query])
    features = build_features(lines, files)
    series, want = defaultdict(list), []
    for feed, asset, day, close in sorted(map(tuple, features.select("feed_id", "asset", "date", "close").collect())):
        if close > 0:
            series[feed, asset].append((day, close))
    for key, rows in series.items():
        peak, peak_day = max((close, day) for day, close in rows)
        deep = [(day, close) for day, close in rows if day > peak_day and (peak - close) / peak * 100 >= 20]
        want += [(*key, peak_day, peak, *deep[0])] if deep else []
    assert rows_of(watch.streamed_drawdown_alerts(spark, tmp_out)) == sorted(want, key=str) and want
    open_falls = volatility.drawdown_recovery(features).where("recovery_date is null and drawdown_pct > 20.01")
    alerts = {r[:3] for r in want}
    assert {tuple(r) for r in open_falls.select("feed_id", "asset", "peak_date").collect()} <= alerts


def test_feed_disagreement_is_withdrawn_when_feeds_agree(spark, watched, tmp_out):
    folder, lines, files = watched
    feeds = spark.createDataFrame([(1, "USD"), (2, "USD"), (3, "EUR")], "feed_id long, quote_currency string")
    query = watch.start_feed_disagreement(deliveries(spark, folder, "*"), lambda: files, lambda: feeds, tmp_out, 5.0, {"availableNow": True})
    ingest.run_until_caught_up([query])
    currency, groups, want = {1: "USD", 2: "USD", 3: "EUR"}, defaultdict(list), []
    for feed, asset, day, close in build_features(lines, files).select("feed_id", "asset", "date", "close").collect():
        if feed in currency:
            groups[asset, day, currency[feed]].append((feed, close))
    for (asset, day, quoted), rows in groups.items():
        positive = [close for _, close in rows if close > 0]
        if len(positive) > 1:
            median = statistics.median(positive)
            want += [(f, asset, day, quoted, c, median, (c - median) / median * 100) for f, c in rows if abs((c - median) / median * 100) > 5]
    got = rows_of(watch.streamed_feed_disagreement(spark, tmp_out))
    want.sort(key=str)
    assert want and [r[:5] for r in got] == [r[:5] for r in want]
    assert all(math.isclose(a, b, rel_tol=1e-12) for x, y in zip(got, want) for a, b in zip(x[5:], y[5:]))


def test_closes_are_shuffled_once_to_be_compared_with_their_median(spark):
    day = dt.date(2024, 1, 2)
    closes = [(1, 100.0), (2, 102.0), (3, 120.0), (4, 0.0), (5, 7.0), (6, 9.0), (7, 900.0)]
    closes = spark.createDataFrame([(f, "a", day, c) for f, c in closes], "feed_id long, asset string, date date, close double")
    # feed 5 is alone in its currency, feed 6 has none, feed 7 is unknown
    currencies = [(1, "USD"), (2, "USD"), (3, "USD"), (4, "USD"), (5, "EUR"), (6, None)]
    feeds = F.broadcast(spark.createDataFrame(currencies, "feed_id long, quote_currency string"))
    found = feed_disagreement(closes, feeds)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.feed_id, r.median_close) for r in found.collect()) == [(3, 102.0), (4, 102.0)]
