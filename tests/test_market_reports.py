"""Reports with expected values worked out by hand from small made-up panels, and what must hold on the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from price_rows import make_files, make_lines, ts
from pricepanel import jobs
from pricepanel.operators import evidence, market, seasonality, volatility
from pricepanel.operators.features import build_features, feature_preview, latest_snapshot, select_asset
from pricepanel.plans import scheduled
from pricepanel.sources.tables import read_table

D = dt.date.fromisoformat


def features_of(spark, closes, feed=1):
    """The feature table of {asset: [(date, close), ...]}."""
    rows = [(a, day, None, None, c, None, None, feed) for a, days in closes.items() for day, c in days]
    lines = make_lines(spark, rows)
    return build_features(lines, make_files(spark, lines))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_tied_lines_of_a_day_give_one_whole_line(spark):
    at = ts("2026-02-01")
    lines = make_lines(spark, [
        ("A", "2026-01-01", 5.0, 9.0, 1.0, at, 2),
        ("A", "2026-01-01", 6.0, 1.0, 1.0, at, 2),
        ("A", "2026-01-01", None, 99.0, 1.0, at, 2),
    ])
    row = build_features(lines, make_files(spark, lines)).first()
    assert (row.high, row.low) == (6.0, 1.0)


def test_drawdowns_end_at_the_old_peak(spark):
    f = features_of(spark, {"A": [
        ("2026-01-01", 10.0), ("2026-01-02", 10.0), ("2026-01-03", 5.0), ("2026-01-05", 5.0), ("2026-01-06", 10.0),
        ("2026-01-07", 0.0), ("2026-01-08", 9.0), ("2026-01-09", 8.0),
    ], "B": [("2026-01-01", 1.0), ("2026-01-02", 2.0)]})
    assert rows_of(volatility.drawdown_recovery(f)) == [
        (1, "A", D("2026-01-02"), D("2026-01-03"), D("2026-01-06"), 50.0, 3),
        (1, "A", D("2026-01-06"), D("2026-01-09"), None, 20.0, None),
    ]


def test_largest_drawdown_is_max_drawdown(spark, data_dir):
    root = str(data_dir / "sf0.001")
    worst = jobs.drawdown_recovery(spark, root).groupBy("feed_id", "asset").agg({"drawdown_pct": "max"})
    whole = jobs.max_drawdown(spark, root).where("max_drawdown_pct > 0").select("feed_id", "asset", "max_drawdown_pct")
    assert rows_of(worst.where("`max(drawdown_pct)` > 0")) == rows_of(whole)


def test_index_weighs_by_the_previous_day(spark):
    lines = make_lines(spark, [
        ("A", "2026-01-01", None, None, 10.0), ("A", "2026-01-02", None, None, 20.0), ("A", "2026-01-03", None, None, 10.0),
        ("B", "2026-01-01", None, None, 10.0), ("B", "2026-01-02", None, None, 10.0), ("B", "2026-01-03", None, None, 0.0),
    ]).selectExpr("* except (marketcap)", "case when path like '%A.csv' then 3000d else 1000d end marketcap")
    index = market.market_cap_index(build_features(lines, make_files(spark, lines)))
    # the second day grows by (3 * 2 + 1 * 1) / 4; on the third only A counts, and halves
    assert rows_of(index) == [(1, D("2026-01-02"), 2, 75.0, 175.0), (1, D("2026-01-03"), 1, -50.0, 87.5)]


def test_closes_are_converted_at_the_median_cross_rate(spark):
    day, other = "2026-01-01", "2026-01-02"
    lines = make_lines(spark, [
        ("A", day, None, None, 2.0, None, None, 1), ("B", day, None, None, 6.0, None, None, 1),
        ("A", day, None, None, 1.0, None, None, 2), ("B", day, None, None, 2.0, None, None, 2),
        ("C", day, None, None, -4.0, None, None, 2), ("C", other, None, None, 7.0, None, None, 2),
    ])
    feeds = spark.createDataFrame([(1, "USD"), (2, "EUR")], "feed_id long, quote_currency string")
    got = market.cross_currency_close(build_features(lines, make_files(spark, lines)), feeds)
    # A says 2 dollars to the euro, B says 3
    assert rows_of(got.select("feed_id", "asset", "date", "rate", "converted_close")) == [
        (1, "A", D(day), 1.0, 2.0), (1, "B", D(day), 1.0, 6.0),
        (2, "A", D(day), 2.5, 2.5), (2, "B", D(day), 2.5, 5.0),
        (2, "C", D(day), 2.5, -10.0), (2, "C", D(other), None, None),
    ]


def test_aftermath_counts_rows_not_days(spark):
    f = features_of(spark, {
        "A": [("2026-01-01", 10.0), ("2026-01-02", 20.0), ("2026-01-09", 30.0), ("2026-01-10", 10.0)],
        "B": [("2026-01-01", 10.0), ("2026-01-02", 20.0), ("2026-01-03", 22.0)],
    })
    # gains: A doubles, then rises by half (an event too); B doubles. A's last row, a loss, has no later row
    assert rows_of(evidence.extreme_move_aftermath(f, 50.0, 2)) == [
        ("gain", 1, 3, 2, -2.22, 10.0), ("gain", 2, 1, 0, -50.0, -50.0),
    ]


def test_significance_compares_a_month_with_the_rest_of_its_year(spark):
    days = []
    for year, january, march in ((2020, 4.0, 1.0), (2021, 3.0, 1.0), (2022, 5.0, None)):
        days += [(year, 1, 1, january)] + ([(year, 3, 1, march)] if march else [])
    f = spark.createDataFrame(days, "year int, month int, day_of_week int, return_pct double")
    months = evidence.seasonality_significance(f).where("kind = 'month'")
    # excesses of January: 3 and 2, so 2.5 / (0.7071 / 1.4142) = 5; 2022 has nothing to compare with
    assert rows_of(months) == [("month", 1, 2, 2, 2.5, 5.0), ("month", 3, 2, 0, -2.5, -5.0)]
    assert evidence.seasonality_significance(f).where("kind = 'weekday'").isEmpty()


def test_backtest_trades_on_earlier_years_only(spark):
    f = features_of(spark, {"A": [
        ("2020-01-01", 10.0), ("2020-01-02", 20.0), ("2020-02-01", 10.0),
        ("2021-01-01", 5.0), ("2021-02-01", 20.0), ("2022-01-01", 30.0), ("2022-02-01", 15.0),
    ]})
    # 2021: January was up (100 %), February down. 2022: January's mean is 25 %, February's 125 %
    assert rows_of(evidence.seasonal_strategy_backtest(f)) == [(1, "A", 2021, 1, 0.5, 2.0), (1, "A", 2022, 2, 0.75, 0.75)]


def test_small_views_and_weekday_profile(spark):
    f = features_of(spark, {"A": [("2026-01-04", 10.0), ("2026-01-05", 11.0)], "a": [("2026-01-04", 1.0)]})
    assert rows_of(select_asset(f, "A").select("date", "return_pct")) == [(D("2026-01-04"), None), (D("2026-01-05"), 10.0)]
    assert rows_of(latest_snapshot(f).select("asset", "return_pct")) == [("A", 10.0)]
    assert [tuple(r) for r in feature_preview(f, 2).select("asset", "date").collect()] == [("A", D("2026-01-04")), ("A", D("2026-01-05"))]
    profile = seasonality.asset_weekday_seasonality(f, "A").select("day_of_week", "mean_return_pct")
    assert rows_of(profile) == [(1, None), (2, 10.0)]


def test_run_times_reach_past_the_latest_arrival():
    first = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    assert scheduled.run_times(first, None) == [first]
    assert [t.month for t in scheduled.run_times(first, first.replace(month=2))] == [1, 2, 3]


@pytest.mark.parametrize("stopped_after", [None, 2])
def test_runs_file_reports_that_never_change(spark, data_dir, tmp_out, stopped_after):
    root = str(data_dir / "sf0.001")
    lines, files = read_table(spark, root, "price_lines"), read_table(spark, root, "price_files")
    first = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    out = f"{tmp_out}/runs"
    if stopped_after:
        early = lines.where("arrived_at < timestamp'2026-05-01 00:00:00'")
        before = rows_of(scheduled.scheduled_update_runs(early, files, out, first))
        assert len({r[0] for r in before}) == stopped_after
    reports = scheduled.scheduled_update_runs(lines, files, out, first)
    if stopped_after:
        assert set(before) <= set(rows_of(reports))
    last = reports.agg({"run_date": "max"}).first()[0]
    assert rows_of(reports.where(reports.run_date == last).drop("run_date")) == rows_of(jobs.monthly_seasonality(spark, root))
    whole = build_features(lines, files)
    published = scheduled.published_features(spark, out)
    assert published.count() == whole.count() and published.exceptAll(whole).isEmpty()
    assert scheduled.quarantined_lines(spark, out).count() == jobs.quarantine_invalid_lines(spark, root).count()
