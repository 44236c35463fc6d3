"""Named jobs: each reads the stored tables under `root` and returns one report as a DataFrame.

These are the entry points a scheduler or notebook calls; every one takes (spark, root), where
`root` is a folder (any Hadoop filesystem URI) holding the tables as `<name>.parquet`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators import (
    comovement, episodes, evidence, factors, features as feat, forecast, history, lead_lag, learning, market, portfolio, quality,
    seasonality, summary, volatility,
)
from pricepanel.operators.comovement import DEFAULT_BENCHMARK
from pricepanel.plans import incremental, scheduled
from pricepanel.session import scratch_path
from pricepanel.sources import manifest, price_csv, published, tables


def load_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table built from the stored price lines and file table."""
    return feat.build_features(
        tables.read_table(spark, root, "price_lines"), tables.read_table(spark, root, "price_files")
    )


def load_typed_lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.typed_lines(
        tables.read_table(spark, root, "price_lines"), tables.read_table(spark, root, "price_files")
    )


def _aligned(spark: SparkSession, root: str) -> DataFrame:
    return comovement.align_to_benchmark(load_features(spark, root), DEFAULT_BENCHMARK)


# Feature table and row-level views


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return load_features(spark, root)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return feat.daily_returns(load_features(spark, root))


def intraday_range(spark: SparkSession, root: str) -> DataFrame:
    return feat.intraday_range(load_features(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.calendar_features(tables.coerce_price_types(tables.read_table(spark, root, "price_lines")))


def select_asset(spark: SparkSession, root: str) -> DataFrame:
    return feat.select_asset(load_features(spark, root), DEFAULT_BENCHMARK).select(
        *feat.KEY, "close", "return_pct"
    )


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return feat.latest_snapshot(load_features(spark, root)).select(*feat.KEY, "close", "return_pct")


def feature_preview(spark: SparkSession, root: str) -> DataFrame:
    return feat.feature_preview(load_features(spark, root))


# Raw-line cleaning


def coerce_price_types(spark: SparkSession, root: str) -> DataFrame:
    return tables.coerce_price_types(tables.read_table(spark, root, "price_lines"))


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.drop_incomplete_rows(tables.read_table(spark, root, "price_lines"))


def quarantine_invalid_lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.write_quarantine(tables.read_table(spark, root, "price_lines"), scratch_path(spark, "quarantine"))


def union_panels(spark: SparkSession, root: str) -> DataFrame:
    """Dollar-quoted lines as one panel, the rest as another with an extra column, stacked by name."""
    lines = tables.read_table(spark, root, "price_lines")
    files = tables.read_table(spark, root, "price_files").select("path", "feed_id")
    feeds = tables.read_table(spark, root, "feeds").select("feed_id", "quote_currency")
    tagged = lines.join(files, "path", "left").join(feeds, "feed_id", "left")
    dollar = F.coalesce(F.col("quote_currency").isin("USD", "USDT"), F.lit(False))
    a = tagged.where(dollar).select("close", "date", "path", "line_no")
    b = tagged.where(~dollar).select("path", "line_no", "date", "close", "volume")
    return tables.union_panels(a, b).select("path", "line_no", "date", "close", "volume")


# Seasonality


def monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.monthly_seasonality(load_features(spark, root))


def weekday_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.weekday_seasonality(load_features(spark, root))


def asset_weekday_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.asset_weekday_seasonality(load_features(spark, root), DEFAULT_BENCHMARK)


def currency_monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.currency_monthly_seasonality(load_features(spark, root), tables.read_table(spark, root, "feeds"))


def asset_monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.asset_monthly_seasonality(load_features(spark, root))


def category_monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.category_monthly_seasonality(
        load_features(spark, root), tables.read_table(spark, root, "assets")
    )


def year_month_return_grid(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.year_month_return_grid(load_features(spark, root))


def weekday_month_grid(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.weekday_month_grid(load_features(spark, root))


def monthly_trend_labels(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.monthly_trend_labels(seasonality.monthly_seasonality(load_features(spark, root)))


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.return_histogram(load_features(spark, root))


def approx_monthly_median_return(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_monthly_median_return(load_features(spark, root))


def seasonality_significance(spark: SparkSession, root: str) -> DataFrame:
    return evidence.seasonality_significance(load_features(spark, root))


def seasonal_strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    return evidence.seasonal_strategy_backtest(load_features(spark, root))


# Volatility and extremes


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return volatility.rolling_volatility(load_features(spark, root), 30)


def multi_window_volatility(spark: SparkSession, root: str) -> DataFrame:
    return volatility.multi_window_volatility(load_features(spark, root))


def most_volatile_latest(spark: SparkSession, root: str) -> DataFrame:
    return volatility.most_volatile_latest(load_features(spark, root), 30, 10)


def daily_most_volatile(spark: SparkSession, root: str) -> DataFrame:
    return volatility.daily_most_volatile(load_features(spark, root), 30, 3)


def top_gains(spark: SparkSession, root: str) -> DataFrame:
    return volatility.top_gains(load_features(spark, root), 20)


def top_losses(spark: SparkSession, root: str) -> DataFrame:
    return volatility.top_losses(load_features(spark, root), 20)


def extreme_moves_per_asset(spark: SparkSession, root: str) -> DataFrame:
    return volatility.extreme_moves_per_asset(load_features(spark, root), 3)


def asset_summary(spark: SparkSession, root: str) -> DataFrame:
    return volatility.asset_summary(load_features(spark, root))


def volatility_ranking(spark: SparkSession, root: str) -> DataFrame:
    return volatility.volatility_ranking(volatility.asset_summary(load_features(spark, root)))


def volatility_classes(spark: SparkSession, root: str) -> DataFrame:
    return volatility.volatility_classes(volatility.asset_summary(load_features(spark, root)))


def asset_month_volatility(spark: SparkSession, root: str) -> DataFrame:
    return volatility.asset_month_volatility(load_features(spark, root))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return volatility.max_drawdown(load_features(spark, root))


def drawdown_recovery(spark: SparkSession, root: str) -> DataFrame:
    return volatility.drawdown_recovery(load_features(spark, root))


def extreme_move_aftermath(spark: SparkSession, root: str) -> DataFrame:
    return evidence.extreme_move_aftermath(load_features(spark, root), 50.0, 30)


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return volatility.approx_return_quantiles(load_features(spark, root))


# Co-movement


def benchmark_alignment(spark: SparkSession, root: str) -> DataFrame:
    return _aligned(spark, root)


def benchmark_comovement(spark: SparkSession, root: str) -> DataFrame:
    return comovement.benchmark_comovement(_aligned(spark, root))


def benchmark_beta(spark: SparkSession, root: str) -> DataFrame:
    return comovement.benchmark_beta(_aligned(spark, root))


def benchmark_correlation(spark: SparkSession, root: str) -> DataFrame:
    return comovement.benchmark_correlation(_aligned(spark, root))


def benchmark_relative_returns(spark: SparkSession, root: str) -> DataFrame:
    return comovement.benchmark_relative_returns(_aligned(spark, root))


def rolling_benchmark_correlation(spark: SparkSession, root: str) -> DataFrame:
    return comovement.rolling_benchmark_correlation(_aligned(spark, root), 30)


def rolling_benchmark_beta(spark: SparkSession, root: str) -> DataFrame:
    return comovement.rolling_benchmark_beta(_aligned(spark, root), 30)


def pairwise_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    return comovement.pairwise_return_correlation(load_features(spark, root), 30)


def comovement_components(spark: SparkSession, root: str) -> DataFrame:
    return comovement.comovement_components(load_features(spark, root), 0.8, 30)


# The market as a whole


def market_cap_index(spark: SparkSession, root: str) -> DataFrame:
    return market.market_cap_index(load_features(spark, root))


def cross_currency_close(spark: SparkSession, root: str) -> DataFrame:
    return market.cross_currency_close(load_features(spark, root), tables.read_table(spark, root, "feeds"), "USD")


def risk_balanced_portfolio_backtest(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.risk_balanced_portfolio_backtest(load_features(spark, root))


# Summaries and rollups


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    return summary.panel_coverage(load_features(spark, root))


def period_count(spark: SparkSession, root: str) -> DataFrame:
    return summary.period_count(load_features(spark, root))


def monthly_ohlcv_rollup(spark: SparkSession, root: str) -> DataFrame:
    return summary.monthly_ohlcv_rollup(load_features(spark, root))


def weekly_ohlcv_rollup(spark: SparkSession, root: str) -> DataFrame:
    return summary.weekly_ohlcv_rollup(load_features(spark, root))


# Data quality


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_row_report(load_typed_lines(spark, root))


def correction_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.correction_audit(load_typed_lines(spark, root))


def date_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_gap_report(load_features(spark, root))


def stale_series(spark: SparkSession, root: str) -> DataFrame:
    return quality.stale_series(load_features(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(load_typed_lines(spark, root))


def arrival_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.arrival_lag_stats(load_typed_lines(spark, root), tables.read_table(spark, root, "feeds"))


def name_symbol_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.name_symbol_mismatch(
        tables.read_table(spark, root, "price_lines"), tables.read_table(spark, root, "assets")
    )


def stable_asset_peg_deviation(spark: SparkSession, root: str) -> DataFrame:
    return quality.stable_asset_peg_deviation(
        load_features(spark, root), tables.read_table(spark, root, "feeds"), tables.read_table(spark, root, "assets")
    )


def cross_feed_close_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return quality.cross_feed_close_dispersion(load_features(spark, root), tables.read_table(spark, root, "feeds"))


def feed_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_quality_scorecard(
        load_typed_lines(spark, root),
        load_features(spark, root),
        tables.read_table(spark, root, "manifest_entries"),
        tables.read_table(spark, root, "price_files"),
        tables.read_table(spark, root, "price_lines"),
        tables.read_table(spark, root, "feeds"),
    )


def approx_daily_active_assets(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_daily_active_assets(load_features(spark, root))


# Files, manifest and the published table


def source_file_status(spark: SparkSession, root: str) -> DataFrame:
    return manifest.source_file_status(
        tables.read_table(spark, root, "manifest_entries"),
        tables.read_table(spark, root, "price_files"),
        tables.read_table(spark, root, "price_lines"),
    )


def manifest_coverage_by_feed(spark: SparkSession, root: str) -> DataFrame:
    return manifest.manifest_coverage_by_feed(
        tables.read_table(spark, root, "manifest_entries"),
        tables.read_table(spark, root, "price_files"),
        tables.read_table(spark, root, "price_lines"),
        tables.read_table(spark, root, "feeds"),
    )


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    return price_csv.normalize_column_names(tables.read_table(spark, root, "price_files"))


def publish_feature_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish the feature table (default: a fresh folder under the checkpoint root) and read it back."""
    output = output or scratch_path(spark, "published")
    published.write_partitioned(load_features(spark, root), output)
    return published.read_published(spark, output)


def published_table_sql(
    spark: SparkSession, root: str, output: str | None = None, year: int = 2026, month: int = 6
) -> DataFrame:
    """Publish, register the folder as a view and summarise one month with SQL (partition-pruned)."""
    output = output or scratch_path(spark, "published")
    published.write_partitioned(load_features(spark, root), output)
    return published.published_month_summary(spark, output, year, month)


INCREMENTAL_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def incremental_feature_upsert(
    spark: SparkSession, root: str, path: str | None = None, period: str = "quarter"
) -> DataFrame:
    """Publish lines that arrived before the cutoff, merge later arrivals one quarter at a time
    (`period`), and read the maintained table back."""
    path = path or scratch_path(spark, "upsert")
    return incremental.upsert_run(spark, load_typed_lines(spark, root), path, INCREMENTAL_CUTOFF, period)


def scheduled_update_runs(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Do the monthly runs from January 2026 on and return the reports that they filed."""
    return scheduled.scheduled_update_runs(
        tables.read_table(spark, root, "price_lines"),
        tables.read_table(spark, root, "price_files"),
        path or scratch_path(spark, "scheduled"),
        INCREMENTAL_CUTOFF,
    )


# Learned groupings


def volatility_regime_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.volatility_regime_clusters(load_features(spark, root))


def asset_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    return learning.asset_category_classifier(load_features(spark, root), tables.read_table(spark, root, "assets"))


FORECAST_FROM = dt.date(2025, 1, 1)


def volatility_forecast_run(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Learn from all that was known before 2025, save the model (at `path`, a new folder) and forecast from then on."""
    return forecast.volatility_forecast_run(load_features(spark, root), path or scratch_path(spark, "forecaster"), FORECAST_FROM)


# Past states, leads and episodes


def features_as_known_on(spark: SparkSession, root: str) -> DataFrame:
    return history.features_as_known_on(load_typed_lines(spark, root))


def lead_lag_correlation(spark: SparkSession, root: str) -> DataFrame:
    return lead_lag.lead_lag_correlation(load_features(spark, root))


def volatility_change_points(spark: SparkSession, root: str) -> DataFrame:
    return episodes.volatility_change_points(load_features(spark, root))


def calm_and_stormy_periods(spark: SparkSession, root: str) -> DataFrame:
    return episodes.calm_and_stormy_periods(load_features(spark, root))


def joint_crash_sets(spark: SparkSession, root: str) -> DataFrame:
    return episodes.joint_crash_sets(load_features(spark, root))


def seasonality_cube(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.seasonality_cube(
        load_features(spark, root), tables.read_table(spark, root, "feeds"), tables.read_table(spark, root, "assets")
    )


def market_factors(spark: SparkSession, root: str) -> DataFrame:
    return factors.market_factors(load_features(spark, root))


def similar_price_episodes(spark: SparkSession, root: str) -> DataFrame:
    return episodes.similar_price_episodes(load_features(spark, root))
