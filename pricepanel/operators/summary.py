"""Panel-level summaries and OHLCV resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions import duckdb_sql as dsql
from pricepanel.operators.features import SERIES


def panel_coverage(features: DataFrame) -> DataFrame:
    """One row: first and last date and the number of rows; (NULL, NULL, 0) when empty."""
    return features.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("row_count")
    )


PANEL_COVERAGE_SQL = dsql.over_features(
    "SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS row_count FROM features"
)


def period_count(features: DataFrame) -> DataFrame:
    """One row: the number of distinct (year, month) pairs; 0 when empty.

    Distinct months are found with a grouped aggregation (at most a few hundred groups), so each
    partition sends only its own months through the shuffle.
    """
    return features.select("year", "month").distinct().agg(F.count(F.lit(1)).alias("periods"))


PERIOD_COUNT_SQL = dsql.over_features("SELECT count(DISTINCT (year, month)) AS periods FROM features")


def _ohlcv(features: DataFrame, *period: str | F.Column) -> DataFrame:
    """Bars per series and period: first open, last close, extreme high/low, summed volume, days."""
    return features.groupBy(*SERIES, *period).agg(
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.min(F.struct("date", "open"))["open"].alias("open"),
        F.max(F.struct("date", "close"))["close"].alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )


def monthly_ohlcv_rollup(features: DataFrame) -> DataFrame:
    """Monthly open/high/low/close/volume bars of each series; values not rounded."""
    return _ohlcv(features, "year", "month").select(
        *SERIES, "year", "month", "high", "low", "open", "close", "volume", "days"
    )


MONTHLY_OHLCV_ROLLUP_SQL = dsql.over_features(
    "SELECT feed_id, asset, year, month, max(high) AS high, min(low) AS low, arg_min_null(open, date) AS open, "
    "arg_max_null(close, date) AS close, sum(volume) AS volume, count(*) AS days FROM features "
    "GROUP BY feed_id, asset, year, month"
)


def weekly_ohlcv_rollup(features: DataFrame) -> DataFrame:
    """Weekly bars starting on the Monday on or before each date."""
    week_start = F.date_trunc("week", F.col("date")).cast("date").alias("week_start")
    return _ohlcv(features, week_start).select(
        *SERIES, "week_start", "high", "low", "open", "close", "volume", "days"
    )


WEEKLY_OHLCV_ROLLUP_SQL = dsql.over_features(
    "SELECT feed_id, asset, CAST(date_trunc('week', date) AS DATE) AS week_start, max(high) AS high, "
    "min(low) AS low, arg_min_null(open, date) AS open, arg_max_null(close, date) AS close, sum(volume) AS volume, "
    "count(*) AS days FROM features GROUP BY feed_id, asset, week_start"
)
