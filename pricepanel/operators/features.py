"""The feature table and the row-level views over it.

build_features turns typed price lines into one row per (feed_id, asset, date):

1. drop lines without a readable date or close (before the lag, so a return spans dropped days);
2. keep one line per (feed_id, asset, date): latest arrived_at, then largest line_no, then largest
   fields (see LINE_ORDER). This is an aggregation with a map-side partial step, so a key delivered many times is
   collapsed before the shuffle instead of landing whole in one task;
3. lag the close within each series (feed_id, asset) by date. A series holds at most one row per
   calendar day, so window partitions stay bounded by the date span whatever the data volume;
4. derive calendar parts, labels, return and intraday range with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions import duckdb_sql as dsql
from pricepanel.functions.columns import day_name, month_name, pct_change
from pricepanel.sources.tables import drop_incomplete, typed_lines

SERIES = ["feed_id", "asset"]
KEY = ["feed_id", "asset", "date"]
#: What decides between several lines of one day; the largest wins, NULL being lowest.
LINE_ORDER = ["arrived_at", "line_no", "close", "high", "low", "open", "volume", "marketcap", "sno", "name", "symbol"]
LINE_FIELDS = ["sno", "name", "symbol", "high", "low", "open", "close", "volume", "marketcap"]

FEATURE_COLUMNS = [
    "feed_id", "asset", "date", "sno", "name", "symbol", "high", "low", "open", "close", "volume",
    "marketcap", "year", "month", "day_of_week", "day", "day_name", "month_name", "prev_close",
    "return_pct", "range_pct",
]

#: What a row says about its date, besides year and month.
LABELS = ["day_of_week", "day", "day_name", "month_name"]


def series_window() -> Window:
    """Rows of one series in date order. One window spec serves the lag and the rolling frames."""
    return Window.partitionBy(*SERIES).orderBy("date")


def latest_line_per_day(typed: DataFrame, whole: bool = False) -> DataFrame:
    """One whole line per (feed_id, asset, date): the largest in LINE_ORDER.

    The largest line begins with the largest first fields, so reports that need only the close, or
    only the close and the day's extremes, compare, read and shuffle no further fields. Keeps
    arrived_at and line_no so later merges can apply the same preference. Where all fields are used,
    `whole` shuffles each line once, without its first fields apart.
    """
    if whole:
        return typed.groupBy(*KEY).agg(F.max(F.struct(*LINE_ORDER)).alias("line")).select(*KEY, "line.*")
    closing, extremes = LINE_ORDER[:3], LINE_ORDER[:5]
    source = {c: "_line" for c in LINE_ORDER} | {c: "_extremes" for c in extremes} | {c: "_closing" for c in closing}
    return (
        typed.groupBy(*KEY)
        .agg(
            F.max(F.struct(*closing)).alias("_closing"),
            F.max(F.struct(*extremes)).alias("_extremes"),
            F.max(F.struct(*LINE_ORDER)).alias("_line"),
        )
        .select(*KEY, *[F.col(f"{source[c]}.{c}") for c in ("arrived_at", "line_no", *LINE_FIELDS)])
    )


def with_labels(rows: DataFrame, locale: str = "pt") -> DataFrame:
    """`rows` with the columns LABELS of their date."""
    weekday = F.dayofweek("date")
    labels = [weekday, F.dayofmonth("date"), day_name(weekday, locale), month_name(F.month("date"), locale)]
    return rows.withColumns(dict(zip(LABELS, labels)))


def add_features(winners: DataFrame, locale: str = "pt", carry: tuple[str, ...] = ()) -> DataFrame:
    """Calendar parts, labels, prev_close, return_pct and range_pct over one-row-per-day series.

    `carry` names extra columns of `winners` to keep after the feature columns.
    """
    # the labels follow from the date, so they are added once each series' rows are together
    followed = winners.select(*KEY, *LINE_FIELDS, *carry, F.lag("close").over(series_window()).alias("prev_close"))
    dated = followed.withColumns({"year": F.year("date"), "month": F.month("date")})
    return with_labels(dated, locale).select(
        *FEATURE_COLUMNS[:-2],
        pct_change("close", "prev_close").alias("return_pct"),
        pct_change("high", "low").alias("range_pct"),
        *carry,
    )


def build_features(lines: DataFrame, files: DataFrame, locale: str = "pt") -> DataFrame:
    """The feature table from raw price lines and the file table (see the module docstring)."""
    return add_features(latest_line_per_day(drop_incomplete(typed_lines(lines, files))), locale)


BUILD_FEATURE_TABLE_SQL = dsql.over_features("SELECT * FROM features")


def daily_returns(features: DataFrame) -> DataFrame:
    """prev_close and return_pct of every row."""
    return features.select(*KEY, "close", "prev_close", "return_pct")


DAILY_RETURNS_SQL = dsql.over_features(
    "SELECT feed_id, asset, date, close, prev_close, return_pct FROM features"
)


def intraday_range(features: DataFrame) -> DataFrame:
    """high, low and range_pct of every row; swapped high and low give a negative range."""
    return features.select(*KEY, "high", "low", "range_pct")


INTRADAY_RANGE_SQL = dsql.over_features("SELECT feed_id, asset, date, high, low, range_pct FROM features")


def calendar_features(dates: DataFrame, locale: str = "pt") -> DataFrame:
    """Calendar parts and labels for each distinct non-NULL date of a `date` column."""
    d = dates.select("date").where(F.col("date").isNotNull()).distinct()
    return d.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.dayofweek("date").alias("day_of_week"),
        day_name(F.dayofweek("date"), locale).alias("day_name"),
        month_name(F.month("date"), locale).alias("month_name"),
    )


CALENDAR_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT {dsql.parse_date('date')} AS date FROM price_lines)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       {dsql.day_name('dayofweek(date) + 1')} AS day_name, {dsql.month_name('month(date)')} AS month_name
FROM d WHERE date IS NOT NULL
"""


def select_asset(features: DataFrame, asset: str, exclude: bool = False) -> DataFrame:
    """Rows of one asset (exact, case-sensitive), or with exclude=True all other rows."""
    cond = F.col("asset") == F.lit(asset)
    return features.filter(~cond if exclude else cond)


SELECT_ASSET_SQL = dsql.over_features(
    "SELECT feed_id, asset, date, close, return_pct FROM features WHERE asset = 'Aurelion'"
)


def latest_snapshot(features: DataFrame) -> DataFrame:
    """Rows on the latest date of the whole table, returns computed before the filter.

    The latest date is a one-row aggregate, joined back as a left-semi join: no driver round trip,
    no unpartitioned window.
    """
    last = features.agg(F.max("date").alias("date"))
    return features.join(F.broadcast(last), "date", "left_semi")


LATEST_SNAPSHOT_SQL = dsql.over_features(
    "SELECT feed_id, asset, date, close, return_pct FROM features "
    "WHERE date = (SELECT max(date) FROM features)"
)


def feature_preview(features: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows by asset, date, feed_id (a top-n, not a global sort)."""
    return (
        features.select("date", "asset", "feed_id", "close", "return_pct")
        .orderBy("asset", "date", "feed_id")
        .limit(n)
    )


FEATURE_PREVIEW_SQL = dsql.over_features(
    "SELECT date, asset, feed_id, close, return_pct FROM features ORDER BY asset, date, feed_id LIMIT 5"
)
