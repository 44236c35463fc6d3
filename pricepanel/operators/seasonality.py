"""Seasonality reports: pooled return statistics by calendar month, weekday and other keys.

Every report is one grouped aggregation over the feature table. The groups are few (12 months,
7 weekdays, ...), so Spark's partial aggregation reduces each input partition to a handful of
rows before the shuffle; a hot month or asset cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions import duckdb_sql as dsql
from pricepanel.functions.columns import day_name, month_name
from pricepanel.functions.stats import mean_2dp, return_profile, stddev_2dp


def _profile_sql(keys: str, extra: str = "", where: str = "", order: str = "") -> str:
    return dsql.over_features(
        f"SELECT {keys}{extra}, {dsql.mean2('return_pct')} AS mean_return_pct, "
        f"{dsql.std2('return_pct')} AS volatility_pct, count(*) AS observations "
        f"FROM features {where} GROUP BY ALL {order}"
    )


def seasonality(features: DataFrame, *keys: str, r: str = "return_pct") -> DataFrame:
    """mean_return_pct, volatility_pct and observations of r for each group of `keys`."""
    return features.groupBy(*keys).agg(*return_profile(r))


def monthly_seasonality(features: DataFrame, locale: str = "pt") -> DataFrame:
    """Per calendar month, pooled over all series and years; month ascending."""
    return (
        seasonality(features, "month")
        .select("month", month_name("month", locale).alias("month_name"),
                "mean_return_pct", "volatility_pct", "observations")
        .orderBy("month")
    )


MONTHLY_SEASONALITY_SQL = _profile_sql("month", f", {dsql.month_name('month')} AS month_name", order="ORDER BY month")


def weekday_seasonality(features: DataFrame, locale: str = "pt") -> DataFrame:
    """Per day of week (1 = Sunday), pooled over all series; Sunday first."""
    return (
        seasonality(features, "day_of_week")
        .select("day_of_week", day_name("day_of_week", locale).alias("day_name"),
                "mean_return_pct", "volatility_pct", "observations")
        .orderBy("day_of_week")
    )


WEEKDAY_SEASONALITY_SQL = _profile_sql(
    "day_of_week", f", {dsql.day_name('day_of_week')} AS day_name", order="ORDER BY day_of_week"
)


def asset_weekday_seasonality(features: DataFrame, asset: str, locale: str = "pt") -> DataFrame:
    """Weekday profile of one asset (exact name), pooled over its feeds; empty if absent."""
    return (
        features.filter(F.col("asset") == F.lit(asset))
        .groupBy("day_of_week")
        .agg(mean_2dp("return_pct").alias("mean_return_pct"), stddev_2dp("return_pct").alias("volatility_pct"))
        .select("day_of_week", day_name("day_of_week", locale).alias("day_name"),
                "mean_return_pct", "volatility_pct")
        .orderBy("day_of_week")
    )


ASSET_WEEKDAY_SEASONALITY_SQL = dsql.over_features(
    f"SELECT day_of_week, {dsql.day_name('day_of_week')} AS day_name, "
    f"{dsql.mean2('return_pct')} AS mean_return_pct, {dsql.std2('return_pct')} AS volatility_pct "
    "FROM features WHERE asset = 'Aurelion' GROUP BY day_of_week ORDER BY day_of_week"
)


def currency_monthly_seasonality(features: DataFrame, feeds: DataFrame) -> DataFrame:
    """Monthly seasonality per quote currency of the feed.

    The feed table is small next to the feature table; the join strategy is left to Spark,
    which broadcasts it only when its measured size is under the broadcast threshold.
    """
    tagged = features.select("feed_id", "month", "return_pct").join(
        feeds.select("feed_id", "quote_currency"), "feed_id", "left"
    )
    return seasonality(tagged, "quote_currency", "month").orderBy("quote_currency", "month")


CURRENCY_MONTHLY_SEASONALITY_SQL = dsql.over_features(
    f"SELECT fd.quote_currency, f.month, {dsql.mean2('f.return_pct')} AS mean_return_pct, "
    f"{dsql.std2('f.return_pct')} AS volatility_pct, count(*) AS observations "
    "FROM features f LEFT JOIN feeds fd ON f.feed_id = fd.feed_id GROUP BY fd.quote_currency, f.month"
)


def asset_monthly_seasonality(features: DataFrame) -> DataFrame:
    """Monthly seasonality of each asset, pooled over its feeds and years."""
    return seasonality(features, "asset", "month").orderBy("asset", "month")


ASSET_MONTHLY_SEASONALITY_SQL = _profile_sql("asset, month")


def category_monthly_seasonality(features: DataFrame, assets: DataFrame) -> DataFrame:
    """Monthly seasonality by the curated category of the asset; unlabelled or unknown assets form
    one NULL category."""
    tagged = features.select("asset", "month", "return_pct").join(
        assets.select("asset", "category"), "asset", "left"
    )
    return seasonality(tagged, "category", "month").orderBy("category", "month")


CATEGORY_MONTHLY_SEASONALITY_SQL = dsql.over_features(
    f"SELECT a.category, f.month, {dsql.mean2('f.return_pct')} AS mean_return_pct, "
    f"{dsql.std2('f.return_pct')} AS volatility_pct, count(*) AS observations "
    "FROM features f LEFT JOIN assets a ON f.asset = a.asset GROUP BY a.category, f.month"
)


def year_month_return_grid(features: DataFrame) -> DataFrame:
    """Per (year, month): pooled return profile and the number of distinct assets."""
    return (
        features.groupBy("year", "month")
        .agg(*return_profile(), F.count_distinct("asset").alias("assets"))
        .orderBy("year", "month")
    )


YEAR_MONTH_RETURN_GRID_SQL = dsql.over_features(
    f"SELECT year, month, {dsql.mean2('return_pct')} AS mean_return_pct, "
    f"{dsql.std2('return_pct')} AS volatility_pct, count(*) AS observations, "
    "count(DISTINCT asset) AS assets FROM features GROUP BY year, month"
)


def weekday_month_grid(features: DataFrame) -> DataFrame:
    """Per (month, day_of_week), pooled over all series."""
    return seasonality(features, "month", "day_of_week").orderBy("month", "day_of_week")


WEEKDAY_MONTH_GRID_SQL = _profile_sql("month, day_of_week")


def monthly_trend_labels(monthly: DataFrame) -> DataFrame:
    """'up', 'down' or 'flat' by the sign of each month's rounded mean; NULL stays NULL."""
    m = F.col("mean_return_pct")
    trend = F.when(m > 0, "up").when(m < 0, "down").when(m == 0, "flat")
    return monthly.select("month", "month_name", "mean_return_pct", trend.alias("trend"))


MONTHLY_TREND_LABELS_SQL = dsql.over_features(
    f"SELECT month, {dsql.month_name('month')} AS month_name, m AS mean_return_pct, "
    "CASE WHEN m > 0 THEN 'up' WHEN m < 0 THEN 'down' WHEN m = 0 THEN 'flat' END AS trend "
    f"FROM (SELECT month, {dsql.mean2('return_pct')} AS m FROM features GROUP BY month)"
)


def return_histogram(features: DataFrame) -> DataFrame:
    """Counts of non-NULL returns in 1-point buckets; below -100 is -101, 100 and above is 100."""
    r = F.col("return_pct")
    bucket = F.when(r < -100, F.lit(-101)).when(r >= 100, F.lit(100)).otherwise(F.floor(r)).cast("int")
    return (
        features.where(r.isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("observations"))
        .orderBy("bucket")
    )


RETURN_HISTOGRAM_SQL = dsql.over_features(
    "SELECT CAST(CASE WHEN return_pct < -100 THEN -101 WHEN return_pct >= 100 THEN 100 "
    "ELSE floor(return_pct) END AS INTEGER) AS bucket, count(*) AS observations "
    "FROM features WHERE return_pct IS NOT NULL GROUP BY 1"
)


def seasonality_cube(features: DataFrame, feeds: DataFrame, assets: DataFrame) -> DataFrame:
    """Seasonality for every combination of feed, quote currency, asset category and month, with all subtotals.

    `level` names the dimensions of a row, joined by `+`, or is `all`. Dimensions outside the level are
    NULL, as are unknown currencies and categories inside it. All levels come from one pass over the rows.
    """
    dimensions = ["feed_id", "quote_currency", "category", "month"]
    categories = assets.groupBy("asset").agg(F.min("category").alias("category"))
    tagged = (
        features.select("feed_id", "asset", "month", "return_pct")
        .join(feeds.select("feed_id", "quote_currency"), "feed_id", "left")
        .join(categories, "asset", "left")
    )
    level = F.concat_ws("+", *(F.when(F.grouping(name) == 0, name) for name in dimensions))
    summed = tagged.cube(*dimensions).agg(level.alias("level"), *return_profile("return_pct"))
    named = F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level")
    return summed.select(named, *dimensions, "mean_return_pct", "volatility_pct", "observations")
