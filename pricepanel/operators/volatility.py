"""Volatility, extremes and drawdowns.

Rolling statistics use one window spec per series (feed_id, asset) ordered by date, so the lag of
the feature table and the rolling frames share a single shuffle and sort when chained. A series
has at most one row per day, so each window partition is bounded by the date span.

Top-k reports never sort the whole table: a global top-k is Spark's TakeOrderedAndProject (a
per-partition top-k, then a merge), and a per-group top-k is a row_number filter, which Spark
turns into a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions import duckdb_sql as dsql
from pricepanel.functions.stats import mean_2dp, stddev_2dp
from pricepanel.operators.features import KEY, SERIES, series_window
from pricepanel.operators.ordering import global_row_number


def rolling_stddev(r: str, window: int):
    """Sample stddev of r over this row and the window - 1 rows before it in the series, 2 places."""
    if window < 2:
        raise ValueError("window must be at least 2")
    return F.round(F.stddev_samp(r).over(series_window().rowsBetween(1 - window, 0)), 2)


def with_rolling_volatility(features: DataFrame, window: int = 30) -> DataFrame:
    return features.withColumn("rolling_volatility_pct", rolling_stddev("return_pct", window))


def rolling_volatility(features: DataFrame, window: int = 30) -> DataFrame:
    """Every row with its rolling volatility; partial windows count, so a series' third row is the
    first with a value."""
    return with_rolling_volatility(features, window).select(
        *KEY, "close", "return_pct", "rolling_volatility_pct"
    )


def _rolling_sql(window: int, alias: str) -> str:
    return dsql.rnd(
        f"stddev_samp(return_pct) OVER (PARTITION BY feed_id, asset ORDER BY date "
        f"ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)", 2
    ) + f" AS {alias}"


ROLLING_VOLATILITY_SQL = dsql.over_features(
    f"SELECT feed_id, asset, date, close, return_pct, {_rolling_sql(30, 'rolling_volatility_pct')} FROM features"
)


def multi_window_volatility(features: DataFrame, windows: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Rolling volatility over several row windows at once, all over the same sorted series."""
    return features.select(*KEY, *[rolling_stddev("return_pct", w).alias(f"vol_{w}") for w in windows])


MULTI_WINDOW_VOLATILITY_SQL = dsql.over_features(
    "SELECT feed_id, asset, date, "
    + ", ".join(_rolling_sql(w, f"vol_{w}") for w in (7, 30, 90))
    + " FROM features"
)


def most_volatile_latest(features: DataFrame, window: int = 30, k: int = 10) -> DataFrame:
    """Top k rolling volatilities on the latest date of the whole table (window applied first)."""
    rv = with_rolling_volatility(features, window)
    last = features.agg(F.max("date").alias("date"))
    return (
        rv.join(F.broadcast(last), "date", "left_semi")
        .where(F.col("rolling_volatility_pct").isNotNull())
        .orderBy(F.col("rolling_volatility_pct").desc(), "asset", "feed_id")
        .limit(k)
        .select(*KEY, "close", "rolling_volatility_pct")
    )


MOST_VOLATILE_LATEST_SQL = dsql.over_features(
    f"SELECT feed_id, asset, date, close, rolling_volatility_pct FROM ("
    f"SELECT *, {_rolling_sql(30, 'rolling_volatility_pct')} FROM features) "
    "WHERE date = (SELECT max(date) FROM features) AND rolling_volatility_pct IS NOT NULL "
    "ORDER BY rolling_volatility_pct DESC, asset, feed_id LIMIT 10"
)


def daily_most_volatile(features: DataFrame, window: int = 30, k: int = 3) -> DataFrame:
    """For each date, the k series with the highest rolling volatility, ranked 1..k."""
    rv = with_rolling_volatility(features, window).where(F.col("rolling_volatility_pct").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("rolling_volatility_pct").desc(), "asset", "feed_id")
    return (
        rv.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "feed_id", "asset", "rolling_volatility_pct")
    )


DAILY_MOST_VOLATILE_SQL = dsql.over_features(
    "SELECT date, CAST(rank AS INTEGER) AS rank, feed_id, asset, rolling_volatility_pct FROM ("
    "SELECT *, row_number() OVER (PARTITION BY date ORDER BY rolling_volatility_pct DESC, asset, feed_id) AS rank "
    f"FROM (SELECT *, {_rolling_sql(30, 'rolling_volatility_pct')} FROM features) "
    "WHERE rolling_volatility_pct IS NOT NULL) WHERE rank <= 3"
)


def _extremes(features: DataFrame, k: int, descending: bool) -> DataFrame:
    r = F.col("return_pct")
    return (
        features.where(r.isNotNull())
        .orderBy(r.desc() if descending else r.asc(), "date", "asset", "feed_id")
        .limit(k)
        .select("date", "asset", "feed_id", "close", "return_pct")
    )


def top_gains(features: DataFrame, k: int = 20) -> DataFrame:
    """The k highest non-NULL returns of the whole table; ties by date, asset, feed_id."""
    return _extremes(features, k, descending=True)


def top_losses(features: DataFrame, k: int = 20) -> DataFrame:
    """The k lowest non-NULL returns of the whole table; ties by date, asset, feed_id."""
    return _extremes(features, k, descending=False)


TOP_GAINS_SQL = dsql.over_features(
    "SELECT date, asset, feed_id, close, return_pct FROM features WHERE return_pct IS NOT NULL "
    "ORDER BY return_pct DESC, date, asset, feed_id LIMIT 20"
)
TOP_LOSSES_SQL = dsql.over_features(
    "SELECT date, asset, feed_id, close, return_pct FROM features WHERE return_pct IS NOT NULL "
    "ORDER BY return_pct ASC, date, asset, feed_id LIMIT 20"
)


def extreme_moves_per_asset(features: DataFrame, k: int = 3) -> DataFrame:
    """The k largest gains and k largest losses of every series, ranked 1..k by direction."""
    r = F.col("return_pct")
    base = features.where(r.isNotNull()).select(*KEY, "return_pct")
    gain = Window.partitionBy(*SERIES).orderBy(r.desc(), "date")
    loss = Window.partitionBy(*SERIES).orderBy(r.asc(), "date")
    ranked = base.select(
        *KEY, "return_pct", F.row_number().over(gain).alias("g"), F.row_number().over(loss).alias("l")
    ).where((F.col("g") <= k) | (F.col("l") <= k))
    moves = F.filter(
        F.array(
            F.struct(F.lit("gain").alias("direction"), F.col("g").alias("rank")),
            F.struct(F.lit("loss").alias("direction"), F.col("l").alias("rank")),
        ),
        lambda m: m["rank"] <= k,
    )
    return ranked.select(*KEY, "return_pct", F.explode(moves).alias("m")).select(
        *SERIES, "m.direction", F.col("m.rank").cast("int").alias("rank"), "date", "return_pct"
    )


EXTREME_MOVES_PER_ASSET_SQL = dsql.over_features(
    "SELECT feed_id, asset, direction, CAST(rank AS INTEGER) AS rank, date, return_pct FROM ("
    "SELECT feed_id, asset, 'gain' AS direction, row_number() OVER (PARTITION BY feed_id, asset "
    "ORDER BY return_pct DESC, date) AS rank, date, return_pct FROM features WHERE return_pct IS NOT NULL "
    "UNION ALL "
    "SELECT feed_id, asset, 'loss', row_number() OVER (PARTITION BY feed_id, asset "
    "ORDER BY return_pct ASC, date), date, return_pct FROM features WHERE return_pct IS NOT NULL"
    ") WHERE rank <= 3"
)


def asset_summary(features: DataFrame) -> DataFrame:
    """Whole-history profile per series, riskiest first."""
    return (
        features.groupBy(*SERIES)
        .agg(
            F.count(F.lit(1)).alias("trading_days"),
            mean_2dp("return_pct").alias("mean_return_pct"),
            stddev_2dp("return_pct").alias("volatility_pct"),
            F.round(F.max("close"), 2).alias("max_close"),
            F.round(F.min("close"), 2).alias("min_close"),
        )
        .orderBy(F.col("volatility_pct").desc_nulls_last(), "asset", "feed_id")
    )


ASSET_SUMMARY_SQL = dsql.over_features(
    f"SELECT feed_id, asset, count(*) AS trading_days, {dsql.mean2('return_pct')} AS mean_return_pct, "
    f"{dsql.std2('return_pct')} AS volatility_pct, {dsql.rnd('max(close)', 2)} AS max_close, "
    f"{dsql.rnd('min(close)', 2)} AS min_close FROM features GROUP BY feed_id, asset "
    "ORDER BY volatility_pct DESC NULLS LAST, asset, feed_id"
)


def volatility_ranking(summary: DataFrame) -> DataFrame:
    """Every series ranked by whole-history volatility, NULLs last; ties by asset, feed_id.

    Ranks come from a range-partitioned sort (global_row_number), never from one task holding
    every series.
    """
    ranked = global_row_number(
        summary.select("feed_id", "asset", "volatility_pct"),
        [F.col("volatility_pct").desc_nulls_last(), F.col("asset").asc(), F.col("feed_id").asc()],
        "rank",
    )
    return ranked.select("rank", "feed_id", "asset", "volatility_pct")


VOLATILITY_RANKING_SQL = dsql.over_features(
    "SELECT row_number() OVER (ORDER BY volatility_pct DESC NULLS LAST, asset, feed_id) AS rank, "
    f"feed_id, asset, volatility_pct FROM (SELECT feed_id, asset, {dsql.std2('return_pct')} AS volatility_pct "
    "FROM features GROUP BY feed_id, asset)"
)


def volatility_classes(summary: DataFrame, cutoffs: tuple[float, float, float] = (1.0, 5.0, 8.0)) -> DataFrame:
    """stable / moderate / high / extreme by volatility_pct, lower bounds inclusive; NULL stays NULL."""
    lo, mid, hi = cutoffs
    v = F.col("volatility_pct")
    cls = F.when(v < lo, "stable").when(v < mid, "moderate").when(v < hi, "high").when(v >= hi, "extreme")
    return summary.select(*SERIES, "volatility_pct", cls.alias("volatility_class"))


VOLATILITY_CLASSES_SQL = dsql.over_features(
    "SELECT feed_id, asset, v AS volatility_pct, CASE WHEN v < 1.0 THEN 'stable' WHEN v < 5.0 THEN 'moderate' "
    "WHEN v < 8.0 THEN 'high' WHEN v >= 8.0 THEN 'extreme' END AS volatility_class FROM ("
    f"SELECT feed_id, asset, {dsql.std2('return_pct')} AS v FROM features GROUP BY feed_id, asset)"
)


def asset_month_volatility(features: DataFrame) -> DataFrame:
    """Per series and calendar month of its history: rounded mean, volatility and row count."""
    return features.groupBy(*SERIES, "year", "month").agg(
        mean_2dp("return_pct").alias("mean_return_pct"),
        stddev_2dp("return_pct").alias("volatility_pct"),
        F.count(F.lit(1)).alias("observations"),
    )


ASSET_MONTH_VOLATILITY_SQL = dsql.over_features(
    f"SELECT feed_id, asset, year, month, {dsql.mean2('return_pct')} AS mean_return_pct, "
    f"{dsql.std2('return_pct')} AS volatility_pct, count(*) AS observations FROM features "
    "GROUP BY feed_id, asset, year, month"
)


def max_drawdown(features: DataFrame) -> DataFrame:
    """Worst peak-to-trough fall of each series' positive closes.

    The running peak carries the earliest date it was reached, so one running window and one
    aggregation over the same series partitioning give the drawdown and both dates.
    """
    w = series_window().rowsBetween(Window.unboundedPreceding, 0)
    pos = features.where(F.col("close") > 0).select(*KEY, "close")
    # Largest close so far; among equal closes the earliest date (largest negated day number).
    peak = F.max(F.struct(F.col("close").alias("p"), (-F.unix_date("date")).alias("nd"))).over(w)
    rows = pos.select(*KEY, "close", peak.alias("peak")).select(
        *KEY,
        ((F.col("peak.p") - F.col("close")) / F.col("peak.p") * 100).alias("dd"),
        F.col("peak.nd").alias("peak_nd"),
    )
    worst = F.max(F.struct("dd", (-F.unix_date("date")).alias("nd"), "peak_nd"))
    return (
        rows.groupBy(*SERIES)
        .agg(worst.alias("w"))
        .select(
            *SERIES,
            F.round("w.dd", 2).alias("max_drawdown_pct"),
            F.date_from_unix_date(-F.col("w.peak_nd")).alias("peak_date"),
            F.date_from_unix_date(-F.col("w.nd")).alias("trough_date"),
        )
    )


MAX_DRAWDOWN_SQL = dsql.over_features(
    """, pos AS (SELECT feed_id, asset, date, close FROM features WHERE close > 0),
run AS (SELECT *, max(close) OVER (PARTITION BY feed_id, asset ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM pos),
dd AS (SELECT *, (peak - close) / peak * 100 AS dd FROM run),
trough AS (SELECT feed_id, asset, date AS trough_date, dd, peak FROM dd
           QUALIFY row_number() OVER (PARTITION BY feed_id, asset ORDER BY dd DESC, date) = 1)
SELECT t.feed_id, t.asset, """ + dsql.rnd("t.dd", 2) + """ AS max_drawdown_pct,
       (SELECT min(p.date) FROM pos p WHERE p.feed_id = t.feed_id AND p.asset = t.asset
          AND p.date <= t.trough_date AND p.close = t.peak) AS peak_date, t.trough_date
FROM trough t"""
)


def drawdown_recovery(features: DataFrame) -> DataFrame:
    """Every fall of a series' positive closes below an earlier peak, and how long it took to recover.

    A fall lasts from the last date at the peak to the first later close at or above it. Its recovery
    is counted in days from its lowest close; both are NULL while the series is still under water.

    Columns: feed_id, asset, peak_date, trough_date, recovery_date, drawdown_pct, recovery_days.
    """
    before = F.max("close").over(series_window().rowsBetween(Window.unboundedPreceding, -1))
    rows = features.where(F.col("close") > 0).select(*KEY, "close", F.coalesce(F.col("close") >= before, F.lit(True)).alias("at_peak"))
    peak_date = F.max(F.when(F.col("at_peak"), F.col("date"))).over(series_window().rowsBetween(Window.unboundedPreceding, 0))
    falls = (
        rows.withColumn("peak_date", peak_date)
        .groupBy(*SERIES, "peak_date")
        .agg(F.max("close").alias("peak"), F.min(F.when(~F.col("at_peak"), F.struct("close", "date"))).alias("trough"))
        .withColumn("recovery_date", F.lead("peak_date").over(Window.partitionBy(*SERIES).orderBy("peak_date")))
    )
    return falls.where("trough is not null").select(
        *SERIES,
        "peak_date",
        F.col("trough.date").alias("trough_date"),
        "recovery_date",
        F.round((F.col("peak") - F.col("trough.close")) / F.col("peak") * 100, 2).alias("drawdown_pct"),
        F.date_diff("recovery_date", "trough.date").alias("recovery_days"),
    )


def open_drawdowns(closes: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Series that have fallen at least `threshold` percent from their peak and not recovered since.

    `closes` has feed_id, asset, date and close; closes of 0 or less don't count. The peak is the last
    day at the highest close of all. A partial rebound changes nothing.

    Columns: feed_id, asset, peak_date, peak_close; alert_date and alert_close, the first day the fall was that deep.
    """
    peak = F.max(F.struct("close", "date")).over(Window.partitionBy(*SERIES))
    since = closes.where("close > 0").select(*KEY, "close", peak.alias("peak")).where(F.col("date") > F.col("peak.date"))
    return (
        since.where((F.col("peak.close") - F.col("close")) / F.col("peak.close") * 100 >= threshold)
        .groupBy(*SERIES)
        .agg(F.max("peak").alias("peak"), F.min(F.struct("date", "close")).alias("alert"))
        .select(
            *SERIES,
            F.col("peak.date").alias("peak_date"),
            F.col("peak.close").alias("peak_close"),
            F.col("alert.date").alias("alert_date"),
            F.col("alert.close").alias("alert_close"),
        )
    )


def approx_return_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each series' returns (values from the data).

    Spark's percentile sketch has rank error about n / accuracy and merges partial sketches, so
    no series is sorted in one place.
    """
    r = F.col("return_pct")
    q = F.percentile_approx(r, [0.05, 0.5, 0.95], accuracy)
    return (
        features.where(r.isNotNull())
        .groupBy(*SERIES)
        .agg(F.count(r).alias("n"), q.alias("q"))
        .select(*SERIES, "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )
