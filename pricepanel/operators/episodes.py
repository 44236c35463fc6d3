"""Stretches of time in a series' history, and the days on which many assets fall together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.stats import stddev_2dp
from pricepanel.operators.comovement import DEFAULT_BENCHMARK
from pricepanel.operators.features import SERIES, series_window
from pricepanel.operators.volatility import with_rolling_volatility


def calm_and_stormy_periods(features: DataFrame, cutoff: float = 5.0, window: int = 30) -> DataFrame:
    """Each series' unbroken periods of rolling volatility from `cutoff` on (stormy) or below it (calm).

    Periods count rows, so calendar gaps don't end one; rows without a volatility do, and belong to none.
    Columns: feed_id, asset, first_date, last_date, state, rows, days (calendar days, both ends included),
    ongoing (whether it holds the series' last row, so that its length isn't known yet).
    """
    volatility = F.col("rolling_volatility_pct")
    state = F.when(volatility >= cutoff, "stormy").when(volatility < cutoff, "calm")
    rows = with_rolling_volatility(features, window).select(*SERIES, "date", state.alias("state"))
    begins = ~F.col("state").eqNullSafe(F.lag("state").over(series_window()))
    numbered = rows.withColumns(
        {"begins": begins.cast("int"), "series_end": F.max("date").over(Window.partitionBy(*SERIES))}
    ).withColumn("period", F.sum("begins").over(series_window()))
    return (
        numbered.where("state is not null")
        .groupBy(*SERIES, "period", "state", "series_end")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows"))
        .select(
            *SERIES,
            "first_date",
            "last_date",
            "state",
            "rows",
            (F.datediff("last_date", "first_date") + 1).alias("days"),
            (F.col("last_date") == F.col("series_end")).alias("ongoing"),
        )
    )


def best_periods(x: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Where periods begin so that squared differences from each period's mean, plus `penalty` for each further one, are least.

    Of all ways to cut the first j values, the best one ends with some last period from i on; the best cut
    before i is known by then.
    """
    n = len(x)
    if n < 2 * shortest:
        return [0]
    x = x - x.mean()
    total, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    cost, begin = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
    cost[0] = -penalty
    for j in range(shortest, n + 1):
        i = np.arange(0, j - shortest + 1)
        spread = squares[j] - squares[i] - (total[j] - total[i]) ** 2 / (j - i)
        whole = cost[i] + penalty + spread
        begin[j] = whole.argmin()
        cost[j] = whole[begin[j]]
    begins = [int(begin[n])]
    while begins[-1]:
        begins.append(int(begin[begins[-1]]))
    return begins[::-1]


def volatility_change_points(features: DataFrame, shortest: int = 30, penalty: float = 3.0) -> DataFrame:
    """Each series' history cut into periods of steady volatility, of `shortest` returns or more.

    Cuts minimise how far the logs of absolute returns are from their period's mean, plus `penalty` times
    the log of the number of returns for each further period. Logs keep single extreme days from
    making a period of their own. A series has one return a day at most, so it is cut in one piece.

    Columns: feed_id, asset, period (from 1), first_date, last_date, returns, volatility_pct (2 places).
    """
    returns = features.where(F.col("return_pct").isNotNull()).select(*SERIES, "date", "return_pct")

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        x = np.log(0.01 + rows["return_pct"].abs().to_numpy())
        begins = best_periods(x, penalty * np.log(len(x)), shortest)
        return rows.assign(period=np.searchsorted(begins, np.arange(len(x)), side="right"))

    periods = returns.groupBy(*SERIES).applyInPandas(cut, "feed_id long, asset string, date date, return_pct double, period int")
    return periods.groupBy(*SERIES, "period").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("returns"),
        stddev_2dp("return_pct").alias("volatility_pct"),
    )


def joint_crash_sets(features: DataFrame, threshold: float = -10, min_days: int = 5, min_share: float = 0.0005) -> DataFrame:
    """Sets of assets that often fell by the `threshold` percent or more on the same day of a feed.

    A crash day is a feed's date on which any asset crashes. A set is listed when all of it crashed on at
    least `min_days` crash days and on at least `min_share` of them all. Columns: assets (sorted), days,
    last_date.
    """
    crashes = features.where(F.col("return_pct") <= threshold)
    days = crashes.groupBy("feed_id", "date").agg(F.collect_set("asset").alias("items")).persist()
    try:
        total = days.count()
        least = max(min_days, min_share * total)
        # a little lower, as the share is turned back into a count; the count itself decides below
        mined = FPGrowth(minSupport=min(1.0, least / max(total, 1) * (1 - 1e-9))).fit(days)
        sets = mined.freqItemsets.where(F.size("items") > 1).select(F.sort_array("items").alias("assets"), F.col("freq").alias("days"))
        sets = sets.where(F.col("days") >= least)
        by_asset = days.select("date", F.col("items").alias("crashed"), F.explode("items").alias("first"))
        together = F.size(F.array_intersect("assets", "crashed")) == F.size("assets")
        found = sets.withColumn("first", F.get("assets", F.lit(0))).join(by_asset, "first").where(together)
        return found.groupBy("assets", "days").agg(F.max("date").alias("last_date"))
    finally:
        days.unpersist()


def similar_price_episodes(features: DataFrame, benchmark: str = DEFAULT_BENCHMARK, window: int = 30) -> DataFrame:
    """Each series' past episode whose course is most like the benchmark's latest `window` rows on its feed, and what followed.

    Episodes are `window` rows in a row that end before those of the benchmark begin. Courses are logs of closes
    less their mean, so price levels don't matter; distance is the root of their mean squared difference. Of
    episodes within 1e-9 of the least distance, the latest counts. Rows without a positive close are left out.

    Columns: feed_id, asset, first_date, last_date, distance, next_change_pct (change of the close over the
    `window` rows after the episode; NULL where there are fewer).
    """
    closes = features.where(F.col("close") > 0).select(*SERIES, F.unix_date("date").alias("day"), "close")
    newest = F.row_number().over(Window.partitionBy("feed_id").orderBy(F.desc("day")))
    latest = closes.where(F.col("asset") == benchmark).withColumn("n", newest).where(F.col("n") <= window)
    patterns = closes.select(*SERIES).distinct().join(latest.select("feed_id", "day", "close"), "feed_id")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found, rows = [], rows.sort_values("day")
        own, pattern = rows[~rows["wanted"]], rows[rows["wanted"]]
        day, close = own["day"].to_numpy(), own["close"].to_numpy()
        ends = np.searchsorted(day, pattern["day"].min()) if len(pattern) == window else 0
        if ends >= window:
            wanted = np.log(pattern["close"].to_numpy())
            courses = np.lib.stride_tricks.sliding_window_view(np.log(close[:ends]), window)
            apart = courses - courses.mean(axis=1, keepdims=True) - (wanted - wanted.mean())
            distance = np.sqrt((apart**2).mean(axis=1))
            first = int(np.flatnonzero(distance <= distance.min() + 1e-9)[-1])
            last, later = first + window - 1, first + 2 * window - 1
            change = (close[later] - close[last]) / close[last] * 100 if later < len(close) else None
            found.append((own["feed_id"].iloc[0], own["asset"].iloc[0], int(day[first]), int(day[last]), distance[first], change))
        return pd.DataFrame(found, columns=["feed_id", "asset", "first", "last", "distance", "next_change_pct"])

    # a call holds one series, bounded by its days, and its feed's pattern
    rows = closes.withColumn("wanted", F.lit(False)).unionByName(patterns.withColumn("wanted", F.lit(True)))
    found = rows.groupBy(*SERIES).applyInPandas(search, "feed_id long, asset string, first int, last int, distance double, next_change_pct double")
    dates = (F.date_from_unix_date(name).alias(f"{name}_date") for name in ("first", "last"))
    return found.select(*SERIES, *dates, "distance", "next_change_pct")
