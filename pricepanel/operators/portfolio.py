"""Monthly portfolios of each feed's series, weighted by how calm the series were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.features import SERIES
from pricepanel.operators.volatility import with_rolling_volatility


def risk_balanced_portfolio_backtest(features: DataFrame, window: int = 30) -> DataFrame:
    """Growth of a portfolio that holds less of volatile series, against equal amounts of each.

    A month's members are the series whose last row of the month before has a close and a rolling
    volatility above 0. They are bought at that close and weighted by 1 / that volatility. Each grows to
    its last close above 0 in the month; without one it keeps its price. Levels compound all months so far.

    Every series gives one row for each of its months. That row counts twice, as the outcome of its own month and
    as the entry to the next, so members and outcomes meet in one aggregation instead of a join.

    Columns: feed_id, year, month, members, balanced_growth, equal_growth, balanced_level, equal_level.
    Months without rows of the feed, or without members, have no row.
    """
    number = (F.year("date") * 12 + F.month("date") - 1).alias("number")
    close, risk = F.col("last.close"), F.col("last.rolling_volatility_pct")
    months = (
        with_rolling_volatility(features, window)
        .groupBy(*SERIES, number)
        .agg(
            F.max(F.struct("date", "close", "rolling_volatility_pct")).alias("last"),
            F.max(F.when(F.col("close") > 0, F.struct("date", "close")))["close"].alias("outcome"),
        )
    )
    bought = (close > 0) & (risk > 0)
    outcome = F.struct(
        "number", F.lit(True).alias("traded"), "outcome", F.lit(None).cast("double").alias("entry"), F.lit(None).cast("double").alias("risk")
    )
    entry = F.struct(
        (F.col("number") + 1).alias("number"),
        F.lit(False).alias("traded"),
        F.lit(None).cast("double").alias("outcome"),
        F.when(bought, close).alias("entry"),
        F.when(bought, risk).alias("risk"),
    )
    members = (
        months.select(*SERIES, F.inline(F.array(outcome, entry)))
        .groupBy(*SERIES, "number")
        .agg(*(F.max(c).alias(c) for c in ("traded", "outcome", "entry", "risk")))
    )
    growth = F.when(F.col("entry").isNotNull(), F.coalesce(F.col("outcome") / F.col("entry"), F.lit(1.0)))
    portfolios = (
        members.withColumn("growth", growth)
        .groupBy("feed_id", "number")
        .agg(
            F.bool_or("traded").alias("traded"),
            F.count("growth").alias("members"),
            F.try_divide(F.sum(F.col("growth") / F.col("risk")), F.sum(1 / F.col("risk"))).alias("balanced_growth"),
            F.avg("growth").alias("equal_growth"),
        )
        .where("traded and members > 0")
    )
    so_far = Window.partitionBy("feed_id").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return portfolios.select(
        "feed_id",
        F.floor(F.col("number") / 12).cast("int").alias("year"),
        (F.col("number") % 12 + 1).cast("int").alias("month"),
        "members",
        "balanced_growth",
        "equal_growth",
        F.product("balanced_growth").over(so_far).alias("balanced_level"),
        F.product("equal_growth").over(so_far).alias("equal_level"),
    )
