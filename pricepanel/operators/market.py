"""The market as a whole: an index weighted by market capitalisation, and closes in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.features import KEY, series_window


def market_cap_index(features: DataFrame) -> DataFrame:
    """One index per feed over the series it quotes, each weighted by its market capitalisation.

    A series counts on a date when its close and previous close are above 0 and its previous row has
    a market capitalisation above 0, which is its weight. A date's growth is the weighted mean of
    close / prev_close; the level compounds the unrounded growths from 100.

    Columns: feed_id, date, members, return_pct, level. Dates without a member have no row.
    """
    weighted = features.select(*KEY, "close", "prev_close", F.lag("marketcap").over(series_window()).alias("weight"))
    growths = (
        weighted.where("close > 0 and prev_close > 0 and weight > 0")
        .groupBy("feed_id", "date")
        .agg(
            F.count(F.lit(1)).alias("members"),
            (F.sum(F.col("weight") * F.col("close") / F.col("prev_close")) / F.sum("weight")).alias("growth"),
        )
    )
    so_far = Window.partitionBy("feed_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return growths.select(
        "feed_id",
        "date",
        "members",
        F.round((F.col("growth") - 1) * 100, 2).alias("return_pct"),
        (F.product("growth").over(so_far) * 100).alias("level"),
    )


def cross_currency_close(features: DataFrame, feeds: DataFrame, target: str = "USD") -> DataFrame:
    """Every close converted to `target` with the cross rates that the day's own quotes imply.

    An asset's price in a currency is the median of its positive closes on the feeds that quote it.
    The rate from a currency is the median, over the assets priced in both, of target price / price.
    It is 1 for the target, and NULL on days when no asset is priced in both.

    Columns: feed_id, asset, date, quote_currency, close, rate, converted_close.
    """
    quoted = features.select(*KEY, "close").join(feeds.select("feed_id", "quote_currency"), "feed_id", "left")
    prices = (
        quoted.where("close > 0").groupBy("date", "asset", "quote_currency").agg(F.median("close").alias("price"))
    )
    in_target = prices.where(F.col("quote_currency") == target).select("date", "asset", F.col("price").alias("target_price"))
    rates = (
        prices.where(F.col("quote_currency") != target)
        .join(in_target, ["date", "asset"])
        .groupBy("date", "quote_currency")
        .agg(F.median(F.col("target_price") / F.col("price")).alias("cross_rate"))
    )
    rate = F.when(F.col("quote_currency") == target, 1.0).otherwise(F.col("cross_rate"))
    return (
        quoted.join(rates, ["date", "quote_currency"], "left")
        .select(*KEY, "quote_currency", "close", rate.alias("rate"))
        .withColumn("converted_close", F.col("close") * F.col("rate"))
    )
