"""Whether patterns in past returns hold up: consistency over years, trading on them, what follows extremes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.stats import exact_sum
from pricepanel.operators.features import SERIES, series_window
from pricepanel.operators.ordering import global_row_number


def _total(r: Column) -> Column:
    """Exact sum of 2-place returns; one beyond a decimal's range leaves its days without a total."""
    return exact_sum(r.try_cast("decimal(38,2)"), r)


def seasonality_significance(features: DataFrame) -> DataFrame:
    """How consistently each month and weekday beat the rest of its year.

    A year's excess is the mean return inside the period minus the mean of the year's other returns,
    to 4 places; years that lack either don't count, and all others weigh equally. The t statistic
    is NULL when the excesses don't vary.

    Columns: kind ('month' or 'weekday'), period, years, years_above, mean_excess_pct, t_statistic.
    """
    periods = F.inline(
        F.array(
            F.struct(F.lit("month").alias("kind"), F.col("month").alias("period")),
            F.struct(F.lit("weekday").alias("kind"), F.col("day_of_week").alias("period")),
        )
    )
    r = F.col("return_pct")
    days = features.where(r.isNotNull()).groupBy("year", "month", "day_of_week")
    # from here on there are a few hundred rows a year at most
    sums = days.agg(_total(r).alias("total"), F.count(r).alias("n"))
    inside = sums.select("year", "total", "n", periods).groupBy("year", "kind", "period").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    )
    year = Window.partitionBy("year", "kind")
    others = inside.select(
        "kind",
        "period",
        (F.col("total").cast("double") / F.col("n")).alias("mean"),
        (F.sum("total").over(year) - F.col("total")).cast("double").alias("other_total"),
        (F.sum("n").over(year) - F.col("n")).alias("other_n"),
    ).where("other_n > 0")
    excess = F.col("excess")
    mean = F.coalesce(exact_sum(excess.try_cast("decimal(38,4)"), excess).cast("double") / F.count(excess), F.avg(excess))
    error = F.stddev_samp(excess) / F.sqrt(F.count(excess))
    return (
        others.select("kind", "period", F.round(F.col("mean") - F.col("other_total") / F.col("other_n"), 4).alias("excess"))
        .groupBy("kind", "period")
        .agg(
            F.count(excess).alias("years"),
            F.count_if(excess > 0).alias("years_above"),
            F.round(mean, 4).alias("mean_excess_pct"),
            F.round(F.try_divide(mean, F.when(F.max(excess) > F.min(excess), error)), 2).alias("t_statistic"),
        )
    )


def seasonal_strategy_backtest(features: DataFrame) -> DataFrame:
    """Growth of each series and year when held only in months whose mean return was positive in all
    earlier years together, against holding it throughout. The panel's first year has no row.

    Columns: feed_id, asset, year, invested_days, strategy_growth, hold_growth. Rows without a
    positive close and previous close leave growth unchanged.
    """
    months = features.groupBy("year", "month").agg(
        _total(F.col("return_pct")).alias("total"), F.count("return_pct").alias("n")
    )
    earlier = Window.partitionBy("month").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.round(F.try_divide(F.sum("total").over(earlier).cast("double"), F.sum("n").over(earlier)), 2)
    first = months.agg(F.min("year").alias("first_year"))
    seasons = months.select("year", "month", F.coalesce(mean > 0, F.lit(False)).alias("favoured")).join(
        F.broadcast(first), F.col("year") > F.col("first_year")
    )
    growth = F.when((F.col("close") > 0) & (F.col("prev_close") > 0), F.col("close") / F.col("prev_close")).otherwise(1.0)
    return (
        features.select(*SERIES, "year", "month", growth.alias("growth"))
        .join(seasons, ["year", "month"])
        .groupBy(*SERIES, "year")
        .agg(
            F.count_if("favoured").alias("invested_days"),
            F.product(F.when(F.col("favoured"), F.col("growth")).otherwise(1.0)).alias("strategy_growth"),
            F.product("growth").alias("hold_growth"),
        )
    )


def extreme_move_aftermath(features: DataFrame, threshold: float = 50.0, horizon: int = 30) -> DataFrame:
    """The typical change in price 1 to `horizon` rows after daily moves of at least `threshold` percent.

    Columns: direction ('gain' or 'loss'), rows_after, events (those with such a later row), higher
    (those that closed higher then), mean_change_pct, median_change_pct. Overlapping events all count.
    Medians are exact: changes are ranked in a distributed sort, so no group has to fit one task.
    """
    group = ["direction", "rows_after"]
    later = F.collect_list("close").over(series_window().rowsBetween(1, horizon))
    moves = features.select("close", "prev_close", "return_pct", later.alias("later"))
    events = moves.where((F.col("close") > 0) & (F.col("prev_close") > 0) & (F.abs("return_pct") >= threshold))
    changes = events.select(
        F.when(F.col("return_pct") > 0, "gain").otherwise("loss").alias("direction"),
        "close",
        F.posexplode("later").alias("place", "then"),
    ).select(
        "direction",
        (F.col("place") + 1).alias("rows_after"),
        (F.col("then") > F.col("close")).alias("rose"),
        ((F.col("then") - F.col("close")) / F.col("close") * 100).alias("change"),
    )
    ranked = global_row_number(changes, [F.col(c) for c in (*group, "change")], "rank")
    # two rows for each distance
    totals = ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("rose").alias("higher"),
        F.round(F.avg("change"), 2).alias("mean_change_pct"),
        F.min("rank").alias("first"),
    )
    from_first = F.col("rank") - F.col("first")
    medians = (
        ranked.join(F.broadcast(totals.select(*group, "events", "first")), group)
        .where(from_first.between(F.floor((F.col("events") - 1) / 2), F.floor(F.col("events") / 2)))
        .groupBy(*group)
        .agg(F.round(F.avg("change"), 2).alias("median_change_pct"))
    )
    return totals.drop("first").join(medians, group)
