"""Forecasts of each series' volatility over its next rows, from a model that is learned once and saved.

The model is a robust linear regression between logarithms: the volatility of the next 30 rows, from the
typical size of the series' returns lately and in all its history. One wrong price can multiply the volatility
of 30 rows, so single returns count little in the inputs, and far outliers count little in the fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.features import KEY, series_window
from pricepanel.operators.volatility import rolling_stddev
from pricepanel.session import reliable_checkpoint

#: Added to volatilities before their logarithm, so that calm series, down to 0, stay comparable.
FLOOR = 0.1
INPUTS = ["lately", "usually"]


def _level(volatility: Column | str) -> Column:
    return F.ln((F.col(volatility) if isinstance(volatility, str) else volatility) + FLOOR)


def volatility_outlook(features: DataFrame, window: int = 30) -> DataFrame:
    """Every row with at least `window` earlier ones and a volatility: what was known then, and what came.

    Columns: feed_id, asset, date, current_pct; the model's INPUTS; actual_pct and actual_date, the volatility
    and date `window` rows later (NULL near the end of a series).
    """
    rows, size = series_window(), _level(F.abs("return_pct"))
    measured = features.select(
        *KEY,
        F.row_number().over(rows).alias("place"),
        rolling_stddev("return_pct", window).alias("current_pct"),
        F.avg(size).over(rows.rowsBetween(1 - 3 * window, 0)).alias("lately"),
        F.avg(size).over(rows.rowsBetween(Window.unboundedPreceding, 0)).alias("usually"),
    )
    return measured.select(
        *measured.columns,
        F.lead("current_pct", window).over(rows).alias("actual_pct"),
        F.lead("date", window).over(rows).alias("actual_date"),
    ).where((F.col("place") > window) & F.col("current_pct").isNotNull()).drop("place")


def learn_forecaster(outlook: DataFrame, split: dt.date, path: str) -> str | None:
    """Learn from the rows whose outcome was known before `split` and save the model at `path`, a new folder.

    Returns `path`, or None if there is nothing to learn from.
    """
    known = outlook.where((F.col("actual_date") < F.lit(split)) & F.col("actual_pct").isNotNull())
    known = reliable_checkpoint(known.select(*INPUTS, _level("actual_pct").alias("outcome")))  # read many times while fitting
    if known.isEmpty():
        return None
    regression = LinearRegression(featuresCol="inputs", labelCol="outcome", predictionCol="level", loss="huber", epsilon=1.05)
    Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"), regression]).fit(known).write().save(path)
    return path


def forecast_volatility(outlook: DataFrame, model: str | None) -> DataFrame:
    """forecast_pct for every row of `outlook` by the model saved at `model`; without one, the current volatility.

    Columns: feed_id, asset, date, current_pct, forecast_pct, actual_pct.
    """
    forecast = F.col("current_pct")
    if model:
        outlook = PipelineModel.load(model).transform(outlook)
        forecast = F.greatest(F.exp("level") - FLOOR, F.lit(0.0))
    return outlook.select(*KEY, "current_pct", forecast.alias("forecast_pct"), "actual_pct")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: how many forecasts can be checked, and the mean error of theirs and of the current volatility.

    An error is the absolute difference of logarithms, so being wrong by half counts alike for calm and wild series.
    """
    checked = forecasts.where("actual_pct is not null")
    error = lambda c: F.avg(F.abs(_level(c) - _level("actual_pct")))
    return checked.agg(
        F.count(F.lit(1)).alias("forecasts"), error("forecast_pct").alias("forecast_error"), error("current_pct").alias("current_error")
    )


def volatility_forecast_run(features: DataFrame, path: str, split: dt.date) -> DataFrame:
    """Learn from what was known before `split`, save the model at `path`, and forecast every row from then on."""
    outlook = volatility_outlook(features)
    return forecast_volatility(outlook.where(F.col("date") >= F.lit(split)), learn_forecaster(outlook, split, path))
