"""How many independent forces drive the returns of a feed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _components(rows: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(assets, variance of each factor, [asset, factor]: weight) of one feed's returns, strongest factor first."""
    coded = rows.column("asset").combine_chunks().dictionary_encode()
    asset, returns = coded.indices.to_numpy(), rows.column("return_pct").to_numpy()
    days, day = np.unique(rows.column("day").to_numpy(), return_inverse=True)
    matrix = np.full((len(days), len(coded.dictionary)), np.nan)
    matrix[day, asset] = returns
    moving = np.nanmax(matrix, axis=0) > np.nanmin(matrix, axis=0)
    matrix = matrix[:, moving]
    standard = np.nan_to_num((matrix - np.nanmean(matrix, axis=0)) / np.nanstd(matrix, axis=0, ddof=1)) if moving.any() else matrix
    variances, weights = np.linalg.eigh(standard.T @ standard)
    weights = weights[:, ::-1]
    weights = weights * np.where(weights.sum(axis=0) < 0, -1, 1)  # a factor's direction is free; most weights are positive
    return coded.dictionary.filter(pa.array(moving)), np.maximum(variances[::-1], 0), weights


def _by_feed(features: DataFrame):
    """Each feed's returns: one row for each asset and day, so a feed is bounded by both."""
    returns = features.where(F.col("return_pct").isNotNull())
    return returns.select("feed_id", "asset", F.unix_date("date").alias("day"), "return_pct").groupBy("feed_id")


def market_factors(features: DataFrame) -> DataFrame:
    """The share of each feed's movement that its common factors explain, strongest first.

    Factors are the principal components of the assets' standardised returns; a day without a return
    counts as an average one. Assets whose returns never change have no part. There are as many factors as assets.
    Columns: feed_id, factor (from 1), explained_pct, cumulative_pct (4 places).
    """

    def shares(rows: pa.Table) -> pa.Table:
        _, variances, _ = _components(rows)
        share = 100 * variances / max(variances.sum(), np.finfo(float).tiny)
        number = np.arange(1, len(share) + 1, dtype=np.int32)
        return pa.table({"feed_id": np.full(len(share), rows.column("feed_id")[0].as_py()), "factor": number, "share": share, "sum": np.cumsum(share)})

    found = _by_feed(features).applyInArrow(shares, "feed_id long, factor int, share double, sum double")
    return found.select("feed_id", "factor", F.round("share", 4).alias("explained_pct"), F.round("sum", 4).alias("cumulative_pct"))


def factor_weights(features: DataFrame) -> DataFrame:
    """Each asset's weight in each factor of `market_factors`: feed_id, factor, asset, weight."""

    def weigh(rows: pa.Table) -> pa.Table:
        assets, _, weights = _components(rows)
        factor, asset = np.indices(weights.shape).reshape(2, -1)
        columns = {"feed_id": np.full(len(factor), rows.column("feed_id")[0].as_py()), "factor": (factor + 1).astype(np.int32)}
        return pa.table(columns | {"asset": assets.take(pa.array(asset)), "weight": weights[asset, factor]})

    return _by_feed(features).applyInArrow(weigh, "feed_id long, factor int, asset string, weight double")
