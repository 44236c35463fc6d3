"""Which assets move some days before others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ("pairs", "sx", "sy", "sxx", "syy", "sxy")


def _shifted_sums(rows: pa.Table) -> pa.Table:
    """Sums over all pairs of assets of one feed, year and shift, from products of a days x assets matrix with itself.

    Returns are in hundredths, so the sums are exact for realistic values, in whatever order they are added.
    """
    feed, ahead = rows.column("feed_id")[0].as_py(), rows.column("days_ahead")[0].as_py()
    assets = rows.column("asset").combine_chunks().dictionary_encode()
    names, asset = assets.dictionary, assets.indices.to_numpy()
    day = rows.column("day").to_numpy()
    day = day - day.min()
    leads = rows.column("leads").to_numpy(zero_copy_only=False)
    follower = np.full((day.max() + 1 + ahead, len(names)), np.nan)
    follower[day, asset] = rows.column("cents").to_numpy()
    leader = np.full((day.max() + 1, len(names)), np.nan)
    leader[day[leads], asset[leads]] = rows.column("cents").to_numpy()[leads]
    follower = follower[ahead:]
    (x, here), (y, there) = ((np.nan_to_num(side), (~np.isnan(side)).astype(float)) for side in (leader, follower))
    sums = here.T @ there, x.T @ there, here.T @ y, (x * x).T @ there, here.T @ (y * y), x.T @ y
    a, b = np.nonzero((sums[0] > 0) & ~np.eye(len(names), dtype=bool))
    columns = {
        "feed_id": np.full(len(a), feed),
        "leader": names.take(pa.array(a)),
        "follower": names.take(pa.array(b)),
        "days_ahead": np.full(len(a), ahead, dtype=np.int32),
    }
    return pa.table(columns | {name: values[a, b] for name, values in zip(SUMS, sums)})


def lead_lag_correlation(features: DataFrame, max_days: int = 5, min_pairs: int = 30) -> DataFrame:
    """Correlation of each asset's returns with those of every other asset on the feed 1 to `max_days` days later.

    A return meets the one exactly so many calendar days later, where both exist. Combinations with fewer than
    `min_pairs` such pairs are left out. No rows are joined: each year's returns form a matrix, and shifted
    products of it give the sums of all pairs, which Spark adds up over the years.

    Columns: feed_id, leader, follower, days_ahead, pairs, correlation (4 places; NULL when a side is constant).
    """
    ahead = F.explode(F.sequence(F.lit(1), F.lit(max_days))).alias("days_ahead")
    returns = features.where(F.col("return_pct").isNotNull()).select(
        "feed_id", "asset", "date", F.unix_date("date").alias("day"), F.round(F.col("return_pct") * 100).alias("cents"), ahead
    )
    # the first days of a year also follow the last ones of the year before
    years = F.array_distinct(F.array(F.year("date"), F.year(F.date_sub("date", F.col("days_ahead")))))
    blocks = returns.withColumn("block", F.explode(years)).withColumn("leads", F.col("block") == F.year("date")).drop("date")
    kinds = "feed_id long, leader string, follower string, days_ahead int, " + ", ".join(f"{name} double" for name in SUMS)
    sums = (
        blocks.groupBy("feed_id", "block", "days_ahead")
        .applyInArrow(_shifted_sums, kinds)
        .groupBy("feed_id", "leader", "follower", "days_ahead")
        .agg(*(F.sum(name).alias(name) for name in SUMS))
        .where(F.col("pairs") >= min_pairs)
    )
    n, sx, sy = F.col("pairs"), F.col("sx"), F.col("sy")
    xx, yy = n * F.col("sxx") - sx * sx, n * F.col("syy") - sy * sy
    correlation = F.when((xx > 0) & (yy > 0), (n * F.col("sxy") - sx * sy) / (F.sqrt(xx) * F.sqrt(yy)))
    return sums.select(
        "feed_id", "leader", "follower", "days_ahead", n.cast("long").alias("pairs"), F.round(correlation, 4).alias("correlation")
    )
