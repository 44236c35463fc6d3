"""Co-movement with a benchmark asset and between assets of the same feed.

Alignment is an equi-join of the feature table with the benchmark's own rows on (feed_id, date).
The benchmark side has at most one row per feed and day, so the join never multiplies rows; its
size grows with the number of feeds, so the strategy is left to Spark's size-checked planning
(broadcast below the threshold, sort-merge with adaptive skew splitting above it).

Pairwise correlation avoids a self-join that would emit every pair of assets for every day.
Instead each (feed, year) block of returns becomes a dates x assets matrix and one matrix product
gives the pairwise sums for that block; blocks are summed per pair by Spark. A block is bounded by
366 days times the asset list, whatever the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions import duckdb_sql as dsql
from pricepanel.functions.stats import comoment_stats, exact_comoments, exact_sum, mean_2dp
from pricepanel.operators.features import KEY, SERIES, series_window
from pricepanel.session import reliable_checkpoint

DEFAULT_BENCHMARK = "Aurelion"


def align_to_benchmark(features: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Each non-benchmark row paired with the benchmark's return on the same feed and date.

    Only the exact benchmark name is excluded; rows without a benchmark row drop out.
    """
    is_bench = F.col("asset") == F.lit(benchmark)
    bench = features.where(is_bench).select("feed_id", "date", F.col("return_pct").alias("benchmark_return_pct"))
    others = features.where(~is_bench).select(*KEY, "return_pct")
    return others.join(bench, ["feed_id", "date"]).select(*KEY, "return_pct", "benchmark_return_pct")


ALIGNED_SQL = """, aligned AS (
  SELECT o.feed_id, o.asset, o.date, o.return_pct, b.return_pct AS benchmark_return_pct
  FROM features o JOIN features b ON o.feed_id = b.feed_id AND o.date = b.date
  WHERE b.asset = 'Aurelion' AND o.asset <> 'Aurelion')
"""

BENCHMARK_ALIGNMENT_SQL = dsql.over_features(
    ALIGNED_SQL + "SELECT feed_id, asset, date, return_pct, benchmark_return_pct FROM aligned"
)


def benchmark_comovement(aligned: DataFrame) -> DataFrame:
    """Per series: uncentred mean product of same-day returns (4 places) and each side's mean.

    The product of two 2-place returns is exact in decimal, so the mean product is reproducible.
    """
    r, b = F.col("return_pct"), F.col("benchmark_return_pct")
    exact = F.try_multiply(r.try_cast("decimal(38,2)"), b.try_cast("decimal(38,2)"))
    total = exact_sum(exact, r * b).cast("double")
    cross = F.round(F.coalesce(F.try_divide(total, F.count(r * b)), F.avg(r * b)), 4)
    return (
        aligned.groupBy(*SERIES)
        .agg(
            cross.alias("cross_moment"),
            mean_2dp(r).alias("mean_return_pct"),
            mean_2dp(b).alias("benchmark_mean_return_pct"),
        )
        .orderBy(F.col("cross_moment").desc(), "asset", "feed_id")
    )


BENCHMARK_COMOVEMENT_SQL = dsql.over_features(
    ALIGNED_SQL
    + "SELECT feed_id, asset, "
    + dsql.rnd(
        "CAST(sum(CAST(CAST(return_pct AS VARCHAR) AS DECIMAL(38,2)) * "
        "CAST(CAST(benchmark_return_pct AS VARCHAR) AS DECIMAL(38,2))) AS DOUBLE) / "
        "nullif(count(return_pct * benchmark_return_pct), 0)", 4)
    + f" AS cross_moment, {dsql.mean2('return_pct')} AS mean_return_pct, "
    f"{dsql.mean2('benchmark_return_pct')} AS benchmark_mean_return_pct "
    "FROM aligned GROUP BY feed_id, asset ORDER BY cross_moment DESC NULLS LAST"
)


def _comoments(aligned: DataFrame) -> DataFrame:
    """Exact co-moment sums of (benchmark return, return) per series."""
    return aligned.groupBy(*SERIES).agg(*exact_comoments("benchmark_return_pct", "return_pct"))


def benchmark_beta(aligned: DataFrame) -> DataFrame:
    """Per series: complete pairs and the regression slope on the benchmark's return (4 places)."""
    st = comoment_stats()
    return _comoments(aligned).select(*SERIES, F.col("_n").alias("pairs"), F.round(st["slope"], 4).alias("beta"))


BENCHMARK_BETA_SQL = dsql.over_features(
    ALIGNED_SQL
    + ", m AS (SELECT feed_id, asset, " + dsql.comoments("benchmark_return_pct", "return_pct")
    + " FROM aligned GROUP BY feed_id, asset) "
    + "SELECT feed_id, asset, _n AS pairs, " + dsql.rnd(dsql.SLOPE, 4) + " AS beta FROM m"
)


def benchmark_correlation(aligned: DataFrame) -> DataFrame:
    """Per series: complete pairs, sample covariance and Pearson correlation (4 places)."""
    st = comoment_stats()
    return _comoments(aligned).select(
        *SERIES,
        F.col("_n").alias("pairs"),
        F.round(st["covariance"], 4).alias("covariance"),
        F.round(st["correlation"], 4).alias("correlation"),
    )


BENCHMARK_CORRELATION_SQL = dsql.over_features(
    ALIGNED_SQL
    + ", m AS (SELECT feed_id, asset, " + dsql.comoments("benchmark_return_pct", "return_pct")
    + " FROM aligned GROUP BY feed_id, asset) "
    + "SELECT feed_id, asset, _n AS pairs, " + dsql.rnd(dsql.COVARIANCE, 4) + " AS covariance, "
    + dsql.rnd(dsql.CORRELATION, 4) + " AS correlation FROM m"
)


def benchmark_relative_returns(aligned: DataFrame) -> DataFrame:
    """Each aligned row with its excess return over the benchmark, 2 places."""
    return aligned.select(
        *KEY,
        "return_pct",
        "benchmark_return_pct",
        F.round(F.col("return_pct") - F.col("benchmark_return_pct"), 2).alias("excess_return_pct"),
    )


BENCHMARK_RELATIVE_RETURNS_SQL = dsql.over_features(
    ALIGNED_SQL
    + "SELECT feed_id, asset, date, return_pct, benchmark_return_pct, "
    + dsql.rnd("return_pct - benchmark_return_pct", 2)
    + " AS excess_return_pct FROM aligned"
)


def rolling_benchmark_correlation(aligned: DataFrame, window: int = 30) -> DataFrame:
    """Pearson correlation with the benchmark over the last `window` aligned rows of each series."""
    if window < 2:
        raise ValueError("window must be at least 2")
    w = series_window().rowsBetween(1 - window, 0)
    r, b = F.col("return_pct"), F.col("benchmark_return_pct")
    n = F.regr_count(r, b).over(w)
    sxy, sxx, syy = F.regr_sxy(r, b).over(w), F.regr_sxx(r, b).over(w), F.regr_syy(r, b).over(w)
    denom = F.sqrt(sxx * syy)
    corr = F.when(n >= 2, F.try_divide(sxy, F.when(denom > 0, denom)))
    return aligned.select(*KEY, n.alias("pairs"), F.round(corr, 4).alias("correlation"))


ROLLING_BENCHMARK_CORRELATION_SQL = dsql.over_features(
    ALIGNED_SQL
    + """, win AS (
  SELECT feed_id, asset, date,
    regr_count(return_pct, benchmark_return_pct) OVER w AS n,
    regr_sxy(return_pct, benchmark_return_pct) OVER w AS sxy,
    regr_sxx(return_pct, benchmark_return_pct) OVER w AS sxx,
    regr_syy(return_pct, benchmark_return_pct) OVER w AS syy
  FROM aligned
  WINDOW w AS (PARTITION BY feed_id, asset ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT feed_id, asset, date, n AS pairs, """
    + dsql.rnd("CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END", 4)
    + " AS correlation FROM win"
)


def rolling_benchmark_beta(aligned: DataFrame, window: int = 30) -> DataFrame:
    """Regression slope of each series' return on the benchmark's over the last `window` aligned
    rows (complete pairs only), 4 places; NULL below two pairs or when the benchmark is constant."""
    if window < 2:
        raise ValueError("window must be at least 2")
    w = series_window().rowsBetween(1 - window, 0)
    r, b = F.col("return_pct"), F.col("benchmark_return_pct")
    n = F.regr_count(r, b).over(w)
    sxx = F.regr_sxx(r, b).over(w)
    beta = F.when(n >= 2, F.try_divide(F.regr_sxy(r, b).over(w), F.when(sxx > 0, sxx)))
    return aligned.select(*KEY, n.alias("pairs"), F.round(beta, 4).alias("beta"))


ROLLING_BENCHMARK_BETA_SQL = dsql.over_features(
    ALIGNED_SQL
    + """, win AS (
  SELECT feed_id, asset, date,
    regr_count(return_pct, benchmark_return_pct) OVER w AS n,
    regr_sxy(return_pct, benchmark_return_pct) OVER w AS sxy,
    regr_sxx(return_pct, benchmark_return_pct) OVER w AS sxx
  FROM aligned
  WINDOW w AS (PARTITION BY feed_id, asset ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT feed_id, asset, date, n AS pairs, """
    + dsql.rnd("CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END", 4)
    + " AS beta FROM win"
)


# ---------------------------------------------------------------------------------------------
# Pairwise correlation between assets of the same feed


PAIR_SUMS_SCHEMA = (
    "feed_id long, asset_a string, asset_b string, n double, sa double, sb double, "
    "saa double, sbb double, sab double"
)


def _block_pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairwise sums of one (feed, block) of returns, from one dates x assets matrix product.

    Returns are in hundredths (integers), so the sums are exact in float64 for realistic values and
    do not depend on the order in which blocks are added.
    """
    feed = int(pdf["feed_id"].iloc[0])
    mat = pdf.pivot_table(index="date", columns="asset", values="x", aggfunc="first")
    names = np.array(sorted(mat.columns))
    mat = mat[names]
    x = mat.to_numpy(dtype="float64")
    m = (~np.isnan(x)).astype("float64")
    x0 = np.nan_to_num(x, nan=0.0)
    n = m.T @ m
    s = x0.T @ m  # s[i, j] = sum of asset i's values on dates where j is present
    ss = (x0 * x0).T @ m
    sab = x0.T @ x0
    ia, ib = np.triu_indices(len(names), k=1)
    keep = n[ia, ib] > 0
    ia, ib = ia[keep], ib[keep]
    return pd.DataFrame(
        {
            "feed_id": np.full(len(ia), feed, dtype="int64"),
            "asset_a": names[ia],
            "asset_b": names[ib],
            "n": n[ia, ib],
            "sa": s[ia, ib],
            "sb": s[ib, ia],
            "saa": ss[ia, ib],
            "sbb": ss[ib, ia],
            "sab": sab[ia, ib],
        }
    )


def pairwise_return_correlation(features: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Pearson correlation of daily returns for every pair of assets quoted on the same feed.

    Dates count when both assets have a non-NULL return; pairs with fewer than min_pairs such
    dates are left out. asset_a < asset_b in binary string order.
    """
    r = F.col("return_pct")
    cents = features.where(r.isNotNull()).select(
        "feed_id", "year", "asset", "date", F.round(r * 100).alias("x")
    )
    sums = (
        cents.groupBy("feed_id", "year")
        .applyInPandas(_block_pair_sums, PAIR_SUMS_SCHEMA)
        .groupBy("feed_id", "asset_a", "asset_b")
        .agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
        .where(F.col("n") >= min_pairs)
    )
    n, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    num = n * F.col("sab") - sa * sb
    va = n * F.col("saa") - sa * sa
    vb = n * F.col("sbb") - sb * sb
    corr = F.when((va > 0) & (vb > 0), num / F.sqrt(va * vb))
    return sums.select(
        "feed_id", "asset_a", "asset_b", n.cast("long").alias("pairs"), F.round(corr, 4).alias("correlation")
    )


PAIRWISE_RETURN_CORRELATION_SQL = dsql.over_features(
    """, r AS (SELECT feed_id, asset, date, return_pct FROM features WHERE return_pct IS NOT NULL)
SELECT a.feed_id, a.asset AS asset_a, b.asset AS asset_b, count(*) AS pairs, """
    + dsql.rnd(dsql.corr("a.return_pct", "b.return_pct"), 4)
    + """ AS correlation
FROM r a JOIN r b ON a.feed_id = b.feed_id AND a.date = b.date AND a.asset < b.asset
GROUP BY a.feed_id, a.asset, b.asset HAVING count(*) >= 30"""
)


# ---------------------------------------------------------------------------------------------
# Connected components of the strong-correlation graph


def comovement_components(
    features: DataFrame, threshold: float = 0.8, min_pairs: int = 30
) -> DataFrame:
    """Per feed, each asset's component in the graph whose edges join pairs with correlation >= threshold.

    component is the smallest asset name of the component; size counts its assets. Labels are
    propagated as distributed joins (each node takes the smallest label among itself and its
    neighbours, then jumps to its label's label) until no label changes, checkpointed every round so
    lineage stays short. Pointer jumping settles in a number of rounds logarithmic in the longest
    path; labels only ever get smaller, so they do settle.
    """
    pairs = pairwise_return_correlation(features, min_pairs)
    edges = pairs.where(F.col("correlation") >= threshold).select(
        "feed_id", F.col("asset_a").alias("src"), F.col("asset_b").alias("dst")
    )
    edges = reliable_checkpoint(edges.unionByName(edges.select("feed_id", F.col("dst").alias("src"), F.col("src").alias("dst"))))
    nodes = features.select("feed_id", F.col("asset").alias("node")).distinct()
    labels = reliable_checkpoint(nodes.withColumn("label", F.col("node")))
    while True:
        offered = (
            edges.join(labels.withColumnRenamed("node", "src"), ["feed_id", "src"])
            .groupBy("feed_id", F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offered, ["feed_id", "node"], "left").select(
            "feed_id", "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        # Pointer jump: take the label of the node named by the label.
        jump = stepped.select("feed_id", F.col("node").alias("label"), F.col("label").alias("label2"))
        new = stepped.join(jump, ["feed_id", "label"], "left").select(
            "feed_id", "node", F.least("label", F.coalesce("label2", "label")).alias("label")
        )
        new = reliable_checkpoint(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), ["feed_id", "node"]).where(
            F.col("label") != F.col("old")
        )
        labels = new
        if changed.isEmpty():
            break
    size = Window.partitionBy("feed_id", "label")
    return labels.select(
        "feed_id",
        F.col("node").alias("asset"),
        F.col("label").alias("component"),
        F.count(F.lit(1)).over(size).alias("size"),
    )
