"""Learned groupings of series and assets, with Spark ML on features computed in Spark.

* volatility_regime_clusters: k-means over each series' whole-history volatility and mean return
  (log-scaled, standardised), clusters renumbered from calmest to wildest;
* asset_category_classifier: a random forest learns curated categories (stablecoin, meme, ...)
  from per-asset return behaviour on labelled assets and predicts the unlabelled ones.

Training input has one row per series or asset (bounded by feeds times the asset list); the
heavy part, summarising the daily rows, is ordinary grouped aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.stats import pearson
from pricepanel.operators.comovement import DEFAULT_BENCHMARK, align_to_benchmark
from pricepanel.operators.features import SERIES
from pricepanel.operators.volatility import asset_summary
from pricepanel.session import reliable_checkpoint


def _signed_log(c):
    """sign(x) * log10(1 + |x|): keeps order, tames returns that run to thousands of percent."""
    return F.signum(c) * F.log10(F.abs(c) + 1)


def volatility_regime_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Each series with enough returns, assigned to one of k risk regimes (0 = calmest).

    Columns: feed_id, asset, volatility_pct, mean_return_pct, regime, regime_volatility_pct
    (the regime's centre, back on the percent scale).
    """
    summary = asset_summary(features).where(
        F.col("volatility_pct").isNotNull() & F.col("mean_return_pct").isNotNull()
    )
    data = summary.select(
        *SERIES, "volatility_pct", "mean_return_pct",
        _signed_log(F.col("volatility_pct")).alias("lv"), _signed_log(F.col("mean_return_pct")).alias("lm"),
    )
    # Fitting reads its input many times; the daily rows behind it are summarised once.
    data = reliable_checkpoint(data)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["lv", "lm"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="x", withMean=True, withStd=True),
            KMeans(featuresCol="x", predictionCol="cluster", k=k, seed=seed),
        ]
    ).fit(data)
    assigned = model.transform(data)
    # Renumber clusters by their mean log-volatility: k rows, computed by Spark.
    order = assigned.groupBy("cluster").agg(F.avg("lv").alias("centre"))
    ranked = order.select(
        "cluster",
        # k rows only: an unpartitioned window is fine here.
        (F.row_number().over(Window.orderBy("centre", "cluster")) - 1).alias("regime"),
        (F.pow(F.lit(10.0), F.col("centre")) - 1).alias("regime_volatility_pct"),
    )
    return assigned.join(F.broadcast(ranked), "cluster").select(
        *SERIES, "volatility_pct", "mean_return_pct", F.col("regime").cast("int").alias("regime"),
        F.round("regime_volatility_pct", 2).alias("regime_volatility_pct"),
    )


FEATURE_COLUMNS = [
    "mean_return", "volatility", "mean_abs_return", "calm_share", "mean_range", "log_price",
    "peg_share", "benchmark_corr", "feeds", "days",
]


def asset_behaviour(features: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """One row per asset: return, range, price-level and co-movement features pooled over its feeds."""
    r = F.col("return_pct")
    base = features.groupBy("asset").agg(
        _signed_log(F.avg(r)).alias("mean_return"),
        _signed_log(F.stddev_samp(r)).alias("volatility"),
        _signed_log(F.avg(F.abs(r))).alias("mean_abs_return"),
        F.avg(F.when(r.isNotNull(), (F.abs(r) < 1).cast("double"))).alias("calm_share"),
        _signed_log(F.avg("range_pct")).alias("mean_range"),
        F.avg(F.when(F.col("close") > 0, F.log10("close"))).alias("log_price"),
        F.avg((F.abs(F.col("close") - 1) <= 0.02).cast("double")).alias("peg_share"),
        F.count_distinct("feed_id").cast("double").alias("feeds"),
        F.log10(F.count(F.lit(1))).alias("days"),
    )
    aligned = align_to_benchmark(features, benchmark)
    corr = aligned.groupBy("asset").agg(pearson("return_pct", "benchmark_return_pct").alias("benchmark_corr"))
    bench_row = features.where(F.col("asset") == benchmark).select("asset").distinct().withColumn("bc", F.lit(1.0))
    out = base.join(corr, "asset", "left").join(bench_row, "asset", "left")
    # The benchmark moves with itself; assets never aligned with it count as uncorrelated.
    out = out.withColumn("benchmark_corr", F.coalesce("bc", "benchmark_corr", F.lit(0.0))).drop("bc")
    return out.fillna(0.0, subset=FEATURE_COLUMNS)


def train_category_model(labelled: DataFrame, seed: int = 11, trees: int = 60):
    """Fit indexer + assembler + random forest on rows with a `category`."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="x"),
            RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=6, seed=seed),
        ]
    ).fit(labelled)


def predict_categories(model, rows: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    pred = model.transform(rows)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return to_name.transform(pred).withColumn(
        "confidence", F.round(F.array_max(vector_to_array("probability")), 4)
    )


def asset_category_classifier(features: DataFrame, assets: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Every traded asset with its curated category (NULL when unlabelled) and a predicted one.

    The model is trained on the labelled assets only. Columns: asset, category, predicted_category,
    confidence, labelled.
    """
    rows = asset_behaviour(features, benchmark).join(assets.select("asset", "category"), "asset", "left")
    rows = reliable_checkpoint(rows)  # one row per asset, read many times while fitting
    labelled = rows.where(F.col("category").isNotNull())
    model = train_category_model(labelled)
    return predict_categories(model, rows).select(
        "asset", "category", "predicted_category", "confidence", F.col("category").isNotNull().alias("labelled")
    )
