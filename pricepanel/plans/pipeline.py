"""End-to-end analysis run over a folder of price CSV files.

read the manifest-listed files -> build the feature table once (persisted, shared by every report
and the write) -> reports -> publish as partitioned Parquet -> release the cached table, also
after a failure.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators import comovement, features as feat, seasonality, summary, volatility
from pricepanel.operators.comovement import DEFAULT_BENCHMARK
from pricepanel.sources import price_csv
from pricepanel.sources.published import write_partitioned


class NoInputFiles(FileNotFoundError):
    """None of the manifest-listed price files exists."""


@dataclass
class AnalysisRun:
    features: DataFrame
    file_status: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def reports_of(features: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> dict[str, DataFrame]:
    """Every report of a run, each a lazy DataFrame over the shared feature table."""
    aligned = comovement.align_to_benchmark(features, benchmark)
    return {
        "features": features,
        "monthly_seasonality": seasonality.monthly_seasonality(features),
        "weekday_seasonality": seasonality.weekday_seasonality(features),
        "asset_weekday_seasonality": seasonality.asset_weekday_seasonality(features, benchmark),
        "rolling_volatility": volatility.rolling_volatility(features, 30),
        "top_gains": volatility.top_gains(features, 20),
        "top_losses": volatility.top_losses(features, 20),
        "benchmark_comovement": comovement.benchmark_comovement(aligned),
        "asset_summary": volatility.asset_summary(features),
        "panel_coverage": summary.panel_coverage(features),
    }


@contextmanager
def analysis_run(
    spark: SparkSession,
    root: str,
    manifest: DataFrame,
    feeds: DataFrame,
    output: str | None = None,
    benchmark: str = DEFAULT_BENCHMARK,
    max_records_per_file: int = 5000,
) -> Iterator[AnalysisRun]:
    """Run the whole analysis over `<root>/feeds/<feed_code>/coin_<Asset>.csv` files.

    Only files named exactly as a manifest entry of their feed are read; absent files are skipped
    and reported. Raises NoInputFiles, writing nothing, when no listed file exists. When `output`
    is given the feature table is published there (year=/month= folders, whole output replaced).
    The feature table is persisted for the duration of the block and released on exit.
    """
    panel, flagged = price_csv.load_manifest_panel(spark, root, manifest, feeds)
    if not flagged.where(F.col("exists")).take(1):
        raise NoInputFiles(f"none of the manifest-listed price files exists under {root}")
    typed = price_csv.panel_as_typed_lines(panel)
    features = feat.add_features(feat.latest_line_per_day(typed.where(F.col("date").isNotNull() & F.col("close").isNotNull())))
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        status = price_csv.file_status(flagged, panel)
        run = AnalysisRun(features, status, reports_of(features, benchmark) | {"source_file_status": status})
        if output:
            write_partitioned(features, output, max_records_per_file=max_records_per_file)
        yield run
    finally:
        features.unpersist()


def report_row_counts(run: AnalysisRun) -> DataFrame:
    """One row per report with its row count, computed in one job over the shared table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows") for name, df in run.reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_analysis_run(
    spark: SparkSession, root: str, manifest: DataFrame, feeds: DataFrame, output: str | None = None
) -> DataFrame:
    """Run the analysis and return (report, rows); the counts are taken before the cache is released."""
    with analysis_run(spark, root, manifest, feeds, output) as run:
        rows = report_row_counts(run).collect()
    return spark.createDataFrame(rows, "report string, rows long")
