"""Standing warnings over streamed prices: deep falls of a series, and feeds that disagree on a price.

Both follow the maintained feature table (see pricepanel.streaming.ingest). After each batch is merged, what the
batch touched is judged anew, and the verdicts are filed as plain Parquet under the batch's number: a warning,
or none any more. The latest verdict on each series or price holds. So late and corrected lines raise, move
and withdraw warnings, and a batch that is repeated after a stop files the same verdicts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricepanel.operators.features import KEY, SERIES
from pricepanel.operators.quality import feed_disagreement
from pricepanel.operators.volatility import open_drawdowns
from pricepanel.sources.versioned import VersionedTable
from pricepanel.streaming.ingest import start_feature_ingest

ALERT = "peak_date date, peak_close double, alert_date date, alert_close double"
ALERT_SCHEMA = f"feed_id long, asset string, {ALERT}, batch long"
DISAGREEMENT_SCHEMA = (
    "asset string, date date, feed_id long, quote_currency string, close double, median_close double, deviation_pct double, batch long"
)


def _verdicts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder)


def _file(verdicts: DataFrame, folder: str, batch: int) -> None:
    verdicts.write.mode("append").parquet(f"{folder}/batch={batch}")


def start_drawdown_alerts(
    lines: DataFrame,
    read_files: Callable[[], DataFrame],
    root: str,
    threshold: float = 20.0,
    trigger: dict | None = None,
    buckets: int = 1,
) -> StreamingQuery:
    """Warn when a series has fallen `threshold` percent from its peak (other arguments as in start_feature_ingest)."""

    def judge(store: VersionedTable, touched: DataFrame, batch: int) -> None:
        series = touched.select(*SERIES).distinct()
        closes = store.read(max_version=batch).select(*KEY, "close").join(series, SERIES, "left_semi")
        _file(series.join(open_drawdowns(closes, threshold), SERIES, "left"), f"{root}/drawdown_alerts", batch)

    return start_feature_ingest(lines, read_files, root, trigger, buckets, after_merge=judge)


def streamed_drawdown_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The warnings that stand: feed_id, asset, peak_date, peak_close, alert_date, alert_close."""
    filed = _verdicts(spark, f"{root}/drawdown_alerts", ALERT_SCHEMA)
    fields = ["peak_date", "peak_close", "alert_date", "alert_close"]
    latest = filed.groupBy(*SERIES).agg(F.max(F.struct("batch", *fields)).alias("latest"))
    return latest.where("latest.peak_date is not null").select(*SERIES, *(F.col(f"latest.{c}") for c in fields))


def start_feed_disagreement(
    lines: DataFrame,
    read_files: Callable[[], DataFrame],
    read_feeds: Callable[[], DataFrame],
    root: str,
    threshold: float = 5.0,
    trigger: dict | None = None,
    buckets: int = 1,
) -> StreamingQuery:
    """Flag closes more than `threshold` percent from the median of all feeds in their currency.

    `read_feeds` returns the feeds (feed_id, quote_currency) as they are now. Only the months of the
    batch's own dates are read. Other arguments as in start_feature_ingest.
    """

    def judge(store: VersionedTable, touched: DataFrame, batch: int) -> None:
        prices = touched.select("asset", "date").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            months = {(str(y), str(m)) for y, m in prices.select(F.year("date"), F.month("date")).distinct().collect()}
            rows = store.read(max_version=batch, keep=lambda key: key[:2] in months).select(*KEY, "close")
            flagged = feed_disagreement(rows.join(prices, ["asset", "date"], "left_semi"), read_feeds(), threshold)
            _file(prices.join(flagged, ["asset", "date"], "left"), f"{root}/feed_disagreement", batch)
        finally:
            prices.unpersist()

    return start_feature_ingest(lines, read_files, root, trigger, buckets, after_merge=judge)


def streamed_feed_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """The closes that disagree: feed_id, asset, date, quote_currency, close, median_close, deviation_pct."""
    filed = _verdicts(spark, f"{root}/feed_disagreement", DISAGREEMENT_SCHEMA)
    latest = filed.groupBy("asset", "date").agg(F.max("batch").alias("batch"))
    standing = filed.join(latest, ["asset", "date", "batch"]).where("feed_id is not null")
    # a batch that ran twice filed its rows twice
    return standing.dropDuplicates(KEY).select(*KEY, "quote_currency", "close", "median_close", "deviation_pct")
