"""Structured Streaming: keep the feature table and its reports current as price lines arrive.

Each micro-batch is merged into a versioned feature store (see pricepanel.plans.incremental) with
the batch id as the version, inside foreachBatch. Progress lives in the stream's checkpoint; the
store's commit markers make a replayed batch a no-op and a half-written one an overwrite, so a
restart neither loses nor doubles a line. Lateness never drops a line: the merge applies the same
preference as the batch job (latest arrival wins) to whatever arrives, in any order.

Derived outputs:
* monthly partial sums per (year, month), rewritten for the months a batch touched, from which
  monthly seasonality is a 12-group aggregate over a few hundred rows;
* the latest close of every file, kept by Spark's own state store (a streaming max) and upserted
  into a table bucketed by file, from which the latest close of each series is read;
* line counts per file, kept the same way, for manifest status;
* alerts, the store's rows with a move at or beyond a threshold (withdrawn when a correction
  brings a move back under it).

The three streams (features, latest closes, line counts) start and run each by itself. The file table is
read anew for every batch and every report, so files can be added while a stream runs; lines that
arrive before their file is listed wait in a table of their own and are merged once it is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricepanel.functions.columns import asset_of, month_name, nan_to_null, parse_date_text
from pricepanel.functions.stats import exact_sum
from pricepanel.operators.features import KEY, SERIES
from pricepanel.plans.incremental import (
    feature_store,
    merge_lines,
    months_of_version,
    read_store_features,
    read_store_features_in,
)
from pricepanel.sources.manifest import status_from_counts
from pricepanel.sources.tables import drop_incomplete, typed_lines, unlisted_lines
from pricepanel.sources.versioned import VersionedTable

BUCKETS = 16

PARTIALS_SCHEMA = "observations long, n long, s decimal(38,2), ss decimal(38,4)"
LATEST_SCHEMA = "path string, latest struct<date: date, arrived_at: timestamp, line_no: long, close: double>"
COUNTS_SCHEMA = "path string, line_count long"


@dataclass
class StreamLayout:
    """Where the streaming jobs keep their outputs and progress, all under one shared folder."""

    root: str

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def waiting(self) -> str:
        return f"{self.root}/waiting_lines"

    @property
    def partials(self) -> str:
        return f"{self.root}/month_partials"

    @property
    def latest(self) -> str:
        return f"{self.root}/latest_close"

    @property
    def counts(self) -> str:
        return f"{self.root}/file_line_counts"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def month_partials(features: DataFrame) -> DataFrame:
    """Per (year, month): row count and exact sums of the non-NULL returns and their squares."""
    r = F.col("return_pct")
    d = r.try_cast("decimal(38,2)")
    return features.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(r).alias("n"),
        exact_sum(d, r).alias("s"),
        exact_sum(F.try_multiply(d, d), r).cast("decimal(38,4)").alias("ss"),
    )


def seasonality_from_partials(partials: DataFrame) -> DataFrame:
    """Monthly seasonality from monthly partial sums; equal to the batch report on the same rows."""
    g = partials.groupBy("month").agg(
        F.sum("observations").alias("observations"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss")
    )
    n = F.col("n")
    num = F.try_subtract(F.try_multiply(n.cast("decimal(20,0)"), F.col("ss")), F.try_multiply(F.col("s"), F.col("s")))
    std = F.when(n >= 2, F.sqrt(num.cast("double") / (n.cast("double") * (n - 1).cast("double"))))
    mean = F.try_divide(F.col("s").cast("double"), n)
    return g.select(
        "month",
        month_name("month").alias("month_name"),
        F.round(mean, 2).alias("mean_return_pct"),
        F.round(std, 2).alias("volatility_pct"),
        F.col("observations").cast("long").alias("observations"),
    ).orderBy("month")


def _bucket(buckets: int, *cols: str) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def upsert_by_bucket(
    table: VersionedTable, updates: DataFrame, key: list[str], version: int, buckets: int = BUCKETS
) -> None:
    """Replace the rows of `key` present in `updates` (tables bucketed by a hash of `key`), as
    `version`. Only the buckets holding updated keys are rewritten."""
    if table.is_committed(version):
        return
    # A micro-batch frame re-runs its plan (state store included) on every action: keep it once.
    upd = updates.withColumn("bucket", _bucket(buckets, *key)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [r[0] for r in upd.select("bucket").distinct().collect()]
        if not touched:
            table.commit(version, [])
            return
        wanted = {str(b) for b in touched}
        current = table.read(keep=lambda k: k[0] in wanted)
        kept = current.join(upd.select(*key), key, "left_anti")
        table.replace(kept.unionByName(upd.select(*kept.columns)), version, [(b,) for b in touched])
    finally:
        upd.unpersist()


def _listed_lines(spark: SparkSession, layout: StreamLayout, files: DataFrame, lines: DataFrame, version: int) -> DataFrame:
    """The lines of this batch, and those still waiting, whose file is listed; the others wait on.

    What waits is settled once for each version: a replayed batch takes the same lines as before.
    """
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in lines.schema)
    waiting = VersionedTable(spark, layout.waiting, ["part"], schema)
    due = lines.unionByName(waiting.read(max_version=version - 1).select(*lines.columns))
    if not waiting.is_committed(version):
        waiting.replace(unlisted_lines(due, files).withColumn("part", F.lit(0)), version)
    return unlisted_lines(due, waiting.read(max_version=version).select("path").distinct())


def _apply_batch(
    spark: SparkSession,
    layout: StreamLayout,
    files: DataFrame,
    lines: DataFrame,
    version: int,
    buckets: int,
    after_merge: Callable[[VersionedTable, DataFrame, int], None] | None,
) -> None:
    store = feature_store(spark, layout.features, buckets)
    typed = typed_lines(_listed_lines(spark, layout, files, lines, version), files)
    merge_lines(store, typed, version)
    if after_merge:
        after_merge(store, drop_incomplete(typed), version)
    parts = VersionedTable(spark, layout.partials, ["year", "month"], PARTIALS_SCHEMA)
    if not parts.is_committed(version):
        months = months_of_version(store, version)
        wanted = {(str(y), str(m)) for y, m in months}
        if months:
            rows = read_store_features_in(store, lambda key: key[:2] in wanted)
            parts.replace(month_partials(rows), version, months)
        else:
            parts.commit(version, [])


def _start(rows: DataFrame, on_batch: Callable, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = rows.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def start_feature_ingest(
    lines: DataFrame,
    read_files: Callable[[], DataFrame],
    root: str,
    trigger: dict | None = None,
    buckets: int = 1,
    after_merge: Callable[[VersionedTable, DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Keep the feature table and the monthly partial sums current from a stream of raw price lines.

    lines: streaming DataFrame with the stored price_lines columns (any source, any order).
    read_files: returns the file table (path, feed_id) as it is now; called for every batch.
    root: shared folder for the store, derived tables and checkpoints.
    trigger: DataStreamWriter.trigger keyword arguments, e.g. {"availableNow": True}.
    buckets: series buckets within each month; raise them with the data volume so that a batch
    rewrites small slices. Fixed once the folder exists.
    after_merge: called with the store, the batch's valid lines and its version once these are merged, and
    again if the batch is repeated after a stop.
    """
    spark, layout = lines.sparkSession, StreamLayout(root.rstrip("/"))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # the batch is read several times; version 0 is left for an initial snapshot
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _apply_batch(spark, layout, read_files(), df, batch_id + 1, buckets, after_merge)
        finally:
            df.unpersist()

    return _start(lines, on_batch, layout.checkpoint("features"), trigger)


def start_latest_close(lines: DataFrame, root: str, trigger: dict | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the latest close of every file current (arguments as in start_feature_ingest)."""
    layout = StreamLayout(root.rstrip("/"))
    valid = lines.select(
        "path", parse_date_text("date").alias("date"), "arrived_at", "line_no", nan_to_null("close").alias("close")
    ).where(F.col("date").isNotNull() & F.col("close").isNotNull())
    latest = valid.groupBy("path").agg(F.max(F.struct("date", "arrived_at", "line_no", "close")).alias("latest"))
    table = VersionedTable(lines.sparkSession, layout.latest, ["bucket"], LATEST_SCHEMA)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        upsert_by_bucket(table, df, ["path"], batch_id + 1, buckets)

    return _start(latest, on_batch, layout.checkpoint("latest_close"), trigger)


def start_line_counts(lines: DataFrame, root: str, trigger: dict | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the number of lines of every file current (arguments as in start_feature_ingest)."""
    layout = StreamLayout(root.rstrip("/"))
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("line_count"))
    table = VersionedTable(lines.sparkSession, layout.counts, ["bucket"], COUNTS_SCHEMA)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        upsert_by_bucket(table, df, ["path"], batch_id + 1, buckets)

    return _start(counts, on_batch, layout.checkpoint("file_line_counts"), trigger)


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait until every query has processed all available input, then stop them."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


# -- reading the maintained outputs ---------------------------------------------------------------


def _store(spark: SparkSession, root: str, buckets: int):
    return feature_store(spark, StreamLayout(root).features, buckets)


def streamed_features(spark: SparkSession, root: str, buckets: int = 1) -> DataFrame:
    return read_store_features(_store(spark, root, buckets))


def streamed_rolling_volatility(spark: SparkSession, root: str, buckets: int = 1) -> DataFrame:
    store = _store(spark, root, buckets)
    return store.read().select(*KEY, "close", "return_pct", "rolling_volatility_pct")


def streamed_monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    parts = VersionedTable(spark, StreamLayout(root).partials, ["year", "month"], PARTIALS_SCHEMA)
    return seasonality_from_partials(parts.read())


def streamed_latest_close(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """The latest close of every series, over all its files that `files` (path, feed_id) lists."""
    by_file = VersionedTable(spark, StreamLayout(root).latest, ["bucket"], LATEST_SCHEMA).read()
    series = by_file.join(files.select("path", "feed_id"), "path").withColumn("asset", asset_of("path"))
    return series.groupBy(*SERIES).agg(F.max("latest").alias("latest")).select(
        *SERIES, F.col("latest.date").alias("last_date"), F.col("latest.close").alias("last_close")
    )


def streamed_alerts(spark: SparkSession, root: str, threshold: float = 50.0, buckets: int = 1) -> DataFrame:
    store = _store(spark, root, buckets)
    return (
        store.read()
        .where(F.abs(F.col("return_pct")) >= threshold)
        .select(*KEY, "close", "prev_close", "return_pct")
    )


def streamed_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, StreamLayout(root).counts, ["bucket"], COUNTS_SCHEMA).read().drop("bucket")


def streamed_source_status(spark: SparkSession, root: str, manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest status from the streamed line counts (see sources.manifest.source_file_status)."""
    return status_from_counts(manifest, files, streamed_line_counts(spark, root))
