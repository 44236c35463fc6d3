"""Incremental maintenance of the published feature table.

The table is a VersionedTable partitioned by (year, month) whose rows are feature rows plus the
arrival time and line number of the winning line, so later lines can be merged with the same
preference as build_features (latest arrived_at, then line_no, then close).

merge_lines(batch):
1. keep the batch's best line per (feed_id, asset, date) (partial aggregation, skew-safe);
2. find the months around the batch's dates that hold each touched series' next and last 30 rows: a
   new or changed day alters no row further on, and its own row needs none further back. This
   reads the series' names alone; only the months found are read with all columns;
3. add the batch's lines there, keep the best line per day again and recompute the features;
4. the months holding any changed row are rewritten whole as the batch's version, then committed. From
   its first new day to the last month found, a series' rows are the recomputed ones; all others are
   copied. So one row for each series tells which is which, and only recomputed rows are shuffled.

Merging is idempotent (the preference is a maximum), so rerunning a batch, or rerunning after a
stop at any point, yields the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.functions.columns import pct_change
from pricepanel.operators.features import (
    FEATURE_COLUMNS, KEY, LABELS, LINE_ORDER, SERIES, add_features, latest_line_per_day, with_labels,
)
from pricepanel.operators.volatility import rolling_stddev
from pricepanel.sources.published import FEATURE_SCHEMA
from pricepanel.sources.tables import drop_incomplete
from pricepanel.sources.versioned import VersionedTable

STORE_SCHEMA = (
    FEATURE_SCHEMA.replace(", year int, month int", "")
    + ", rolling_volatility_pct double, arrived_at timestamp, line_no long"
)
STORE_COLUMNS = [c for c in FEATURE_COLUMNS if c not in ("year", "month")] + [
    "rolling_volatility_pct", "arrived_at", "line_no", "year", "month"
]
#: What a row takes from the rows before it; all else is its line and its date, or follows from these.
FOLLOWING = ["prev_close", "rolling_volatility_pct"]
#: What follows from a row's other columns. It is added when rows are written, so no shuffle carries it.
DERIVED = [*LABELS, "return_pct", "range_pct"]
ROLLING_WINDOW = 30


def feature_store(spark: SparkSession, path: str, buckets: int = 1) -> VersionedTable:
    """The maintained table at `path`, partitioned by (year, month) and, with buckets > 1, by a
    hash bucket of the series within each month.

    Buckets bound what a batch rewrites: a backfill or late lines for a few series rewrite only
    their buckets of the months they touch, not whole months. The bucket count is recorded with the
    table on first use and must stay the same afterwards.
    """
    cols = ["year", "month"] + (["bucket"] if buckets > 1 else [])
    table = VersionedTable(spark, path, cols, STORE_SCHEMA)
    table.ensure_layout({"partitions": cols, "buckets": buckets})
    table.buckets = buckets
    return table


def _columns(table: VersionedTable) -> list[str]:
    """The table's columns but for DERIVED."""
    return [c for c in STORE_COLUMNS if c not in DERIVED] + [c for c in table.partition_cols if c not in STORE_COLUMNS]


def _with_derived(rows: DataFrame) -> DataFrame:
    changes = {"return_pct": pct_change("close", "prev_close"), "range_pct": pct_change("high", "low")}
    return with_labels(rows).withColumns(changes)


def _features_with_lineage(winners: DataFrame, table: VersionedTable, *carry: str) -> DataFrame:
    """Feature rows of one-line-per-day winners, keeping arrived_at, line_no and `carry` of each winner."""
    feats = add_features(winners, carry=("arrived_at", "line_no", *carry)).withColumn(
        "rolling_volatility_pct", rolling_stddev("return_pct", ROLLING_WINDOW)
    )
    if "bucket" in table.partition_cols:
        feats = feats.withColumn("bucket", F.pmod(F.xxhash64("feed_id", "asset"), F.lit(table.buckets)).cast("int"))
    return feats.select(*_columns(table), *carry)


def publish_initial(table: VersionedTable, typed: DataFrame, version: int = 0) -> None:
    """First publish: the feature table over `typed` lines, written whole as `version`."""
    if table.is_committed(version):
        return
    winners = latest_line_per_day(drop_incomplete(typed), whole=True)
    table.replace(_features_with_lineage(winners, table), version, finish=_with_derived)


def merge_lines(table: VersionedTable, typed: DataFrame, version: int) -> list[tuple]:
    """Merge a batch of typed lines into the table as `version`; returns the partitions rewritten.

    A version that is already committed is skipped (the batch was applied before).
    """
    if table.is_committed(version):
        return []
    if table.newest_version() is None:
        # Nothing published yet: the batch is the whole table.
        publish_initial(table, typed, version)
        return months_of_version(table, version)
    # The batch's winners serve the search for months and the merge: computed once.
    batch = latest_line_per_day(drop_incomplete(typed), whole=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _merge_winners(table, batch, version)
    finally:
        batch.unpersist()


def _month_number(year: Column, month: Column) -> Column:
    return year * 12 + month


def months_needed(table: VersionedTable, batch: DataFrame) -> DataFrame:
    """The partitions to read for each series of `batch`: those between its first and last date there,
    and on either side as many as hold ROLLING_WINDOW rows of the series."""
    first, last = F.min("date"), F.max("date")
    spans = batch.groupBy(*SERIES).agg(
        _month_number(F.year(first), F.month(first)).alias("first"), _month_number(F.year(last), F.month(last)).alias("last")
    )
    cols = table.partition_cols
    held = table.read().select(*SERIES, *cols).groupBy(*SERIES, *cols).count().join(spans, SERIES)
    number = _month_number(F.col("year"), F.col("month"))
    away = F.greatest(F.col("first") - number, number - F.col("last"), F.lit(0))
    outward = Window.partitionBy(*SERIES, "earlier").orderBy("away").rowsBetween(Window.unboundedPreceding, -1)
    nearer = F.sum(F.when(F.col("away") > 0, F.col("count"))).over(outward)
    return (
        held.withColumns({"away": away, "earlier": number < F.col("first")})
        .withColumn("nearer", F.coalesce(nearer, F.lit(0)))
        .where(F.col("nearer") < ROLLING_WINDOW)
        .select(*SERIES, *cols)
    )


def _partitions(rows: DataFrame, cols: list[str]) -> list[tuple]:
    """The partitions present in `rows`: at most months x buckets."""
    return sorted(tuple(r) for r in rows.select(*cols).distinct().collect())


def _read_partitions(table: VersionedTable, partitions: list[tuple]) -> DataFrame:
    wanted = {tuple(str(v) for v in p) for p in partitions}
    return table.read(keep=lambda key: key in wanted).select(*_columns(table))


def _reach(needed: DataFrame, batch: DataFrame) -> DataFrame:
    """For each series of `batch`: its first date there (`first_date`), and the first and last month `needed` names for it."""
    number = _month_number(F.col("year"), F.col("month"))
    months = needed.groupBy(*SERIES).agg(F.min(number).alias("first_month"), F.max(number).alias("last_month"))
    return batch.groupBy(*SERIES).agg(F.min("date").alias("first_date")).join(months, SERIES, "left")


def _merge_winners(table: VersionedTable, batch: DataFrame, version: int) -> list[tuple]:
    cols = table.partition_cols
    number = _month_number(F.col("year"), F.col("month"))
    kept_in_memory = []

    def held(rows: DataFrame) -> DataFrame:
        # Recomputing them after a lost executor gives the same rows, the inputs being fixed files.
        kept_in_memory.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
        return rows

    try:
        needed = held(months_needed(table, batch))
        near = _read_partitions(table, _partitions(needed, cols))
        # One row for each series. Counted first, so that Spark knows how small it is and sends it to the
        # table's rows, which then needn't be shuffled to find out which of them matter.
        reach = held(_reach(needed, batch))
        reach.count()
        old = near.join(reach, SERIES).where(number.between(F.col("first_month"), F.col("last_month")))
        lines = [*KEY, *LINE_ORDER]
        due = old.select(*lines, F.struct(*FOLLOWING).alias("was")).unionByName(batch.select(*lines), allowMissingColumns=True)
        # Two lines a day at most, dealt by series once for all that follows. Of equal lines the stored one is
        # larger, so a day without `was` has a new line.
        best = due.repartition(*SERIES).groupBy(*KEY).agg(F.max(F.struct(*LINE_ORDER, "was")).alias("line"))
        fresh = _features_with_lineage(best.select(*KEY, "line.*"), table, "was")
        # rows before a series' first new line stay as they are; here they only lend their closes
        fresh = fresh.join(reach.select(*SERIES, "first_date"), SERIES).where(F.col("date") >= F.col("first_date"))
        fresh = held(fresh.select(*_columns(table), (~F.col("was").eqNullSafe(F.struct(*FOLLOWING))).alias("changed")))
        parts = _partitions(fresh.where("changed"), cols)
        if parts:
            # `fresh` has all rows of a series from its first new day to its last month needed; the others stay
            stored = _read_partitions(table, parts).join(F.broadcast(reach), SERIES, "left")
            kept = stored.where(F.col("first_date").isNull() | (F.col("date") < F.col("first_date")) | (number > F.col("last_month")))
            rewritten = table.spark.createDataFrame(parts, ", ".join(f"{c} int" for c in cols))
            fresh = fresh.join(F.broadcast(rewritten), cols, "left_semi")
            columns = _columns(table)
            table.replace(fresh.select(*columns), version, parts, finish=_with_derived, copied=kept.select(*columns))
        else:
            table.commit(version, [])
        return parts
    finally:
        for rows in kept_in_memory:
            rows.unpersist()


def months_of_version(table: VersionedTable, version: int) -> list[tuple[int, int]]:
    """(year, month) of the partitions that committed `version` rewrote."""
    return sorted({(int(key[0]), int(key[1])) for key in table.replaced_partitions(version)})


def read_store_features(table: VersionedTable) -> DataFrame:
    """The maintained feature table with the published columns."""
    return table.read().select(*FEATURE_COLUMNS)


def read_store_features_in(table: VersionedTable, keep) -> DataFrame:
    """The maintained feature rows of the partitions `keep` accepts (pruned at listing)."""
    return table.read(keep=keep).select(*FEATURE_COLUMNS)


def arrival_batches(
    typed: DataFrame, cutoff: dt.datetime, period: str = "month"
) -> tuple[DataFrame, list[DataFrame]]:
    """(lines before cutoff, later lines split by `period` of arrival ('day', 'month', 'quarter'...)).

    The period list comes from a small aggregate; each batch is a range of arrival times, which the
    scan can skip files by.
    """
    before = typed.where(F.col("arrived_at") < F.lit(cutoff))
    after = typed.where(F.col("arrived_at") >= F.lit(cutoff))
    start = F.date_trunc(period, F.col("arrived_at"))
    starts = sorted(r[0] for r in after.select(start.alias("s")).distinct().collect())
    arrived = F.col("arrived_at")
    return before, [
        after.where((arrived >= F.lit(s)) & (arrived < F.lit(end) if end else F.lit(True)))
        for s, end in zip(starts, [*starts[1:], None])
    ]


def upsert_run(
    spark: SparkSession, typed: DataFrame, path: str, cutoff: dt.datetime, period: str = "month", buckets: int = 1
) -> DataFrame:
    """Publish lines before `cutoff`, then merge later lines one arrival `period` at a time; return
    the final table."""
    table = feature_store(spark, path, buckets)
    before, batches = arrival_batches(typed, cutoff, period)
    publish_initial(table, before, 0)
    for i, batch in enumerate(batches, start=1):
        merge_lines(table, batch, i)
    return read_store_features(table)
