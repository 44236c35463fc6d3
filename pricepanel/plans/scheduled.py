"""Monthly scheduled runs that keep the published features current and file a report each time.

Each run takes in the lines that arrived since the run before: invalid ones go to quarantine with
the run's date, the others are merged into the feature table, and monthly seasonality over all that
has been taken in is filed under the run's date. Filed reports are never written again. The three
outputs are versioned tables with one version for each run, so a run that is repeated or finished
after a stop does only what is still missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators.features import FEATURE_COLUMNS
from pricepanel.operators.seasonality import monthly_seasonality
from pricepanel.plans.incremental import feature_store, merge_lines
from pricepanel.sources.tables import split_quarantine, typed_lines
from pricepanel.sources.versioned import VersionedTable

REPORT_SCHEMA = "month int, month_name string, mean_return_pct double, volatility_pct double, observations long"
QUARANTINE_SCHEMA = "path string, line_no long, arrived_at timestamp, date string, close double, reason string"


def run_times(first: dt.datetime, latest: dt.datetime | None) -> list[dt.datetime]:
    """`first` and the first of each month after it, up to the first one later than `latest`."""
    times = [first]
    while latest is not None and times[-1] <= latest:
        times.append((times[-1] + dt.timedelta(days=31)).replace(day=1))
    return times


def _dated(spark: SparkSession, path: str, schema: str) -> VersionedTable:
    return VersionedTable(spark, path, ["run"], schema)


def _file(table: VersionedTable, rows: DataFrame, run: int, version: int) -> None:
    if not table.is_committed(version):
        table.replace(rows.withColumn("run", F.lit(run)), version, [(run,)])


def _read_dated(table: VersionedTable) -> DataFrame:
    rows = table.read()
    return rows.select(F.to_date(F.col("run").cast("string"), "yyyyMMdd").alias("run_date"), *rows.drop("run").columns)


def filed_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports of all runs: run_date and the columns of monthly seasonality."""
    return _read_dated(_dated(spark, f"{root}/reports", REPORT_SCHEMA))


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The invalid lines of all runs, with reason and run_date."""
    return _read_dated(_dated(spark, f"{root}/quarantine", QUARANTINE_SCHEMA))


def published_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table over all lines taken in so far."""
    return feature_store(spark, f"{root}/features").read().select(*FEATURE_COLUMNS)


def scheduled_update_runs(lines: DataFrame, files: DataFrame, root: str, first: dt.datetime) -> DataFrame:
    """Do all runs that are due for `lines`, the first at `first` (UTC); returns the filed reports.

    `root` is the folder that keeps features, quarantine and reports from run to run.
    """
    spark = lines.sparkSession
    micros = lines.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
    latest = None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)
    features = feature_store(spark, f"{root}/features")
    quarantine = _dated(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    reports = _dated(spark, f"{root}/reports", REPORT_SCHEMA)
    since = None
    for version, time in enumerate(run_times(first, latest), start=1):
        new = lines.where(F.col("arrived_at") < F.lit(time))
        if since is not None:
            new = new.where(F.col("arrived_at") >= F.lit(since))
        run = int(time.strftime("%Y%m%d"))
        _file(quarantine, split_quarantine(new)[1], run, version)
        merge_lines(features, typed_lines(new, files), version)
        _file(reports, monthly_seasonality(features.read(max_version=version)), run, version)
        since = time
    return filed_reports(spark, root)
