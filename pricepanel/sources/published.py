"""The published feature table: Snappy Parquet under year=/month= folders, queried with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.functions import duckdb_sql as dsql
from pricepanel.operators.features import FEATURE_COLUMNS

FEATURE_SCHEMA = (
    "feed_id long, asset string, date date, sno double, name string, symbol string, high double, "
    "low double, open double, close double, volume double, marketcap double, year int, month int, "
    "day_of_week int, day int, day_name string, month_name string, prev_close double, "
    "return_pct double, range_pct double"
)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: tuple[str, ...] = ("year", "month"),
    max_records_per_file: int = 5000,
    compression: str = "snappy",
    mode: str = "overwrite",
) -> None:
    """Write `df` as Parquet partitioned by `by`, replacing the whole output on overwrite.

    A rebalance on the partition columns clusters each month into few tasks (adaptive execution
    splits an oversized month), so each folder gets few files; maxRecordsPerFile caps file size.
    Static overwrite removes months that are absent from the new data. No count or other action
    runs first, so an empty input writes no data files and does not fail.
    """
    (
        df.hint("rebalance", *by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("compression", compression)
        .partitionBy(*by)
        .parquet(path)
    )


def read_published(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """The published table with its declared schema (year and month from the folder names).

    With `view`, it is also registered as a temporary view for Spark SQL.
    """
    df = spark.read.schema(FEATURE_SCHEMA).parquet(path).select(*FEATURE_COLUMNS)
    if view:
        df.createOrReplaceTempView(view)
    return df


def month_summary_sql(view: str, year: int, month: int) -> str:
    """Spark SQL: per series in one month, rows, rounded exact mean return and largest close.

    The month predicate is on the partition columns, so only that folder is read.
    """
    return f"""
SELECT feed_id, asset, count(*) AS days,
       round(try_divide(CAST(sum(CAST(return_pct AS DECIMAL(38,2))) AS DOUBLE), count(return_pct)), 2)
         AS mean_return_pct,
       max(close) AS max_close
FROM {view}
WHERE year = {int(year)} AND month = {int(month)}
GROUP BY feed_id, asset
"""


def published_month_summary(spark: SparkSession, path: str, year: int, month: int, view: str = "price_features") -> DataFrame:
    """Register the published folder as a view and summarise one month with SQL (partition-pruned)."""
    read_published(spark, path, view)
    return spark.sql(month_summary_sql(view, year, month))


PUBLISHED_TABLE_SQL_SQL = dsql.over_features(
    f"SELECT feed_id, asset, count(*) AS days, {dsql.mean2('return_pct')} AS mean_return_pct, "
    "max(close) AS max_close FROM features WHERE year = 2026 AND month = 6 GROUP BY feed_id, asset"
)

PUBLISH_FEATURE_TABLE_SQL = dsql.over_features("SELECT * FROM features")
