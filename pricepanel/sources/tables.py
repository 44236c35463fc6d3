"""Reading the stored tables of a price-data folder and typing raw price lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.columns import NUMERIC_FIELDS, asset_of, nan_to_null, parse_date_text

TABLES = ("price_lines", "price_files", "manifest_entries", "feeds", "assets")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def coerce_price_types(lines: DataFrame) -> DataFrame:
    """Raw price lines with `date` parsed to a date; numbers keep their values, NaN included.

    Every line is kept, repeats too. A failed parse gives NULL and never raises.
    """
    return lines.select(
        "path",
        "line_no",
        "arrived_at",
        parse_date_text("date").alias("date"),
        *[F.col(c).try_cast("double").alias(c) for c in NUMERIC_FIELDS],
    )


def typed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Price lines tagged with feed_id (from the file table) and asset (from the file name).

    Dates are parsed and NaN becomes NULL in every numeric field. Only lines whose file the table
    doesn't list are left out, having no feed; `unlisted_lines` returns them.
    Columns: feed_id, asset, path, line_no, arrived_at, date, sno, name, symbol, the six prices.
    The file table is joined on path; Spark picks a broadcast only when its measured size allows.
    """
    return lines.join(files.select("path", "feed_id"), "path").select(
        "feed_id",
        asset_of("path").alias("asset"),
        "path",
        "line_no",
        "arrived_at",
        parse_date_text("date").alias("date"),
        nan_to_null("sno").alias("sno"),
        "name",
        "symbol",
        *[nan_to_null(c).alias(c) for c in NUMERIC_FIELDS],
    )


def unlisted_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Price lines, unchanged, whose file is missing from the file table."""
    return lines.join(files.select("path"), "path", "left_anti").select(*lines.columns)


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Lines with a readable date and a close; zero, negative and tiny closes stay."""
    return typed.filter(F.col("date").isNotNull() & F.col("close").isNotNull())


def drop_incomplete_rows(lines: DataFrame) -> DataFrame:
    """path, line_no, parsed date and close of the raw lines that have both; repeats kept."""
    parsed = lines.select(
        "path", "line_no", parse_date_text("date").alias("date"), nan_to_null("close").alias("close")
    )
    return drop_incomplete(parsed)


def quarantine_reason(date_text: str = "date", close: str = "close"):
    """'bad_date' for an unreadable date, else 'no_close' for a NULL or NaN close, else NULL."""
    return (
        F.when(parse_date_text(date_text).isNull(), F.lit("bad_date"))
        .when(nan_to_null(close).isNull(), F.lit("no_close"))
    )


def split_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines with their reason). Each line lands in exactly one side."""
    tagged = lines.withColumn("reason", quarantine_reason())
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        "path", "line_no", "arrived_at", "date", "close", "reason"
    )
    return clean, bad


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write clean and quarantined lines to `path`, as `state=clean` and `state=quarantined`; return the latter.

    Both come from one pass over the input. Quarantined lines carry their reason; repeats are separate rows.
    """
    tagged = lines.withColumn("reason", quarantine_reason())
    state = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    tagged.withColumn("state", state).write.partitionBy("state").parquet(path)
    written = lines.sparkSession.read.schema(tagged.withColumn("state", state).schema).parquet(path)
    return written.where("state = 'quarantined'").select("path", "line_no", "arrived_at", "date", "close", "reason")


def union_panels(*panels: DataFrame) -> DataFrame:
    """UNION ALL by column name: duplicates kept, a column missing from a panel is NULL there."""
    if not panels:
        raise ValueError("union_panels needs at least one panel")
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# Reference SQL (DuckDB) for the raw-line jobs above.
_PARSED = (
    "CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END"
)

COERCE_PRICE_TYPES_SQL = (
    f"SELECT path, line_no, arrived_at, {_PARSED} AS date, high, low, open, close, volume, marketcap FROM price_lines"
)

DROP_INCOMPLETE_ROWS_SQL = (
    f"SELECT path, line_no, {_PARSED} AS date, close FROM price_lines "
    f"WHERE {_PARSED} IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)"
)

QUARANTINE_INVALID_LINES_SQL = (
    "SELECT path, line_no, arrived_at, date, close, "
    f"CASE WHEN {_PARSED} IS NULL THEN 'bad_date' ELSE 'no_close' END AS reason FROM price_lines "
    f"WHERE {_PARSED} IS NULL OR close IS NULL OR isnan(close)"
)

UNION_PANELS_SQL = """
WITH t AS (SELECT l.*, fd.quote_currency FROM price_lines l LEFT JOIN price_files f ON l.path = f.path
           LEFT JOIN feeds fd ON f.feed_id = fd.feed_id)
SELECT path, line_no, date, close, CAST(NULL AS DOUBLE) AS volume FROM t
WHERE coalesce(quote_currency IN ('USD', 'USDT'), false)
UNION ALL
SELECT path, line_no, date, close, volume FROM t WHERE NOT coalesce(quote_currency IN ('USD', 'USDT'), false)
"""
