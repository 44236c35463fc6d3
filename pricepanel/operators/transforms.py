"""Composable row-level steps for any price panel, usable with DataFrame.transform.

They work on a panel with raw column names (say, a CSV read with a header) as well as on the
stored lines: normalise names, coerce types, drop incomplete rows, add calendar parts and labels,
previous close, return and range. `series` names the columns identifying one price series.

    panel.transform(normalize_columns).transform(coerce_types).transform(drop_incomplete_rows)
         .transform(with_calendar).transform(with_prev_close).transform(with_return)
         .transform(with_range)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.columns import NUMERIC_FIELDS, day_name, month_name, pct_change, parse_date_text
from pricepanel.sources.price_csv import normalize_names


def normalize_columns(df: DataFrame) -> DataFrame:
    """Column names trimmed, lower-cased, spaces and hyphens as '_' (' Market Cap' -> 'market_cap')."""
    return df.toDF(*normalize_names(df.columns))


def coerce_types(df: DataFrame) -> DataFrame:
    """`date` parsed from text (see parse_date_text) and whichever numeric price columns exist as
    doubles; a value that does not parse becomes NULL, never an error."""
    out = df
    if "date" in df.columns and dict(df.dtypes)["date"] == "string":
        out = out.withColumn("date", parse_date_text("date"))
    present = [c for c in NUMERIC_FIELDS if c in df.columns]
    return out.withColumns({c: F.col(c).try_cast("double") for c in present}) if present else out


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with a date and a close that is neither NULL nor NaN; zero and negative closes stay."""
    return df.where(F.col("date").isNotNull() & F.col("close").isNotNull() & ~F.isnan("close"))


def with_calendar(df: DataFrame, locale: str = "pt") -> DataFrame:
    """year, month, day_of_week (1 = Sunday), day, and day and month labels."""
    return df.withColumns(
        {
            "year": F.year("date"),
            "month": F.month("date"),
            "day_of_week": F.dayofweek("date"),
            "day": F.dayofmonth("date"),
            "day_name": day_name(F.dayofweek("date"), locale),
            "month_name": month_name(F.month("date"), locale),
        }
    )


def with_prev_close(df: DataFrame, series: tuple[str, ...] = ("feed_id", "asset")) -> DataFrame:
    """Close of the series' previous row by date; NULL on its first row."""
    return df.withColumn("prev_close", F.lag("close").over(Window.partitionBy(*series).orderBy("date")))


def with_return(df: DataFrame) -> DataFrame:
    """return_pct = round((close - prev_close) / prev_close * 100, 2); NULL on a zero or NULL base."""
    return df.withColumn("return_pct", pct_change("close", "prev_close"))


def with_range(df: DataFrame) -> DataFrame:
    """range_pct = round((high - low) / low * 100, 2); added only when both high and low exist."""
    if "high" not in df.columns or "low" not in df.columns:
        return df
    return df.withColumn("range_pct", pct_change("high", "low"))
