"""What the returns looked like on any past day, before later lines corrected them."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.columns import pct_change
from pricepanel.operators.features import KEY, SERIES
from pricepanel.sources.tables import drop_incomplete


def known_closes(dates: list[int], arrivals: list[int], closes: list[float]) -> list[tuple]:
    """Periods (date, close, prev_close, begin, end) in which a series' close and previous close stayed the same.

    The lists hold one close for each date and arrival, in the order of arrivals; the last close that
    arrived for a date counts. A new date can also end a period of the date after it, whose previous
    close changes. `end` is None while a period lasts.
    """
    known: list[int] = []
    close: dict[int, float] = {}
    current: dict[int, tuple] = {}
    periods = []
    place = 0
    while place < len(dates):
        now, touched = arrivals[place], set()
        while place < len(dates) and arrivals[place] == now:
            date = dates[place]
            if date not in close:
                insort(known, date)
            close[date] = closes[place]
            touched.add(date)
            place += 1
        for date in list(touched):
            after = bisect_left(known, date) + 1
            if after < len(known):
                touched.add(known[after])
        for date in touched:
            at = bisect_left(known, date)
            state = close[date], close[known[at - 1]] if at else None
            before = current.get(date)
            if before is None or before[:2] != state:
                if before:
                    periods.append((date, *before, now))
                current[date] = (*state, now)
    periods += [(date, *state, None) for date, state in current.items()]
    return periods


def features_as_known_on(typed: DataFrame) -> DataFrame:
    """Every past state of each close and return, with the time for which it held.

    `typed` are typed price lines. What was known at an instant is what `daily_returns` gives for the lines
    that had arrived by then. A row holds from `valid_from` until `valid_to`, which is NULL if it still
    does. Lines that repeat known values end nothing; values that come back get a new row.

    A series has one row for each date and arrival, and is followed through time by itself.
    """
    arrivals = (
        drop_incomplete(typed)
        .groupBy(*KEY, "arrived_at")
        .agg(F.max(F.struct("line_no", "close")).alias("line"))
        .select(*SERIES, F.unix_date("date").alias("day"), F.unix_micros("arrived_at").alias("arrived"), "line.close")
    )

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("arrived")
        periods = known_closes(rows["day"].tolist(), rows["arrived"].tolist(), rows["close"].tolist())
        found = pd.DataFrame(periods, columns=["day", "close", "prev_close", "begin", "end"]).astype({"prev_close": float, "end": "Int64"})
        return found.assign(feed_id=rows["feed_id"].iloc[0], asset=rows["asset"].iloc[0])

    periods = arrivals.groupBy(*SERIES).applyInPandas(
        follow, "day int, close double, prev_close double, begin long, end long, feed_id long, asset string"
    )
    return periods.select(
        *SERIES,
        F.date_from_unix_date("day").alias("date"),
        "close",
        "prev_close",
        pct_change("close", "prev_close").alias("return_pct"),
        F.timestamp_micros("begin").alias("valid_from"),
        F.timestamp_micros("end").alias("valid_to"),
    )


def known_at(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The rows of `features_as_known_on` that were known at `instant`, with the columns of `daily_returns`."""
    at = F.lit(instant)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).drop("valid_from", "valid_to")
