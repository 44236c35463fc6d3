"""Data-quality reports over the raw lines and the feature table: repeats, corrections, gaps,
staleness, delivery lag, label mismatches, peg deviations and cross-feed disagreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions import duckdb_sql as dsql
from pricepanel.functions.columns import asset_of, file_name_of, pct_change
from pricepanel.operators.features import KEY, SERIES
from pricepanel.sources.manifest import source_file_status

TYPED_SQL = f"WITH typed AS ({dsql.TYPED_LINES})\n"


def duplicate_row_report(typed: DataFrame) -> DataFrame:
    """Days delivered more than once for a feed and asset, and how many distinct closes they carry.

    Input: typed lines (feed_id, asset, date parsed, NaN as NULL), before any line is dropped.
    """
    return (
        typed.where(F.col("date").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("close").alias("distinct_closes"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("lines") > 1)
    )


DUPLICATE_ROW_REPORT_SQL = TYPED_SQL + (
    "SELECT feed_id, asset, date, count(*) AS lines, count(DISTINCT close) AS distinct_closes, "
    "min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at FROM typed "
    "WHERE date IS NOT NULL GROUP BY feed_id, asset, date HAVING count(*) > 1"
)


def correction_audit(typed: DataFrame) -> DataFrame:
    """Days whose close was restated: number of distinct closes, first and final close, change."""
    valid = typed.where(F.col("date").isNotNull() & F.col("close").isNotNull())
    first = F.min(F.struct("arrived_at", "line_no", "close"))
    final = F.max(F.struct("arrived_at", "line_no", "close"))
    return (
        valid.groupBy(*KEY)
        .agg(F.count_distinct("close").alias("versions"), first.alias("f"), final.alias("l"))
        .where(F.col("versions") > 1)
        .select(
            *KEY,
            "versions",
            F.col("f.close").alias("first_close"),
            F.col("l.close").alias("final_close"),
        )
        .withColumn("change_pct", pct_change("final_close", "first_close"))
    )


CORRECTION_AUDIT_SQL = TYPED_SQL + (
    ", v AS (SELECT * FROM typed WHERE date IS NOT NULL AND close IS NOT NULL), "
    "g AS (SELECT feed_id, asset, date, count(DISTINCT close) AS versions, "
    "arg_min(close, (epoch_us(arrived_at), line_no, close)) AS first_close, "
    "arg_max(close, (epoch_us(arrived_at), line_no, close)) AS final_close "
    "FROM v GROUP BY feed_id, asset, date HAVING count(DISTINCT close) > 1) "
    f"SELECT feed_id, asset, date, versions, first_close, final_close, "
    f"{dsql.pct('final_close', 'first_close')} AS change_pct FROM g"
)


def date_gap_report(features: DataFrame) -> DataFrame:
    """Per series: span, days present, days missing and the longest run of missing days."""
    w = Window.partitionBy(*SERIES).orderBy("date")
    gaps = features.select(
        *SERIES, "date", (F.datediff("date", F.lag("date").over(w)) - 1).alias("gap")
    )
    return gaps.groupBy(*SERIES).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("present_days"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count(F.lit(1))).cast("long").alias("missing_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap_days"),
    )


DATE_GAP_REPORT_SQL = dsql.over_features(
    ", g AS (SELECT feed_id, asset, date, date_diff('day', lag(date) OVER (PARTITION BY feed_id, asset "
    "ORDER BY date), date) - 1 AS gap FROM features) "
    "SELECT feed_id, asset, min(date) AS first_date, max(date) AS last_date, count(*) AS present_days, "
    "date_diff('day', min(date), max(date)) + 1 - count(*) AS missing_days, "
    "coalesce(max(gap), 0) AS longest_gap_days FROM g GROUP BY feed_id, asset"
)


def stale_series(features: DataFrame) -> DataFrame:
    """Series whose last date is before the latest date of the whole table."""
    last = features.groupBy(*SERIES).agg(F.max(F.struct("date", "close")).alias("l"))
    latest = features.agg(F.max("date").alias("d"))
    return (
        with_scalars(last, latest)
        .where(F.col("l.date") < F.col("d"))
        .select(
            *SERIES,
            F.col("l.date").alias("last_date"),
            F.col("l.close").alias("last_close"),
            F.datediff("d", "l.date").alias("days_behind"),
        )
    )


STALE_SERIES_SQL = dsql.over_features(
    ", l AS (SELECT feed_id, asset, max(date) AS last_date, arg_max(close, date) AS last_close "
    "FROM features GROUP BY feed_id, asset) "
    "SELECT feed_id, asset, last_date, last_close, "
    "CAST(date_diff('day', last_date, (SELECT max(date) FROM features)) AS INTEGER) AS days_behind "
    "FROM l WHERE last_date < (SELECT max(date) FROM features)"
)


US_PER_DAY = 86_400_000_000
US_PER_HOUR = 3_600_000_000


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast equi-join on a constant)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def delay_micros(date_col: str = "date", arrived: str = "arrived_at"):
    """Microseconds from 00:00 UTC of the day after `date` to the arrival time (exact integer)."""
    due = (F.unix_date(date_col).cast("long") + 1) * F.lit(US_PER_DAY)
    return F.unix_micros(F.col(arrived)) - due


def late_arrival_report(typed: DataFrame) -> DataFrame:
    """Per feed and month of the line's date: lines, lines more than a day late, largest delay."""
    return (
        typed.where(F.col("date").isNotNull())
        .select("feed_id", F.year("date").alias("year"), F.month("date").alias("month"), delay_micros().alias("us"))
        .groupBy("feed_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("us") > US_PER_DAY, True)).alias("late_lines"),
            F.greatest(F.max("us") / float(US_PER_DAY), F.lit(0.0)).alias("max_delay_days"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = TYPED_SQL + (
    ", d AS (SELECT feed_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, "
    "epoch_us(arrived_at) - epoch_us(CAST(date + 1 AS TIMESTAMP)) AS us "
    "FROM typed WHERE date IS NOT NULL) "
    "SELECT feed_id, year, month, count(*) AS lines, count(*) FILTER (WHERE us > 86400000000) AS late_lines, "
    "greatest(max(us) / 86400000000.0, 0.0) AS max_delay_days FROM d GROUP BY feed_id, year, month"
)


def arrival_lag_stats(typed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed: lines dated on or after the feed opened, their mean and largest lag in hours."""
    return (
        typed.where(F.col("date").isNotNull())
        .join(feeds.select("feed_id", "opened_on"), "feed_id")
        .where(F.col("date") >= F.col("opened_on"))
        .select("feed_id", delay_micros().alias("us"))
        .groupBy("feed_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            # Exact decimal sum of microseconds, so the mean does not depend on partitioning.
            (F.sum(F.col("us").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)) / float(US_PER_HOUR)).alias(
                "mean_lag_hours"
            ),
            (F.max("us") / float(US_PER_HOUR)).alias("max_lag_hours"),
        )
    )


ARRIVAL_LAG_STATS_SQL = TYPED_SQL + (
    ", d AS (SELECT t.feed_id, epoch_us(t.arrived_at) - epoch_us(CAST(t.date + 1 AS TIMESTAMP)) AS us "
    "FROM typed t JOIN feeds f ON t.feed_id = f.feed_id WHERE t.date IS NOT NULL AND t.date >= f.opened_on) "
    "SELECT feed_id, count(*) AS lines, CAST(sum(us) AS DOUBLE) / count(*) / 3600000000.0 AS mean_lag_hours, "
    "max(us) / 3600000000.0 AS max_lag_hours FROM d GROUP BY feed_id"
)


def _fold(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _differs(x, y):
    """x != y, with a NULL on either side counting as different."""
    return F.coalesce(x != y, F.lit(True))


def name_symbol_mismatch(lines: DataFrame, assets: DataFrame) -> DataFrame:
    """Per file: lines whose typed name or ticker differs from the asset list, exactly and folded."""
    a = assets.select(
        F.col("asset").alias("_asset"), F.col("display_name").alias("_dn"), F.col("symbol").alias("_sym")
    )
    tagged = lines.select("path", "name", "symbol", asset_of("path").alias("_asset")).join(a, "_asset", "left")
    return tagged.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(_differs(F.col("name"), F.col("_dn")), True)).alias("name_exact_mismatch"),
        F.count(F.when(_differs(_fold(F.col("name")), _fold(F.col("_dn"))), True)).alias("name_folded_mismatch"),
        F.count(F.when(_differs(_fold(F.col("symbol")), _fold(F.col("_sym"))), True)).alias("symbol_folded_mismatch"),
    )


NAME_SYMBOL_MISMATCH_SQL = (
    f"WITH t AS (SELECT l.path, l.name, l.symbol, a.display_name, a.symbol AS asym FROM price_lines l "
    f"LEFT JOIN assets a ON a.asset = {dsql.asset('l.path')}) "
    "SELECT path, count(*) AS lines, "
    "count(*) FILTER (WHERE coalesce(name <> display_name, true)) AS name_exact_mismatch, "
    "count(*) FILTER (WHERE coalesce(lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) <> lower(regexp_replace(display_name, '^\\s+|\\s+$', '', 'g')), true)) AS name_folded_mismatch, "
    "count(*) FILTER (WHERE coalesce(lower(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) <> lower(regexp_replace(asym, '^\\s+|\\s+$', '', 'g')), true)) AS symbol_folded_mismatch "
    "FROM t GROUP BY path"
)


def stable_asset_peg_deviation(
    features: DataFrame, feeds: DataFrame, assets: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Stablecoin days on dollar-quoted feeds whose close strays more than `tolerance` from 1."""
    usd = feeds.where(F.col("quote_currency").isin("USD", "USDT")).select("feed_id")
    stable = assets.where(F.col("category") == "stablecoin").select("asset")
    return (
        features.select(*KEY, "close")
        .join(stable, "asset", "left_semi")
        .join(usd, "feed_id", "left_semi")
        .where(F.abs(F.col("close") - 1) > tolerance)
        .select(*KEY, "close", F.round((F.col("close") - 1) * 100, 2).alias("deviation_pct"))
    )


STABLE_ASSET_PEG_DEVIATION_SQL = dsql.over_features(
    "SELECT feed_id, asset, date, close, " + dsql.rnd("(close - 1) * 100", 2) + " AS deviation_pct "
    "FROM features WHERE asset IN (SELECT asset FROM assets WHERE category = 'stablecoin') "
    "AND feed_id IN (SELECT feed_id FROM feeds WHERE quote_currency IN ('USD', 'USDT')) "
    "AND abs(close - 1) > 0.01"
)


def cross_feed_close_dispersion(features: DataFrame, feeds: DataFrame, currency: str = "USD") -> DataFrame:
    """Per asset and day quoted by two or more feeds of one currency: spread of their closes."""
    cur = feeds.where(F.col("quote_currency") == F.lit(currency)).select("feed_id")
    g = (
        features.select("feed_id", "asset", "date", "close")
        .join(cur, "feed_id", "left_semi")
        .groupBy("asset", "date")
        .agg(F.count(F.lit(1)).alias("feeds"), F.min("close").alias("min_close"), F.max("close").alias("max_close"))
        .where(F.col("feeds") >= 2)
    )
    spread = F.when(F.col("min_close") > 0, pct_change("max_close", "min_close"))
    return g.withColumn("spread_pct", spread)


CROSS_FEED_CLOSE_DISPERSION_SQL = dsql.over_features(
    "SELECT asset, date, count(*) AS feeds, min(close) AS min_close, max(close) AS max_close, "
    "CASE WHEN min(close) > 0 THEN " + dsql.pct("max(close)", "min(close)") + " END AS spread_pct "
    "FROM features WHERE feed_id IN (SELECT feed_id FROM feeds WHERE quote_currency = 'USD') "
    "GROUP BY asset, date HAVING count(*) >= 2"
)


def approx_daily_active_assets(features: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: estimated distinct assets (HyperLogLog++, mergeable partial sketches) and exact rows."""
    return features.groupBy("date").agg(
        F.approx_count_distinct("asset", rsd).alias("active_assets"), F.count(F.lit(1)).alias("rows")
    )


def approx_monthly_median_return(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per calendar month: exact count of returns and an approximate median taken from the data."""
    r = F.col("return_pct")
    return (
        features.where(r.isNotNull())
        .groupBy("month")
        .agg(F.count(r).alias("n"), F.percentile_approx(r, 0.5, accuracy).alias("median_return_pct"))
        .orderBy("month")
    )


def file_names(files: DataFrame) -> DataFrame:
    return files.select("path", "feed_id", file_name_of("path").alias("file_name"))


def feed_quality_scorecard(
    typed: DataFrame, features: DataFrame, manifest: DataFrame, files: DataFrame, lines: DataFrame, feeds: DataFrame
) -> DataFrame:
    """One row per feed summarising delivery quality, to compare data vendors.

    lines: price lines with a readable date; late_lines: more than a day after the day's end;
    restated_days: days whose close changed between deliveries; series and missing_days: series on
    the feed and calendar days missing inside their spans; missing_files: manifest entries never
    delivered. Each part is a grouped aggregation; the parts meet on feed_id.
    """
    dated = typed.where(F.col("date").isNotNull())
    delivery = dated.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay_micros() > US_PER_DAY, True)).alias("late_lines"),
    )
    restated = correction_audit(typed).groupBy("feed_id").agg(F.count(F.lit(1)).alias("restated_days"))
    gaps = date_gap_report(features).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("series"), F.sum("missing_days").alias("missing_days")
    )
    status = source_file_status(manifest, files, lines).groupBy("feed_id").agg(
        F.count(F.when(F.col("status") == "missing", True)).alias("missing_files")
    )
    counts = ["lines", "late_lines", "restated_days", "series", "missing_days", "missing_files"]
    return (
        feeds.select("feed_id")
        .join(delivery, "feed_id", "left")
        .join(restated, "feed_id", "left")
        .join(gaps, "feed_id", "left")
        .join(status, "feed_id", "left")
        .select("feed_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
        .withColumn("late_share", F.round(F.try_divide(F.col("late_lines"), F.col("lines")), 4))
    )


FEED_QUALITY_SCORECARD_SQL = (
    "WITH typed AS (" + dsql.TYPED_LINES + "), features AS (" + dsql.FEATURES + "), "
    "delivery AS (SELECT feed_id, count(*) AS lines, "
    "count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(CAST(date + 1 AS TIMESTAMP)) > 86400000000) AS late_lines "
    "FROM typed WHERE date IS NOT NULL GROUP BY feed_id), "
    "restated AS (SELECT feed_id, count(*) AS restated_days FROM (SELECT feed_id, asset, date FROM typed "
    "WHERE date IS NOT NULL AND close IS NOT NULL GROUP BY feed_id, asset, date HAVING count(DISTINCT close) > 1) "
    "GROUP BY feed_id), "
    "gaps AS (SELECT feed_id, count(*) AS series, sum(m) AS missing_days FROM (SELECT feed_id, asset, "
    "date_diff('day', min(date), max(date)) + 1 - count(*) AS m FROM features GROUP BY feed_id, asset) GROUP BY feed_id), "
    "status AS (SELECT l.feed_id, count(*) FILTER (WHERE s.path IS NULL) AS missing_files FROM "
    "(SELECT DISTINCT feed_id, file_name FROM manifest_entries) l LEFT JOIN "
    "(SELECT feed_id, path, regexp_extract(path, '[^/]*$') AS file_name FROM price_files) s "
    "ON l.feed_id = s.feed_id AND l.file_name = s.file_name GROUP BY l.feed_id) "
    "SELECT f.feed_id, coalesce(d.lines, 0) AS lines, coalesce(d.late_lines, 0) AS late_lines, "
    "coalesce(r.restated_days, 0) AS restated_days, coalesce(g.series, 0) AS series, "
    "CAST(coalesce(g.missing_days, 0) AS BIGINT) AS missing_days, coalesce(st.missing_files, 0) AS missing_files, "
    + dsql.rnd("CAST(coalesce(d.late_lines, 0) AS DOUBLE) / nullif(coalesce(d.lines, 0), 0)", 4)
    + " AS late_share FROM feeds f LEFT JOIN delivery d ON f.feed_id = d.feed_id "
    "LEFT JOIN restated r ON f.feed_id = r.feed_id LEFT JOIN gaps g ON f.feed_id = g.feed_id "
    "LEFT JOIN status st ON f.feed_id = st.feed_id"
)


def feed_disagreement(closes: DataFrame, feeds: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Closes more than `threshold` percent from the median of all feeds that quote the asset in their currency that day.

    Medians are over closes above 0 and need two of them; zero and negative closes always stray.
    Rows of unknown feeds drop.

    Columns: feed_id, asset, date, quote_currency, close, median_close, deviation_pct.
    """
    price = ["asset", "date", "quote_currency"]
    group, positive = Window.partitionBy(*price), F.when(F.col("close") > 0, F.col("close"))
    # closes of one price are brought together once, and stay with their median
    judged = (
        closes.select(*KEY, "close")
        .join(feeds.select("feed_id", "quote_currency"), "feed_id")
        .dropna(subset=price)
        .withColumns({"median_close": F.median(positive).over(group), "quotes": F.count(positive).over(group)})
    )
    deviation = (F.col("close") - F.col("median_close")) / F.col("median_close") * 100
    return (
        judged.where("quotes > 1")
        .select(*KEY, "quote_currency", "close", "median_close", deviation.alias("deviation_pct"))
        .where(F.abs("deviation_pct") > threshold)
    )
