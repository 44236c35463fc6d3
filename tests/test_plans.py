"""Physical plans: work stays in the JVM, filters and columns reach the scan, shuffles are few."""

from __future__ import annotations

import re

from pricepanel import jobs
from pricepanel.operators import features as feat
from pricepanel.operators import volatility
from pricepanel.sources import published


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_has_no_python_and_prunes_columns(spark, data_dir):
    root = str(data_dir / "sf0.001")
    p = plan(jobs.load_features(spark, root).select("feed_id", "asset", "date", "return_pct"))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    explained = jobs.load_features(spark, root).select("return_pct")._jdf.queryExecution().simpleString()
    assert "partial_max" in explained  # the one-line-per-day choice combines before the shuffle


def test_lag_and_rolling_window_share_one_exchange(spark, data_dir):
    root = str(data_dir / "sf0.001")
    p = plan(volatility.rolling_volatility(jobs.load_features(spark, root), 30))
    series = re.findall(r"Exchange hashpartitioning\(feed_id#\d+L?, asset#\d+, \d+\)", p)
    days = re.findall(r"Exchange hashpartitioning\(feed_id#\d+L?, asset#\d+, date#\d+, \d+\)", p)
    assert len(series) == 1 and len(days) == 1  # one for the per-day choice, one shared by both windows


def test_top_k_avoids_a_global_sort(spark, data_dir):
    root = str(data_dir / "sf0.001")
    p = plan(volatility.top_gains(jobs.load_features(spark, root), 20))
    assert "TakeOrderedAndProject" in p
    p = plan(feat.feature_preview(jobs.load_features(spark, root), 5))
    assert "TakeOrderedAndProject" in p


def test_per_date_top_k_limits_before_the_shuffle(spark, data_dir):
    root = str(data_dir / "sf0.001")
    df = volatility.daily_most_volatile(jobs.load_features(spark, root), 30, 3)
    assert "WindowGroupLimit" in df._jdf.queryExecution().simpleString()


def test_published_month_prunes_partitions(spark, data_dir, tmp_out):
    root = str(data_dir / "sf0.001")
    out = f"{tmp_out}/pub"
    published.write_partitioned(jobs.load_features(spark, root), out)
    df = published.published_month_summary(spark, out, 2026, 6)
    text = df._jdf.queryExecution().simpleString()
    scan = [line for line in text.splitlines() if "PartitionFilters" in line][0]
    assert "= 2026)" in scan and "= 6)" in scan


def test_scan_reads_only_needed_columns(spark, data_dir):
    root = str(data_dir / "sf0.001")
    text = jobs.panel_coverage(spark, root)._jdf.queryExecution().simpleString()
    scan = [line for line in text.splitlines() if "price_lines.parquet" in line and "ReadSchema" in line]
    assert scan and "marketcap" not in scan[0] and "volume" not in scan[0]


def test_reports_read_only_the_line_fields_they_use(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for df in (jobs.top_gains(spark, root), jobs.monthly_seasonality(spark, root)):
        text = df._jdf.queryExecution().executedPlan().toString()
        schema = [line for line in text.splitlines() if "price_lines" in line and "ReadSchema" in line][0]
        read = schema.split("ReadSchema:")[1]
        assert "close" in read and "arrived_at" in read
        for unused in ("marketcap", "volume", "name", "symbol", "sno", "open"):
            assert unused not in read, unused
