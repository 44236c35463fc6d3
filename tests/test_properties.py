"""Properties: results do not depend on input order or partitioning; reports add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricepanel.operators import seasonality, summary, volatility
from pricepanel.operators.features import build_features
from pricepanel.sources import published
from pricepanel.sources.tables import read_table


def test_partitioning_does_not_change_results(spark, data_dir):
    root = str(data_dir / "odd")
    lines = read_table(spark, root, "price_lines")
    files = read_table(spark, root, "price_files")
    a = build_features(lines, files)
    b = build_features(lines.repartition(13).orderBy(F.rand(1)), files.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for report in (seasonality.monthly_seasonality, volatility.asset_summary, seasonality.year_month_return_grid):
        assert sorted(report(a).collect()) == sorted(report(b).collect())


def test_counts_add_up(spark, data_dir):
    root = str(data_dir / "sf0.01")
    f = build_features(read_table(spark, root, "price_lines"), read_table(spark, root, "price_files")).cache()
    rows = summary.panel_coverage(f).first().row_count
    assert seasonality.monthly_seasonality(f).agg(F.sum("observations")).first()[0] == rows
    assert seasonality.weekday_seasonality(f).agg(F.sum("observations")).first()[0] == rows
    assert volatility.asset_summary(f).agg(F.sum("trading_days")).first()[0] == rows


def test_adding_an_asset_leaves_others_unchanged(spark, data_dir):
    root = str(data_dir / "sf0.001")
    lines = read_table(spark, root, "price_lines")
    files = read_table(spark, root, "price_files")
    one = lines.select("path").distinct().orderBy("path").first().path
    without = build_features(lines.where(F.col("path") != one), files)
    full = build_features(lines, files).where(F.col("asset") != one.split("coin_")[1][:-4])
    same_feed_other = full.join(without.select("feed_id", "asset").distinct(), ["feed_id", "asset"], "left_semi")
    assert same_feed_other.exceptAll(without).count() == 0


def test_publish_round_trip_and_overwrite(spark, data_dir, tmp_out):
    root = str(data_dir / "sf0.001")
    f = build_features(read_table(spark, root, "price_lines"), read_table(spark, root, "price_files"))
    out = f"{tmp_out}/pub"
    published.write_partitioned(f, out, max_records_per_file=50)
    back = published.read_published(spark, out)
    assert back.exceptAll(f).count() == 0 and f.exceptAll(back).count() == 0
    sizes = spark.read.parquet(out).groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert sizes <= 50
    published.write_partitioned(f.where("year = 2026"), out)
    assert {r.year for r in published.read_published(spark, out).select("year").distinct().collect()} == {2026}
    published.write_partitioned(f.limit(0), f"{tmp_out}/empty")
    assert published.read_published(spark, f"{tmp_out}/empty").count() == 0


def test_one_day_delivered_many_times_is_combined_before_the_shuffle(spark):
    """A single (feed, asset, date) repeated 60,000 times, as if one source resent it endlessly;
    made-up values. The result is exact and the choice is combined map-side."""
    from price_rows import make_files, make_lines, ts

    hot = [("Hot", "2021-01-02", 2.0, 1.0, float(i % 1000), ts("2021-01-03"), 7) for i in range(60000)]
    rows = hot + [("Hot", "2021-01-01", 2.0, 1.0, 100.0), ("Hot", "2021-01-03", 2.0, 1.0, 50.0)]
    lines = make_lines(spark, rows).repartition(8)
    f = build_features(lines, make_files(spark, lines))
    got = [(str(r.date), r.close, r.return_pct) for r in f.orderBy("date").collect()]
    assert got == [("2021-01-01", 100.0, None), ("2021-01-02", 999.0, 899.0), ("2021-01-03", 50.0, -94.99)]
    assert "partial_max" in f._jdf.queryExecution().executedPlan().toString()
