"""Queries without exact SQL: checked against brute-force answers computed on the driver from the
small tables (approximate quantiles, distinct counts, connected components, global ranks)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.operators import comovement
from pricepanel.operators.ordering import global_row_number


def _rank_ok(values, q, got):
    vals = sorted(values)
    n = len(vals)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(abs(r - q * n) <= tol + 1e-9 for r in ranks)


def test_return_quantiles_within_rank_error(spark, data_dir):
    root = str(data_dir / "sf0.01")
    feats = jobs.load_features(spark, root)
    by_series = {}
    for r in feats.where("return_pct IS NOT NULL").select("feed_id", "asset", "return_pct").collect():
        by_series.setdefault((r.feed_id, r.asset), []).append(r.return_pct)
    got = jobs.approx_return_quantiles(spark, root).collect()
    assert len(got) == len(by_series)
    for r in got:
        vals = by_series[(r.feed_id, r.asset)]
        assert r.n == len(vals)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(vals, q, v), (r, q)


def test_monthly_median_within_rank_error(spark, data_dir):
    root = str(data_dir / "odd")
    feats = jobs.load_features(spark, root)
    by_month = {}
    for r in feats.where("return_pct IS NOT NULL").select("month", "return_pct").collect():
        by_month.setdefault(r.month, []).append(r.return_pct)
    for r in jobs.approx_monthly_median_return(spark, root).collect():
        assert r.n == len(by_month[r.month]) and _rank_ok(by_month[r.month], 0.5, r.median_return_pct)


def test_daily_active_assets_within_five_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    exact = {
        r.date: (r.a, r.n)
        for r in jobs.load_features(spark, root).groupBy("date").agg(
            F.count_distinct("asset").alias("a"), F.count(F.lit(1)).alias("n")).collect()
    }
    got = jobs.approx_daily_active_assets(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        a, n = exact[r.date]
        assert r.rows == n and abs(r.active_assets - a) <= 0.05 * a


def test_components_match_union_find(spark, data_dir):
    root = str(data_dir / "sf0.01")
    feats = jobs.load_features(spark, root)
    pairs = comovement.pairwise_return_correlation(feats, 30).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in feats.select("feed_id", "asset").distinct().collect():
        parent[(r.feed_id, r.asset)] = (r.feed_id, r.asset)
    for p in pairs:
        if p.correlation is not None and p.correlation >= 0.3:
            a, b = find((p.feed_id, p.asset_a)), find((p.feed_id, p.asset_b))
            parent[max(a, b)] = min(a, b)
    expected = {}
    for node in parent:
        expected.setdefault(find(node), []).append(node)
    want = {n: (min(m[1] for m in members), len(members)) for members in expected.values() for n in members}
    got = {(r.feed_id, r.asset): (r.component, r.size) for r in comovement.comovement_components(feats, 0.3, 30).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_pairwise_sums_are_exact_under_repartitioning(spark, data_dir):
    root = str(data_dir / "sf0.001")
    feats = jobs.load_features(spark, root)
    a = comovement.pairwise_return_correlation(feats, 2).collect()
    b = comovement.pairwise_return_correlation(feats.repartition(7), 2).collect()
    assert sorted(a) == sorted(b)


def test_global_row_number_is_dense_and_ordered(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, rnd.random()])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(9)
    ranked = global_row_number(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "rank").collect()
    expect = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 5001))
    assert [r.id for r in by_rank] == [e[0] for e in expect]
