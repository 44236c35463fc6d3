"""Past states, leads, periods, joint crashes, the seasonality cube and extreme returns against plain Python.

All prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from price_rows import FILE_SCHEMA, HEADER, make_files, make_lines, ts
from pricepanel import jobs
from pricepanel.functions.stats import comoment_stats, exact_comoments, exact_mean, exact_stddev
from pricepanel.operators import comovement, episodes, factors, features, history, lead_lag, seasonality
from pricepanel.operators.features import build_features, daily_returns
from pricepanel.sources.tables import typed_lines

DAY = dt.date(2026, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def returns_table(spark, returns):
    """Rows with the feature columns that the reports use, from (feed_id, asset, day number, return_pct)."""
    rows = [(feed, asset, day(n), r, day(n).year, day(n).month) for feed, asset, n, r in returns]
    return spark.createDataFrame(rows, "feed_id long, asset string, date date, return_pct double, year int, month int")


def test_known_states_equal_the_table_of_each_instant(spark):
    rng = random.Random(1)
    instants = [ts("2026-03-01", hour) for hour in range(12)]
    rows = [(asset, str(day(rng.randint(0, 8))), None, None, rng.choice([1.0, 2.0, 0.0, None]), rng.choice(instants), rng.randint(1, 9), feed)
            for asset, feed, _ in itertools.product("AB", (1, 2), range(40))]
    rows += [("A", "not a date", None, None, 5.0, instants[0], 1, 1)]
    lines = make_lines(spark, rows)
    files = make_files(spark, lines)
    states = history.features_as_known_on(typed_lines(lines, files)).persist()
    for instant in (instants[0], instants[3], instants[7], instants[11]):
        then = daily_returns(build_features(lines.where(F.col("arrived_at") <= F.lit(instant)), files))
        assert rows_of(history.known_at(states, instant).select(then.columns)) == rows_of(then)
    assert states.where("valid_to is null").count() == daily_returns(build_features(lines, files)).count()
    lasting = defaultdict(list)
    for r in states.collect():
        lasting[r.feed_id, r.asset, r.date].append((r.valid_from, r.valid_to, r.close, r.prev_close))
    for periods in lasting.values():  # they follow each other, and neighbours differ
        for before, after in itertools.pairwise(sorted(periods)):
            assert before[1] == after[0] and before[2:] != after[2:]


def test_leads_match_pairing_days_by_hand(spark):
    rng = random.Random(2)
    returns = {(feed, asset, n): rng.choice([-3.0, 0.25, 1.5, 7.0]) if asset != "C" else 1.0
               for feed, asset, n in itertools.product((1, 2), "ABC", range(340, 390)) if rng.random() < 0.7}  # over a new year
    table = returns_table(spark, [(*key, r) for key, r in returns.items()] + [(1, "A", 500, None)])
    want = set()
    for feed, a, b, ahead in itertools.product((1, 2), "ABC", "ABC", (1, 2, 3)):
        pairs = [(r, returns[feed, b, n + ahead]) for (f, asset, n), r in returns.items() if (f, asset) == (feed, a) and (feed, b, n + ahead) in returns]
        if a != b and len(pairs) >= 20:
            x, y = zip(*pairs)
            constant = min(len(set(x)), len(set(y))) < 2
            want.add((feed, a, b, ahead, len(pairs), None if constant else round(statistics.correlation(x, y), 4)))
    assert set(map(tuple, lead_lag.lead_lag_correlation(table, max_days=3, min_pairs=20).collect())) == want


def test_periods_cost_no_more_than_any_other_cut():
    rng = np.random.default_rng(3)
    for n in (5, 6, 11, 12):
        x = np.concatenate((rng.normal(0, 1, n // 2), rng.normal(3, 1, n - n // 2)))
        cost = lambda cuts: sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise([*cuts, n])) + 2.0 * (len(cuts) - 1)
        cuts = [(0, *inner) for size in range(4) for inner in itertools.combinations(range(1, n), size)]
        allowed = [c for c in cuts if len(c) == 1 or min(np.diff([*c, n])) >= 3]
        assert cost(episodes.best_periods(x, 2.0, 3)) == pytest.approx(min(map(cost, allowed)))


def test_a_change_of_volatility_begins_a_period(spark):
    calm = [(1, "A", n, 0.1 if n % 2 else -0.1) for n in range(40)]
    wild = [(1, "A", n, 9.0 if n % 2 else -9.0) for n in range(40, 80)]
    short = [(1, "B", n, float(n)) for n in range(3)]
    got = rows_of(episodes.volatility_change_points(returns_table(spark, calm + wild + short)))
    assert got == [(1, "A", 1, day(0), day(39), 40, 0.1), (1, "A", 2, day(40), day(79), 40, 9.11), (1, "B", 1, day(0), day(2), 3, 1.0)]


def test_calm_and_stormy_periods_end_with_their_state(spark):
    returns = [None, 0.0, 0.0, 40.0, 0.0, 0.0, 0.0, 1.0]  # of the last 3: none, none, 0, 23.09, 23.09, 23.09, 0, 0.58
    got = rows_of(episodes.calm_and_stormy_periods(returns_table(spark, [(1, "A", 2 * n, r) for n, r in enumerate(returns)]), window=3))
    want = [
        (1, "A", day(4), day(4), "calm", 1, 1, False),
        (1, "A", day(6), day(10), "stormy", 3, 5, False),
        (1, "A", day(12), day(14), "calm", 2, 3, True),
    ]
    assert got == sorted(want, key=str)


def test_joint_crashes_match_all_subsets(spark):
    rng = random.Random(4)
    returns = [(feed, asset, n, rng.choice([-10.0, -40.0, -9.99, 3.0])) for feed in (1, 2) for asset in "DABC" for n in range(15)]
    days = defaultdict(set)
    for feed, asset, n, r in returns:
        if r <= -10:
            days[feed, n].add(asset)
    sets = Counter(s for assets in days.values() for size in (2, 3, 4) for s in itertools.combinations(sorted(assets), size))
    want = [(list(s), count, day(max(n for (_, n), assets in days.items() if set(s) <= assets))) for s, count in sets.items() if count >= 5]
    table = returns_table(spark, returns)
    assert rows_of(episodes.joint_crash_sets(table)) == sorted(want, key=str)
    assert episodes.joint_crash_sets(table.where("return_pct > 0")).count() == 0


def test_cube_levels_hold_every_row_once(spark):
    rng = random.Random(5)
    rows = [(feed, asset, n, rng.choice([None, -1.5, 2.25, 4.0])) for feed in (1, 2, 3) for asset in "ABC" for n in range(0, 60, 3)]
    table = returns_table(spark, rows)
    feeds = spark.createDataFrame([(1, "USD"), (2, "EUR")], "feed_id long, quote_currency string")
    assets = spark.createDataFrame([("A", "defi"), ("A", "alpha"), ("A", None), ("B", None)], "asset string, category string")
    cube = seasonality.seasonality_cube(table, feeds, assets).persist()
    assert {(r["level"], r["sum(observations)"]) for r in cube.groupBy("level").sum("observations").collect()} == {
        ("+".join(s) or "all", len(rows)) for size in range(5) for s in itertools.combinations(["feed_id", "quote_currency", "category", "month"], size)
    }
    columns = ["month", "mean_return_pct", "volatility_pct", "observations"]
    assert rows_of(cube.where("level = 'month'").select(columns)) == rows_of(seasonality.monthly_seasonality(table).select(columns))
    assert {r.category for r in cube.where("level = 'category'").collect()} == {"alpha", None}
    alpha = [r for _, asset, _, r in rows if asset == "A" and r is not None]
    row = cube.where("level = 'category' and category = 'alpha'").first()
    assert (row.volatility_pct, row.observations) == (round(statistics.stdev(alpha), 2), 60)


def test_factors_split_the_movement(spark):
    rng = random.Random(6)
    common = [rng.gauss(0, 2) for _ in range(60)]
    rows = [(1, "A", n, round(r, 2)) for n, r in enumerate(common)] + [(1, "B", n, round(-3 * r, 2)) for n, r in enumerate(common)]
    rows += [(1, "C", n, round(rng.gauss(0, 1), 2)) for n in range(0, 60, 2)] + [(1, "D", n, 1.0) for n in range(9)] + [(2, "A", 0, 1.0), (2, "A", 1, 2.0)]
    matrix = np.zeros((60, 3))
    for i, asset in enumerate("ABC"):
        own = {n: r for f, a, n, r in rows if (f, a) == (1, asset)}
        matrix[list(own), i] = (np.array(list(own.values())) - statistics.mean(own.values())) / statistics.stdev(own.values())
    shares = np.sort(np.linalg.svd(matrix, compute_uv=False) ** 2)[::-1]
    shares = 100 * shares / shares.sum()
    got = rows_of(factors.market_factors(returns_table(spark, rows)))
    assert [row[:2] for row in got] == [(1, 1), (1, 2), (1, 3), (2, 1)]
    assert np.allclose([row[2:] for row in got], [*zip(shares, np.cumsum(shares)), (100, 100)], atol=6e-5)
    weights = {(r.feed_id, r.factor, r.asset): r.weight for r in factors.factor_weights(returns_table(spark, rows)).collect()}
    assert len(weights) == 10 and weights[1, 1, "A"] == pytest.approx(-weights[1, 1, "B"], abs=0.01)


def test_similar_episodes_match_trying_every_window(spark):
    rng = random.Random(7)
    closes = {(1, asset): [rng.choice([0.0, 5.0, 8.0, 9.0, 20.0]) for _ in range(40)] for asset in ("Aurelion", "B")}
    closes[1, "C"] = [7.0] * 4
    closes[2, "B"] = [1.0] * 40  # no benchmark on this feed
    rows = [(*key, day(n), close) for key, own in closes.items() for n, close in enumerate(own)]
    table = spark.createDataFrame(rows, "feed_id long, asset string, date date, close double")
    real = {key: [(day(n), close) for n, close in enumerate(own) if close > 0] for key, own in closes.items()}
    shape = lambda part: np.log([c for _, c in part]) - np.log([c for _, c in part]).mean()
    pattern, want = real[1, "Aurelion"][-5:], []
    for (feed, asset), own in real.items():
        tried = [(round(float(np.sqrt(((shape(own[i : i + 5]) - shape(pattern)) ** 2).mean())), 9), -i) for i in range(len(own) - 4) if own[i + 4][0] < pattern[0][0]]
        if feed == 1 and tried:
            distance, i = min(tried)
            last, later = own[4 - i], own[9 - i] if 9 - i < len(own) else None
            want.append((feed, asset, own[-i][0], last[0], distance, later and round((later[1] - last[1]) / last[1] * 100, 6)))
    got = episodes.similar_price_episodes(table, window=5).collect()
    assert sorted((*r[:4], round(r.distance, 9), r.next_change_pct and round(r.next_change_pct, 6)) for r in got) == sorted(want)
    assert len(got) == 2


def test_similar_episodes_hold_one_series_at_a_time(spark):
    table = spark.createDataFrame([(1, "Aurelion", day(0), 1.0)], "feed_id long, asset string, date date, close double")
    plan = episodes.similar_price_episodes(table)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroups" in plan and "collect_list" not in plan  # no batch of many series' whole histories


def test_labels_are_added_after_rows_are_shuffled(spark):
    table = spark.createDataFrame([(1, "A", day(0), 1.0)], "feed_id long, asset string, date date, close double")
    lines = table.selectExpr("*", *(f"cast(null as {kind}) {c}" for kind, c in [
        ("double", "sno"), ("string", "name"), ("string", "symbol"), ("double", "high"), ("double", "low"),
        ("double", "open"), ("double", "volume"), ("double", "marketcap")]))
    plan = features.add_features(lines)._jdf.queryExecution().optimizedPlan().toString()  # from the last step down to the rows
    assert "dayofweek" in plan and plan.rindex("dayofweek") < plan.index("Window")


@pytest.mark.parametrize("x, y", [([1e18, -1e18, 3.0, 5.0], [1.0, 2.0, 3.0, 5.0]), ([1e37, 4.0, 2.5], [-1e30, 7.0, 8.0]), ([1e16] + [1.0, 2.0] * 500, [3.0, 1.0] * 500 + [1.0])])
def test_extreme_returns_count_like_all_others(spark, x, y):
    table = spark.createDataFrame([*zip(x, y), (None, 3.0)], "x double, y double")
    stats = comoment_stats()
    got = table.agg(exact_mean("x").alias("mean"), exact_stddev("x").alias("deviation"), *exact_comoments("x", "y"))
    got = got.select("mean", "deviation", *(stats[name].alias(name) for name in stats)).first()
    assert got.mean == pytest.approx(statistics.mean(x), rel=1e-9)
    assert got.deviation == pytest.approx(float(np.std(x, ddof=1)), rel=1e-9)
    assert got.covariance == pytest.approx(statistics.covariance(x, y), rel=1e-9)
    assert got.correlation == pytest.approx(statistics.correlation(x, y), rel=1e-6, abs=1e-9)


def test_an_extreme_return_stops_no_report(spark):
    rows = [("A", day(n), r, b) for n, (r, b) in enumerate([(1e20, 1e20), (1.0, 2.0), (2.0, 1.0)])]
    aligned = spark.createDataFrame([(1, *row) for row in rows], "feed_id long, asset string, date date, return_pct double, benchmark_return_pct double")
    row = comovement.benchmark_comovement(aligned).first()
    assert row.cross_moment == pytest.approx(1e40 / 3) and row.mean_return_pct == pytest.approx(1e20 / 3)


def test_union_keeps_lines_of_unlisted_files(spark, tmp_out):
    lines = make_lines(spark, [("A", "2026-01-01", None, None, 1.0), ("B", "2026-01-01", None, None, 2.0)])
    lines.write.parquet(f"{tmp_out}/price_lines.parquet")
    listed = [("feeds/fd00001/coin_A.csv", 1, 100, ts("2026-07-01"), HEADER)]
    spark.createDataFrame(listed, FILE_SCHEMA).write.parquet(f"{tmp_out}/price_files.parquet")
    spark.createDataFrame([(1, "USD")], "feed_id long, quote_currency string").write.parquet(f"{tmp_out}/feeds.parquet")
    assert {(r.close, r.volume) for r in jobs.union_panels(spark, tmp_out).collect()} == {(1.0, None), (2.0, 100.0)}
