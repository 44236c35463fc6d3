"""Incremental upsert and streaming ingest end in the batch feature table, also after reruns and stops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import pytest

from pricepanel.sources import versioned
from pricepanel.sources.versioned import VersionedTable
from pricepanel import jobs
from pricepanel.operators.features import FEATURE_COLUMNS, build_features
from pricepanel.operators.volatility import with_rolling_volatility
from pricepanel.plans import incremental
from pricepanel.sources.tables import read_table, typed_lines
from pricepanel.streaming import ingest

CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_equals_full_build_with_rerun_and_stop(spark, data_dir, tmp_out):
    root = str(data_dir / "sf0.001")
    typed = jobs.load_typed_lines(spark, root)
    full = jobs.load_features(spark, root).select(*FEATURE_COLUMNS)
    table = incremental.feature_store(spark, f"{tmp_out}/store")
    before, batches = incremental.arrival_batches(typed, CUTOFF)
    assert len(batches) >= 2
    incremental.publish_initial(table, before, 0)
    incremental.merge_lines(table, batches[0], 1)
    # A stop mid-batch: the version is written but never committed, then the batch runs again.
    table.write(incremental.read_store_features(table).limit(3).withColumn("rolling_volatility_pct", F.lit(None).cast("double"))
                .withColumn("arrived_at", F.current_timestamp()).withColumn("line_no", F.lit(0).cast("long"))
                .select(*incremental.STORE_COLUMNS), 2)
    assert 2 not in table.committed_versions()
    for i, batch in enumerate(batches[1:], start=2):
        incremental.merge_lines(table, batch, i)
    # Rerunning an applied batch changes nothing.
    incremental.merge_lines(table, batches[0], 1)
    assert same_rows(incremental.read_store_features(table), full)


def test_only_touched_months_are_rewritten(spark, data_dir, tmp_out):
    root = str(data_dir / "sf0.001")
    typed = jobs.load_typed_lines(spark, root)
    table = incremental.feature_store(spark, f"{tmp_out}/store")
    before, batches = incremental.arrival_batches(typed, CUTOFF)
    incremental.publish_initial(table, before, 0)
    months = incremental.merge_lines(table, batches[0], 1)
    assert months == incremental.months_of_version(table, 1)
    total = len(table.partition_folders())
    assert 0 < len(months) < total


def test_bucketed_store_rewrites_slices_and_ends_equal(spark, data_dir, tmp_out):
    root = str(data_dir / "sf0.001")
    typed = jobs.load_typed_lines(spark, root)
    full = jobs.load_features(spark, root).select(*FEATURE_COLUMNS)
    out = incremental.upsert_run(spark, typed, f"{tmp_out}/b", CUTOFF, "month", buckets=4)
    assert same_rows(out, full)
    table = incremental.feature_store(spark, f"{tmp_out}/b", 4)
    assert table.partition_cols == ["year", "month", "bucket"]
    assert all(len(k) == 3 for k in table.partition_folders())
    try:
        incremental.feature_store(spark, f"{tmp_out}/b", 8)
        raise AssertionError("a different bucket count must be refused")
    except ValueError:
        pass


def test_streaming_ingest_with_restart(spark, data_dir, tmp_out):
    root = str(data_dir / "sf0.001")
    lines = read_table(spark, root, "price_lines")
    files = read_table(spark, root, "price_files")
    src = f"{tmp_out}/source"
    t = F.unix_micros("arrived_at")
    cut = lines.select(F.percentile_approx(t, 0.5).alias("m")).first().m
    lines.where(t <= cut).write.parquet(f"{src}/part=0")
    out = f"{tmp_out}/stream"

    def run():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 2).parquet(f"{src}/part=*/*.parquet")
        once = {"availableNow": True}
        ingest.run_until_caught_up([
            ingest.start_feature_ingest(stream, lambda: files, out, once), ingest.start_latest_close(stream, out, once)
        ])

    run()
    half = ingest.streamed_features(spark, out).count()
    lines.where(t > cut).write.parquet(f"{src}/part=1")
    run()  # restart from the same checkpoint with the rest of the lines
    full = jobs.load_features(spark, root).select(*FEATURE_COLUMNS)
    assert 0 < half < full.count()
    assert same_rows(ingest.streamed_features(spark, out), full)
    from pricepanel.operators.seasonality import monthly_seasonality

    assert sorted(ingest.streamed_monthly_seasonality(spark, out).collect()) == sorted(monthly_seasonality(full).collect())
    latest = full.groupBy("feed_id", "asset").agg(F.max(F.struct("date", "close")).alias("m")).select(
        "feed_id", "asset", F.col("m.date").alias("last_date"), F.col("m.close").alias("last_close"))
    assert same_rows(ingest.streamed_latest_close(spark, out, files), latest)
    alerts = full.where(F.abs("return_pct") >= 50).select("feed_id", "asset", "date", "close", "prev_close", "return_pct")
    assert same_rows(ingest.streamed_alerts(spark, out), alerts)


def daily_lines(spark, first, days, factor=1.0):
    """Made-up lines of two series, one a day from `first`, with closes that wander; one series skips two days of three."""
    rows = []
    for asset, step in (("Dense", 1), ("Sparse", 3)):
        for i in range(0, days, step):
            day = first + dt.timedelta(days=i)
            close = factor * (100 + (day.toordinal() * 37) % 23)
            rows.append((f"f/coin_{asset}.csv", dt.datetime.combine(day, dt.time(12)), i, str(day), close))
    return spark.createDataFrame(rows, "path string, arrived_at timestamp, line_no long, date string, close double").selectExpr(
        "path", "line_no", "arrived_at", "date", "close", "close AS open", "close + 1 AS high", "close - 1 AS low",
        "0D AS volume", "0D AS marketcap", "1D AS sno", "'n' AS name", "'s' AS symbol")


def test_a_late_day_reads_and_rewrites_only_months_around_it(spark, tmp_out):
    files = spark.createDataFrame([("f/coin_Dense.csv", 1), ("f/coin_Sparse.csv", 1)], "path string, feed_id long")
    lines = daily_lines(spark, dt.date(2020, 1, 1), 1200)
    # one corrected day, sent later, and one day before all others
    late = daily_lines(spark, dt.date(2021, 6, 16), 1, 2.0).withColumn("arrived_at", F.lit(CUTOFF))
    table = incremental.feature_store(spark, f"{tmp_out}/store")
    incremental.publish_initial(table, typed_lines(lines, files))
    batch = typed_lines(late, files)
    needed = {(r.asset, r.year, r.month) for r in incremental.months_needed(table, batch).collect()}
    # 30 rows take one month of the dense series on either side (two if one is shorter), three of the sparse one
    assert {n[1:] for n in needed if n[0] == "Dense"} == {(2021, m) for m in (5, 6, 7)}
    assert {n[1:] for n in needed if n[0] == "Sparse"} == {(2021, m) for m in (3, 4, 5, 6, 7, 8, 9)}
    assert set(incremental.merge_lines(table, batch, 1)) <= {(2021, m) for m in (6, 7, 8, 9)}
    early = daily_lines(spark, dt.date(2019, 12, 30), 1)
    incremental.merge_lines(table, typed_lines(early, files), 2)
    both = lines.unionByName(late).unionByName(early)
    expected = with_rolling_volatility(build_features(both, files))
    assert same_rows(table.read().select(*expected.columns), expected)


def test_copied_rows_are_not_shuffled_to_find_the_changed_ones(spark, tmp_out, monkeypatch):
    files = spark.createDataFrame([("f/coin_Dense.csv", 1), ("f/coin_Sparse.csv", 1)], "path string, feed_id long")
    lines = daily_lines(spark, dt.date(2020, 1, 1), 90)
    late = daily_lines(spark, dt.date(2020, 1, 16), 75, 2.0).withColumn("arrived_at", F.lit(CUTOFF))
    table = incremental.feature_store(spark, f"{tmp_out}/store", buckets=2)
    incremental.publish_initial(table, typed_lines(lines, files))
    steps, write = [], VersionedTable.write

    def watched(self, df, *args, **kwargs):
        plans = [rows._jdf.queryExecution().sparkPlan() for rows in (df, kwargs.get("copied")) if rows is not None]
        while plans:
            plan = plans.pop()
            steps.append(plan.nodeName())
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
        write(self, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "write", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")  # less than the changed rows, more than two series
    try:
        incremental.merge_lines(table, typed_lines(late, files), 1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in steps and "SortMergeJoin" not in steps
    expected = with_rolling_volatility(build_features(lines.unionByName(late), files))
    assert same_rows(table.read().select(*expected.columns), expected)


def test_lines_wait_until_their_file_is_listed(spark, tmp_out):
    lines = daily_lines(spark, dt.date(2020, 1, 1), 40)
    src, listed = f"{tmp_out}/source", [("f/coin_Dense.csv", 1)]
    stream = spark.readStream.schema(lines.schema).parquet(f"{src}/part=*/*.parquet")

    def run():
        files = spark.createDataFrame(listed, "path string, feed_id long")
        ingest.run_until_caught_up([ingest.start_feature_ingest(stream, lambda: files, f"{tmp_out}/out", {"availableNow": True})])
        got = ingest.streamed_features(spark, f"{tmp_out}/out")
        return got, files

    lines.write.parquet(f"{src}/part=0")
    got, _ = run()
    assert {r.asset for r in got.select("asset").distinct().collect()} == {"Dense"}
    listed.append(("f/coin_Sparse.csv", 2))
    more = daily_lines(spark, dt.date(2020, 3, 1), 2)
    more.write.parquet(f"{src}/part=1")
    got, files = run()
    assert same_rows(got, build_features(lines.unionByName(more), files).select(*FEATURE_COLUMNS))


@pytest.mark.parametrize("left", [b"", b'{"attempt": "ab'])
def test_a_cut_off_marker_does_not_commit(spark, tmp_out, left):
    table = VersionedTable(spark, f"{tmp_out}/table", ["year"], "value long")
    rows = spark.createDataFrame([(1, 2020), (2, 2021)], "value long, year int")
    table.replace(rows, 1)
    with open(f"{tmp_out}/table/_commits/2", "wb") as marker:
        marker.write(left)
    assert table.committed_versions() == [1] and table.read().count() == 2
    table.replace(rows.where("year = 2021").selectExpr("value + 10 AS value", "year"), 2, [(2021,)])
    assert sorted(r.value for r in table.read().collect()) == [1, 12]


def test_copied_rows_stay_where_they_are_until_a_partition_has_many_files(spark, tmp_out, monkeypatch):
    table = VersionedTable(spark, f"{tmp_out}/copied", ["part"], "id long")
    row = lambda i: spark.createDataFrame([(i, i % 2)], "id long, part int")
    monkeypatch.setattr(versioned, "FILES_COPIED", 2)
    table.replace(row(0), 0)
    for version in range(1, 9):
        table.replace(row(version), version, [(0,), (1,)], copied=table.read())
        assert sorted(tuple(r) for r in table.read().collect()) == [(i, i % 2) for i in range(version + 1)]
        assert len(table.read().inputFiles()) <= 2 * 2 + 1


def test_a_merge_shuffles_no_rows_that_it_copies(spark, tmp_out, monkeypatch):
    dealt = []
    write = VersionedTable.write

    def counted(self, df, *args, **kwargs):
        dealt.append(df.count())
        write(self, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "write", counted)
    schema = (
        "feed_id long, asset string, path string, line_no long, arrived_at timestamp, date date, sno double, name string, "
        "symbol string, high double, low double, open double, close double, volume double, marketcap double"
    )

    def line(asset: str, day: int):
        date = dt.date(2024, 1, day)
        return (1, asset, f"feeds/a/coin_{asset}.csv", day, dt.datetime(2024, 2, 1), date, 1.0, asset, asset, 2.0, 1.0, 1.0, 1.0 + day, 1.0, 1.0)

    table = incremental.feature_store(spark, f"{tmp_out}/merged")
    incremental.merge_lines(table, spark.createDataFrame([line(a, d) for a in "abcdefgh" for d in range(1, 21)], schema), 1)
    incremental.merge_lines(table, spark.createDataFrame([line("a", 21)], schema), 2)
    assert table.read().count() == 161
    assert dealt == [160, 1]


def test_joining_a_table_without_rows_shuffles_nothing(spark, tmp_out):
    waiting = VersionedTable(spark, f"{tmp_out}/waiting", ["part"], "path string")
    lines = spark.range(5).selectExpr("cast(id AS string) AS path")
    due = lines.unionByName(waiting.read().select("path")).join(waiting.read().select("path").distinct(), "path", "left_anti")
    plan = due._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert due.count() == 5


def test_shuffles_leave_out_what_follows_from_a_row(spark, tmp_out, monkeypatch):
    dealt, write = [], VersionedTable.write

    def watched(self, df, *args, **kwargs):
        dealt.append(set(df.columns))
        write(self, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "write", watched)
    files = spark.createDataFrame([("f/coin_Dense.csv", 1), ("f/coin_Sparse.csv", 1)], "path string, feed_id long")
    first, second = daily_lines(spark, dt.date(2020, 1, 1), 20), daily_lines(spark, dt.date(2020, 1, 15), 20, 2.0)
    table = incremental.feature_store(spark, f"{tmp_out}/store")
    for version, lines in enumerate((first, second), start=1):
        incremental.merge_lines(table, typed_lines(lines, files), version)
    assert len(dealt) == 2 and not {"day_name", "return_pct", "range_pct"} & set.union(*dealt)
    assert same_rows(incremental.read_store_features(table), build_features(first.unionByName(second), files))
