"""The CSV reader on small files written by the test. File contents are made up for the test."""

from __future__ import annotations

import os

import pytest

from pricepanel.plans import pipeline

HEADER = "SNo,Name,Symbol,Date,High,Low,Open,Close,Volume,Marketcap\n"


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


@pytest.fixture
def folder(tmp_out):
    write(tmp_out, "feeds/fd1/coin_Alpha.csv", HEADER
          + "1,Alpha,ALP,2021-01-29,11,10,10.5,10,500,10000\n"
          + "2,Alpha,ALP,2021-01-30 23:59:59,12,10,10,12,700,12000\n"
          + "3,Alpha,ALP,30/01/2021,abc,,10,NaN,Inf,-Inf\n"
          + "4,Alpha,ALP,2021-02-01\n"
          + "5,Alpha,ALP,2021-02-02,1,1,1,1,1,1,extra,cells\n")
    write(tmp_out, "feeds/fd1/coin_Beta.csv", " sno,NAME,Symbol,Date,High,Low,Open,Close,Volume, Market Cap\n"
          + "1,Beta,BET,2021-01-29,2,1,1,1.5,5,5\n")
    write(tmp_out, "feeds/fd1/coin_Empty.csv", HEADER)
    write(tmp_out, "feeds/fd1/coin_Zero.csv", "")
    write(tmp_out, "feeds/fd1/coin_Unlisted.csv", HEADER + "1,U,U,2021-01-01,1,1,1,1,1,1\n")
    write(tmp_out, "feeds/fd2/coin_Alpha.csv", HEADER + "1,Alpha,ALP,2021-01-29,1,1,1,7,1,1\n")
    return tmp_out


def manifest_and_feeds(spark, names):
    manifest = spark.createDataFrame([(i, f, n) for i, (f, n) in enumerate(names)], "entry_id long, feed_id long, file_name string")
    feeds = spark.createDataFrame([(1, "fd1"), (2, "fd2")], "feed_id long, feed_code string")
    return manifest, feeds


def test_full_run_reports_and_publish(spark, folder, tmp_out):
    manifest, feeds = manifest_and_feeds(spark, [(1, "coin_Alpha.csv"), (1, "coin_Beta.csv"), (2, "coin_Alpha.csv")])
    out = f"{tmp_out}/published"
    with pipeline.analysis_run(spark, folder, manifest, feeds, output=out, benchmark="Alpha") as run:
        counts = {r.report: r.rows for r in pipeline.report_row_counts(run).collect()}
        assert run.features.is_cached
    assert not run.features.is_cached
    assert counts["features"] == 5 and counts["panel_coverage"] == 1
    assert spark.read.parquet(out).count() == 5
    empty_manifest, _ = manifest_and_feeds(spark, [(1, "coin_Nothing.csv")])
    with pytest.raises(pipeline.NoInputFiles):
        with pipeline.analysis_run(spark, folder, empty_manifest, feeds, output=f"{tmp_out}/never"):
            pass
    assert not os.path.exists(f"{tmp_out}/never")


def test_cache_released_after_failure(spark, folder):
    manifest, feeds = manifest_and_feeds(spark, [(1, "coin_Alpha.csv")])
    seen = {}
    with pytest.raises(RuntimeError):
        with pipeline.analysis_run(spark, folder, manifest, feeds) as run:
            seen["f"] = run.features
            raise RuntimeError("report failed")
    assert not seen["f"].is_cached
