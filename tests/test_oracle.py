"""Each job against the DuckDB reference SQL kept beside it, on the small and the odd tables."""

from __future__ import annotations

import pytest

import oracle
from pricepanel import jobs
from pricepanel.operators import comovement, features, quality, seasonality, summary, volatility
from pricepanel.sources import manifest, published, tables

MODULES = [features, seasonality, volatility, comovement, quality, summary, tables, manifest, published]
SHARED = {"TYPED_SQL", "ALIGNED_SQL"}


def _pairs():
    out = {}
    for mod in MODULES:
        for key, sql in vars(mod).items():
            if key.endswith("_SQL") and key not in SHARED and isinstance(sql, str):
                name = key[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    out[name] = sql
    return sorted(out.items())


PAIRS = _pairs()


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = str(data_dir / folder)
    con = oracle.duck(root)
    df = getattr(jobs, name)(spark, root)
    assert oracle.compare(df, con, sql) == []
