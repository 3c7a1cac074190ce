"""Approximate jobs against exact answers computed by DuckDB, within their stated tolerances."""

from __future__ import annotations

import math

import pytest

from taglab.plans import tagging, topics, tracks
from taglab.plans.sql import CLEAN_CTE, DERIVED_SELECT
from taglab.schema import SUMMARY_COLUMNS
from tests.conftest import duck


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_quartiles_are_observed_values_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = {r["column"]: r for r in tracks.approx_feature_quartiles(spark, data_dir).collect()}
    for c in SUMMARY_COLUMNS:
        values = sorted(
            v for (v,) in duck(f"WITH {CLEAN_CTE}, d AS (SELECT *, {DERIVED_SELECT} FROM clean) SELECT CAST({c} AS DOUBLE) FROM d", data_dir)
            if v is not None and not math.isnan(v)
        )
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[c][name]
            if n == 0:
                assert v is None
                continue
            assert v in values
            exact = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert min(abs(lo - exact), abs(hi - exact)) <= 0.001 * n or lo <= exact <= hi


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_distinct_counts_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = {r["column"]: r["approx_distinct"] for r in tracks.approx_distinct_counts(spark, data_dir).collect()}
    exact = {c: duck(f"SELECT count(DISTINCT {c}) FROM tracks", data_dir)[0][0] for c in ["artist_id", "artist_name", "release", "title", "track_id"]}
    exact["tag"] = duck("SELECT count(DISTINCT t) FROM (SELECT unnest(artist_terms) AS t FROM tracks)", data_dir)[0][0]
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_top_tags_cover_the_heavy_hitters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = dict(duck("SELECT t, count(*) FROM (SELECT unnest(artist_terms) AS t FROM tracks) GROUP BY t", data_dir))
    total = sum(counts.values())
    got = {r["term"]: r["approx_count"] for r in tagging.approx_top_tags(spark, data_dir).collect()}
    assert len(got) <= 100
    for term, c in got.items():
        assert abs(c - counts[term]) <= 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    for term, c in counts.items():
        if c > hundredth + 0.002 * total:
            assert term in got


def test_sweep_lists_five_terms_per_topic(spark, sf001):
    out = topics.sweep_topic_counts(spark, sf001).collect()
    assert sorted({r["k"] for r in out}) == [3, 5, 8, 10]
    assert len(out) == 5 * (3 + 5 + 8 + 10)
    for k in (3, 5, 8, 10):
        rows = [r for r in out if r["k"] == k]
        assert {r["topic"] for r in rows} == set(range(k))
        for t in range(k):
            weights = [r["weight"] for r in sorted((r for r in rows if r["topic"] == t), key=lambda r: r["rank"])]
            assert weights == sorted(weights, reverse=True) and all(0 < w <= 1 for w in weights)
