"""Physical plans: no Python outside song-file decoding, pruned scans, and results independent of partitioning."""

from __future__ import annotations

import pytest

from taglab.plans import explore, external, tagging, tracks
from tests.conftest import normalized

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "MapInArrow", "FlatMapGroupsInPandas")

JVM_ONLY = [
    tracks.clean_tracks,
    tracks.feature_summary,
    tracks.missing_value_profile,
    tracks.artist_summary,
    tracks.conflicting_track_versions,
    tracks.tokenize_titles,
    tagging.tag_tfidf,
    tagging.dominant_component,
    tagging.anchor_genre_labels,
    tagging.index_categories,
    external.genre_share_by_decade,
    explore.feature_correlations,
    explore.pair_density,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_are_pruned_and_filters_pushed(spark, sf001):
    plan = _plan(tracks.tracks_after_1920(spark, sf001))
    assert "GreaterThan(year,1920)" in plan
    summary = _plan(tracks.artist_summary(spark, sf001))
    assert "artist_terms" not in summary and "segments_start" not in summary


REPEATABLE = [
    tracks.feature_summary,
    tagging.tag_vocabulary,
    tagging.index_categories,
    tagging.topic_word_counts,
    external.genre_feature_distributions,
]


@pytest.mark.parametrize("job", REPEATABLE, ids=[j.__name__ for j in REPEATABLE])
def test_same_result_on_one_and_many_partitions(spark, sf01, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = normalized(job(spark, sf01).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = normalized(job(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
