"""Topic model and classifier invariants: weights, mixtures, naming, reports and repeatability."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from taglab.plans import delivery, topics
from taglab.plans.external import read_labels
from taglab.plans.tagging import read_anchors
from taglab.session import run_folder
from taglab.sources import read_tracks


@pytest.fixture(scope="module")
def labelled(spark, sf01):
    paths = topics.run_labelling(spark, read_tracks(spark, sf01), read_anchors(spark, sf01), run_folder(spark, "label-test"))
    return paths


def test_topic_matrix_rows_sum_to_one(spark, labelled):
    terms = spark.read.parquet(labelled.topic_terms)
    sums = terms.groupBy("topic").agg(F.sum("weight").alias("s"), F.min("weight").alias("m")).collect()
    assert len(sums) == topics.TOPICS
    for r in sums:
        assert r["s"] == pytest.approx(1.0, abs=1e-6)
        assert r["m"] >= 0


def test_top_terms_are_sorted(spark, labelled):
    top = spark.read.parquet(labelled.top_terms).collect()
    assert len(top) == topics.TOPICS * 5
    by_topic = {}
    for r in top:
        by_topic.setdefault(r["topic"], []).append((r["rank"], r["weight"]))
    for ranks in by_topic.values():
        weights = [w for _, w in sorted(ranks)]
        assert weights == sorted(weights, reverse=True)
        assert all(0 < w <= 1 for w in weights)


def test_mixtures_sum_to_one_and_label_rows(spark, labelled, sf01):
    mixtures = spark.read.parquet(labelled.mixtures).collect()
    for r in mixtures:
        total = sum(r["mixture"])
        assert total == pytest.approx(1.0, abs=1e-6) or total == 0
        assert (r["topic"] is None) == (total == 0)
    table = topics.labelled_table(spark, labelled)
    assert table.columns[-1] == "genre" and not {"topic", "year"} & set(table.columns)
    rows = spark.read.parquet(labelled.row_topics)
    assert table.count() == rows.count() == topics.C.clean_tracks(read_tracks(spark, sf01)).count()
    names = {r["topic"]: r["name"] for r in spark.read.parquet(labelled.topic_names).collect()}
    bad = rows.where(F.col("topic").isNotNull()).collect()
    assert all(names[r["topic"]] == r["genre"] for r in bad)


def test_purity_is_above_floor(spark, labelled, sf01):
    table = spark.read.parquet(labelled.row_topics)
    report = topics.topic_agreement(table, read_labels(spark, sf01)).first()
    assert report["n_rows"] > 0
    assert 0.5 <= report["purity"] <= 1
    assert 0 <= report["agreement"] <= 1


def test_saved_model_relabels_identically(spark, labelled, sf01):
    rows = topics.C.clean_tracks(read_tracks(spark, sf01))
    relabelled = delivery.label_with_saved_topics(spark, labelled, rows).select("track_id", "topic", "genre")
    original = spark.read.parquet(labelled.row_topics)
    assert sorted(map(tuple, relabelled.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)


def one_setting(spec):
    """``spec`` with only the first setting of its grid, to keep the test short."""
    grid = spec.grid
    return replace(spec, grid=lambda *args: grid(*args)[:1])


@pytest.fixture(scope="module")
def tree_rows(spark):
    points = [(Vectors.dense(i * 37 % 101 / 7, i * 11 % 13, i % 2, 5.0), float((i * 37 % 101 > 50) + (i % 13 > 7)), i % 3) for i in range(300)]
    return spark.createDataFrame(points, ["features", "label", "fold"]).persist()
