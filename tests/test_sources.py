"""Sources and sinks by round trips through fresh temporary folders."""

from __future__ import annotations

import glob
import json
import os
import tempfile
import time

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from taglab.operators import profile as P
from taglab.operators import terms as TM
from taglab.operators.clean import preview
from taglab.schema import TRACK_COLUMNS, TRACK_SCHEMA
from taglab.sources import (
    conform_schema,
    read_label_file,
    read_topics,
    write_label_file,
    write_metrics,
    write_table,
)
from taglab.sources import song_files as SF


def _song(track_id: str, year, tempo) -> dict:
    """A made-up song file in the landing layout, with extra fields the import drops."""
    return {
        "metadata/songs": {"artist_id": "ARTEST", "artist_name": "Test Artist", "title": "Made Up", "song_id": "S1",
                           "artist_familiarity": float("nan"), "artist_latitude": None},
        "analysis/songs": {"track_id": track_id, "tempo": tempo, "key": 3, "mode": 1, "duration": 100.0,
                           "audio_md5": "x"},
        "musicbrainz/songs": {"year": year, "idx_artist_mbtags": 0},
        "metadata/artist_terms": ["rock", "pop"],
        "analysis/bars_start": [0.0, 1.5],
        "analysis/beats_start": [],
    }


def test_scan_and_ingest_nested_folder(spark):
    root = tempfile.mkdtemp(prefix="landing-test-")
    os.makedirs(os.path.join(root, "a", "b"))
    files = {
        os.path.join(root, "a", "one.json"): json.dumps(_song("TR1", 1999, 120.5)),
        os.path.join(root, "a", "b", "two.json"): json.dumps(_song("TR2", "1999", 99.0)),
        os.path.join(root, "a", "b", "three.json"): "{not json",
        os.path.join(root, "README.txt"): "not a song file",
    }
    for path, text in files.items():
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    listed = SF.scan_files(spark, root)
    assert listed.count() == 3
    decoded = {os.path.basename(r["path"]): r for r in SF.decode_song_files(listed).collect()}
    assert decoded["one.json"]["status"] == "good"
    assert decoded["two.json"]["status"] == "malformed"
    assert decoded["three.json"]["status"] == "unreadable"
    one = decoded["one.json"]
    assert one["track_id"] == "TR1" and one["year"] == 1999 and one["tempo"] == 120.5
    assert one["artist_familiarity"] != one["artist_familiarity"]
    assert one["artist_latitude"] is None and one["tatums_start"] is None and one["beats_start"] == []
    assert one["artist_terms"] == ["rock", "pop"]
    good = SF.good_rows(SF.decode_song_files(listed))
    assert good.columns == TRACK_COLUMNS


def test_files_of_a_large_batch_are_decoded_a_few_at_a_time():
    n = 2 * SF.FILES_TOGETHER + 1
    content = json.dumps(_song("TR1", 1999, 120.5)).encode()
    batch = pa.table({"path": [f"{i}.json" for i in range(n)], "modification_time": [None] * n, "length": [len(content)] * n, "content": [content] * n})
    decoded = list(SF._batch_decoder(SF.decode_song, TRACK_SCHEMA)(iter(batch.to_batches())))
    assert max(len(part) for part in decoded) == SF.FILES_TOGETHER
    assert [p for part in decoded for p in part["path"].to_pylist()] == batch["path"].to_pylist()


def test_conform_schema_binds_by_name(spark):
    df = spark.createDataFrame([("TR1", "7", 1.5)], "track_id string, key string, tempo double")
    out = conform_schema(df, TRACK_SCHEMA)
    assert out.schema == TRACK_SCHEMA
    row = out.first()
    assert (row["track_id"], row["key"], row["tempo"], row["year"]) == ("TR1", 7, 1.5, None)


def test_table_sink_refuses_existing_path(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-test-"), "t")
    df = spark.createDataFrame([(1,)], "x int")
    write_table(df, path)
    with pytest.raises(AnalysisException):
        write_table(df, path)
    assert [r["x"] for r in spark.read.parquet(path).collect()] == [1]


def test_a_written_table_leaves_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        return set(glob.glob(os.path.join(tempfile.gettempdir(), "blockmgr-*", "*", "shuffle_*")))

    before, sums = shuffled(), spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    sums.collect()
    usual = shuffled() - before
    write_table(sums, os.path.join(tempfile.mkdtemp(prefix="sink-test-"), "t"))
    until = time.time() + 10
    while shuffled() - before - usual and time.time() < until:
        time.sleep(0.1)
    assert usual and not shuffled() - before - usual


def test_label_file_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="labels-test-"), "labels")
    labels = spark.createDataFrame([("TR1", "rock"), ("TR2", " Hip Hop "), ("TR3", None)], "track_id string, genre string")
    write_label_file(labels, path)
    back, rejected = read_label_file(spark, path)
    assert rejected.isEmpty()
    assert sorted(back.columns) == ["genre", "track_id"]
    assert sorted((r["track_id"], r["genre"]) for r in back.collect()) == [("TR1", "rock"), ("TR2", " Hip Hop "), ("TR3", None)]


def test_metrics_and_topics_round_trip(spark):
    root = tempfile.mkdtemp(prefix="tables-test-")
    report = spark.createDataFrame(
        [("decision_tree", "train", 10, 0.9, 0.88, "maxDepth=10"), ("decision_tree", "test", 3, 0.5, 0.4, "maxDepth=10")],
        "model string, split string, n_rows bigint, accuracy double, weighted_f1 double, params string",
    )
    write_metrics(report, os.path.join(root, "metrics"))
    assert sorted(map(tuple, spark.read.parquet(os.path.join(root, "metrics")).collect())) == sorted(map(tuple, report.collect()))
    topics = spark.createDataFrame([(0, 1, "rock", 0.5), (0, 2, "pop", 0.25)], "topic int, rank int, term string, weight double")
    write_table(topics, os.path.join(root, "topics"))
    assert sorted(map(tuple, read_topics(spark, os.path.join(root, "topics")).collect())) == sorted(map(tuple, topics.collect()))


def test_small_operators(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), (None, 3), ("a", 4)], "g string, v int")
    assert sorted(map(tuple, P.class_counts(df, "g").collect()), key=repr) == sorted([("a", 2), ("b", 1), (None, 1)], key=repr)
    assert P.distinct_values(df, "g").count() == 3
    assert [r["g"] for r in preview(df, 2, ["g", "v"]).collect()] == [None, "a"]
    vocab = spark.createDataFrame([(0, "y"), (1, "x")], "term_id int, term string")
    ids = spark.createDataFrame([(7, [1, 0])], "topic int, termIndices array<int>")
    got = [(r["rank"], r["term"]) for r in TM.lookup_terms(ids, vocab, keep=("topic",)).orderBy("rank").collect()]
    assert got == [(1, "x"), (2, "y")]
