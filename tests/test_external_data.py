"""Label files, word scores, topic pairings and feature losses against plain versions, on made-up rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from taglab.operators import topics as TP
from taglab.plans import external
from taglab.session import run_folder
from taglab.sources import read_label_file, write_label_file


@pytest.mark.parametrize("files", [1, 5])
def test_label_files_keep_every_text(spark, tmp_path, files):
    texts = [None, "", " ", "\t", "a\tb", "x\n\ny", "\r\n", "\\", "\\\\", "\\t", "\\\\t", "\\N", "\\&", '"', '"q" \'', "#no", "é", "é", "\x00", "\x01", "1.0", "2020-01-01", "\\0\\", "z" * 100_000]
    rows = [(t or "", g) for t, g in itertools.product(texts, texts)] + [("track_id", "genre")] * 2
    path = f"{tmp_path}/labels"
    write_label_file(spark.createDataFrame(rows, "track_id string, genre string").repartition(files), path)
    root = run_folder(spark, "labels-test")
    assert Counter(map(tuple, spark.read.parquet(external.import_labels(spark, path, root)).collect())) == Counter(rows)
    assert spark.read.parquet(f"{root}/rejected").count() == 0


def test_label_files_from_elsewhere(spark, tmp_path):
    """Columns in another order, Windows line ends and broken lines."""
    (tmp_path / "a.tsv").write_bytes(b"genre\tnote\ttrack_id\r\nRock\t?\tT1\r\n\t\tT2\r\nbroken\r\n")
    labels, rejected = read_label_file(spark, str(tmp_path))
    assert sorted(map(tuple, labels.collect())) == [("T1", "Rock"), ("T2", "")]
    assert [r["line"] for r in rejected.collect()] == ["broken"]
    with pytest.raises(ValueError, match="lacks artist"):
        read_label_file(spark, str(tmp_path), ["artist"])


def test_topics_are_paired_as_by_trying_all():
    rng = random.Random(2)
    for _ in range(200):
        k = rng.randint(1, 6)
        shared = [[rng.choice([0, 0, rng.randint(0, 9)]) for _ in range(k)] for _ in range(k)]
        found = TP.pair_topics(shared)
        most = max(sum(shared[a][b] for a, b in enumerate(p)) for p in itertools.permutations(range(k)))
        assert sorted(found) == list(range(k)) and sum(shared[a][b] for a, b in enumerate(found)) == most


def test_agreement_of_two_fits(spark):
    first = spark.createDataFrame([(["x"], 0, "rock"), (["y"], 1, "pop"), (["z"], None, None)], "tokens array<string>, topic int, genre string")
    second = spark.createDataFrame([(["x"], 1, "rock"), (["y"], 1, "rock"), (["z"], None, None)], "tokens array<string>, topic int, genre string")
    rows = spark.createDataFrame([(["x"], 5.0), (["y"], 2.0), (["z"], 9.0)], "tokens array<string>, multiplicity double")
    got = sorted(map(tuple, TP.topic_agreement_between(first, second, rows, 3).collect()))
    assert got[0] == (0, 1, 5, 5, 5, 1.0) and got[1][2:] == (2, 0, 0, 0.0) and got[2][2:] == (0, 0, 0, None)
