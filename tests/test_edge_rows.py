"""Operators on small rows built here, including odd ones: zero divisors, unknown codes, ties, NULLs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from taglab import functions as tf
from taglab.operators import clean as C
from taglab.operators import labels as L
from taglab.operators import profile as P
from taglab.operators import terms as TM
from taglab.operators.joins import join_tables
from taglab.operators.ranking import exact_quantiles, ordinal
from taglab.plans import external
from taglab.schema import TRACK_SCHEMA


def _track(**values):
    row = {f.name: None for f in TRACK_SCHEMA.fields}
    row.update(values)
    return row


def test_derived_columns_on_odd_rows(spark):
    rows = [
        _track(track_id="a", duration=0.0, end_of_fade_in=1.0, start_of_fade_out=0.0, key=12, mode=1,
               segments_start=[1.0], sections_start=[], bars_start=[], beats_start=None),
        _track(track_id="b", duration=4.0, end_of_fade_in=0.5, start_of_fade_out=10.0, key=0, mode=0,
               segments_start=[], sections_start=[0.0, 1.0], bars_start=[1.0, 2.0, 6.0], beats_start=[float("nan")]),
        _track(track_id="c", duration=None, key=None, mode=7, segments_start=None),
    ]
    df = spark.createDataFrame(rows, TRACK_SCHEMA)
    got = {r["track_id"]: r for r in C.derive_features(df).collect()}
    assert got["a"]["density"] is None
    assert got["a"]["key_string"] is None and got["a"]["tonality"] is None and got["a"]["mode_string"] == "maj"
    assert got["a"]["avg_bars_start"] is None and got["a"]["avg_beats_start"] is None
    assert got["a"]["variability"] == 0
    assert got["b"]["density"] == 0.0
    assert got["b"]["fadedness"] == pytest.approx(-5.5)
    assert got["b"]["tonality"] == "DO min"
    assert got["b"]["avg_bars_start"] == pytest.approx(3.0)
    assert math.isnan(got["b"]["avg_beats_start"])
    assert got["c"]["density"] is None and got["c"]["key_string"] is None and got["c"]["mode_string"] is None


def test_missing_value_rules(spark):
    df = spark.createDataFrame(
        [("", 1.0, 0), ("None Left", float("nan"), 1920), ("  ", None, 1921), (None, 2.0, None), ("null", 3.0, -1)],
        "title string, tempo double, year bigint",
    )
    prof = {r["column"]: r["n_missing"] for r in P.missing_profile(df, ["title", "tempo", "year"]).collect()}
    assert prof == {"title": 3, "tempo": 2, "year": 1}
    years = P.sentinel_profile(df, "year", 0).first()
    assert (years["n_rows"], years["n_missing_year"]) == (5, 3)
    assert [r["year"] for r in C.filter_above(df, "year", 1920).collect()] == [1921]


def test_empty_arrays_and_required_arrays(spark):
    rows = [
        _track(track_id="ok", artist_terms=["x"], bars_start=[1.0], beats_start=[1.0], sections_start=[1.0],
               tatums_start=[1.0], segments_start=[]),
        _track(track_id="null", artist_terms=None, bars_start=[1.0], beats_start=[1.0], sections_start=[1.0],
               tatums_start=[1.0]),
        _track(track_id="empty", artist_terms=[""], bars_start=[], beats_start=[1.0], sections_start=[1.0],
               tatums_start=[1.0]),
    ]
    df = spark.createDataFrame(rows, TRACK_SCHEMA)
    assert [r["track_id"] for r in C.require_nonempty(df).collect()] == ["ok"]
    prof = {r["column"]: r["n_missing"] for r in P.empty_array_profile(df, ["artist_terms", "bars_start", "segments_start"]).collect()}
    assert prof == {"artist_terms": 1, "bars_start": 1, "segments_start": 3}


def test_argmax_ties_nan_and_empty(spark):
    df = spark.createDataFrame(
        [(1, [0.4, 0.4, 0.2]), (2, [float("nan"), 0.1, 0.3]), (3, []), (4, None), (5, [float("nan")]), (6, [0.0, 0.0])],
        "id int, v array<double>",
    )
    got = {r["id"]: r["c"] for r in df.select("id", tf.argmax("v").alias("c")).collect()}
    assert got == {1: 0, 2: 2, 3: None, 4: None, 5: None, 6: 0}


def test_tokenize_and_head(spark):
    df = spark.createDataFrame([("  Hello  WORLD\tÉté ",), ("",), ("   ",)], "t string")
    got = [r["k"] for r in df.select(tf.tokenize("t").alias("k")).collect()]
    assert got == [["hello", "world", "été"], [], []]
    heads = spark.createDataFrame([(["a", "b", "c", "d", "e", "f"],), (["a"],), ([],), (None,)], "x array<string>")
    assert [r["h"] for r in heads.select(tf.array_head("x").alias("h")).collect()] == [
        ["a", "b", "c", "d", "e"], ["a"], [], None
    ]


def test_idf_formula(spark):
    docs = spark.createDataFrame([(["x", "y"],), (["y"],), (["y", "y"],), ([],)], "tokens array<string>")
    vocab = TM.build_vocabulary(docs)
    assert [(r["term"], r["n"], r["doc_freq"], r["term_id"]) for r in vocab.orderBy("term_id").collect()] == [
        ("y", 4, 3, 0),
        ("x", 1, 1, 1),
    ]
    idf = {r["term"]: r["idf"] for r in TM.inverse_document_frequency(docs, vocab).collect()}
    assert idf["x"] == pytest.approx(math.log(5 / 2))
    assert idf["x"] == pytest.approx(0.9163, abs=1e-4)


def test_metrics_example(spark):
    pairs = spark.createDataFrame(
        [("a", "a"), ("a", "b"), ("a", "a"), ("b", "b"), ("c", "b"), ("b", "d")], "label string, prediction string"
    )
    m = L.agreement_metrics(L.confusion_counts(pairs)).first()
    assert m["n_rows"] == 6
    assert m["accuracy"] == pytest.approx(0.5)
    assert m["weighted_f1"] == pytest.approx(0.5333, abs=1e-4)
    empty = pairs.where("false")
    e = L.agreement_metrics(L.confusion_counts(empty)).first()
    assert (e["n_rows"], e["accuracy"], e["weighted_f1"]) == (0, None, None)


def test_anchor_labels_ties_repeats_and_no_match(spark):
    anchors = spark.createDataFrame(
        [("rock", "rock", 1.0), ("pop", "pop", 1.0), ("pop", "dance pop", 0.5), ("chill", "instrumental", 0.5),
         ("electronic", "instrumental", 0.5)],
        "genre string, term string, weight double",
    )
    rows = spark.createDataFrame(
        [(1, ["rock", "pop"]), (2, ["dance pop", "dance pop", "rock"]), (3, ["jazz"]), (4, ["instrumental"])],
        "id int, tags array<string>",
    )
    got = {r["id"]: (r["genre"], r["score"]) for r in L.anchor_labels(rows, anchors).collect()}
    assert got == {1: ("pop", 1.0), 2: ("pop", 1.0), 3: (None, 0.0), 4: ("chill", 0.5)}


def test_ordinal_and_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(5)
    values = [rnd.choice([None, float("nan")] + [float(rnd.randint(0, 30)) for _ in range(8)]) for _ in range(400)]
    groups = [rnd.choice(["g1", "g2", "g3"]) for _ in values]
    df = spark.createDataFrame(list(zip(groups, values)), "g string, v double")
    got = {r["g"]: (r["p25"], r["p50"], r["p75"]) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], slices=4).collect()}
    for g in {"g1", "g2", "g3"}:
        # NaN is the largest value, as in Spark's order.
        vs = sorted((v for gg, v in zip(groups, values) if gg == g and v is not None), key=lambda v: (math.isnan(v), v))
        want = tuple(next(v for i, v in enumerate(vs) if i + 1 >= q * len(vs)) for q in (0.25, 0.5, 0.75))
        assert got[g] == pytest.approx(want, abs=0, rel=0, nan_ok=True)
    words = spark.createDataFrame([(g, f"w{i}", i % 7) for i, g in enumerate(groups)], "g string, w string, n int")
    ranked = ordinal(words, ["g"], [F.col("n").desc(), F.col("w").asc()], out="pos", num_slices=5).collect()
    for g in {"g1", "g2", "g3"}:
        mine = sorted((r["pos"], r["w"]) for r in ranked if r["g"] == g)
        rows = sorted(((-r["n"], r["w"]) for r in ranked if r["g"] == g))
        assert [w for _, w in mine] == [w for _, w in rows]
        assert [p for p, _ in mine] == list(range(len(rows)))


def test_join_tables_suffixes_shared_columns(spark):
    left = spark.createDataFrame([("t1", 1.0, "rock"), ("t2", 2.0, "pop")], "track_id string, tempo double, genre string")
    right = spark.createDataFrame([("t1", 3.0, 1999), ("t1", 4.0, 2000)], "track_id string, tempo double, year bigint")
    out = join_tables(left, right, ["track_id"])
    assert sorted(out.columns) == ["genre", "tempo_x", "tempo_y", "track_id", "year"]
    assert sorted((r["tempo_x"], r["tempo_y"]) for r in out.collect()) == [(1.0, 3.0), (1.0, 4.0)]


def test_summary_treats_nan_alike_in_all_figures(spark):
    rows = [(1.0, math.nan), (2.0, math.nan), (math.nan, math.nan), (math.nan, None), (None, None)]
    got = {r["column"]: r for r in P.summarize(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).collect()}
    assert (got["a"]["n"], got["a"]["p25"], got["a"]["p50"]) == (4, 1.0, 2.0) and math.isnan(got["a"]["p75"])
    assert got["b"]["n"] == 3 and all(math.isnan(got["b"][p]) for p in ("p25", "p50", "p75"))


def test_a_repeated_track_counts_once_for_each_row(spark):
    columns = ", ".join(f"{float(2000 + i)}D AS {m}" for i, m in enumerate(external.DISTRIBUTION_METRICS))
    dated = spark.sql(f"SELECT 'T' AS track_id, array('rock') AS artist_terms, {columns} FROM range(3)")
    anchors = spark.createDataFrame([("rock", "rock", 1.0)], "genre string, term string, weight double")
    assert {r["n"] for r in external.anchor_genre_distributions(dated, anchors).collect()} == {3}
