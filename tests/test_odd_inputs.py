"""Rows that once went wrong: undecodable files, odd white space and emptied buckets."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from taglab.functions.columns import normalize_label
from taglab.operators.terms import document_frequencies
from taglab.sources import song_files


def song(**fields) -> bytes:
    """A made-up song file with the given analysis or metadata fields."""
    content = {"metadata/songs": {"title": fields.pop("title", "a")}, "analysis/songs": {"track_id": "TR1", **fields}, "musicbrainz/songs": {"year": 2000}}
    return json.dumps(content).encode()


def test_numbers_and_text_out_of_range_are_malformed(spark):
    contents = {"good": song(key=4), "long": song(key=2**70), "double": song(tempo=10**400), "half": song(title="\ud800")}
    rows = [(f"/landing/{name}.json", None, len(c), bytearray(c)) for name, c in contents.items()]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    found = {r["path"][9:-5]: r["status"] for r in song_files.decode_song_files(files).collect()}
    assert found == {"good": "good", "long": "malformed", "double": "malformed", "half": "malformed"}


def test_labels_lose_all_white_space_around_them(spark):
    rows = spark.createDataFrame([("\t Rock\n",), (" hip hop ",), (None,)], "genre string")
    assert [r[0] for r in rows.select(normalize_label("genre")).collect()] == ["rock", "hip hop", None]


def test_every_term_has_a_document_frequency(spark):
    docs = spark.createDataFrame([("a", ["x", "y", "x"]), ("b", ["x"])], "track_id string, tokens array<string>")
    assert {r["term"]: r["doc_freq"] for r in document_frequencies(docs).collect()} == {"x": 2, "y": 1}
    assert document_frequencies(docs).agg(F.count("*")).first()[0] == 2
