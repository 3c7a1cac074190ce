"""Tables that change together: a delivery that is cut off, repeated, small, or leaves buckets empty."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from taglab.plans import delivery as D
from taglab.schema import TRACK_COLUMNS, TRACK_SCHEMA, prepared_columns
from taglab.session import run_folder
from tests.conftest import normalized


def track(number: int, terms: list[str], tempo: float = 100.0) -> dict:
    """A made-up complete track row."""
    text = {c: "x" for c in ("artist_id", "artist_name", "release", "title", "artist_location")}
    numbers = {f.name: 1 if f.dataType.simpleString() == "bigint" else 1.0 for f in TRACK_SCHEMA if f.dataType.simpleString() in ("bigint", "double")}
    arrays = {c: [1.0, 2.0] for c in TRACK_COLUMNS if c.endswith("_start")}
    return {**text, **numbers, **arrays, "tempo": tempo, "artist_terms": terms, "track_id": f"TR{number}"}


def song_file(row: dict, path: str, day: int) -> tuple:
    """A made-up song file that decodes to ``row``."""
    metadata = ("artist_familiarity", "artist_hotttnesss", "artist_id", "artist_latitude", "artist_location", "artist_longitude", "artist_name", "release", "song_hotttnesss", "title")
    groups = {"metadata/songs": {}, "analysis/songs": {}, "musicbrainz/songs": {"year": row["year"]}}
    for name, value in row.items():
        if isinstance(value, list):
            groups[("metadata/" if name == "artist_terms" else "analysis/") + name] = value
        elif name != "year":
            groups["metadata/songs" if name in metadata else "analysis/songs"][name] = value
    content = json.dumps(groups).encode()
    return path, day, len(content), bytearray(content)


def files(spark, *rows: tuple):
    table = spark.createDataFrame(list(rows), "path string, day int, length long, content binary")
    return table.select("path", F.timestamp_seconds(F.col("day") * 86_400).alias("modification_time"), "length", "content")


@pytest.fixture(scope="module")
def labelled(spark):
    terms = [["rock", "punk"], ["techno", "house"], ["salsa"], ["techno", "dub"]]
    tracks = spark.createDataFrame([track(i, terms[i % 4]) for i in range(40)] + [track(3, terms[3])], TRACK_SCHEMA)
    anchors = spark.createDataFrame([("rock", "rock", 1.0), ("electronic", "techno", 1.0), ("latin", "salsa", 1.0)], "genre string, term string, weight double")
    return D.create_labelled_library(tracks, anchors, run_folder(spark, "library-test"), buckets=16)


def test_processed_delivery_equals_the_refreshed_features(spark, sf001):
    got = D.process_song_delivery(spark, sf001)
    want = D.refresh_features_after_delivery(spark, sf001).drop("year")
    assert got.columns == [c for c in prepared_columns() if c != "year"] + ["genre"]
    assert normalized(got.drop("genre").collect()) == normalized(want.collect())
    assert got.groupBy(F.slice("artist_terms", 1, 5)).agg(F.count_distinct(F.coalesce("genre", F.lit(""))).alias("n")).where("n > 1").count() == 0
