"""Delivery jobs against a plain-Python reading of the same song files."""

from __future__ import annotations

import json
import os
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from taglab.operators import clean as C
from taglab.plans import delivery as D
from taglab.schema import TRACK_COLUMNS, TRACK_SCHEMA
from tests.conftest import normalized

GROUP_OF = {c: "metadata/songs" for c in TRACK_COLUMNS[:10]}
GROUP_OF["year"] = "musicbrainz/songs"
ARRAYS = {
    "artist_terms": "metadata/artist_terms",
    "bars_start": "analysis/bars_start",
    "beats_start": "analysis/beats_start",
    "sections_start": "analysis/sections_start",
    "segments_start": "analysis/segments_start",
    "tatums_start": "analysis/tatums_start",
}


def _plain_decode(content):
    """Independent reading of one file: (status, row or None)."""
    try:
        doc = json.loads(content.decode("utf-8"))
    except Exception:
        return "unreadable", None
    if not isinstance(doc, dict):
        return "unreadable", None
    groups = ["metadata/songs", "analysis/songs", "musicbrainz/songs"]
    if not all(isinstance(doc.get(g), dict) for g in groups):
        return "malformed", None
    row = []
    for f in TRACK_SCHEMA.fields:
        kind = f.dataType.simpleString()
        v = doc.get(ARRAYS[f.name]) if f.name in ARRAYS else doc[GROUP_OF.get(f.name, "analysis/songs")].get(f.name)
        if v is None:
            row.append(None)
            continue
        ok = {
            "double": lambda x: isinstance(x, (int, float)) and not isinstance(x, bool),
            "bigint": lambda x: isinstance(x, int) and not isinstance(x, bool),
            "string": lambda x: isinstance(x, str),
            "array<string>": lambda x: isinstance(x, list) and all(isinstance(e, str) for e in x),
            "array<double>": lambda x: isinstance(x, list) and all(isinstance(e, (int, float)) for e in x),
        }[kind]
        if not ok(v):
            return "malformed", None
        row.append(float(v) if kind == "double" else [float(e) for e in v] if kind == "array<double>" else v)
    return "good", row


def _files(data_dir):
    t = pq.read_table(os.path.join(data_dir, "song_files.parquet")).to_pylist()
    return [r for r in t if r["path"].endswith(".json")]


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_import_matches_plain_decoding(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    want = []
    for r in _files(data_dir):
        status, row = _plain_decode(r["content"] or b"")
        if status == "good":
            want.append(tuple(row))
    got = D.import_song_files(spark, data_dir).collect()
    assert normalized(got) == normalized(want)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_quarantine_matches_plain_decoding(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    want = sorted(
        (r["path"], status)
        for r in _files(data_dir)
        for status, _ in [_plain_decode(r["content"] or b"")]
        if status != "good"
    )
    got = sorted((r["path"], r["reason"]) for r in D.quarantine_bad_song_files(spark, data_dir).collect())
    assert got == want


def test_listing_keeps_only_song_paths(spark, sf01):
    got = {r["path"] for r in D.list_song_files(spark, sf01).collect()}
    assert got == {r["path"] for r in _files(sf01)}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_latest_file_and_upsert_match_plain_merge(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    newest, counts = {}, {}
    for r in _files(data_dir):
        status, row = _plain_decode(r["content"] or b"")
        if status != "good" or row[TRACK_COLUMNS.index("track_id")] is None:
            continue
        tid = row[TRACK_COLUMNS.index("track_id")]
        key = (r["modification_time"], r["path"])
        counts[tid] = counts.get(tid, 0) + 1
        if tid not in newest or key > newest[tid][0]:
            newest[tid] = (key, row)
    latest = {r["track_id"]: (r["path"], r["n_files"]) for r in D.latest_song_file_per_track(spark, data_dir).collect()}
    assert latest == {t: (k[1], counts[t]) for t, (k, _) in newest.items()}

    tracks = pq.read_table(os.path.join(data_dir, "tracks.parquet")).to_pylist()
    want = [tuple(t[c] for c in TRACK_COLUMNS) for t in tracks if t["track_id"] not in newest]
    want += [tuple(row) for _, row in newest.values()]
    got = D.upsert_song_files_into_tracks(spark, data_dir).collect()
    assert normalized(got) == normalized(want)


def test_refresh_equals_preparing_the_merged_table(spark, sf01):
    merged = D.upsert_song_files_into_tracks(spark, sf01)
    want = C.prepare_features(merged).collect()
    got = D.refresh_features_after_delivery(spark, sf01).collect()
    assert normalized(got) == normalized(want)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_delivery_report_matches_plain_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    known = {t["track_id"] for t in pq.read_table(os.path.join(data_dir, "tracks.parquet"), columns=["track_id"]).to_pylist()}
    want = {}
    for r in pq.read_table(os.path.join(data_dir, "song_files.parquet")).to_pylist():
        day = r["modification_time"].astimezone(timezone.utc).date()
        row = want.setdefault(day, [0, 0, 0, 0, 0, 0, 0])
        row[0] += 1
        row[1] += r["length"]
        if r["path"].endswith(".json"):
            row[2] += 1
            status, values = _plain_decode(r["content"] or b"")
            if status == "good":
                row[3] += 1
                tid = values[TRACK_COLUMNS.index("track_id")]
                if tid is not None:
                    row[5 if tid in known else 4] += 1
    got = {r["day"]: r for r in D.song_file_delivery_report(spark, data_dir).collect()}
    assert set(got) == set(want)
    for day, (n, size, songs, good, new, known_n, _) in want.items():
        g = got[day]
        assert (g["n_files"], g["bytes"], g["n_song_files"], g["n_good"]) == (n, size, songs, good)
        assert g["n_bad"] == songs - good
        assert (g["n_new"], g["n_known"]) == (new, known_n)
