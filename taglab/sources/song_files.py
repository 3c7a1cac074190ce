"""Song files from a landing folder: listing, decoding into track rows and quarantine.

A delivery is a table of files (path, modification_time, length,
content), as Spark's ``binaryFile`` source lists them.  Decoding is one
pass over Arrow batches with ``mapInArrow``: each file's bytes are parsed
and validated by a small per-file helper, and the 28 track columns are
produced by name.  Files are never collected; the work is partitioned
with the file table.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taglab.schema import SONG_FILE_SCHEMA, TRACK_COLUMNS, TRACK_SCHEMA

SONG_SUFFIX = ".json"

# Groups of a song file and where each track column comes from.
METADATA = "metadata/songs"
ANALYSIS = "analysis/songs"
MUSICBRAINZ = "musicbrainz/songs"
GROUPS = [METADATA, ANALYSIS, MUSICBRAINZ]
METADATA_FIELDS = [
    "artist_familiarity",
    "artist_hotttnesss",
    "artist_id",
    "artist_latitude",
    "artist_location",
    "artist_longitude",
    "artist_name",
    "release",
    "song_hotttnesss",
    "title",
]
MUSICBRAINZ_FIELDS = ["year"]
ARRAY_SOURCES = {
    "artist_terms": "metadata/artist_terms",
    "bars_start": "analysis/bars_start",
    "beats_start": "analysis/beats_start",
    "sections_start": "analysis/sections_start",
    "segments_start": "analysis/segments_start",
    "tatums_start": "analysis/tatums_start",
}

# Files decoded together.  Decoded values take many times the memory of the files.
FILES_TOGETHER = 256

GOOD, UNREADABLE, MALFORMED = "good", "unreadable", "malformed"

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("status", T.StringType()),
        *TRACK_SCHEMA.fields,
    ]
)


def _source(column: str) -> str:
    if column in ARRAY_SOURCES:
        return ARRAY_SOURCES[column]
    if column in METADATA_FIELDS:
        return METADATA
    if column in MUSICBRAINZ_FIELDS:
        return MUSICBRAINZ
    return ANALYSIS


_KINDS = {f.name: f.dataType for f in TRACK_SCHEMA.fields}


class _Malformed(Exception):
    pass


def _number(v) -> float:
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise _Malformed
    try:
        return float(v)
    except OverflowError:  # an integer beyond the range of a double
        raise _Malformed from None


def _integer(v) -> int:
    if isinstance(v, bool):
        raise _Malformed
    if isinstance(v, float) and math.isfinite(v) and v.is_integer():
        v = int(v)
    if not isinstance(v, int) or not -(2**63) <= v < 2**63:
        raise _Malformed
    return v


def _text(v) -> str:
    if not isinstance(v, str):
        raise _Malformed
    try:
        v.encode()
    except UnicodeEncodeError:  # half of a surrogate pair
        raise _Malformed from None
    return v


def _convert(value, kind: T.DataType):
    if value is None:
        return None
    if isinstance(kind, T.ArrayType):
        if not isinstance(value, list):
            raise _Malformed
        elem = _text if isinstance(kind.elementType, T.StringType) else _number
        return [None if x is None else elem(x) for x in value]
    if isinstance(kind, T.DoubleType):
        return _number(value)
    if isinstance(kind, T.LongType):
        return _integer(value)
    return _text(value)


def decode_song(content: bytes | None) -> tuple[str, list | None]:
    """Status and the 28 column values of one song file (values only for good files)."""
    if not content:
        return UNREADABLE, None
    try:
        doc = json.loads(bytes(content).decode("utf-8"))
    except (UnicodeDecodeError, ValueError, RecursionError):
        return UNREADABLE, None
    if not isinstance(doc, dict):
        return UNREADABLE, None
    if any(not isinstance(doc.get(g), dict) for g in GROUPS):
        return MALFORMED, None
    try:
        values = []
        for c in TRACK_COLUMNS:
            src = _source(c)
            raw = doc.get(src) if c in ARRAY_SOURCES else doc[src].get(c)
            values.append(_convert(raw, _KINDS[c]))
    except _Malformed:
        return MALFORMED, None
    return GOOD, values


_ARROW_TYPES = {
    "double": pa.float64(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def _batch_decoder(decoder: Callable[[bytes | None], tuple[str, list | None]], schema: T.StructType):
    """An Arrow batch function applying ``decoder`` to each file's content, a few files at a time."""
    types = [_ARROW_TYPES[f.dataType.simpleString()] for f in schema.fields]
    names = ["path", "modification_time", "length", "status", *schema.fieldNames()]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, FILES_TOGETHER) for whole in batches for i in range(0, len(whole), FILES_TOGETHER)):
            statuses: list[str] = []
            columns: list[list] = [[] for _ in types]
            for content in batch.column("content").to_pylist():
                status, values = decoder(content)
                statuses.append(status)
                for i, col in enumerate(columns):
                    col.append(values[i] if values is not None else None)
            arrays = [
                batch.column("path"),
                batch.column("modification_time"),
                batch.column("length"),
                pa.array(statuses, pa.string()),
            ]
            arrays += [pa.array(col, type=t) for col, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return decode_batches


def read_song_files(spark: SparkSession, path: str) -> DataFrame:
    """A delivery table of files stored as Parquet (path, modification_time, length, content)."""
    return spark.read.schema(SONG_FILE_SCHEMA).parquet(path)


def scan_files(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """Every file of a landing folder tree matching ``pattern``, with its bytes (``binaryFile`` source)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "modificationTime", "length", "content")
        .withColumnRenamed("modificationTime", "modification_time")
    )


def song_file_paths(files: DataFrame) -> DataFrame:
    """Files whose path ends in ``.json`` (case-sensitive); others are not song files."""
    return files.where(F.col("path").endswith(SONG_SUFFIX))


def ingest_records(
    files: DataFrame,
    decoder: Callable[[bytes | None], tuple[str, list | None]],
    schema: T.StructType,
) -> DataFrame:
    """Decode every file into one row of ``schema`` with a per-file ``decoder``.

    ``decoder(content)`` returns a status and the row's values (in schema
    order) or None.  The output has path, modification_time, length and
    status, then the schema's columns (NULL unless the decoder gave values).
    The decoding runs in Arrow batches inside the tasks that hold the files.
    """
    out = T.StructType([*DECODED_SCHEMA.fields[:4], *schema.fields])
    rows = files.select("path", "modification_time", "length", "content")
    return rows.mapInArrow(_batch_decoder(decoder, schema), out)


def decode_song_files(files: DataFrame) -> DataFrame:
    """(path, modification_time, length, status, 28 track columns) for every song file.

    status is ``good``, ``unreadable`` (empty, not UTF-8 or not one JSON
    object) or ``malformed`` (a group missing or a field of the wrong
    kind); the track columns are NULL unless the file is good.
    """
    return ingest_records(song_file_paths(files), decode_song, TRACK_SCHEMA)


# The decoder runs in Python workers; ship this module's code with the task
# so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def good_rows(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 28-column track rows of good files (plus ``keep`` columns)."""
    return decoded.where(F.col("status") == GOOD).select(*TRACK_COLUMNS, *keep)


def quarantined(decoded: DataFrame) -> DataFrame:
    """(path, modification_time, length, reason) of song files that cannot be imported."""
    return decoded.where(F.col("status") != GOOD).select(
        "path", "modification_time", "length", F.col("status").alias("reason")
    )
