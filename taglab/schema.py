"""Column layout of the track tables.

The raw track table has 28 nullable columns, bound by name.  Every later
table (clean rows, feature tables, labelled table) is a projection of it
plus derived columns, so the names below are the single source of truth.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The raw track table, in stored order.
TRACK_SCHEMA = T.StructType(
    [
        T.StructField("artist_familiarity", T.DoubleType()),
        T.StructField("artist_hotttnesss", T.DoubleType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("release", T.StringType()),
        T.StructField("song_hotttnesss", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("end_of_fade_in", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("key", T.LongType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("mode", T.LongType()),
        T.StructField("start_of_fade_out", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("time_signature", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("artist_terms", T.ArrayType(T.StringType())),
        T.StructField("bars_start", T.ArrayType(T.DoubleType())),
        T.StructField("beats_start", T.ArrayType(T.DoubleType())),
        T.StructField("sections_start", T.ArrayType(T.DoubleType())),
        T.StructField("segments_start", T.ArrayType(T.DoubleType())),
        T.StructField("tatums_start", T.ArrayType(T.DoubleType())),
    ]
)

TRACK_COLUMNS = [f.name for f in TRACK_SCHEMA.fields]
SCALAR_COLUMNS = [f.name for f in TRACK_SCHEMA.fields if not isinstance(f.dataType, T.ArrayType)]
ARRAY_COLUMNS = [f.name for f in TRACK_SCHEMA.fields if isinstance(f.dataType, T.ArrayType)]
DOUBLE_COLUMNS = [f.name for f in TRACK_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
EVENT_ARRAYS = ["bars_start", "beats_start", "sections_start", "segments_start", "tatums_start"]

# Columns about half missing in the delivered data; the sparse-column
# profile decides this from the data, these are the ones the jobs drop.
SPARSE_COLUMNS = ["artist_latitude", "artist_location", "artist_longitude", "song_hotttnesss"]

# Arrays that must hold at least one element for a row to be kept.
# segments_start is deliberately not required: a track without segments
# gets density 0 instead of being removed.
REQUIRED_ARRAYS = ["artist_terms", "bars_start", "beats_start", "sections_start", "tatums_start"]

# Mostly-zero placeholder columns dropped after the summary.
ZERO_COLUMNS = ["danceability", "energy"]

# Derived feature columns, in the order they are appended.
DERIVED_COLUMNS = [
    "density",
    "fadedness",
    "variability",
    "key_string",
    "mode_string",
    "tonality",
    "avg_bars_start",
    "avg_beats_start",
]

# The 18 numeric columns the summary describes.
SUMMARY_COLUMNS = [
    "artist_familiarity",
    "artist_hotttnesss",
    "danceability",
    "duration",
    "end_of_fade_in",
    "energy",
    "key",
    "loudness",
    "mode",
    "start_of_fade_out",
    "tempo",
    "time_signature",
    "year",
    "density",
    "fadedness",
    "variability",
    "avg_bars_start",
    "avg_beats_start",
]

# The 15 numeric model features, in vector order.
NUMERIC_FEATURES = [
    "artist_familiarity",
    "artist_hotttnesss",
    "duration",
    "end_of_fade_in",
    "key",
    "loudness",
    "mode",
    "start_of_fade_out",
    "tempo",
    "time_signature",
    "density",
    "fadedness",
    "variability",
    "avg_bars_start",
    "avg_beats_start",
]

# Categorical columns every model indexes, then the extra ones per model family.
TONAL_CATEGORIES = ["key_string", "mode_string", "tonality"]
TREE_CATEGORIES = TONAL_CATEGORIES + ["artist_name", "release"]
WIDE_CATEGORIES = TONAL_CATEGORIES + ["artist_id", "artist_name", "release", "title", "track_id"]

# The nine columns of the exploration pair plot, in plot order.
EXPLORE_COLUMNS = [
    "duration",
    "loudness",
    "tempo",
    "year",
    "density",
    "fadedness",
    "variability",
    "artist_hotttnesss",
    "artist_familiarity",
]

SONG_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def prepared_columns() -> list[str]:
    """Columns of the dated feature table, in stored order (25)."""
    dropped = set(SPARSE_COLUMNS) | set(EVENT_ARRAYS) | set(ZERO_COLUMNS)
    return [c for c in TRACK_COLUMNS if c not in dropped] + DERIVED_COLUMNS
