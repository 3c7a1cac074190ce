"""Jobs over the raw track table: cleaning, profiling and quick looks.

Every job takes the folder holding the tables and returns a DataFrame; the
``*_SQL`` constants state the same result in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taglab import functions as tf
from taglab.operators import clean as C
from taglab.operators import profile as P
from taglab.plans.sql import (
    CLEAN_CTE,
    COMPLETE_ARRAYS_WHERE,
    DERIVED_SELECT,
    KEY_STRING_SQL,
    MODE_STRING_SQL,
    PREPARED_CTE,
    missing_condition,
)
from taglab.schema import (
    ARRAY_COLUMNS,
    DOUBLE_COLUMNS,
    SCALAR_COLUMNS,
    SUMMARY_COLUMNS,
    TRACK_COLUMNS,
)
from taglab.sources import read_tracks

_ALL = ", ".join(TRACK_COLUMNS)


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean 24-column rows: sparse columns dropped, empty arrays and incomplete rows removed."""
    return C.clean_tracks(read_tracks(spark, data_dir))


CLEAN_TRACKS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def complete_array_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 28 columns of tracks whose tag, bar, beat, section and tatum arrays are non-empty."""
    return C.require_nonempty(read_tracks(spark, data_dir))


COMPLETE_ARRAY_TRACKS_SQL = f"SELECT {_ALL} FROM tracks WHERE {COMPLETE_ARRAYS_WHERE}"


def tracks_after_1920(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks released strictly after 1920, for year-based exploration."""
    return C.filter_above(read_tracks(spark, data_dir), "year", 1920)


TRACKS_AFTER_1920_SQL = f"SELECT {_ALL} FROM tracks WHERE year > 1920"


def nonzero_tempo_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks whose tempo and artist hotness are not the zero placeholder."""
    return C.filter_nonzero(read_tracks(spark, data_dir), ["tempo", "artist_hotttnesss"])


NONZERO_TEMPO_HOTNESS_SQL = f"SELECT {_ALL} FROM tracks WHERE tempo <> 0 AND artist_hotttnesss <> 0"


def track_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight derived feature columns for every raw track row."""
    tracks = read_tracks(spark, data_dir)
    return tracks.select("track_id", *[e.alias(n) for n, e in C.derived_columns(tracks).items()])


TRACK_DERIVED_FEATURES_SQL = f"SELECT track_id, {DERIVED_SELECT} FROM tracks"


def distinct_tonalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct key-and-mode names present in the tracks (at most 24)."""
    tracks = read_tracks(spark, data_dir)
    tonality = tf.combine_labels(tf.decode_codes("key", tf.KEY_NAMES), tf.decode_codes("mode", tf.MODE_NAMES))
    return tracks.select(tonality.alias("tonality")).where(F.col("tonality").isNotNull()).distinct()


DISTINCT_TONALITIES_SQL = (
    f"SELECT DISTINCT ({KEY_STRING_SQL}) || ' ' || ({MODE_STRING_SQL}) AS tonality FROM tracks "
    f"WHERE ({KEY_STRING_SQL}) IS NOT NULL AND ({MODE_STRING_SQL}) IS NOT NULL"
)


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every non-NULL title."""
    tracks = read_tracks(spark, data_dir)
    return tracks.where(F.col("title").isNotNull()).select("track_id", tf.tokenize("title").alias("tokens"))


TOKENIZE_TITLES_SQL = """
SELECT track_id, list_filter(string_split_regex(lower(title), '\\s+'), lambda t: t <> '') AS tokens
FROM tracks WHERE title IS NOT NULL
"""


def first_five_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most relevant artist tags of each track row, the topic model's input."""
    tracks = read_tracks(spark, data_dir)
    return tracks.select("track_id", tf.array_head("artist_terms", 5).alias("tokens"))


FIRST_FIVE_TAGS_SQL = "SELECT track_id, artist_terms[1:5] AS tokens FROM tracks"


def preview_tracks(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by track, artist name, year and title: a repeatable quick look."""
    tracks = read_tracks(spark, data_dir).select("track_id", "artist_name", "year", "title")
    return C.preview(tracks, n, ["track_id", "artist_name", "year", "title"])


PREVIEW_TRACKS_SQL = """
SELECT track_id, artist_name, year, title FROM tracks
ORDER BY track_id NULLS FIRST, artist_name NULLS FIRST, year NULLS FIRST, title NULLS FIRST LIMIT 20
"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in each of the 22 scalar columns of the raw table."""
    return P.missing_profile(read_tracks(spark, data_dir), SCALAR_COLUMNS)


MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {missing_condition(c)}) AS n_missing, "
    f"count(*) AS n_rows FROM tracks"
    for c in SCALAR_COLUMNS
)


def empty_array_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose tag list or event arrays are empty or NULL."""
    return P.empty_array_profile(read_tracks(spark, data_dir), ARRAY_COLUMNS)


EMPTY_ARRAY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL OR len({c}) = 0) AS n_missing, "
    f"count(*) AS n_rows FROM tracks"
    for c in ARRAY_COLUMNS
)


def missing_year_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an unknown release year (NULL or the 0 placeholder)."""
    return P.sentinel_profile(read_tracks(spark, data_dir), "year", 0)


MISSING_YEAR_COUNT_SQL = (
    "SELECT count(*) AS n_rows, count(*) FILTER (WHERE year IS NULL OR year <= 0) AS n_missing_year FROM tracks"
)


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which scalar columns are missing in at least 40% of rows and so are dropped."""
    return P.sparse_columns(read_tracks(spark, data_dir), SCALAR_COLUMNS, 0.4)


SPARSE_COLUMNS_SQL = (
    "SELECT \"column\", n_missing / n_rows AS missing_share, n_missing / n_rows >= 0.4 AS dropped FROM ("
    + MISSING_VALUE_PROFILE_SQL
    + ")"
)


def mostly_zero_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double columns that are mostly zero placeholders."""
    return P.zero_profile(read_tracks(spark, data_dir), DOUBLE_COLUMNS, 0.5)


MOSTLY_ZERO_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} = 0) / count(*) AS zero_share, "
    f"count(*) FILTER (WHERE {c} = 0) / count(*) > 0.5 AS mostly_zero FROM tracks"
    for c in DOUBLE_COLUMNS
)


def dedupe_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the raw table; differing versions of a track all stay."""
    return C.dedupe(read_tracks(spark, data_dir))


DEDUPE_TRACKS_SQL = f"SELECT DISTINCT {_ALL} FROM tracks"


def conflicting_track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks present with more than one distinct row, with row and version counts."""
    tracks = read_tracks(spark, data_dir)
    versions = tracks.groupBy(*TRACK_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_track = versions.groupBy("track_id").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_track.where(F.col("n_versions") >= 2)


CONFLICTING_TRACK_VERSIONS_SQL = (
    f"SELECT track_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions FROM "
    f"(SELECT {_ALL}, count(*) AS c FROM tracks GROUP BY ALL) GROUP BY track_id HAVING count(*) >= 2"
)


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: rows, tracks, releases, active years, most frequent name and mean duration.

    Name frequencies are counted per (artist, name) first, so a compilation
    artist holding a large share of rows is pre-aggregated before the
    per-artist step.
    """
    tracks = read_tracks(spark, data_dir)
    stats = tracks.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("track_id").alias("n_tracks"),
        F.count_distinct("release").alias("n_releases"),
        F.min(F.when(F.col("year") > 0, F.col("year"))).alias("first_year"),
        F.max(F.when(F.col("year") > 0, F.col("year"))).alias("last_year"),
        F.avg(tf.nan_to_null("duration")).alias("mean_duration"),
    )
    names = (
        tracks.where(F.col("artist_name").isNotNull())
        .groupBy("artist_id", "artist_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("artist_id")
        .agg(F.min_by("artist_name", F.struct((-F.col("_n")).alias("a"), F.col("artist_name").alias("b"))).alias("artist_name"))
    )
    out = stats.join(names, "artist_id", "left")
    return out.select(
        "artist_id", "artist_name", "n_rows", "n_tracks", "n_releases", "first_year", "last_year", "mean_duration"
    )


ARTIST_SUMMARY_SQL = """
WITH stats AS (
  SELECT artist_id, count(*) AS n_rows, count(DISTINCT track_id) AS n_tracks,
         count(DISTINCT release) AS n_releases,
         min(year) FILTER (WHERE year > 0) AS first_year,
         max(year) FILTER (WHERE year > 0) AS last_year,
         avg(duration) FILTER (WHERE isfinite(duration) OR isinf(duration)) AS mean_duration
  FROM tracks GROUP BY artist_id),
names AS (
  SELECT artist_id, artist_name, count(*) AS n FROM tracks
  WHERE artist_name IS NOT NULL GROUP BY artist_id, artist_name),
top AS (
  SELECT artist_id, arg_min(artist_name, (-n, artist_name)) AS artist_name FROM names GROUP BY artist_id)
SELECT s.artist_id, t.artist_name, s.n_rows, s.n_tracks, s.n_releases, s.first_year, s.last_year, s.mean_duration
FROM stats s LEFT JOIN top t ON s.artist_id = t.artist_id
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct artists, names, releases, titles, tracks and tags (HyperLogLog++)."""
    tracks = read_tracks(spark, data_dir)
    return P.approx_distinct_counts(
        tracks, ["artist_id", "artist_name", "release", "title", "track_id"], array_col="artist_terms", array_name="tag"
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the 18 numeric columns."""
    features = C.derive_features(C.clean_tracks(read_tracks(spark, data_dir)))
    return P.summarize(features, SUMMARY_COLUMNS, exact=True)


def _summary_sql() -> str:
    parts = []
    for c in SUMMARY_COLUMNS:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS \"column\", count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
            f"min({v}) AS min, quantile_disc({v}, 0.25) AS p25, quantile_disc({v}, 0.5) AS p50, "
            f"quantile_disc({v}, 0.75) AS p75, max({v}) AS max FROM summary_rows"
        )
    return (
        f"WITH {CLEAN_CTE}, summary_rows AS (SELECT *, {DERIVED_SELECT} FROM clean) "
        + " UNION ALL ".join(parts)
    )


FEATURE_SUMMARY_SQL = _summary_sql()


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the 18 numeric columns, one bounded-memory pass."""
    features = C.derive_features(C.clean_tracks(read_tracks(spark, data_dir)))
    return P.approx_quantiles(features, SUMMARY_COLUMNS)


def prepared_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared rows (dated feature table) computed directly from the raw table."""
    return C.prepare_features(read_tracks(spark, data_dir))


PREPARED_TRACKS_SQL = f"WITH {PREPARED_CTE} SELECT * FROM prepared"

