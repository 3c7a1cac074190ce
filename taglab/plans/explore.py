"""Exploration jobs: the data behind the pair plot, correlation heatmap, trend and genre charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taglab.operators import clean as C
from taglab.operators import explore as X
from taglab.operators.joins import join_tables
from taglab.plans import external, tagging
from taglab.plans.sql import PREPARED_CTE
from taglab.schema import EXPLORE_COLUMNS, NUMERIC_FEATURES
from taglab.session import run_folder
from taglab.sources import read_tracks, write_table

TREND_METRICS = ["tempo", "duration", "loudness", "artist_hotttnesss"]
HISTOGRAM_BINS = 20
PAIR_BINS = 10


def dated_after(spark: SparkSession, data_dir: str, year: int = 1920) -> DataFrame:
    """Prepared rows released after ``year``."""
    return C.filter_above(C.prepare_features(read_tracks(spark, data_dir)), "year", year)


def _valid(c: str) -> str:
    return f"{c} IS NOT NULL AND (isfinite({c}) OR isinf({c}))"


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the 15 numeric features over prepared rows."""
    return X.correlations(C.prepare_features(read_tracks(spark, data_dir)), NUMERIC_FEATURES)


def _correlations_sql() -> str:
    parts = []
    cols = NUMERIC_FEATURES
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            a, b = f"CAST({cols[j]} AS DOUBLE)", f"CAST({cols[i]} AS DOUBLE)"
            ok = f"{_valid(a)} AND {_valid(b)}"
            r = (
                f"covar_samp({a}, {b}) FILTER (WHERE {ok}) / "
                f"nullif(stddev_samp({a}) FILTER (WHERE {ok}) * stddev_samp({b}) FILTER (WHERE {ok}), 0)"
            )
            parts.append(
                f"SELECT '{cols[j]}' AS col_a, '{cols[i]}' AS col_b, "
                f"CASE WHEN ({r}) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, {r})) END AS r FROM prepared"
            )
    return f"WITH {PREPARED_CTE} " + " UNION ALL ".join(parts)


FEATURE_CORRELATIONS_SQL = _correlations_sql()


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms (20 bins) of nine features of tracks released after 1920."""
    return X.histograms(dated_after(spark, data_dir), EXPLORE_COLUMNS, HISTOGRAM_BINS)


def _bin_sql(v: str, lo: str, hi: str, bins: int) -> str:
    return (
        f"CASE WHEN {hi} = {lo} THEN 0 ELSE least(CAST(floor(({v} - {lo}) / (({hi} - {lo}) / {bins})) AS INTEGER), "
        f"{bins - 1}) END"
    )


_DATED_CTE = (
    f"{PREPARED_CTE}, d AS (SELECT "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in EXPLORE_COLUMNS)
    + " FROM prepared WHERE year > 1920)"
)

FEATURE_HISTOGRAMS_SQL = f"""
WITH {_DATED_CTE},
long AS (UNPIVOT d ON {", ".join(EXPLORE_COLUMNS)} INTO NAME "column" VALUE v),
valid AS (SELECT * FROM long WHERE {_valid("v")}),
r AS (SELECT "column", min(v) AS clo, max(v) AS chi FROM valid GROUP BY "column"),
b AS (SELECT valid."column", {_bin_sql("v", "clo", "chi", HISTOGRAM_BINS)} AS bin, clo, chi
      FROM valid JOIN r ON valid."column" = r."column")
SELECT "column", bin,
       CASE WHEN chi = clo THEN clo ELSE clo + bin * ((chi - clo) / {HISTOGRAM_BINS}) END AS lo,
       CASE WHEN chi = clo THEN chi ELSE clo + (bin + 1) * ((chi - clo) / {HISTOGRAM_BINS}) END AS hi,
       count(*) AS n
FROM b GROUP BY ALL
"""


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint 10 x 10 binned counts for the 36 pairs of the nine pair-plot features."""
    return X.pair_density(dated_after(spark, data_dir), EXPLORE_COLUMNS, PAIR_BINS)


def _pair_density_sql() -> str:
    cols = EXPLORE_COLUMNS
    ranges = ", ".join(
        f"min({c}) FILTER (WHERE {_valid(c)}) AS lo_{c}, max({c}) FILTER (WHERE {_valid(c)}) AS hi_{c}" for c in cols
    )
    bins = ", ".join(
        f"CASE WHEN {_valid(c)} THEN {_bin_sql(c, 'lo_' + c, 'hi_' + c, PAIR_BINS)} END AS b_{c}" for c in cols
    )
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, b_{a} AS bin_a, b_{b} AS bin_b, count(*) AS n FROM binned "
                f"WHERE b_{a} IS NOT NULL AND b_{b} IS NOT NULL GROUP BY b_{a}, b_{b}"
            )
    return (
        f"WITH {_DATED_CTE}, r AS (SELECT {ranges} FROM d), binned AS (SELECT {bins} FROM d, r) "
        + " UNION ALL ".join(parts)
    )


PAIR_DENSITY_SQL = _pair_density_sql()


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tempo, duration, loudness and artist hotness per release year after 1920."""
    return X.trend_by(dated_after(spark, data_dir), "year", TREND_METRICS)


YEARLY_TRENDS_SQL = f"""
WITH {PREPARED_CTE},
long AS (UNPIVOT (SELECT year, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in TREND_METRICS)}
                  FROM prepared WHERE year > 1920)
         ON {", ".join(TREND_METRICS)} INTO NAME metric VALUE value)
SELECT year, metric, count(*) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM long WHERE {_valid("value")} GROUP BY year, metric
"""


def run_exploration(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Write every chart table of labelled and dated tracks under ``out_root``; return an index of them.

    Genres come from the anchor terms among each track's leading tags
    (the labelled view) and from the external labels (the per-genre
    distributions); the prepared rows are computed once and reused.
    """
    tracks = read_tracks(spark, data_dir)
    prepared = C.prepare_features(tracks)
    prepared_path = f"{out_root}/prepared"
    write_table(prepared, prepared_path)
    prepared = spark.read.parquet(prepared_path)
    dated = C.filter_above(prepared, "year", 1920)
    anchors = tagging.read_anchors(spark, data_dir)
    labelled = tagging.anchor_labelled_rows(
        C.clean_tracks(tracks).select("track_id", "artist_terms"), anchors
    )
    single = external.single_labels_table(spark, data_dir)
    charts = {
        "correlations": X.correlations(prepared, NUMERIC_FEATURES),
        "histograms": X.histograms(dated, EXPLORE_COLUMNS, HISTOGRAM_BINS),
        "pair_density": X.pair_density(dated, EXPLORE_COLUMNS, PAIR_BINS),
        "yearly_trends": X.trend_by(dated, "year", TREND_METRICS),
        "genre_distributions": external.distribution_by(
            join_tables(dated, single, ["track_id"]), "genre", external.DISTRIBUTION_METRICS
        ),
        "anchor_genre_distributions": external.anchor_genre_distributions(dated, anchors),
        "genre_word_counts": tagging.genre_word_counts(labelled),
        "anchor_genre_counts": labelled.groupBy("genre").agg(F.count(F.lit(1)).alias("n")),
    }
    rows = []
    for name, df in charts.items():
        path = f"{out_root}/charts/{name}"
        write_table(df, path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "chart string, path string, n_rows bigint")


def explore_labelled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job into a fresh folder and list the chart tables it wrote."""
    return run_exploration(spark, data_dir, run_folder(spark, "explore"))
