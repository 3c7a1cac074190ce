"""Jobs over the external genre labels: cleaning, conflicts, agreement with anchor genres, per-genre views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taglab.functions import nan_to_null, normalize_label
from taglab.operators import clean as C
from taglab.operators import labels as L
from taglab.operators.profile import to_long
from taglab.operators.ranking import exact_quantiles
from taglab.plans.sql import PREPARED_CTE, SINGLE_LABEL_CTE
from taglab.plans.tagging import ANCHOR_ROWS_CTE, anchor_labelled_rows, read_anchors
from taglab.sources import read_label_file, read_table, read_tracks, table_path, write_table


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "genre_labels")).select("track_id", "genre")


def import_labels(spark: SparkSession, path: str, root: str) -> str:
    """Import label files into the table ``<root>/genre_labels``, and lines that are no records into ``<root>/rejected``.

    Text stays exactly as delivered; later jobs ignore case and space around it.
    """
    labels, rejected = read_label_file(spark, path)
    write_table(rejected, f"{root}/rejected")
    return write_table(labels, f"{root}/genre_labels")


def attach_external_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of raw tracks and external labels on track id; repeats on either side multiply."""
    tracks = read_tracks(spark, data_dir).select("track_id", "artist_id", "title", "year")
    return tracks.join(read_labels(spark, data_dir), "track_id", "inner")


ATTACH_EXTERNAL_LABELS_SQL = """
SELECT t.track_id, t.artist_id, t.title, t.year, g.genre FROM tracks t JOIN genre_labels g ON t.track_id = g.track_id
"""


def external_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows and distinct tracks per genre, ignoring case and surrounding spaces."""
    labels = read_labels(spark, data_dir).withColumn("genre", normalize_label("genre"))
    return labels.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("track_id").alias("n_tracks")
    )


EXTERNAL_GENRE_COUNTS_SQL = """
SELECT lower(trim(genre)) AS genre, count(*) AS n_rows, count(DISTINCT track_id) AS n_tracks
FROM genre_labels GROUP BY lower(trim(genre))
"""


def external_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks whose normalised external labels disagree, with the sorted distinct labels."""
    pairs = L.clean_external_labels(read_labels(spark, data_dir))
    per_track = pairs.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_labels"), F.sort_array(F.collect_list("label")).alias("labels")
    )
    return per_track.where(F.col("n_labels") >= 2)


EXTERNAL_LABEL_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT track_id, lower(trim(genre)) AS label FROM genre_labels WHERE genre IS NOT NULL)
SELECT track_id, count(*) AS n_labels, list_sort(list(label)) AS labels FROM p GROUP BY track_id HAVING count(*) >= 2
"""


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(track_id, label, prediction): anchor genres of clean rows beside their single external label."""
    clean = C.clean_tracks(read_tracks(spark, data_dir)).select("track_id", "artist_terms")
    anchored = anchor_labelled_rows(clean, read_anchors(spark, data_dir)).where(F.col("genre").isNotNull())
    single = L.single_labels(read_labels(spark, data_dir))
    return anchored.join(single, "track_id", "inner").select(
        "track_id", "label", F.col("genre").alias("prediction")
    )


def genre_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (external label, anchor genre) pairs."""
    return L.confusion_counts(labelled_predictions(spark, data_dir))


_PAIRS_CTE = f"""{ANCHOR_ROWS_CTE}, {SINGLE_LABEL_CTE},
pairs AS (SELECT s.label, b.genre AS prediction FROM rows r JOIN best b USING (rid)
          JOIN single_label s ON s.track_id = r.track_id),
conf AS (SELECT label, prediction, count(*) AS n FROM pairs GROUP BY label, prediction)"""

GENRE_CONFUSION_MATRIX_SQL = f"WITH {_PAIRS_CTE} SELECT label, prediction, n FROM conf"


def label_agreement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of anchor genres against external labels."""
    return L.agreement_metrics(genre_confusion_matrix(spark, data_dir))


LABEL_AGREEMENT_METRICS_SQL = f"""
WITH {_PAIRS_CTE},
actual AS (SELECT label AS c, sum(n) AS actual FROM conf GROUP BY label),
predicted AS (SELECT prediction AS c, sum(n) AS predicted FROM conf GROUP BY prediction),
tp AS (SELECT label AS c, n AS tp FROM conf WHERE label = prediction),
pc AS (SELECT a.c, a.actual, coalesce(t.tp, 0) AS tp,
              coalesce(coalesce(t.tp, 0) / p.predicted, 0.0) AS prec, coalesce(t.tp, 0) / a.actual AS rec
       FROM actual a LEFT JOIN predicted p USING (c) LEFT JOIN tp t USING (c)),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1 FROM pc)
SELECT CAST(coalesce(sum(actual), 0) AS BIGINT) AS n_rows, sum(tp) / sum(actual) AS accuracy,
       sum(f1 * actual) / sum(actual) AS weighted_f1 FROM f
"""


def artist_label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: labelled (track, label) pairs, the most frequent label and its share."""
    pairs = L.clean_external_labels(read_labels(spark, data_dir))
    owners = read_tracks(spark, data_dir).select("track_id", "artist_id").distinct()
    per = owners.join(pairs, "track_id", "inner").groupBy("artist_id", "label").agg(F.count(F.lit(1)).alias("_n"))
    best = F.struct((-F.col("_n")).alias("a"), F.col("label").alias("b"))
    out = per.groupBy("artist_id").agg(
        F.sum("_n").cast("bigint").alias("n_labels"),
        F.min_by("label", best).alias("top_genre"),
        F.max("_n").alias("_top"),
    )
    return out.select(
        "artist_id", "n_labels", "top_genre", (F.col("_top") / F.col("n_labels")).cast("double").alias("top_share")
    )


ARTIST_LABEL_CONSISTENCY_SQL = """
WITH lr AS (SELECT DISTINCT track_id, lower(trim(genre)) AS label FROM genre_labels WHERE genre IS NOT NULL),
ta AS (SELECT DISTINCT track_id, artist_id FROM tracks),
per AS (SELECT ta.artist_id, lr.label, count(*) AS n FROM ta JOIN lr USING (track_id) GROUP BY ta.artist_id, lr.label),
tot AS (SELECT artist_id, sum(n) AS n_labels, arg_min(label, (-n, label)) AS top_genre, max(n) AS top_n
        FROM per GROUP BY artist_id)
SELECT artist_id, CAST(n_labels AS BIGINT) AS n_labels, top_genre, top_n / n_labels AS top_share FROM tot
"""

DISTRIBUTION_METRICS = [
    "year",
    "loudness",
    "tempo",
    "artist_hotttnesss",
    "artist_familiarity",
    "density",
    "time_signature",
    "duration",
]


def single_labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(track_id, genre) for tracks with exactly one normalised external label."""
    return L.single_labels(read_labels(spark, data_dir)).withColumnRenamed("label", "genre")


def externally_labelled_prepared(spark: SparkSession, data_dir: str, after_year: int | None = 1920) -> DataFrame:
    """Prepared rows (optionally after a year) with the track's single external ``genre``."""
    prepared = C.prepare_features(read_tracks(spark, data_dir))
    if after_year is not None:
        prepared = C.filter_above(prepared, "year", after_year)
    return prepared.join(single_labels_table(spark, data_dir), "track_id", "inner")


def distribution_by(df: DataFrame, group: str, metrics: list[str]) -> DataFrame:
    """(group, metric, n, mean, min, p50, max) over each metric's non-NULL, non-NaN values."""
    long = to_long(df, metrics, ids=[group], name="metric", value="value").withColumn(
        "value", nan_to_null("value")
    )
    stats = (
        long.where(F.col("value").isNotNull())
        .groupBy(group, "metric")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("value").alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
    med = exact_quantiles(long, [group, "metric"], "value", [0.5], ["p50"])
    out = stats.join(med, [group, "metric"], "left")
    return out.select(group, "metric", "n", "mean", "min", "p50", "max")


def genre_feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of eight features per external genre for dated tracks after 1920."""
    return distribution_by(externally_labelled_prepared(spark, data_dir), "genre", DISTRIBUTION_METRICS)


GENRE_FEATURE_DISTRIBUTIONS_SQL = f"""
WITH {PREPARED_CTE}, {SINGLE_LABEL_CTE},
j AS (SELECT s.label AS genre, {", ".join(f"CAST(p.{m} AS DOUBLE) AS {m}" for m in DISTRIBUTION_METRICS)}
      FROM prepared p JOIN single_label s ON p.track_id = s.track_id WHERE p.year > 1920),
long AS (UNPIVOT j ON {", ".join(DISTRIBUTION_METRICS)} INTO NAME metric VALUE value)
SELECT genre, metric, count(*) AS n, avg(value) AS mean, min(value) AS min, quantile_disc(value, 0.5) AS p50,
       max(value) AS max
FROM long WHERE value IS NOT NULL AND (isfinite(value) OR isinf(value)) GROUP BY genre, metric
"""


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each external genre among labelled tracks per decade of release."""
    rows = externally_labelled_prepared(spark, data_dir)
    counts = rows.groupBy((F.col("year") - F.col("year") % 10).alias("decade"), "genre").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_decade = Window.partitionBy("decade")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_decade))


GENRE_SHARE_BY_DECADE_SQL = f"""
WITH {PREPARED_CTE}, {SINGLE_LABEL_CTE},
c AS (SELECT p.year - p.year % 10 AS decade, s.label AS genre, count(*) AS n
      FROM prepared p JOIN single_label s ON p.track_id = s.track_id WHERE p.year > 1920 GROUP BY ALL)
SELECT decade, genre, n, n / sum(n) OVER (PARTITION BY decade) AS share FROM c
"""


def tonality_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each tonality within each external genre, all years."""
    rows = externally_labelled_prepared(spark, data_dir, after_year=None)
    return rows.where(F.col("tonality").isNotNull()).groupBy("genre", "tonality").agg(F.count(F.lit(1)).alias("n"))


TONALITY_BY_GENRE_SQL = f"""
WITH {PREPARED_CTE}, {SINGLE_LABEL_CTE}
SELECT s.label AS genre, p.tonality, count(*) AS n FROM prepared p JOIN single_label s ON p.track_id = s.track_id
WHERE p.tonality IS NOT NULL GROUP BY ALL
"""


def anchor_genre_distributions(dated: DataFrame, anchors: DataFrame) -> DataFrame:
    """``distribution_by`` anchor genre, every row labelled by its own tags and counted once."""
    rows = dated.withColumn("tags", L.normalized_tags("artist_terms", 5))
    labelled = L.anchor_labels(rows, anchors, "tags").where(F.col("genre").isNotNull())
    return distribution_by(labelled, "genre", DISTRIBUTION_METRICS)


def anchor_genre_feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of eight features per anchor-term genre for dated tracks after 1920.

    Each prepared row released after 1920 gets the genre whose anchor terms
    weigh most among its first five tags (rows without one are left out);
    then n, mean, min, lower median and max per genre and feature.
    """
    dated = C.filter_above(C.prepare_features(read_tracks(spark, data_dir)), "year", 1920)
    return anchor_genre_distributions(dated, read_anchors(spark, data_dir))


ANCHOR_GENRE_FEATURE_DISTRIBUTIONS_SQL = f"""
WITH {PREPARED_CTE},
rows AS (SELECT row_number() OVER () AS rid, *, list_transform(artist_terms[1:5], lambda t: lower(trim(t))) AS tags
         FROM prepared WHERE year > 1920),
row_tags AS (SELECT rid, unnest(tags) AS tag FROM rows),
scores AS (SELECT rid, a.genre, sum(a.weight) AS score FROM row_tags JOIN genre_anchors a ON row_tags.tag = a.term
           GROUP BY rid, a.genre),
best AS (SELECT rid, arg_min(genre, (-score, genre)) AS genre FROM scores GROUP BY rid),
j AS (SELECT b.genre, {", ".join(f"CAST(r.{m} AS DOUBLE) AS {m}" for m in DISTRIBUTION_METRICS)}
      FROM rows r JOIN best b USING (rid)),
long AS (UNPIVOT j ON {", ".join(DISTRIBUTION_METRICS)} INTO NAME metric VALUE value)
SELECT genre, metric, count(*) AS n, avg(value) AS mean, min(value) AS min, quantile_disc(value, 0.5) AS p50,
       max(value) AS max
FROM long WHERE value IS NOT NULL AND (isfinite(value) OR isinf(value)) GROUP BY genre, metric
"""
