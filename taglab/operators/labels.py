"""Genre labels: anchor-term scoring, external label cleaning and agreement metrics.

Anchor tables (a genre, a term, a weight) are tiny and checked before they
are broadcast.  Scoring is done once per distinct tag list rather than
per row: tags are artist-level, so distinct lists number about as many as
artists, and rows pick their label up with a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taglab.functions import array_head, normalize_label
from taglab.session import broadcast_if_small

ANCHOR_ROW_LIMIT = 100_000

# Distinct tag lists joined back to rows by broadcast up to this many; a
# hot list (a compilation artist's) then costs no shuffle.  Beyond it the
# join is a shuffle join and adaptive execution splits skewed partitions.
TAG_LIST_LIMIT = 500_000


def normalized_tags(artist_terms: Column | str = "artist_terms", n: int = 5) -> Column:
    """First ``n`` tags, each trimmed and lower-cased."""
    return F.transform(array_head(artist_terms, n), lambda t: normalize_label(t))


def _best(scores: DataFrame, key: list[str], label: str, score: str) -> DataFrame:
    """Per ``key``: the label with the highest score, ties to the smallest label."""
    order = F.struct((-F.col(score)).alias("s"), F.col(label).alias("l"))
    return scores.groupBy(*key).agg(
        F.min_by(F.col(label), order).alias(label),
        F.max(score).alias(score),
    )


def anchor_scores(tag_lists: DataFrame, anchors: DataFrame, tags_col: str = "tags") -> DataFrame:
    """(tags, genre, score) for each distinct tag list: sum of anchor weights of matching tags.

    A tag occurring twice counts twice.  Only genres with a match appear.
    """
    anchors = broadcast_if_small(
        anchors.select(F.col("term").alias("_tag"), "genre", F.col("weight").cast("double").alias("weight")),
        ANCHOR_ROW_LIMIT,
    )
    exploded = tag_lists.select(tags_col, F.explode(tags_col).alias("_tag"))
    return (
        exploded.join(anchors, "_tag", "inner")
        .groupBy(tags_col, "genre")
        .agg(F.sum("weight").alias("score"))
    )


def anchor_labels(rows: DataFrame, anchors: DataFrame, tags_col: str = "tags") -> DataFrame:
    """Add ``genre`` and ``score`` to ``rows`` from the anchor terms among their tags.

    ``genre`` is the top-scoring genre, ties to the smallest name; NULL
    with score 0 when no tag is an anchor term.
    """
    lists = rows.select(tags_col).distinct()
    best = _best(anchor_scores(lists, anchors, tags_col), [tags_col], "genre", "score")
    out = rows.join(broadcast_if_small(best, TAG_LIST_LIMIT), tags_col, "left")
    return out.withColumn("score", F.coalesce(F.col("score"), F.lit(0.0)))


def name_by_anchors(topic_terms: DataFrame, anchors: DataFrame, topic: str = "topic") -> DataFrame:
    """(topic, name, score): name each topic after the genre whose anchors weigh most in it.

    A genre's score sums term weight times anchor weight over the topic's
    terms equal (after trimming and lower-casing) to one of its anchor
    terms.  The highest positive score names the topic, ties to the
    smallest name; otherwise the name is ``topic_<topic>`` with score 0.
    """
    anchors = broadcast_if_small(
        anchors.select(F.col("term").alias("_term"), "genre", F.col("weight").cast("double").alias("_aw")),
        ANCHOR_ROW_LIMIT,
    )
    terms = topic_terms.select(topic, normalize_label("term").alias("_term"), F.col("weight").cast("double"))
    scored = (
        terms.join(anchors, "_term", "inner")
        .groupBy(topic, "genre")
        .agg(F.sum(F.col("weight") * F.col("_aw")).alias("score"))
        .where(F.col("score") > 0)
    )
    best = _best(scored, [topic], "genre", "score")
    topics = topic_terms.select(topic).distinct()
    out = topics.join(best, topic, "left")
    return out.select(
        topic,
        F.coalesce(F.col("genre"), F.concat(F.lit("topic_"), F.col(topic).cast("string"))).alias("name"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
    )


def clean_external_labels(labels: DataFrame) -> DataFrame:
    """Distinct (track_id, label) pairs: genre trimmed and lower-cased, NULL labels dropped."""
    return (
        labels.select("track_id", normalize_label("genre").alias("label"))
        .where(F.col("label").isNotNull())
        .distinct()
    )


def single_labels(labels: DataFrame) -> DataFrame:
    """(track_id, label) for tracks whose external labels agree on exactly one value."""
    pairs = clean_external_labels(labels)
    return (
        pairs.groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("label").alias("label"))
        .where(F.col("_n") == 1)
        .select("track_id", "label")
    )


def confusion_counts(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(label, prediction, n) counts; combined map-side, so the result has at most classes^2 rows."""
    return pairs.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))


def agreement_metrics(confusion: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(n_rows, accuracy, weighted_f1) from confusion counts.

    Per class c: precision = correct / predicted c (0 if none), recall =
    correct / labelled c, F1 = 2PR / (P + R) (0 when P + R is 0);
    weighted F1 sums F1 times the class's share of labelled rows.  With no
    rows both scores are NULL.
    """
    conf = confusion.select(F.col(label).cast("string").alias("_l"), F.col(prediction).cast("string").alias("_p"), "n")
    correct = conf.where(F.col("_l") == F.col("_p")).select(F.col("_l").alias("_c"), F.col("n").alias("_tp"))
    actual = conf.groupBy(F.col("_l").alias("_c")).agg(F.sum("n").alias("_actual"))
    predicted = conf.groupBy(F.col("_p").alias("_c")).agg(F.sum("n").alias("_pred"))
    per_class = actual.join(predicted, "_c", "left").join(correct, "_c", "left")
    tp = F.coalesce(F.col("_tp"), F.lit(0)).cast("double")
    prec = F.coalesce(F.try_divide(tp, F.col("_pred").cast("double")), F.lit(0.0))
    rec = F.try_divide(tp, F.col("_actual").cast("double"))
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    per_class = per_class.select(F.col("_actual").cast("double").alias("_actual"), tp.alias("_tpd"), f1.alias("_f1"))
    total = F.sum("_actual")
    return per_class.agg(
        F.coalesce(total, F.lit(0.0)).cast("bigint").alias("n_rows"),
        F.try_divide(F.sum("_tpd"), total).alias("accuracy"),
        F.try_divide(F.sum(F.col("_f1") * F.col("_actual")), total).alias("weighted_f1"),
    )
