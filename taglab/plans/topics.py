"""The labelling job: fit a topic model over leading tags, name topics by anchor terms, label tracks.

``run_labelling`` writes every artefact a later job needs (vocabulary,
IDF, model, topic-term matrix, top terms, topic names, mixtures and the
labelled feature table) under one folder, failing if any exists, so
labelling new tracks never refits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taglab.operators import clean as C
from taglab.operators import labels as L
from taglab.operators import terms as TM
from taglab.operators import topics as TP
from taglab.plans.external import read_labels
from taglab.plans.tagging import read_anchors, tag_documents
from taglab.schema import prepared_columns
from taglab.session import broadcast_if_small, run_folder
from taglab.sources import read_topics, read_tracks, write_table

TOPICS = 10
SWEEP = (3, 5, 8, 10)
MAX_ITER = 50
SEED = 1


@dataclass(frozen=True)
class LabelPaths:
    """Where one labelling run keeps its tables and model."""

    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/_clean_rows"

    @property
    def vocabulary(self) -> str:
        return f"{self.root}/vocabulary"

    @property
    def idf(self) -> str:
        return f"{self.root}/idf"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def topic_terms(self) -> str:
        return f"{self.root}/topic_terms"

    @property
    def top_terms(self) -> str:
        return f"{self.root}/top_terms"

    @property
    def topic_names(self) -> str:
        return f"{self.root}/topic_names"

    @property
    def mixtures(self) -> str:
        return f"{self.root}/mixtures"

    @property
    def labelled(self) -> str:
        return f"{self.root}/labelled"

    @property
    def row_topics(self) -> str:
        return f"{self.root}/row_topics"


def fit_corpus(spark: SparkSession, clean: DataFrame, root: str, mode: str = "error") -> TP.Corpus:
    """Vocabulary and IDF of the clean rows' leading tags, written under ``root``, and the corpus."""
    paths = LabelPaths(root)
    docs = tag_documents(clean)
    write_table(TM.build_vocabulary(docs), paths.vocabulary, mode)
    vocab = spark.read.parquet(paths.vocabulary)
    write_table(TM.inverse_document_frequency(docs, vocab), paths.idf, mode)
    idf = spark.read.parquet(paths.idf)
    return TP.build_corpus(docs, vocab, idf)


def run_labelling(
    spark: SparkSession,
    tracks: DataFrame,
    anchors: DataFrame,
    root: str,
    k: int = TOPICS,
    max_iter: int = MAX_ITER,
    seed: int = SEED,
    mode: str = "error",
) -> LabelPaths:
    """Fit, name, label and write; returns where everything went."""
    paths = LabelPaths(root)
    cols = [c for c in prepared_columns() if c != "year"]
    write_table(C.derive_features(C.clean_tracks(tracks)).select(*cols), paths.rows, mode)
    clean = spark.read.parquet(paths.rows)
    corpus = fit_corpus(spark, clean, root, mode)
    corpus.docs.persist()
    try:
        model = TP.fit_topics(corpus, k, max_iter, seed)
        writer = model.write()
        (writer if mode == "error" else writer.overwrite()).save(paths.model)
        vocab = spark.read.parquet(paths.vocabulary)
        write_table(TP.topic_term_matrix(model, corpus.vocabulary, vocab), paths.topic_terms, mode)
        topic_terms = spark.read.parquet(paths.topic_terms)
        write_table(TP.top_terms(topic_terms, 5), paths.top_terms, mode)
        write_table(L.name_by_anchors(topic_terms, anchors, "topic"), paths.topic_names, mode)
        names = spark.read.parquet(paths.topic_names)
        write_table(TP.label_documents(TP.infer_mixtures(model, corpus), names), paths.mixtures, mode)
    finally:
        corpus.docs.unpersist()
    labels = spark.read.parquet(paths.mixtures).select("tokens", "topic", "genre")
    rows = clean.withColumn("tokens", F.slice("artist_terms", 1, 5))
    labelled = rows.join(broadcast_if_small(labels, L.TAG_LIST_LIMIT), "tokens", "left")
    write_table(labelled.select(*cols, "genre"), paths.labelled, mode)
    write_table(labelled.select("track_id", "topic", "genre"), paths.row_topics, mode)
    return paths


def labelled_table(spark: SparkSession, paths: LabelPaths) -> DataFrame:
    """The labelled feature table: prepared columns without year, plus genre."""
    return spark.read.parquet(paths.labelled)


def _labelled(spark: SparkSession, data_dir: str) -> tuple[LabelPaths, DataFrame]:
    paths = run_labelling(spark, read_tracks(spark, data_dir), read_anchors(spark, data_dir), run_folder(spark, "label"))
    return paths, spark.read.parquet(paths.row_topics)


def label_genres_by_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic and topic-name genre of every clean row (10-topic EM LDA, 50 iterations, seed 1)."""
    _, labelled = _labelled(spark, data_dir)
    return labelled.select("track_id", "topic", "genre")


def fit_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the 10-topic model; return its full topic-by-term weight matrix."""
    paths, _ = _labelled(spark, data_dir)
    return spark.read.parquet(paths.topic_terms)


def infer_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row's mixture over the ten fitted topics."""
    clean = C.clean_tracks(read_tracks(spark, data_dir))
    root = run_folder(spark, "mixtures")
    corpus = fit_corpus(spark, clean, root)
    model = TP.fit_topics(corpus, TOPICS, MAX_ITER, SEED)
    write_table(TP.infer_mixtures(model, corpus), f"{root}/mixtures")
    mixtures = broadcast_if_small(spark.read.parquet(f"{root}/mixtures"), L.TAG_LIST_LIMIT)
    return tag_documents(clean).join(mixtures, "tokens", "inner").select("track_id", "mixture")


def top_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five heaviest terms of each of the ten topics, as written for later jobs."""
    paths, _ = _labelled(spark, data_dir)
    return read_topics(spark, paths.top_terms)


def sweep_topic_counts(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = SWEEP) -> DataFrame:
    """Five heaviest terms of every topic for models with 3, 5, 8 and 10 topics on one corpus."""
    clean = C.clean_tracks(read_tracks(spark, data_dir))
    root = run_folder(spark, "sweep")
    corpus = fit_corpus(spark, clean, root)
    vocab = spark.read.parquet(f"{root}/vocabulary")
    corpus.docs.persist()
    try:
        for k in ks:
            model = TP.fit_topics(corpus, k, MAX_ITER, SEED)
            top = TP.top_terms(TP.topic_term_matrix(model, corpus.vocabulary, vocab), 5)
            write_table(top.select(F.lit(k).cast("int").alias("k"), "*"), f"{root}/top_terms/k={k}")
    finally:
        corpus.docs.unpersist()
    out = spark.read.parquet(f"{root}/top_terms")
    return out.select(F.col("k").cast("int"), "topic", "rank", "term", "weight")


def topic_agreement(labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """(n_rows, purity, agreement) of topic genres against single external labels.

    purity: share of rows whose label is the most common label of their
    topic; agreement: share whose topic name equals the label.
    """
    single = L.single_labels(labels)
    rows = labelled.where(F.col("topic").isNotNull()).join(single, "track_id", "inner")
    per = rows.groupBy("topic", "label").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("genre") == F.col("label")).alias("_agree")
    )
    best = per.groupBy("topic").agg(F.max("_n").alias("_best"), F.sum("_n").alias("_tot"), F.sum("_agree").alias("_agree"))
    tot = F.sum("_tot").cast("double")
    return best.agg(
        F.coalesce(F.sum("_tot"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.try_divide(F.sum("_best").cast("double"), tot).alias("purity"),
        F.try_divide(F.sum("_agree").cast("double"), tot).alias("agreement"),
    )


def compare_topics_with_external_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purity and name agreement of topic genres against the external labels."""
    _, labelled = _labelled(spark, data_dir)
    return topic_agreement(labelled, read_labels(spark, data_dir))


def topic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far topic labels agree between two fits of the same documents that differ only in their partitioning.

    One row per topic of the first fit: its genre name, the topic of the second
    fit paired with it and that one's name, the rows in it (n_rows), those whose
    second topic is the partner (n_same), those with the same genre name in
    both fits (n_same_genre), and agreement, n_same as a share of n_rows.
    """
    root = run_folder(spark, "stability")
    corpus = fit_corpus(spark, C.clean_tracks(read_tracks(spark, data_dir)), root)
    vocab, anchors = spark.read.parquet(f"{root}/vocabulary"), read_anchors(spark, data_dir)
    corpus.docs.persist()
    try:
        usual = TP.topic_partitions(int(corpus.docs.agg(F.sum("multiplicity")).first()[0] or 0))
        for fit, partitions in (("first", usual), ("second", 2 * usual + 1)):
            model = TP.fit_topics(corpus, TOPICS, MAX_ITER, SEED, partitions=partitions)
            names = L.name_by_anchors(TP.topic_term_matrix(model, corpus.vocabulary, vocab), anchors, "topic")
            write_table(names, f"{root}/{fit}/names")
            names = spark.read.parquet(f"{root}/{fit}/names")
            write_table(TP.label_documents(TP.infer_mixtures(model, corpus), names), f"{root}/{fit}/labels")
        first, second = (spark.read.parquet(f"{root}/{fit}/labels") for fit in ("first", "second"))
        found = TP.topic_agreement_between(first, second, corpus.docs.select("tokens", "multiplicity"), TOPICS)
    finally:
        corpus.docs.unpersist()
    names = [
        spark.read.parquet(f"{root}/{fit}/names").select(F.col("topic").cast("int").alias(topic), F.col("name").alias(genre))
        for fit, topic, genre in (("first", "topic", "genre"), ("second", "matched_topic", "matched_genre"))
    ]
    found = found.join(names[0], "topic", "left").join(names[1], "matched_topic", "left")
    return found.select("topic", "genre", "matched_topic", "matched_genre", "n_rows", "n_same", "n_same_genre", "agreement")
