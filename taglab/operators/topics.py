"""Topic models over tag documents with ``pyspark.ml``'s LDA.

Tags are artist-level, so the leading-tag documents of millions of rows
collapse to about one distinct document per artist.  Counts and TF-IDF
vectors are worked out once per distinct document, with its number of
rows; the model is fitted on all rows.  Mixtures are inferred once per
distinct document and joined back to rows, so identical rows get
identical mixtures.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel, DistributedLDAModel, LocalLDAModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taglab.functions import argmax
from taglab.operators.terms import VOCAB_SIZE, term_counts
from taglab.session import broadcast_if_small, checkpoint_root

TOPIC_ROW_LIMIT = 10_000

# Distinct documents per partition of the EM graph: enough work per task
# that 50 iterations are not dominated by task start-up.
DOCS_PER_PARTITION = 20_000


@dataclass
class Corpus:
    """Distinct documents with their row count and count and TF-IDF vectors, plus the vocabulary."""

    docs: DataFrame
    vocabulary: list[str]


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """Terms in term_id order; the vocabulary is capped at ``VOCAB_SIZE`` terms."""
    rows = vocabulary.where(F.col("term_id") < VOCAB_SIZE).orderBy("term_id").select("term").collect()
    return [r["term"] for r in rows]


def idf_vector(idf: DataFrame, terms: list[str]):
    """IDF weights as a dense vector in vocabulary order."""
    weights = {r["term"]: r["idf"] for r in idf.select("term", "idf").collect()}
    return Vectors.dense([float(weights.get(t, 0.0)) for t in terms])


def build_corpus(docs: DataFrame, vocabulary: DataFrame, idf: DataFrame, col: str = "tokens") -> Corpus:
    """Distinct documents of ``docs[col]`` with ``multiplicity``, ``counts`` and ``tfidf`` vectors."""
    terms = vocabulary_list(vocabulary)
    distinct = docs.groupBy(col).agg(F.count(F.lit(1)).cast("double").alias("multiplicity"))
    counts = term_counts(distinct, terms, col, "counts")
    scaled = ElementwiseProduct(scalingVec=idf_vector(idf, terms), inputCol="counts", outputCol="tfidf").transform(counts)
    return Corpus(scaled, terms)


def topic_partitions(n_docs: int) -> int:
    return max(1, -(-n_docs // DOCS_PER_PARTITION))


def fit_topics(
    corpus: Corpus, k: int = 10, max_iter: int = 50, seed: int = 1, optimizer: str = "em", partitions: int | None = None
) -> LDAModel:
    """LDA on the TF-IDF vectors of all documents, repeated ones included (EM checkpoints its graph every 10 iterations).

    The topics found depend on the seed and on how the documents lie in
    ``partitions``, whose number follows their count unless given.
    """
    spark = corpus.docs.sparkSession
    checkpoint_root(spark)
    n_docs = int(corpus.docs.agg(F.sum("multiplicity")).first()[0] or 0)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("multiplicity").cast("int")))
    train = corpus.docs.select("tfidf", copies).select("tfidf").repartition(partitions or topic_partitions(n_docs))
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer=optimizer, featuresCol="tfidf", checkpointInterval=10)
    model = lda.fit(train)
    model.setFeaturesCol("tfidf")
    return model


def load_topic_model(path: str) -> LDAModel:
    """Load a saved topic model, distributed (EM) or local (online)."""
    try:
        model = DistributedLDAModel.load(path)
    except Exception:
        model = LocalLDAModel.load(path)
    model.setFeaturesCol("tfidf")
    return model


def infer_mixtures(model: LDAModel, corpus: Corpus, col: str = "tokens") -> DataFrame:
    """(tokens, mixture) per distinct document; all zeros when no term is in the vocabulary."""
    scored = model.setTopicDistributionCol("_dist").transform(corpus.docs.select(col, "tfidf"))
    return scored.select(col, vector_to_array("_dist").alias("mixture"))


def topic_term_matrix(model: LDAModel, terms: list[str], vocabulary: DataFrame) -> DataFrame:
    """(topic, term, weight): every term's share of every topic (rows sum to 1 per topic)."""
    described = model.describeTopics(maxTermsPerTopic=len(terms))
    exploded = described.select(
        F.col("topic").cast("int").alias("topic"),
        F.inline(F.arrays_zip(F.col("termIndices").alias("term_id"), F.col("termWeights").alias("weight"))),
    )
    vocab = broadcast_if_small(vocabulary.select("term_id", "term"), VOCAB_SIZE)
    return exploded.join(vocab, "term_id", "inner").select("topic", "term", F.col("weight").cast("double"))


def top_terms(topic_terms: DataFrame, n: int = 5) -> DataFrame:
    """(topic, rank, term, weight): each topic's ``n`` heaviest terms, ties by term.

    The window covers one topic's row of the term matrix, bounded by the
    vocabulary size.
    """
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term").asc())
    ranked = topic_terms.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("topic", "rank", "term", "weight")


def dominant_topic(mixture: str = "mixture"):
    """Zero-based heaviest topic, first on ties; NULL for an all-zero or empty mixture."""
    top = F.array_max(F.col(mixture))
    return F.when(top > 0, argmax(mixture))


def label_documents(mixtures: DataFrame, names: DataFrame, col: str = "tokens") -> DataFrame:
    """(tokens, mixture, topic, genre) with the topic's name as genre."""
    names = broadcast_if_small(names.select(F.col("topic").cast("int").alias("topic"), F.col("name").alias("genre")), TOPIC_ROW_LIMIT)
    with_topic = mixtures.withColumn("topic", dominant_topic("mixture"))
    return with_topic.join(names, "topic", "left")


def pair_topics(shared: Sequence[Sequence[int]]) -> list[int]:
    """The one-to-one pairing of topics that keeps most rows together: for each topic of the first fit, its partner.

    ``shared[a][b]`` counts the rows with topic a in the first and b in the
    second fit.  Partners are chosen topic by topic; of all ways to use up the
    same set of partners only the best goes on, so k topics take 2^k * k steps.
    """
    best: dict[int, tuple[int, list[int]]] = {0: (0, [])}  # used partners as bits -> rows kept together, partners
    for row in shared:
        after: dict[int, tuple[int, list[int]]] = {}
        for used, (total, partners) in best.items():
            for b, n in enumerate(row):
                if not used >> b & 1 and after.get(used | 1 << b, (-1,))[0] < total + n:
                    after[used | 1 << b] = total + n, [*partners, b]
        best = after
    return max(best.values())[1]


def topic_agreement_between(first: DataFrame, second: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """How far two fits label the same rows alike, one row for each topic of the first.

    ``first`` and ``second`` hold (tokens, topic, genre) per distinct document,
    ``rows`` its ``multiplicity``.  See ``plans.topics.topic_stability`` for the
    columns.
    """
    spark = rows.sparkSession
    other = second.select("tokens", F.col("topic").alias("_topic"), F.col("genre").alias("_genre"))
    both = first.join(other, "tokens").join(rows, "tokens").where("topic IS NOT NULL AND _topic IS NOT NULL")
    counts = both.groupBy("topic", "_topic").agg(
        F.sum("multiplicity").cast("bigint").alias("n"), F.sum(F.when(F.col("genre") == F.col("_genre"), F.col("multiplicity")).otherwise(0)).cast("bigint").alias("same")
    )
    shared, same_genre = [[0] * k for _ in range(k)], [0] * k
    for r in counts.collect():  # at most k * k rows
        shared[r["topic"]][r["_topic"]] = r["n"]
        same_genre[r["topic"]] += r["same"]
    table = [(a, b, sum(shared[a]), shared[a][b], same_genre[a]) for a, b in enumerate(pair_topics(shared))]
    found = spark.createDataFrame(table, "topic int, matched_topic int, n_rows bigint, n_same bigint, n_same_genre bigint")
    return found.withColumn("agreement", F.try_divide(F.col("n_same").cast("double"), F.col("n_rows").cast("double")))
