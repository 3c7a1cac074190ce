"""Term statistics over tag documents: vocabulary, document frequency, IDF and TF-IDF.

A document is an array of terms (here a track's first five tags).  Terms
are compared exactly as stored.  Everything is an aggregate over exploded
(document, term) pairs; only the vocabulary, capped at ``size`` terms,
is ever small enough to broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taglab.operators.ranking import ordinal
from taglab.session import broadcast_if_small

VOCAB_SIZE = 262_144


def term_frequencies(docs: DataFrame, col: str = "tokens", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document and distinct term in it: (keep..., term, tf)."""
    term = F.col("term")
    return docs.select(*keep, F.col(col), F.explode(F.array_distinct(F.col(col))).alias("term")).select(
        *keep, term, F.size(F.filter(F.col(col), lambda t: t == term)).cast("double").alias("tf")
    )


def build_vocabulary(docs: DataFrame, col: str = "tokens", size: int = VOCAB_SIZE, min_df: int = 1) -> DataFrame:
    """(term_id, term, n, doc_freq): terms ranked by total count, then by term (code-point order).

    Terms in fewer than ``min_df`` documents are left out; at most ``size``
    terms are kept.
    """
    stats = term_frequencies(docs, col).groupBy("term").agg(
        F.sum("tf").cast("bigint").alias("n"), F.count(F.lit(1)).alias("doc_freq")
    )
    stats = stats.where(F.col("doc_freq") >= min_df)
    ranked = ordinal(stats, [], [F.col("n").desc(), F.col("term").asc()], out="term_id")
    ranked = ranked.where(F.col("term_id") < size)
    return ranked.select(F.col("term_id").cast("int"), "term", "n", "doc_freq")


def document_frequencies(docs: DataFrame, col: str = "tokens") -> DataFrame:
    """(term, doc_freq) of every term, without a limit on their number."""
    return term_frequencies(docs, col).groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def inverse_document_frequency(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(term, doc_freq, idf) with idf = ln((N + 1) / (doc_freq + 1)); N counts every document."""
    n_docs = docs.count()
    return vocabulary.select(
        "term",
        "doc_freq",
        F.log((F.lit(float(n_docs)) + 1.0) / (F.col("doc_freq").cast("double") + 1.0)).alias("idf"),
    )


def tfidf(docs: DataFrame, idf: DataFrame, col: str = "tokens", keep: tuple[str, ...] = ("track_id",)) -> DataFrame:
    """(keep..., term, tf, tfidf): raw count times IDF, no normalisation, for the terms of ``idf``."""
    tf = term_frequencies(docs, col, keep)
    return tf.join(idf.select("term", "idf"), "term", "inner").select(
        *keep, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def top_counts(values: DataFrame, col: str, k: int) -> DataFrame:
    """(value, count) of the ``k`` most frequent values, ties by value.

    Counting is an exact aggregate combined map-side; the final top-k is a
    per-partition top-k merged on the driver (TakeOrderedAndProject).
    """
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col(col).asc()).limit(k)


def lookup_terms(ids: DataFrame, vocabulary: DataFrame, ids_col: str = "termIndices", keep: tuple[str, ...] = ()) -> DataFrame:
    """(keep..., rank, term_id, term): term ids of an array column turned into words, in array order."""
    exploded = ids.select(*keep, F.posexplode(ids_col).alias("_pos", "term_id"))
    vocab = broadcast_if_small(vocabulary.select("term_id", "term"), VOCAB_SIZE)
    return exploded.join(vocab, "term_id", "inner").select(
        *keep, (F.col("_pos") + 1).cast("int").alias("rank"), "term_id", "term"
    )


def term_counts(docs: DataFrame, terms: list[str], col: str = "tokens", out: str = "counts") -> DataFrame:
    """Add a sparse count vector of ``col`` over a fixed vocabulary (terms outside it are ignored)."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=col, outputCol=out).transform(docs)
