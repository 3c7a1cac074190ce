"""Prepare a training corpus: drop what should not be learned, balance the sources and encode the rest.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
it as Parquet and gives it to the next stage.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taglab.llm import bpe, language, mixing, near_duplicates, queries, toxicity
from taglab.llm.common import written

LEAST_LANGUAGE_SCORE = 0.02  # below this a text resembles no language


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    models = toxicity.fit_chain(docs, queries.category_labels(spark, data_dir), queries.CATEGORIES)
    return toxicity.without_category(docs, models, queries.CATEGORIES.index("toxic"), queries.TOXIC_FROM)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones have."""
    return language.in_known_language(docs, language.language_prototypes(docs), LEAST_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target mix takes them."""
    return mixing.mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, n_tokens and the token ids of every document."""
    encoded = bpe.encode(docs, bpe.vocabulary_path())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
