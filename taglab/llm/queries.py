"""Each operator on the tables of a data folder, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taglab.llm import (
    bpe,
    chat,
    divergence,
    embeddings,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    sharding,
    suffix_tree,
    toxicity,
)

TOXIC_FROM = 0.4  # probability from which a document counts as toxic
CATEGORIES = ["junk", "toxic"]  # in the order of the chain


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known labels as 0/1 categories, junk being text of low quality."""
    return table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a suffix tree learned from six sevenths of them."""
    scored = suffix_tree.score_texts(table(spark, data_dir, "documents"), language.id_remainder(7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document goes into a mix of sources weighted 3, 1, 2 in turn."""
    return mixing.mix_sources(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each category, and whether the document is toxic."""
    docs = table(spark, data_dir, "documents")
    models = toxicity.fit_chain(docs, category_labels(spark, data_dir), CATEGORIES)
    scored = toxicity.score_categories(docs, models, ["junk_probability", "toxic_probability"])
    return scored.withColumn("toxic", F.col("toxic_probability") >= TOXIC_FROM)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of its edited version, with their likeness."""
    found = fingerprints.fingerprint_edits(table(spark, data_dir, "documents"))
    digest = F.sha2(F.col("edited"), 256).alias("edited_sha256")
    return found.select("doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9."""
    return embeddings.link_vectors(table(spark, data_dir, "embeddings"), 0.9)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those whose id hash leaves no remainder of 2 by 4."""
    docs, remainder = table(spark, data_dir, "documents"), language.id_remainder(4)
    found = language.identify_languages(docs, language.language_prototypes(docs.where(remainder != 2)))
    return found.select("doc_id", (remainder == 2).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    path = bpe.vocabulary_path()
    found = bpe.decode(bpe.encode(table(spark, data_dir, "documents"), path), path)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def speaker_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a chat example for each of its speakers."""
    return chat.rotate_perspectives(table(spark, data_dir, "conversations"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source differs in its words from the others of its language, and which words tell it apart."""
    return divergence.audit_sources(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, all shards holding nearly the same number of bytes."""
    sizes = sharding.document_sizes(table(spark, data_dir, "documents"))
    return sharding.assign_shards(sizes, "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
