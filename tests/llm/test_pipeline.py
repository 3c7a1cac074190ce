"""The corpus pipeline over rows with NULLs, repeated rows, copies and texts without words."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from taglab.llm.common import written


def test_every_stage_works_on_what_the_last_one_kept(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, docs = docs, written(stage(spark, docs, odd), "test-stage")
        assert docs.columns == columns, name
        assert docs.exceptAll(before).isEmpty(), name  # filters alter and add nothing
        assert 0 < docs.count() <= kept, name
        kept = docs.count()
    mixed = written(corpus_pipeline.mix_sources(spark, docs, odd), "test-stage")
    assert mixed.columns == columns
    assert mixed.join(docs, "doc_id", "left_anti").where("doc_id IS NOT NULL").isEmpty()
    encoded = corpus_pipeline.encode_documents(spark, mixed, odd)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"]
    assert encoded.agg(F.count(F.lit(1)), F.count_if(F.size("ids") != F.col("n_tokens"))).first() == (mixed.count(), 0)


def test_one_of_each_group_of_copies_stays(spark, odd):
    words = " ".join(f"word{i}" for i in range(60))  # made-up texts
    texts = [words, words, words.replace("word59", "other"), "quite another text of six words", None, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, odd).collect()) == [0, 3, 4, 5, 6]
