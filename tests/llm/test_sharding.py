"""Sharding on a ring: bounded loads, gapless slots and little movement, on made-up rows."""

from __future__ import annotations

import random
import zlib

from taglab.llm import sharding

SCHEMA = "doc_id long, text string, shard string, position int"  # shard and position clash with columns in use


def placed(spark, sizes: dict[int, int], shards: int, slack: float) -> dict[int, int]:
    rows = spark.createDataFrame(list(sizes.items()), "id long, bytes long")
    return {r["id"]: r["shard"] for r in sharding.assign_shards(rows, "id", "bytes", shards, slack).collect()}


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rng = random.Random(1)
    texts = ["é" * rng.randint(0, 300) for _ in range(4_000)] + [None, "", "x" * 60_000]
    docs = spark.createDataFrame([(i, t, "?", 0) for i, t in enumerate(texts)], SCHEMA)
    sizes = sharding.document_sizes(docs)
    assert {tuple(r) for r in sizes.collect()} == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    got = sharding.assign_shards(sizes, "doc_id", "size", 8, 0.01).toPandas()
    by = got.groupby("shard").agg(size=("size", "sum"), n=("size", "count"), slots=("slot", "nunique"), last=("slot", "max"))
    assert len(got) == len(texts) and len(by) == 8
    assert (by["slots"] == by["n"]).all() and (by["last"] == by["n"] - 1).all()
    mean = by["size"].mean()
    assert by["size"].max() <= 1.01 * mean + 1 and by["size"].min() >= 0.92 * mean


def test_partitioning_does_not_matter(spark):
    rows = spark.range(3_000).selectExpr("id", "id % 97 + 1 AS bytes")
    one, other = (sharding.assign_shards(r, "id", "bytes", 5, 0.05).toPandas().sort_values("id").values.tolist() for r in (rows.repartition(3), rows.repartition(7)))
    assert one == other


def test_a_new_shard_moves_few_rows(spark):
    sizes = {i: 100 + i % 50 for i in range(6_000)}
    loose, more = placed(spark, sizes, 10, 0.25), placed(spark, sizes, 11, 0.25)
    moved = sum(loose[i] != more[i] for i in sizes) / len(sizes)
    assert 1 / 22 < moved < 0.25
    unbounded, grown = placed(spark, sizes, 10, 10.0), placed(spark, sizes, 11, 10.0)
    assert {grown[i] for i in sizes if unbounded[i] != grown[i]} == {10}


def test_a_repeated_key_is_spread(spark):
    """A third of all rows has one key, another part has none."""
    rows = spark.range(30_000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 <> 1 THEN id END AS key", "10L AS bytes")
    got = sharding.assign_shards(rows, "key", "bytes", 6, 0.02).groupBy("shard").count().toPandas()["count"]
    assert got.sum() == 30_000 and got.max() <= 5_100 and got.min() >= 4_500


def test_odd_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "s", 1), (1, "a", "s", 1), (None, None, None, None), (2, "x" * 100_000, "s", 1)], SCHEMA)
    sharding.write_shards(docs, f"{tmp_path}/shards", 3)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == 4 and set(back.columns) == {"doc_id", "text", "position", "slot", "shard"}
    assert sharding.assign_shards(sharding.document_sizes(docs.limit(0)), "doc_id", "size").count() == 0
