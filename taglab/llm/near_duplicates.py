"""Group near-duplicate documents: an exact Jaccard join on five-word shingles.

1. Equal shingle sets become one node.  Each node gives out a prefix of its
   shingles in a fixed global order (frequent ones last, else by hash).  Similar
   sets must meet in a known number of prefix shingles, so nodes that share fewer
   with any other have no partner and are done.
2. The nodes left are clustered by their least common shingles: of these, linked
   nodes always share one.  How common a shingle is gets counted over all nodes.
3. Inside a cluster every set searches for those that reach the required overlap
   T (DivideSkip): the short inverted lists are merged, and what occurs often
   enough there is looked up in the L longest lists by binary search.  Sets that
   are connected already need no search.
4. Clusters beyond ``BLOCK`` nodes are searched in blocks: first all against one
   block, then only those not yet in the main component against the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from taglab.llm.common import WordHashes, as_bytes, lower_words, written
from taglab.llm.graph import components
from taglab.session import shuffles_freed

SHINGLE_WORDS = 5
PERCENT = 75  # linked from this Jaccard similarity on
SAMPLE_TEXTS = 16_000  # texts in which frequent shingles are looked for, about
FREQUENT = 4  # texts of the sample that a frequent shingle is in
FREQUENT_KEPT = 200_000
BLOCK = 4_096  # nodes searched together
PROBES = 1_000_000  # binary searches at once
PROBE_COST = 0.1  # what a binary search costs beside merging an entry of a list; a higher cost makes more lists short
BITS = 26  # size of the filter for texts that are read again: 8 MB
COUNTERS = 1 << 24  # counters for common shingles, one byte each in the finished table
COUNTERS_TOGETHER = 1 << 12
NODES_REMEMBERED = 100_000  # nodes of which a task knows that it has given out their prefix


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run."""
    width = min(SHINGLE_WORDS, len(hashes))
    if not width:
        return hashes
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - width + 1 + i]
        total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0xBF58476D1CE4E5B9))


def least_shared(n: int, percent: int) -> int:
    """What a set of n shares with a partner at least."""
    return -(-n * percent // 100)


def extra(n: int) -> int:
    """Common shingles that two prefixes must hold; longer prefixes tell more but cost more."""
    return 1 + n // 10


def prefix(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles in the global order, in which any partner has at least ``extra`` in common."""
    length = len(shingles) - least_shared(len(shingles), percent) + extra(len(shingles))
    if len(frequent) and len(shingles):
        last = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
        shingles = np.concatenate([shingles[~last], shingles[last]])
    return shingles[:length]


def _sets(texts: pa.Array, hashes: WordHashes) -> list[np.ndarray]:
    return [shingle_set(hashes.of(lower_words(t))) for t in as_bytes(texts)]


def _node(shingles: np.ndarray) -> int:
    """A number for a set of shingles; 63 bits keep different sets apart."""
    return xxh3_64_intdigest(shingles.tobytes()) >> 1


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles found in many texts of a bounded sample.  They only steer the order, so any choice gives the same links."""
    share = max(1, docs.count() // SAMPLE_TEXTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for i in range(0, len(batch), 250):
                sets = _sets(batch["text"].slice(i, 250), hashes)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["shingle"])

    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).select("text").distinct()
    found = sample.mapInArrow(run, "shingle long").groupBy("shingle").count().where(F.col("count") >= FREQUENT)
    rows = found.orderBy(F.desc("count"), "shingle").limit(FREQUENT_KEPT).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def document_nodes(docs: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """doc_id, text_key, node, n_shingles and prefix of every row.

    A task gives out a node's prefix once and leaves it NULL for further copies,
    so that a text with very many copies is no hot key.
    """
    spread = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, given = WordHashes(), set()
        for batch in batches:
            for i in range(0, len(batch), 250):
                part = batch.slice(i, 250)
                sets = _sets(part["text"], hashes)
                nodes, prefixes = [_node(s) for s in sets], []
                for node, s in zip(nodes, sets):
                    prefixes.append(None if node in given else prefix(s, spread.value, percent).view(np.int64))
                    if len(given) >= NODES_REMEMBERED:
                        given.clear()
                    given.add(node)
                columns = [part["doc_id"], part["text_key"], pa.array(nodes, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "node", "n_shingles", "prefix"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    return rows.mapInArrow(run, "doc_id long, text_key long, node long, n_shingles long, prefix array<long>")


def nodes_with_partners(documents: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """node and text_key (of one of its texts) of the nodes that share enough prefix shingles with others."""
    spark = documents.sparkSession
    known = F.broadcast(spark.createDataFrame(pd.DataFrame({"shingle": frequent.view(np.int64)}), "shingle long"))
    prefixes = documents.select("node", F.explode("prefix").alias("shingle"))

    def sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nodes that share a shingle of this partition with another node, once for each such shingle."""
        parts = [(b["shingle"].to_numpy(), b["node"].to_numpy()) for b in batches]
        if not parts:
            return
        shingle, node = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((node, shingle))
        shingle, node = shingle[order], node[order]
        first = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])])
        shingle, node = shingle[first], node[first]
        same = shingle[1:] == shingle[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(node[np.concatenate([[False], same]) | np.concatenate([same, [False]])])], ["node"])

    # Frequent shingles are shared for certain; the others meet by hash, and none of them is a hot key.
    rare = prefixes.join(known, "shingle", "left_anti").repartition("shingle").mapInArrow(sharing, "node long")
    often = prefixes.join(known, "shingle", "left_semi").groupBy("node").agg(F.count("*").alias("often"))
    sizes = documents.where("n_shingles > 0").groupBy("node").agg(F.count("prefix").alias("copies"), F.first("n_shingles").alias("n"), F.min("text_key").alias("text_key"))
    shared = F.coalesce("shared", F.lit(0)) + F.coalesce(F.col("often") / F.col("copies"), F.lit(0.0))
    smallest_partner = F.ceil(F.col("n") * percent / 100)
    return (
        sizes.join(rare.groupBy("node").agg(F.count("*").alias("shared")), "node", "left")
        .join(often, "node", "left")
        .where(shared >= 1 + F.floor(smallest_partner / 10))
        .select("node", "text_key")
    )


def full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and shingles of ``nodes``, from their texts.

    Other texts are passed over by a filter of fixed size; what slips through
    goes in the join with ``nodes``.
    """
    # Spots count from 1, as the bitmap functions do: 32,768 of them to a bucket.
    spot = F.pmod("text_key", F.lit(1 << BITS)) + 1
    rows = nodes.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).collect()
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for r in rows:
        bits[(r["bucket"] - 1) * 4096 : r["bucket"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            at = batch["spot"].to_numpy() - 1
            batch = batch.filter(pa.array((wanted.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            for i in range(0, len(batch), 250):
                sets = _sets(batch["text"].slice(i, 250), hashes)
                lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(map(_node, sets), pa.int64()), lists], ["node", "shingles"])

    texts = docs.select("text", (F.pmod(F.xxhash64("text"), F.lit(1 << BITS)) + 1).alias("spot"))
    sets = texts.mapInArrow(run, "node long, shingles array<long>")
    return sets.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def shingle_levels(sets: DataFrame) -> np.ndarray:
    """How common shingles are in ``sets``: a level (a multiple of the count's logarithm) for each counter.

    A shingle's counter is its hash modulo COUNTERS, so the table has a fixed
    size.  Shingles that share a counter all look as common as the most common
    one of them, which may enlarge clusters but loses no link.  Their counts are
    not added up: with many shingles to a counter, all would look common.
    """

    def level(count: Column) -> Column:
        return F.least(F.lit(255), F.floor(6 * F.log2(1 + count)))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, parts = np.full((COUNTERS // COUNTERS_TOGETHER, COUNTERS_TOGETHER), 6, np.uint8), set()
        for batch in batches:
            levels.ravel()[batch["counter"].to_numpy()] = batch["level"].to_numpy()
            parts.update(np.unique(batch["part"].to_numpy()).tolist())
        for part in parts:
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([levels[part].tobytes()])], ["part", "levels"])

    table = np.full((COUNTERS // COUNTERS_TOGETHER, COUNTERS_TOGETHER), 6, np.uint8)  # the level of a single shingle
    with shuffles_freed(sets.sparkSession):
        shared = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count > 1")
        common = shared.groupBy(F.col("shingle").bitwiseAND(COUNTERS - 1).alias("counter")).agg(F.max("count").alias("count")).select("counter", level(F.col("count")).alias("level"), F.floor(F.col("counter") / COUNTERS_TOGETHER).alias("part"))
        for row in common.repartition("part").mapInArrow(tables, "part long, levels binary").collect():
            table[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return table.ravel()


def least_common(sets: DataFrame, percent: int) -> DataFrame:
    """node and shingle: the least common shingles of each set, so many that linked sets have one in common."""
    levels = sets.sparkSession.sparkContext.broadcast(shingle_levels(sets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(batch["node"].to_pylist(), batch["shingles"]):
                s = shingles.values.to_numpy()
                s = s[np.lexsort((s, levels.value[s & (COUNTERS - 1)]))][: len(s) - least_shared(len(s), percent) + 1]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(s), node)), pa.array(s)], ["node", "shingle"])

    return sets.select("node", "shingles").mapInArrow(run, "node long, shingle long")


def search_overlaps(flat: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The component (smallest position) of each set, linking those with a Jaccard similarity of ``percent`` or more.

    ``flat`` holds the shingles of all sets, one set after the other.
    """
    n, root = len(sizes), np.arange(len(sizes))
    order = np.argsort(flat, kind="stable")
    flat = flat[order]
    new = np.concatenate([np.ones(min(1, len(flat)), bool), flat[1:] != flat[:-1]])
    del flat
    lists = np.cumsum(new, dtype=np.int32) - np.int32(1)  # the inverted list of each posting
    starts = np.append(np.flatnonzero(new), len(new))
    frequency = np.diff(starts)
    term = np.empty(len(order), np.int32)
    term[order] = lists
    postings = np.repeat(np.arange(n, dtype=np.int32), sizes)[order]
    del order, new
    keys = lists * np.int64(n) + postings  # sorted: by list, then by set
    del lists
    ends = np.cumsum(sizes)
    for q in range(n):
        mine = term[ends[q] - sizes[q] : ends[q]]
        mine = mine[frequency[mine] > 1]
        need = least_shared(int(sizes[q]), percent)
        if not need or len(mine) < need:
            continue
        mine = mine[np.argsort(frequency[mine], kind="stable")]
        # DivideSkip's rule for the number of long lists.
        long = min(need - 1, int(need / (PROBE_COST * np.log2(frequency[mine[-1]]) + 1)))
        short, probed = mine[: len(mine) - long], np.sort(mine[len(mine) - long :])
        counts = np.bincount(np.concatenate([postings[starts[t] : starts[t + 1]] for t in short]), minlength=n)
        # Sizes s and t are similar from an overlap of percent / (100 + percent) * (s + t) on.
        found = np.flatnonzero(((100 + percent) * (counts + long) >= percent * (sizes[q] + sizes)) & (counts >= need - long) & (root != root[q]))
        found = found[np.argsort(-counts[found], kind="stable")]
        step, most = 16, max(1, PROBES // max(long, 1))
        while len(found):
            some, found, step = np.sort(found[:step]), found[step:], min(step * 2, most)
            probes = (probed[:, None] * np.int64(n) + some).ravel()
            hits = (keys[np.minimum(np.searchsorted(keys, probes), len(keys) - 1)] == probes).reshape(len(probed), len(some)).sum(0)
            overlap = counts[some] + hits
            linked = some[100 * overlap >= percent * (sizes[q] + sizes[some] - overlap)]
            if len(linked):
                joined = np.unique(np.append(root[linked], root[q]))
                root[np.isin(root, joined)] = joined[0]
                found = found[root[found] != root[q]]
    return root


def link_groups(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets within each ``task`` of members (task, node, shingles)."""

    def run(group: pa.Table) -> pa.Table:
        nodes, at = np.unique(group["node"].to_numpy(), return_index=True)
        lists = group["shingles"].take(pa.array(at)).combine_chunks()
        flat, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        del group, lists
        root = search_overlaps(flat, sizes, percent)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": nodes[linked], "b": nodes[root[linked]]})

    return members.select("task", "node", "shingles").groupBy("task").applyInArrow(run, "a long, b long")


def similar_sets(sets: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between the nodes of ``sets`` that connect all similar ones."""
    prefixes = least_common(sets, percent)
    lowest = prefixes.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    clusters = components(prefixes.join(lowest, "shingle").select(F.col("node").alias("a"), F.col("low").alias("b")))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    total = max(1, clusters.count() // (block // 4))
    blocks = F.ceil(F.col("size") / block)
    placed = written(
        clusters.join(sizes, "component").select(
            "node", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block")
        ).join(sets.select("node", "shingles"), "node"),
        "similar-candidates",
    )
    # Small clusters share tasks; a large one has a task for each block, and all of them also get its first block.
    small = placed.where("blocks = 1").withColumn("task", F.concat(F.lit("s"), F.pmod(F.xxhash64("component"), F.lit(total))))
    large = placed.where("blocks > 1")
    everywhere = F.when(F.col("block") == 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = large.withColumn("with_block", F.explode(everywhere)).withColumn("task", F.concat_ws("-", "component", "with_block"))
    members = small.select("task", "node", "shingles").union(first.select("task", "node", "shingles"))
    links = written(link_groups(members, percent), "similar-links")
    if not large.limit(1).count():
        return links
    # Two members of the main component need no comparison; every other node meets all blocks.
    groups = components(links).withColumnRenamed("component", "root")
    state = written(large.select("node", "component", "blocks", "block").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "similar-state")
    main = state.groupBy("component", "root").agg(F.count("*").alias("n")).groupBy("component").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    rest = state.join(main, "component").where("root != main").select("node", "component", "blocks")
    left = rest.groupBy("component").agg(F.ceil(F.count("*") / block).alias("parts"))
    rest = rest.join(left, "component").withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")))
    asking = rest.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select("node", "component", "part", "block")
    asked = state.join(left, "component").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select("node", "component", "part", "block")
    second = asking.union(asked).withColumn("task", F.concat_ws("-", "component", "part", "block")).join(large.select("node", "shingles"), "node")
    return links.union(written(link_groups(second, percent), "similar-links"))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of docs (doc_id, text).

    Two texts are linked when 100 * common shingles >= percent * shingles of
    either.  component_id is the smallest doc_id that can be reached by links.
    NULL, empty and blank texts have no shingles and stand alone.  Rows without
    doc_id link like others, and their component may have no id (NULL).
    """
    frequent = frequent_shingles(docs)
    documents = written(document_nodes(docs, frequent, percent), "document-nodes")
    nodes = written(nodes_with_partners(documents, frequent, percent), "partner-nodes")
    sets = written(full_sets(docs, nodes), "partner-sets")
    groups = components(similar_sets(sets, percent))
    rows = documents.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn("root", F.coalesce("component", "node"))
    first = rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of docs, with all their columns, that come first by doc_id in their group of near-duplicates.

    Of rows with one doc_id, one stays.  Rows without doc_id all stay.
    """
    groups = written(near_duplicate_groups(docs, percent), "near-duplicates")
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped_id"))
    kept = docs.join(others, F.col("doc_id") == F.col("dropped_id"), "left_anti")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated_id"))
    if not repeated.limit(1).count():
        return kept
    same = F.col("doc_id") == F.col("repeated_id")
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))
