"""Mix sources to target weights by hash thresholds, without sorting documents.

Each document has a fixed hash position.  Words are summed by source and hash
bucket, and the bucket in which a source reaches its budget is found from the
running sum.  Only that bucket is split again, until it holds one document.
What results is one threshold for each source: documents below it are taken
once more than the others.  Thresholds are nested: a larger budget keeps all
that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from taglab.llm.common import word_count, written

POSITION_BITS = 60
LEVEL_BITS = 10  # 1,024 buckets for each source and level


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words (0 for NULL text) and the hash position of every document."""
    position = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - POSITION_BITS)
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), position.alias("position"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Words wanted from each source.

    ``weights`` repeat over the sources in code-point order, NULL last.  The
    sources share ``budget`` times all words by weight; none gets more than
    ``most`` times its own words, and the excess is shared again by weight.
    With sources ordered by capacity per weight, those that stop at their
    capacity come first, and the others share what is left.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)
    totals = totals.withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    totals = totals.withColumn("capacity", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("capacity") / F.col("weight"), "place")
    before, after, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    totals = totals.withColumn("level", left / F.sum("weight").over(after))
    open_level = F.when(F.col("level") * F.col("weight") < F.col("capacity"), F.struct(F.col("capacity") / F.col("weight"), "place", "level"))
    shared = F.min(open_level).over(everything)["level"]
    target = F.least(F.col("capacity"), F.coalesce(shared * F.col("weight"), F.col("capacity")))
    return totals.select("source", "source_size", target.alias("target"))


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the full copies of every document and the position below which one more is taken."""
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))  # a source without words has none
    state = written(
        targets.withColumn("copies", copies)
        .withColumn("missing", F.coalesce(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)))
        .withColumn("low", F.lit(0).cast("long")),
        "mix-sources",
    )
    for shift in range(POSITION_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        s, t = sizes.alias("s"), state.alias("t")
        width = 1 << (shift + LEVEL_BITS)
        inside = s.join(
            t, F.col("s.source").eqNullSafe(F.col("t.source")) & (F.col("position") >= F.col("low")) & (F.col("position") < F.col("low") + width)
        )
        buckets = inside.groupBy("s.source", F.shiftright("position", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("n"), F.first("missing").alias("missing")
        )
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        crossed = (
            buckets.withColumn("above", running)
            .where(F.col("above") > F.col("missing"))
            .groupBy("source")
            .agg(F.min(F.struct("bucket", "above", "words", "n")).alias("b"))
            .select("source", F.col("b.bucket"), (F.col("b.above") - F.col("b.words")).alias("under"), F.col("b.words"), F.col("b.n"))
        )
        c = crossed.alias("c")
        state = written(
            t.join(c, F.col("t.source").eqNullSafe(F.col("c.source")), "left").select(
                *[F.col(f"t.{x}") for x in ("source", "source_size", "target", "copies")],
                (F.col("t.missing") - F.coalesce("c.under", F.lit(0))).alias("missing"),
                F.coalesce(F.shiftleft("c.bucket", shift), F.col("t.low")).alias("low"),
                F.coalesce("c.words", F.lit(0)).alias("words"),
                F.coalesce("c.n", F.lit(0)).alias("n"),
            ),
            "mix-sources",
        )
        if state.agg(F.max("n")).first()[0] in (None, 0, 1):
            break
    # The last bucket goes in if that brings the source nearer to its target.
    nearer = F.col("missing") * 2 > F.col("words")
    threshold = F.col("low") + F.when(nearer, F.lit(1 << shift)).otherwise(0)
    return state.select("source", "source_size", "target", "copies", threshold.alias("threshold"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each document goes into the mix, and the words that this takes.

    Returns doc_id, source, position, size, source_size, target, copies and
    taken = copies * size, one row for each input row.  NULL text has size 0,
    NULL is a source like any other, and an empty table gives no rows.  Rows
    that repeat both doc_id and text share one position, so they are taken
    alike.  A source without any words has target 0 and takes none.  A run on the same rows takes the same documents.
    """
    sizes = written(sized(docs), "mix-sizes")
    plan = source_thresholds(sizes, source_targets(sizes, weights, budget, most))
    s, p = sizes.alias("s"), plan.alias("p")
    copies = (F.col("copies") + F.when(F.col("position") < F.col("threshold"), 1).otherwise(0)).cast("long")
    return (
        s.join(p, F.col("s.source").eqNullSafe(F.col("p.source")))
        .withColumn("taken_copies", copies)
        .select(
            "doc_id", "s.source", "position", "size", "source_size", "target",
            F.col("taken_copies").alias("copies"), (F.col("taken_copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents of the mix with their own columns, each as often as the mix takes it."""
    sizes = written(sized(docs), "mix-sizes")
    plan = source_thresholds(sizes, source_targets(sizes, weights, budget, most))
    plan = plan.select(F.struct("source", "copies", "threshold").alias("__plan"))
    position = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - POSITION_BITS)
    copies = F.col("__plan.copies") + F.when(position < F.col("__plan.threshold"), 1).otherwise(0)
    return (
        docs.join(plan, docs["source"].eqNullSafe(F.col("__plan.source")))
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*[docs[c] for c in docs.columns])
    )
