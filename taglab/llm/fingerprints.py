"""Bottom-k sketches of documents: the k smallest hashes of their five-word shingles.

A sketch stands for the whole set of shingles.  The sketches of two parts merge
into that of their union, and two sketches give estimates of resemblance,
containment and the number of distinct shingles.  All is done with column
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taglab.llm.common import written

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
RANGE_CHARS = 8_000_000  # text in one range of ids
ID_BINS = 65_536
LEAST_ID = -(2**63)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``words`` words, A-Z in lower case; a shorter text is one shingle, an empty one has none."""
    parts = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) > 0, F.sequence(F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, words)))

    return let(parts, windows)


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text))), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity, exact below k shingles; two empty sketches are alike."""
    shared = F.array_intersect(a, b)
    return let(merged(a, b, k), lambda u: F.when(F.size(u) == 0, 1.0).otherwise(F.size(F.array_intersect(shared, u)) / F.size(u)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles, exact below k: the k-th smallest hash tells how dense the hashes lie."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has as well; an empty sketch is contained in any."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def printed(a: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(a, F.hex), " ")


def with_next(docs: DataFrame, range_chars: int = RANGE_CHARS) -> tuple[DataFrame, Window]:
    """doc_id and text in ranges of descending doc_id, each range ending with a copy of the row that follows it.

    The second result is the window in which ``lead`` finds the next document.
    Ids are counted in equal bins (a bounded table), and neighbouring bins join
    into ranges of similar size, so no task sees the whole order.  NULL ids come
    last; equal ids are ordered by a hash of their text.  Bins are found in double
    precision, which keeps their order and holds ids however far apart.  After the last row
    comes the first.
    """
    least, most = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    least, most = max((least or 0) - 1, LEAST_ID), most or 0
    width = (most - least) // ID_BINS + 1
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("key")
    ).withColumn("bin", F.floor((F.col("key").cast("double") - float(least)) / float(width)))
    bins = rows.groupBy("bin").agg(F.sum(F.length("text") + 100).alias("chars"), F.max("key").alias("top"))
    # At most ID_BINS + 1 rows: small enough for one task and for a broadcast.
    place = F.floor(F.sum("chars").over(Window.orderBy("bin")) / range_chars)
    bins = written(bins.select("bin", "top", place.alias("range")), "id-ranges")
    # What follows a range is the top of the range below it, and after the lowest the very first row.
    tops, upwards = bins.groupBy("range").agg(F.max("top").alias("top")), Window.orderBy("range")
    first = F.max("top").over(upwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    follows = tops.select(F.coalesce(F.lag("top").over(upwards), first).alias("key"), "range")
    tails = follows.groupBy("key").agg(F.collect_list("range").alias("after"))
    ranges = F.broadcast(bins.select("bin", "range"))
    spread = (
        rows.join(ranges, "bin")
        .join(F.broadcast(tails), "key", "left")
        .withColumn("copy", F.explode(F.concat(F.array(F.struct(F.lit(False).alias("tail"), "range")), F.coalesce(F.transform("after", lambda r: F.struct(F.lit(True).alias("tail"), r.alias("range"))), F.array()))))
        .select("doc_id", "text", "key", "copy.tail", "copy.range", F.xxhash64("text").alias("tie"))
    )
    return spread, Window.partitionBy("range").orderBy("tail", F.col("key").desc(), "tie")


def fingerprint_edits(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprints of every document and of an edited version that ends with words of the next document.

    The last third of the code points gives way to as many from the start of the
    next document by descending doc_id.  Returns doc_id, n_chars, edited (the
    text), fingerprint, edited_fingerprint, distinct_shingles, and the estimated
    resemblance to the edited text (near_edited) and to the next document
    (near_next).  NULL text counts as empty.
    """
    rows, order = with_next(docs)
    cut = F.floor(F.length("text") / 3).cast("int")
    following = F.coalesce(F.lead("text").over(order), F.lit(""))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("following", F.lit(1), cut))
    return (
        rows.withColumn("following", following)
        .withColumn("edited", edited)
        .withColumn("own", sketch(F.col("text"), k))
        .withColumn("changed", sketch(F.col("edited"), k))
        .withColumn("next", F.lead("own").over(order))
        .where(~F.col("tail"))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            "edited",
            printed(F.col("own")).alias("fingerprint"),
            printed(F.col("changed")).alias("edited_fingerprint"),
            distinct_shingles(F.col("own"), k).alias("distinct_shingles"),
            resemblance(F.col("own"), F.col("changed"), k).alias("near_edited"),
            resemblance(F.col("own"), F.col("next"), k).alias("near_next"),
        )
    )
