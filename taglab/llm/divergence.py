"""Audit how far the sources of a language differ in their words.

Term counts are gathered for each group (the texts of one source in one
language).  For every unordered pair of groups, a task merges both groups' sorted
arrays of (term id, count): a galloping search finds the terms that both have,
and prices those, the terms of one side and the absent ones.  One price serves
both directions.

Two things keep tasks small at any size: term ids are cut into blocks, so a task
gets only a slice of each array, and the slices of a few groups travel together,
so a slice isn't sent once for every other group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taglab.llm.common import as_bytes, written

LEAST_DOCUMENTS = 30  # documents of a language that a kept term is in
SMOOTHING = 5  # added to every count
SCALE = 1_000_000_000  # shares are whole parts of this
TOP_TERMS = 50
BLOCK_TERMS = 50_000  # term ids in a block, about
GROUPS_TOGETHER = 16  # groups whose slices travel together
COUNTED_TOGETHER = 200_000  # distinct terms that a task counts before it passes them on

# Terms are runs of ASCII letters and anything beyond ASCII; this maps A-Z to a-z and the rest to spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, docs (that hold it) and n (occurrences); an empty term stands for the group itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (texts, occurrences) in found.items():
                terms = pa.array(texts.keys(), pa.binary()).cast(pa.string())
                n = pa.array((occurrences[t] for t in texts), pa.int64(), size=len(texts))
                same = [pa.repeat(pa.scalar(value, pa.string()), len(texts)) for value in (lang, source)]
                yield pa.RecordBatch.from_arrays([*same, terms, pa.array(texts.values(), pa.int64()), n], ["lang", "source", "term", "docs", "n"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), as_bytes(batch["text"])):
                texts, occurrences = found.setdefault((lang, source), (Counter(), Counter()))
                terms = Counter(text.translate(TERM_BYTES).split())
                texts.update(terms.keys())
                texts[b""] += 1
                occurrences.update(terms)
            if sum(len(texts) for texts, _ in found.values()) > COUNTED_TOGETHER:
                yield from counted()
        yield from counted()

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = rows.mapInArrow(run, "lang string, source string, term string, docs long, n long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def kept_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """lang, term, its occurrences there (lang_n), those of all kept terms (lang_total), their number (vocabulary), block and id."""
    terms = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    terms = written(terms.where(F.col("docs") >= least_documents).drop("docs"), "kept-terms")
    sizes = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("vocabulary"))
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("vocabulary") / BLOCK_TERMS)).cast("int")
    numbered = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term"))
    return terms.join(sizes, "lang").withColumn("block", block).withColumn("id", numbered)


def share(n: str, total: str, vocabulary: str) -> Column:
    """A term's smoothed share in parts of SCALE, from 1 up, in exact arithmetic."""
    return F.expr(f"1 + ({SCALE}BD * ({n} + {SMOOTHING})) div ({total} + {SMOOTHING} * {vocabulary})")


def shares(n: np.ndarray | int, total: int, vocabulary: int) -> np.ndarray:
    """``share`` of many counts: a long division by three digits at a time stays within 64 bits."""
    over = np.int64(total + SMOOTHING * vocabulary)
    parts, left = np.divmod(np.asarray(n, np.int64) + SMOOTHING, over)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, over)
        parts = parts * 1000 + digits
    return parts + 1


def price_pair(a: pd.Series, b: pd.Series) -> int:
    """What the terms that either group has in this block add to their difference, beyond that of as many absent terms."""
    absent_a, absent_b = shares(0, a.total, a.vocabulary), shares(0, b.total, b.vocabulary)
    absent = abs(absent_a - absent_b)
    share_a, share_b = shares(a.counts, a.total, a.vocabulary), shares(b.counts, b.total, b.vocabulary)
    if len(a.ids) > len(b.ids):
        a, b, share_a, share_b, absent_a, absent_b = b, a, share_b, share_a, absent_b, absent_a
    at = np.searchsorted(b.ids, a.ids)
    both = np.zeros(len(a.ids), bool)
    inside = at < len(b.ids)
    both[inside] = b.ids[at[inside]] == a.ids[inside]
    only_b = np.ones(len(b.ids), bool)
    only_b[at[both]] = False
    priced = np.abs(share_a[both] - share_b[at[both]]).sum() + np.abs(share_a[~both] - absent_b).sum() + np.abs(share_b[only_b] - absent_a).sum()
    return int(priced - absent * (len(a.ids) + only_b.sum()))


def source_differences(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value, the sum of their terms' differences in share.

    ``groups`` has lang, source, total and vocabulary; ``kept`` has lang, source, block, id and n.
    """
    arrays = kept.groupBy("lang", "source", "block").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("terms"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    packs = F.max("pack").over(Window.partitionBy("lang"))
    blocks = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("vocabulary") / BLOCK_TERMS).cast("int"), F.lit(1)) - 1)
    placed = groups.withColumn("pack", F.floor(number / GROUPS_TOGETHER).cast("int")).withColumn("packs", packs)
    slices = placed.withColumn("block", F.explode(blocks)).join(arrays, ["lang", "source", "block"], "left")
    slices = written(
        slices.select(
            "lang", "source", "total", "vocabulary", "block", "pack", "packs",
            F.coalesce(F.col("terms.id"), F.array().cast("array<int>")).alias("ids"),
            F.coalesce(F.col("terms.n"), F.array().cast("array<bigint>")).alias("counts"),
        ),
        "term-slices",
    )
    first = slices.withColumnRenamed("pack", "a").withColumn("b", F.explode(F.sequence("a", "packs")))
    second = slices.withColumnRenamed("pack", "b").withColumn("a", F.explode(F.sequence(F.lit(0), "b")))
    keys = ["lang", "block", "a", "b"]

    def price(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        lang, block, one, other = key
        rows = []
        for a in left.itertuples():
            for b in right.itertuples():
                if one == other and a.source >= b.source:
                    continue
                value = price_pair(a, b) if a.vocabulary else 0
                if a.vocabulary and block == 0:  # all terms as if absent, once for the whole pair
                    value += a.vocabulary * int(abs(shares(0, a.total, a.vocabulary) - shares(0, b.total, b.vocabulary)))
                rows += [(lang, a.source, b.source, value), (lang, b.source, a.source, value)]
        return pd.DataFrame(rows, columns=["lang", "source", "item", "value"])

    priced = first.groupBy(*keys).cogroup(second.groupBy(*keys)).applyInPandas(price, "lang string, source string, item string, value long")
    return priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source differs from the others of its language: lang, source, part, item, value, rank.

    Part ``pair`` ranks all other sources by the sum of differences in share over
    all kept terms, the most different first.  Part ``term`` ranks the terms that
    the source uses more than its language does, up to ``top_terms``.  A term is
    kept when ``least_documents`` rows of its language have it.  Ties go by item.

    NULL counts as empty text in each column, also as a language or source.
    Sources without kept terms take part; repeated rows count each time; other
    columns are ignored; an empty table gives no rows.
    """
    counts = written(term_counts(docs), "term-counts")
    terms = written(kept_terms(counts, least_documents), "numbered-terms")
    kept = written(counts.drop("docs").join(terms, ["lang", "term"]), "group-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0)
    groups = written(groups, "term-groups")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_differences(groups, kept).withColumn("rank", F.row_number().over(ranked))
    above = share("n", "total", "vocabulary") - share("lang_n", "lang_total", "vocabulary")
    telling = kept.join(groups.select("lang", "source", "total"), ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), above.alias("value"))
    top = telling.where("value > 0").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    columns = ["item", "value", "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns).union(top.select("lang", "source", F.lit("term").alias("part"), *columns))
