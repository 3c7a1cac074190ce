"""Distributed ranks and exact quantiles.

Both avoid a window over one whole group: rows are range-partitioned (or
bucketed by approximate quantiles) so every task handles a slice, and
only per-slice counts, a table of at most groups x slices rows, are
combined into offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taglab.session import broadcast_if_small, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def ordinal(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    out: str = "idx",
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the zero-based position of each row within its group under ``order_cols``.

    Rows are range-partitioned on (group, order) and numbered inside each
    slice; each slice's starting offset within its group comes from a
    small per-slice count table.  Ties in ``order_cols`` get distinct,
    arbitrary positions, so callers order by a unique key.  Group values
    must not be NULL.
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_cols)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    ranged = ranged.withColumn("_slice", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_slice"), _LOCAL_BITS)
    )
    per_slice = ranged.groupBy(*group_cols, "_slice").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    offsets = broadcast_if_small(offsets.select(*group_cols, "_slice", "_offset", "_first"))
    joined = ranged.join(offsets, [*group_cols, "_slice"], "inner")
    return joined.withColumn(out, F.col("_offset") + F.col("_local") - F.col("_first")).drop(
        "_mid", "_slice", "_local", "_offset", "_first"
    )


def running_sums(counts: DataFrame, keys: Sequence[str], value: str, sums: Sequence[str], slices: int = 64) -> DataFrame:
    """Add ``<s>_run`` and ``<s>_total`` for each column s of ``sums``: its sum up to the row's value, and in the whole group.

    ``counts`` has one row per ``keys`` group and distinct value, and should be
    cheap to read twice.  Values are split into ``slices`` ranges by approximate
    quantiles; sums run inside each range in parallel and are shifted by those
    of the ranges below.
    """
    fractions = [i / slices for i in range(1, slices)]
    bounds = counts.groupBy(*keys).agg(
        F.percentile_approx(value, fractions, 10000).alias("_bounds"),
    )
    bounds = broadcast_if_small(bounds)
    sliced = counts.join(bounds, list(keys), "inner").withColumn(
        "_slice", F.size(F.filter("_bounds", lambda b: b < F.col(value)))
    ).drop("_bounds")
    totals = sliced.groupBy(*keys, "_slice").agg(*[F.sum(s).alias(s) for s in sums])
    below = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    totals = totals.select(
        *keys,
        "_slice",
        *[F.coalesce(F.sum(s).over(below), F.lit(0)).alias(f"{s}_below") for s in sums],
        *[F.sum(s).over(whole).alias(f"{s}_total") for s in sums],
    )
    totals = broadcast_if_small(totals)
    running = Window.partitionBy(*keys, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    inside = sliced.withColumns({f"{s}_run": F.sum(s).over(running) for s in sums}).join(totals, [*keys, "_slice"], "inner")
    shifted = inside.withColumns({f"{s}_run": F.col(f"{s}_run") + F.col(f"{s}_below") for s in sums})
    return shifted.drop("_slice", *[f"{s}_below" for s in sums])


def exact_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    slices: int = 64,
) -> DataFrame:
    """Exact lower quantiles of ``value`` per ``keys`` group.

    For each q, the result is the smallest value v with at least q * n
    values at or below v (NULLs are skipped, NaN is the largest value).  Copies of a
    value are counted map-side first, then summed up in ``slices`` ranges
    (``running_sums``).
    """
    vals = long.where(F.col(value).isNotNull())
    # Written once: bounds, totals and running counts all start from here.
    counts = materialize(vals.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")))
    cum = running_sums(counts, keys, value, ["_cnt"], slices)
    aggs = [
        F.min(F.when(F.col("_cnt_run") >= F.lit(float(q)) * F.col("_cnt_total"), F.col(value))).alias(name)
        for q, name in zip(quantiles, names)
    ]
    return cum.groupBy(*keys).agg(*aggs)
