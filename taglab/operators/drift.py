"""How far two sets of rows differ in the distribution of their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taglab.operators.profile import to_long
from taglab.operators.ranking import running_sums
from taglab.session import materialize

SIDES = ["n_a", "n_b"]


def _counted(long: DataFrame) -> DataFrame:
    """(column, value, n_a, n_b): how often each value occurs among the rows of either side."""
    return long.groupBy("column", "value").agg(F.count_if(~F.col("_in_b")).alias("n_a"), F.count_if("_in_b").alias("n_b"))


def _named(column: str, values: Column) -> Column:
    return F.transform(values, lambda x: F.struct(F.lit(column).alias("column"), x.alias("value")))


def _gap(a: str, b: str) -> Column:
    """Difference of two shares; NULL if a side has no values."""
    return F.abs(F.try_divide(F.col(a), F.col("n_a_total")) - F.try_divide(F.col(b), F.col("n_b_total")))


def distances(a: DataFrame, b: DataFrame, numbers: Sequence[str], categories: Sequence[str], lists: Sequence[str] = ()) -> DataFrame:
    """(column, n_a, n_b, distance) for every given column: 0 for equal distributions, 1 for ones that share nothing.

    For ``numbers`` it is the largest difference between the shares of values up
    to some number (Kolmogorov-Smirnov), for ``categories`` and the elements of
    ``lists`` half the sum of all differences between the shares of a value
    (total variation).  NULL and NaN are left out; the distance is NULL where a
    side has no values.  Rows are first reduced to counts of distinct values.
    """
    both = a.withColumn("_in_b", F.lit(False)).unionByName(b.withColumn("_in_b", F.lit(True)))
    long = to_long(both, numbers, ["_in_b"]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    running = running_sums(materialize(_counted(long)), ["column"], "value", SIDES)
    total = [F.max(f"{s}_total").alias(s) for s in SIDES]
    found = running.groupBy("column").agg(*total, F.max(_gap("n_a_run", "n_b_run")).alias("distance"))

    texts = [_named(c, F.array(c)) for c in categories] + [_named(c, F.coalesce(c, F.array().cast("array<string>"))) for c in lists]
    if texts:
        counts = materialize(_counted(both.select("_in_b", F.inline(F.concat(*texts))).where(F.col("value").isNotNull())))
        totals = counts.groupBy("column").agg(*[F.sum(s).alias(f"{s}_total") for s in SIDES])
        shares = counts.join(F.broadcast(totals), "column")  # a row for each column
        found = found.unionByName(shares.groupBy("column").agg(*total, (F.sum(_gap(*SIDES)) / 2).alias("distance")))
    names = a.sparkSession.createDataFrame([(c,) for c in [*numbers, *categories, *lists]], "column string")
    distance = F.when(F.col("distance").isNotNull(), F.least("distance", F.lit(1.0)))  # rounding may exceed 1
    return names.join(found, "column", "left").select("column", *[F.coalesce(s, F.lit(0)).alias(s) for s in SIDES], distance.alias("distance"))
