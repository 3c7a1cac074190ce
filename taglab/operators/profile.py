"""Profiling: missing values, empty arrays, sentinels, zero shares and summary statistics.

Every profile is one aggregate pass producing a single wide row, turned
into a long table of at most a few dozen rows.  Spark computes partial
aggregates per task, so only one row per task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taglab.functions import is_missing
from taglab.operators.ranking import exact_quantiles


def _dtype(df: DataFrame, col: str) -> T.DataType:
    return df.schema[col].dataType


def wide_to_long(wide: DataFrame, cols: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn one wide row with ``{field}__{col}`` columns into one row per column (``inline``, no shuffle)."""
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            *[F.col(f"{name}__{c}").alias(name) for name in fields],
        )
        for c in cols
    ]
    out = wide.select(F.inline(F.array(*structs)))
    return out.select("column", *[F.col(n).cast(t).alias(n) for n, t in fields.items()])


def missing_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, n_missing, n_rows): values counted missing by ``is_missing``, over all rows."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(is_missing(c, _dtype(df, c))).alias(f"n_missing__{c}") for c in cols]
    wide = df.agg(*aggs)
    wide = wide.select("*", *[F.col("n_rows").alias(f"n_rows__{c}") for c in cols])
    return wide_to_long(wide, cols, {"n_missing": "bigint", "n_rows": "bigint"})


def empty_array_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, n_missing, n_rows): rows whose array is NULL or has no elements."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [
        F.count_if(F.coalesce(F.size(F.col(c)) > 0, F.lit(False))).alias(f"n_present__{c}") for c in cols
    ]
    wide = df.agg(*aggs)
    wide = wide.select(
        *[(F.col("n_rows") - F.col(f"n_present__{c}")).alias(f"n_missing__{c}") for c in cols],
        *[F.col("n_rows").alias(f"n_rows__{c}") for c in cols],
    )
    return wide_to_long(wide, cols, {"n_missing": "bigint", "n_rows": "bigint"})


def track_profile(df: DataFrame, scalars: Sequence[str], arrays: Sequence[str], sentinel: str, bound: float = 0) -> dict[str, DataFrame]:
    """Missing values, empty arrays and sentinel values in one scan of ``df``.

    Returns three small tables: ``missing`` and ``empty`` as
    (column, n_missing, n_rows) and ``sentinel`` as (n_rows, n_missing_<col>).
    The single aggregate row is brought to the driver and the tables are
    built from it, so the input is read once.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(is_missing(c, _dtype(df, c))).alias(f"m__{c}") for c in scalars]
    aggs += [F.count_if(F.coalesce(F.size(F.col(c)) > 0, F.lit(False))).alias(f"p__{c}") for c in arrays]
    aggs.append(F.count_if(~F.coalesce(F.col(sentinel) > F.lit(bound), F.lit(False))).alias("s"))
    row = df.agg(*aggs).first()
    spark = df.sparkSession
    n = row["n_rows"]
    schema = "column string, n_missing bigint, n_rows bigint"
    return {
        "missing": spark.createDataFrame([(c, row[f"m__{c}"], n) for c in scalars], schema),
        "empty": spark.createDataFrame([(c, n - row[f"p__{c}"], n) for c in arrays], schema),
        "sentinel": spark.createDataFrame([(n, row["s"])], f"n_rows bigint, n_missing_{sentinel} bigint"),
    }


def sentinel_profile(df: DataFrame, col: str, bound: float = 0) -> DataFrame:
    """(n_rows, n_missing_<col>): rows whose value is NULL or not above ``bound``."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.coalesce(F.col(col) > F.lit(bound), F.lit(False))).alias(f"n_missing_{col}"),
    )


def sparse_columns(df: DataFrame, cols: Sequence[str], max_missing: float = 0.4) -> DataFrame:
    """(column, missing_share, dropped): dropped when the missing share is at least ``max_missing``."""
    prof = missing_profile(df, cols)
    share = F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows").cast("double"))
    return prof.select(
        "column",
        share.alias("missing_share"),
        F.coalesce(share >= F.lit(max_missing), F.lit(False)).alias("dropped"),
    )


def drop_sparse_columns(df: DataFrame, cols: Sequence[str], max_missing: float = 0.4) -> DataFrame:
    """Remove the columns the sparse-column profile marks as dropped."""
    flags = sparse_columns(df, cols, max_missing).where("dropped").select("column").collect()
    return df.drop(*[r["column"] for r in flags])


def zero_profile(df: DataFrame, cols: Sequence[str], max_zero: float = 0.5) -> DataFrame:
    """(column, zero_share, mostly_zero): share of all rows equal to 0 (NULL and NaN are not zero)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.coalesce(F.col(c) == F.lit(0.0), F.lit(False))).alias(f"z__{c}") for c in cols]
    wide = df.agg(*aggs)
    wide = wide.select(
        *[F.try_divide(F.col(f"z__{c}").cast("double"), F.col("_n").cast("double")).alias(f"zero_share__{c}") for c in cols],
    )
    wide = wide.select("*", *[(F.col(f"zero_share__{c}") > F.lit(max_zero)).alias(f"mostly_zero__{c}") for c in cols])
    return wide_to_long(wide, cols, {"zero_share": "double", "mostly_zero": "boolean"})


def drop_zero_columns(df: DataFrame, cols: Sequence[str], max_zero: float = 0.5) -> DataFrame:
    """Remove the columns that are mostly zero placeholders."""
    flags = zero_profile(df, cols, max_zero).where("mostly_zero").select("column").collect()
    return df.drop(*[r["column"] for r in flags])


def to_long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot numeric columns to (ids..., column, value) as double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot(list(ids), list(cols), name, value)


def summarize(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """(column, n, mean, stddev, min, p25, p50, p75, max) over each column's non-NULL values.

    Quartiles are lower quantiles: the smallest value v with at least q * n
    values at or below it.  With ``exact=False`` they come from
    ``percentile_approx`` instead (one pass, bounded memory).
    """
    stats_aggs: list[Column] = []
    for c in cols:
        v = F.col(c).cast("double")
        stats_aggs += [
            F.count(v).alias(f"n__{c}"),
            F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"stddev__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
        ]
    stats = wide_to_long(
        df.agg(*stats_aggs),
        cols,
        {"n": "bigint", "mean": "double", "stddev": "double", "min": "double", "max": "double"},
    )
    qs, names = [0.25, 0.5, 0.75], ["p25", "p50", "p75"]
    if exact:
        quarts = exact_quantiles(to_long(df, cols), ["column"], "value", qs, names)
    else:
        quarts = approx_quantiles(df, cols, qs, names)
    out = stats.join(quarts, "column", "left")
    return out.select("column", "n", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    quantiles: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("p25", "p50", "p75"),
    accuracy: int = 10000,
) -> DataFrame:
    """(column, p25, p50, p75) from ``percentile_approx``: observed values, rank error at most n / accuracy."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs.append(F.percentile_approx(v, list(quantiles), accuracy).alias(f"q__{c}"))
    wide = df.agg(*aggs)
    wide = wide.select(*[F.col(f"q__{c}")[i].alias(f"{n}__{c}") for c in cols for i, n in enumerate(names)])
    return wide_to_long(wide, cols, {n: "double" for n in names})


def approx_distinct_counts(df: DataFrame, cols: Sequence[str], array_col: str | None = None, array_name: str = "tag", rsd: float = 0.01) -> DataFrame:
    """(column, approx_distinct): HyperLogLog++ distinct counts of non-NULL values.

    ``array_col``'s elements are counted as one more entry named
    ``array_name`` (a second pass that explodes the arrays).  ``rsd`` is the
    sketch's relative standard deviation.
    """
    aggs = [F.approx_count_distinct(c, rsd).alias(f"approx_distinct__{c}") for c in cols]
    out = wide_to_long(df.agg(*aggs), list(cols), {"approx_distinct": "double"})
    if array_col is not None:
        tags = df.select(F.explode(array_col).alias("_t")).agg(
            F.approx_count_distinct("_t", rsd).alias(f"approx_distinct__{array_name}")
        )
        out = out.unionByName(wide_to_long(tags, [array_name], {"approx_distinct": "double"}))
    return out


def class_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, n): rows per value of ``col`` (NULL is its own group)."""
    return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(col).distinct()
