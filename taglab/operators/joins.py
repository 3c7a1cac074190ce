"""Equi-joins between track tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_tables(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str] = ("_x", "_y"), how: str = "inner"
) -> DataFrame:
    """Join on ``on``, keeping one copy of the keys; other shared columns get ``suffixes``.

    Used to put the labelled table beside the dated one, which share most
    columns.  The join strategy (broadcast or shuffle, skew splits) is left
    to adaptive query execution, which sees the real sizes.
    """
    keys = list(on)
    shared = (set(left.columns) & set(right.columns)) - set(keys)
    lcols = [F.col(c).alias(c + suffixes[0]) if c in shared else F.col(c) for c in left.columns]
    rcols = [F.col(c).alias(c + suffixes[1]) if c in shared else F.col(c) for c in right.columns]
    return left.select(*lcols).join(right.select(*rcols), keys, how)


def attach_labels(df: DataFrame, labels: DataFrame, on: str = "track_id") -> DataFrame:
    """Inner join to an external label table, keeping one copy of the key."""
    return df.join(labels, on, "inner")
