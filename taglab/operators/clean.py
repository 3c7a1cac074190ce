"""Row and column cleaning: projections, filters, casts, de-duplication and derived features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taglab import functions as tf
from taglab.schema import (
    EVENT_ARRAYS,
    REQUIRED_ARRAYS,
    SPARSE_COLUMNS,
    ZERO_COLUMNS,
    prepared_columns,
)


def project(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Keep the named columns (in the given order), then remove ``drop``."""
    if keep is not None:
        df = df.select(*keep)
    drop = list(drop)
    return df.drop(*drop) if drop else df


def require_nonempty(df: DataFrame, cols: Iterable[str] = REQUIRED_ARRAYS) -> DataFrame:
    """Rows whose arrays each hold at least one element; a NULL array fails."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.size(F.col(c)) > 0, F.lit(False))
    return df.where(cond)


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Remove rows with a NULL, or NaN in a floating column (NaN inside arrays does not count)."""
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def filter_above(df: DataFrame, col: str, bound: float) -> DataFrame:
    """Strict lower bound; NULL fails."""
    return df.where(F.col(col) > F.lit(bound))


def filter_nonzero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove zero placeholders; NULL fails, NaN passes since it is not zero."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != F.lit(0))
    return df.where(cond)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; text that does not parse becomes NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def dedupe(df: DataFrame) -> DataFrame:
    """Exact distinct rows: NULL equals NULL, NaN equals NaN, arrays compare element-wise.

    The aggregate combines copies map-side before the shuffle, so a row
    repeated many times does not overload one task.
    """
    return df.distinct()


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a given order (ascending, NULLs first), so a look repeats."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """The clean 24-column rows every later job starts from.

    Drops the four sparse columns, keeps rows whose tag list and bar, beat,
    section and tatum arrays are non-empty, then removes rows with any NULL
    or NaN left.  Repeated rows are kept.
    """
    df = tracks.drop(*SPARSE_COLUMNS)
    df = require_nonempty(df, REQUIRED_ARRAYS)
    return drop_incomplete(df)


def derived_columns(df: DataFrame) -> dict[str, Column]:
    """Expressions for the eight derived feature columns."""
    key_string = tf.decode_codes("key", tf.KEY_NAMES)
    mode_string = tf.decode_codes("mode", tf.MODE_NAMES)
    return {
        "density": tf.event_density("segments_start", "duration"),
        "fadedness": tf.fade_time("end_of_fade_in", "duration", "start_of_fade_out"),
        "variability": tf.event_count("sections_start"),
        "key_string": key_string,
        "mode_string": mode_string,
        "tonality": tf.combine_labels(key_string, mode_string),
        "avg_bars_start": tf.array_mean("bars_start"),
        "avg_beats_start": tf.array_mean("beats_start"),
    }


def derive_features(df: DataFrame) -> DataFrame:
    """Append density, fadedness, variability, key and mode names, tonality and mean starts."""
    return df.withColumns(derived_columns(df))


def prepare_features(tracks: DataFrame) -> DataFrame:
    """Clean rows with derived columns, without event arrays and zero columns: the dated table (25)."""
    df = derive_features(clean_tracks(tracks))
    return df.select(*prepared_columns())


def undated(features: DataFrame) -> DataFrame:
    """The feature table without ``year`` (24 columns)."""
    return features.drop("year")


__all__ = [
    "EVENT_ARRAYS",
    "ZERO_COLUMNS",
    "cast_columns",
    "clean_tracks",
    "dedupe",
    "derive_features",
    "derived_columns",
    "drop_incomplete",
    "filter_above",
    "filter_nonzero",
    "prepare_features",
    "preview",
    "project",
    "rename_columns",
    "require_nonempty",
    "undated",
]
