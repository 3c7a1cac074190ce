"""Scalar, array and string column functions used by the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pitch-class names for key codes 0 to 11, in code order.
KEY_NAMES = ["DO", "DO#", "RE", "RE#", "MI", "FA", "FA#", "SOL", "SOL#", "LA", "LA#", "SI"]

# Mode names by mode code.
MODE_NAMES = {1: "maj", 0: "min"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_density(events: Column | str, duration: Column | str) -> Column:
    """Number of events per second of track.

    0 when the array is empty; NULL when the array is NULL or the
    duration is 0 or NULL.
    """
    events, duration = _col(events), _col(duration)
    n = F.size(events).cast("double")
    return F.when(events.isNotNull(), F.try_divide(n, duration.cast("double")))


def fade_time(fade_in_end: Column | str, duration: Column | str, fade_out_start: Column | str) -> Column:
    """Seconds spent fading: fade-in end plus duration minus fade-out start (not clamped)."""
    return _col(fade_in_end) + _col(duration) - _col(fade_out_start)


def event_count(events: Column | str) -> Column:
    """Number of elements of an array, NULL for a NULL array."""
    events = _col(events)
    return F.when(events.isNotNull(), F.size(events)).cast("int")


def decode_codes(code: Column | str, names: Mapping[int, str] | list[str]) -> Column:
    """Map integer codes to names; unknown codes and NULL give NULL."""
    items = dict(enumerate(names)) if isinstance(names, list) else dict(names)
    pairs = []
    for k, v in sorted(items.items()):
        pairs += [F.lit(int(k)).cast("long"), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(code).cast("long"))


def combine_labels(*cols: Column | str) -> Column:
    """Join labels with one space; NULL if any part is NULL (``concat``, not ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(" "))
        parts.append(_col(c))
    return F.concat(*parts)


def array_mean(values: Column | str) -> Column:
    """Mean of an array's elements as double; NULL when the array is empty or NULL."""
    values = _col(values)
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return F.try_divide(total, F.size(values).cast("double"))


def array_head(values: Column | str, n: int = 5) -> Column:
    """First ``n`` elements in stored order; shorter arrays stay whole, NULL stays NULL."""
    return F.slice(_col(values), 1, n)


def argmax(values: Column | str) -> Column:
    """Zero-based position of the largest element; the first wins a tie.

    NaN and NULL elements are ignored; a NULL, empty or all-NaN array gives NULL.
    """
    values = _col(values)
    kept = F.filter(values, lambda x: ~F.isnan(x.cast("double")))
    top = F.array_max(kept)
    pos = F.array_position(values, top)
    return F.when(top.isNotNull(), (pos - 1).cast("int"))


def tokenize(text: Column | str) -> Column:
    """Lower-case text and split it at runs of (Unicode) white space, dropping empty tokens."""
    parts = F.split(F.lower(_col(text)), r"(?U)\s+")
    return F.filter(parts, lambda t: F.length(t) > 0)


def normalize_label(text: Column | str) -> Column:
    """Label text compared without case or surrounding white space; NULL stays NULL."""
    return F.lower(F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", ""))


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into NULL so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str, dtype: T.DataType) -> Column:
    """True when a value counts as missing for the profiling jobs.

    NULL always; for doubles also NaN; for text also ``''`` or text that
    contains ``None`` or ``NULL`` (case-sensitive substring match, so a
    title such as "Second to None" counts).  Integers are missing only
    when NULL.
    """
    c = _col(c)
    cond = c.isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(c)
    elif isinstance(dtype, T.StringType):
        cond = cond | (c == F.lit("")) | c.contains("None") | c.contains("NULL")
    return F.coalesce(cond, F.lit(True))
