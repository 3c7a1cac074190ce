"""Column expressions: every function takes and returns a ``Column``.

They are built only from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and work with ANSI mode on.
"""

from taglab.functions.columns import (
    KEY_NAMES,
    MODE_NAMES,
    argmax,
    array_head,
    array_mean,
    combine_labels,
    decode_codes,
    event_count,
    event_density,
    fade_time,
    is_missing,
    nan_to_null,
    normalize_label,
    tokenize,
)

__all__ = [
    "KEY_NAMES",
    "MODE_NAMES",
    "argmax",
    "array_head",
    "array_mean",
    "combine_labels",
    "decode_codes",
    "event_count",
    "event_density",
    "fade_time",
    "is_missing",
    "nan_to_null",
    "normalize_label",
    "tokenize",
]
