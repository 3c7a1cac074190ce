"""Building blocks for the expected-result SQL that states what the track jobs return.

Each job module keeps its expected-result SQL next to its code as a top-level
constant; this module only holds the shared fragments (written for DuckDB
over the tables registered under their own names), so the constants stay
readable.
"""

from __future__ import annotations

from taglab.schema import (
    DOUBLE_COLUMNS,
    REQUIRED_ARRAYS,
    SPARSE_COLUMNS,
    TRACK_COLUMNS,
    TRACK_SCHEMA,
)

CLEAN_COLUMNS = [c for c in TRACK_COLUMNS if c not in SPARSE_COLUMNS]


def is_nan(c: str) -> str:
    """DuckDB test for NaN that also holds for NaN read from Parquet."""
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


def _complete(c: str) -> str:
    cond = f"{c} IS NOT NULL"
    if c in DOUBLE_COLUMNS:
        cond += f" AND NOT {is_nan(c)}"
    return cond


# Rows of tracks whose required arrays are non-empty.
COMPLETE_ARRAYS_WHERE = " AND ".join(f"coalesce(len({c}) > 0, false)" for c in REQUIRED_ARRAYS)

# The clean 24-column rows.
CLEAN_CTE = (
    "clean AS (SELECT "
    + ", ".join(CLEAN_COLUMNS)
    + " FROM tracks WHERE "
    + COMPLETE_ARRAYS_WHERE
    + " AND "
    + " AND ".join(_complete(c) for c in CLEAN_COLUMNS)
    + ")"
)

# Key and mode names, as DuckDB expressions over columns key and mode.
KEY_STRING_SQL = (
    "CASE WHEN key BETWEEN 0 AND 11 THEN "
    "(['DO','DO#','RE','RE#','MI','FA','FA#','SOL','SOL#','LA','LA#','SI'])[key + 1] END"
)
MODE_STRING_SQL = "CASE mode WHEN 1 THEN 'maj' WHEN 0 THEN 'min' END"

# The eight derived columns over a relation with the raw arrays.
DERIVED_SELECT = (
    "CASE WHEN segments_start IS NULL OR duration IS NULL OR duration = 0 THEN NULL "
    "ELSE len(segments_start) / duration END AS density, "
    "end_of_fade_in + duration - start_of_fade_out AS fadedness, "
    "CAST(len(sections_start) AS INTEGER) AS variability, "
    f"{KEY_STRING_SQL} AS key_string, "
    f"{MODE_STRING_SQL} AS mode_string, "
    f"({KEY_STRING_SQL}) || ' ' || ({MODE_STRING_SQL}) AS tonality, "
    "list_avg(bars_start) AS avg_bars_start, "
    "list_avg(beats_start) AS avg_beats_start"
)

PREPARED_COLUMNS = [
    c for c in CLEAN_COLUMNS if c not in ("danceability", "energy") and not c.endswith("_start")
] + [
    "density",
    "fadedness",
    "variability",
    "key_string",
    "mode_string",
    "tonality",
    "avg_bars_start",
    "avg_beats_start",
]

# Prepared rows (the dated feature table), built on CLEAN_CTE.
PREPARED_CTE = (
    CLEAN_CTE
    + ", derived AS (SELECT *, "
    + DERIVED_SELECT
    + " FROM clean), prepared AS (SELECT "
    + ", ".join(PREPARED_COLUMNS)
    + " FROM derived)"
)

# Labels: trimmed, lower-cased genre per track, only where a track has one distinct label.
SINGLE_LABEL_CTE = (
    "label_rows AS (SELECT DISTINCT track_id, lower(trim(genre)) AS label FROM genre_labels "
    "WHERE genre IS NOT NULL), single_label AS (SELECT track_id, min(label) AS label FROM label_rows "
    "GROUP BY track_id HAVING count(*) = 1)"
)


def missing_condition(c: str) -> str:
    """DuckDB condition for a missing value of column ``c`` of tracks."""
    dtype = TRACK_SCHEMA[c].dataType.typeName()
    cond = f"{c} IS NULL"
    if dtype == "double":
        cond += f" OR {is_nan(c)}"
    elif dtype == "string":
        cond += f" OR {c} = '' OR strpos({c}, 'None') > 0 OR strpos({c}, 'NULL') > 0"
    return cond
