"""Sources and sinks: Parquet tables, label files and landing song files."""

from taglab.sources.tables import (
    conform_schema,
    read_label_file,
    read_table,
    read_topics,
    read_tracks,
    table_path,
    write_label_file,
    write_metrics,
    write_table,
)

__all__ = [
    "conform_schema",
    "read_label_file",
    "read_table",
    "read_topics",
    "read_tracks",
    "table_path",
    "write_label_file",
    "write_metrics",
    "write_table",
]
