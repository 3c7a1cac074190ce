"""Parquet tables in and out, and the other file formats the jobs exchange."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taglab.schema import TRACK_SCHEMA
from taglab.session import shuffles_freed


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan; with a schema, columns are bound by name and cast to it."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = conform_schema(df, schema)
    return df


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw 28-column track table, bound by name to its schema."""
    return read_table(spark, table_path(data_dir, "tracks"), TRACK_SCHEMA)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their types; absent columns become NULL."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, mode: str = "error") -> str:
    """Parquet sink.  The default mode fails when the path already exists."""
    with shuffles_freed(df.sparkSession):
        df.write.mode(mode).parquet(path)
    return path


# Characters that would end a field or a record, or that the writer below needs, and how text files write them.
TEXT_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\x00": r"\0", "\x01": r"\1"}
TEXT_NULL = r"\N"
TEXT_NOTHING = r"\&"  # stands for no character; it keeps a record from looking like something else


def escape_text(col: str) -> Column:
    """A column as one field of a tab-separated file; NULL differs from empty text and from any other."""
    text = F.replace(F.col(col).cast("string"), F.lit("\\"), F.lit(r"\\"))
    for char, escaped in TEXT_ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.coalesce(text, F.lit(TEXT_NULL))


def unescape_text(field: Column) -> Column:
    """The text that ``escape_text`` wrote.  Backslashes that begin no escape stay as they are."""

    def plain(part: Column) -> Column:
        for char, escaped in [*TEXT_ESCAPES.items(), ("", TEXT_NOTHING)]:
            part = F.replace(part, F.lit(escaped), F.lit(char))
        return part

    # Cut at doubled backslashes first, as what follows them is no escape.
    return F.when(field != TEXT_NULL, F.array_join(F.transform(F.split(field, r"\\\\"), plain), "\\"))


def read_label_file(spark: SparkSession, path: str, columns: Sequence[str] = ("track_id", "genre")) -> tuple[DataFrame, DataFrame]:
    """External labels from tab-separated text files, each with a header line: (labels, rejected lines).

    ``columns`` are found by name in the header, which all files share, and
    come back as exact text.  A record takes one line, so many tasks can read a
    large file.  Lines with too many or too few fields are rejected, as
    (path, line).
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.regexp_replace("value", r"\r\z", "").alias("line"), F.col("_metadata.file_path").alias("path"))
    first = lines.select("line").first()
    header = first["line"].split("\t") if first else []
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    records = lines.where(F.col("line") != first["line"]).withColumn("fields", F.split("line", "\t"))
    whole = F.size("fields") == len(header)
    labels = records.where(whole).select(*[unescape_text(F.col("fields")[header.index(c)]).alias(c) for c in columns])
    return labels, records.where(~whole).select("path", "line")


def write_label_file(df: DataFrame, path: str, mode: str = "error") -> str:
    """Write columns as tab-separated text files, each with a header line, that ``read_label_file`` reads back exactly."""
    header = "\t".join(df.columns)
    line = F.concat_ws("\t", *[escape_text(c) for c in df.columns])
    # A record must not look like the header, nor like a comment, which the writer would quote.
    line = F.when((line == header) | line.startswith("#"), F.concat(F.lit(TEXT_NOTHING), line)).otherwise(line)
    # One column of whole lines: the CSV writer only adds its name, the header, to each file.
    writer = df.select(line.alias(header)).write.mode(mode).option("header", True).option("sep", "\x01").option("quote", "\x00")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def write_metrics(report: DataFrame, path: str, mode: str = "error") -> str:
    """Store an evaluation report (model, split, n_rows, accuracy, weighted_f1, params) as a table."""
    return write_table(report.select("model", "split", "n_rows", "accuracy", "weighted_f1", "params"), path, mode)


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """Reload a stored topic word table (topic, rank, term, weight) instead of refitting."""
    return spark.read.parquet(path).select(
        F.col("topic").cast("int"), F.col("rank").cast("int"), F.col("term").cast("string"), F.col("weight").cast("double")
    )
