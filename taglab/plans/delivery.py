"""Delivery jobs: import song files, quarantine bad ones, merge deliveries and refresh features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taglab.operators import clean as C
from taglab.operators import merge as MG
from taglab.operators import topics as TP
from taglab.operators.labels import TAG_LIST_LIMIT
from taglab.plans.tagging import read_anchors
from taglab.plans.topics import LabelPaths, run_labelling
from taglab.schema import TRACK_COLUMNS, prepared_columns
from taglab.session import broadcast_if_small, materialize, run_folder
from taglab.sources import read_tracks, table_path, write_table
from taglab.sources import song_files as SF
from taglab.sources.library import Change, Library, create_library


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return SF.read_song_files(spark, table_path(data_dir, "song_files"))


def list_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song files of the landing tree: paths ending in ".json", content not read."""
    return SF.song_file_paths(read_delivery(spark, data_dir)).select("path", "modification_time", "length")


LIST_SONG_FILES_SQL = "SELECT path, modification_time, length FROM song_files WHERE suffix(path, '.json')"


@dataclass(frozen=True)
class ImportPaths:
    root: str

    @property
    def tracks(self) -> str:
        return f"{self.root}/tracks"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def run_import(files: DataFrame, root: str, mode: str = "error") -> ImportPaths:
    """Decode a delivery, write the raw track table and the quarantine table (failing if they exist)."""
    spark = files.sparkSession
    paths = ImportPaths(root)
    decoded = f"{root}/_decoded"
    write_table(SF.decode_song_files(files), decoded, mode)
    dec = spark.read.parquet(decoded)
    write_table(SF.good_rows(dec), paths.tracks, mode)
    write_table(SF.quarantined(dec), paths.quarantine, mode)
    return paths


def import_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a delivery into the raw 28-column track table; bad files go to quarantine."""
    paths = run_import(read_delivery(spark, data_dir), run_folder(spark, "import"))
    return spark.read.parquet(paths.tracks).select(*TRACK_COLUMNS)


def quarantine_bad_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song files that cannot be imported, with the reason (unreadable or malformed)."""
    paths = run_import(read_delivery(spark, data_dir), run_folder(spark, "import"))
    return spark.read.parquet(paths.quarantine)


def decoded_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded song files written once to a run folder, so later steps do not decode again."""
    path = f"{run_folder(spark, 'decoded')}/files"
    write_table(SF.decode_song_files(read_delivery(spark, data_dir)), path)
    return spark.read.parquet(path)


def latest_song_file_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered track's newest good file (latest time, then greatest path) and its file count."""
    good = SF.good_rows(decoded_delivery(spark, data_dir), keep=("path", "modification_time"))
    return MG.latest_files(good)


def utc_day(ts: str):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / micros_per_day).cast("int"))


def song_file_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: files, bytes, song files, good and bad ones, new and known tracks."""
    files = read_delivery(spark, data_dir).select("path", "modification_time", "length")
    decoded = decoded_delivery(spark, data_dir).select("path", "status", "track_id")
    known = read_tracks(spark, data_dir).select("track_id").distinct().withColumn("_known", F.lit(True))
    status = decoded.join(known, "track_id", "left")
    rows = files.join(status, "path", "left")
    good = F.col("status") == SF.GOOD
    return rows.groupBy(utc_day("modification_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count_if(F.col("path").endswith(SF.SONG_SUFFIX)).alias("n_song_files"),
        F.count_if(good).alias("n_good"),
        F.count_if(F.col("status").isNotNull() & ~good).alias("n_bad"),
        F.count_if(good & F.col("track_id").isNotNull() & F.col("_known").isNull()).alias("n_new"),
        F.count_if(good & F.col("_known").isNotNull()).alias("n_known"),
    )


# Tables derived from the track table, and how a track's rows in them are made from its raw rows.
FEATURE_TABLES = {"features_dated": C.prepare_features, "features": lambda rows: C.undated(C.prepare_features(rows))}
LABELLED = "labelled"
QUARANTINE = "quarantine"


def create_track_library(tracks: DataFrame, root: str, features: bool = True, buckets: int | None = None) -> Library:
    """A library of the track table and (unless ``features`` is false) its dated and undated feature tables."""
    tables = {MG.TRACKS: ("track_id", MG.with_source(tracks))}
    if features:
        tables |= {name: ("track_id", derive(tracks)) for name, derive in FEATURE_TABLES.items()}
    return create_library(tracks.sparkSession, root, tables, buckets)


def merge_delivery(library: Library, files: DataFrame, also: Callable[[Change], None] | None = None) -> bool:
    """Merge the newest versions of a delivery into the track table and the feature tables that the library has.

    ``also`` may bring further tables up to date within the same change.
    Returns whether anything changed.
    """
    versions = MG.newer_versions(library, SF.good_rows(SF.decode_song_files(files), keep=("path", "modification_time")))
    if versions.isEmpty():
        return False
    change = library.change()
    MG.merge_versions(change, versions, {n: derive for n, derive in FEATURE_TABLES.items() if n in change.before})
    if also:
        also(change)
    change.commit()
    return True


def upsert_song_files_into_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track table after merging the delivery: newest version per delivered track, others unchanged."""
    library = create_track_library(read_tracks(spark, data_dir), run_folder(spark, "library"), features=False)
    merge_delivery(library, read_delivery(spark, data_dir))
    return library.read(MG.TRACKS).select(*TRACK_COLUMNS)


def track_versions(tracks: DataFrame, good: DataFrame) -> DataFrame:
    """Every version of each track with its period of validity: path, valid_from and valid_to beside the track columns.

    Rows of ``tracks`` hold from the start (valid_from NULL), a delivered file
    from its modification time, each until the track's next version.  Of files
    with the same track and time, the one with the greatest path counts.  The
    rows valid at a time are the track table after all deliveries up to then.
    """
    moment = ["track_id", "valid_from"]
    row = F.struct(*[c for c in TRACK_COLUMNS if c != "track_id"], "path")
    files = good.where(F.col("track_id").isNotNull()).withColumnRenamed("modification_time", "valid_from")
    files = materialize(files.groupBy(*moment).agg(F.max_by(row, "path").alias("_row")))
    # Only keys and times are put in order, not whole rows.
    following = F.lead("valid_from").over(Window.partitionBy("track_id").orderBy("valid_from"))
    periods = files.select(*moment, following.alias("valid_to"))
    delivered = files.join(periods, moment).select(*moment, "valid_to", "_row.*")
    first = files.groupBy("track_id").agg(F.min("valid_from").alias("valid_to"))
    before = tracks.select(*TRACK_COLUMNS).join(first, "track_id", "left")
    before = before.withColumns({"path": F.lit(None).cast("string"), "valid_from": F.lit(None).cast("timestamp")})
    return before.unionByName(delivered).select(*TRACK_COLUMNS, "path", "valid_from", "valid_to")


def track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all tracks, from which the track table at any past time can be restored."""
    good = SF.good_rows(decoded_delivery(spark, data_dir), keep=("path", "modification_time"))
    return track_versions(read_tracks(spark, data_dir), good)


def refresh_features_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated feature table brought up to date after merging the delivery into the track table."""
    library = create_track_library(read_tracks(spark, data_dir), run_folder(spark, "library"))
    merge_delivery(library, read_delivery(spark, data_dir))
    return library.read("features_dated").select(*prepared_columns())


def label_with_saved_topics(spark: SparkSession, paths: LabelPaths, rows: DataFrame) -> DataFrame:
    """(tokens..., topic, genre) for rows with ``artist_terms``, using a saved model, IDF and names."""
    vocab = spark.read.parquet(paths.vocabulary)
    idf = spark.read.parquet(paths.idf)
    model = TP.load_topic_model(paths.model)
    docs = rows.withColumn("tokens", F.slice("artist_terms", 1, 5))
    corpus = TP.build_corpus(docs.select("tokens"), vocab, idf)
    names = spark.read.parquet(paths.topic_names)
    labels = TP.label_documents(TP.infer_mixtures(model, corpus), names).select("tokens", "topic", "genre")
    return docs.join(broadcast_if_small(labels, TAG_LIST_LIMIT), "tokens", "left")


def label_new_tracks_with_saved_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label clean delivered tracks with the topic model saved by the labelling job, without refitting.

    The labelling job runs over the track table first (saving model,
    vocabulary, IDF and topic names); delivered rows that pass the cleaning
    rules are then labelled with the saved artefacts and appended to the
    labelled table.
    """
    root = run_folder(spark, "label")
    paths = run_labelling(spark, read_tracks(spark, data_dir), read_anchors(spark, data_dir), root)
    clean = C.clean_tracks(SF.good_rows(decoded_delivery(spark, data_dir), keep=("path",)))
    write_table(label_with_saved_topics(spark, paths, clean), f"{root}/new_labels")
    labelled = spark.read.parquet(f"{root}/new_labels")
    cols = [c for c in prepared_columns() if c != "year"]
    write_table(C.derive_features(labelled).select(*cols, "genre"), paths.labelled, mode="append")
    write_table(labelled.select("track_id", "topic", "genre"), paths.row_topics, mode="append")
    return labelled.select("path", "track_id", F.col("topic").cast("int"), "genre")


def create_labelled_library(tracks: DataFrame, anchors: DataFrame, root: str, buckets: int | None = None) -> tuple[Library, LabelPaths]:
    """Label all tracks by topics, and a library of the track, feature, labelled and quarantine tables.

    The topic model, vocabulary and topic names are saved beside the library for later deliveries.
    """
    spark = tracks.sparkSession
    topics = run_labelling(spark, tracks, anchors, f"{root}/topics")
    quarantine = spark.createDataFrame([], "path string, modification_time timestamp, length long, reason string")
    tables = {MG.TRACKS: ("track_id", MG.with_source(tracks))}
    tables |= {name: ("track_id", derive(tracks)) for name, derive in FEATURE_TABLES.items()}
    tables |= {LABELLED: ("track_id", spark.read.parquet(topics.labelled)), QUARANTINE: ("path", quarantine)}
    return create_library(spark, f"{root}/library", tables, buckets), topics


def process_delivery(library: Library, topics: LabelPaths, files: DataFrame) -> bool:
    """Bring every table of a labelled library up to date with a delivery, in one step.

    Bad files go to the quarantine table with a reason.  The newest version of
    each delivered track replaces its rows in the track table, both feature
    tables and the labelled table, where it gets its genre from the saved topic
    model.  All tables change together; a run that dies leaves the old state,
    and can be repeated.  Returns whether anything changed: a delivery that was
    processed before changes nothing.
    """
    spark = files.sparkSession
    decoded = materialize(SF.decode_song_files(files))
    versions = MG.newer_versions(library, SF.good_rows(decoded, keep=("path", "modification_time")))
    known = library.read(QUARANTINE).select("path", "modification_time")
    bad = materialize(SF.quarantined(decoded).join(known, ["path", "modification_time"], "left_anti"))
    change = library.change()
    if not bad.isEmpty():
        change.replace(QUARANTINE, bad.select("path"), bad)
    if not versions.isEmpty():

        def labelled(rows: DataFrame) -> DataFrame:
            return label_with_saved_topics(spark, topics, FEATURE_TABLES["features"](rows))

        MG.merge_versions(change, versions, {**FEATURE_TABLES, LABELLED: labelled})
    change.commit()
    return change.after != change.before


def process_song_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table after a delivery: new and replaced tracks labelled by the topics saved before it."""
    root = run_folder(spark, "process-delivery")
    library, topics = create_labelled_library(read_tracks(spark, data_dir), read_anchors(spark, data_dir), root)
    process_delivery(library, topics, read_delivery(spark, data_dir))
    return library.read(LABELLED).select(*[c for c in prepared_columns() if c != "year"], "genre")
