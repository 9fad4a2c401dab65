"""The inbox layout used by senders: one folder per run, with one file per feed.

Files are named ``<run_id>/<feed>.csv``, and the modification time is the arrival time. Senders that
retain earlier files use ``<run_id>/<feed>.<arrival>.<file_id>.csv``, with the arrival time in epoch
microseconds and a unique file ID. Names that start with ``.`` or ``_`` are uploads in progress.

Folders are listed and files opened directly on the executors, because Spark's built-in file sources
skip zero-byte files and cannot use a table to decide which files to read.
"""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    regexp_extract,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roomloom.functions.clock import epoch_microseconds
from roomloom.sources import filesystem, task_files
from roomloom.sources.disk_names import name_from_disk, name_on_disk
from roomloom.sources.inbox import write_texts

_RUN_FOLDER_PATTERN = r"\A(-?\d+)/"
_FEED_FILE_PATTERN = r"(?s)\A-?\d+/(.*?)(?:\.(-?\d+)\.(-?\d+))?\.csv\z"
_HIDDEN_PATH_PATTERN = r"(?:\A|/)[._]"
_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "is_file": pa.bool_(),
        "size": pa.int64(),
        "modified_ns": pa.int64(),
    }
)


def write_deliveries(files_df: DataFrame, inbox_dir: str) -> None:
    """Write each ``file_text`` unchanged to its run folder, named by feed, arrival time and ID."""
    arrival_micros = epoch_microseconds(col("arrived_at"))
    file_name = format_string("%s.%s.%s.csv", "feed", arrival_micros, "file_id")
    encoded_name = name_on_disk(
        file_name, filesystem.qualify_path(files_df.sparkSession, inbox_dir)
    )
    write_texts(files_df, format_string("%s/%s", "run_id", encoded_name), inbox_dir)


def list_deliveries(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Return each file's relative ``name``, ``file_id``, ``run_id``, ``feed`` and ``arrived_at``.

    If the name has no ID, one is hashed from the name, modification time and size, so a resent file
    counts as new. ``run_id`` and ``feed`` are null if they cannot be parsed from the name.
    """
    base_uri = filesystem.qualify_path(spark, inbox_dir)
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS name", "false AS is_file"
    )
    runs_df = _expand_folders(root_df, base_uri, recursive=False).repartition(
        spark.sparkContext.defaultParallelism
    )
    feed, arrival, file_id = (
        regexp_extract("spelled", _FEED_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    run_id = regexp_extract("name", _RUN_FOLDER_PATTERN, 1).try_cast("bigint")
    fallback_id = xxhash64("name", "modified_ns", "size")
    arrival_micros = coalesce(arrival.try_cast("bigint"), expr("modified_ns div 1000"))
    return (
        _expand_folders(runs_df, base_uri, recursive=True)
        .where("is_file")
        .withColumn("spelled", name_from_disk(col("name")))
        .select(
            "name",
            coalesce(file_id.try_cast("bigint"), fallback_id).alias("file_id"),
            run_id.alias("run_id"),
            when(
                run_id.isNotNull() & col("spelled").rlike(_FEED_FILE_PATTERN), feed
            ).alias("feed"),
            timestamp_micros(arrival_micros).alias("arrived_at"),
        )
    )


def with_file_text(files_df: DataFrame, inbox_dir: str) -> DataFrame:
    """Add each listed file's contents as ``file_text``. Each task loads one file at a time."""
    spark = files_df.sparkSession
    base_uri = filesystem.qualify_path(spark, inbox_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, name in enumerate(batch["name"].to_pylist()):
                with task_files.open_buffered(f"{base_uri}/{name}") as file:
                    content = pa.array([file.read()], pa.binary())
                yield batch.slice(row_index, 1).append_column("file_text", content)

    schema = files_df.withColumn("file_text", lit(None).cast("binary")).schema
    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    return repartitioned_df.mapInArrow(read_files, schema).withColumn(
        "file_text", expr("string(file_text)")
    )


def _expand_folders(entries_df: DataFrame, base_uri: str, recursive: bool) -> DataFrame:
    """Replace each folder entry with its contents, excluding hidden paths."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = task_files.resolve_filesystem(base_uri)

        def to_entry(file_info: fs.FileInfo) -> dict:
            values = (
                posixpath.relpath(file_info.path, root),
                file_info.is_file,
                file_info.size,
                file_info.mtime_ns,
            )
            return dict(zip(_ENTRY_SCHEMA.names, values))

        for entry in (row for batch in batches for row in batch.to_pylist()):
            selector = fs.FileSelector(
                posixpath.join(root, entry["name"]), recursive=recursive
            )
            rows = (
                [entry]
                if entry["is_file"]
                else map(to_entry, arrow_fs.get_file_info(selector))
            )
            yield pa.RecordBatch.from_pylist(list(rows), _ENTRY_SCHEMA)

    listing_df = entries_df.mapInArrow(list_entries, from_arrow_schema(_ENTRY_SCHEMA))
    return listing_df.where(~col("name").rlike(_HIDDEN_PATH_PATTERN))
