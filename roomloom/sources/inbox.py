"""Read and write the inbox, a collection of feed files that each have their own header.

The run and feed are encoded in the file name, so each file is parsed by the task that reads it and
its text is never shuffled. Files exported from a table are named ``<run_id>_<feed>.<file_id>.csv``.
"""

import posixpath
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    format_string,
    lit,
    posexplode_outer,
    regexp_extract,
    replace,
    transform,
    try_url_decode,
    url_encode,
    when,
    zeroifnull,
)

from roomloom.functions.delimited import parse_header_names, split_fields, split_records
from roomloom.sources import filesystem, task_files

_FILE_NAME_PATTERN = r"/(-?\d+)_([^/.]*)\.(-?\d+)\.csv\z"


def write_texts(files_df: DataFrame, relative_path: Column, inbox_dir: str) -> None:
    """Write each ``file_text`` unchanged to its ``relative_path`` under the inbox."""
    base_uri = filesystem.qualify_path(files_df.sparkSession, inbox_dir)
    filesystem.make_folder(files_df.sparkSession, base_uri)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = task_files.resolve_filesystem(base_uri)
        for batch in batches:
            for subdir in set(map(posixpath.dirname, batch["name"].to_pylist())):
                arrow_fs.create_dir(f"{root}/{subdir}")
            for path, text in zip(*batch.columns):
                with task_files.created(f"{base_uri}/{path}") as file:
                    file.write(text.as_buffer() or b"")
        return iter(())

    write_df = files_df.select(relative_path.alias("name"), "file_text").mapInArrow(
        write_files, "name string"
    )
    write_df.write.save(format="noop", mode="append")


def write_inbox(files_df: DataFrame, inbox_dir: str) -> None:
    """Write each ``file_text`` unchanged as a file in the inbox."""
    encoded_feed = replace(url_encode("feed"), lit("."), lit("%2E"))
    write_texts(
        files_df,
        format_string("%s_%s.%s.csv", "run_id", encoded_feed, "file_id"),
        inbox_dir,
    )


def read_inbox(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Return the ``file_id``, ``run_id``, ``feed`` and ``file_text`` of each file in the inbox.

    Zero-byte files and files that do not match the naming pattern are skipped.
    """
    run_id, feed, file_id = (
        regexp_extract("path", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        filesystem.list_files(spark, inbox_dir)
        .select(
            file_id.try_cast("bigint").alias("file_id"),
            run_id.try_cast("bigint").alias("run_id"),
            try_url_decode(feed).alias("feed"),
            col("content").cast("string").alias("file_text"),
        )
        .where("run_id IS NOT NULL")
    )


def with_header(files_df: DataFrame) -> DataFrame:
    """Add ``header``, the column names parsed from ``file_text``; null if there are no records."""
    return files_df.withColumn("header", parse_header_names(col("file_text")))


def split_files(files_df: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per record, replacing it with a ``fields`` array.

    Every file, even an empty one, also yields one row with ``is_header`` set and null ``fields``.
    """
    records = posexplode_outer(split_records(col("file_text"))).alias(
        "_position", "_record"
    )
    return (
        files_df.select("*", records)
        .withColumn("is_header", zeroifnull("_position") == 0)
        .withColumn("fields", when(~col("is_header"), split_fields(col("_record"))))
        .drop("file_text", "_position", "_record")
    )


def parse_records_by_header(
    files_df: DataFrame, passthrough_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per data record, resolving ``columns`` by name against each file's header.

    Empty fields, fields missing from short records and columns absent from the header are null.
    Each file also yields one ``is_header`` row that holds the ``header`` instead of values.
    """

    def find_header_index(name: Column) -> Column:
        return array_position("header", name).cast("int") - 1

    header_indices = transform(lit(list(columns)), find_header_index).alias("_places")
    records_df = split_files(
        with_header(files_df).select(
            *passthrough_columns, "file_text", "header", header_indices
        )
    )
    value_exprs = (
        f"get(fields, get(_places, {i})) AS `{name}`" for i, name in enumerate(columns)
    )
    return records_df.selectExpr(
        *passthrough_columns,
        "is_header",
        "if(is_header, header, NULL) AS header",
        *value_exprs,
    )
