"""File utilities for any Hadoop-compatible file system that the session can access."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Replaced output is archived in a folder with this name, which Spark's readers ignore.
REPLACED_MARKER = "_replaced"


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _open(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder, or 0 if the path does not exist."""
    fs, hadoop_path = _open(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a folder for task output and return its qualified path. Raise if it is not empty."""
    if list_folder(spark, path):
        raise FileExistsError(f"{path} is not empty")
    make_folder(spark, path)
    return qualify_path(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a working folder created by this run."""
    fs, hadoop_path = _open(spark, path)
    fs.delete(hadoop_path, True)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _open(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder. The target must not exist."""
    (fs, source_path), (_, target_path) = _open(spark, path), _open(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"{target} was created by another writer")


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise if the path already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _open(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list non-empty files with their ``path``, ``modificationTime`` and ``length``.

    The ``content`` column is read only if the query plan uses it.
    """
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
