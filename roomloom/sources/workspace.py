"""Intermediate data on shared storage, so that results survive the loss of an executor."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from roomloom.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Parquet options for text-heavy tables, which are much larger with Spark's default codec.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It may be left unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roomloom-"))
    return sc.getCheckpointDir()


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/roomloom/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, or generate a new path for a trial run."""
    return output.rstrip("/") if output else generate_folder_path(spark, "output")


def materialize(
    df: DataFrame, path: str | None = None, *, compact: bool = False
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to compute it once and truncate its lineage.

    Unlike a checkpoint, Parquet gives downstream queries column pruning and accurate size
    statistics. ``path`` must not exist and defaults to a new one under the checkpoint folder.
    ``compact`` trades a little write time for less disk usage.
    """
    spark = df.sparkSession
    path = path or generate_folder_path(spark, "step")
    df.write.options(**COMPACT_WRITE_OPTIONS if compact else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Context manager for intermediate tables scoped to a ``with`` block.

    The tables are stored in a temporary folder that is deleted on exit, so any result that depends
    on them must be materialized inside the block. Shuffle files are no longer needed once a table
    is written, so eager shuffle cleanup is enabled for the duration of the block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = generate_folder_path(spark, "scratch")

    def __enter__(self) -> Self:
        self._released_anyway = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *_: object) -> None:
        if not self._released_anyway:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
        filesystem.remove_folder(self._spark, self._folder)

    def folder(self) -> str:
        """Return a unique path for a subfolder that is deleted on exit."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(self, df: DataFrame, *, compact: bool = False) -> DataFrame:
        """Materialize a DataFrame as a temporary table that is deleted on exit."""
        return materialize(df, self.folder(), compact=compact)
