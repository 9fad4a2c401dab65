"""Result tables that are overwritten in full, stored as plain Parquet that any reader can open."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from roomloom.sources import filesystem
from roomloom.sources.workspace import COMPACT_WRITE_OPTIONS, ScratchSpace

_FINGERPRINT_FILE = "_made_from"


def save_table(df: DataFrame, path: str, fingerprint: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back.

    The data and an optional ``fingerprint`` of its inputs are written to a temporary folder that is
    renamed once complete. Any previous table is archived in a sibling ``_replaced`` folder. Shuffle
    files are cleaned up as soon as the data is written.
    """
    spark, (parent, name), write_id = (
        df.sparkSession,
        posixpath.split(path),
        uuid.uuid4().hex,
    )
    temp_path = posixpath.join(parent, f"_draft-{write_id}")
    try:
        with ScratchSpace(spark):
            df.write.options(**COMPACT_WRITE_OPTIONS).parquet(temp_path)
        if fingerprint is not None:
            filesystem.create_text_file(
                spark, f"{temp_path}/{_FINGERPRINT_FILE}", fingerprint
            )
        if filesystem.exists(spark, path):
            archive_path = posixpath.join(
                parent, filesystem.REPLACED_MARKER, write_id, name
            )
            filesystem.rename(spark, path, archive_path)
        filesystem.rename(spark, temp_path, path)
    finally:
        filesystem.remove_folder(spark, temp_path)
    return spark.read.schema(df.schema).parquet(path)


def read_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return the fingerprint of the table at ``path``, or ``None`` if either is missing."""
    fingerprint_path = f"{path}/{_FINGERPRINT_FILE}"
    return (
        filesystem.read_text(spark, fingerprint_path)
        if filesystem.exists(spark, fingerprint_path)
        else None
    )
