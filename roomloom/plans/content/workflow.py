"""Ingestion workflow that runs the parsing and embedding stages from a single configuration."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from roomloom.functions.vectors import DIMENSIONS
from roomloom.plans.content.embedding import with_embedding
from roomloom.plans.content.parsing import PARSED_COLUMNS, parse_uploads
from roomloom.sources import filesystem
from roomloom.sources.plain_tables import save_table, read_fingerprint
from roomloom.sources.tables import read_table_at, table_path
from roomloom.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionConfig:
    """Ingestion settings parsed from the JSON configuration.

    Attributes:
        source: Path to a Parquet table with the ``content_files`` schema.
        output: Output folder. Rerunning with the same folder resumes the ingestion.
        dimensions: Number of embedding dimensions.
        retries: Maximum number of retries for a failed stage.
        retry_delay_seconds: Delay before each retry.
    """

    source: str
    output: str
    dimensions: int = DIMENSIONS
    retries: int = 2
    retry_delay_seconds: float = 10


def _fingerprint_source(spark: SparkSession, source: str) -> str:
    """Fingerprint a table's files by path, size and modification time, without reading them."""
    file_hash = xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    count, hash_sum = (
        filesystem.list_files(spark, source).agg(F.count("*"), F.sum(file_hash)).first()
    )
    return f"{source}: {count} files, hash {hash_sum}"


def ingest(spark: SparkSession, *, config: str) -> DataFrame:
    """Write the ``parsed_files`` table and then ``file_vectors``, using a JSON ``config``.

    Returns the vectors with their texts. See :class:`IngestionConfig` for the fields. A stage is
    skipped only if its table was built from the same source files and settings.
    """
    options = IngestionConfig(**json.loads(config))

    def parse() -> DataFrame:
        return parse_uploads(
            read_table_at(spark, options.source, "content_files")
        ).select(*PARSED_COLUMNS)

    def embed() -> DataFrame:
        return with_embedding(parsed_files, options.dimensions)

    fingerprint = _fingerprint_source(spark, options.source)
    parsed_files = run_stage(spark, "parsed_files", fingerprint, parse, options)
    fingerprint += f", {options.dimensions} dimensions"
    return run_stage(spark, "file_vectors", fingerprint, embed, options)


def run_stage(
    spark: SparkSession,
    table: str,
    fingerprint: str,
    compute: Callable[[], DataFrame],
    options: IngestionConfig,
) -> DataFrame:
    """Return a stage's table, building it with retries unless its ``fingerprint`` matches."""
    path, failures = f"{options.output}/{table}", 0
    while read_fingerprint(spark, path) != fingerprint:
        try:
            return save_table(compute(), path, fingerprint)
        except Exception:
            failures += 1
            if failures > options.retries:
                raise
            logger.warning("Writing %s failed; trying again", path, exc_info=True)
            time.sleep(options.retry_delay_seconds)
    return spark.read.parquet(path)


def ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and embed all uploaded content files. Unparseable files get a null embedding."""
    source = table_path(data_dir, "content_files")
    output = resolve_output_folder(spark, output)
    return ingest(spark, config=json.dumps({"source": source, "output": output}))
