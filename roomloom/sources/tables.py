"""Input table schemas, with batch and streaming readers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roomloom.operators.conform import require_columns
from roomloom.sources import filesystem

# The string columns of the three feeds, spelled exactly as in the source systems.
FEED_COLUMNS = {
    "rooms": (
        "propertycode",
        "functionroomid",
        "abbreviation",
        "description",
        "functionroomname",
        "areainsquarefeet",
        "lengthinfeet",
        "widthinfeet",
        "areainsquaremeters",
        "lengthinmeters",
        "widthinmeters",
        "minimumoccupancy",
        "maxmumoccupancy",
        "optimaloccupancy",
        "status",
        "statuscode",
        "combinationfunctionroom",
        "shareable",
        "startdatetime",
        "enddatetime",
    ),
    "components": (
        "propertycode",
        "functionroomid",
        "basefunctionroomid",
        "basefunctionroomname",
    ),
    "setups": (
        "propertycode",
        "functionroomid",
        "functionroomsetuptypename",
        "functionroomdescription",
        "setuptypecapacity",
    ),
}

# The columns of a staging record, in file order.
STAGING_COLUMNS = (
    "JSON_TYPE",
    "SYNC_TYPE",
    "PROPERTY_CODE",
    "JSON_ID",
    "JSON_CONTENT",
    "STATUS",
    "CREATE_ID",
    "UPDATE_ID",
    "UUID",
)


class TableSpec(NamedTuple):
    """An input table's columns by type, and the keys used to repartition it when it is small."""

    ids: tuple[str, ...]
    times: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    spread_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of every column."""
        columns_by_type = {
            "bigint": self.ids,
            "timestamp_ntz": self.times,
            "string": self.texts,
        }
        return {
            name: dtype for dtype, names in columns_by_type.items() for name in names
        }

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())


_PARENT_KEY = ("run_id", "propertycode", "functionroomid")

TABLES = {
    "export_runs": TableSpec(
        ("run_id",),
        ("extracted_at", "arrived_at"),
        ("property_code", "uuid", "sync_type"),
    ),
    "room_headers": TableSpec(
        ("record_id", "run_id"), (), FEED_COLUMNS["rooms"], ("record_id",)
    ),
    "room_components": TableSpec(
        ("run_id",), (), FEED_COLUMNS["components"], _PARENT_KEY
    ),
    "room_setups": TableSpec(("run_id",), (), FEED_COLUMNS["setups"], _PARENT_KEY),
    "inbox_files": TableSpec(
        ("file_id", "run_id"),
        ("arrived_at",),
        ("feed", "file_path", "file_text"),
        ("file_id",),
    ),
    "staging_records": TableSpec(
        ("staging_id",),
        ("staged_at",),
        tuple(map(str.lower, STAGING_COLUMNS)),
        ("staging_id",),
    ),
    "content_files": TableSpec(
        ("upload_id",),
        ("modified_at", "arrived_at"),
        ("file_path", "file_text"),
        ("upload_id",),
    ),
    "override_rules": TableSpec(
        ("rule_id",), (), ("propertycode", "column_name", "old_value", "new_value")
    ),
    "documents": TableSpec(("doc_id",), (), ("text",), ("doc_id",)),
    "pages": TableSpec(("page_id",), (), ("url", "html"), ("page_id",)),
}

# Spark's default minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 << 20
# Below this size, a single task is faster than a shuffle.
_MIN_REPARTITION_BYTES = 512 << 10


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table ``table_name`` from ``data_dir``."""
    return read_table_at(spark, table_path(data_dir, table_name), table_name)


def read_table_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet using the table's schema. Missing columns raise; extra columns are dropped."""
    spec = TABLES[table_name]
    df = require_columns(spark.read.parquet(path), spec.types, path)
    if dict(df.dtypes) != spec.types:
        df = df.select(
            *(df[column].cast(dtype) for column, dtype in spec.types.items())
        )
    return _repartition_if_small(df, path, spec)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    spec = TABLES[table_name]
    path = table_path(data_dir, table_name)
    # The streaming file source accepts a single file only as a glob pattern.
    source_path = (
        table_path(data_dir, f"{{{table_name}}}")
        if filesystem.is_file(spark, path)
        else path
    )
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # With the default maxFileAge, Spark skips files over a week older than the newest it has seen.
    return _repartition_if_small(
        reader.option("maxFileAge", "36500d").parquet(source_path), path, spec
    )


def _repartition_if_small(df: DataFrame, path: str, spec: TableSpec) -> DataFrame:
    """Repartition a table only if it is so small that its scan would leave most cores idle."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = filesystem.size_in_bytes(spark, path)
    if (
        spec.spread_by
        and _MIN_REPARTITION_BYTES < size_bytes < num_cores // 2 * _MIN_SPLIT_BYTES
    ):
        return df.repartition(num_cores, *spec.spread_by)
    return df
