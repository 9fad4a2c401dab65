"""Previews of the structural transformations. Nested values are serialized as JSON strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from roomloom.operators.nest import collect_children, nest
from roomloom.plans.export.records import (
    with_staging_columns,
    staging_records,
    with_partner_periods,
)
from roomloom.plans.feeds import rooms as steps
from roomloom.plans.feeds.layout import (
    PART_LIST,
    PERIOD_LIST,
    RUN_ROOM_KEY,
    SETUP_LIST,
    Feeds,
)
from roomloom.plans.feeds.parameters import with_parameters
from roomloom.sources.tables import read_table

_RECORD_KEY = ["record_id", *RUN_ROOM_KEY]


def _serialize_column(df: DataFrame, col_name: str) -> DataFrame:
    return df.withColumn(col_name, to_json(col_name, {"ignoreNullFields": "true"}))


def _read_typed_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.to_typed_rooms(read_table(spark, data_dir, "room_headers"))


def project_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rooms after the export selects, renames and casts their columns."""
    return steps.with_published_id(_read_typed_rooms(spark, data_dir))


def project_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleansed columns that the export selects from the components feed."""
    return steps.cleanse_components(read_table(spark, data_dir, "room_components"))


def project_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the typed columns that the export selects from the setups feed."""
    return steps.to_typed_setups(read_table(spark, data_dir, "room_setups"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the typed rooms without their validity window columns."""
    return steps.drop_validity_window(project_rooms(spark, data_dir))


def pack_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each component as an element of the document's components array."""
    return _serialize_column(
        steps.pack_components(project_parts(spark, data_dir)), PART_LIST
    )


def pack_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each setup as an element of the document's setups array."""
    return _serialize_column(
        steps.pack_setups(project_setups(spark, data_dir)), SETUP_LIST
    )


def collect_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sorted components array per room key, including keys with no matching room."""
    components = steps.pack_components(project_parts(spark, data_dir))
    return _serialize_column(
        collect_children(steps.drop_null_keys(components), RUN_ROOM_KEY), PART_LIST
    )


def collect_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sorted setups array per room key, including keys with no matching room."""
    setups = steps.pack_setups(project_setups(spark, data_dir))
    return _serialize_column(
        collect_children(steps.drop_null_keys(setups), RUN_ROOM_KEY), SETUP_LIST
    )


def join_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each room record with its components array, or null if it has no components."""
    components = steps.pack_components(project_parts(spark, data_dir))
    return _serialize_column(
        nest(
            _read_typed_rooms(spark, data_dir).select(*_RECORD_KEY),
            [components],
            RUN_ROOM_KEY,
        ),
        PART_LIST,
    )


def join_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each room record with its components and setups arrays, joined without fan-out."""
    nested = steps.build_nested_rooms(steps.to_typed_feeds(Feeds.read(spark, data_dir)))
    return _serialize_column(
        _serialize_column(
            nested.select(*_RECORD_KEY, PART_LIST, SETUP_LIST), PART_LIST
        ),
        SETUP_LIST,
    )


def join_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each room record once with the periods of all records sharing its run and room id."""
    rooms = _read_typed_rooms(spark, data_dir)
    return _serialize_column(
        with_partner_periods(rooms.select(*_RECORD_KEY), rooms), PERIOD_LIST
    )


def json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the JSON document for each room record."""
    return steps.build_documents(Feeds.read(spark, data_dir)).select(
        "record_id", "json_content"
    )


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each room record enriched with the UUID and sync type from its run parameters."""
    rooms = _read_typed_rooms(spark, data_dir).select(*_RECORD_KEY)
    return with_parameters(rooms, read_table(spark, data_dir, "export_runs"))


def envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each room record as a staging table row, keyed by ``record_id``."""
    documents = steps.build_documents(Feeds.read(spark, data_dir))
    enriched = with_parameters(documents, read_table(spark, data_dir, "export_runs"))
    return with_staging_columns(enriched, ["record_id"])


def staging_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the records that the export would publish, without writing anything."""
    return staging_records(
        Feeds.read(spark, data_dir), read_table(spark, data_dir, "export_runs")
    )
