"""Cleanse, cast, nest and serialise rooms. Every other room job builds on these steps."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, posexplode

from roomloom.functions.conditions import all_not_null
from roomloom.functions.periods import closures
from roomloom.operators.cleanse import cleanse
from roomloom.operators.conform import conform
from roomloom.operators.nest import nest, pack_struct, with_json
from roomloom.operators.placement import KeyPartitioner
from roomloom.operators.relational import filter_without_pushdown
from roomloom.plans.feeds import layout
from roomloom.plans.feeds.layout import (
    CLEANSING_RULES,
    PERIOD_LIST,
    ROOM_KEY,
    RUN_ROOM_KEY,
    Feeds,
)
from roomloom.sources.plain_tables import save_table
from roomloom.sources.tables import FEED_COLUMNS, read_table
from roomloom.sources.workspace import resolve_output_folder


def with_clean_keys(feed: DataFrame) -> DataFrame:
    """Cleanse only the property code and room id of a raw feed."""
    return cleanse(feed, CLEANSING_RULES, ROOM_KEY)


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows whose cleansed property code or room id is null."""
    return filter_without_pushdown(df, all_not_null(ROOM_KEY))


def select_by_clean_key(
    feed: DataFrame, select_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``select_rows`` to the rows with non-null cleansed keys, then restore the raw keys.

    This way only the selected rows need full cleansing.
    """
    raw_key_mapping = {f"_raw_{name}": name for name in ROOM_KEY}
    feed_with_raw_keys = feed.withColumns(
        {raw_name: col(name) for raw_name, name in raw_key_mapping.items()}
    )
    return (
        select_rows(drop_null_keys(with_clean_keys(feed_with_raw_keys)))
        .drop(*ROOM_KEY)
        .withColumnsRenamed(raw_key_mapping)
    )


def to_typed_rooms(rooms: DataFrame) -> DataFrame:
    """Cleanse and cast raw rooms. Columns outside the feed schema pass through unchanged."""
    return conform(
        cleanse(rooms, CLEANSING_RULES, FEED_COLUMNS["rooms"]), layout.ROOM_FIELDS
    )


def to_typed_setups(setups: DataFrame) -> DataFrame:
    """Cleanse and cast raw setups."""
    return conform(
        cleanse(setups, CLEANSING_RULES, FEED_COLUMNS["setups"]), layout.SETUP_FIELDS
    )


def cleanse_components(components: DataFrame) -> DataFrame:
    """Cleanse raw components; all feed columns remain strings."""
    return cleanse(components, CLEANSING_RULES, FEED_COLUMNS["components"])


def to_typed_feeds(feeds: Feeds) -> Feeds:
    """Cleanse and cast all three raw feeds."""
    components = cleanse_components(feeds.components)
    return Feeds(to_typed_rooms(feeds.rooms), components, to_typed_setups(feeds.setups))


@cache
def _unavailable_periods() -> Column:
    return closures(col("statusCode"), col("startdatetime"), col("enddatetime"))


def drop_validity_window(rooms: DataFrame) -> DataFrame:
    """Drop the validity window from typed rooms."""
    return rooms.drop("startdatetime", "enddatetime")


def with_periods(rooms: DataFrame) -> DataFrame:
    """Replace the validity window of typed rooms with an array of unavailable periods."""
    return drop_validity_window(rooms.withColumn(PERIOD_LIST, _unavailable_periods()))


def pack_setups(setups: DataFrame, keys: Sequence[str] = RUN_ROOM_KEY) -> DataFrame:
    """Pack each typed setup into a document struct alongside its room's join keys."""
    return pack_struct(setups, keys, layout.SETUP_LIST, layout.SETUP_ITEM)


def pack_components(
    components: DataFrame, keys: Sequence[str] = RUN_ROOM_KEY
) -> DataFrame:
    """Pack each cleansed component into a document struct alongside its room's join keys."""
    return pack_struct(components, keys, layout.PART_LIST, layout.PART_ITEM)


def with_children(
    rooms: DataFrame,
    typed_feeds: Feeds,
    keys: Sequence[str] = RUN_ROOM_KEY,
    latest_by: Sequence[str] = (),
    placement: KeyPartitioner | None = None,
) -> DataFrame:
    """Add the setup and component arrays to rows derived from ``typed_feeds.rooms``.

    With ``latest_by``, keep only the latest row per key, ordered by those columns.
    """
    children = [
        pack_setups(typed_feeds.setups, keys),
        pack_components(typed_feeds.components, keys),
    ]
    return nest(rooms, children, keys, typed_feeds.rooms, latest_by, placement)


def build_nested_rooms(typed_feeds: Feeds) -> DataFrame:
    """Add the setup, component and unavailable period arrays to each typed room."""
    return with_periods(with_children(typed_feeds.rooms, typed_feeds))


def with_published_id(rooms: DataFrame) -> DataFrame:
    """Rename the room id column to the casing used in documents and published tables."""
    return rooms.withColumnRenamed("functionroomid", "functionRoomId")


def with_document(nested_rooms: DataFrame) -> DataFrame:
    """Add each nested room's JSON document as ``json_content``."""
    documents = with_json(
        with_published_id(nested_rooms), "json_content", layout.DOCUMENT_FIELDS
    )
    return documents.withColumnRenamed("functionRoomId", "functionroomid")


def build_documents(feeds: Feeds) -> DataFrame:
    """Transform raw feeds into nested rooms with their ``json_content``."""
    return with_document(build_nested_rooms(to_typed_feeds(feeds)))


def explode_periods(rooms: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per unavailable period of each typed room."""
    exploded = rooms.select(
        *keep_columns, posexplode(_unavailable_periods()).alias("position", "period")
    )
    return exploded.select(
        *keep_columns, (col("position") + 1).alias("period_no"), "period.*"
    )


def cleanse_rooms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cleanse every string column of the rooms feed and save the result as ``cleansed_rooms``.

    Rules apply in this order: scoped overrides, line breaks, reserved characters (masked in
    identifiers, removed elsewhere), leading and trailing spaces, and null markers. No row is dropped.
    """
    rooms = cleanse(read_table(spark, data_dir, "room_headers"), CLEANSING_RULES)
    return save_table(rooms, f"{resolve_output_folder(spark, output)}/cleansed_rooms")


def type_rooms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rename and cast the cleansed room columns and save the result as ``typed_rooms``.

    A missing name defaults to the room id, missing imperial measurements default to zero, and
    missing validity bounds are open-ended. Unparseable values become null instead of failing the job.
    """
    rooms = with_published_id(
        to_typed_rooms(read_table(spark, data_dir, "room_headers"))
    )
    return save_table(rooms, f"{resolve_output_folder(spark, output)}/typed_rooms")


def type_setups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cleanse and cast the setups feed and save it as the flat table ``typed_setups``."""
    setups = to_typed_setups(read_table(spark, data_dir, "room_setups"))
    return save_table(setups, f"{resolve_output_folder(spark, output)}/typed_setups")


def unavailable_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the one or two unavailable periods derived from each room record."""
    rooms = to_typed_rooms(read_table(spark, data_dir, "room_headers"))
    return explode_periods(rooms, ["record_id", *RUN_ROOM_KEY])


def nest_rooms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the typed rooms with their setups, components and periods as ``nested_rooms``.

    Child rows are joined to room records on run, property and room id.
    """
    rooms = with_published_id(
        build_nested_rooms(to_typed_feeds(Feeds.read(spark, data_dir)))
    )
    return save_table(rooms, f"{resolve_output_folder(spark, output)}/nested_rooms")


def room_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room record's JSON document and its size in UTF-8 bytes."""
    json_size = octet_length("json_content").cast("bigint").alias("json_size")
    documents = build_documents(Feeds.read(spark, data_dir))
    return documents.select("record_id", *RUN_ROOM_KEY, "json_content", json_size)
