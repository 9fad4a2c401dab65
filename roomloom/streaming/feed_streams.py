"""Streaming jobs that incrementally update tables from the three feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, zeroifnull

from roomloom.functions.clock import hour_start
from roomloom.functions.conditions import all_not_null
from roomloom.operators.relational import get_latest_per_key, join_lookup
from roomloom.plans.catalog.deliveries import RECORD_ORDER, with_run_times
from roomloom.plans.feeds.layout import FEED_TABLES, ROOM_KEY, RUN_ROOM_KEY, Feeds
from roomloom.plans.feeds.rooms import (
    drop_null_keys,
    build_nested_rooms,
    to_typed_feeds,
    to_typed_rooms,
    to_typed_setups,
    with_document,
)
from roomloom.sources.store import StoredTable, newer_than_stored
from roomloom.sources.tables import read_table, stream_table
from roomloom.sources.workspace import resolve_output_folder
from roomloom.streaming.arrivals import (
    Arrivals,
    apply_arrivals,
    get_rows_for_updated_keys,
)

# A run is late if it arrives more than this long after it was extracted.
LATE_THRESHOLD = "INTERVAL 1 HOUR"


def _stream_rooms_with_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    rooms = stream_table(spark, data_dir, "room_headers")
    return to_typed_rooms(
        with_run_times(rooms, read_table(spark, data_dir, "export_runs"))
    )


def stream_room_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the ``room_documents`` table from independent feed streams.

    Child records that arrive before their room are buffered in their stream's log. A document is
    written when its room arrives and rebuilt whenever more child records arrive.
    """
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/room_documents")

    def upsert_documents(
        rooms: Arrivals, components: Arrivals, setups: Arrivals
    ) -> None:
        feeds = Feeds(rooms.new, components.new, setups.new)
        if table.exists:
            feeds = Feeds(
                *get_rows_for_updated_keys([rooms, components, setups], RUN_ROOM_KEY)
            )
        documents = with_document(build_nested_rooms(feeds))
        table.upsert(
            documents.select("record_id", *RUN_ROOM_KEY, "json_content"), ["record_id"]
        )

    raw_feeds = Feeds(
        *(stream_table(spark, data_dir, name) for name in FEED_TABLES.values())
    )
    apply_arrivals(
        table, upsert_documents, keep=True, **to_typed_feeds(raw_feeds).by_name()
    )
    return table.read()


def stream_room_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each room's latest status and validity window into the ``room_status`` table.

    Out-of-order records that are older than the stored record are ignored.
    """
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/room_status")

    def upsert_latest_status(rooms: Arrivals) -> None:
        latest_records = get_latest_per_key(rooms.new, ROOM_KEY, RECORD_ORDER)
        table.merge(latest_records, ROOM_KEY, only_if=newer_than_stored(RECORD_ORDER))

    status_columns = ["status", "statusCode", "startdatetime", "enddatetime"]
    records = drop_null_keys(_stream_rooms_with_run_times(spark, data_dir))
    statuses = records.select(
        *ROOM_KEY, "record_id", "run_id", "extracted_at", *status_columns
    )
    apply_arrivals(table, upsert_latest_status, rooms=statuses)
    return table.read()


def stream_hourly_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count room records and data quality issues per extraction hour in ``hourly_feed_quality``.

    Late records are always counted in their extraction hour; there is no lateness cutoff.
    """
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/hourly_feed_quality"
    )
    metrics = {
        "record_count": lit(True),
        "missing_keys": ~all_not_null(ROOM_KEY),
        "without_area": zeroifnull("areaInSquareFeet") <= 0,
        "late_records": col("arrived_at") > col("extracted_at") + expr(LATE_THRESHOLD),
    }

    def merge_hourly_counts(rooms: Arrivals) -> None:
        counts = rooms.new.groupBy("hour_start").agg(
            *(count_if(m).alias(m) for m in metrics)
        )
        updates = {name: col(name) + col(f"stored.{name}") for name in metrics}
        table.merge(counts, ["hour_start"], update=updates)

    quality_flags = _stream_rooms_with_run_times(spark, data_dir).select(
        hour_start(col("extracted_at")).alias("hour_start"),
        *(condition.alias(name) for name, condition in metrics.items()),
    )
    apply_arrivals(table, merge_hourly_counts, rooms=quality_flags)
    return table.read()


def stream_distinct_setups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate room setups across runs and append new ones to ``distinct_setups``."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/distinct_setups"
    )

    def append_new_setups(setups: Arrivals) -> None:
        new_df = setups.new.distinct()
        if table.exists:
            new_df = join_lookup(
                new_df, table.matching(new_df), new_df.columns, "left_anti"
            )
        table.append(new_df, cluster_by="propertycode")

    typed_setups = drop_null_keys(
        to_typed_setups(stream_table(spark, data_dir, "room_setups"))
    )
    apply_arrivals(table, append_new_setups, setups=typed_setups.drop("run_id"))
    return table.read()
