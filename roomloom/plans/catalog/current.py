"""Incrementally updated catalogue tables whose final state is independent of run arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, least, max_by, struct, when

from roomloom.operators.relational import get_latest_per_key, join_lookup
from roomloom.operators.timeline import nearest
from roomloom.plans.catalog.deliveries import (
    RECORD_ORDER,
    RUN_ORDER,
    get_delivery_keys,
    build_run_range_filters,
    build_run_timeline,
)
from roomloom.plans.feeds.layout import RUN_PROPERTY_KEY, ROOM_KEY, Feeds
from roomloom.plans.feeds.parameters import filter_runs_with_rooms, with_parameters
from roomloom.plans.feeds.rooms import build_documents
from roomloom.sources.store import StoredTable, newer_than_stored
from roomloom.sources.tables import read_table
from roomloom.sources.workspace import materialize, resolve_output_folder

# The sync type of a run that contains all rooms of a property.
FULL = "FULL"

_LATEST_RECORD_COLUMNS = ["record_id", "run_id", "extracted_at", "json_content"]


def merge_runs(catalog: StoredTable, feeds: Feeds, runs: DataFrame) -> None:
    """Merge unprocessed runs into the catalogue in one commit.

    Documents are built only for each room's latest delivery in those runs.
    """
    new_runs = catalog.unrecorded(runs, "run_id")
    room_stats = materialize(
        get_delivery_keys(feeds.rooms, new_runs)
        .groupBy(*ROOM_KEY)
        .agg(
            max_by("record_id", struct(*RUN_ORDER)).alias("record_id"),
            F.max("extracted_at").alias("extracted_at"),
            count("*").alias("delivery_count"),
            F.min("extracted_at").alias("first_extracted_at"),
        )
        .drop(*ROOM_KEY)
    )
    if catalog.exists and room_stats.isEmpty():
        return
    documents = build_documents(
        feeds._replace(rooms=feeds.rooms.join(room_stats, "record_id"))
    )

    is_newer = newer_than_stored(RUN_ORDER)
    update_exprs = {
        n: when(is_newer, col(n)).otherwise(col(f"stored.{n}"))
        for n in _LATEST_RECORD_COLUMNS
    }
    update_exprs["delivery_count"] = col("delivery_count") + col(
        "stored.delivery_count"
    )
    update_exprs["first_extracted_at"] = least(
        "first_extracted_at", "stored.first_extracted_at"
    )
    merged_runs = filter_runs_with_rooms(new_runs, feeds.rooms).select("run_id")
    catalog.merge(
        documents.select(*ROOM_KEY, *update_exprs),
        ROOM_KEY,
        update=update_exprs,
        ledger=merged_runs,
    )


def apply_syncs(catalog: StoredTable, rooms: DataFrame, runs: DataFrame) -> None:
    """Apply unprocessed runs to the catalogue, updating the properties they contain.

    The ledger records every sync of every property, so a late-arriving delivery is still retired
    by a full sync that was applied before it.
    """
    new_runs = catalog.unrecorded(runs, "run_id")
    if catalog.exists:
        rooms = rooms.where(*build_run_range_filters(new_runs, rooms))
    deliveries = materialize(get_delivery_keys(rooms, new_runs))
    if catalog.exists and deliveries.isEmpty():
        return
    property_runs = with_parameters(
        deliveries.select("propertycode", *RUN_ORDER).distinct(), runs
    )
    syncs = new_syncs = property_runs.drop("uuid")
    candidates = deliveries
    if catalog.exists:
        affected_properties = deliveries.select("propertycode").distinct()
        syncs = syncs.unionByName(
            join_lookup(
                catalog.ledger(), affected_properties, ["propertycode"], "left_semi"
            )
        )
        existing_rooms = catalog.matching(affected_properties)
        candidates = candidates.unionByName(
            existing_rooms.select(*ROOM_KEY, *RECORD_ORDER)
        )

    full_sync = when(col("sync_type") == FULL, struct(*RUN_ORDER))
    timeline = build_run_timeline(["propertycode"], RUN_ORDER, runs)
    retirements = timeline.look_ahead(syncs, next_full=nearest(full_sync)).select(
        *RUN_PROPERTY_KEY,
        isnotnull("next_full").alias("is_retired"),
        col("next_full.run_id").alias("retired_run_id"),
        col("next_full.extracted_at").alias("retired_at"),
    )
    synced_rooms = join_lookup(
        get_latest_per_key(candidates, ROOM_KEY, RUN_ORDER),
        retirements,
        RUN_PROPERTY_KEY,
    )
    catalog.upsert(synced_rooms, ROOM_KEY, ledger=new_syncs)


def current_rooms(
    spark: SparkSession, data_dir: str, output: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Upsert all runs into the ``catalog`` table, which holds each room's latest document.

    Runs are committed in ``batches``, so an interrupted backfill keeps its progress. A
    late-arriving older run increments a room's delivery count but never replaces its document.
    Rooms are never deleted.
    """
    catalog = StoredTable(spark, f"{resolve_output_folder(spark, output)}/catalog")
    feeds = Feeds.read(spark, data_dir)
    runs = read_table(spark, data_dir, "export_runs")
    for batch_filter in build_run_range_filters(
        catalog.unrecorded(runs, "run_id"), feeds.rooms, batches
    ):
        merge_runs(catalog, feeds.where(batch_filter), runs.where(batch_filter))
    return catalog.read()


def catalog_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply full and delta syncs to the ``synced_catalog`` table.

    A room is retired (soft-deleted) by the first full sync of its property after its latest
    delivery, and reactivated if it reappears. A full sync with no rooms retires nothing.
    """
    catalog = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/synced_catalog"
    )
    rooms = read_table(spark, data_dir, "room_headers")
    apply_syncs(catalog, rooms, read_table(spark, data_dir, "export_runs"))
    return catalog.read().select(
        *ROOM_KEY, "record_id", "run_id", "is_retired", "retired_run_id", "retired_at"
    )
