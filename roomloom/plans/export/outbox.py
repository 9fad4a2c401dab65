"""Outbox for the hourly content sync, listing the rooms and files changed in the previous hour.

Rooms and content files are both *items* of a property, and every delivery or upload is a *version*
of an item. The outbox's ledger stores each version's timestamps and digest. It is committed together
with the resulting outbox rows, so each document is built and each file parsed only once, and an
interrupted job neither loses nor duplicates a change.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    regexp_extract,
    sha2,
    sort_array,
    to_json,
    unhex,
    when,
)

from roomloom.functions.clock import hour_start
from roomloom.operators.relational import (
    broadcast_if_small,
    get_latest_per_key,
    join_lookup,
)
from roomloom.operators.timeline import Timeline
from roomloom.plans.catalog.deliveries import (
    build_delivery_documents,
    build_run_range_filters,
)
from roomloom.plans.content.parsing import parse_uploads
from roomloom.plans.feeds.layout import Feeds
from roomloom.sources.store import StoredTable
from roomloom.sources.tables import read_table
from roomloom.sources.workspace import ScratchSpace, resolve_output_folder

_PROPERTY_PATH_PATTERN = r"\Acontent/([^/]+)/"
_ITEM_KEY = ["kind", "propertycode", "item"]
_VERSION_ORDER = ["edited_at", "input_id"]
_VERSION_COLUMNS = [*_ITEM_KEY, *_VERSION_ORDER, "arrived_at", "digest"]
_ENTRY_KEY = ["sync_at", "propertycode"]


def _next_sync_hour() -> Column:
    """Return the first hour boundary strictly after ``arrived_at``."""
    return (hour_start(col("arrived_at")) + expr("INTERVAL 1 HOUR")).alias("sync_at")


def _filter_unprocessed(
    inputs: DataFrame, id_column: str, kind: str, outbox: StoredTable
) -> DataFrame:
    """Return the runs or uploads that are not yet recorded in the ledger."""
    processed_ids = (
        outbox.ledger()
        .where(col("kind") == kind)
        .select(col("input_id").alias(id_column))
    )
    return inputs.join(processed_ids.distinct(), id_column, "left_anti")


def _build_room_versions(
    feeds: Feeds, runs: DataFrame, outbox: StoredTable, scratch: ScratchSpace
) -> DataFrame:
    """Build one version row per room delivery in the unprocessed runs."""
    if outbox.exists:
        runs = scratch.table(_filter_unprocessed(runs, "run_id", "room", outbox))
    # Run ids may not follow arrival order, so the range can include child rows of many other runs.
    run_ids = broadcast_if_small(runs.select("run_id"))
    feeds_in_range = feeds.where(*build_run_range_filters(runs, feeds.rooms))
    new_feeds = Feeds(
        *(
            join_lookup(feed, run_ids, ["run_id"], "left_semi")
            for feed in feeds_in_range
        )
    )
    documents = build_delivery_documents(new_feeds, runs)
    columns = [
        "propertycode",
        "functionroomid",
        "extracted_at",
        "run_id",
        "arrived_at",
        "digest",
    ]
    return documents.select(lit("room"), *columns).toDF(*_VERSION_COLUMNS)


def _build_file_versions(
    uploads: DataFrame, outbox: StoredTable, scratch: ScratchSpace
) -> DataFrame:
    """Build one version row per new property upload. Unreadable uploads get a null digest."""
    uploads = uploads.where(col("file_path").rlike(_PROPERTY_PATH_PATTERN))
    if outbox.exists:
        new_ids = scratch.table(
            _filter_unprocessed(
                uploads.select("upload_id"), "upload_id", "file", outbox
            )
        )
        # The range filter is pushed down to the scan, which skips file contents from earlier batches.
        bounds = new_ids.agg(F.min("upload_id"), F.max("upload_id")).first()
        uploads_in_range = uploads.where(col("upload_id").between(*bounds))
        uploads = uploads_in_range.join(
            broadcast_if_small(new_ids), "upload_id", "left_semi"
        )
    property_code = regexp_extract("file_path", _PROPERTY_PATH_PATTERN, 1)
    content = when(col("outcome") == "ok", to_json(array("title", "body")))
    columns = [
        "file_path",
        "modified_at",
        "upload_id",
        "arrived_at",
        unhex(sha2(content, 256)),
    ]
    return (
        parse_uploads(uploads)
        .select(lit("file"), property_code, *columns)
        .toDF(*_VERSION_COLUMNS)
    )


def _read_prior_versions(
    outbox: StoredTable, affected_properties: DataFrame
) -> DataFrame:
    """Read the ledger versions needed to recompute each affected property from ``since`` onward.

    For earlier hours, only each item's latest version is needed. It gets a null ``sync_at``.
    """
    history = join_lookup(
        outbox.ledger().dropna(subset="digest"),
        affected_properties,
        ["propertycode"],
        "inner",
    )
    history = history.select("*", _next_sync_hour())
    is_before_cutoff = col("sync_at") < col("since")
    baseline = get_latest_per_key(
        history.where(is_before_cutoff), _ITEM_KEY, _VERSION_ORDER
    ).drop("sync_at")
    return (
        history.where(~is_before_cutoff)
        .unionByName(baseline, allowMissingColumns=True)
        .drop("since")
    )


def _entries(versions: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Aggregate changed items by ``sync_at`` and property, with cumulative distinct item counts."""
    timeline = Timeline(
        _ITEM_KEY, ["arrived_at", "input_id"], col("arrived_at").cast("date")
    )
    changes = timeline.changes(versions, _VERSION_ORDER, "digest")
    changes = scratch.table(changes.select("sync_at", *_ITEM_KEY, "is_first"))
    is_room = col("kind") == "room"
    is_file = col("kind") == "file"

    def collect_items(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("item"))))

    def cumulative_count(condition: Column) -> Column:
        window = Window.partitionBy("propertycode").orderBy("sync_at")
        return F.sum(count_if(condition & col("is_first"))).over(window)

    # Compute the counts separately from the lists, so a property's window task only handles two
    # numbers per hour.
    counts = changes.groupBy(*_ENTRY_KEY).agg(
        cumulative_count(is_room).alias("room_count"),
        cumulative_count(is_file).alias("file_count"),
    )
    item_lists = (
        changes.dropna(subset="sync_at")
        .groupBy(*_ENTRY_KEY)
        .agg(
            collect_items(is_room).alias("room_ids"),
            collect_items(is_file).alias("file_paths"),
        )
    )
    return item_lists.join(counts, _ENTRY_KEY)


def update_outbox(
    feeds: Feeds, runs: DataFrame, uploads: DataFrame, outbox: StoredTable
) -> None:
    """Update the outbox with the changes from unprocessed runs and uploads.

    Rows for new hours are appended. If late data arrives for an hour already written for a
    property, that property's rows are recomputed from that hour onward; earlier hours never change.
    """
    with ScratchSpace(outbox.spark) as scratch:
        room_versions = _build_room_versions(feeds, runs, outbox, scratch)
        new_versions = scratch.table(
            room_versions.union(_build_file_versions(uploads, outbox, scratch))
        )
        valid_versions = new_versions.dropna(subset="digest").select(
            "*", _next_sync_hour()
        )
        if not outbox.exists:
            outbox.append(_entries(valid_versions, scratch), ledger=new_versions)
        elif not new_versions.isEmpty():
            first_hours = valid_versions.groupBy("propertycode").agg(
                F.min("sync_at").alias("since")
            )
            affected_properties = broadcast_if_small(scratch.table(first_hours))
            entries = _entries(
                valid_versions.unionByName(
                    _read_prior_versions(outbox, affected_properties)
                ),
                scratch,
            )
            existing_entries = join_lookup(
                outbox.read(), affected_properties, ["propertycode"], "inner"
            )
            if existing_entries.where("sync_at >= since").isEmpty():
                outbox.append(entries, ledger=new_versions)
            else:
                unchanged_entries = existing_entries.where("sync_at < since").drop(
                    "since"
                )
                outbox.upsert(
                    unchanged_entries.unionByName(entries),
                    ["propertycode"],
                    ledger=new_versions,
                )


def _compute_hour_boundaries(arrivals: DataFrame, num_batches: int) -> list[datetime]:
    """Return the hour boundaries that split the arrival time range into equal intervals."""
    hour = hour_start(col("arrived_at"))
    bounds = arrivals.agg(
        F.min(hour).cast("string"), F.max(hour).cast("string")
    ).first()
    if bounds[0] is None:
        return []
    first_hour, last_hour = map(datetime.fromisoformat, bounds)
    total_hours = (last_hour - first_hour) // timedelta(hours=1)
    return [
        first_hour + timedelta(hours=total_hours * i // num_batches)
        for i in range(1, num_batches)
    ]


def hourly_sync_outbox(
    spark: SparkSession, data_dir: str, output: str | None = None, *, starts: int = 2
) -> DataFrame:
    """For each hourly sync, list the properties whose rooms or files changed in the previous hour.

    A room has changed if the incremental export sends it. A file under ``content/<property>/`` has
    changed if its parsed title or body differs, unless a later edit arrived before it. Each row
    lists the changed ``room_ids`` and ``file_paths`` with their cumulative distinct counts.

    The rows are stored in the ``sync_outbox`` table. A new table is backfilled in ``starts``
    batches, each committed separately; after that, a single batch processes all new input.
    """
    outbox = StoredTable(spark, f"{resolve_output_folder(spark, output)}/sync_outbox")
    feeds = Feeds.read(spark, data_dir)
    runs = read_table(spark, data_dir, "export_runs")
    uploads = read_table(spark, data_dir, "content_files")
    if not outbox.exists:
        arrivals = runs.select("arrived_at").union(uploads.select("arrived_at"))
        for cutoff in _compute_hour_boundaries(arrivals, starts):
            is_before_cutoff = col("arrived_at") < lit(cutoff.isoformat()).cast(
                "timestamp_ntz"
            )
            update_outbox(
                feeds,
                runs.where(is_before_cutoff),
                uploads.where(is_before_cutoff),
                outbox,
            )
    update_outbox(feeds, runs, uploads, outbox)
    return outbox.read()
