"""Deduplicate room records within and across runs.

A *room* is identified by a cleansed property code and room id, both non-null. Its *delivery* in a
run is its last record in that run. Runs are ordered by extraction time, not arrival time, and runs
missing from ``export_runs`` are ignored. A room's *current* record is its latest delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, sha2, unhex

from roomloom import settings
from roomloom.operators.relational import (
    get_latest_per_key,
    join_lookup,
    disable_broadcast,
    filter_without_pushdown,
)
from roomloom.operators.timeline import Timeline
from roomloom.plans.feeds.layout import ROOM_KEY, RUN_ROOM_KEY, Feeds
from roomloom.plans.feeds.parameters import filter_runs_with_rooms
from roomloom.plans.feeds.rooms import (
    select_by_clean_key,
    build_documents,
    drop_null_keys,
    to_typed_feeds,
    to_typed_rooms,
    to_typed_setups,
    with_children,
    with_clean_keys,
    with_document,
    with_periods,
)
from roomloom.sources.tables import read_table

RUN_ORDER = ["extracted_at", "run_id"]
RECORD_ORDER = [*RUN_ORDER, "record_id"]


def with_run_times(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``extracted_at`` and ``arrived_at``, dropping rows from unknown runs."""
    return join_lookup(
        df, runs.select("run_id", "extracted_at", "arrived_at"), ["run_id"], "inner"
    )


def get_delivery_records(rooms: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the raw record of each delivery, with its run timestamps."""
    timestamped = with_run_times(rooms, runs)
    return select_by_clean_key(
        timestamped, lambda df: get_latest_per_key(df, RUN_ROOM_KEY, ["record_id"])
    )


def get_current_records(rooms: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the raw current record of each room, with its run timestamps."""
    timestamped = with_run_times(rooms, runs)
    return select_by_clean_key(
        timestamped, lambda df: get_latest_per_key(df, ROOM_KEY, RECORD_ORDER)
    )


def get_delivery_keys(rooms: DataFrame, runs: DataFrame) -> DataFrame:
    """Return only the room key, ``run_id``, ``extracted_at`` and ``record_id`` of each delivery."""
    records = drop_null_keys(with_clean_keys(with_run_times(rooms, runs)))
    return records.groupBy(*ROOM_KEY, *RUN_ORDER).agg(
        F.max("record_id").alias("record_id")
    )


def build_delivery_documents(feeds: Feeds, runs: DataFrame) -> DataFrame:
    """Build the document of each delivery, with a ``digest`` for cheap change detection."""
    rooms = drop_null_keys(to_typed_rooms(with_run_times(feeds.rooms, runs)))
    nested = with_children(rooms, to_typed_feeds(feeds), latest_by=["record_id"])
    documents = with_document(with_periods(nested))
    digest = unhex(sha2("json_content", 256)).alias("digest")
    return documents.select(
        *ROOM_KEY, *RECORD_ORDER, "arrived_at", "json_content", digest
    )


def read_current_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed current record of each room."""
    rooms = read_table(spark, data_dir, "room_headers")
    return to_typed_rooms(
        get_current_records(rooms, read_table(spark, data_dir, "export_runs"))
    )


def read_current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current document of each room, with its extraction timestamp."""
    feeds = Feeds.read(spark, data_dir)
    runs = read_table(spark, data_dir, "export_runs")
    documents = build_documents(
        feeds._replace(rooms=get_current_records(feeds.rooms, runs))
    )
    return documents.select(*ROOM_KEY, "extracted_at", "json_content")


def read_room_setups(
    rooms: DataFrame, data_dir: str, condition: Column | None = None
) -> DataFrame:
    """Read typed setups matching ``condition``, joined to ``rooms`` (one row per room and run)."""
    setups = to_typed_setups(read_table(rooms.sparkSession, data_dir, "room_setups"))
    if condition is not None:
        setups = filter_without_pushdown(setups, condition)
    return join_lookup(disable_broadcast(setups), rooms, RUN_ROOM_KEY, "inner")


def build_run_timeline(
    keys: Sequence[str], order_by: Sequence[str], runs: DataFrame
) -> Timeline:
    """Build a timeline for data with at most one row per key and run.

    ``order_by`` must start with a timestamp column. The run count bounds the rows per key; if it
    exceeds the window row limit, each key is also partitioned by day.
    """
    fits_in_window = runs.count() <= settings.limit(
        runs.sparkSession, settings.MAX_WINDOW_ROWS
    )
    return Timeline(
        keys, order_by, None if fits_in_window else col(order_by[0]).cast("date")
    )


def build_run_range_filters(
    runs: DataFrame, rooms: DataFrame, num_batches: int = 1
) -> list[Column]:
    """Return ``run_id`` filters that split the runs with rooms into batches of similar size.

    Range predicates are pushed down to the scans, which can then skip the files of other runs.
    """
    fractions = [batch / num_batches for batch in range(1, num_batches + 1)]
    min_run_id, max_run_id, quantiles = (
        filter_runs_with_rooms(runs, rooms)
        .agg(F.min("run_id"), F.max("run_id"), percentile_approx("run_id", fractions))
        .first()
    )
    if min_run_id is None:
        return [lit(False)]
    ends = sorted({*quantiles[:-1], max_run_id})
    starts = [min_run_id, *(end + 1 for end in ends[:-1])]
    return [col("run_id").between(start, end) for start, end in zip(starts, ends)]
