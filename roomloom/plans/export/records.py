"""Wrap room documents in the nine-column records of the staging table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from roomloom import settings
from roomloom.operators.placement import KeyPartitioner
from roomloom.operators.relational import (
    estimate_frequent_keys,
    join_lookup,
    disable_broadcast,
    filter_without_pushdown,
)
from roomloom.plans.feeds.layout import RUN_ROOM_ID_KEY, PERIOD_LIST, Feeds
from roomloom.plans.feeds.parameters import with_parameters
from roomloom.plans.feeds.rooms import (
    to_typed_feeds,
    with_children,
    with_document,
    with_periods,
)
from roomloom.sources.tables import STAGING_COLUMNS

# Consumers of the staging table use these values to identify a new function-room record.
JSON_TYPE = "F"
PENDING = "PENDING"
JOB_LABEL = "aws glue fr job"

_RECORDS_PER_TILE = 10_000


def staging_records(
    feeds: Feeds,
    runs: DataFrame,
    *,
    id_only: bool = False,
    label: str = JOB_LABEL,
    by_run: bool = False,
) -> DataFrame:
    """Build staging records from raw feeds, each with its ``run_id``.

    By default every room row produces one record, with the child rows of its own property.
    ``id_only`` drops the property from the join key: a room gets the child rows of all properties
    that use its id, and is repeated with the periods of each row with that id, so k such rows
    produce k * k records. See :func:`build_records_for_rooms` for ``by_run``.
    """
    typed_feeds = to_typed_feeds(feeds)
    keep_columns = ["run_id"]
    return build_records_for_rooms(
        typed_feeds.rooms,
        typed_feeds,
        runs,
        keep_columns,
        id_only=id_only,
        label=label,
        by_run=by_run,
    )


def build_records_for_rooms(
    rooms: DataFrame,
    typed_feeds: Feeds,
    runs: DataFrame,
    keep_columns: Sequence[str],
    *,
    id_only: bool = False,
    label: str = JOB_LABEL,
    by_run: bool = False,
) -> DataFrame:
    """Build staging records for a subset of the typed rooms, with ``keep_columns`` first.

    With ``by_run``, each run's records are clustered in a few partitions, ready to be written to its
    file. A typical run is then built in one task, so its documents are never shuffled. A run that is
    oversized, or whose records fan out under ``id_only``, is built across all tasks and then
    rebalanced by ``run_id``.
    """

    def build(
        rooms: DataFrame, typed_feeds: Feeds, placement: KeyPartitioner | None = None
    ) -> DataFrame:
        # Join the parameters while rows are still narrow.
        rooms = with_parameters(rooms, runs, placement)
        if id_only:
            nested = with_partner_periods(
                with_children(rooms, typed_feeds, RUN_ROOM_ID_KEY), typed_feeds.rooms
            )
        else:
            nested = with_periods(
                with_children(rooms, typed_feeds, placement=placement)
            )
        return to_file_layout(
            with_staging_columns(with_document(nested), keep_columns, label),
            keep_columns,
        )

    if not by_run:
        return build(rooms, typed_feeds)
    if id_only:
        return build(rooms, typed_feeds).hint("rebalance", "run_id")
    placement = KeyPartitioner.fitting(typed_feeds.stacked_keys(), "run_id")
    if not placement.oversized:
        return build(rooms, typed_feeds, placement)
    is_oversized = placement.is_oversized()
    rebalanced = build(rooms.where(is_oversized), typed_feeds.where(is_oversized)).hint(
        "rebalance", "run_id"
    )
    return build(
        rooms.where(~is_oversized), typed_feeds.where(~is_oversized), placement
    ).union(rebalanced)


def with_staging_columns(
    documents: DataFrame, keep_columns: Sequence[str], label: str = JOB_LABEL
) -> DataFrame:
    """Project documents, already joined to their run parameters, to the staging table schema."""
    return documents.select(
        *keep_columns,
        lit(JSON_TYPE).alias("json_type"),
        "sync_type",
        col("propertycode").alias("property_code"),
        col("functionroomid").alias("json_id"),
        "json_content",
        lit(PENDING).alias("status"),
        lit(label).alias("create_id"),
        lit(label).alias("update_id"),
        "uuid",
    )


def to_file_layout(records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Reorder the staging columns and uppercase their names to match the staging file layout."""
    return records.select(*keep_columns, *map(str.lower, STAGING_COLUMNS)).toDF(
        *keep_columns, *STAGING_COLUMNS
    )


def with_partner_periods(rooms: DataFrame, typed_rooms: DataFrame) -> DataFrame:
    """Join each room to the periods of every row in ``typed_rooms`` with the same run and room id.

    A room with a null id produces one row with no periods. Identical period lists are deduplicated
    and counted before the join, then expanded afterwards. Skewed ids are salted across many tasks.
    """
    rooms_with_id = filter_without_pushdown(
        with_periods(typed_rooms), isnotnull("functionroomid")
    )
    period_lists = rooms_with_id.groupBy(*RUN_ROOM_ID_KEY, PERIOD_LIST).agg(
        count("*").alias("copies")
    )
    hot_key_counts, _ = estimate_frequent_keys(
        rooms_with_id.select(*RUN_ROOM_ID_KEY), math.isqrt(_RECORDS_PER_TILE)
    )
    if hot_key_counts:
        is_hot_key = xxhash64(*RUN_ROOM_ID_KEY).isin(*hot_key_counts) & isnotnull(
            "functionroomid"
        )
        skewed_rows = _join_in_tiles(
            filter_without_pushdown(rooms, is_hot_key), period_lists, hot_key_counts
        )
        regular_rows = join_lookup(
            filter_without_pushdown(rooms, ~is_hot_key), period_lists, RUN_ROOM_ID_KEY
        )
        joined = regular_rows.unionByName(skewed_rows)
    else:
        joined = join_lookup(rooms, period_lists, RUN_ROOM_ID_KEY)
    copy_index = explode_outer(sequence(lit(1), "copies"))
    return joined.withColumn("copies", copy_index).drop("copies")


def _join_in_tiles(
    rooms: DataFrame, period_lists: DataFrame, hot_key_counts: dict[int, int]
) -> DataFrame:
    """Join hot keys by salting period lists into buckets (tiles) and replicating rooms to each."""
    spark = rooms.sparkSession
    num_partitions = settings.get_shuffle_partitions(spark)
    tile_counts = [
        (key, min(k * k // _RECORDS_PER_TILE, k, 4 * num_partitions))
        for key, k in hot_key_counts.items()
    ]
    tile_lookup = broadcast(
        spark.createDataFrame(tile_counts, "_id_hash bigint, _tiles bigint")
    )

    def with_tile_count(df: DataFrame) -> DataFrame:
        return df.join(tile_lookup, xxhash64(*RUN_ROOM_ID_KEY) == col("_id_hash")).drop(
            "_id_hash"
        )

    num_tiles = col("_tiles")
    salt_offset = col("_share")
    salted_periods = (
        with_tile_count(period_lists)
        .withColumn("_share", explode(sequence(lit(0), least("copies", num_tiles) - 1)))
        .withColumn(
            "_tile", (pmod(xxhash64(PERIOD_LIST), num_tiles) + salt_offset) % num_tiles
        )
        .withColumn("copies", ceil((col("copies") - salt_offset) / num_tiles))
        .drop("_tiles", "_share")
    )
    salted_key = [*RUN_ROOM_ID_KEY, "_tile"]
    replicated_rooms = with_tile_count(rooms).withColumn(
        "_tile", explode(sequence(lit(0), num_tiles - 1))
    )
    joined = replicated_rooms.repartition(num_partitions, *salted_key).join(
        disable_broadcast(salted_periods), salted_key
    )
    return joined.drop("_tiles", "_tile")
