"""The graph of combined rooms and their base rooms.

A *link* is a directed edge from a combined room to one of its base rooms, scoped to one run and
property. Neither endpoint needs a room record, and links may form cycles.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
)

from roomloom.functions.conditions import all_not_null
from roomloom.operators.cleanse import cleanse
from roomloom.operators.graph import (
    connected_components,
    find_cycle_members,
    shortest_paths,
)
from roomloom.operators.relational import (
    join_lookup,
    generate_pairs_by_key,
    filter_without_pushdown,
)
from roomloom.plans.feeds.layout import (
    LINK_CLEANSING_RULES,
    RUN_PROPERTY_KEY,
    RUN_ROOM_KEY,
)
from roomloom.plans.feeds.rooms import drop_null_keys, with_clean_keys
from roomloom.sources.tables import read_table
from roomloom.sources.workspace import materialize

LINK_COLUMNS = [*RUN_PROPERTY_KEY, "source", "target"]


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct links, from ``source`` to ``target``."""
    components = cleanse(
        read_table(spark, data_dir, "room_components"), LINK_CLEANSING_RULES
    )
    links = components.select(*RUN_ROOM_KEY, "basefunctionroomid").toDF(*LINK_COLUMNS)
    return materialize(
        filter_without_pushdown(links, all_not_null(LINK_COLUMNS)).distinct()
    )


def find_contained_rooms(links: DataFrame) -> DataFrame:
    """Return each combined room's descendants, excluding itself, and their distance in ``hops``."""
    return shortest_paths(links, RUN_PROPERTY_KEY).where("source != target")


def compute_footprints(links: DataFrame, room_ids: DataFrame) -> DataFrame:
    """Return all room-descendant pairs, plus a self-link for each of the distinct ``room_ids``."""
    self_links = room_ids.select(*RUN_ROOM_KEY, "functionroomid").toDF(*LINK_COLUMNS)
    return find_contained_rooms(links).select(*LINK_COLUMNS).union(self_links)


def _get_linked_ids(links: DataFrame) -> DataFrame:
    endpoints = explode(array("source", "target")).alias("functionroomid")
    return links.select(*RUN_PROPERTY_KEY, endpoints)


def component_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure: all rooms that each combined room contains, at any depth.

    ``link_depth`` is the shortest path length. A leaf is a room with no outgoing links.
    """
    links = read_links(spark, data_dir)
    join_keys = [*RUN_PROPERTY_KEY, "target"]
    parents = links.select(*RUN_PROPERTY_KEY, "source", lit(True)).toDF(
        *join_keys, "divisible"
    )
    return join_lookup(
        find_contained_rooms(links), parents.distinct(), join_keys
    ).select(
        *RUN_PROPERTY_KEY,
        col("source").alias("functionroomid"),
        col("target").alias("base_id"),
        col("hops").alias("link_depth"),
        isnull("divisible").alias("is_leaf"),
    )


def composition_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms that are part of a cycle, grouping those that contain each other."""
    members = find_cycle_members(read_links(spark, data_dir), RUN_PROPERTY_KEY)
    return members.withColumnRenamed("node", "functionroomid")


def room_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rooms into physical spaces using the connected components of the link graph.

    ``group_id`` is the smallest room ID in the group. An unlinked room forms its own group.
    """
    links = read_links(spark, data_dir)
    rooms = drop_null_keys(with_clean_keys(read_table(spark, data_dir, "room_headers")))
    room_refs = rooms.select(*RUN_ROOM_KEY, lit(True).alias("has_record")).union(
        _get_linked_ids(links).withColumn("has_record", lit(False))
    )
    nodes = room_refs.groupBy(*RUN_ROOM_KEY).agg(
        bool_or("has_record").alias("has_record")
    )

    group_keys = [*RUN_PROPERTY_KEY, "group_id"]
    non_root_nodes = materialize(
        connected_components(links, RUN_PROPERTY_KEY).toDF(*RUN_ROOM_KEY, "group_id")
    )
    group_sizes = non_root_nodes.groupBy(*group_keys).agg(
        (count("*") + 1).alias("group_size")
    )
    assignments = nodes.join(non_root_nodes, RUN_ROOM_KEY, "left").withColumn(
        "group_id", coalesce("group_id", "functionroomid")
    )
    with_sizes = join_lookup(assignments, group_sizes, group_keys).fillna(
        1, "group_size"
    )
    return with_sizes.select(*RUN_ROOM_KEY, "group_id", "group_size", "has_record")


def conflicting_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of rooms that cannot be booked together because they share floor space.

    Pairs are generated only from IDs in both rooms' footprints, so every candidate is a conflict.
    Two sections of one combined room do not conflict.
    """
    links = read_links(spark, data_dir)
    footprints = materialize(
        compute_footprints(links, _get_linked_ids(links).distinct())
    )
    pairs = generate_pairs_by_key(footprints, [*RUN_PROPERTY_KEY, "target"], "source")
    a_contains_b = bool_or(col("target") == col("room_b"))
    b_contains_a = bool_or(col("target") == col("room_a"))
    relation = (
        when(a_contains_b & b_contains_a, "cycle")
        .when(a_contains_b, "a_contains_b")
        .when(b_contains_a, "b_contains_a")
        .otherwise("overlap")
    )
    return (
        pairs.withColumnsRenamed({"first": "room_a", "second": "room_b"})
        .groupBy(*RUN_PROPERTY_KEY, "room_a", "room_b")
        .agg(relation.alias("relation"), count("*").alias("shared_count"))
    )
