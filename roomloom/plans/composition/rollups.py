"""Roll up unavailability and area from component rooms to combined rooms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    max_by,
    when,
)

from roomloom.functions.casts import positive_or_null
from roomloom.operators.intervals import label_interval_groups, merge_intervals
from roomloom.operators.relational import join_lookup, disable_broadcast
from roomloom.plans.composition.structure import (
    component_closure,
    compute_footprints,
    read_links,
)
from roomloom.plans.feeds.layout import RUN_PROPERTY_KEY, RUN_ROOM_KEY
from roomloom.plans.feeds.rooms import to_typed_rooms
from roomloom.plans.planning.availability import (
    one_second,
    format_period_bounds,
    read_usable_periods,
)
from roomloom.sources.tables import read_table
from roomloom.sources.workspace import materialize


def inherited_unavailability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each combined room's unavailable periods with those of every room it contains.

    ``source_rooms`` counts the rooms contributing to a merged period, and ``has_own`` indicates
    whether the combined room is one of them.
    """
    links = read_links(spark, data_dir)
    combined_ids = (
        links.select(*RUN_PROPERTY_KEY, "source").toDF(*RUN_ROOM_KEY).distinct()
    )
    periods = merge_intervals(
        read_usable_periods(spark, data_dir), RUN_ROOM_KEY, one_second()
    )
    inherited_periods = join_lookup(
        disable_broadcast(compute_footprints(links, combined_ids)).withColumnRenamed(
            "source", "functionroomid"
        ),
        periods.drop("sources").withColumnRenamed("functionroomid", "target"),
        [*RUN_PROPERTY_KEY, "target"],
        "inner",
    )
    merged_periods = (
        label_interval_groups(
            materialize(inherited_periods), RUN_ROOM_KEY, one_second()
        )
        .groupBy(*RUN_ROOM_KEY, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            count_distinct("target").alias("source_rooms"),
            bool_or(col("target") == col("functionroomid")).alias("has_own"),
        )
    )
    return merged_periods.select(
        *RUN_ROOM_KEY, *format_period_bounds(), "source_rooms", "has_own"
    )


def combined_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each combined room's stated area with the total area of its leaf rooms.

    Areas come from each room's last record in the run. The ratio is null if any area is unknown.
    """
    rooms = to_typed_rooms(read_table(spark, data_dir, "room_headers"))
    area = positive_or_null(max_by("areaInSquareFeet", "record_id").cast("double"))
    areas = rooms.groupBy(*RUN_ROOM_KEY).agg(area.alias("stated_area"))

    leaves = component_closure(spark, data_dir).where("is_leaf")
    join_keys = [*RUN_PROPERTY_KEY, "base_id"]
    leaf_totals = (
        join_lookup(leaves, areas.toDF(*join_keys, "area"), join_keys)
        .groupBy(*RUN_ROOM_KEY)
        .agg(
            count("*").alias("leaf_count"),
            count_if(isnull("area")).alias("unknown_leaves"),
            F.sum("area").alias("leaf_area"),
        )
    )
    ratio = when(col("unknown_leaves") == 0, col("stated_area") / col("leaf_area"))
    metric_columns = ["leaf_count", "unknown_leaves", "stated_area", "leaf_area"]
    comparison = join_lookup(leaf_totals, areas, RUN_ROOM_KEY)
    return comparison.select(*RUN_ROOM_KEY, *metric_columns, ratio.alias("area_ratio"))
