"""Room unavailability periods, daily availability and free room search."""

import calendar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_date,
    sequence,
    sort_array,
    struct,
    zip_with,
)

from roomloom import settings
from roomloom.functions.casts import positive_or_null
from roomloom.functions.clock import format_iso_timestamp
from roomloom.operators.intervals import merge_intervals
from roomloom.operators.relational import (
    join_lookup,
    get_top_n_per_key,
    filter_without_pushdown,
)
from roomloom.plans.catalog.deliveries import read_current_rooms, read_room_setups
from roomloom.plans.feeds.layout import ROOM_KEY, RUN_ROOM_KEY
from roomloom.plans.feeds.rooms import drop_null_keys, explode_periods, to_typed_rooms
from roomloom.sources.tables import read_table


def one_second() -> Column:
    """Return a one-second interval. Periods separated by this step are adjacent."""
    return expr("INTERVAL 1 SECOND")


def read_usable_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unavailability periods with a non-null room key and ``start <= end``."""
    rooms = drop_null_keys(to_typed_rooms(read_table(spark, data_dir, "room_headers")))
    periods = explode_periods(rooms, RUN_ROOM_KEY).select(
        *RUN_ROOM_KEY,
        col("startDateTime").try_cast("timestamp_ntz").alias("start"),
        col("endDateTime").try_cast("timestamp_ntz").alias("end"),
    )
    return filter_without_pushdown(periods, col("start") <= col("end"))


def format_period_bounds() -> list[Column]:
    """Format ``start`` and ``end`` as ISO timestamps named ``period_start`` and ``period_end``."""
    return [
        format_iso_timestamp(col(bound)).alias(f"period_{bound}")
        for bound in ("start", "end")
    ]


def merged_unavailability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent unavailability periods per run and room."""
    merged = merge_intervals(
        read_usable_periods(spark, data_dir), RUN_ROOM_KEY, one_second()
    )
    return merged.select(
        *RUN_ROOM_KEY, *format_period_bounds(), col("sources").alias("source_periods")
    )


def _find_free_intervals(
    rooms: DataFrame, blocked_intervals: DataFrame, last_day: int
) -> DataFrame:
    """Return the gaps between each room's blocked intervals as zero-based day-of-year ranges.

    Each room also gets a full-year interval with ``free`` set to false, used to count total rooms.
    """
    room_cols = [*ROOM_KEY, "places"]
    # Rooms that are never blocked get a sentinel interval on the day before the year starts.
    intervals = join_lookup(rooms, blocked_intervals, RUN_ROOM_KEY).fillna(
        -1, ["start", "end"]
    )
    # A room has fewer merged intervals than there are days in a year, so these arrays stay small.
    gap_starts = sort_array(array_append(collect_list(col("end") + 1), 0))
    gap_ends = sort_array(array_append(collect_list(col("start") - 1), last_day))
    merged = merge_intervals(intervals, room_cols, lit(1))
    gap_bounds = merged.groupBy(*room_cols).agg(
        gap_starts.alias("first"), gap_ends.alias("last")
    )

    def build_interval(start: Column, end: Column, free: bool = True) -> Column:
        return struct(start.alias("first"), end.alias("last"), lit(free).alias("free"))

    gaps = zip_with("first", "last", lambda start, end: build_interval(start, end))
    full_year = build_interval(lit(0), lit(last_day), free=False)
    return gap_bounds.select(*room_cols, inline(array_append(gaps, full_year))).where(
        "first <= last"
    )


def availability_calendar(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Return daily availability and free capacity of each property's current rooms for a year.

    A room is blocked on a day if it is unavailable for any second of it. Rooms with the same free
    interval are aggregated before intervals are exploded into days.
    """
    year_start = make_date(lit(year), lit(1), lit(1))
    last_day = 365 if calendar.isleap(year) else 364
    rooms = read_current_rooms(spark, data_dir).select(
        *RUN_ROOM_KEY, positive_or_null(col("maximumOccupancy")).alias("places")
    )
    blocked_intervals = read_usable_periods(spark, data_dir).select(
        *RUN_ROOM_KEY,
        greatest(datediff(col("start").cast("date"), year_start), lit(0)).alias(
            "start"
        ),
        least(datediff(col("end").cast("date"), year_start), lit(last_day)).alias(
            "end"
        ),
    )
    interval_totals = (
        _find_free_intervals(
            rooms, blocked_intervals.where("start <= end").distinct(), last_day
        )
        .groupBy("propertycode", "first", "last", "free")
        .agg(
            count("*").alias("rooms"),
            F.sum("places").alias("places"),
            F.max("places").alias("largest"),
        )
    )
    # Repartition first: intervals are bounded per property, but each explodes into up to 366 rows.
    days = interval_totals.repartition(
        settings.get_shuffle_partitions(spark), "propertycode"
    ).withColumn("day", explode(sequence("first", "last")))
    free_rooms = expr("sum(if(free, rooms, 0))")
    calendar_day = date_add(year_start, "day").alias("calendar_day")
    return days.groupBy("propertycode", calendar_day).agg(
        free_rooms.alias("free_rooms"),
        (expr("sum(if(free, 0, rooms))") - free_rooms).alias("blocked_rooms"),
        expr("sum(if(free, places, 0))").alias("free_occupancy"),
        expr("max(if(free, largest, NULL))").alias("largest_free"),
    )


def free_room_search(
    spark: SparkSession,
    data_dir: str,
    *,
    guests: int = 80,
    starts: str = "2024-11-12T00:00:00",
    ends: str = "2024-11-14T23:59:59",
    choices: int = 3,
) -> DataFrame:
    """Find each property's best-fitting current rooms that are free for an event.

    Each room is returned with its smallest setup that seats the guests, ranked by ascending capacity.
    """
    event_start, event_end = (
        lit(bound).cast("timestamp_ntz") for bound in (starts, ends)
    )
    overlaps_event = (col("start") <= event_end) & (col("end") >= event_start)
    blocked_rooms = (
        read_usable_periods(spark, data_dir).where(overlaps_event).select(*RUN_ROOM_KEY)
    )
    rooms = read_current_rooms(spark, data_dir).select(*RUN_ROOM_KEY)
    free_rooms = join_lookup(rooms, blocked_rooms.distinct(), RUN_ROOM_KEY, "left_anti")

    candidates = read_room_setups(free_rooms, data_dir, col("capacity") >= guests)
    smallest_setups = get_top_n_per_key(
        candidates, ROOM_KEY, ["capacity", asc_nulls_last("setup_name")], 1, "fit"
    )
    order_cols = ["capacity", "functionroomid"]
    top_rooms = get_top_n_per_key(
        smallest_setups, ["propertycode"], order_cols, choices, "choice_no"
    )
    return top_rooms.select(
        "propertycode", "choice_no", "functionroomid", "setup_name", "capacity"
    )
