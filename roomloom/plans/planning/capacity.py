"""Seating layout capacity reports and setup name standardization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, log, struct, when

from roomloom.functions.casts import positive_or_null
from roomloom.functions.text import normalize_ascii_letters, ascii_lower
from roomloom.operators.quantiles import exact_percentile
from roomloom.operators.relational import join_lookup, filter_without_pushdown
from roomloom.operators.spelling import find_best_fuzzy_matches
from roomloom.plans.catalog.deliveries import read_current_rooms, read_room_setups
from roomloom.plans.feeds.layout import ROOM_KEY, RUN_ROOM_KEY
from roomloom.plans.feeds.rooms import to_typed_setups
from roomloom.sources.tables import read_table
from roomloom.sources.workspace import materialize

# Maps each chart column to its accepted setup names, normalized to lowercase letters.
CHART_LAYOUTS = {
    "theatre": ("theatre", "theater"),
    "banquet": ("banquet",),
    "classroom": ("classroom",),
    "reception": ("reception",),
    "ushape": ("ushape",),
    "conference": ("conference",),
}
OTHER_LAYOUTS = "other_layouts"
# Area per guest is an outlier if it differs from the layout median by more than this factor.
OUTLIER_FACTOR = 4


def capacity_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current room with its maximum capacity in each seating layout."""
    normalized_name = normalize_ascii_letters(col("setup_name"))
    setups = to_typed_setups(read_table(spark, data_dir, "room_setups")).select(
        *RUN_ROOM_KEY,
        normalized_name.alias("layout"),
        positive_or_null(col("capacity")).alias("capacity"),
    )
    layout = col("layout")
    layout_conditions = {
        name: layout.isin(*spellings) for name, spellings in CHART_LAYOUTS.items()
    }
    known_spellings = [
        spelling for spellings in CHART_LAYOUTS.values() for spelling in spellings
    ]
    layout_conditions[OTHER_LAYOUTS] = layout.isNull() | ~layout.isin(known_spellings)
    chart = setups.groupBy(*RUN_ROOM_KEY).agg(
        *(
            F.max(when(condition, col("capacity"))).alias(name)
            for name, condition in layout_conditions.items()
        )
    )
    rooms = read_current_rooms(spark, data_dir).withColumnRenamed(
        "functionRoomName", "room_name"
    )
    return join_lookup(rooms, chart, RUN_ROOM_KEY).select(
        *ROOM_KEY, "room_name", *layout_conditions
    )


def read_measured_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current rooms that have a positive ``area``, in square feet."""
    area = positive_or_null(col("areaInSquareFeet").cast("double"))
    rooms = read_current_rooms(spark, data_dir).withColumn("area", area)
    return filter_without_pushdown(rooms, isnotnull("area"))


def capacity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find setups whose area per guest is an outlier relative to their layout's exact median."""
    rooms = read_measured_rooms(spark, data_dir).select(*RUN_ROOM_KEY, "area")
    is_valid = isnotnull("setup_name") & (col("capacity") > 0)
    setups = read_room_setups(rooms, data_dir, is_valid).select(
        *ROOM_KEY,
        ascii_lower(col("setup_name")).alias("layout"),
        "capacity",
        (col("area") / col("capacity")).alias("sq_ft_per_guest"),
    )
    distinct_setups = materialize(setups.distinct())

    def to_one_percent_bucket(value: Column) -> Column:
        return floor(log(value) * 100)

    medians = exact_percentile(
        distinct_setups, ["layout"], "sq_ft_per_guest", 50, to_one_percent_bucket
    )
    area_per_guest = col("sq_ft_per_guest")
    median = col("layout_median")
    joined = join_lookup(
        distinct_setups, medians.toDF("layout", "layout_median"), ["layout"], "inner"
    )
    return joined.where(
        ~area_per_guest.between(median / OUTLIER_FACTOR, median * OUTLIER_FACTOR)
    )


def standardize_setup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each setup name to the most frequent name within edit distance 2, ignoring ASCII case."""
    setups = to_typed_setups(read_table(spark, data_dir, "room_setups"))
    name_counts = setups.groupBy("setup_name").agg(
        count("setup_name").alias("row_count")
    )
    names = materialize(
        name_counts.where("row_count > 0").withColumn(
            "word", ascii_lower(col("setup_name"))
        )
    )
    sort_key = struct((-col("row_count")).alias("rarity"), "setup_name")
    vocabulary = materialize(names.groupBy("word").agg(F.min(sort_key).alias("rank")))
    return names.join(find_best_fuzzy_matches(vocabulary), "word").select(
        "setup_name",
        "row_count",
        col("rank.setup_name").alias("standard_name"),
        "distance",
    )
