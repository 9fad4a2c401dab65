"""Column profiling and audits of the values changed by cleansing and lenient casts."""

from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from roomloom.functions.casts import to_boolean, to_float, to_int
from roomloom.functions.text import has_reserved
from roomloom.operators.cleanse import cleanse, cleanse_cells
from roomloom.operators.relational import filter_without_pushdown
from roomloom.plans.feeds.layout import (
    CAPACITY_FIELD,
    CLEANSING_RULES,
    FLAG_FIELDS,
    MEASURE_FIELDS,
    OCCUPANCY_FIELDS,
    Feeds,
)
from roomloom.sources.tables import FEED_COLUMNS, read_table

# Most cells are plain numbers, which every numeric cast accepts as is, so the audit skips them.
_PLAIN_NUMBER_PATTERN = r"\A\d{1,9}+(?:\.\d*+)?\z"


def _unpivot_cells(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot raw columns, with the raw property code as each cell's ``scope``."""
    scoped = feed.withColumn("scope", col("propertycode"))
    return scoped.unpivot("scope", list(columns), "column_name", "raw_value")


def _count_raw_values(name: str, feed: DataFrame) -> DataFrame:
    """Count ``cells`` per column and raw value, grouping by scope only where it has overrides."""
    has_overrides = col("scope").isin(
        *{rule.scope for rule in CLEANSING_RULES.overrides}
    )
    scope = when(has_overrides, col("scope")).alias("scope")
    by_value = _unpivot_cells(feed, FEED_COLUMNS[name]).groupBy(
        "column_name", "raw_value", scope
    )
    counts = by_value.agg(count("*").alias("cells"))
    # Add a zero count per column so that an empty feed's columns still appear in the report.
    zero_counts = feed.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(FEED_COLUMNS[name]))).alias("column_name"),
        lit(0).alias("cells"),
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True).withColumn(
        "feed", lit(name)
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the three feeds and count the values changed by cleansing.

    Raw values are aggregated first, so each distinct value is cleansed once. All counts are exact.
    """
    feeds = Feeds.read(spark, data_dir).by_name()
    raw_counts = reduce(DataFrame.union, starmap(_count_raw_values, feeds.items()))
    group_cols = ["feed", "column_name"]
    value_stats = (
        cleanse_cells(raw_counts, CLEANSING_RULES)
        .groupBy(*group_cols, "value")
        .agg(
            F.sum("cells").alias("cells"),
            expr("sum(if(raw_value IS NULL, cells, 0))").alias("raw_nulls"),
            expr("sum(if(raw_value IS NOT NULL AND value IS NULL, cells, 0))").alias(
                "nulled"
            ),
            expr("sum(if(raw_value != value, cells, 0))").alias("changed"),
            F.max(length("raw_value")).alias("max_length"),
        )
    )
    has_value = isnotnull("value")
    most_frequent = F.min(when(has_value, struct(-col("cells"), "value")))
    return value_stats.groupBy(*group_cols).agg(
        F.sum("cells").alias("row_count"),
        *(F.sum(name).alias(name) for name in ("raw_nulls", "nulled", "changed")),
        count("value").alias("distinct_values"),
        F.max("max_length").cast("bigint").alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.max(when(has_value, col("cells")).otherwise(0)).alias("top_count"),
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw numeric and boolean values that are silently lost or altered when cast.

    ``lost`` values are present in the feed but cast to null. ``altered`` values parse only
    because cleansing removed a reserved character, e.g. ``1/2`` becomes 12.
    """
    room_cols = [
        field.source for field in MEASURE_FIELDS + OCCUPANCY_FIELDS + FLAG_FIELDS
    ]
    cells = _unpivot_cells(
        read_table(spark, data_dir, "room_headers"), room_cols
    ).union(
        _unpivot_cells(
            read_table(spark, data_dir, "room_setups"), [CAPACITY_FIELD.source]
        )
    )
    column_name = col("column_name")
    raw_value = col("raw_value")
    value = col("value")
    is_flag = column_name.isin([field.source for field in FLAG_FIELDS])
    cast_failed = (
        when(
            column_name.isin([field.source for field in MEASURE_FIELDS]),
            to_float(value).isNull(),
        )
        .when(is_flag, to_boolean(value).isNull())
        .otherwise(to_int(value).isNull())
    )
    outcome = (
        when(value.isNull(), None)
        .when(cast_failed, "lost")
        .when(has_reserved(raw_value), "altered")
    )
    candidates = cells.where(is_flag | ~raw_value.rlike(_PLAIN_NUMBER_PATTERN))
    classified = cleanse_cells(candidates, CLEANSING_RULES).withColumn(
        "outcome", outcome
    )
    losses = cleanse(
        filter_without_pushdown(classified, isnotnull("outcome")),
        CLEANSING_RULES,
        ["scope"],
    )
    return losses.groupBy("column_name", "raw_value", "outcome").agg(
        count("*").alias("cell_count"), count_distinct("scope").alias("property_count")
    )
