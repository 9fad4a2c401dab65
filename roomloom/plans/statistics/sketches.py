"""Single-pass approximate feed statistics, using fixed-size sketches that merge across tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    xxhash64,
)

from roomloom.functions.clock import month_start
from roomloom.functions.text import ascii_lower
from roomloom.operators.relational import filter_without_pushdown
from roomloom.plans.catalog.deliveries import with_run_times
from roomloom.plans.feeds.layout import ROOM_KEY, Feeds
from roomloom.plans.feeds.rooms import drop_null_keys, to_typed_setups, with_clean_keys
from roomloom.sources.tables import FEED_COLUMNS, read_table

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# This many counters keep the frequency error below 0.1% of the row count, so a 0.75% threshold
# returns every value with a frequency of at least 1% and none below 0.5%.
_NUM_COUNTERS = 3_000
_FREQUENCY_THRESHOLD = 0.0075
_MAX_FREQUENT_VALUES = 200
_TASKS_PER_MERGE = 256


def approx_distinct_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct room and property counts of each feed, per month and overall.

    The rows labelled ``all`` merge the monthly HyperLogLog sketches to avoid a second scan.
    """
    keys = Feeds.read(spark, data_dir).stacked_keys()
    timestamped_keys = with_run_times(keys, read_table(spark, data_dir, "export_runs"))
    key_hashes = {"rooms": xxhash64(*ROOM_KEY), "properties": xxhash64("propertycode")}
    monthly_sketches = (
        drop_null_keys(with_clean_keys(timestamped_keys))
        .groupBy("feed", month_start(col("extracted_at")).alias("month"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(key_hash, _REGISTER_BITS).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
    )
    month_labels = array(substring(col("month").cast("string"), 1, 7), lit("all"))
    return (
        monthly_sketches.withColumn("month_label", explode(month_labels))
        .groupBy("feed", "month_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
                for name in key_hashes
            ),
        )
    )


def approx_capacity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate capacity quantiles for each seating layout across all deliveries.

    Counts, minimums and maximums are exact. Each quantile is an observed capacity for the layout.
    """
    setups = to_typed_setups(read_table(spark, data_dir, "room_setups"))
    quantiles = percentile_approx(
        "capacity", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_without_pushdown(setups, col("capacity") > 0)
        .groupBy(ascii_lower(col("setup_name")).alias("layout"))
        .agg(
            count("*").alias("row_count"),
            F.min("capacity").alias("min_capacity"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("capacity").alias("max_capacity"),
        )
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw values with a frequency of about 1% or more in each column of the setups feed.

    These values reveal hot keys and placeholders. Sketches are merged in two stages so that no
    single task receives a sketch from every task of a large scan.
    """
    columns = FEED_COLUMNS["setups"]
    setups = read_table(spark, data_dir, "room_setups")
    partial_sketches = setups.groupBy(
        floor(spark_partition_id() / _TASKS_PER_MERGE)
    ).agg(
        count("*").alias("total_rows"),
        *(
            expr(f"approx_top_k_accumulate({name}, {_NUM_COUNTERS})").alias(name)
            for name in columns
        ),
    )
    merge_sql = f"approx_top_k_combine(sketch, {_NUM_COUNTERS})"
    top_k_sql = f"approx_top_k_estimate({merge_sql}, {_MAX_FREQUENT_VALUES})"
    top_values = (
        partial_sketches.unpivot("total_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("total_rows").alias("total_rows"), expr(top_k_sql).alias("values"))
    )
    value_counts = inline("values").alias("raw_value", "count_estimate")
    is_frequent = col("count_estimate") >= _FREQUENCY_THRESHOLD * col("total_rows")
    return top_values.select("column_name", value_counts, "total_rows").where(
        isnotnull("raw_value") & is_frequent
    )
