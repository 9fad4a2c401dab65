"""Merge overlapping or adjacent closed intervals, stored in the columns ``start`` and ``end``.

Intervals with the same end always overlap, so they are pre-aggregated before the shuffle. A key
then has at most one row per distinct end, or one per calendar day if ends fall on day boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from roomloom.operators.relational import join_lookup


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: Column
) -> DataFrame:
    """Return each key's merged intervals, with the number of input intervals in ``sources``.

    Two intervals are adjacent if one starts at most ``max_gap`` after the other ends.
    """
    interval_groups = _assign_endpoint_groups(intervals, keys, max_gap).groupBy(
        *keys, "stretch"
    )
    merged = interval_groups.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("sources").alias("sources"),
    )
    return merged.drop("stretch")


def label_interval_groups(
    intervals: DataFrame, keys: Sequence[str], max_gap: Column
) -> DataFrame:
    """Add ``stretch``, a per-key group id shared by the intervals that would be merged.

    ``intervals`` is read twice and should be cheap to read.
    """
    labels = _assign_endpoint_groups(intervals, keys, max_gap).select(
        *keys, "end", "stretch"
    )
    return join_lookup(intervals, labels, [*keys, "end"], "inner")


def _assign_endpoint_groups(
    intervals: DataFrame, keys: Sequence[str], max_gap: Column
) -> DataFrame:
    by_end = intervals.groupBy(*keys, "end").agg(
        F.min("start").alias("start"), count("*").alias("sources")
    )
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = by_end.withColumn("after_gap", col("start") > previous_max_end + max_gap)
    return flagged.withColumn("stretch", count_if("after_gap").over(window))
