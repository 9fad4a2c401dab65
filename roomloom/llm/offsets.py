"""Distributed prefix sums for tables too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from roomloom.operators.relational import join_lookup
from roomloom.sources.workspace import ScratchSpace


def with_offsets(
    df: DataFrame,
    scratch: ScratchSpace,
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry of ``sum_exprs``, grouped by ``within``.

    Rows are range-partitioned on the sort order, so a group of any size is spread across tasks.
    Each partition is summed independently, and only the partition totals are combined in one task.
    Ties in ``order_by`` are ordered arbitrarily. ``df`` is scanned twice and should be cheap to read.
    """

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(frame), lit(0))

    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    partitioned = scratch.table(
        df.withColumn("_range", spark_partition_id())
        .repartitionByRange(*within, *order_by, "_range")
        .withColumn("_range", spark_partition_id())
    )
    keys = [*within, "_range"]
    totals = partitioned.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in sum_exprs.items())
    )
    group_window = Window.partitionBy(*within).orderBy("_range")
    base_offsets = totals.withColumns(
        {name: sum_preceding(col(name), group_window) for name in sum_exprs}
    )
    partition_window = Window.partitionBy(*keys).orderBy(*order_by)
    offsets = {
        name: col(name) + sum_preceding(value, partition_window)
        for name, value in sum_exprs.items()
    }
    return (
        join_lookup(partitioned, base_offsets, keys, "inner")
        .withColumns(offsets)
        .drop("_range")
    )
