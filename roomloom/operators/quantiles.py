"""Exact nearest-rank quantiles, computed from histograms rather than sorted groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from roomloom.operators.relational import join_lookup


def with_ranks(histogram: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rows_below`` and ``all_rows`` to a histogram of one ``frequency`` per key and value."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "rows_below": F.sum("frequency").over(cumulative_window) - col("frequency"),
            "all_rows": F.sum("frequency").over(full_window),
        }
    )


def percentile_rank(percent: int) -> Column:
    """Return the 1-based rank of a percentile among ``all_rows``, rounded up."""
    return expr(f"(all_rows * {percent:d} + 99) DIV 100")


def contains_rank(rank: Column) -> Column:
    """Return whether ``rank`` falls within the rank range of a :func:`with_ranks` row."""
    return (rank - col("rows_below")).between(1, col("frequency"))


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    bucket_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return each key's percentile of a column with too many distinct values for one histogram.

    ``bucket_fn`` must be monotonically non-decreasing. A histogram of buckets locates the target
    rank, and individual values are counted only within that bucket. ``df`` is read twice.
    """
    frequency = count("*").alias("frequency")
    bucketed = df.select(*keys, value_col, bucket_fn(col(value_col)).alias("bucket"))
    bucket_keys = [*keys, "bucket"]
    rank = percentile_rank(percent)
    target_buckets = (
        with_ranks(bucketed.groupBy(*bucket_keys).agg(frequency), keys, "bucket")
        .where(contains_rank(rank))
        .select(*bucket_keys, (rank - col("rows_below")).alias("rank_in_bucket"))
    )
    candidates = join_lookup(bucketed, target_buckets, bucket_keys, "inner")
    value_counts = candidates.groupBy(*keys, "rank_in_bucket", value_col).agg(frequency)
    percentiles = with_ranks(value_counts, keys, value_col).where(
        contains_rank(col("rank_in_bucket"))
    )
    return percentiles.select(*keys, value_col)
