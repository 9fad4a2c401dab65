"""Skew-tolerant joins, filters and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from roomloom import settings

# Keys ranked below this cutoff account for too few rows to cause skew.
_MAX_FREQUENT_KEYS = 10_000
_SAMPLED_ROWS_PER_KEY = 100


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    within: Sequence[str] = (),
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` with few rows per key.

    Null keys match each other. The null-safe comparison also stops the join from sharing a shuffle
    with an upstream or downstream aggregation, which would prevent adaptive query execution (AQE)
    from splitting a hot key across tasks. AQE still broadcasts a side that turns out to be small.

    ``within`` lists additional non-null join keys by which both sides are already partitioned.
    """
    operators = dict.fromkeys(keys, "<=>") | dict.fromkeys(within, "=")
    aliases = {key: f"_lookup_{key}" for key in operators}
    condition = " AND ".join(
        f"`{key}` {operators[key]} `{alias}`" for key, alias in aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that is far larger than Spark's file-based size estimate.

    This applies to arrays, highly compressed documents and exploded rows.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df``, which should be cheap to read, and hint a broadcast or sort-merge join."""
    max_bytes = settings.limit(df.sparkSession, settings.MAX_BROADCAST_BYTES)
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else disable_broadcast(df)


def estimate_frequent_keys(
    keys_df: DataFrame, threshold: int
) -> tuple[dict[int, int], int]:
    """Estimate row counts for the most frequent keys, by ``xxhash64``, and the total row count.

    Only a sample of hashes is shuffled. The estimates affect the join strategy, never the result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_KEY / threshold)
    hashes = keys_df.select(xxhash64(*keys_df.columns).alias("hash")).sample(
        fraction, seed=0
    )
    counts = hashes.rollup("hash").agg(ceil(count("*") / fraction).alias("rows"))
    ranked = counts.where(col("rows") > threshold).orderBy(desc("rows"))
    counts_by_hash = dict(ranked.take(_MAX_FREQUENT_KEYS + 1))
    return counts_by_hash, counts_by_hash.pop(None, 0)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Spark pushes a regular filter below the projections it depends on and inlines their expressions
    once per reference. This gains nothing when the scan cannot evaluate them, and multiplies the
    cost of cleansing. A generator is used instead because it is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(1))))).drop("_kept")


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit before the shuffle too, so each task shuffles few rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    return get_top_n_per_key(
        df, keys, [desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def generate_pairs_by_key(
    df: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return all ``(first, second)`` member pairs that share a key, for outputs that need them all.

    The pairs of a hot key are split into tiles of bounded size and generated across tasks.
    ``df`` is read several times and should be cheap to read.
    """
    spark = df.sparkSession
    max_pairs_per_tile = settings.limit(spark, settings.MAX_TASK_PAIRS)
    member_count = count("*")
    tile_count = least(
        member_count, ceil(member_count / max_pairs_per_tile * member_count)
    ).alias("_tiles")
    shared_keys = (
        df.groupBy(*keys)
        .agg(tile_count, member_count.alias("_members"))
        .where("_members > 1")
    )
    tiled = join_lookup(df, shared_keys, keys, "inner")
    tile_id = pmod(xxhash64(member_col), col("_tiles"))
    all_tile_ids = explode(sequence(lit(0), col("_tiles") - 1))
    left = tiled.select(*keys, tile_id.alias("_tile"), col(member_col).alias("first"))
    right = tiled.select(
        *keys, all_tile_ids.alias("_tile"), col(member_col).alias("second")
    )
    join_keys = [*keys, "_tile"]
    pairs = left.repartition(settings.get_shuffle_partitions(spark), *join_keys).join(
        right, join_keys
    )
    return pairs.where(col("first") < col("second")).drop("_tile")
