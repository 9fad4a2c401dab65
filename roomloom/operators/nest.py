"""Nest child tables under their parents and serialise the result as JSON."""

from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    get,
    lit,
    printf,
    regexp_replace,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from roomloom import settings
from roomloom.functions.conditions import all_not_null
from roomloom.operators.placement import TASK_COLUMN, KeyPartitioner
from roomloom.operators.relational import (
    estimate_frequent_keys,
    get_latest_per_key,
    join_lookup,
    disable_broadcast,
    filter_without_pushdown,
)

_MIN_HOT_KEY_ROWS = 2_000


def pack_struct(
    child: DataFrame, keys: Sequence[str], output_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Select the parent keys and one struct, whose ``fields`` are given as ``{field: column}``."""
    child_struct = struct(
        *(col(source).alias(target) for target, source in fields.items())
    )
    return child.select(*keys, child_struct.alias(output_col))


def collect_children(children: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate packed children into one row per key, with one array per struct column.

    Arrays keep duplicates and are sorted by their fields, nulls first, so the result does not
    depend on input order. Empty arrays become null.
    """
    struct_cols = [name for name in children.columns if name not in keys]
    arrays = (
        when(F.count(name) > 0, sort_array(collect_list(name))).alias(name)
        for name in struct_cols
    )
    return children.groupBy(*keys).agg(*arrays)


def nest(
    parents: DataFrame,
    children: Sequence[DataFrame],
    keys: Sequence[str],
    parent_keys: DataFrame | None = None,
    latest_by: Sequence[str] = (),
    partitioner: KeyPartitioner | None = None,
) -> DataFrame:
    """Add one array column to ``parents`` per table of packed children. Null keys never match.

    Key frequencies are estimated first; pass ``parent_keys`` if it is cheaper to read than
    ``parents``. Regular keys then cost one shuffle of the children and one of the parents. Hot
    keys, with more rows than an average partition, use a costlier plan that lets Spark split them.

    With ``latest_by``, parents are deduplicated by key, keeping the row with the greatest values
    in these columns. For regular keys this needs no extra shuffle.

    With a ``partitioner`` on one of the keys, skew detection is skipped, and parents that share a
    value of that key are contiguous within their assigned partition.
    """
    all_children = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), children
    )
    key_casts = {
        key: col(key).cast(dtype) for key, dtype in parents.select(*keys).dtypes
    }
    all_children = filter_without_pushdown(
        all_children.withColumns(key_casts), all_not_null(keys)
    )
    if partitioner:
        return _nest_colocated(parents, all_children, keys, latest_by, partitioner)
    parent_keys = (parents if parent_keys is None else parent_keys).select(*keys)
    counts, total_rows = estimate_frequent_keys(
        parent_keys.union(all_children.select(*keys)), _MIN_HOT_KEY_ROWS
    )
    avg_partition_rows = total_rows / settings.get_shuffle_partitions(
        parents.sparkSession
    )
    skew_threshold = min(
        avg_partition_rows,
        settings.limit(parents.sparkSession, settings.MAX_WINDOW_ROWS),
    )
    if not (
        hot_hashes := [
            key_hash for key_hash, count in counts.items() if count > skew_threshold
        ]
    ):
        return _nest_colocated(parents, all_children, keys, latest_by)
    is_hot = xxhash64(*keys).isin(hot_hashes)
    regular_parents = filter_without_pushdown(parents, ~is_hot)
    hot_parents = filter_without_pushdown(parents, is_hot)
    if latest_by:
        hot_parents = get_latest_per_key(hot_parents, keys, latest_by)
    nested = _nest_colocated(
        regular_parents, all_children.where(~is_hot), keys, latest_by
    )
    return nested.union(
        _nest_with_shuffle(hot_parents, all_children.where(is_hot), keys)
    )


def _nest_colocated(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    latest_by: Sequence[str],
    partitioner: KeyPartitioner | None = None,
) -> DataFrame:
    """Join parents to their aggregated children, reusing the aggregation's partitioning.

    The join keys are non-nullable, so Spark infers no null filters that would recompute the keys.
    """
    key_exprs = {"_key_hash": xxhash64(*keys), "_key": struct(*keys)}
    join_keys = list(key_exprs)
    if partitioner:
        parents = partitioner.place(parents)
        children = partitioner.place(children)
        key_exprs["_key_hash"] = xxhash64(partitioner.key)
        join_keys.append(TASK_COLUMN)
    child_arrays = collect_children(
        children.withColumns(key_exprs).drop(*keys), join_keys
    )
    parents = parents.withColumns(key_exprs)
    if latest_by:
        parents = get_latest_per_key(parents, join_keys, latest_by)
    return parents.join(disable_broadcast(child_arrays), join_keys, "left").drop(
        *join_keys
    )


def _nest_with_shuffle(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop orphaned children before aggregating, then join with a separate shuffle."""
    matched_children = join_lookup(
        children, parents.select(*keys).distinct(), keys, "left_semi"
    )
    return join_lookup(
        parents, disable_broadcast(collect_children(matched_children, keys)), keys
    )


def with_json(df: DataFrame, output_col: str, fields: Sequence[str]) -> DataFrame:
    """Add ``output_col``, a compact JSON object of ``fields`` that omits null fields at any depth.

    Top-level floats use the shortest round-trip representation, regardless of Java version.
    """
    floats = tuple(
        field for field, dtype in df.dtypes if dtype == "float" and field in fields
    )
    json_df = df.withColumn(
        output_col, to_json(struct(*fields), {"ignoreNullFields": "true"})
    )
    return (
        json_df.withColumn(output_col, _with_shortest_floats(output_col, floats))
        if floats
        else json_df
    )


@cache
def _with_shortest_floats(document: str, floats: tuple[str, ...]) -> Column:
    """Reformat floats that use scientific notation, where Java before 19 emits extra digits."""

    def is_scientific(number: Column) -> Column:
        magnitude = F.abs(number)
        return ((magnitude >= 1e7) & (magnitude < float("inf"))) | (
            (magnitude > 0) & (magnitude < 1e-3)
        )

    def format_shortest(number: Column) -> Column:
        formats = array(*(lit(f"%.{digits}E") for digits in range(1, 9)))
        formatted = transform(formats, lambda fmt: printf(fmt, number.cast("double")))
        lossless = F.filter(formatted, lambda text: text.cast("float") == number)
        return regexp_replace(get(lossless, 0), r"E\+?(-?)0*", "E$1")

    def reformat_field(text: Column, field: Column) -> Column:
        key, number = field["key"], field["number"]
        original = concat(key, number.cast("string"))
        return replace(text, original, concat(key, format_shortest(number)))

    float_fields = array(
        *(struct(lit(f'"{n}":').alias("key"), col(n).alias("number")) for n in floats)
    )
    scientific_fields = F.filter(
        float_fields, lambda field: is_scientific(field["number"])
    )
    return aggregate(scientific_fields, col(document), reformat_field)
