"""Explode comma-separated lists that are aligned by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    isnotnull,
    max_by,
    posexplode,
    split,
    when,
)


def align_lists(
    df: DataFrame, id_col: str, key_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and distinct item in its ``key_col`` list.

    Items are not trimmed and empty items are kept. Each value column takes its last value for the
    key, or null if its list is too short. Items beyond the last key are ignored.
    ``mentions`` counts the occurrences of the key.
    """
    arrays = df.select(
        id_col, *(split(name, ",").alias(name) for name in (key_col, *value_cols))
    )
    exploded = arrays.select(
        id_col, posexplode(arrays_zip(key_col, *value_cols)).alias("position", "item")
    )
    last_non_null_values = (
        max_by(name, when(isnotnull(name), col("position"))).alias(name)
        for name in value_cols
    )
    return (
        exploded.select(id_col, "position", "item.*")
        .where(isnotnull(key_col))
        .groupBy(id_col, key_col)
        .agg(*last_non_null_values, count("*").alias("mentions"))
    )
