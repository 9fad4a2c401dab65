"""Co-partition tables so that multiple operations reuse a single shuffle of each."""

import math
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from roomloom.operators.relational import estimate_frequent_keys

TASK_COLUMN = "_task"

_ROWS_PER_TASK = 250_000
_MIN_OVERSIZED_ROWS = 20_000


class KeyPartitioner(NamedTuple):
    """Assigns rows with the same integer ``key`` to the same partition in every table.

    Co-partitioned tables are grouped and joined without another shuffle if ``TASK_COLUMN`` is among
    the keys. Rows matching :meth:`is_oversized` should use a plan that lets Spark split them.
    """

    key: str
    tasks: int
    oversized: tuple[int, ...] = ()

    @classmethod
    def fitting(cls, df: DataFrame, key: str) -> Self:
        """Choose a partition count for ``df`` and detect keys larger than an average partition."""
        counts, total_rows = estimate_frequent_keys(df.select(key), _MIN_OVERSIZED_ROWS)
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = cores * max(1, math.ceil(total_rows / _ROWS_PER_TASK / cores))
        return cls(
            key,
            num_partitions,
            tuple(
                key_hash
                for key_hash, n in counts.items()
                if n > total_rows / num_partitions
            ),
        )

    def is_oversized(self) -> Column:
        """Return whether a row's key has too many rows for one partition."""
        return xxhash64(self.key).isin(*self.oversized)

    def place(self, df: DataFrame) -> DataFrame:
        """Add ``TASK_COLUMN`` and repartition by it, unless the column already exists."""
        if TASK_COLUMN in df.columns:
            return df
        partition_id = pmod(
            xxhash64(col(self.key).cast("bigint")), lit(self.tasks)
        ).cast("int")
        return df.withColumn(TASK_COLUMN, partition_id).repartitionById(
            self.tasks, TASK_COLUMN
        )
