"""Spark configuration read by or recommended for the jobs. Jobs restore any setting they change."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    # Split skewed join partitions even if that adds a shuffle; only skewed joins pay the cost.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs share transformations, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column slows down building wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These limits never affect results. Each selects between two exact strategies: a cheap one that
# processes a whole group in one task, and one that splits the group across tasks.
MAX_WINDOW_ROWS = "spark.roomloom.maxWindowRows"
MAX_TASK_LINKS = "spark.roomloom.maxTaskLinks"
MAX_TASK_PAIRS = "spark.roomloom.maxTaskPairs"
# Tables whose measured size is within this threshold are broadcast; larger ones are shuffled.
MAX_BROADCAST_BYTES = "spark.roomloom.maxBroadcastBytes"

_DEFAULT_LIMITS = {
    MAX_WINDOW_ROWS: 1_000_000,
    MAX_TASK_LINKS: 2_000,
    MAX_TASK_PAIRS: 1_000_000,
    MAX_BROADCAST_BYTES: 32 << 20,
}


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for one of the limits above."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


@contextmanager
def changed(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a built-in Spark setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # When concurrent jobs share a session, only the one that changed the value restores it.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle whose rows fan out downstream.

    An explicit count stops AQE from coalescing the partitions based on their small input size.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
