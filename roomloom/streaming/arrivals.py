"""Apply streaming input to a stored table with exactly-once semantics.

A streaming query appends new rows to a log, and its checkpoint and file sink ensure that each input
file is ingested once. Rows are tagged with the target table's next version as their batch ID. That
ID does not change until the commit succeeds, so after a failure at any point the next run finds the
unapplied rows under its own batch ID, together with any newer rows.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from roomloom.operators.relational import join_lookup
from roomloom.sources import filesystem
from roomloom.sources.store import StoredTable
from roomloom.sources.workspace import COMPACT_WRITE_OPTIONS


class Arrivals(NamedTuple):
    """A stream's unapplied rows (``new``) and all rows retained in its log (``so_far``)."""

    new: DataFrame
    so_far: DataFrame


def apply_arrivals(
    table: StoredTable,
    process_batch: Callable[..., None],
    *,
    keep: bool = False,
    **streams: DataFrame,
) -> None:
    """Drain the streams and pass each one's :class:`Arrivals` to ``process_batch`` by keyword.

    ``process_batch`` must end with exactly one commit to ``table``, and everything before that must
    be idempotent. It is skipped if the table exists and there are no new rows. Log partitions
    created by this run are deleted after the commit unless ``keep`` is set.
    """
    batch_id = table.version + 1
    logs = {
        name: _ArrivalLog(
            f"{table.path}_arrivals/{name}", stream.withColumn("batch", lit(batch_id))
        )
        for name, stream in streams.items()
    }
    batch_paths = [f"{log.folder}/log/batch={batch_id}" for log in logs.values()]
    cleanup_paths = (
        []
        if keep
        else [path for path in batch_paths if not filesystem.exists(table.spark, path)]
    )
    with ExitStack() as exit_stack:
        for query in [log.start(exit_stack) for log in logs.values()]:
            query.awaitTermination()

    arrivals_by_stream = {name: log.read(batch_id) for name, log in logs.items()}
    if not table.exists or not all(
        arrivals.new.isEmpty() for arrivals in arrivals_by_stream.values()
    ):
        process_batch(**arrivals_by_stream)
        for folder in cleanup_paths:
            filesystem.remove_folder(table.spark, folder)


def get_rows_for_updated_keys(
    streams: Sequence[Arrivals], keys: Sequence[str]
) -> list[DataFrame]:
    """Return each stream's logged rows for the keys that have a new row in any stream.

    A range filter on the first key is pushed down to the scans so that they skip older log files.
    """
    updated_keys_df = reduce(
        DataFrame.union, (stream.new.select(*keys) for stream in streams)
    ).distinct()
    in_range = col(keys[0]).between(
        *updated_keys_df.agg(F.min(keys[0]), F.max(keys[0])).first()
    )
    return [
        join_lookup(stream.so_far.where(in_range), updated_keys_df, keys, "left_semi")
        for stream in streams
    ]


class _ArrivalLog(NamedTuple):
    folder: str
    stream: DataFrame

    def start(self, exit_stack: ExitStack) -> StreamingQuery:
        query = (
            self.stream.writeStream.partitionBy("batch")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .options(**COMPACT_WRITE_OPTIONS)
            .trigger(availableNow=True)
            .start(f"{self.folder}/log", format="parquet")
        )
        exit_stack.callback(query.stop)
        return query

    def read(self, batch_id: int) -> Arrivals:
        reader = self.stream.sparkSession.read.schema(self.stream.schema)
        log_df = reader.parquet(f"{self.folder}/log")
        return Arrivals(
            log_df.where(col("batch") == batch_id).drop("batch"), log_df.drop("batch")
        )
