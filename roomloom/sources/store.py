"""Parquet tables with atomic commits, for clusters without a transactional table format.

Each write saves its rows to a new folder and then adds a versioned commit file listing the active
folders. Readers use the latest commit, so a failure at any point leaves either the old or the new
version. Nothing is overwritten or deleted. Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomloom.operators.relational import broadcast_if_small, join_lookup
from roomloom.sources import filesystem
from roomloom.sources.workspace import COMPACT_WRITE_OPTIONS, ScratchSpace

# The table is compacted after this many appends or upserts, to limit the folders a reader opens.
_MOST_PARTS = 16
_NUM_BUCKETS = 1024
# A page is the smallest unit that Parquet can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    clustered_by: str | None = None
    keys: list[str] = field(default_factory=list)
    base: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    ledger: list[str] = field(default_factory=list)


class StoredTable:
    """A table at ``path``, as of its latest commit.

    Each write accepts ``ledger`` rows that identify the inputs it processed. They are committed
    with the data, so a job that skips inputs already in the ledger applies each one exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._head = _Commit()
        file_names = filesystem.list_folder(spark, f"{path}/commits")
        if latest_file := max(
            (name for name in file_names if name.endswith(".json")), default=None
        ):
            commit_json = filesystem.read_text(spark, f"{path}/commits/{latest_file}")
            self._head = _Commit(**json.loads(commit_json))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._head.version

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def has_ledger(self) -> bool:
        """Whether any commit has included ledger rows."""
        return bool(self._head.ledger)

    def read(self) -> DataFrame:
        """Read the current snapshot. The result is not affected by later commits."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        return self._rows(StructType.fromJson(self._head.schema))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key appears in ``keys_df``.

        Small key sets are broadcast to avoid shuffling the table. If the table is clustered by one
        of the key columns, Parquet also skips the pages of buckets that none of the keys hash to.
        """
        df = self.read()
        cluster_key = self._head.clustered_by
        if cluster_key in keys_df.columns:
            bucket_ids = keys_df.agg(collect_set(_bucket(cluster_key))).first()[0]
            bucketed_df = self._rows(
                StructType.fromJson(self._head.schema).add("_bucket", "long")
            )
            df = bucketed_df.where(col("_bucket").isin(bucket_ids)).drop("_bucket")
        return join_lookup(
            df, broadcast_if_small(keys_df), keys_df.columns, "left_semi"
        )

    def ledger(self) -> DataFrame:
        """Read the ledger rows of all commits."""
        return self.spark.read.parquet(*self._places(self._head.ledger))

    def unrecorded(self, inputs_df: DataFrame, key: str) -> DataFrame:
        """Return the inputs whose key is not yet in the ledger."""
        return (
            join_lookup(inputs_df, self.ledger(), [key], "left_anti")
            if self.has_ledger
            else inputs_df
        )

    def replace(
        self,
        df: DataFrame,
        ledger: DataFrame | None = None,
        cluster_by: str | None = None,
    ) -> None:
        """Overwrite the table with ``df``. Later writes reuse the ``cluster_by`` column."""
        schema = df.schema.jsonValue()
        part = self._save(_cluster_by_bucket(df, cluster_by))
        self._commit(
            ledger, schema=schema, base=[part], upserts=[], clustered_by=cluster_by
        )

    def append(
        self,
        df: DataFrame,
        ledger: DataFrame | None = None,
        cluster_by: str | None = None,
    ) -> None:
        """Append rows without deduplicating. ``cluster_by`` applies only to a new table."""
        head = self._head
        if not self.exists:
            self.replace(df, ledger, cluster_by)
        elif len(head.base) < _MOST_PARTS and not head.upserts:
            self._commit(
                ledger,
                base=[
                    *head.base,
                    self._save(_cluster_by_bucket(df, head.clustered_by)),
                ],
            )
        else:
            self.replace(self.read().unionByName(df), ledger, head.clustered_by)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], ledger: DataFrame | None = None
    ) -> None:
        """Insert the rows of ``df``, replacing all stored rows with matching keys.

        Only the incoming rows are written, so cost scales with the batch rather than the table. The
        table is clustered by the first key, so list the one with the lowest per-batch cardinality
        first.
        """
        if not self.exists:
            self.replace(df, ledger, keys[0])
        elif len(self._head.upserts) < _MOST_PARTS:
            versioned_df = df.withColumn("_version", lit(self.version + 1).cast("long"))
            part = self._save(_cluster_by_bucket(versioned_df, self._head.clustered_by))
            self._commit(ledger, keys=list(keys), upserts=[*self._head.upserts, part])
        else:
            unchanged_df = join_lookup(self.read(), df.select(*keys), keys, "left_anti")
            self.replace(unchanged_df.unionByName(df), ledger, keys[0])

    def merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        *,
        only_if: Column | None = None,
        update: Mapping[str, Column] | None = None,
        ledger: DataFrame | None = None,
    ) -> None:
        """Insert unmatched rows and update matched rows, like SQL MERGE.

        A matched row is updated only when ``only_if`` holds, and ``update`` overrides its column
        values. Both can reference the existing row through the ``stored`` struct.
        """
        if not self.exists:
            self.replace(source_df, ledger, keys[0])
            return
        with ScratchSpace(self.spark) as scratch:
            source_df = scratch.table(source_df)
            target_df = self.matching(source_df.select(*keys)).select(
                *keys, struct("*").alias("stored")
            )
            is_unmatched = isnull("stored")
            joined_df = join_lookup(source_df, target_df, keys)
            if only_if is not None:
                joined_df = joined_df.where(is_unmatched | only_if)
            update_exprs = {
                name: when(is_unmatched, col(name)).otherwise(value)
                for name, value in (update or {}).items()
            }
            self.upsert(
                joined_df.withColumns(update_exprs).drop("stored"), keys, ledger
            )

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the latest commit, for use by a retention job."""
        active_parts = {*self._head.base, *self._head.upserts, *self._head.ledger}
        all_parts = filesystem.list_folder(self.spark, f"{self.path}/data")
        return self._places(sorted(set(all_parts) - active_parts))

    def _places(self, parts: Sequence[str]) -> list[str]:
        return [f"{self.path}/data/{part}" for part in parts]

    def _rows(self, schema: StructType) -> DataFrame:
        head = self._head
        base_df = self._load(head.base, schema)
        if not head.upserts:
            return base_df
        upserts_df = self._load(
            head.upserts, StructType(list(schema)).add("_version", "long")
        )
        unchanged_df = join_lookup(
            base_df, upserts_df.select(*head.keys), head.keys, "left_anti"
        )
        if len(head.upserts) > 1:
            latest_versions_df = upserts_df.groupBy(*head.keys).agg(
                F.max("_version").alias("_version")
            )
            upserts_df = join_lookup(
                upserts_df, latest_versions_df, latest_versions_df.columns, "left_semi"
            )
        return unchanged_df.unionByName(upserts_df.drop("_version"))

    def _load(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self._places(parts))

    def _save(self, df: DataFrame, kind: str = "rows") -> str:
        part = f"{self.version + 1:010d}-{kind}-{uuid.uuid4().hex}"
        df.write.options(**COMPACT_WRITE_OPTIONS, **_SMALL_PAGE_OPTIONS).parquet(
            *self._places([part])
        )
        return part

    def _commit(self, ledger: DataFrame | None, **changes: object) -> None:
        if ledger is not None:
            ledger_parts = self._head.ledger
            if len(ledger_parts) >= _MOST_PARTS:
                ledger_parts = []
                ledger = self.ledger().unionByName(ledger)
            changes["ledger"] = [*ledger_parts, self._save(ledger, "ledger")]
        head = replace(self._head, version=self.version + 1, **changes)
        commit_file = f"{self.path}/commits/{head.version:010d}.json"
        filesystem.create_text_file(self.spark, commit_file, json.dumps(asdict(head)))
        self._head = head


def _bucket(key: str) -> Column:
    return pmod(xxhash64(col(key).cast("string")), _NUM_BUCKETS)


def _cluster_by_bucket(df: DataFrame, key: str | None) -> DataFrame:
    """Sort each partition by hash bucket, which clusters the output files without a shuffle."""
    if key is None:
        return df
    return df.withColumn("_bucket", _bucket(key)).sortWithinPartitions("_bucket")


def newer_than_stored(order_columns: Sequence[str]) -> Column:
    """Build a :meth:`StoredTable.merge` condition: the source row sorts after the stored row."""
    return struct(*order_columns) > struct(
        *(f"stored.{name}" for name in order_columns)
    )
