"""The main job: export runs and publish each one to its dated folder."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    date_format,
    lit,
    max_by,
    octet_length,
    struct,
    substring_index,
)

from roomloom import settings
from roomloom.operators.conform import require_columns
from roomloom.operators.relational import broadcast_if_small
from roomloom.plans.export.records import JOB_LABEL, staging_records
from roomloom.plans.feeds.layout import FEED_TABLES, Feeds
from roomloom.plans.feeds.overrides import corrected_feeds
from roomloom.plans.feeds.parameters import filter_runs_with_rooms
from roomloom.sources.feed_files import FEED_DELIMITER, read_feed
from roomloom.sources.plain_tables import save_table
from roomloom.sources.staging_files import (
    STANDARD,
    Dialect,
    read_staging_files,
    write_staging_files,
)
from roomloom.sources.tables import FEED_COLUMNS, read_table, read_table_at, table_path
from roomloom.sources.workspace import materialize, resolve_output_folder

# Run folders are named output/function_<first uuid>_<date>, with dates like May-03-24.
PUBLISH_DIR = "output"
FOLDER_PREFIX = "function"
FOLDER_DATE_FORMAT = "MMM-dd-yy"

_SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
# Stored records decompress to 10x their size or more, and each task sorts everything it publishes.
_STORED_BYTES_PER_TASK = "16m"


class ExportOptions(NamedTuple):
    """Options shared by all export entry points.

    Attributes:
        id_only: Join child rows and periods on the room id, ignoring the property.
        override_rules: Path to a Parquet table of corrections to the raw feeds.
        label: The creator and updater id written to every record.
        dialect: The delimiter and escape character of the staging files.
    """

    id_only: bool = False
    override_rules: str | None = None
    label: str = JOB_LABEL
    dialect: Dialect = STANDARD

    def records(
        self, feeds: Feeds, runs: DataFrame, *, by_run: bool = False
    ) -> DataFrame:
        """Apply any override rules to the raw feeds and build the staging records."""
        if self.override_rules:
            rules = read_table_at(
                runs.sparkSession, self.override_rules, "override_rules"
            )
            feeds = corrected_feeds(feeds, rules)
        return staging_records(
            feeds, runs, id_only=self.id_only, label=self.label, by_run=by_run
        )


def folder_name() -> Column:
    """Return the name of a run's output folder as the ``folder`` column."""
    run_date = date_format(col("arrived_at").cast("date"), FOLDER_DATE_FORMAT)
    first_uuid = substring_index("uuid", ",", 1)
    return concat_ws("_", lit(FOLDER_PREFIX), first_uuid, run_date).alias("folder")


def resolve_folder_owners(runs: DataFrame) -> DataFrame:
    """Return each output ``folder`` with its owner, the latest-arriving run that writes to it."""
    return runs.groupBy(folder_name()).agg(
        max_by("run_id", struct("arrived_at", "run_id")).alias("run_id"),
        (count("*") - 1).alias("runs_replaced"),
    )


def publish(
    records: DataFrame,
    owners: DataFrame,
    output: str,
    dialect: Dialect = STANDARD,
    *,
    by_run: bool = False,
    filled: DataFrame | None = None,
) -> None:
    """Overwrite each folder with its owning run's staging file, which may be header-only."""
    base_path = f"{output}/{PUBLISH_DIR}"
    write_staging_files(
        records, base_path, owners, dialect, by_run=by_run, filled=filled
    )


def publish_table(
    records: DataFrame, owners: DataFrame, output: str, dialect: Dialect
) -> None:
    """Publish stored records already clustered by run, directly from the tasks that read them."""
    with settings.changed(
        records.sparkSession, _SPLIT_SIZE_CONF, _STORED_BYTES_PER_TASK
    ):
        publish(records, owners, output, dialect, by_run=True)


def publish_feeds(feeds: Feeds, runs: DataFrame, output: str) -> DataFrame:
    """Export directly to the folders, without an intermediate table, and return their owners."""
    owners = resolve_folder_owners(filter_runs_with_rooms(runs, feeds.rooms))
    owner_run_ids = broadcast_if_small(owners.select("run_id"))
    owner_feeds = Feeds._make(
        feed.join(owner_run_ids, "run_id", "left_semi") for feed in feeds
    )
    publish(
        staging_records(owner_feeds, runs, by_run=True),
        owners,
        output,
        by_run=True,
        filled=owners,
    )
    return owners


def read_published(
    spark: SparkSession, output: str, only: DataFrame | None = None
) -> DataFrame:
    """Read published records with their ``folder``, optionally limited to the owners in ``only``."""
    return _prefix_publish_dir(
        read_staging_files(spark, f"{output}/{PUBLISH_DIR}", only=only)
    )


def _prefix_publish_dir(df: DataFrame) -> DataFrame:
    return df.withColumn("folder", concat(lit(f"{PUBLISH_DIR}/"), "folder"))


def export_tables(
    spark: SparkSession,
    *,
    rooms: str,
    components: str,
    setups: str,
    runs: str,
    output: str,
    id_only: bool = False,
    override_rules: str | None = None,
    label: str = JOB_LABEL,
    sink_delimiter: str = STANDARD.delimiter,
    sink_escape: str = STANDARD.escape,
) -> DataFrame:
    """Export all runs in the Parquet tables at the given paths, and return their records.

    Every record is saved to the ``exported_records`` table, including those of runs that have no
    folder or whose folder a later run overwrites. A rerun rewrites only the folders of these runs.
    See :class:`ExportOptions` for the options.
    """
    options = ExportOptions(
        id_only, override_rules, label, Dialect(sink_delimiter, sink_escape)
    )
    feeds = Feeds.read_at(spark, rooms, components, setups)
    run_args = read_table_at(spark, runs, "export_runs")
    records = options.records(feeds, run_args, by_run=True)
    records = save_table(records, f"{output}/exported_records")
    owners = resolve_folder_owners(filter_runs_with_rooms(run_args, records))
    publish_table(records, owners, output, options.dialect)
    return records


def export_run(
    spark: SparkSession,
    *,
    rooms: str,
    components: str,
    setups: str,
    property_code: str,
    uuid: str,
    sync_type: str,
    output: str,
    run_date: date | None = None,
    delimiter: str = FEED_DELIMITER,
    id_only: bool = False,
    override_rules: str | None = None,
    label: str = JOB_LABEL,
    sink_delimiter: str = STANDARD.delimiter,
    sink_escape: str = STANDARD.escape,
) -> DataFrame:
    """Export one run from its three delimited feed files, and return its records.

    ``property_code``, ``uuid`` and ``sync_type`` are comma-separated lists aligned by position.
    ``run_date`` is used in the folder name and defaults to today. Input files are left in place.
    See :class:`ExportOptions` for the options.
    """
    options = ExportOptions(
        id_only, override_rules, label, Dialect(sink_delimiter, sink_escape)
    )

    def load_feed(feed_name: str, path: str) -> DataFrame:
        df = require_columns(
            read_feed(spark, path, delimiter), FEED_COLUMNS[feed_name], path
        )
        return df.select(lit(0).cast("bigint").alias("run_id"), "*")

    feeds = Feeds(
        load_feed("rooms", rooms),
        load_feed("components", components),
        load_feed("setups", setups),
    )
    run_args = {
        "arrived_at": run_date or date.today(),
        "property_code": property_code,
        "uuid": uuid,
        "sync_type": sync_type,
    }
    run = (
        spark.range(1)
        .toDF("run_id")
        .withColumns({k: lit(v) for k, v in run_args.items()})
    )
    records = materialize(options.records(feeds, run))
    publish(records, resolve_folder_owners(run), output, options.dialect)
    return records.drop("run_id")


def room_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    id_only: bool = False,
) -> DataFrame:
    """Convert each run's feeds to one JSON staging record per room, and write the run's file."""
    feed_paths = {
        feed_name: table_path(data_dir, table)
        for feed_name, table in FEED_TABLES.items()
    }
    runs_path = table_path(data_dir, "export_runs")
    output = resolve_output_folder(spark, output)
    return export_tables(
        spark, **feed_paths, runs=runs_path, output=output, id_only=id_only
    )


def room_export_id_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export with joins on room id regardless of property, for consumers that depend on that output.

    ``cross_property_leaks`` measures the extra and mismatched data that this mode produces.
    """
    return room_export(spark, data_dir, output, id_only=True)


def export_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all runs and return each folder's record and byte counts, read back from its files."""
    output = resolve_output_folder(spark, output)
    runs = read_table(spark, data_dir, "export_runs")
    owners = publish_feeds(Feeds.read(spark, data_dir), runs, output)
    counts = (
        read_published(spark, output, only=owners)
        .groupBy("folder")
        .agg(
            count("*").alias("record_count"),
            F.sum(octet_length("JSON_CONTENT")).alias("content_bytes"),
        )
    )
    return _prefix_publish_dir(owners).join(counts, "folder")
