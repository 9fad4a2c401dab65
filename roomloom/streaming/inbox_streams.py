"""Streaming jobs that process feed files as they arrive in the inbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnull, least, size, when

from roomloom.functions.conditions import all_not_null, matching_labels
from roomloom.functions.text import join_distinct_sorted
from roomloom.plans.export.from_inbox import (
    ALL_FEED_COLUMNS,
    FEEDS,
    get_accepted_feeds,
    validate_runs,
)
from roomloom.plans.export.records import staging_records
from roomloom.sources.inbox import parse_records_by_header
from roomloom.sources.staging_files import read_run_files, write_run_files
from roomloom.sources.store import StoredTable
from roomloom.sources.tables import read_table, stream_table
from roomloom.sources.workspace import materialize, resolve_output_folder
from roomloom.streaming.arrivals import (
    Arrivals,
    apply_arrivals,
    get_rows_for_updated_keys,
)

# A run is slow if its last feed arrives more than this long after its first.
SLOW_THRESHOLD = "INTERVAL 1 HOUR"


def _stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "inbox_files").where(col("feed").isin(FEEDS))


def room_export_consume_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each run once all three feeds are present and valid, and return all exports.

    A run's records are written to ``runs/run_<id>.csv``. A later feed file overwrites them or, if
    it is invalid, removes them and leaves only the header. The ``run_progress`` table is committed
    after the write and records what each run is waiting for. Runs without new files are skipped.
    """
    output = resolve_output_folder(spark, output)
    progress = StoredTable(spark, f"{output}/run_progress")
    runs_dir = f"{output}/runs"
    runs = read_table(spark, data_dir, "export_runs")

    def export_updated_runs(files: Arrivals) -> None:
        run_rows = (
            get_rows_for_updated_keys([files], ["run_id"])[0]
            if progress.exists
            else files.new
        )
        validation_results = materialize(validate_runs(run_rows.where("is_header")))
        records = staging_records(
            get_accepted_feeds(run_rows, validation_results), runs
        )
        # Only runs with all feeds present can have a previous export.
        complete_runs = validation_results.where(size("file_ids") == len(FEEDS))
        write_run_files(records, runs_dir, complete_runs)
        progress.upsert(validation_results, ["run_id"])

    metadata_columns = ["file_id", "run_id", "feed", "arrived_at"]
    parsed_rows = parse_records_by_header(
        _stream_feed_files(spark, data_dir), metadata_columns, ALL_FEED_COLUMNS
    )
    apply_arrivals(progress, export_updated_runs, keep=True, files=parsed_rows)
    return read_run_files(spark, runs_dir)


def stream_delivery_readiness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each run as ``ready``, ``slow`` or ``incomplete`` from its feed arrival times.

    The ``feed_arrivals`` table stores each run's file count and the first arrival of each feed.
    """
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/feed_arrivals")

    def merge_arrivals(files: Arrivals) -> None:
        arrived_at = col("arrived_at")
        first_arrivals = (
            F.min(when(col("feed") == feed, arrived_at)).alias(feed) for feed in FEEDS
        )
        runs = files.new.groupBy("run_id").agg(
            count("*").alias("file_count"), *first_arrivals
        )
        updates = {feed: least(feed, f"stored.{feed}") for feed in FEEDS}
        updates["file_count"] = col("file_count") + col("stored.file_count")
        table.merge(runs, ["run_id"], update=updates)

    file_stream = _stream_feed_files(spark, data_dir).select(
        "run_id", "feed", "arrived_at"
    )
    apply_arrivals(table, merge_arrivals, files=file_stream)

    first_at = least(*FEEDS)
    ready_at = when(all_not_null(FEEDS), greatest(*FEEDS))
    missing_feeds = join_distinct_sorted(
        matching_labels({feed: isnull(feed) for feed in FEEDS})
    )
    readiness = (
        when(ready_at.isNull(), "incomplete")
        .when(ready_at > first_at + expr(SLOW_THRESHOLD), "slow")
        .otherwise("ready")
    )
    return table.read().select(
        "run_id",
        "file_count",
        first_at.alias("first_file_at"),
        ready_at.alias("ready_at"),
        missing_feeds.alias("missing_feeds"),
        readiness.alias("readiness"),
    )
