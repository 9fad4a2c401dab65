"""File-based runs: land the files, validate them and export each valid run once."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from roomloom.functions.text import join_distinct_sorted
from roomloom.operators.relational import broadcast_if_small, join_lookup
from roomloom.plans.export.publishing import resolve_folder_owners, publish
from roomloom.plans.export.records import staging_records
from roomloom.plans.feeds.layout import Feeds
from roomloom.sources.inbox import (
    write_inbox,
    parse_records_by_header,
    read_inbox,
    split_files,
    with_header,
)
from roomloom.sources.plain_tables import save_table
from roomloom.sources.store import StoredTable
from roomloom.sources.tables import FEED_COLUMNS, read_table
from roomloom.sources.workspace import ScratchSpace, materialize, resolve_output_folder

FEEDS = list(FEED_COLUMNS)
ALL_FEED_COLUMNS = list(
    dict.fromkeys(name for names in FEED_COLUMNS.values() for name in names)
)
FILE_KEY = ["file_id", "run_id", "feed"]

_RUN_FEED_KEY = ["run_id", "feed"]
_CONSUMED_FILES = "consumed_files"


def _get_latest_headers(files: DataFrame) -> DataFrame:
    """Return the latest ``file_id`` and ``header`` per run and feed; null for a missing feed."""

    def get_latest_file(feed: str) -> Column:
        file = when(col("feed") == feed, struct("arrived_at", "file_id", "header"))
        return struct(lit(feed).alias("feed"), F.max(file).alias("file"))

    latest_files = files.groupBy("run_id").agg(
        inline(array(*map(get_latest_file, FEEDS)))
    )
    return latest_files.select(*_RUN_FEED_KEY, "file.file_id", "file.header")


def validate_feeds(files: DataFrame) -> DataFrame:
    """Validate the ``header`` of the latest file for each of a run's three feeds."""
    required = coalesce(
        *(
            when(col("feed") == feed, lit(list(names)))
            for feed, names in FEED_COLUMNS.items()
        )
    )
    header_diffs = _get_latest_headers(files).withColumns(
        {
            "missing_columns": join_distinct_sorted(array_except(required, "header")),
            "extra_columns": join_distinct_sorted(array_except("header", required)),
        }
    )
    verdict = (
        when(isnull("file_id"), "missing_file")
        .when(isnull("header"), "empty_file")
        .when(isnotnull("missing_columns"), "missing_columns")
        .otherwise("ok")
    )
    return header_diffs.select(
        *_RUN_FEED_KEY,
        "file_id",
        verdict.alias("verdict"),
        "missing_columns",
        "extra_columns",
    )


def validate_runs(files: DataFrame) -> DataFrame:
    """Return each run's latest ``file_ids``, ``accepted`` flag and validation ``problems``.

    A run is ``faulty`` if a delivered file fails validation; missing files do not count.
    """
    is_valid = col("verdict") == "ok"
    problem = when(~is_valid, concat_ws(": ", "feed", "verdict", "missing_columns"))
    return (
        validate_feeds(files)
        .groupBy("run_id")
        .agg(
            sort_array(collect_list("file_id")).alias("file_ids"),
            bool_and(is_valid).alias("accepted"),
            bool_or(~is_valid & isnotnull("file_id")).alias("faulty"),
            sort_array(collect_list(problem)).alias("problems"),
        )
    )


def get_accepted_feeds(records: DataFrame, validation: DataFrame) -> Feeds:
    """Split the parsed records from each accepted run's latest files into the three raw feeds."""
    file_ids = validation.where("accepted").select(explode("file_ids").alias("file_id"))
    accepted_records = records.where("NOT is_header").join(
        broadcast_if_small(file_ids), "file_id", "left_semi"
    )
    return _split_by_feed(accepted_records, ["run_id"])


def _split_by_feed(records: DataFrame, id_columns: list[str]) -> Feeds:
    return Feeds(
        **{
            feed: records.where(col("feed") == feed).select(*id_columns, *names)
            for feed, names in FEED_COLUMNS.items()
        }
    )


def get_pending_run_files(files: DataFrame, consumed: StoredTable) -> DataFrame:
    """Return all files for runs with at least one unconsumed file."""
    if not consumed.exists:
        return files
    pending_runs = (
        files.join(consumed.read(), FILE_KEY, "left_anti").select("run_id").distinct()
    )
    return join_lookup(files, pending_runs, ["run_id"], "left_semi")


def export_files(
    pending: DataFrame, files: DataFrame, runs: DataFrame, output: str
) -> DataFrame:
    """Validate the runs with ``pending`` files and export the accepted ones.

    ``pending`` holds each file's IDs, ``feed`` and ``arrived_at``; ``files`` holds the contents.
    Rejected runs are written to ``rejected_runs`` and revalidated on the next invocation. Files are
    never deleted; they are recorded in ``consumed_files`` after the write succeeds.
    """
    spark = runs.sparkSession
    consumed = StoredTable(spark, f"{output}/{_CONSUMED_FILES}")
    with ScratchSpace(spark) as scratch:
        parsed = scratch.table(
            parse_records_by_header(files, FILE_KEY, ALL_FEED_COLUMNS)
        )
        headers = parsed.where("is_header").select("file_id", "header")
        validation = scratch.table(
            validate_runs(pending.join(headers, "file_id", "left"))
        )
        save_table(
            validation.where("NOT accepted").drop("accepted"), f"{output}/rejected_runs"
        )
        records = materialize(
            staging_records(get_accepted_feeds(parsed, validation), runs)
        )

        # Include previously exported runs so a late, older run cannot overwrite their folders.
        accepted = exported = validation.where("accepted").select("run_id")
        if consumed.exists:
            exported = accepted.union(consumed.read().select("run_id"))
        owners = resolve_folder_owners(runs.join(exported, "run_id", "left_semi"))
        publish(records, owners.join(accepted, "run_id", "left_semi"), output)

        consumed.upsert(pending.join(accepted, "run_id", "left_semi"), ["file_id"])
    return records


def read_feed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the records of all inbox files as raw text, matching columns by each file's header.

    Saves ``raw_rooms``, ``raw_components`` and ``raw_setups``, and returns the combined records.
    """
    output = resolve_output_folder(spark, output)
    inbox = f"{output}/inbox/{uuid.uuid4().hex}"
    write_inbox(read_table(spark, data_dir, "inbox_files"), inbox)
    parsed = parse_records_by_header(
        read_inbox(spark, inbox), FILE_KEY, ALL_FEED_COLUMNS
    )
    records = materialize(parsed.where("NOT is_header").drop("is_header", "header"))
    for feed, df in _split_by_feed(records, ["file_id", "run_id"]).by_name().items():
        save_table(df, f"{output}/raw_{feed}")
    return records


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run has its three files with the required columns; count malformed records.

    The verdict is ``missing_file``, ``empty_file``, ``missing_columns`` or ``ok``. Extra columns
    and records with too few or too many fields are reported but do not fail validation.
    """
    files = with_header(read_table(spark, data_dir, "inbox_files"))
    records = split_files(
        files.select("file_id", "file_text", size("header").alias("width"))
    )
    field_count_diff = array_size("fields") - col("width")
    counts = records.groupBy("file_id").agg(
        count("fields").alias("record_count"),
        count_if(field_count_diff < 0).alias("short_records"),
        count_if(field_count_diff > 0).alias("long_records"),
    )
    validation = validate_feeds(files)
    count_columns = counts.columns[1:]
    report = validation.join(counts, "file_id", "left").fillna(0, count_columns)
    return report.select(*validation.columns, *count_columns)


def room_export_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end export from inbox files to staging files.

    Rerunning with the same ``output`` skips writing and reading inbox files for consumed runs.
    """
    output = resolve_output_folder(spark, output)
    consumed = StoredTable(spark, f"{output}/{_CONSUMED_FILES}")
    files = get_pending_run_files(read_table(spark, data_dir, "inbox_files"), consumed)
    inbox = f"{output}/inbox/{consumed.version + 1}"
    write_inbox(files, inbox)
    pending = files.select(*FILE_KEY, "arrived_at")
    runs = read_table(spark, data_dir, "export_runs")
    return export_files(pending, read_inbox(spark, inbox), runs, output)
