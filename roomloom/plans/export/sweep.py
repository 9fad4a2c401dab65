"""Process an inbox of delivery files: export each complete run once and report each file's status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, octet_length, when

from roomloom.operators.relational import get_latest_per_key, join_lookup
from roomloom.plans.export.from_inbox import (
    ALL_FEED_COLUMNS,
    FEEDS,
    FILE_KEY,
    get_accepted_feeds,
    get_pending_run_files,
    validate_runs,
)
from roomloom.plans.export.publishing import (
    PUBLISH_DIR,
    ExportOptions,
    folder_name,
    publish,
)
from roomloom.plans.export.records import JOB_LABEL
from roomloom.sources.delivery_folders import (
    write_deliveries,
    list_deliveries,
    with_file_text,
)
from roomloom.sources.inbox import parse_records_by_header
from roomloom.sources.plain_tables import save_table
from roomloom.sources.staging_files import STANDARD, Dialect, read_staging_files
from roomloom.sources.store import StoredTable
from roomloom.sources.tables import read_table, read_table_at, table_path
from roomloom.sources.workspace import ScratchSpace, materialize, resolve_output_folder

_ARRIVAL_COLUMNS = [*FILE_KEY, "arrived_at"]
_CLAIM_COLUMNS = ["run_id", "folder", "started_at"]
_COUNT_COLUMNS = ["published_records", "published_bytes"]


def _get_latest_files(files: DataFrame, consumed: StoredTable) -> DataFrame:
    """Keep the latest file per run and feed. Consumed files supersede older ones even if deleted."""
    known_files = files.where(col("feed").isin(FEEDS)).select(*_ARRIVAL_COLUMNS)
    if consumed.exists:
        known_files = known_files.union(consumed.read().select(*_ARRIVAL_COLUMNS))
    latest_files = get_latest_per_key(
        known_files, ["run_id", "feed"], ["arrived_at", "file_id"]
    )
    return files.join(latest_files, _ARRIVAL_COLUMNS, "left_semi")


def _resolve_owners(claims: DataFrame) -> DataFrame:
    """Assign each ``folder`` to the most recently started run that claims it."""
    return get_latest_per_key(
        claims.select(*_CLAIM_COLUMNS), ["folder"], ["started_at", "run_id"]
    )


def _publish(
    records: DataFrame,
    claims: DataFrame,
    consumed: StoredTable,
    output: str,
    dialect: Dialect,
) -> DataFrame:
    """Write the folders owned by runs in ``claims`` and return each run's record and byte counts."""
    # Include previously consumed runs, so a late-arriving older run cannot overwrite their folders.
    all_claims = (
        claims.union(consumed.read().select(*_CLAIM_COLUMNS))
        if consumed.exists
        else claims
    )
    owners = _resolve_owners(all_claims).join(claims, _CLAIM_COLUMNS, "left_semi")
    publish(records, owners, output, dialect)
    written_records = read_staging_files(
        claims.sparkSession, f"{output}/{PUBLISH_DIR}", dialect, only=owners
    )
    folder_counts = written_records.groupBy("folder").agg(
        count("*"), F.sum(octet_length("JSON_CONTENT"))
    )
    owner_counts = owners.join(folder_counts.toDF("folder", *_COUNT_COLUMNS), "folder")
    return claims.join(owner_counts, _CLAIM_COLUMNS, "left").fillna(0, _COUNT_COLUMNS)


def _assign_dispositions(
    files: DataFrame, latest_files: DataFrame, held_runs: DataFrame, consumed: DataFrame
) -> DataFrame:
    """Assign each file a disposition, adding the run's folder and counts for consumed files."""
    owners = _resolve_owners(consumed).select("run_id", lit(True).alias("owns"))
    publish_stats = consumed.join(owners, "run_id", "left").select(
        *FILE_KEY,
        concat(lit(f"{PUBLISH_DIR}/"), "folder").alias("folder"),
        *(
            when(col("owns"), col(name)).otherwise(0).alias(name)
            for name in _COUNT_COLUMNS
        ),
    )
    latest_with_status = latest_files.select(*_ARRIVAL_COLUMNS).join(
        held_runs.drop("problems"), "run_id", "left"
    )
    dispositions = latest_with_status.fillna("consumed", "disposition").join(
        publish_stats, FILE_KEY, "left"
    )
    default_disposition = when(col("feed").isin(FEEDS), "superseded").otherwise(
        "ignored"
    )
    is_consumed = col("disposition") == "consumed"
    return join_lookup(files, dispositions, _ARRIVAL_COLUMNS).select(
        *FILE_KEY,
        coalesce("disposition", default_disposition).alias("disposition"),
        *(
            when(is_consumed, col(name)).alias(name)
            for name in ["folder", *_COUNT_COLUMNS]
        ),
    )


def export_inbox(
    spark: SparkSession,
    *,
    inbox: str,
    runs: str,
    output: str,
    id_only: bool = False,
    override_rules: str | None = None,
    label: str = JOB_LABEL,
    sink_delimiter: str = STANDARD.delimiter,
    sink_escape: str = STANDARD.escape,
) -> DataFrame:
    """Export each complete delivery in an inbox folder once, and return every file's disposition.

    A delivery is a folder ``<run_id>`` with ``rooms.csv``, ``components.csv`` and ``setups.csv``.
    A file is ``ignored`` if it is none of these, and ``superseded`` if its run has a later file for
    the same feed. The rest inherit their run's status: ``rejected`` if a file is empty or lacks a
    column, ``waiting`` if a file or the run's row in the Parquet table ``runs`` is missing, and
    otherwise ``consumed``. Consumed files report their run's folder and its published record and
    JSON byte counts, which are 0 once a later run has overwritten the folder.

    No file is moved. The ``consumed_deliveries`` table records files after their run is written,
    and later sweeps reread them only if the run gets a newer file. ``held_runs`` lists why the
    other runs are on hold. See :class:`ExportOptions` for the options.
    """
    options = ExportOptions(
        id_only, override_rules, label, Dialect(sink_delimiter, sink_escape)
    )
    run_args = read_table_at(spark, runs, "export_runs")
    claims = run_args.select(
        "run_id", folder_name(), col("arrived_at").alias("started_at")
    )
    consumed = StoredTable(spark, f"{output}/consumed_deliveries")
    with ScratchSpace(spark) as scratch:
        files = scratch.table(list_deliveries(spark, inbox))
        latest_files = scratch.table(_get_latest_files(files, consumed))
        pending_files = with_file_text(
            get_pending_run_files(latest_files, consumed), inbox
        )
        parsed = scratch.table(
            parse_records_by_header(pending_files, _ARRIVAL_COLUMNS, ALL_FEED_COLUMNS)
        )

        validation_results = scratch.table(validate_runs(parsed.where("is_header")))
        ready_runs = validation_results.where("accepted").join(claims, "run_id")
        disposition = (
            when(col("faulty"), "rejected").otherwise("waiting").alias("disposition")
        )
        held_runs = validation_results.join(ready_runs, "run_id", "left_anti").select(
            "run_id", disposition, "problems"
        )
        held_runs = save_table(held_runs, f"{output}/held_runs")

        if not consumed.exists or not ready_runs.isEmpty():
            records = scratch.table(
                options.records(get_accepted_feeds(parsed, ready_runs), run_args)
            )
            exported_runs = _publish(
                records,
                ready_runs.select(*_CLAIM_COLUMNS),
                consumed,
                output,
                options.dialect,
            )
            consumed.upsert(
                latest_files.select(*_ARRIVAL_COLUMNS).join(exported_runs, "run_id"),
                ["run_id"],
            )
        return materialize(
            _assign_dispositions(files, latest_files, held_runs, consumed.read())
        )


def inbox_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the files in ``inbox_files`` to an inbox, process it and return their dispositions.

    See :func:`export_inbox` for the processing rules and the result. The sweep is idempotent.
    """
    output = resolve_output_folder(spark, output)
    inbox = f"{output}/deliveries"
    write_deliveries(read_table(spark, data_dir, "inbox_files"), inbox)
    return export_inbox(
        spark, inbox=inbox, runs=table_path(data_dir, "export_runs"), output=output
    )
