"""Run parameters: the properties a run covers, with the uuid and sync type of each."""

from pyspark.sql import DataFrame, SparkSession

from roomloom.operators.lists import align_lists
from roomloom.operators.placement import TASK_COLUMN, KeyPartitioner
from roomloom.operators.relational import join_lookup
from roomloom.plans.feeds.layout import RUN_PROPERTY_KEY
from roomloom.sources.tables import read_table

ATTRIBUTES = ["uuid", "sync_type"]
# Default value for an attribute that the run does not specify.
UNKNOWN = "Unknown"


def filter_runs_with_rooms(runs: DataFrame, rooms: DataFrame) -> DataFrame:
    """Keep the runs that have at least one room row."""
    return runs.join(rooms.select("run_id").distinct(), "run_id", "left_semi")


def parse_run_parameters(runs: DataFrame) -> DataFrame:
    """Return one row per run and listed property, with its attributes and ``mentions`` count."""
    renamed_runs = runs.withColumnRenamed("property_code", "propertycode")
    return align_lists(renamed_runs, "run_id", "propertycode", ATTRIBUTES)


def with_parameters(
    df: DataFrame, runs: DataFrame, placement: KeyPartitioner | None = None
) -> DataFrame:
    """Add ``uuid`` and ``sync_type`` by joining on the run id and cleansed property code.

    The parameter table grows with the number of runs, so it is broadcast only if Spark estimates it
    to be small. With a ``placement`` by run, both sides are co-partitioned and the join preserves
    that partitioning.
    """
    parameters = parse_run_parameters(runs).drop("mentions")
    partition_columns = []
    if placement:
        df = placement.place(df)
        parameters = placement.place(parameters)
        partition_columns = [TASK_COLUMN]
    return join_lookup(
        df, parameters, RUN_PROPERTY_KEY, within=partition_columns
    ).fillna(UNKNOWN, ATTRIBUTES)


def run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each run's comma-separated arguments into one row per property.

    Codes ``A,A,B`` with uuids ``1,2,3`` and sync types ``FULL`` produce ``(A, 2, FULL)`` and
    ``(B, 3, null)``.
    """
    return parse_run_parameters(read_table(spark, data_dir, "export_runs")).drop(
        "mentions"
    )
