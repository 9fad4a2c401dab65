"""Reconciliation and referential integrity audits for rooms, child feeds and run parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from roomloom.functions.conditions import all_not_null, matching_labels
from roomloom.operators.cleanse import cleanse
from roomloom.operators.relational import join_lookup
from roomloom.plans.feeds.layout import (
    RUN_ROOM_ID_KEY,
    LINK_CLEANSING_RULES,
    RUN_PROPERTY_KEY,
    ROOM_KEY,
    RUN_ROOM_KEY,
    Feeds,
)
from roomloom.plans.feeds.parameters import (
    UNKNOWN,
    parse_run_parameters,
    filter_runs_with_rooms,
    with_parameters,
)
from roomloom.plans.feeds.rooms import drop_null_keys, with_clean_keys
from roomloom.sources.plain_tables import save_table
from roomloom.sources.tables import read_table
from roomloom.sources.workspace import materialize, resolve_output_folder

_CHILD_FEEDS = ["setups", "components"]


def count_rows_by_key(feeds: Feeds) -> DataFrame:
    """Count ``rooms``, ``components`` and ``setups`` rows per cleansed key, including null keys.

    Join cardinalities can be derived from these counts without a row-level join.
    """
    counts = (count_if(col("feed") == feed).alias(feed) for feed in feeds.by_name())
    return with_clean_keys(feeds.stacked_keys()).groupBy(*RUN_ROOM_KEY).agg(*counts)


def _parent_count() -> Column:
    """Return the parent room count of a ``count_rows_by_key`` row, or 0 if its room key has a null."""
    return when(all_not_null(ROOM_KEY), col("rooms")).otherwise(0)


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-run control totals that reconcile the feed records with the export.

    Children of a duplicated room are nested once per copy. ``unknown_records`` counts the room
    records with a missing run parameter.
    """
    parent_count = _parent_count()
    metrics = {
        "room_rows": col("rooms"),
        "setup_rows": col("setups"),
        "component_rows": col("components"),
        **{
            f"orphan_{feed}": when(parent_count == 0, col(feed)).otherwise(0)
            for feed in _CHILD_FEEDS
        },
        **{f"nested_{feed}": parent_count * col(feed) for feed in _CHILD_FEEDS},
    }
    by_property = count_rows_by_key(Feeds.read(spark, data_dir)).groupBy(
        *RUN_PROPERTY_KEY
    )
    property_totals = by_property.agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    enriched = with_parameters(
        property_totals, read_table(spark, data_dir, "export_runs")
    )
    has_unknown_parameter = (col("uuid") == UNKNOWN) | (col("sync_type") == UNKNOWN)
    return enriched.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in metrics),
        F.sum(when(has_unknown_parameter, col("room_rows")).otherwise(0)).alias(
            "unknown_records"
        ),
    )


def run_parameter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between run parameters and rooms, one row per run, property and finding."""
    rooms = with_clean_keys(read_table(spark, data_dir, "room_headers"))
    room_counts = rooms.groupBy(*RUN_PROPERTY_KEY).agg(
        count("propertycode").alias("room_rows")
    )
    runs = read_table(spark, data_dir, "export_runs")
    run_parameters = parse_run_parameters(filter_runs_with_rooms(runs, rooms))
    is_listed = isnotnull("mentions")

    def is_missing(col_name: str) -> Column:
        return is_listed & (coalesce(col_name, lit("")) == "")

    findings = matching_labels(
        {
            "not_listed": ~is_listed,
            "no_rooms": isnull("room_rows"),
            "repeated_code": col("mentions") > 1,
            "no_uuid": is_missing("uuid"),
            "no_sync_type": is_missing("sync_type"),
        }
    )
    joined = room_counts.where("room_rows > 0").join(
        run_parameters, RUN_PROPERTY_KEY, "full"
    )
    report = joined.select(
        *RUN_PROPERTY_KEY, explode(findings).alias("finding"), "room_rows"
    )
    return report.fillna(0, "room_rows")


def _count_orphans(key_counts: DataFrame) -> DataFrame:
    """Return the ``cause`` and ``row_count`` for each child feed and key with no parent room."""
    orphans = key_counts.where((_parent_count() == 0) & (greatest(*_CHILD_FEEDS) > 0))
    for flag, join_keys in {
        "in_other_run": ROOM_KEY,
        "in_other_property": RUN_ROOM_ID_KEY,
    }.items():
        known_rooms = (
            key_counts.where("rooms > 0")
            .select(*join_keys, lit(True).alias(flag))
            .distinct()
        )
        orphans = join_lookup(orphans, known_rooms, join_keys)
    cause = (
        when(~all_not_null(ROOM_KEY), "null_key")
        .when(col("in_other_run"), "other_run")
        .when(col("in_other_property"), "other_property")
        .otherwise("unknown_room")
    )
    return (
        orphans.withColumn("cause", cause)
        .unpivot([*RUN_ROOM_KEY, "cause"], _CHILD_FEEDS, "feed", "row_count")
        .where("row_count > 0")
        .select("feed", *RUN_ROOM_KEY, "cause", "row_count")
    )


def orphan_children(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the setups and components with no parent room, by key and likely cause.

    The cause is ``null_key``, ``other_run``, ``other_property`` or ``unknown_room``. The raw rows
    are written with their cause to the ``quarantined_children`` table.
    """
    output = resolve_output_folder(spark, output)
    feeds = Feeds.read(spark, data_dir)
    report = materialize(_count_orphans(materialize(count_rows_by_key(feeds))))

    setups = feeds.setups.withColumn("feed", lit("setups"))
    components = feeds.components.withColumn("feed", lit("components"))
    children = setups.unionByName(components, allowMissingColumns=True)
    keyed_children = with_clean_keys(children.withColumn("raw", struct("*")))
    quarantined = join_lookup(keyed_children, report, ["feed", *RUN_ROOM_KEY], "inner")
    save_table(quarantined.select("raw.*", "cause"), f"{output}/quarantined_children")
    return report


def cross_property_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out from joining on room id alone when properties in a run share an id.

    ``surplus_records`` counts the extra records the join produces. Children from other properties
    are counted once per room row they would join to.
    """
    room_count = F.sum("rooms")
    room_id_stats = (
        count_rows_by_key(Feeds.read(spark, data_dir))
        .groupBy(*RUN_ROOM_ID_KEY)
        .agg(
            count_if(_parent_count() > 0).alias("property_count"),
            room_count.alias("room_rows"),
            (room_count * room_count - room_count).alias("surplus_records"),
            *(
                (room_count * F.sum(feed) - F.sum(_parent_count() * col(feed))).alias(
                    f"foreign_{feed}"
                )
                for feed in _CHILD_FEEDS
            ),
        )
    )
    return room_id_stats.where("property_count > 1")


def component_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported base room ids that reference a missing or incorrect room.

    Reserved characters are removed from exported base ids but masked in room ids. ``base_id`` is
    cleansed with the room id rules, so it identifies the intended room.
    """
    base_id = col("basefunctionroomid")
    components = read_table(spark, data_dir, "room_components").withColumn(
        "exported_base_id", base_id
    )
    id_cols = ["exported_base_id", "base_id"]
    links = (
        drop_null_keys(cleanse(components, LINK_CLEANSING_RULES))
        .groupBy(*RUN_ROOM_KEY, "exported_base_id", base_id.alias("base_id"))
        .agg(count("*").alias("row_count"))
    )
    rooms = drop_null_keys(with_clean_keys(read_table(spark, data_dir, "room_headers")))
    known_rooms = rooms.select(*RUN_ROOM_KEY).distinct().withColumn("known", lit(True))
    for id_col in id_cols:
        join_keys = [*RUN_PROPERTY_KEY, id_col]
        links = join_lookup(
            links, known_rooms.toDF(*join_keys, f"{id_col}_known"), join_keys
        )
    finding = (
        when(isnull("base_id"), "no_base")
        .when(isnull("base_id_known"), "dangling")
        .when(col("exported_base_id") == col("base_id"), None)
        .when(col("exported_base_id_known"), "wrong_room")
        .otherwise("misspelled")
    )
    report = links.select(
        *RUN_ROOM_KEY, *id_cols, finding.alias("finding"), "row_count"
    )
    return report.where("finding IS NOT NULL")
