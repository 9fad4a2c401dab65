"""Room change history: versions, field changes, month-end snapshots and id changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from roomloom.functions.clock import month_start
from roomloom.functions.periods import AVAILABLE
from roomloom.functions.text import ascii_lower
from roomloom.operators.cleanse import cleanse
from roomloom.operators.relational import (
    get_latest_per_key,
    join_lookup,
    disable_broadcast,
)
from roomloom.operators.timeline import nearest, total
from roomloom.plans.catalog.deliveries import (
    RECORD_ORDER,
    RUN_ORDER,
    build_delivery_documents,
    get_delivery_records,
    build_run_range_filters,
    build_run_timeline,
    with_run_times,
)
from roomloom.plans.feeds.layout import (
    CLEANSING_RULES,
    ROOM_KEY,
    ROOM_ATTRIBUTES,
    Feeds,
)
from roomloom.plans.feeds.rooms import drop_null_keys, to_typed_rooms
from roomloom.sources.store import StoredTable
from roomloom.sources.tables import read_table
from roomloom.sources.workspace import materialize, resolve_output_folder


def build_room_versions(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Collapse each room's consecutive deliveries with identical documents into numbered versions.

    Only digests pass through the windows; the JSON is joined back to each version's first row.
    """
    timeline = build_run_timeline(ROOM_KEY, RUN_ORDER, runs)
    one = lit(1)
    digests = timeline.look_back(
        deliveries.drop("json_content"), last_digest=nearest("digest")
    )
    digests = timeline.look_ahead(digests, later=total(one))
    version_starts = digests.where("NOT digest <=> last_digest").withColumn(
        "remaining", zeroifnull("later") + 1
    )
    version_starts = timeline.look_ahead(
        version_starts, next=nearest(struct("extracted_at", "remaining"))
    )
    version_starts = timeline.look_back(version_starts, earlier_versions=total(one))
    documents = disable_broadcast(deliveries.select("record_id", "json_content"))
    return version_starts.join(documents, "record_id").select(
        *ROOM_KEY,
        (zeroifnull("earlier_versions") + 1).cast("int").alias("version_no"),
        "run_id",
        col("extracted_at").alias("valid_from"),
        col("next.extracted_at").alias("valid_to"),
        (col("remaining") - zeroifnull("next.remaining")).alias("delivery_count"),
        "json_content",
    )


def extend_history(feeds: Feeds, runs: DataFrame, output: str) -> DataFrame:
    """Append new runs to the ``deliveries`` table and rebuild ``history`` for the affected rooms.

    A late-arriving run can split a version but never reduce the version count, so an upsert is
    sufficient. The history ledger records processed runs, so a restart recovers from a failure
    between the two writes.
    """
    delivery_log = StoredTable(runs.sparkSession, f"{output}/deliveries")
    history = StoredTable(runs.sparkSession, f"{output}/history")
    if delivery_log.exists:
        new_runs = runs.join(
            delivery_log.read().select("run_id").distinct(), "run_id", "left_anti"
        )
        new_feeds = feeds.where(*build_run_range_filters(new_runs, feeds.rooms))
        documents = materialize(
            build_delivery_documents(new_feeds, new_runs), compact=True
        )
        if not documents.isEmpty():
            delivery_log.append(documents)
    else:
        delivery_log.replace(build_delivery_documents(feeds, runs))

    deliveries = delivery_log.read()
    pending_deliveries = history.unrecorded(deliveries, "run_id")
    if history.exists:
        if pending_deliveries.isEmpty():
            return history.read()
        deliveries = join_lookup(
            deliveries,
            pending_deliveries.select(*ROOM_KEY).distinct(),
            ROOM_KEY,
            "left_semi",
        )
    processed_runs = pending_deliveries.select("run_id").distinct()
    history.upsert(
        build_room_versions(deliveries, runs),
        [*ROOM_KEY, "version_no"],
        ledger=processed_runs,
    )
    return history.read()


def room_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain every version of each room's document with its validity period (SCD Type 2).

    ``valid_to`` is exclusive, and null for the current version. Reverting to earlier content
    creates a new version; absence from a run does not close a version.
    """
    runs = read_table(spark, data_dir, "export_runs")
    return extend_history(
        Feeds.read(spark, data_dir), runs, resolve_output_folder(spark, output)
    )


def room_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cleansed room field whose string value changed between consecutive deliveries."""
    runs = read_table(spark, data_dir, "export_runs")
    records = get_delivery_records(read_table(spark, data_dir, "room_headers"), runs)
    values = array(*ROOM_ATTRIBUTES).alias("values")
    deliveries = cleanse(records, CLEANSING_RULES).select(*ROOM_KEY, *RUN_ORDER, values)
    with_previous = build_run_timeline(ROOM_KEY, RUN_ORDER, runs).look_back(
        deliveries, before=nearest(struct("run_id", "values"))
    )
    field_comparisons = arrays_zip(
        lit(ROOM_ATTRIBUTES).alias("column_name"),
        col("before.values").alias("old_value"),
        col("values").alias("new_value"),
    )
    changes = with_previous.select("*", inline(field_comparisons)).where(
        "before IS NOT NULL"
    )
    return changes.where("NOT old_value <=> new_value").select(
        *ROOM_KEY,
        "run_id",
        "column_name",
        col("before.run_id").alias("previous_run_id"),
        col("extracted_at").alias("changed_at"),
        "old_value",
        "new_value",
    )


def _read_rooms_with_run_times(
    spark: SparkSession, data_dir: str, runs: DataFrame
) -> DataFrame:
    """Read all typed records that have a non-null room key and belong to a known run."""
    rooms = read_table(spark, data_dir, "room_headers")
    return drop_null_keys(to_typed_rooms(with_run_times(rooms, runs)))


def catalog_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end snapshots of each property's catalogue totals.

    To avoid a cross join of rooms and months, each room contributes deltas only for the months in
    which it was delivered. A running sum over a property's months produces the totals.
    """
    rooms = _read_rooms_with_run_times(
        spark, data_dir, read_table(spark, data_dir, "export_runs")
    )
    room_metrics = rooms.select(
        *ROOM_KEY,
        *RECORD_ORDER,
        month_start(col("extracted_at")).alias("month_start"),
        lit(1).alias("rooms"),
        (~col("statusCode").eqNullSafe(AVAILABLE)).cast("int").alias("closed"),
        greatest("maximumOccupancy", lit(0)).alias("places"),
    )
    metric_cols = ["rooms", "closed", "places"]
    month_keys = ["propertycode", "month_start"]
    room_window = Window.partitionBy(*ROOM_KEY).orderBy("month_start")
    deltas = get_latest_per_key(
        room_metrics, [*ROOM_KEY, "month_start"], RECORD_ORDER
    ).withColumns(
        {name: col(name) - lag(name, 1, 0).over(room_window) for name in metric_cols}
    )
    deltas = materialize(
        deltas.groupBy(*month_keys).agg(*(F.sum(n).alias(n) for n in metric_cols))
    )

    last_month = lit(deltas.agg(F.max("month_start")).first()[0]).cast("date")
    month_range = sequence(F.min("month_start"), last_month, expr("INTERVAL 1 MONTH"))
    calendar = deltas.groupBy("propertycode").agg(
        explode(month_range).alias("month_start")
    )

    def running_total(name: str) -> Column:
        return F.sum(name).over(
            Window.partitionBy("propertycode").orderBy("month_start")
        )

    return calendar.join(deltas, month_keys, "left").select(
        *month_keys,
        running_total("rooms").alias("room_count"),
        zeroifnull("rooms").alias("new_rooms"),
        running_total("closed").alias("non_av_rooms"),
        running_total("places").alias("total_occupancy"),
    )


def rekeyed_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms that likely reappeared under a new id, leaving a stale document under the old one.

    A room's successor is the first room with the same property, name and area to appear after it
    was last seen. To avoid pairwise comparison, each group is aggregated to one row per timestamp
    and scanned in order.
    """
    runs = read_table(spark, data_dir, "export_runs")
    match_attributes = struct(
        ascii_lower(col("functionRoomName")).alias("name"),
        col("areaInSquareFeet").alias("area"),
    )
    lifetimes = (
        _read_rooms_with_run_times(spark, data_dir, runs)
        .groupBy(*ROOM_KEY)
        .agg(
            max_by(match_attributes, struct(*RECORD_ORDER)).alias("looks"),
            F.min("extracted_at").alias("first_seen_at"),
            F.max("extracted_at").alias("last_seen_at"),
        )
    )
    rooms = materialize(
        lifetimes.select("*", "looks.*").drop("looks").where("area > 0")
    )

    match_keys = ["propertycode", "name", "area"]
    events = rooms.unpivot(
        [*match_keys, "functionroomid"],
        ["first_seen_at", "last_seen_at"],
        "event",
        "moment",
    )
    new_room = struct(
        col("functionroomid").alias("new_id"), col("moment").alias("first_seen_at")
    )
    events_by_time = events.groupBy(*match_keys, "moment").agg(
        F.min(when(col("event") == "first_seen_at", new_room)).alias("newcomer")
    )
    successors = (
        build_run_timeline(match_keys, ["moment"], runs)
        .look_ahead(events_by_time, successor=nearest("newcomer"))
        .where("successor IS NOT NULL")
        .select(*match_keys, col("moment").alias("last_seen_at"), "successor.*")
    )
    old_rooms = rooms.select(
        *match_keys, col("functionroomid").alias("old_id"), "last_seen_at"
    )
    return join_lookup(
        old_rooms, successors, [*match_keys, "last_seen_at"], "inner"
    ).select("propertycode", "old_id", "new_id", "last_seen_at", "first_seen_at")
