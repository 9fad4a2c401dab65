"""Property-level catalog reports: payloads, document sizes, meeting space and delivery health."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    conv,
    count,
    count_if,
    grouping,
    isnull,
    lit,
    max_by,
    md5,
    rtrim,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    zeroifnull,
)

from roomloom.functions.casts import positive_or_null
from roomloom.functions.clock import seconds_between
from roomloom.operators.quantiles import contains_rank, percentile_rank, with_ranks
from roomloom.operators.relational import join_lookup
from roomloom.operators.timeline import lowest
from roomloom.plans.catalog.current import FULL
from roomloom.plans.catalog.deliveries import (
    read_current_documents,
    read_current_rooms,
    build_run_timeline,
    with_run_times,
)
from roomloom.plans.feeds.parameters import parse_run_parameters
from roomloom.plans.feeds.rooms import room_documents
from roomloom.sources.store import StoredTable
from roomloom.sources.tables import read_table
from roomloom.sources.workspace import resolve_output_folder


def _build_payloads(documents: DataFrame, keys: list[str]) -> DataFrame:
    """Build one JSON payload per group from its unmodified documents, sorted by room ID."""
    sorted_documents = sort_array(
        collect_list(struct("functionroomid", "json_content"))
    )
    # Serialize the property code and strip the closing brace so the rooms can be appended.
    prefix = rtrim(to_json(struct(col("propertycode").alias("propertyCode"))), lit("}"))
    rooms_json = array_join(sorted_documents["json_content"], ",")
    return documents.groupBy(*keys).agg(
        count("*").alias("room_count"),
        F.max("extracted_at").alias("extracted_at"),
        concat(prefix, lit(',"functionRooms":['), rooms_json, lit("]}")).alias(
            "payload"
        ),
    )


def property_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bundle each property's current room documents into one JSON payload for a content sync.

    Saves the ``property_payloads`` table and writes one JSON line per property to
    ``payloads/<table version>``. A payload is a single value, so it must fit in one task's memory;
    use ``property_document_pages`` for arbitrarily large properties.
    """
    output = resolve_output_folder(spark, output)
    table = StoredTable(spark, f"{output}/property_payloads")
    table.replace(
        _build_payloads(read_current_documents(spark, data_dir), ["propertycode"])
    )
    table.read().select("payload").write.text(f"{output}/payloads/{table.version}")
    return table.read()


def property_document_pages(
    spark: SparkSession, data_dir: str, *, rooms_per_page: int = 100
) -> DataFrame:
    """Split each property's current room documents into pages of about ``rooms_per_page``.

    Pages use the ``property_documents`` payload format, and each room appears exactly once. Rooms
    are bucketed by a hash of their ID, so no task has to hold a whole property and page assignment
    is stable while ``page_count`` is unchanged. Empty pages are omitted.
    """
    rooms = read_current_rooms(spark, data_dir).groupBy("propertycode")
    page_counts = rooms.agg(ceil(count("*") / rooms_per_page).alias("page_count"))
    id_hash = conv(substring(md5("functionroomid"), 1, 8), 16, 10).cast("bigint")
    documents = join_lookup(
        read_current_documents(spark, data_dir), page_counts, ["propertycode"]
    )
    paged = documents.withColumn("page_no", id_hash % col("page_count") + 1)
    return _build_payloads(paged, ["propertycode", "page_no", "page_count"])


def document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sizes of all exported documents per property, in UTF-8 bytes.

    Exact percentiles are computed from a size histogram, which stays small for large properties.
    """
    documents = room_documents(spark, data_dir).groupBy("propertycode", "json_size")
    histogram = documents.agg(
        count("*").alias("frequency"), F.min("record_id").alias("first_id")
    )

    def percentile(percent: int) -> Column:
        return F.max(when(contains_rank(percentile_rank(percent)), col("json_size")))

    return (
        with_ranks(histogram, ["propertycode"], "json_size")
        .groupBy("propertycode")
        .agg(
            F.sum("frequency").alias("document_count"),
            F.sum(col("frequency") * col("json_size")).alias("total_bytes"),
            percentile(50).alias("median_bytes"),
            percentile(99).alias("p99_bytes"),
            F.max("json_size").alias("max_bytes"),
            max_by("first_id", "json_size").alias("largest_record_id"),
        )
    )


def property_space_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current meeting space by property and status, with subtotals and a grand total.

    ``base_area`` excludes combined rooms to avoid double-counting the area of their sections.
    """
    rooms = read_current_rooms(spark, data_dir).select(
        "propertycode",
        "status",
        col("combinationFunctionRoom").eqNullSafe(True).alias("combined"),
        positive_or_null(col("areaInSquareFeet").cast("double")).alias("area"),
    )
    grain = (
        when(grouping("propertycode") == 1, "total")
        .when(grouping("status") == 1, "property")
        .otherwise("status")
    )
    summary = rooms.rollup("propertycode", "status").agg(
        count("*").alias("room_count"),
        count_if("combined").alias("combined_rooms"),
        count_if(isnull("area")).alias("rooms_without_area"),
        zeroifnull(F.sum(when(~col("combined"), col("area")))).alias("base_area"),
        F.max("area").alias("largest_area"),
        grain.alias("grain"),
    )
    return summary.select("grain", *summary.columns[:-1])


def property_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sync freshness, arrival lag and out-of-order run counts per property.

    A run counts toward ``overtaken_runs`` if a run extracted after it arrived before it.
    """
    runs = read_table(spark, data_dir, "export_runs")
    property_runs = with_run_times(
        parse_run_parameters(runs).where("propertycode != ''"), runs
    )
    # Break extraction-time ties by arrival time so tied runs never count as out of order.
    timeline = build_run_timeline(
        ["propertycode"], ["extracted_at", "arrived_at", "run_id"], runs
    )
    syncs = timeline.look_ahead(
        property_runs,
        next_extract=lowest("extracted_at"),
        first_later_arrival=lowest("arrived_at"),
    )
    extracted_at = col("extracted_at")
    arrived_at = col("arrived_at")
    health = syncs.groupBy("propertycode").agg(
        count("*").alias("run_count"),
        count_if(col("first_later_arrival") < arrived_at).alias("overtaken_runs"),
        F.max(seconds_between(extracted_at, arrived_at)).alias("max_lag_seconds"),
        F.max(seconds_between(extracted_at, col("next_extract"))).alias(
            "max_gap_seconds"
        ),
        F.max(when(col("sync_type") == FULL, extracted_at)).alias("last_full_at"),
        F.max(extracted_at).alias("last_extract"),
    )
    staleness = seconds_between(
        col("last_extract"), runs.agg(F.max(extracted_at)).scalar()
    )
    return health.withColumn("stale_seconds", staleness).drop("last_extract")
