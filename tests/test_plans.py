"""Tests for the physical plan properties that the jobs rely on at scale."""

import json
import re
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from roomloom.jobs import JOBS
from roomloom.plans.catalog.deliveries import read_current_rooms
from roomloom.plans.export.records import staging_records
from roomloom.plans.feeds.layout import Feeds
from roomloom.sources.inbox import parse_records_by_header, read_inbox
from roomloom.sources.store import StoredTable
from roomloom.sources.tables import read_table
from tests import odd_tables


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_staging_plan_avoids_python_udfs_and_single_partition_stages(
    spark, odd_dir, capsys
):
    plan = get_query_plan(JOBS["staging_layout"](spark, odd_dir), capsys)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|REPARTITION", plan
    )


def test_report_scan_prunes_unused_columns(spark, odd_dir, capsys):
    plan = get_query_plan(JOBS["property_space_summary"](spark, odd_dir), capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(record_id.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "record_id",
        "run_id",
        "propertycode",
        "functionroomid",
        "areainsquarefeet",
        "status",
        "combinationfunctionroom",
    ]


def test_current_rooms_are_partially_deduplicated_before_shuffle(
    spark, odd_dir, capsys
):
    assert "row_number(), 1, Partial" in get_query_plan(
        read_current_rooms(spark, odd_dir), capsys
    )


def test_unskewed_child_rows_are_shuffled_once(spark, configure, odd_dir, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_query_plan(JOBS["staging_layout"](spark, odd_dir), capsys)
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        sum(
            bool(re.search("buf#|SetupTypes|setup_name", cols))
            for cols in exchange_inputs
        )
        == 1
    )


def test_inbox_files_are_parsed_without_a_shuffle(spark, tmp_path, capsys):
    records_df = parse_records_by_header(
        read_inbox(spark, str(tmp_path)), ["run_id", "feed"], ["propertycode"]
    )
    assert "Exchange" not in get_query_plan(records_df, capsys)


def test_hot_key_records_are_distributed_across_tasks(spark, tmp_path):
    hot_key = {"run_id": 1, "propertycode": "P", "functionroomid": "HOT"}
    rooms = [
        hot_key | {"enddatetime": f"{2000 + min(n, 99)}-01-01"} for n in range(600)
    ]
    rooms += [
        hot_key | {"functionroomid": room_id} for room_id in ("TWICE", "TWICE", None)
    ]
    data_dir = odd_tables.write(
        tmp_path, {"room_headers": rooms, "room_setups": [hot_key]}
    )
    runs_df = read_table(spark, data_dir, "export_runs")
    records_df = staging_records(Feeds.read(spark, data_dir), runs_df, id_only=True)

    tagged_df = records_df.select("JSON_CONTENT", spark_partition_id().alias("task"))
    counts_by_task = Counter()
    counts_by_document = Counter()
    for document, task, count in (
        tagged_df.groupBy(*tagged_df.columns).count().collect()
    ):
        counts_by_task[task] += count
        counts_by_document[document] += count
    assert sorted(counts_by_document.values()) == [1, 4, *[600] * 99, 600 * 501]
    assert max(counts_by_task.values()) < 360_000 / 2


def test_small_key_lookup_does_not_shuffle_stored_table(
    spark, configure, tmp_path, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1000))
    matched_df = table.matching(spark.range(7, 8))
    assert matched_df.collect() == [(7,)]
    assert "hashpartitioning" not in get_query_plan(matched_df, capsys)


def test_merge_key_lookup_uses_data_skipping(spark, configure, tmp_path):
    df = spark.range(400_000).selectExpr("nullif(id % 5000, 0) AS code", "id")
    table = StoredTable(spark, str(tmp_path))
    table.merge(df, ["code", "id"])
    table.append(spark.sql("SELECT 7L AS code, -1L AS id"))
    lookup_keys = [(7, 5007), (None, 5000), (7, -1)]

    configure({"spark.sql.adaptive.enabled": False})
    matched_df = table.matching(spark.createDataFrame(lookup_keys, "code int, id int"))
    assert set(matched_df.collect()) == set(lookup_keys)
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 400_000 / 4


def test_aqe_splits_skewed_joins_for_hot_room_and_orphan_keys(
    spark, configure, tmp_path, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    hot_key = {"run_id": 1, "propertycode": "P", "functionroomid": "HOT"}
    for batch_index in range(4):
        ids = range(1000 * batch_index, 1000 * (batch_index + 1))
        rooms = [hot_key | {"record_id": n} for n in ids]
        orphans = [
            hot_key | {"functionroomid": "GONE", "setuptypecapacity": str(n)}
            for n in ids
        ]
        odd_tables.write(
            tmp_path, {"room_headers": rooms, "room_setups": [hot_key, *orphans]}
        )

    documents_df = JOBS["room_documents"](spark, str(tmp_path))
    setup_lists = [
        json.loads(row.json_content)["functionRoomSetupTypes"]
        for row in documents_df.collect()
    ]
    assert setup_lists == [[{}] * 4] * 4000
    skew_join_types = re.findall(
        r"Join\(skew=true\) (\w+)", get_query_plan(documents_df, capsys)
    )
    assert set(skew_join_types) == {"LeftOuter", "LeftSemi"}
