"""Tests for the inbox export: file dispositions and idempotent reruns."""

import shutil
from datetime import datetime

from pyspark.sql.functions import unix_micros

from roomloom.plans.export.sweep import export_inbox
from roomloom.sources.delivery_folders import (
    write_deliveries,
    list_deliveries,
    with_file_text,
)
from roomloom.sources.tables import FEED_COLUMNS, read_table
from tests import odd_tables
from tests.deliveries import (
    HEADERS,
    RECORDS,
    read_published_records,
    run,
    list_published_files,
)
from tests.stopping import stopped_before_commit_to


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def write_inbox_feeds(base_dir, run_id, feeds=FEED_COLUMNS):
    for feed in feeds:
        write_file(
            base_dir / f"inbox/{run_id}/{feed}.csv", HEADERS[feed] + RECORDS[feed]
        )


def run_inbox_export(spark, base_dir):
    input_paths = {
        "inbox": f"{base_dir}/inbox",
        "runs": f"{base_dir}/export_runs.parquet",
    }
    return export_inbox(spark, **input_paths, output=str(base_dir)).collect()


def get_file_dispositions(file_report):
    return {(row.run_id, row.disposition, row.published_records) for row in file_report}


def test_export_reports_every_file_and_is_idempotent(spark, tmp_path):
    odd_tables.write(
        tmp_path, {"export_runs": [run(1, "{a}: *"), run(2, "b"), run(3, "c")]}
    )
    for run_id in (1, 3, 4):
        write_inbox_feeds(tmp_path, run_id)
    write_inbox_feeds(tmp_path, 2, ["rooms"])
    for name in (
        "3/setups.csv",
        "1/rooms.0.7.csv",
        "1/notes.txt",
        "1/.upload",
        "README",
    ):
        write_file(tmp_path / "inbox" / name, "")
    output_dir = tmp_path / "output/function_{a}: *_May-03-24"
    unrelated_file = tmp_path / "output/x/data.csv"
    for path in (output_dir / "part-00001.csv", unrelated_file):
        write_file(path, "another,format\n1,2\n")
    inbox_paths = set((tmp_path / "inbox").rglob("*"))

    file_report = run_inbox_export(spark, tmp_path)
    assert len(file_report) == 13
    assert get_file_dispositions(file_report) == {
        (1, "consumed", 3),
        (1, "superseded", None),
        (1, "ignored", None),
        (None, "ignored", None),
        (2, "waiting", None),
        (3, "rejected", None),
        (4, "waiting", None),
    }
    expected_bytes = sum(
        len(record["JSON_CONTENT"].encode())
        for record in read_published_records(output_dir)
    )
    published_sizes = {(row.folder, row.published_bytes) for row in file_report}
    assert published_sizes == {
        (f"output/{output_dir.name}", expected_bytes),
        (None, None),
    }
    held_runs = (
        spark.read.parquet(f"{tmp_path}/held_runs")
        .select("run_id", "problems")
        .collect()
    )
    missing_file_errors = ["components: missing_file", "setups: missing_file"]
    assert dict(held_runs) == {2: missing_file_errors, 3: ["setups: empty_file"], 4: []}

    published_files = list_published_files(tmp_path)
    assert set(run_inbox_export(spark, tmp_path)) == set(file_report)
    assert list_published_files(tmp_path) == published_files
    assert (
        unrelated_file.exists() and set((tmp_path / "inbox").rglob("*")) == inbox_paths
    )


def test_shared_output_dir_retains_latest_run_across_reruns_and_failures(
    spark, tmp_path
):
    odd_tables.write(
        tmp_path, {"export_runs": [run(run_id, "shared") for run_id in (1, 2, 3)]}
    )
    write_inbox_feeds(tmp_path, 1)
    with stopped_before_commit_to("consumed_deliveries"):
        run_inbox_export(spark, tmp_path)
    assert get_file_dispositions(run_inbox_export(spark, tmp_path)) == {
        (1, "consumed", 3)
    }
    write_inbox_feeds(tmp_path, 3)
    assert get_file_dispositions(run_inbox_export(spark, tmp_path)) == {
        (1, "consumed", 0),
        (3, "consumed", 3),
    }

    shutil.move(tmp_path / "inbox/3", tmp_path / "archived")
    write_inbox_feeds(tmp_path, 2)
    write_file(tmp_path / "inbox/1/rooms.csv", "")
    assert get_file_dispositions(run_inbox_export(spark, tmp_path)) == {
        (1, "rejected", None),
        (2, "consumed", 0),
    }
    records = read_published_records(tmp_path / "output/function_shared_May-03-24")
    assert {record["SYNC_TYPE"] for record in records} == {"3", "Unknown"}


def test_inbox_round_trip_preserves_feed_name_timestamp_and_text(spark, tmp_path):
    feeds = ["rooms", "", "_x", "../rooms", "rooms.1.2", "a%2Fb+", "x\ny", "é." * 200]
    arrived_at = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        {
            "file_id": -n,
            "run_id": -1,
            "feed": feed,
            "file_text": feed,
            "arrived_at": arrived_at,
        }
        for n, feed in enumerate(feeds)
    ]
    input_dir = odd_tables.write(tmp_path, {"inbox_files": rows})
    inbox_dir = f"{tmp_path}/inbox"
    write_deliveries(read_table(spark, input_dir, "inbox_files"), inbox_dir)
    files_df = with_file_text(list_deliveries(spark, inbox_dir), inbox_dir)
    actual_df = files_df.select(
        "file_id", "run_id", "feed", "file_text", unix_micros("arrived_at")
    )
    expected = {
        (-n, -1, feed, feed, 1_710_037_800_000_001) for n, feed in enumerate(feeds)
    }
    assert set(actual_df.collect()) == expected
