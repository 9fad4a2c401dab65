"""End-to-end tests for the export's output files and rerun behavior."""

import csv
import json
import random

import pytest

from roomloom import cli
from roomloom.jobs import JOBS
from roomloom.sources.tables import FEED_COLUMNS, STAGING_COLUMNS
from tests import odd_tables
from tests.deliveries import (
    HEADERS,
    RECORDS,
    make_delivery,
    make_feed_file,
    read_published_records,
    run,
    list_published_files,
)
from tests.stopping import stopped_before_commit_to

EXPECTED_DOCUMENTS = {
    ("P1", "BALL", "FULL", "u-1"): (
        '{"functionRoomId":"BALL","abbreviation":"B%1","description":"Main hallwith \\"stage\\"",'
        '"functionRoomName":"Ballroom","areaInSquareFeet":1200.5,"lengthInFeet":40.0,'
        '"widthInFeet":30.0,"arealnSquareMeters":111.5,"lengthInMeters":12.25,"widthInMeters":9.25,'
        '"minimumOccupancy":10,"maximumOccupancy":200,"optimalOccupancy":150,"status":"Active",'
        '"combinationFunctionRoom":true,"shareable":false,"functionRoomSetupTypes":['
        '{"functionRoomSetupTypeName":"Banquet","setUpTypeCapacity":120},'
        '{"functionRoomSetupTypeName":"Theatre","functionRoomSetupTypeDescription":"Rows",'
        '"setUpTypeCapacity":200}],"functionRoomParts":[{"functionRoomId":"E1"},'
        '{"functionRoomId":"W2","functionRoomName":"West"}],"functionRoomOOO":['
        '{"startDateTime":"1900-01-01T00:00:00","endDateTime":"2024-02-29T23:59:59"},'
        '{"startDateTime":"2025-01-01T00:00:00","endDateTime":"9999-12-31T23:59:59"}]}'
    ),
    ("CHAMP", "XSS8", "Unknown", "u-2"): (
        '{"functionRoomId":"XSS8","abbreviation":"XSS8","functionRoomName":"XSS8",'
        '"areaInSquareFeet":0.0,"lengthInFeet":0.0,"status":"Active","functionRoomSetupTypes":[{}],'
        '"functionRoomOOO":['
        '{"startDateTime":"1900-01-01T00:00:00","endDateTime":"1899-12-31T23:59:59"}]}'
    ),
    ("P2", "A%B", "Unknown", "Unknown"): (
        '{"functionRoomId":"A%B","abbreviation":"AB","description":"Annex",'
        '"functionRoomName":"East","areaInSquareFeet":300.0,"lengthInFeet":20.0,"widthInFeet":15.0,'
        '"maximumOccupancy":30,"status":"Closed","combinationFunctionRoom":false,"shareable":true,'
        '"functionRoomOOO":['
        '{"startDateTime":"2024-06-01T08:30:00","endDateTime":"2024-06-03T23:59:59"}]}'
    ),
}


def test_cli_exports_single_run(spark, tmp_path):
    args = ["export_run", "--output", str(tmp_path), "--run-date", "2024-05-03"]
    args += ["--property-code", "P1,CHAMP", "--uuid", "u-1,u-2", "--sync-type", "FULL"]
    for feed, records in RECORDS.items():
        (tmp_path / f"{feed}.csv").write_text(HEADERS[feed].upper() + records)
        args += [f"--{feed}", str(tmp_path / f"{feed}.csv")]
    run_dir = tmp_path / "output/function_u-1_May-03-24"
    other_dir = tmp_path / "output/other/keep"
    other_dir.mkdir(parents=True)

    cli.main(args)
    key_columns = ("PROPERTY_CODE", "JSON_ID", "SYNC_TYPE", "UUID")
    assert {
        tuple(map(r.get, key_columns)): r["JSON_CONTENT"]
        for r in read_published_records(run_dir)
    } == EXPECTED_DOCUMENTS

    (tmp_path / "rooms.csv").write_text(HEADERS["rooms"])
    cli.main(args)
    assert read_published_records(run_dir) == []
    assert other_dir.exists()

    (tmp_path / "setups.csv").write_text(HEADERS["components"])
    with pytest.raises(ValueError, match="setuptypecapacity"):
        cli.main(args)


def test_cli_help_lists_every_job():
    assert all(name in cli.build_parser().format_help() for name in JOBS)


def test_inbox_runs_are_consumed_once_after_successful_write(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"

    def run_export(**new_rows_by_table):
        odd_tables.write(data_dir, new_rows_by_table)
        records_df = JOBS["room_export_from_files"](
            spark, str(data_dir), str(output_dir)
        )
        return {row.run_id for row in records_df.collect()}

    runs = [run(1, "shared"), run(2, "shared"), run(3, "bare")]
    empty_rooms_file = make_feed_file(39, 3, "rooms", HEADERS["rooms"])
    files = [
        *make_delivery(1)[1:],
        *make_delivery(2),
        *make_delivery(3),
        empty_rooms_file,
    ]
    with stopped_before_commit_to("consumed_files"):
        run_export(export_runs=runs, inbox_files=files)
    assert run_export() == {2}
    assert read_published_records(output_dir / "output/function_bare_May-03-24") == []
    (rejected_run,) = spark.read.parquet(f"{output_dir}/rejected_runs").collect()
    assert (rejected_run.run_id, rejected_run.problems) == (1, ["rooms: missing_file"])

    assert run_export(inbox_files=make_delivery(1)[:1]) == {1}
    shared_records = read_published_records(
        output_dir / "output/function_shared_May-03-24"
    )
    assert sorted(record["SYNC_TYPE"] for record in shared_records) == [
        "2",
        "Unknown",
        "Unknown",
    ]
    assert run_export() == set()


def test_inbox_deliveries_export_once_with_overrides_label_and_csv_dialect(
    spark, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    rule = {
        "propertycode": "P1",
        "column_name": "status",
        "old_value": "Active",
        "new_value": "Ok",
    }
    runs = [run(1, "a"), run(2, "b")]
    odd_tables.write(tmp_path, {"export_runs": runs, "override_rules": [rule]})

    def write_feed_files(run_id, *feeds):
        (inbox_dir / str(run_id)).mkdir(parents=True, exist_ok=True)
        for feed in feeds:
            (inbox_dir / f"{run_id}/{feed}.csv").write_text(
                HEADERS[feed] + RECORDS[feed]
            )

    def run_export():
        files_before = list_published_files(output_dir)
        files_df = cli.COMMANDS["export_inbox"](
            spark,
            inbox=str(inbox_dir),
            runs=f"{tmp_path}/export_runs.parquet",
            override_rules=f"{tmp_path}/override_rules.parquet",
            output=str(output_dir),
            label="nightly",
            sink_delimiter=",",
            sink_escape='"',
        )
        updated_folders = {
            folder for folder, _ in list_published_files(output_dir) - files_before
        }
        return {
            row.run_id for row in files_df.collect() if row.folder in updated_folders
        }

    write_feed_files(1, *FEED_COLUMNS)
    write_feed_files(2, "rooms")
    write_feed_files(3, *FEED_COLUMNS)
    assert run_export() == {1}
    with (output_dir / "output/function_a_May-03-24/part-00000.csv").open() as csv_file:
        (record,) = (r for r in csv.DictReader(csv_file) if r["PROPERTY_CODE"] == "P1")
    assert (record["CREATE_ID"], json.loads(record["JSON_CONTENT"])["status"]) == (
        "nightly",
        "Ok",
    )

    write_feed_files(2, "components", "setups")
    odd_tables.write(tmp_path, {"export_runs": [run(3, "c")]})
    assert run_export() == {2, 3}
    assert run_export() == set()
    write_feed_files(1, "setups")
    assert run_export() == {1}


def test_export_preserves_folder_names_and_removes_stale_files(spark, tmp_path):
    uuids = ["urn:uuid:a b", "é" * 45, "{x}+%"]
    rooms = [{"record_id": n, "run_id": n} for n in range(3)]
    tables = {
        "export_runs": [run(*pair) for pair in enumerate(uuids)],
        "room_headers": rooms,
    }
    folders = [f"output/function_{uuid}_May-03-24" for uuid in uuids]
    stale_files = [
        tmp_path / folder / "part-00000-old-c000.csv"
        for folder in (folders[0], "output/x")
    ]
    for stale_file in stale_files:
        stale_file.parent.mkdir(parents=True)
        stale_file.write_text("^".join(STAGING_COLUMNS) + "\nF^^^^^^^^\n")
    (tmp_path / "output/x/other.csv").write_text("another,format\n1,2\n")

    result_df = JOBS["export_folders"](
        spark, odd_tables.write(tmp_path, tables), str(tmp_path)
    )
    assert {
        row.folder: row.record_count for row in result_df.collect()
    } == dict.fromkeys(folders, 1)
    assert [len(read_published_records(tmp_path / folder)) for folder in folders] == [
        1,
        1,
        1,
    ]
    assert [stale_file.exists() for stale_file in stale_files] == [False, True]


def test_streaming_export_defers_incomplete_runs_and_retracts_invalid_runs(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"

    def run_export(*files):
        odd_tables.write(data_dir, {"inbox_files": list(files)})
        records_df = JOBS["room_export_consume_once"](
            spark, str(data_dir), str(output_dir)
        )
        return dict(records_df.groupBy("run_id").count().collect())

    assert run_export(*make_delivery(1), *make_delivery(2), *make_delivery(3)[:2]) == {
        1: 3,
        2: 3,
    }
    unchanged_file = output_dir / "runs/run_1.csv"
    original_mtime = unchanged_file.stat().st_mtime_ns
    with stopped_before_commit_to("run_progress"):
        run_export(make_delivery(3)[2])
    assert run_export(make_feed_file(99, 2, "setups", "wrong|header")) == {1: 3, 3: 3}
    assert run_export() == {1: 3, 3: 3}
    assert unchanged_file.stat().st_mtime_ns == original_mtime
