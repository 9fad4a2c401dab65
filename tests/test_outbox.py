"""Tests for the hourly outbox across a DST change, with synthetic input and hand-computed rows."""

from datetime import datetime

from roomloom.jobs import JOBS
from roomloom.sources.store import StoredTable
from tests import odd_tables
from tests.deliveries import run


def at(hour, minute=0):
    return datetime(2024, 3, 10, hour, minute)


def make_timed_run(run_id, extracted_at, arrived_at):
    return run(run_id, "u") | {"extracted_at": extracted_at, "arrived_at": arrived_at}


def make_room_record(record_id, run_id, room_id, status):
    keys = {"record_id": record_id, "run_id": run_id, "propertycode": "P"}
    return keys | {"functionroomid": room_id, "status": status}


def make_upload(upload_id, path, text, modified_at, arrived_at):
    timestamps = {"modified_at": modified_at, "arrived_at": arrived_at}
    return {
        "upload_id": upload_id,
        "file_path": f"content/{path}",
        "file_text": text,
        **timestamps,
    }


def test_outbox_lists_only_effective_changes_and_updates_open_window(spark, tmp_path):
    def run_outbox(**new_rows_by_table):
        data_dir = odd_tables.write(tmp_path, new_rows_by_table)
        return sorted(
            JOBS["hourly_sync_outbox"](spark, data_dir, str(tmp_path)).collect()
        )

    rows = run_outbox(
        export_runs=[
            make_timed_run(1, at(0, 10), at(0, 59)),
            make_timed_run(2, at(0, 5), at(1)),
            make_timed_run(3, at(0, 20), at(2)),
        ],
        room_headers=[
            make_room_record(1, 1, "B", "open"),
            make_room_record(2, 1, "A", "open"),
            make_room_record(3, 2, "A", "stale"),
            make_room_record(4, 2, "C", "open"),
            make_room_record(5, 3, "A", "open"),
            make_room_record(6, 3, "B", "closed"),
        ],
        content_files=[
            make_upload(1, "P/a.html", "<p>Hall</p>", at(0, 10), at(1, 30)),
            make_upload(2, "P/a.html", "An older edit", at(0, 5), at(3, 10)),
            make_upload(3, "P/a.html", "<b> Hall </b>", at(0, 20), at(3, 20)),
            make_upload(4, "P/a.html", None, at(0, 50), at(3, 30)),
            make_upload(5, "P/a.html", "Garden", at(0, 30), at(4, 10)),
            make_upload(6, "P/plan.pdf", "stub", at(0), at(4, 10)),
            make_upload(7, "a.txt", "No property", at(0), at(4, 10)),
            make_upload(8, "p/a.txt", "", at(0), at(0)),
        ],
    )
    finalized_rows = [
        (at(1), "P", ["A", "B"], [], 2, 0),
        (at(1), "p", [], ["content/p/a.txt"], 0, 1),
        (at(2), "P", ["C"], ["content/P/a.html"], 3, 1),
        (at(3), "P", ["B"], [], 3, 1),
    ]
    assert rows == [*finalized_rows, (at(5), "P", [], ["content/P/a.html"], 3, 1)]
    assert StoredTable(spark, f"{tmp_path}/sync_outbox").version == 2

    rows = run_outbox(
        content_files=[make_upload(9, "P/b.md", "Menu", at(4), at(4, 40))]
    )
    assert rows == [
        *finalized_rows,
        (at(5), "P", [], ["content/P/a.html", "content/P/b.md"], 3, 2),
    ]
