"""Tests that stored results are independent of batch boundaries, arrival order and failures."""

import random

import pytest

from roomloom.jobs import JOBS
from roomloom.sources.store import StoredTable
from tests import odd_tables
from tests.stopping import stopped_before_commit_to

# Maps each job to the last table it commits in an invocation.
STREAMS = {
    "room_export_consume_once": "run_progress",
    "stream_delivery_readiness": "feed_arrivals",
    "stream_room_documents": "room_documents",
    "stream_room_status": "room_status",
    "stream_hourly_feed_quality": "hourly_feed_quality",
    "stream_distinct_setups": "distinct_setups",
    "ingest_files_stream": "content_index",
}
CATALOGUES = {
    "current_rooms": "catalog",
    "catalog_sync": "synced_catalog",
    "room_history": "history",
    "hourly_sync_outbox": "sync_outbox",
}


def split_into_three_batches(get_batch_index):
    batches = [{}, {}, {}]
    for table_name, rows in odd_tables.generate_tables().items():
        for row in rows:
            batches[get_batch_index(table_name, row)].setdefault(table_name, []).append(
                row
            )
    return batches


def run_incrementally(spark, base_dir, job_name, table_name, batches):
    """Run a job per batch, failing the second before commit, then check a rerun is a no-op."""
    data_dir = base_dir / "data"
    output_dir = str(base_dir / "out")

    def run_batch(batch):
        return JOBS[job_name](spark, odd_tables.write(data_dir, batch), output_dir)

    run_batch(batches[0])
    with stopped_before_commit_to(table_name):
        run_batch(batches[1])
    run_batch(batches[2])
    version = StoredTable(spark, f"{output_dir}/{table_name}").version
    result_df = run_batch({})
    assert StoredTable(spark, f"{output_dir}/{table_name}").version == version
    return result_df, str(data_dir), output_dir


def test_applied_rows_are_purged_from_arrival_log(spark, odd_dir, tmp_path):
    assert not JOBS["stream_room_status"](spark, odd_dir, str(tmp_path)).isEmpty()
    log_dir = tmp_path / "room_status_arrivals"
    assert log_dir.exists() and not list(log_dir.rglob("*.parquet"))
