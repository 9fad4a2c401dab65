"""Tests for the jobs' shuffle volume, storage footprint and memory usage."""

import tracemalloc
import uuid
from contextlib import ExitStack, contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roomloom import settings
from roomloom.functions import vectors
from roomloom.jobs import JOBS
from roomloom.plans.catalog.deliveries import build_delivery_documents
from roomloom.plans.content.semantic import average_word_vectors
from roomloom.plans.export.outbox import update_outbox
from roomloom.plans.feeds.layout import Feeds
from roomloom.sources.store import StoredTable
from roomloom.sources.tables import read_table
from tests import odd_tables


def test_embedding_peak_memory_does_not_scale_with_batch_size():
    texts = ["one two three " * 3000, None, "", "four"]
    expected = vectors._embed_batch(pa.array(texts), 8).to_pylist()

    def measure_peak_memory(copies):
        batch = pa.array(texts * copies)
        tracemalloc.start()
        result = vectors._embed_batch(batch, 8)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert result.to_pylist() == expected * copies
        return peak_bytes

    assert measure_peak_memory(200) < 1.5 * measure_peak_memory(50)


def test_long_upload_is_embedded_untruncated_in_its_own_slice(monkeypatch):
    slice_sizes = []
    original_hash_slice = vectors._hash_slice

    def spy_hash_slice(texts, dimensions):
        slice_sizes.append(len(texts))
        return original_hash_slice(texts, dimensions)

    monkeypatch.setattr(vectors, "_hash_slice", spy_hash_slice)
    result = vectors._embed_batch(pa.array(["word " * 300_000] * 2 + ["a b", None]), 8)
    assert result.field("token_count").to_pylist() == [300_000, 300_000, 2, 0]
    assert slice_sizes == [1, 1, 2]


def test_long_upload_is_tokenized_with_bounded_memory():
    batch = pa.array(["a b " * 2_000_000])
    tracemalloc.start()
    result = vectors._embed_batch(batch, 8)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert result.field("token_count").to_pylist() == [4_000_000]
    assert peak_bytes < 4 * batch.nbytes


def test_chunked_embedding_matches_unchunked_embedding(monkeypatch):
    texts = pa.array(
        ["ΟΔΟΣ.Α ΟΔΟΣ İz a_b 12 会議室、宴会場。x", None, "", " " * 9 + "unbroken" * 9]
    )
    expected = vectors._embed_batch(texts, 64)
    for slice_bytes in range(1, 9):
        monkeypatch.setattr(vectors, "_SLICE_BYTES", slice_bytes)
        assert vectors._embed_batch(texts, 64) == expected


def get_parquet_codecs(directory):
    footers = map(pq.read_metadata, directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_exported_records_use_zstd_compression(spark, odd_dir, tmp_path):
    JOBS["room_export"](spark, odd_dir, str(tmp_path))
    assert get_parquet_codecs(tmp_path / "exported_records") == {"ZSTD"}


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is populated on exit with the row count of each shuffle in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    shuffle_counts = []
    sc.addJobTag(tag)
    try:
        yield shuffle_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_info = sc.statusTracker().getStageInfo(stage_id)
        if stage_info and (
            row_count := jvm_sc.statusStore()
            .lastStageAttempt(stage_id)
            .shuffleWriteRecords()
        ):
            shuffle_counts.append(row_count)


def write_synthetic_runs(data_dir, arrival_days, room_ids):
    """Write one run per entry in `arrival_days`, with the same rooms and one setup per room."""
    run_args = {"property_code": "P", "uuid": "u", "sync_type": "FULL"}
    timestamps = [datetime(2024, 1, day) for day in arrival_days]
    runs = [
        {"run_id": n, "extracted_at": t, "arrived_at": t}
        for n, t in enumerate(timestamps)
    ]
    room_keys = [
        {"run_id": run_id, "propertycode": "P", "functionroomid": str(room_id)}
        for run_id in range(len(arrival_days))
        for room_id in room_ids
    ]
    tables = {
        "export_runs": [run | run_args for run in runs],
        "room_headers": [key | {"record_id": n} for n, key in enumerate(room_keys)],
        "room_setups": room_keys,
    }
    return odd_tables.write(data_dir, tables)


@pytest.mark.parametrize("repeats", [2, 6000])
def test_delivery_deduplication_and_nesting_share_a_shuffle(spark, tmp_path, repeats):
    data_dir = write_synthetic_runs(
        tmp_path, [1], [*range(300), *["repeated"] * repeats]
    )
    documents_df = build_delivery_documents(
        Feeds.read(spark, data_dir), read_table(spark, data_dir, "export_runs")
    )
    with shuffled_rows(spark) as shuffle_counts:
        record_ids = sorted(row.record_id for row in documents_df.collect())
    assert record_ids == [*range(300), 299 + repeats]
    assert sum(300 <= count <= 302 for count in shuffle_counts) == 2


def test_export_skips_building_records_for_superseded_runs(spark, tmp_path):
    data_dir = write_synthetic_runs(tmp_path / "data", [1, 1, 1], range(300))
    with shuffled_rows(spark) as shuffle_counts:
        (folder,) = JOBS["export_folders"](spark, data_dir).collect()
    assert (folder.run_id, folder.runs_replaced, folder.record_count) == (2, 2, 300)
    assert shuffle_counts.count(900) <= 2


def test_overlapping_config_overrides_restore_original_value(spark, configure):
    config_key = "spark.sql.files.maxPartitionBytes"
    configure({config_key: "64m"})
    with ExitStack() as first_job, ExitStack() as second_job:
        first_job.enter_context(settings.changed(spark, config_key, "16m"))
        second_job.enter_context(settings.changed(spark, config_key, "16m"))
        first_job.close()
    assert spark.conf.get(config_key) == "64m"


def test_rows_are_upserted_without_a_shuffle(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with shuffled_rows(spark) as shuffle_counts:
        table.upsert(spark.range(1000), ["id"])
        table.upsert(spark.range(500, 2000), ["id"])
    assert shuffle_counts == []
    assert table.read().count() == 2000


def test_history_and_deliveries_use_zstd_compression(spark, odd_dir, tmp_path):
    JOBS["room_history"](spark, odd_dir, str(tmp_path))
    assert get_parquet_codecs(tmp_path) == {"ZSTD"}


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 4000])
def test_word_vector_join_does_not_shuffle_frequent_words(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({settings.MAX_BROADCAST_BYTES: broadcast_bytes})
    common_words = [f"c{n}" for n in range(30)]
    text_rows = [(n, " ".join([*common_words, f"rare{n}"])) for n in range(100)]
    vector_rows = [(w, [1.0, 0.0]) for w in common_words] + [
        (f"rare{n}", [0.0, 40.0]) for n in range(100)
    ]
    texts_df = spark.createDataFrame(text_rows, "upload_id long, body string")
    model_df = spark.createDataFrame(vector_rows, "word string, vector array<float>")
    with shuffled_rows(spark) as shuffle_counts:
        embeddings = dict(average_word_vectors(texts_df, model_df).collect())
    assert embeddings == dict.fromkeys(range(100), pytest.approx([0.6, 0.8]))
    assert max(shuffle_counts) < 1000


def test_outbox_update_nests_only_selected_runs(spark, tmp_path):
    data_dir = write_synthetic_runs(tmp_path / "data", [1, 9, 9, 9, 1], range(100))
    early_runs_df = read_table(spark, data_dir, "export_runs").where(
        "day(arrived_at) = 1"
    )
    uploads_df = read_table(spark, data_dir, "content_files")
    outbox = StoredTable(spark, str(tmp_path))
    with shuffled_rows(spark) as shuffle_counts:
        update_outbox(Feeds.read(spark, data_dir), early_runs_df, uploads_df, outbox)
    assert [entry.room_count for entry in outbox.read().collect()] == [100]
    assert max(shuffle_counts) == 200


def test_streamed_documents_are_written_with_zstd_and_no_extra_shuffle(spark, tmp_path):
    data_dir = write_synthetic_runs(tmp_path / "data", [1], range(300))
    with shuffled_rows(spark) as shuffle_counts:
        assert (
            JOBS["stream_room_documents"](
                spark, data_dir, str(tmp_path / "out")
            ).count()
            == 300
        )
    assert shuffle_counts.count(300) == 2
    assert get_parquet_codecs(tmp_path / "out") == {"ZSTD"}
