"""Tests for file and table I/O: round trips, overwrites and failure recovery."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from roomloom.sources import workspace
from roomloom.sources.feed_files import read_feed, write_feed
from roomloom.sources.plain_tables import save_table
from roomloom.sources.store import StoredTable, newer_than_stored
from roomloom.sources.tables import STAGING_COLUMNS, read_table

RECORDS_SCHEMA = ", ".join(f"{name} string" for name in ("folder", *STAGING_COLUMNS))


def list_relative_file_paths(folder: Path) -> list[str]:
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


def test_feed_csv_parsing_and_round_trip(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        'a|b\n x|"two\nlines|""quoted"""\nshort\n""|2|surplus\n'
    )
    feed_df = read_feed(spark, str(tmp_path / "feed.csv"))
    expected = [(" x", 'two\nlines|"quoted"'), ("short", None), (None, "2")]
    assert feed_df.collect() == expected
    write_feed(feed_df, str(tmp_path / "copy"))
    assert read_feed(spark, str(tmp_path / "copy")).collect() == expected


def test_read_table_drops_extra_columns_and_raises_on_missing_columns(spark, tmp_path):
    extra_column_df = spark.sql("SELECT 'x' AS TEXT, 0 AS extra, 1 AS doc_id")
    extra_column_df.write.parquet(f"{tmp_path}/documents.parquet")
    documents_df = read_table(spark, str(tmp_path), "documents")
    assert documents_df.dtypes == [("doc_id", "bigint"), ("text", "string")]
    spark.sql("SELECT 1 AS page_id").write.parquet(f"{tmp_path}/pages.parquet")
    with pytest.raises(ValueError, match="url, html"):
        read_table(spark, str(tmp_path), "pages")


def test_save_table_writes_plain_parquet_and_overwrites_only_on_success(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    save_table(spark.range(5), path)
    save_table(spark.range(2), path)
    with pytest.raises(Exception, match="stopped"):
        save_table(spark.range(1).selectExpr("int(raise_error('stopped')) AS id"), path)
    assert spark.read.parquet(path).count() == 2
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["_replaced", "table"]


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roomloom.sources.store._MOST_PARTS", 3)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(8):
        table.append(spark.range(batch_id, batch_id + 1))
    assert sorted(row.id for row in table.read().collect()) == list(range(8))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_compaction_preserves_merged_rows_and_ledger(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roomloom.sources.store._MOST_PARTS", 3)
    rng, expected = random.Random(0), {}
    for batch_id in range(7):
        updates = {key: rng.randrange(100) for key in rng.sample([None, 1, 2, 3, 4], 3)}
        expected |= {
            key: max(value, expected.get(key, 0)) for key, value in updates.items()
        }
        table = StoredTable(spark, str(tmp_path))
        updates_df = spark.createDataFrame(list(updates.items()), "key int, value int")
        ledger_df = spark.range(batch_id, batch_id + 1)
        table.merge(
            updates_df, ["key"], only_if=newer_than_stored(["value"]), ledger=ledger_df
        )
        assert Counter(map(tuple, table.read().collect())) == Counter(expected.items())
    assert table.unrecorded(spark.range(9), "id").orderBy("id").collect() == [
        (7,),
        (8,),
    ]
    unused = {Path(folder).name for folder in table.unused_folders()}
    assert unused and not unused & {
        Path(file).parent.name for file in table.read().inputFiles()
    }


def test_failed_append_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(5), ledger=spark.sql("SELECT int(raise_error('stopped')) AS id")
        )
    assert StoredTable(spark, str(tmp_path)).read().count() == 2


def test_conflicting_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(1)).inputFiles()
    assert all(spark.conf.get(workspace.CHECKPOINT_DIR) in file for file in files)


def test_scratch_space_deletes_tables_on_exception(spark):
    with pytest.raises(ZeroDivisionError), workspace.ScratchSpace(spark) as scratch:
        (file,) = scratch.table(spark.range(0, 1, 1, 1)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
        raise ZeroDivisionError
    assert not Path(file.removeprefix("file:")).parent.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
