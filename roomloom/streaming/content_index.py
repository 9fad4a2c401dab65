"""Incrementally maintain a vector index of uploaded hotel content."""

from pyspark.sql import DataFrame, SparkSession

from roomloom.operators.relational import get_latest_per_key
from roomloom.plans.content.embedding import with_embedding
from roomloom.plans.content.parsing import parse_uploads
from roomloom.sources.store import StoredTable, newer_than_stored
from roomloom.sources.tables import stream_table
from roomloom.sources.workspace import resolve_output_folder
from roomloom.streaming.arrivals import Arrivals, apply_arrivals

_VERSION_ORDER = ["modified_at", "upload_id"]


def ingest_files_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest readable version of each file path into the ``content_index`` table.

    Only new uploads are parsed, and only the latest of those per path is embedded. Unsupported and
    unreadable uploads are written to the ``skipped_uploads`` table and leave the index unchanged.
    """
    output = resolve_output_folder(spark, output)
    index_table = StoredTable(spark, f"{output}/content_index")
    skipped_table = StoredTable(spark, f"{output}/skipped_uploads")

    def update_index(uploads: Arrivals) -> None:
        skipped_table.upsert(
            uploads.new.where("outcome != 'ok'").drop("title", "body"), ["upload_id"]
        )
        latest_df = get_latest_per_key(
            uploads.new.where("outcome = 'ok'"), ["file_path"], _VERSION_ORDER
        )
        entries_df = with_embedding(latest_df).select(
            "file_path", "upload_id", "modified_at", "title", "embedding"
        )
        index_table.merge(
            entries_df, ["file_path"], only_if=newer_than_stored(_VERSION_ORDER)
        )

    parsed_df = parse_uploads(stream_table(spark, data_dir, "content_files"))
    apply_arrivals(index_table, update_index, uploads=parsed_df)
    return index_table.read()
