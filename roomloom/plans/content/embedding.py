"""Embedding stage using lexical hash vectors, which require no model file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, sort_array, when

from roomloom.functions.vectors import DIMENSIONS, hash_embedding
from roomloom.operators.relational import join_lookup, disable_broadcast
from roomloom.plans.catalog.deliveries import read_current_rooms
from roomloom.plans.content.parsing import parse_pages
from roomloom.plans.feeds.layout import ROOM_KEY, RUN_ROOM_KEY
from roomloom.plans.feeds.rooms import to_typed_setups
from roomloom.sources.plain_tables import save_table
from roomloom.sources.tables import read_table
from roomloom.sources.workspace import resolve_output_folder


def with_embedding(df: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Add an ``embedding`` column computed from ``body``, or null if ``body`` is null."""
    body = col("body")
    vector = hash_embedding(body, dimensions)["embedding"]
    return df.withColumn("embedding", when(body.isNotNull(), vector))


def embed_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Embed each text in ``documents`` and save the result as ``document_vectors``."""
    documents = read_table(spark, data_dir, "documents")
    vectors = documents.select(
        "doc_id", hash_embedding(col("text"), dimensions).alias("vector")
    )
    path = f"{resolve_output_folder(spark, output)}/document_vectors"
    return save_table(vectors.select("doc_id", "vector.*"), path)


def ingest_pages(
    spark: SparkSession, data_dir: str, *, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Parse fetched web pages and embed their text, in one pass."""
    return with_embedding(parse_pages(spark, data_dir), dimensions)


def embed_rooms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Embed each current room's name, description and setup names, and save ``room_vectors``.

    Rooms and uploaded content share one embedding space, so a single search covers both.
    """
    setups = to_typed_setups(read_table(spark, data_dir, "room_setups"))
    names = setups.groupBy(*RUN_ROOM_KEY).agg(
        collect_set("setup_name").alias("setup_names")
    )
    body = concat_ws(" ", "functionRoomName", "description", sort_array("setup_names"))
    rooms = join_lookup(
        read_current_rooms(spark, data_dir), disable_broadcast(names), RUN_ROOM_KEY
    )
    vectors = with_embedding(rooms.select(*ROOM_KEY, body.alias("body")))
    return save_table(vectors, f"{resolve_output_folder(spark, output)}/room_vectors")
