"""Queries that run each corpus operator with production parameters on a folder of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
    when,
)

from roomloom.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    licenses,
    line_dedup,
    mixing,
    quality,
    token_counts,
    token_shards,
    warc_reader,
    warc_writer,
)
from roomloom.sources.tables import table_path
from roomloom.sources.workspace import resolve_output_folder

END_ID = 2


def read_input(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read an input table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = read_input(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_input(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back the record metadata."""
    folder = resolve_output_folder(spark, output)
    warc_writer.write_warc(read_input(spark, data_dir, "pages"), folder)

    def get_field(name: str) -> Column:
        return col("fields")[name.lower()]

    def select_by_record_type(from_payload: Column, from_header: Column) -> Column:
        return when(col("record_type") == "revisit", from_header).otherwise(
            from_payload
        )

    content_length = col("http_headers")["content-length"].cast("long")
    header_digest = substring_index(get_field("WARC-Payload-Digest"), ":", -1)
    return warc_reader.read_warc(spark, folder).select(
        get_field(warc_writer.PAGE_ID).cast("long").alias("page_id"),
        select_by_record_type(octet_length("payload"), content_length).alias(
            "payload_bytes"
        ),
        select_by_record_type(col("payload_digest"), header_digest).alias(
            "payload_digest"
        ),
        "record_type",
        get_field(warc_writer.REFERS_TO_PAGE_ID).cast("long").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, pass/fail result and violated rules."""
    base_rules = lit([rule.name for rule in quality.BASE_RULES])
    return quality.evaluate_quality(read_input(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3 and return each document's contribution."""
    docs = read_input(spark, data_dir)
    mix = mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(read_input(spark, data_dir))


def encode_and_verify(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write documents as token shards, then read back each one's offset, length and checksum."""
    folder = resolve_output_folder(docs.sparkSession, output)
    token_shards.write_token_shards(docs, folder, END_ID)
    stored = token_shards.read_token_shards(docs.sparkSession, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_id_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token shards and read them back."""
    return encode_and_verify(read_input(spark, data_dir), output)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return jaccard_join.find_near_duplicate_groups(read_input(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all matches."""
    best = (
        get("matches", 0)[name].alias(name)
        for name in ("license", "category", "coverage")
    )
    return licenses.scan_licenses(read_input(spark, data_dir)).select(
        "doc_id", *best, "matches"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and truncated totals."""
    return token_counts.length_histogram(read_input(spark, data_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = html_extraction.extract_main_text(read_input(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


QUERIES = (
    warc_round_trip,
    page_main_text,
    quality_verdicts,
    license_scan,
    deduplicated_lines,
    jaccard_components,
    benchmark_contamination,
    source_mix,
    token_length_histogram,
    token_id_files,
)
