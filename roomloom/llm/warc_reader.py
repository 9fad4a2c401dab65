"""Read WARC archives of any size in parallel, without an index.

A task starting mid-file can only scan for a record's magic bytes. This yields false positives,
since payloads can contain those bytes or even entire archives. However, each record's length gives
the next record's offset, so the real records are exactly those reachable from offset 0.

Each task finds the candidate records in its split along with their next offsets, then uses pointer
jumping to follow each chain to the end of the split. Pointer jumping then links the splits, in
O(log n) iterations for a file with n splits. Only reachable records are read.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from roomloom import settings
from roomloom.llm.batches import SLICE_BYTES
from roomloom.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    payload_digest,
    read_records_between,
    split_http,
    find_next_offset,
)
from roomloom.sources import task_files
from roomloom.sources.workspace import ScratchSpace, materialize

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": _FIELDS_TYPE,
        "http_headers": _FIELDS_TYPE,
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _find_chain_ends(offsets: np.ndarray, next_offsets: np.ndarray) -> np.ndarray:
    """For each candidate, return the first offset in its chain that is not itself a candidate."""
    next_indices = np.searchsorted(offsets, next_offsets)
    has_next = offsets.take(next_indices, mode="clip") == next_offsets
    pointers = np.where(has_next, next_indices, np.arange(len(offsets)))
    while not np.array_equal(pointers, next_pointers := pointers[pointers]):
        pointers = next_pointers
    return next_offsets[pointers]


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, file_size, start, stop in _rows(batches):
        compressed = path.endswith(".gz")
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        with task_files.open_buffered(path) as file:
            file.seek(start)
            matches = re.finditer(
                re.escape(magic), file.read(stop - start + len(magic) - 1)
            )
            candidates = [
                (offset, next_offset)
                for offset in (start + match.start() for match in matches)
                if (
                    next_offset := find_next_offset(file, offset, file_size, compressed)
                )
            ]
        if candidates:
            offsets, next_offsets = np.array(candidates).T
            ends = _find_chain_ends(offsets, next_offsets)
            yield pa.record_batch(
                {"path": [path] * len(ends), "offset": offsets, "end": ends}
            )


def _filter_reachable_ranges(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep the byte ranges ``[offset, end)`` that form a contiguous chain from offset 0."""
    node_keys = ["path", "offset"]
    entry_points = candidates.select(
        "path", explode(array(lit(0), "end")).alias("offset")
    )
    nodes = scratch.table(
        candidates.join(entry_points.distinct(), node_keys, "left_semi").withColumns(
            {"jump": col("end"), "reached": col("offset") == 0}
        )
    )
    # After k iterations, the first 2^k ranges are marked reached and each jump spans 2^k ranges.
    while True:
        targets = (
            nodes.where("reached").select("path", col("jump").alias("offset")).dropna()
        )
        if nodes.join(targets, node_keys, "left_semi").isEmpty():
            return nodes.where("reached").select(*node_keys, "end")
        jumps = nodes.select(
            "path", col("offset").alias("jump"), col("jump").alias("onward")
        )
        nodes = scratch.table(
            nodes.join(targets.withColumn("landed", lit(True)), node_keys, "left")
            .join(jumps, ["path", "jump"], "left")
            .withColumns(
                {"jump": col("onward"), "reached": coalesce("landed", "reached")}
            )
            .drop("onward", "landed")
        )


def _read_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path, start, stop in _rows(batches):
        with task_files.open_buffered(path) as file:
            for offset, fields, block in read_records_between(
                file, start, stop, path.endswith(".gz")
            ):
                http_headers, payload = split_http(fields, block)
                record = {
                    "path": path,
                    "offset": offset,
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                    "fields": fields,
                    "http_headers": http_headers,
                    "payload": payload,
                    "payload_digest": payload_digest(payload),
                }
                records.append(record)
                buffered_bytes += len(block) + sum(map(len, fields.values()))
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files in a folder.

    Each row has the record's ``path``, ``offset``, ``record_type`` and ``url``, its ``fields`` and
    ``http_headers`` keyed by lowercase name, its ``payload``, and the ``payload_digest`` computed
    from that payload. Revisit records have no payload; their fields describe the original one.

    A file is corrupt if its record chain does not reach EOF. This raises ``ValueError`` if
    ``strict`` is set; otherwise the records before the corruption are returned. Empty folders and
    files yield no records.
    """
    n_partitions = settings.get_shuffle_partitions(spark)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    split_starts = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    files = reader.load(folder).select("path", "length").where("length > 0")
    splits = (
        files.withColumn("start", explode(split_starts))
        .withColumn("stop", least(col("start") + split_bytes, "length"))
        .repartition(n_partitions, "path", "start")
    )
    with ScratchSpace(spark) as scratch:
        candidates = scratch.table(
            splits.mapInArrow(_scan_splits, "path string, offset long, end long")
        )
        byte_ranges = materialize(_filter_reachable_ranges(candidates, scratch))
    if strict:
        range_ends = byte_ranges.select("path", col("end").alias("length"))
        if corrupt_file := files.join(
            range_ends, ["path", "length"], "left_anti"
        ).first():
            raise ValueError(f"The chain of records breaks off in {corrupt_file.path}")
    partitioned_ranges = byte_ranges.repartition(n_partitions, "path", "offset")
    return partitioned_ranges.mapInArrow(
        _read_byte_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )
