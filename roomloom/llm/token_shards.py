"""Store token ids as flat binary shards with Elias-Fano encoded document boundaries.

A shard folder contains the corpus in ascending ``doc_id`` order:

- ``<shard>.ids``: the concatenated token ids as little-endian uint16, or uint32 if the vocabulary
  requires it. Training jobs can memory-map this file.
- ``<shard>.idx``: a header followed by two Elias-Fano sequences, the document boundaries and the
  ``doc_id`` values. Together they use about 2 bytes per document, versus 16 for plain arrays.
- ``manifest``: a Parquet table listing each shard and its global token offset. It is written
  last, so its presence marks the folder as complete.
"""

import struct
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from roomloom import settings
from roomloom.llm.batches import SLICE_BYTES, sizes_to_offsets, slice_text_batches
from roomloom.llm.corpus import doc_id, text_or_empty
from roomloom.llm.elias_fano import EliasFano
from roomloom.llm.offsets import with_offsets
from roomloom.llm.tokenizing import Encoder, SharedEncoder
from roomloom.sources import filesystem, task_files
from roomloom.sources.workspace import ScratchSpace, materialize

# Index header: magic bytes, bytes per token id, and the shard's first doc_id.
_HEADER = "<8sBq"
_MAGIC = b"EFTOKENS"


class Shard:
    """Random-access reader for the documents in one shard, indexed from 0."""

    def __init__(self, path: str) -> None:
        """Load the shard index. ``path`` must include a URI scheme and omit the file extension."""
        self._path = path
        with task_files.open_buffered(f"{path}.idx") as index_file:
            header = index_file.read(struct.calcsize(_HEADER))
            magic, id_bytes, self._first_doc_id = struct.unpack(_HEADER, header)
            if magic != _MAGIC:
                raise ValueError(f"{path}.idx is not the index of a token shard")
            self._id_type = np.dtype(f"<u{id_bytes}")
            self._bounds = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)

    def __len__(self) -> int:
        return self._bounds.count - 1

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Return the token offsets of documents ``[start, stop)``, plus the final end offset."""
        return self._bounds.select(start, stop + 1).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` of documents ``[start, stop)``. Nulls sort last in a shard."""
        n_non_null = self._doc_ids.count
        deltas = self._doc_ids.select(
            min(start, n_non_null), min(stop, n_non_null)
        ).view(np.int64)
        null_ids = pa.nulls(stop - start - len(deltas), pa.int64())
        return pa.concat_arrays([pa.array(deltas + self._first_doc_id), null_ids])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read only the token ids of documents ``[start, stop)``."""
        token_start, token_end = (
            int(self.bounds(index, index)[0]) for index in (start, stop)
        )
        with task_files.open_buffered(f"{self._path}.ids") as file:
            file.seek(token_start * self._id_type.itemsize)
            content = file.read((token_end - token_start) * self._id_type.itemsize)
        return np.frombuffer(content, self._id_type, token_end - token_start)


def _write_shard(
    path: str,
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    shard_tokens: int,
) -> dict[str, int]:
    """Write batches until the shard is full, leaving the remaining batches unconsumed."""
    id_dtype = np.dtype("<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4")
    doc_lengths, doc_id_chunks, n_tokens = [], [], 0
    with task_files.created(f"{path}.ids") as file:
        for batch in batches:
            ids, bounds = encoder.encode(batch["text"])
            file.write(np.insert(ids.astype(id_dtype), bounds[1:], end_id).tobytes())
            doc_lengths.append(np.diff(bounds) + 1)
            doc_id_chunks.append(batch["doc_id"].drop_null().to_numpy())
            n_tokens += len(ids) + batch.num_rows
            if n_tokens >= shard_tokens:
                break
    offsets = sizes_to_offsets(np.concatenate(doc_lengths))
    doc_ids = np.concatenate(doc_id_chunks)
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    with task_files.created(f"{path}.idx") as file:
        file.write(struct.pack(_HEADER, _MAGIC, id_dtype.itemsize, first_doc_id))
        file.write(EliasFano.encode(offsets).to_bytes())
        file.write(
            EliasFano.encode((doc_ids - first_doc_id).view(np.uint64)).to_bytes()
        )
    return {"n_docs": len(offsets) - 1, "n_tokens": n_tokens}


def write_token_shards(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
    shard_tokens: int = 1 << 26,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write shards to an empty ``folder``.

    A shard rolls over shortly after reaching ``shard_tokens`` tokens, always at a document
    boundary. Returns the manifest: ``shard``, ``n_docs``, ``n_tokens`` and ``start``.

    Each row is one document; duplicates are kept. Null or empty text produces only ``end_id``.
    Ties on ``doc_id`` are broken by a hash of the text, and null ids sort last.
    An empty corpus produces an empty manifest.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    spark = docs.sparkSession
    encoder = SharedEncoder(spark, tokenizer)
    folder = filesystem.create_empty_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches, "text")
        for shard_index, first_slice in enumerate(slices):
            name = f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}"
            pending = chain([first_slice], slices)
            counts = _write_shard(
                f"{folder}/{name}", pending, encoder.get(), end_id, shard_tokens
            )
            yield pa.RecordBatch.from_pylist([{"shard": name, **counts}])

    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_docs = (
        docs.select(doc_id(), text_or_empty().alias("text"))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    stats = sorted_docs.mapInArrow(
        write_partition, "shard string, n_docs long, n_tokens long"
    )
    with ScratchSpace(spark) as scratch:
        shards = scratch.table(stats)
        manifest = with_offsets(shards, scratch, ["shard"], {"start": col("n_tokens")})
        return materialize(manifest, f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, regardless of the on-disk width.
    """
    folder = filesystem.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard(f"{folder}/{manifest_row['shard']}")
            offsets = shard.bounds(0, len(shard))
            slice_starts = np.unique(
                offsets[:-1] * 4 // SLICE_BYTES, return_index=True
            )[1]
            for start, stop in pairwise([*slice_starts.tolist(), len(shard)]):
                bounds = offsets[start : stop + 1]
                ids = np.split(
                    shard.ids(start, stop).astype("<u4"), bounds[1:-1] - bounds[0]
                )
                columns = {
                    "doc_id": shard.doc_ids(start, stop),
                    "start": manifest_row["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.array(
                        [doc_tokens.tobytes() for doc_tokens in ids], pa.binary()
                    ),
                }
                yield pa.record_batch(columns)

    manifest = spark.read.parquet(f"{folder}/manifest").select("shard", "start")
    shards = manifest.repartitionByRange(
        settings.get_shuffle_partitions(spark), "shard"
    )
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
