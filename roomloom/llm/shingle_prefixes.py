"""Reduce each distinct text in a corpus to the shingles needed for a prefix-filtered Jaccard join.

A shingle unique to one text cannot contribute to any overlap. Two sets that meet a Jaccard
threshold must also share one of their rarest shingles, their *prefix* (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", WWW 2008). Both filters need the corpus frequency
of every shingle.

Texts are grouped into *blocks* of a few megabytes. Each block pre-aggregates its shingle counts
and sends them to hash *buckets*, which sum the counts and return the totals above 1. A shingle is
therefore shuffled once per block, regardless of its frequency. Within a bucket, shingles are
keyed by a 32-bit *token*. Token collisions only overestimate frequencies, so no pair is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roomloom import settings
from roomloom.llm.batches import sizes_to_offsets, to_byte_buffer, slice_text_batches
from roomloom.llm.corpus import digest, text_or_empty
from roomloom.llm.shingles import build_shingle_sets
from roomloom.sources.workspace import ScratchSpace

_MESSAGE_SCHEMA = "bucket long, block long, tokens binary, counts binary"
_PROFILE_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "n_leading": pa.int64(),
    }
)


def _tokens(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each shingle hash with its bucket id."""
    shift = np.uint64(32)
    buckets = (shingles >> shift) % np.uint64(n_buckets)
    return (buckets << shift | shingles.astype(np.uint32)).astype(np.int64)


def _pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of each value into one binary value per run."""
    buffers = map(pa.py_buffer, ((offsets * 4).astype(np.int32), values.astype("<u4")))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _unpack_runs(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all values packed by :func:`_pack_runs` and the length of each run."""
    content, offsets = to_byte_buffer(column.combine_chunks())
    return content.view("<u4"), np.diff(offsets) // 4


def _assign_text_and_block_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each text a unique ``text_no``, using the first one in each block as the block id."""
    start_id = TaskContext.get().partitionId() << 36
    for batch in slice_text_batches(batches, "text"):
        text_ids = pa.array(start_id + np.arange(batch.num_rows))
        block_ids = pa.array(np.full(batch.num_rows, start_id))
        yield batch.append_column("text_no", text_ids).append_column("block", block_ids)
        start_id += batch.num_rows


def _count_shingles_per_block(
    width: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for start, stop in pairwise(
            np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
        ):
            shingles, _ = build_shingle_sets(batch["text"][start:stop], width)
            tokens, counts = np.unique(_tokens(shingles, n_buckets), return_counts=True)
            offsets = np.flatnonzero(np.diff(tokens >> 32, prepend=-1, append=-2))
            yield pa.record_batch(
                {
                    "bucket": tokens[offsets[:-1]] >> 32,
                    "block": np.full(len(offsets) - 1, block_ids[start]),
                    "tokens": _pack_runs(tokens, offsets),
                    "counts": _pack_runs(counts, offsets),
                }
            )


def _sum_bucket_counts(messages: pa.Table) -> pa.Table:
    (tokens, sizes), (counts, _) = _unpack_runs(messages["tokens"]), _unpack_runs(
        messages["counts"]
    )
    indices = pa.array(tokens).dictionary_encode().indices.to_numpy()
    totals = np.bincount(indices, counts).clip(max=np.iinfo(np.uint32).max)[indices]
    is_shared = totals > 1
    offsets = sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)]
    shared_counts = {
        "bucket": messages["bucket"],
        "block": messages["block"],
        "tokens": _pack_runs(tokens[is_shared], offsets),
        "counts": _pack_runs(totals[is_shared], offsets),
    }
    return pa.table(shared_counts).filter(np.diff(offsets) > 0)


def _lookup_frequencies(tokens: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up each token's frequency in the bucket totals, defaulting to 1 if it is absent."""
    (keys, sizes), (counts, _) = _unpack_runs(totals["tokens"]), _unpack_runs(
        totals["counts"]
    )
    keys = np.repeat(totals["bucket"].to_numpy(), sizes) << 32 | keys
    indices = pc.index_in(pa.array(tokens), pa.array(keys)).fill_null(len(keys))
    return np.append(counts, 1)[indices.to_numpy()]


def _build_profile(
    shingles: np.ndarray,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> dict:
    size, is_shared = len(shingles), frequencies > 1
    n_shared = int(np.count_nonzero(is_shared))
    n_prefix = n_shared - ceil(threshold * size) + 1
    if not size or n_prefix < 1:
        return {"n_shingles": size}
    tokens = tokens[is_shared]
    return {
        "n_shingles": size,
        "shared": shingles[is_shared].tobytes(),
        "prefix": tokens[np.lexsort((tokens, frequencies[is_shared]))[:n_prefix]],
        "n_leading": n_shared - ceil(2 * threshold / (1 + threshold) * size) + 1,
    }


def profile_texts(
    docs: DataFrame, scratch: ScratchSpace, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text: ``text_key`` (its digest), ``text_no`` and ``n_shingles``.

    A text that could meet the threshold with another also has ``shared``, the hashes of its
    shingles that occur elsewhere, and ``prefix``, the tokens of the rarest of those. The first
    ``n_leading`` tokens form a shorter prefix, sufficient for candidates of equal or greater size.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as inner_scratch:
        unique_texts = docs.select(text_or_empty().alias("text")).distinct()
        texts = inner_scratch.table(
            unique_texts.mapInArrow(
                _assign_text_and_block_ids, "text string, text_no long, block long"
            )
        )
        n_buckets = max(
            texts.where("text_no = block").count(),
            settings.get_shuffle_partitions(spark),
        )
        totals = inner_scratch.table(
            texts.select("block", "text")
            .mapInArrow(
                partial(_count_shingles_per_block, width, n_buckets), _MESSAGE_SCHEMA
            )
            .groupBy("bucket")
            .applyInArrow(_sum_bucket_counts, _MESSAGE_SCHEMA)
        )

        def profile_block(block: pa.Table, bucket_totals: pa.Table) -> pa.Table:
            shingles, offsets = build_shingle_sets(
                block["text"].combine_chunks(), width
            )
            tokens = _tokens(shingles, n_buckets)
            frequencies = _lookup_frequencies(tokens, bucket_totals)
            slices = [slice(*run) for run in pairwise(offsets.tolist())]
            profiles = [
                _build_profile(shingles[s], tokens[s], frequencies[s], threshold)
                for s in slices
            ]
            return (
                pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)
                .append_column("text_key", block["text_key"])
                .append_column("text_no", block["text_no"])
            )

        blocks = texts.withColumn("text_key", digest(col("text"))).groupBy("block")
        schema = (
            "n_shingles long, shared binary, prefix array<long>, n_leading long, "
            "text_key binary, text_no long"
        )
        profiles = blocks.cogroup(totals.groupBy("block")).applyInArrow(
            profile_block, schema
        )
        return scratch.table(profiles)
