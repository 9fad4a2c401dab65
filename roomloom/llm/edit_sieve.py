"""Prefilter segments and probes that match no other line, before expanding them into rows.

Almost all probes have no match, and one row per probe would be many times larger than the text.
Grams are therefore shuffled in packed form, one row per slice of lines and hash bucket. Each gram
carries a few bits of its surrounding characters, which distinguish a full segment match from one
that only shares the gram. The filter allows false positives, but never drops a record needed to
find a near-duplicate pair.

Within a group of near-duplicates, almost all probes do match. A task that holds an entire bucket
can therefore also join it locally, and emit each line once for all segments that match the same
set of lines.
"""

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomloom.llm.batches import sizes_to_offsets, to_byte_buffer, expand_ranges
from roomloom.llm.edit_regions import Probes, assign_bucket_members, group_by_hash
from roomloom.llm.edit_segments import (
    GRAM_SCHEMA,
    EditTolerance,
    slice_by_run_size,
    gram_size,
    select_positional_grams,
)

# Approximate number of input characters whose grams go into one bucket.
_BUCKET_CHARS = 1 << 20
_BUCKETS_PER_TASK = 10
# A bucket skewed beyond this size by a very common gram is streamed through unfiltered, in chunks.
_MOST_HELD_GRAMS = 1 << 21
# Bytes of text hashed at a time, small enough for the arrays to stay in the CPU cache.
_CACHED_BYTES = 1 << 16
_SMALL_SEGMENT_COUNT = 16
_MAX_BUFFERED_ROWS = 1 << 18

# Bit layout of a gram's word, from high to low: hash, role, and four context bits for each of the
# three characters before and after it. The role is 0 if the gram is not indexed, otherwise 1 plus
# its offset in the segment it represents.
_ROLE_SHIFT = 24
_HASH_MASK = (1 << 64) - (1 << 27)
_MARKS_MASK = np.uint64((1 << _ROLE_SHIFT) - 1)
_HEAD_MASK = np.uint64((1 << 20) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_JOINED_SCHEMA = f"{GRAM_SCHEMA}, segment long"

Batches = Iterator[pa.RecordBatch]


def _build_gram_records(
    lines: pa.RecordBatch, tolerance: EditTolerance, run: int, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per gram, along with additional hash bits for bucket assignment."""
    grams = select_positional_grams(lines["line"], tolerance, run)
    num_chars = len(grams.characters)
    char_hashes = np.zeros(num_chars + run + 6, np.uint16)
    char_hashes[3 : 3 + num_chars] = (grams.characters * np.uint8(157)) // 16
    triples = char_hashes[:-2] | char_hashes[1:-1] * 16 | char_hashes[2:] * 256
    context = triples[3 + gram_size(run) :][:num_chars].astype(np.uint32)
    context <<= 12
    context |= triples[:num_chars]
    context[grams.indexed] |= (grams.offsets + np.uint32(1)) << _ROLE_SHIFT
    hashes = (grams.hashes * _HASH_MULTIPLIER).byteswap(inplace=True) * _HASH_MULTIPLIER

    # A line's start offset may overflow the field, but the wraparound cancels out when it is
    # subtracted from the gram positions.
    line_records = np.empty(len(lines), record_dtype)
    line_records["line_key"], line_records["head"] = (
        lines["line_key"].to_numpy(),
        grams.bounds[:-1],
    )
    line_records["length"] = np.diff(grams.bounds)
    records = np.repeat(line_records, grams.counts)
    records["head"] = grams.places.astype(record_dtype["head"]) - records["head"]
    records["word"] = hashes & np.uint64(_HASH_MASK) | context.take(grams.places)
    return records, hashes.astype(np.uint32)


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the n + 1 offsets that delimit the n runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _transpose_cells(
    content: np.ndarray, num_rows: int, num_columns: int
) -> np.ndarray:
    """View the bytes as a matrix of two-byte cells and return them in column-major order."""
    return (
        content.view(np.uint16).reshape(num_rows, num_columns).T.ravel().view(np.uint8)
    )


def _pack_buckets(
    lines: pa.RecordBatch,
    tolerance: EditTolerance,
    run: int,
    record_dtype: np.dtype,
    num_buckets: int,
) -> pa.RecordBatch:
    """Pack the lines' gram records into one row per non-empty bucket.

    Records are sorted while they are in the CPU cache; after that, only contiguous chunks are moved.
    Each row stores the first two bytes of every record, then the next two, and so on. Grouping
    similar bytes this way improves the speed and ratio of shuffle compression.
    """
    slice_bounds = _run_bounds(to_byte_buffer(lines["line"])[1][:-1] // _CACHED_BYTES)
    chunk_buckets, chunks = [], []
    for start, stop in pairwise(slice_bounds.tolist()):
        records, hashes = _build_gram_records(
            lines[start:stop], tolerance, run, record_dtype
        )
        bucket_ids = (hashes - hashes // num_buckets * num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bounds = _run_bounds(bucket_ids.take(order))
        chunk_buckets.append(bucket_ids[order[bounds[:-1]]])
        chunks.append(
            _to_binary_array(records.take(order), bounds * record_dtype.itemsize)
        )
    bucket_ids = np.concatenate(chunk_buckets)
    order = np.argsort(bucket_ids, kind="stable")
    content, offsets = to_byte_buffer(pa.concat_arrays(chunks).take(order))
    bounds = _run_bounds(bucket_ids[order])
    for start, stop in pairwise(offsets[bounds].tolist()):
        content[start:stop] = _transpose_cells(
            content[start:stop], -1, record_dtype.itemsize // 2
        )
    return pa.record_batch(
        {
            "slack": np.full(len(bounds) - 1, run - gram_size(run)),
            "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64),
            "records": _to_binary_array(content, offsets[bounds]).cast(pa.binary()),
        }
    )


def _run_hashes(words: np.ndarray, slack: int, offset: int | np.ndarray) -> np.ndarray:
    """Hash the runs that start ``offset`` before their gram and are ``slack`` characters longer."""
    masks = [
        _HASH_MASK | (16**slack - 1) << 4 * (3 - prefix_len) for prefix_len in range(4)
    ]
    return (words & np.array(masks, np.uint64)[offset]) * _HASH_MULTIPLIER


def _extract_roles(words: np.ndarray) -> np.ndarray:
    return (words >> _ROLE_SHIFT).astype(np.uint8) & 7


def _rows(
    records: np.ndarray, hashes: np.ndarray, indexed: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "gram": hashes.view(np.int64),
            "line_key": records["line_key"].astype(np.int64),
            "head": records["head"].astype(np.int32),
            "tail": (records["length"] - records["head"]).astype(np.int32),
            "indexed": indexed,
        }
    )


def _hash_position_keys(hashes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Return composite keys that sort by hash, then by position."""
    return hashes & ~_HEAD_MASK | np.clip(heads, 0, int(_HEAD_MASK)).astype(np.uint64)


def _candidate_mask(
    records: np.ndarray,
    hashes: np.ndarray,
    indexed: np.ndarray,
    tolerance: EditTolerance,
) -> np.ndarray:
    """Return a mask of the probes and segments that may match across different lines.

    Records must be sorted by hash and position. A near-duplicate pair always has an unchanged
    segment with no more edits than segments on either side, so larger shifts need not be checked.
    This rules out most spurious matches.
    """
    keys, heads, lengths = (
        records[name].astype(np.int64) for name in ("line_key", "head", "length")
    )
    segments = np.flatnonzero(indexed)
    index = _hash_position_keys(hashes[segments], heads[segments])
    max_shift = tolerance.at(tolerance.longest_partner(lengths))
    starts = np.searchsorted(index, _hash_position_keys(hashes, heads - max_shift))
    stops = np.searchsorted(
        index, _hash_position_keys(hashes, heads + max_shift), "right"
    )
    probes = np.flatnonzero(stops - starts > indexed)
    starts, stops = starts[probes], stops[probes]
    key_changes = sizes_to_offsets(keys[segments[1:]] != keys[segments[:-1]])
    has_other_line = (key_changes[starts] != key_changes[stops - 1]) | (
        keys[segments[starts]] != keys[probes]
    )
    sizes = stops - starts
    is_small = has_other_line & (sizes <= _SMALL_SEGMENT_COUNT)
    is_large = has_other_line & (sizes > _SMALL_SEGMENT_COUNT)

    is_candidate = np.zeros(len(records), bool)
    start_counts, stop_counts = (
        np.bincount(bounds[is_large], minlength=len(index) + 1)
        for bounds in (starts, stops)
    )
    is_candidate[segments] = np.cumsum(start_counts - stop_counts)[:-1] > 0
    is_candidate[probes[is_large]] = True
    probe_idx = np.repeat(probes[is_small], sizes[is_small])
    segment_idx = segments[expand_ranges(starts[is_small], sizes[is_small])]
    shift = heads[segment_idx] - heads[probe_idx]
    length_diff = lengths[segment_idx] - lengths[probe_idx]
    max_edits = tolerance.at(lengths[segment_idx])
    segments_before = ((heads[segment_idx] + 1) * (max_edits + 1) - 1) // lengths[
        segment_idx
    ]
    is_feasible = (abs(shift) <= segments_before) & (
        abs(length_diff - shift) <= max_edits - segments_before
    )
    is_feasible &= (length_diff >= 0) & (keys[probe_idx] != keys[segment_idx])
    is_candidate[probe_idx[is_feasible]] = is_candidate[segment_idx[is_feasible]] = True
    return is_candidate


def _join_records(
    records: np.ndarray,
    hashes: np.ndarray,
    indexed: np.ndarray,
    tolerance: EditTolerance,
) -> pa.RecordBatch:
    keys, heads, lengths = (
        records[name].astype(np.int64) for name in ("line_key", "head", "length")
    )
    probes = Probes(hashes.view(np.int64), keys, lengths, heads, heads, indexed)
    row_idx, segments, indexed = assign_bucket_members(probes, tolerance)
    members = _rows(records.take(row_idx), hashes[row_idx], indexed)
    return members.append_column("segment", pa.array(segments))


def _shared(records: np.ndarray) -> np.ndarray:
    """Keep records whose gram occurs in multiple lines and is indexed at least once."""
    sort_keys = records["word"] & ~_MARKS_MASK
    sort_keys |= np.arange(len(records), dtype=np.uint64)
    sort_keys.sort()
    hashes = sort_keys & np.uint64(_HASH_MASK)
    is_duplicate = np.zeros(len(records) + 1, bool)
    is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
    sort_keys = sort_keys.compress(is_duplicate[1:] | is_duplicate[:-1])
    bounds = _run_bounds(sort_keys & np.uint64(_HASH_MASK))
    # Keys sort by hash, then by role, so a gram's last record shows whether any is indexed.
    indexed_groups = np.flatnonzero(_extract_roles(sort_keys[bounds[1:] - 1]))
    sizes = np.diff(bounds)[indexed_groups]
    record_idx = sort_keys[expand_ranges(bounds[indexed_groups], sizes)] & _MARKS_MASK
    records = records.take(record_idx.view(np.int64))
    starts = sizes_to_offsets(sizes)[:-1]
    line_keys = records["line_key"]
    has_multiple_lines = np.logical_or.reduceat(
        line_keys != np.repeat(line_keys[starts], sizes), starts
    )
    return records.compress(np.repeat(has_multiple_lines, sizes))


def _filter_records(
    records: np.ndarray, slack: int, tolerance: EditTolerance, join: bool
) -> pa.RecordBatch:
    records = _shared(records)
    words = records["word"].copy()
    roles = _extract_roles(words)
    segments = np.flatnonzero(roles)
    slot_bits = len(segments).bit_length() + 4

    def to_slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - slot_bits)).view(np.int64)

    is_occupied = np.zeros(1 << slot_bits, bool)
    is_occupied[to_slots(_run_hashes(words[segments], slack, roles[segments] - 1))] = (
        True
    )
    hits = [
        np.flatnonzero(is_occupied.take(to_slots(_run_hashes(words, slack, offset))))
        for offset in range(slack + 1)
    ]
    probes = np.concatenate(hits)
    offsets = np.repeat(np.arange(slack + 1), list(map(len, hits)))
    hashes = _run_hashes(words[probes], slack, offsets)
    order = np.argsort(
        _hash_position_keys(hashes, records["head"][probes].astype(np.int64))
    )
    probes = probes[order]
    records, hashes = records.take(probes), hashes[order]
    indexed = roles[probes] == offsets[order] + 1
    candidates = np.flatnonzero(_candidate_mask(records, hashes, indexed, tolerance))
    if join:
        return _join_records(
            records.take(candidates), hashes[candidates], indexed[candidates], tolerance
        )
    # Deduplicate, since copies of a line in different slices produce identical grams.
    columns = records["line_key"], records["head"], hashes.view(np.int64), indexed
    order, group_starts = group_by_hash(*(column[candidates] for column in columns))
    candidates = candidates[order[group_starts]]
    return _rows(records.take(candidates), hashes[candidates], indexed[candidates])


def _filter_bucket(
    chunks: Iterator[np.ndarray],
    slack: int,
    tolerance: EditTolerance,
    join: bool = False,
) -> Batches:
    """Yield a bucket's candidate rows, or all of its rows if it is too large to buffer."""
    buffered, num_records = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        if (num_records := num_records + len(chunk)) > _MOST_HELD_GRAMS:
            break
    else:
        yield _filter_records(
            np.frombuffer(b"".join(buffered), buffered[0].dtype), slack, tolerance, join
        )
        return
    for chunk in chain(buffered, chunks):
        words = chunk["word"]
        for offset in range(slack + 1):
            batch = _rows(
                chunk,
                _run_hashes(words, slack, offset),
                _extract_roles(words) == offset + 1,
            )
            yield (
                batch.append_column("segment", pa.nulls(len(batch), pa.int64()))
                if join
                else batch
            )


def _deduplicate_segment_members(batches: Batches) -> Batches:
    """Deduplicate rows by ``segment`` and ``line_key`` across a task's buffered buckets."""

    def deduplicate(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(chunks)
        order, group_starts = group_by_hash(
            rows["segment"].to_numpy(), rows["line_key"].to_numpy()
        )
        indexed = rows["indexed"].to_numpy(zero_copy_only=False)[order]
        # Prefer an indexed row within each group.
        return rows.take(
            np.maximum.reduceat(indexed * len(rows) + order, group_starts) % len(rows)
        )

    buffered = []
    for batch in filter(len, batches):
        if batch["segment"].null_count:
            yield batch
            continue
        buffered.append(batch)
        if sum(map(len, buffered)) > _MAX_BUFFERED_ROWS:
            yield deduplicate(buffered)
            buffered = []
    if buffered:
        yield deduplicate(buffered)


def sifted_grams(
    lines_df: DataFrame,
    tolerance: EditTolerance,
    max_line_length: int,
    total_chars: int,
    key_type: type = np.int64,
    *,
    join: bool = False,
) -> DataFrame:
    """Return rows like those of ``extract_grams``, limited to runs that may match another line.

    Here ``gram`` is the hash of the entire run. No line may exceed ``max_line_length``,
    ``total_chars`` is their approximate combined length, and line keys must fit in ``key_type``.

    With ``join``, candidate lines share a ``segment``, in which one row represents all of a line's
    runs. ``segment`` is null for buckets too large to buffer; the caller must join those rows.
    """
    position_dtype = np.promote_types(np.min_scalar_type(max_line_length), np.uint16)
    record_dtype = np.dtype(
        [
            ("word", "u8"),
            ("line_key", key_type),
            ("head", position_dtype),
            ("length", position_dtype),
        ]
    )
    num_buckets = total_chars // _BUCKET_CHARS + 1

    def pack_partition(batches: Batches) -> Batches:
        for batch, run in slice_by_run_size(batches, tolerance):
            yield _pack_buckets(batch, tolerance, run, record_dtype, num_buckets)

    def unpack_records(records: pa.BinaryScalar) -> np.ndarray:
        content = np.frombuffer(records.as_buffer(), np.uint8)
        return _transpose_cells(content, record_dtype.itemsize // 2, -1).view(
            record_dtype
        )

    def filter_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["slack"].tolist(), batch["bucket"].tolist(), batch["records"]
            )
        )
        for (slack, _), group in groupby(rows, lambda row: row[:2]):
            yield from _filter_bucket(
                (unpack_records(row[2]) for row in group), slack, tolerance, join
            )
        pa.default_memory_pool().release_unused()

    def filter_and_join_partition(batches: Batches) -> Batches:
        return _deduplicate_segment_members(filter_partition(batches))

    partition_fn, schema = (
        (filter_and_join_partition, _JOINED_SCHEMA)
        if join
        else (filter_partition, GRAM_SCHEMA)
    )
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, num_buckets), num_buckets // _BUCKETS_PER_TASK
    )
    return (
        lines_df.select("line_key", "line")
        .coalesce(num_partitions)
        .mapInArrow(pack_partition, "slack long, bucket long, records binary")
        .repartition(num_partitions, "slack", "bucket")
        .sortWithinPartitions("bucket", "slack")
        .mapInArrow(partition_fn, schema)
    )
