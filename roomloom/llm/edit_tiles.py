"""Find each line's first preceding near-duplicate within each tile of the edit-distance join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from roomloom.llm.batches import expand_ranges, slice_text_batches
from roomloom.llm.edit_distance import close_among
from roomloom.llm.edit_segments import EditTolerance, to_char_bytes

TILE_KEYS = ("segment", "row", "column")

# Comparisons are vectorized, so larger batches lower the cost per pair.
_MIN_BATCH_BYTES = 8 << 20
_MAX_PAIRS_PER_BATCH = 1 << 19
_SIGNATURE_BATCH_SIZE = 1 << 10
_HASH_MULTIPLIER = np.uint16(0x9E37)

Batches = Iterator[pa.RecordBatch]


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Return, for each row, the index of the first row in its tile."""
    is_tile_start = np.ones(len(batch), bool)
    is_tile_start[1:] = np.diff([batch[name].to_numpy() for name in TILE_KEYS]).any(
        axis=0
    )
    return np.maximum.accumulate(np.arange(len(batch)) * is_tile_start)


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Regroup rows sorted by tile into batches of bounded size without splitting a tile."""
    buffered = []
    for chunk in slice_text_batches(batches, "line"):
        buffered.append(chunk)
        if sum(batch.nbytes for batch in buffered) < _MIN_BATCH_BYTES:
            continue
        batch = pa.concat_batches(buffered)
        if last_tile_start := _tile_starts(batch)[-1]:
            yield batch[:last_tile_start]
        buffered = [batch[last_tile_start:]]
    if buffered:
        yield pa.concat_batches(buffered)


def _bigram_signatures(characters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count each line's character bigrams in 256 hash bins. Counts wrap modulo 256."""
    prev_chars = np.roll(characters, 1).astype(np.uint16)
    prev_chars[bounds[:-1]] = 0
    hashes = (prev_chars * 256 + characters) * _HASH_MULTIPLIER // 256
    counts = np.empty((len(bounds) - 1, 256), np.int8)
    for start in range(0, len(counts), 256):
        chunk_bounds = bounds[start : start + 257]
        bin_offsets = np.arange(len(chunk_bounds) - 1, dtype=np.uint16) * 256
        bins = (
            np.repeat(bin_offsets, np.diff(chunk_bounds))
            + hashes[chunk_bounds[0] : chunk_bounds[-1]]
        )
        chunk_counts = np.bincount(bins, minlength=256 * len(bin_offsets))
        counts[start : start + 256] = chunk_counts.reshape(-1, 256)
    return counts


def _edit_distance_lower_bounds(
    signatures: np.ndarray, lengths: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the edit distance of each pair.

    One edit changes the bigram counts by at most four, or the counts by three and the length by one.
    """
    l1_distances = np.empty(pairs.shape[1], np.uint16)
    for start in range(0, len(l1_distances), _SIGNATURE_BATCH_SIZE):
        chunk = slice(start, start + _SIGNATURE_BATCH_SIZE)
        left, right = signatures.take(pairs[:, chunk], axis=0)
        l1_distances[chunk] = (
            abs(left - right).view(np.uint8).sum(axis=1, dtype=np.uint16)
        )
    return (l1_distances + abs(lengths[pairs[0]] - lengths[pairs[1]]) + 3) // 4


def _find_first_matches(
    batch: pa.RecordBatch, tolerance: EditTolerance
) -> pa.RecordBatch:
    """Find each line's first match by searching growing windows of the earlier lines in its tile.

    All lines are searched together until each has a match or runs out of candidates.
    Near-duplicates usually match one of their first candidates, so most later ones are skipped.
    """
    characters, bounds = to_char_bytes(batch["line"])
    lengths = np.diff(bounds)
    signatures = _bigram_signatures(characters, bounds)
    max_edits = tolerance.at(lengths)
    indexed, probing = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("indexed", "probing")
    )

    def find_matching_pairs(
        query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        longer = np.where(
            lengths[query_idx] >= lengths[candidate_idx], query_idx, candidate_idx
        )
        shorter = query_idx + candidate_idx - longer
        is_eligible = indexed[longer] & probing[shorter]
        is_eligible &= lengths[longer] - lengths[shorter] <= max_edits[longer]
        pairs = np.stack([longer[is_eligible], shorter[is_eligible]])
        pairs = pairs[
            :,
            _edit_distance_lower_bounds(signatures, lengths, pairs)
            <= max_edits[pairs[0]],
        ]
        return pairs[:, close_among(batch["line"], pairs, max_edits[pairs[0]])]

    row_idx = np.arange(len(batch))
    first_match = row_idx.copy()
    window_start = _tile_starts(batch)
    window_size = 4
    while len(
        pending := np.flatnonzero((first_match == row_idx) & (window_start < row_idx))
    ):
        sizes = np.minimum(row_idx - window_start, window_size)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes[pending]) // _MAX_PAIRS_PER_BATCH))
            + 1
        )
        for query_idx in np.split(pending, split_points):
            pairs = find_matching_pairs(
                np.repeat(query_idx, sizes[query_idx]),
                expand_ranges(window_start[query_idx], sizes[query_idx]),
            )
            np.minimum.at(first_match, pairs.max(axis=0), pairs.min(axis=0))
        window_start = window_start + window_size
        window_size = 4 * window_size
    matched = np.flatnonzero(first_match < row_idx)
    positions = batch["place"]
    return pa.record_batch(
        {
            "place": positions.take(matched),
            "earlier": positions.take(first_match[matched]),
        }
    )


def near_repeats_in(batches: Batches, tolerance: EditTolerance) -> Batches:
    """Yield the ``place`` of each ``line`` with an ``earlier`` near-duplicate in its tile.

    Rows must be sorted by tile and ``place``. Two lines are compared only if the longer one (the
    later one on a tie) is ``indexed`` and the other is ``probing``.
    """
    for batch in _rebatch_by_tile(batches):
        yield _find_first_matches(batch, tolerance)
    pa.default_memory_pool().release_unused()
