"""Join probes to segments within a task, using regions of similar line length and position.

Pairs are never materialized: each probe maps to a few regions, however many lines they contain.
"""

from typing import NamedTuple, Self

import numpy as np

from roomloom.llm.batches import expand_ranges
from roomloom.llm.edit_segments import EditTolerance

_CLASSES_PER_LOG = 10
_HASH_MULTIPLIER = np.int64(0x1E3779B97F4A7C15)


class Probes(NamedTuple):
    """Hashed runs of lines, at positions ``firsts`` to ``lasts``. ``indexed`` marks segments."""

    hashes: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    indexed: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        """Return the probes at the given row indices."""
        return self._make(column[rows] for column in self)


def group_by_hash(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort integer rows by hash, and where each group of equal rows starts."""
    hashes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        hashes = (hashes * _HASH_MULTIPLIER).byteswap() + column
    order = np.argsort(hashes)
    is_group_start = np.arange(len(order)) == 0
    for column in columns:
        ordered = column[order]
        is_group_start[1:] |= ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(is_group_start)


def _length_class(lengths: np.ndarray) -> np.ndarray:
    return (np.log(lengths) * _CLASSES_PER_LOG).astype(np.int64)


def _region_id(
    classes: np.ndarray, positions: np.ndarray, tolerance: EditTolerance
) -> np.ndarray:
    """Compute region IDs. A region is about twice as wide as its length class's edit threshold."""
    min_lengths = np.exp(
        np.arange(classes.max(initial=0) + 1) / _CLASSES_PER_LOG
    ).astype(np.int64)
    return (
        classes << 32
        | np.maximum(positions, 0) // (2 * tolerance.at(min_lengths) + 1)[classes]
    )


def _find_candidate_regions(
    probes: Probes, tolerance: EditTolerance
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each probe index with the regions that could contain a near-duplicate's segment."""
    max_lengths = tolerance.longest_partner(probes.lengths)
    min_class = _length_class(probes.lengths)
    counts = _length_class(max_lengths) - min_class + 1
    rows = np.repeat(np.arange(len(counts)), counts)
    classes = expand_ranges(min_class, counts)
    max_shift = tolerance.at(max_lengths)[rows]
    # The other line is at least as long, so a left shift must be offset by later insertions.
    first_region = _region_id(classes, probes.firsts[rows] - max_shift // 2, tolerance)
    counts = (
        _region_id(classes, probes.lasts[rows] + max_shift, tolerance)
        - first_region
        + 1
    )
    return np.repeat(rows, counts), expand_ranges(first_region, counts)


def _min_per_slot(
    values: np.ndarray, slots: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return, for each row, the minimum value among the rows of its slot selected by ``mask``."""
    minimums = np.full(slots.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, slots[mask], values[mask])
    return minimums[slots]


def _position_filter_mask(
    probes: Probes, slots: np.ndarray, tolerance: EditTolerance
) -> np.ndarray:
    """Return a mask of probes that can align with their slot's segments within the edit threshold."""

    def compute_gap(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        slot_min = _min_per_slot(low, slots, probes.indexed)
        slot_max = -_min_per_slot(-high, slots, probes.indexed)
        return np.maximum(slot_min - high, low - slot_max).clip(0)

    _, _, lengths, first_pos, last_pos, indexed = probes
    max_lengths = -_min_per_slot(-lengths, slots, indexed)
    shifts = compute_gap(first_pos, last_pos) + compute_gap(
        lengths - last_pos, lengths - first_pos
    )
    return (lengths <= max_lengths) & (shifts <= tolerance.at(max_lengths))


def assign_bucket_members(
    probes: Probes, tolerance: EditTolerance
) -> tuple[np.ndarray, ...]:
    """Return the probe index, bucket ID and indexed flag of lines that match within a region.

    Regions with the same minimum key form one bucket, to avoid comparing a pair once per segment.
    """
    own_regions = _region_id(_length_class(probes.lengths), probes.firsts, tolerance)
    # Deduplicate probes: a repetitive line can contain the same run many times in one region.
    order, starts = group_by_hash(probes.hashes, probes.keys, own_regions)
    probe_indices = order[starts]
    probes = probes.take(probe_indices)._replace(
        firsts=np.minimum.reduceat(probes.firsts[order], starts),
        lasts=np.maximum.reduceat(probes.lasts[order], starts),
        indexed=np.logical_or.reduceat(probes.indexed[order], starts),
    )

    rows, regions = _find_candidate_regions(probes, tolerance)
    indexed = probes.indexed[rows] & (regions == own_regions[probe_indices][rows])
    slot_keys, slots = np.unique(
        probes.hashes[rows] + regions * _HASH_MULTIPLIER, return_inverse=True
    )
    hits = np.flatnonzero(np.bincount(slots[indexed], minlength=len(slot_keys))[slots])
    rows, slots = rows[hits], slots[hits]
    probes = probes.take(rows)._replace(indexed=indexed[hits])

    in_range = _position_filter_mask(probes, slots, tolerance)
    buckets = _min_per_slot(probes.keys, slots, in_range)
    match_counts = np.bincount(
        slots[in_range & (probes.keys != buckets)], minlength=len(slot_keys)
    )
    matched = np.flatnonzero(in_range & (match_counts[slots] > 0))
    order, starts = group_by_hash(buckets[matched], probes.keys[matched])
    matched = matched[order]
    indexed = np.logical_or.reduceat(probes.indexed[matched], starts)
    matched = matched[starts]
    return probe_indices[rows[matched]], buckets[matched], indexed
