"""Banded bit-parallel edit distance.

See Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances", 2003.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from roomloom.llm.batches import sizes_to_offsets, to_byte_buffer

_ANCHOR_LENGTH = 10
_STRIDE = 256
_LANE_BITS = (16, 24, 32, 48, 64, 96, 128, 192, 256, 512, 1024, 2048)
_FEWEST_ABREAST = 2
_MAX_PACKED_BITS = 1 << 16
_COLUMNS_PER_STEP = 48
# Bits reserved above each lane's band for a carry and a counter of up to _COLUMNS_PER_STEP.
_COUNTER_BITS = _COLUMNS_PER_STEP.bit_length()
_COMPARE_BLOCK_SIZE = 64

# Two strings and their maximum allowed edit distance.
Pair = tuple[str, str, int]


def _strip_common_prefix(a: str, b: str) -> tuple[str, str]:
    prefix_len = bisect_left(
        range(1, min(len(a), len(b)) + 1), True, key=lambda n: a[:n] != b[:n]
    )
    return a[prefix_len:], b[prefix_len:]


def edit_distance_within(a: str, b: str, most: int) -> int | None:
    """Return the Levenshtein distance in code points, or ``None`` if it exceeds ``most``.

    An alignment within the threshold stays within ``most`` diagonals of the main diagonal. Each
    column's deltas in that band are stored as bit vectors, so a column takes only a few operations.
    """
    length_diff = len(a) - len(b)
    if abs(length_diff) > most:
        return None
    a, b = _strip_common_prefix(a, b)
    a, b = _strip_common_prefix(a[::-1], b[::-1])
    most = min(most, max(len(a), len(b)))

    high_bit = 2 * most
    band_mask = (2 << high_bit) - 1
    target_mask = 1 << (most + length_diff)
    v_neg = (1 << most) - 1
    v_pos = band_mask ^ v_neg
    # For each character of a: its match mask when it last entered the band, and that row number.
    char_masks: dict[str, tuple[int, int]] = {}
    distance = abs(length_diff)
    for row in range(len(b) + most):
        if row < len(a):
            mask, last_row = char_masks.get(a[row], (0, row))
            char_masks[a[row]] = (mask >> (row - last_row) | 1 << high_bit, row)
        if row < most:
            continue
        mask, last_row = char_masks.get(b[row - most], (0, row))
        eq_mask = mask >> (row - last_row)
        diag_zero = (
            (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask | v_neg
        ) & band_mask
        if not diag_zero & target_mask:
            distance += 1
            if distance > most:
                return None
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_pos = (h_neg | ~(diag_zero >> 1 | h_pos)) & band_mask
        v_neg = diag_zero >> 1 & h_pos
    return distance


def _iter_diff_spans(a: str, b: str, most: int) -> Iterator[tuple[str, str]]:
    """Yield the pairs of substrings that lie between the matching spans of two strings."""
    pos_a = pos_b = 0
    while pos_a < len(a) and pos_b < len(b):
        chunk = a[pos_a : pos_a + _STRIDE]
        remainder, _ = _strip_common_prefix(chunk, b[pos_b : pos_b + _STRIDE])
        prefix_len = len(chunk) - len(remainder)
        pos_a = pos_a + prefix_len
        pos_b = pos_b + prefix_len
        if not remainder:
            continue
        for skip in range(2, len(a) - pos_a - _ANCHOR_LENGTH, 4):
            shift = min(most, skip + 2 * _ANCHOR_LENGTH)
            anchor = a[pos_a + skip : pos_a + skip + _ANCHOR_LENGTH]
            start = pos_b + max(0, skip - shift)
            if (
                match_pos := b.find(
                    anchor, start, pos_b + skip + shift + _ANCHOR_LENGTH
                )
            ) >= 0:
                yield a[pos_a : pos_a + skip], b[pos_b:match_pos]
                pos_a, pos_b = pos_a + skip, match_pos
                break
        else:
            break
    yield a[pos_a:], b[pos_b:]


def are_close(a: str, b: str, most: int) -> bool:
    """Return whether two strings are within ``most`` edits of each other.

    The sum of the distances of the differing spans is an upper bound that cheaply confirms most
    near-duplicates. If it exceeds the threshold, fall back to comparing the full strings.
    """
    remaining_edits = most
    for spans in _iter_diff_spans(a, b, most):
        if (edits := edit_distance_within(*spans, remaining_edits)) is None:
            return edit_distance_within(a, b, most) is not None
        remaining_edits -= edits
    return True


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all strings in one zero-padded array, and the string offsets."""
    padding = _LANE_BITS[-1] + _COLUMNS_PER_STEP + _COMPARE_BLOCK_SIZE
    code_points = np.frombuffer(
        str(to_byte_buffer(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    padded = np.zeros(
        len(code_points) + 2 * padding, np.min_scalar_type(code_points.max(initial=0))
    )
    padded[padding:-padding] = code_points
    return padded, sizes_to_offsets(pc.utf8_length(texts).to_numpy()) + padding


def _common_prefix_lengths(
    chars: np.ndarray, starts: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of start offsets, capped at ``most``."""
    windows = sliding_window_view(np.ascontiguousarray(chars), _COMPARE_BLOCK_SIZE)
    prefix_lengths = np.zeros_like(most)
    active = np.arange(len(most))
    while len(active):
        left, right = windows[starts[:, active] + prefix_lengths[active]]
        mismatches = left != right
        finished = mismatches.any(axis=1)
        prefix_lengths[active] += np.where(
            finished, mismatches.argmax(axis=1), _COMPARE_BLOCK_SIZE
        )
        active = active[~finished & (prefix_lengths[active] < most[active])]
    return np.minimum(prefix_lengths, most)


def _verify_bit_parallel(
    chars: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    most: np.ndarray,
    bits: int,
) -> np.ndarray:
    """Run the :func:`edit_distance_within` algorithm on pairs packed into lanes of one integer.

    An alignment must end on the target diagonal, so it spans at most ``most + 1`` diagonals. The
    distance never decreases along that diagonal, so a pair exits early once it exceeds its edit
    budget or has an edit left for every remaining column. Columns past the end count as matches.
    """

    def unpack_lanes(packed: int) -> np.ndarray:
        buffer = packed.to_bytes(len(active) * bits // 8, "little")
        return np.frombuffer(buffer, np.uint8).reshape(len(active), -1)

    length_diff = lengths[0] - lengths[1]
    bit = np.arange(bits)
    upper_diags = (most - length_diff) // 2
    budget = most - abs(length_diff)
    target = upper_diags + length_diff
    is_neg = bit < upper_diags[:, None]
    in_band = bit < bits - 1
    flags = np.broadcast_arrays(
        in_band, bit == target[:, None], in_band & ~is_neg, is_neg
    )
    lanes = np.packbits(flags, axis=2, bitorder="little")
    rows = sliding_window_view(chars, _COLUMNS_PER_STEP + bits - 1)
    columns = sliding_window_view(chars, _COLUMNS_PER_STEP)
    active, offset = np.arange(len(most)), 0
    while len(active):
        windows = sliding_window_view(
            rows[starts[0, active] - upper_diags[active] + offset], bits, axis=1
        )
        is_match = windows == columns[starts[1, active] + offset][:, :, None]
        matches = (
            np.packbits(is_match, bitorder="little")
            .view(f"V{bits // 8}")
            .reshape(len(active), -1)
        )
        matches[offset + np.arange(_COLUMNS_PER_STEP) >= lengths[1, active, None]] = (
            b"\xff" * bits
        )
        band_mask, target_mask, v_pos, v_neg = (
            int.from_bytes(x.tobytes(), "little") for x in lanes
        )
        zero_counts = 0
        for column in matches.T.copy():
            eq_mask = int.from_bytes(column.tobytes(), "little")
            diag_zero = (
                (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask | v_neg
            ) & band_mask
            zero_counts += diag_zero & target_mask
            h_pos = v_neg | band_mask ^ (diag_zero | v_pos)
            shifted = diag_zero >> 1 & band_mask
            v_pos = diag_zero & v_pos | band_mask ^ (shifted | h_pos)
            v_neg = shifted & h_pos
        lanes[2], lanes[3], offset = (
            unpack_lanes(v_pos),
            unpack_lanes(v_neg),
            offset + _COLUMNS_PER_STEP,
        )
        counters, bit_pos = (
            unpack_lanes(zero_counts).ravel(),
            np.arange(len(active)) * bits + target[active],
        )
        low, high = (
            counters.take(bit_pos // 8 + n, mode="clip").astype(np.int64)
            for n in (0, 1)
        )
        budget[active] -= _COLUMNS_PER_STEP - ((high << 8 | low) >> bit_pos % 8) % (
            1 << _COUNTER_BITS
        )
        undecided = (budget[active] >= 0) & (
            offset + budget[active] < lengths[1, active]
        )
        active, lanes = active[undecided], lanes.compress(undecided, axis=1)
    return budget >= 0


def close_among(texts: pa.Array, pairs: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Evaluate :func:`are_close` for each column of ``pairs``, which holds indices into ``texts``.

    Common prefixes and suffixes are stripped, and pairs with similar band widths are batched.
    """
    used = np.bincount(pairs.ravel(), minlength=len(texts)) > 0
    (chars, bounds), remapped_pairs = (
        _to_code_points(texts.filter(used)),
        (np.cumsum(used) - 1)[pairs],
    )
    starts = bounds[remapped_pairs]
    stops = bounds[remapped_pairs + 1]
    starts += _common_prefix_lengths(chars, starts, (stops - starts).min(axis=0))
    stops -= _common_prefix_lengths(
        chars[::-1], len(chars) - stops, (stops - starts).min(axis=0)
    )
    lengths = stops - starts
    is_close = lengths.max(axis=0) <= most
    undecided = ~is_close & (abs(lengths[0] - lengths[1]) <= most)
    width_classes = np.searchsorted(_LANE_BITS, most + _COUNTER_BITS)
    for width_class, bits in enumerate(_LANE_BITS):
        candidates = np.flatnonzero(undecided & (width_classes == width_class))
        if len(candidates) >= _FEWEST_ABREAST:
            for batch in np.array_split(
                candidates, len(candidates) * bits // _MAX_PACKED_BITS + 1
            ):
                spans = starts[:, batch], lengths[:, batch]
                is_close[batch] = _verify_bit_parallel(chars, *spans, most[batch], bits)
            undecided[candidates] = False
    for i in np.flatnonzero(undecided):
        is_close[i] = are_close(
            *(texts[text_id].as_py() for text_id in pairs[:, i]), int(most[i])
        )
    return is_close


def verify_pairs(pairs: Sequence[Pair]) -> np.ndarray:
    """Run :func:`close_among` on ``(a, b, max_edits)`` tuples."""
    texts = pa.array([text for a, b, _ in pairs for text in (a, b)], pa.large_string())
    thresholds = np.array([max_edits for _, _, max_edits in pairs], np.int64)
    return close_among(texts, np.arange(len(texts)).reshape(-1, 2).T, thresholds)
