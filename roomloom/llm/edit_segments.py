"""The edits that a line's length allows, and the hashed pieces by which close lines meet.

k edits cannot touch all of a line's k + 1 segments, so a close line holds one of them unchanged.
A run of characters is represented by a *gram* inside it, which its content alone chooses.
Overlapping runs mostly choose the same gram, so all runs of a line need far fewer grams than it has
characters. See Groot Koerkamp and Pibiri, "The Mod-Minimizer", WABI 2024.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, greatest, lit

from roomloom.llm.batches import to_byte_buffer, expand_ranges, slice_text_batches

GRAM_SCHEMA = "gram long, line_key long, head int, tail int, indexed boolean"

_MAX_RUN_LENGTH = 19
# A piece's hash leaves so many bits of 32 to its place. Longer texts take 64.
_POSITION_BITS = 18
_PIECE_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EditTolerance(NamedTuple):
    """Allow ``edits``, or one for each ``chars_per_edit`` of the longer line if that is more."""

    edits: int
    chars_per_edit: int

    def at(self, lengths: np.ndarray) -> np.ndarray:
        """Give the edits allowed where the longer line has these lengths."""
        return np.maximum(self.edits, lengths // self.chars_per_edit)

    def column(self, length: Column) -> Column:
        """The same as :meth:`at`, for a column."""
        return greatest(lit(self.edits), floor(length / self.chars_per_edit))

    def longest_partner(self, lengths: np.ndarray) -> np.ndarray:
        """Give the greatest length of a line that can be close."""
        return lengths + np.maximum(self.edits, lengths // (self.chars_per_edit - 1))

    def run(self, lengths: np.ndarray) -> np.ndarray:
        """Give a size that all segments of such a line reach. It never falls as lines grow."""
        parts = self.at(lengths) + 1
        with_one_more = parts * self.chars_per_edit // (parts + 1)
        return np.minimum(np.minimum(lengths // parts, with_one_more), _MAX_RUN_LENGTH)


def to_char_bytes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Give one byte for each character of non-empty lines, and the offsets between the lines."""
    content, bounds = to_byte_buffer(lines)
    not_last = np.flatnonzero(content[1:] & 0xC0 == 0x80)
    return np.delete(content, not_last), bounds - np.searchsorted(not_last, bounds)


def _sliding_windows(characters: np.ndarray, kind: str) -> np.ndarray:
    """View the up to sixteen characters from each position on as one item."""
    padded = np.append(characters, np.zeros(16, np.uint8))
    return np.ndarray(len(characters), kind, padded, strides=1)


def _gram_offsets(characters: np.ndarray, run: int, choices: int) -> np.ndarray:
    """Give the offset of each run's gram: that of its least piece, modulo the number of grams."""
    runs = len(characters) - run + 1
    if choices == 1:
        return np.zeros(runs, np.uint8)
    bits = max(_POSITION_BITS, len(characters).bit_length())
    places = np.arange(
        len(characters), dtype=np.uint32 if bits == _POSITION_BITS else np.uint64
    )
    least = _sliding_windows(characters, "<u4") * _PIECE_HASH_MULTIPLIER
    least >>= _POSITION_BITS
    least = least.astype(places.dtype, copy=False)
    least <<= bits
    least |= places
    covered = 1
    pieces = (run - 3) // choices * choices
    while step := min(covered, pieces - covered):
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    offsets = (least[:runs] - places[:runs]).astype(np.uint8)
    return offsets - offsets // choices * choices


def _gram_hashes(characters: np.ndarray, places: np.ndarray, gram: int) -> np.ndarray:
    front, back = (
        _sliding_windows(characters, "V16")[places].view("<u8").reshape(-1, 2).T
    )
    hashes = (front * (_HASH_MULTIPLIER << max(0, 64 - 8 * gram))).byteswap(
        inplace=True
    ) * _HASH_MULTIPLIER
    return hashes + (back << 128 - 8 * gram) if gram > 8 else hashes


def gram_size(run: int) -> int:
    """Give the size of a run's gram. Shorter ones are fewer, but unrelated lines share them."""
    return min(run, max(14, run - 3))


class PositionalGrams(NamedTuple):
    """The grams of lines whose ``characters`` lie in one array, between ``bounds``.

    Attributes:
        places: Where each gram starts, in ascending order.
        hashes: The hash of each gram.
        counts: How many grams each line has.
        indexed: Where the gram of each segment starts.
        offsets: How far that is from the start of the segment.
    """

    characters: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    indexed: np.ndarray
    offsets: np.ndarray


def select_positional_grams(
    lines: pa.Array, tolerance: EditTolerance, run: int
) -> PositionalGrams:
    """Choose the grams of all runs of one size, in lines that are at least that long."""
    characters, bounds = to_char_bytes(lines)
    starts, lengths = bounds[:-1], np.diff(bounds)
    gram = gram_size(run)
    choices = run - gram + 1
    chosen = _gram_offsets(characters, run, choices)

    parts = np.where(tolerance.run(lengths) == run, tolerance.at(lengths) + 1, 0)
    line = np.repeat(np.arange(len(parts)), parts)
    part = expand_ranges(np.zeros_like(parts), parts)
    segments = starts[line] + lengths[line] * part // parts[line]
    offsets = chosen[segments]
    # A run that reaches into the next line chooses nothing.
    chosen[bounds[1:-1, None] - np.arange(1, run)] = choices
    taken = np.zeros(len(characters), bool)
    for offset in range(choices):
        taken[offset : offset + len(chosen)] |= chosen == offset

    places = np.flatnonzero(taken)
    counts = np.diff(np.searchsorted(places, bounds))
    hashes = _gram_hashes(characters, places, gram)
    return PositionalGrams(
        characters, bounds, places, hashes, counts, segments + offsets, offsets
    )


def slice_by_run_size(
    batches: Iterable[pa.RecordBatch], tolerance: EditTolerance, run: int | None = None
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Give slices of lines, once with each size of run that they or their partners use."""
    for some in slice_text_batches(batches, "line"):
        lengths = pc.utf8_length(some["line"]).to_numpy().astype(np.int64)
        least = tolerance.run(lengths)
        most = tolerance.run(tolerance.longest_partner(lengths))
        if run:
            least = most = np.full_like(lengths, run)
        for size in range(least.min(), most.max() + 1):
            if (fits := (least <= size) & (size <= most) & (size <= lengths)).any():
                yield some if fits.all() else some.filter(fits), size


def _build_gram_batch(
    lines: pa.RecordBatch, tolerance: EditTolerance, run: int
) -> pa.RecordBatch:
    _, bounds, places, hashes, counts, indexed, _ = select_positional_grams(
        lines["line"], tolerance, run
    )
    return pa.record_batch(
        {
            "gram": hashes.view(np.int64),
            "line_key": np.repeat(lines["line_key"].to_numpy(), counts),
            "head": (places - np.repeat(bounds[:-1], counts)).astype(np.int32),
            "tail": (np.repeat(bounds[1:], counts) - places).astype(np.int32),
            "indexed": np.isin(places, indexed),
        }
    )


def extract_grams(
    lines: DataFrame, tolerance: EditTolerance, run: int | None = None
) -> DataFrame:
    """Hash the ``gram`` of every run that could open a segment of an equally long or longer line.

    ``head`` counts the characters before it and ``tail`` the others. It is ``indexed`` if it stands
    for a segment of the line itself. With ``run``, runs have that size at every length.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, size in slice_by_run_size(batches, tolerance, run):
            yield _build_gram_batch(some, tolerance, size)

    return lines.select("line_key", "line").mapInArrow(hashed, GRAM_SCHEMA)
