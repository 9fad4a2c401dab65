"""Helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa

# Vectorized operations use tens of bytes of memory per byte of text.
SLICE_BYTES = 4 << 20


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert a stream of small rows to Arrow record batches."""
    return (
        pa.RecordBatch.from_pylist(list(batch), schema)
        for batch in batched(rows, 10_000)
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte array view of non-null strings or binaries, with their n + 1 offsets."""
    _, offset_buf, data_buf = texts.buffers()
    dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buf, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a string array view of UTF-8 bytes, delimited by consecutive offsets."""
    offset_buf = pa.py_buffer(offsets.astype(np.int64, copy=False))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offset_buf, pa.py_buffer(data)
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``SLICE_BYTES`` of text."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = to_byte_buffer(batch[column])
            slice_starts = np.unique(offsets[:-1] // SLICE_BYTES, return_index=True)[1]
            for start, stop in pairwise([*slice_starts.tolist(), batch.num_rows]):
                yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of n consecutive ranges to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand ranges into a flat array of indices, in input order."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch],
    key_columns: Sequence[str],
    value_columns: Sequence[str],
) -> Iterator[list[tuple]]:
    """Yield the ``value_columns`` of each group of consecutive rows with equal ``key_columns``.

    The caller must limit group sizes. For many small groups, this is much cheaper than building
    one Arrow table per group.
    """
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[name].to_pylist() for name in (*key_columns, *value_columns))
        )
    )
    for _, group in groupby(rows, lambda row: row[: len(key_columns)]):
        yield [row[len(key_columns) :] for row in group]
    # The worker outlives its last task and would otherwise retain freed Arrow memory while idle.
    pa.default_memory_pool().release_unused()
