"""Lexical text embeddings using signed feature hashing (Weinberger et al., ICML 2009)."""

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, arrow_udf, lower, split

DIMENSIONS = 64
# Tokens are separated by anything other than Unicode letters and decimal digits.
TOKEN_SEPARATOR = r"[^\p{L}\p{Nd}]+"

# Tokenization uses tens of bytes of memory per byte of text.
_SLICE_BYTES = 1 << 20
# Whitespace and common punctuation, which are never part of a token in any Unicode version.
_CHUNK_BOUNDARY = re.compile(r"[\s\x00-/:-@\[-`{-\x7f\u2010-\u2027\u3001\u3002\uff0c]")


def _embed_batch(texts: pa.Array, dimensions: int) -> pa.StructArray:
    """Embed an Arrow batch in slices of whole rows to limit memory use on large batches."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    splits = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES)) + 1
    slices = (
        texts[start:stop] for start, stop in pairwise([0, *splits.tolist(), len(texts)])
    )
    vectors = pa.concat_arrays(
        [_hash_slice(text_slice, dimensions) for text_slice in slices]
    )
    # The worker outlives its task and would otherwise retain freed Arrow memory while idle.
    pa.default_memory_pool().release_unused()
    return vectors


def _chunk_text(text: str) -> Iterator[str]:
    """Split text at token boundaries into chunks of roughly ``_SLICE_BYTES`` characters."""
    start = 0
    while boundary := _CHUNK_BOUNDARY.search(text, start + _SLICE_BYTES):
        yield text[start : boundary.start()]
        start = boundary.end()
    yield text[start:]


def _token_sums(texts: list[str], dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Count tokens in lowercase texts and sum signs per bucket, hashing each unique token once."""
    text_array = pa.array(texts, pa.large_string())
    token_lists = pc.split_pattern_regex(text_array, TOKEN_SEPARATOR)
    is_token = pc.not_equal(token_lists.flatten(), "")
    row_indices = pc.list_parent_indices(token_lists).filter(is_token).to_numpy()
    tokens = token_lists.flatten().filter(is_token).dictionary_encode()

    vocabulary = tokens.dictionary.cast(pa.large_binary()).to_pylist()
    digests = b"".join(
        hashlib.md5(token, usedforsecurity=False).digest() for token in vocabulary
    )
    hashes = np.frombuffer(digests, dtype=">u4").reshape(-1, 4).astype(np.int64)
    buckets = hashes[:, 0] % dimensions
    signs = 1 - 2 * (hashes[:, 1] >> 28 & 1)

    token_ids = tokens.indices.to_numpy()
    bin_ids = row_indices * dimensions + buckets[token_ids]
    sums = np.bincount(bin_ids, signs[token_ids], len(texts) * dimensions).reshape(
        -1, dimensions
    )
    return np.bincount(row_indices, minlength=len(texts)), sums.astype(
        np.float64, copy=False
    )


def _hash_slice(texts: pa.Array, dimensions: int) -> pa.StructArray:
    """Embed a slice of texts, accumulating the sums for long texts chunk by chunk."""
    chunk_iterators = [_chunk_text((text or "").lower()) for text in texts.to_pylist()]
    counts, sums = _token_sums([next(chunks) for chunks in chunk_iterators], dimensions)
    for row_index, remaining_chunks in enumerate(chunk_iterators):
        for chunk in remaining_chunks:
            (token_count,), (chunk_sums,) = _token_sums([chunk], dimensions)
            counts[row_index] += token_count
            sums[row_index] += chunk_sums
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * dimensions
    return pa.StructArray.from_arrays(
        [
            pa.array(counts, pa.int64()),
            pa.ListArray.from_arrays(offsets, vectors.astype(np.float32).ravel()),
        ],
        ["token_count", "embedding"],
    )


def hash_embedding(text: Column, dimensions: int = DIMENSIONS) -> Column:
    """Return ``struct(token_count, embedding)`` for the full text, without a shuffle.

    Each lowercased token adds +1 or -1 to one bucket. The first eight hexadecimal digits of its
    MD5 digest select the bucket, and an even ninth digit makes the sign positive. The sums are
    L2-normalized; null texts and texts without tokens produce a zero vector.
    """
    if dimensions < 1:
        raise ValueError(f"A vector needs at least one dimension, not {dimensions}")

    @arrow_udf("token_count bigint, embedding array<float>")
    def hash_tokens(texts: pa.Array) -> pa.Array:
        return _embed_batch(texts, dimensions)

    return hash_tokens(text)


def tokens(text: Column) -> Column:
    """Split text into an array of lowercase tokens."""
    return array_remove(split(lower(text), TOKEN_SEPARATOR), "")
