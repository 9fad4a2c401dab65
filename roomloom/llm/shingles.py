"""Vectorized word shingling, with shingles represented as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from roomloom.llm.batches import (
    sizes_to_offsets,
    to_byte_buffer,
    expand_ranges,
    strings_from_buffer,
)

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all texts and the n + 1 offsets that delimit the texts."""
    content, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
    in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    is_start = np.concatenate([[True], ~in_word])
    is_start[text_offsets] = True
    is_start = is_start[:-1] & in_word
    word_bytes = content[in_word]
    word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    words = (
        strings_from_buffer(word_bytes, word_offsets)
        .view(pa.large_binary())
        .dictionary_encode()
    )
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return hashes[words.indices.to_numpy()], np.searchsorted(
        np.flatnonzero(is_start), text_offsets
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and the n + 1 offsets that delimit the texts.

    Texts must be non-null. Words are split on ASCII whitespace, with A to Z lowercased. A text with
    fewer than ``width`` words yields one shingle of all its words, or none if it has no words.
    """
    word_hashes, word_offsets = _hash_words(texts)
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = expand_ranges(word_offsets[:-1], counts)
    lengths = np.repeat(np.minimum(n_words, width), counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        shingles ^= word_hashes.take(starts + step, mode="clip") * (step < lengths)
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_distinct = np.ones(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[offsets] = True
    return shingles[is_distinct[:-1]], sizes_to_offsets(is_distinct)[offsets]
