"""Tokenize text on executors using a Hugging Face ``tokenizers`` definition file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roomloom.llm.batches import (
    sizes_to_offsets,
    to_byte_buffer,
    expand_ranges,
    strings_from_buffer,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# An encoder clears its word cache once the cache exceeds this size.
_MEMORY_BYTES = 48 << 20


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether a word's token ids are guaranteed to be independent of its context."""
    if tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer_config["type"] == "ByteLevel"
        and pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            delimiter in token.content
            for token in added_tokens
            for delimiter in " \n.,"
        )
    )


class Encoder:
    """Encoder that matches the ``tokenizers`` output for full texts, adding no special tokens.

    Byte-level BPE never merges across word boundaries, so for those tokenizers texts are split
    into words and each distinct word is encoded once and cached. Other tokenizers encode full
    texts. Truncation and padding are disabled regardless of the tokenizer file. A special token
    that appears literally in the text maps to its own id, matching the library default.
    """

    def __init__(self, definition: str) -> None:
        # Spark allocates one core per task, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(self._tokenizer)
        self._forget()

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode n non-null texts into a flat array of token ids and n + 1 boundary offsets."""
        if not self._by_word:
            encoded = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, np.uint32) for encoding in encoded]
            return np.concatenate(ids), sizes_to_offsets(
                np.array([len(tokens) for tokens in ids])
            )
        content, text_bounds = to_byte_buffer(texts)
        word_bounds = self._word_bounds(content, text_bounds)
        words = strings_from_buffer(content, word_bounds).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        token_counts = self._sizes[cache_indices]
        ids = self._ids[
            expand_ranges(sizes_to_offsets(self._sizes)[cache_indices], token_counts)
        ]
        return (
            ids,
            sizes_to_offsets(token_counts)[np.searchsorted(word_bounds, text_bounds)],
        )

    @staticmethod
    def _word_bounds(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return text boundaries, plus offsets where ASCII context guarantees a tokenizer split.

        Splits occur before the first or last space in a whitespace run, after a single newline,
        and between a letter and a following period or comma.
        """
        is_visible = (content > 0x20) & (content < 0x7F)
        is_letter = ((content | 0x20) >= ord("a")) & ((content | 0x20) <= ord("z"))
        is_split = np.zeros(len(content) + 1, bool)
        is_split[1:-2] = (content[1:-1] == ord(" ")) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_split[text_bounds[text_bounds > 0] - 1] = False
        is_split[2:-1] |= (
            (content[1:-1] == ord("\n")) & is_visible[:-2] & is_visible[2:]
        )
        is_split[1:-1] |= is_letter[:-1] & (
            (content[1:] == ord(".")) | (content[1:] == ord(","))
        )
        is_split[text_bounds] = True
        return np.flatnonzero(is_split)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._sizes = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words, encoding and caching any misses."""
        if self._words.nbytes + self._sizes.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.take(cache_misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        sizes, ids = [self._sizes], [self._ids]
        for start in range(0, len(words), 1024):
            batch = words.slice(start, 1024).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
            ids.append(np.array(encoding.ids, np.uint32))
        self._words = pa.concat_arrays([self._words, words])
        self._sizes, self._ids = np.concatenate(sizes), np.concatenate(ids)


class SharedEncoder:
    """A tokenizer file broadcast to executors. Defaults to the byte-level BPE in $TOKENIZER_DIR."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_text("utf-8")}
        )

    def get(self) -> Encoder:
        """Return the worker's encoder, stored on the broadcast so later tasks reuse its cache."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]
