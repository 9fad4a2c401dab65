"""Test encoding, token shards and token counts against the tokenizers library on unsplit texts."""

import math
import os
import random
import zlib
from collections import Counter
from io import BytesIO
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomloom.llm import queries, token_counts, tokenizing
from roomloom.llm.elias_fano import EliasFano
from roomloom.llm.token_shards import Shard, read_token_shards, write_token_shards
from tests.llm.corpora import EDGE_CASE_DOCS, to_multiset, generate_text, table


def tokenizer_file(name=tokenizing.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=tokenizing.DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [tokenizing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 100_000)
    rng = random.Random(0)
    encoder = tokenizing.Encoder(tokenizer_file(name).read_text())
    fragments = [
        *"    \n\n\t\r\x1c\x85  é😀7.,'\x00",
        "the",
        "'s",
        "Zu",
        "<|endoftext|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)
        ]
        ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == reference_token_ids(
            texts, name
        )


@hypothesis_settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)),
    st.integers(1, 400),
    st.data(),
)
def test_elias_fano_selects_any_range(values, copies, data):
    values = sorted(values * copies)
    encoded = EliasFano.read(
        BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    bits_per_value = len(EliasFano.encode(offsets).to_bytes()) * 8 / len(offsets)
    assert bits_per_value < math.log2(offsets[-1] / len(offsets)) + 2.2
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_shards_return_every_document_in_order(spark, configure, tmp_path, end_id):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    shard_dir = str(tmp_path / "some shards")
    docs = [
        (n, generate_text(rng, rng.randrange(40)))
        for n in rng.sample(range(10**6), 200)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        (2**63 - 1, generate_text(rng, 50_000)),
        (-(2**63), "# # #"),
    ]
    manifest_df = write_token_shards(
        table(spark, docs), shard_dir, end_id, shard_tokens=1000
    )
    assert manifest_df.count() > 8

    rows = read_token_shards(spark, shard_dir).orderBy("start").collect()
    expected = [
        (n, [*ids, end_id])
        for (n, _), ids in zip(docs, reference_token_ids(t for _, t in docs))
    ]
    assert to_multiset(
        (r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows
    ) == to_multiset(expected)
    assert [r.doc_id for r in rows] == [
        *sorted(n for n, _ in docs if n is not None),
        None,
        None,
    ]
    assert [r.start for r in rows] == [0, *accumulate(r.n_tokens for r in rows[:-1])]

    first_shard = Shard(
        f"file:{shard_dir}/{manifest_df.orderBy('start').first().shard}"
    )
    assert first_shard.ids(4, 5).astype("<u4").tobytes() == rows[4].ids
    with pytest.raises(FileExistsError):
        write_token_shards(table(spark, docs), shard_dir, end_id)


def test_checksums_match_written_token_ids(spark):
    (ids,) = reference_token_ids(["some text"])
    checksum = zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
    result_df = queries.encode_and_verify(table(spark, [(9, "some text"), (3, None)]))
    assert to_multiset(result_df) == to_multiset(
        [(3, 0, 1, zlib.crc32(b"\2\0\0\0")), (9, 1, len(ids) + 1, checksum)]
    )
    assert queries.encode_and_verify(table(spark, [])).isEmpty()


def test_histogram_statistics_match_raw_lengths(spark):
    rng = random.Random(2)
    docs = [(n, generate_text(rng, rng.randrange(30))) for n in range(89)]
    docs += [*EDGE_CASE_DOCS, (100, generate_text(rng, 50_000))]
    lengths = sorted(map(len, reference_token_ids(text for _, text in docs)))
    histogram_df = token_counts.length_histogram(table(spark, docs))

    rows = histogram_df.collect()
    assert {row.n_tokens: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        assert (row.total_docs, row.total_tokens) == (100, sum(lengths))
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.quantile == sum(length <= row.n_tokens for length in lengths) / 100

    quantiles_df = token_counts.length_quantiles(histogram_df, [0, 0.07, 0.555, 1])
    expected = {0: lengths[0], 0.07: lengths[6], 0.555: lengths[55], 1: lengths[99]}
    assert dict(quantiles_df.collect()) == expected
    limits = [0, 5, 2048, 10**10]
    assert to_multiset(
        token_counts.truncated_totals(histogram_df, limits)
    ) == to_multiset(
        (limit, sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths))
        for limit in limits
    )
    assert token_counts.length_histogram(table(spark, [])).isEmpty()
