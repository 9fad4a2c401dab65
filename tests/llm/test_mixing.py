"""Test that source mixing meets its targets, both overall and throughout the schedule."""

import random
from collections import Counter

import pytest

from roomloom.llm.mixing import assign_cyclic_weights, mix_sources, resample
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_multiset,
    generate_text,
    table,
    split_words,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus():
    rng = random.Random(0)
    sources = rng.choices(["B", "a", "é", "😀", None], [50, 20, 1, 20, 9], k=300)
    docs = [
        (n, generate_text(rng, rng.randrange(60)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *docs,
        *((*doc, "a") for doc in EDGE_CASE_DOCS),
        (900, generate_text(rng, 9000), "B"),
        (901, "", "z"),
    ]


def reference_mix_targets(sizes, weights):
    targets, uncapped = {}, dict(weights)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        if not (
            capped := [
                source
                for source in uncapped
                if uncapped[source] * scale > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in capped
        }


def test_mix_meets_source_targets_evenly_and_deterministically(spark):
    docs_df = table(spark, make_corpus(), DOCS_SCHEMA)
    sizes = Counter()
    for _, text, source in make_corpus():
        sizes[source] += len(split_words(text))
    weights_df = assign_cyclic_weights(docs_df)
    assert dict(weights_df.collect()) == {
        "B": 1,
        "a": 2,
        "z": 3,
        "é": 1,
        "😀": 2,
        None: 3,
    }
    targets = reference_mix_targets(sizes, dict(weights_df.collect()))
    assert targets["é"] == 3 * sizes["é"] and targets["B"] < sizes["B"]

    mix = mix_sources(docs_df, weights_df, block_words=16)
    rows = mix.documents.collect()
    sampled_words = Counter()
    expected_doc_sizes = to_multiset(
        (doc_id, len(split_words(text))) for doc_id, text, _ in make_corpus()
    )
    assert to_multiset((row.doc_id, row.size) for row in rows) == expected_doc_sizes
    for row in rows:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )

    scheduled_words = Counter()
    block_sizes = Counter()
    for chunk in mix.pieces.orderBy("slot", "place").collect():
        assert chunk.place == block_sizes[chunk.slot]
        block_sizes[chunk.slot] += chunk.n_words
        scheduled_words[chunk.source] += chunk.n_words
        expected_words = scheduled_words.total() * targets[chunk.source] / sizes.total()
        assert abs(scheduled_words[chunk.source] - expected_words) < 5 * 16
    assert scheduled_words == sampled_words
    assert sum(n_words != 16 for n_words in block_sizes.values()) <= len(sizes)

    repartitioned_mix = mix_sources(docs_df.repartition(5), weights_df, block_words=16)
    assert to_multiset(repartitioned_mix.documents) == to_multiset(
        rows
    ) and to_multiset(repartitioned_mix.pieces) == to_multiset(mix.pieces)


def test_resample_upsamples_and_downsamples_whole_rows(spark):
    rows = [(n, "four words are here", "large") for n in range(18)]
    rows += [(None, "four words are here", None)] * 2 + [
        (50, "", "large"),
        (51, None, "other"),
    ]
    docs_df = table(spark, rows, DOCS_SCHEMA)
    weights_df = spark.createDataFrame(
        [("large", 1.0), ("large", 2.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    resampled_df = resample(docs_df, weights_df)
    assert resampled_df.columns == docs_df.columns
    assert Counter(row.source for row in resampled_df.collect()) == {
        "large": 15,
        None: 5,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_mix_handles_empty_or_null_input(spark, rows):
    docs_df = table(spark, rows, DOCS_SCHEMA)
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df))
    assert [(row.target, row.taken) for row in mix.documents.collect()] == [
        (0, 0)
    ] * len(rows)
    assert mix.pieces.isEmpty()
