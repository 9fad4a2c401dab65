"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from roomloom.llm import jaccard_join, queries
from roomloom.llm.divide_skip import InvertedLists
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    ascii_lower,
    to_multiset,
    generate_text,
    table,
    split_words,
)


def make_shingles(text):
    words = split_words(ascii_lower(text))
    return {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def reference_similar_pairs(docs):
    shingle_sets = [make_shingles(text) for _, text in docs]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (
            len(a) + len(b) - overlap
        ):
            yield i, j, overlap


def components(docs):
    labels = list(range(len(docs)))
    for i, j, _ in reference_similar_pairs(docs):
        if (old_label := labels[i]) != (new_label := labels[j]):
            labels = [new_label if label == old_label else label for label in labels]
    for (doc_id, text), doc_label in zip(docs, labels):
        ids = [
            member_id
            for (member_id, _), label in zip(docs, labels)
            if label == doc_label
        ]
        component_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        yield doc_id, len(make_shingles(text)), component_id, len(ids)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"x{rng.randrange(3)}"
        ] * rng.randrange(3)
    return " ".join(words)


def make_corpus():
    """Generate clusters of randomly edited copies, many close to the similarity threshold."""
    rng, texts = random.Random(0), []
    shared_prefix = generate_text(rng, 30)
    for _ in range(6):
        variants = [f"{shared_prefix} {generate_text(rng, rng.randint(0, 60))}"]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += variants
    long_text = generate_text(rng, 20_000)
    boundary_words = generate_text(rng, 15).split()
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        "Few WORDS",
        "few\twords",
        "few",
        "É",
        "é",
    ]
    texts += [
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[:14]),
        " ".join(boundary_words[3:]),
    ]
    return [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_DOCS]


def test_divide_skip_finds_exactly_the_sets_meeting_min_overlap():
    rng = random.Random(1)
    for _ in range(300):
        universe = range(rng.choice([5, 40, 300]))
        query, *sets = (
            set(rng.choices(universe, k=rng.randint(1, 400))) for _ in range(20)
        )
        min_overlap, mask = rng.randint(1, len(query)), np.array(
            [rng.random() < 0.8 for _ in sets]
        )
        index = InvertedLists([np.array(sorted(tokens), np.uint64) for tokens in sets])
        actual = index.search(np.array(sorted(query), np.uint64), min_overlap, mask)
        overlaps = enumerate(len(tokens & query) for tokens in sets)
        assert list(actual) == [
            (i, size) for i, size in overlaps if size >= min_overlap and mask[i]
        ]


@pytest.mark.parametrize("chunk_shingles", [900, jaccard_join.CHUNK_SHINGLES])
def test_groups_match_brute_force(spark, configure, chunk_shingles):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    docs = table(spark, make_corpus())
    actual = jaccard_join.find_near_duplicate_groups(
        docs, chunk_shingles=chunk_shingles
    )
    assert to_multiset(actual) == to_multiset(components(make_corpus()))


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    docs = [doc for doc in make_corpus() if doc not in EDGE_CASE_DOCS]
    min_id_by_text = {text: doc_id for doc_id, text in sorted(docs, reverse=True)}
    distinct = sorted((doc_id, text) for text, doc_id in min_id_by_text.items())
    pairs, membership = jaccard_join.find_similar_pairs(
        table(spark, docs), chunk_shingles=2000
    )
    expected = [
        (distinct[i][0], distinct[j][0], overlap)
        for i, j, overlap in reference_similar_pairs(distinct)
    ]
    assert to_multiset(pairs.drop("jaccard")) == to_multiset(expected)
    assert to_multiset(membership) == to_multiset(
        (doc_id, min_id_by_text[text]) for doc_id, text in docs
    )


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    row_counts = []
    original_search = jaccard_join._SimilaritySearch._search

    def count_and_search(self, tiled, spanning):
        row_counts.append(tiled.count())
        return original_search(self, tiled, spanning)

    monkeypatch.setattr(jaccard_join._SimilaritySearch, "_search", count_and_search)
    text = generate_text(random.Random(2), 200)
    # The excerpts have the least unique content, so they become cell leaders but match nothing.
    excerpts = [(-1, " ".join(text.split()[:110])), (-2, " ".join(text.split()[90:]))]
    docs = table(spark, [*excerpts, *((n, f"{text} copy {n}") for n in range(3000))])
    actual = jaccard_join.find_near_duplicate_groups(docs, chunk_shingles=50_000)
    assert Counter(row.component_id for row in actual.collect()) == {
        0: 3000,
        -1: 1,
        -2: 1,
    }
    assert sum(row_counts) < 7 * 3000


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(random.Random(3), 100)
    docs = table(spark, [(None, text), (8, text), (7, f"{text} more"), *EDGE_CASE_DOCS])
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == Counter(
        {(7, f"{text} more"), *EDGE_CASE_DOCS}
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, docs):
    assert to_multiset(
        jaccard_join.find_near_duplicate_groups(table(spark, docs))
    ) == to_multiset(components(docs))


def test_query_matches_brute_force(spark, sample_dir):
    docs = queries.read_input(spark, sample_dir).select("doc_id", "text").collect()
    assert to_multiset(queries.jaccard_components(spark, sample_dir)) == to_multiset(
        components(docs)
    )
