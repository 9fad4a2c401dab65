"""Test the positional index and decontamination against brute-force references."""

import random
import re

import pytest

from roomloom import settings
from roomloom.llm import queries
from roomloom.llm.decontamination import drop_contaminated, find_contamination
from roomloom.llm.positional_index import build_index, open_index, proximity_matches
from roomloom.sources.workspace import ScratchSpace
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    ascii_lower,
    to_multiset,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(doc_id, text, items):
    words = extract_terms(text)
    hit_positions = set()
    hit_item_ids = set()
    for item_id, item_text in items:
        terms = extract_terms(item_text)
        width = min(13, len(terms))
        ngrams = {
            tuple(terms[i : i + width]) for i in range(len(terms) - width + 1) if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                hit_item_ids.add(item_id)
    sorted_ids = sorted(map(str, hit_item_ids - {None}))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_contamination_matches_brute_force(spark, configure, broadcast_bytes):
    configure({settings.MAX_BROADCAST_BYTES: broadcast_bytes})
    rng = random.Random(0)
    items = [(n, generate_text(rng, rng.randint(13, 30), 4)) for n in range(8, 14)]
    items += [
        (1, "Comes, TWICE!"),
        (2, "ÄÖ ß"),
        (3, "äö"),
        (4, "end"),
        (5, None),
        (6, "?!"),
    ]
    items += [(None, "without an id"), (1, "two texts"), (7, items[0][1]), items[0]]
    docs = [*EDGE_CASE_DOCS, (500, f"{generate_text(rng, 30_000)} {items[1][1]}")]
    for n in range(80):
        quoted_words = rng.choice(items[:6])[1].split()[rng.randrange(4) :][
            : rng.randint(11, 20)
        ]
        quote = rng.choice([" ", "-\n", ", "]).join(quoted_words).upper()
        docs.append(
            (
                n,
                f"{generate_text(rng, rng.randrange(200), 4)} {quote} {generate_text(rng, n * 4, 4)}",
            )
        )

    actual = find_contamination(table(spark, docs), table(spark, items, ITEMS_SCHEMA))
    expected = [reference_contamination(*doc, items) for doc in docs]
    assert to_multiset(actual) == to_multiset(expected)
    assert {(row[2] > 0, row[4]) for row in expected} == {(0, 0), (1, 0), (1, 1)}


def test_drops_docs_at_five_percent_threshold_using_persisted_index(spark, tmp_path):
    rng = random.Random(1)
    item = generate_text(rng, 13)
    docs = table(
        spark,
        [(n, f"{item} {generate_text(rng, n - 13)}") for n in (260, 261)]
        + EDGE_CASE_DOCS,
    )
    build_index(docs, str(tmp_path / "index"))
    index = open_index(docs, str(tmp_path / "index"))
    clean_df = drop_contaminated(
        docs, table(spark, [(1, item)], ITEMS_SCHEMA), index=index
    )
    assert to_multiset(clean_df) == to_multiset(
        row for row in docs.collect() if row.doc_id != 260
    )


def test_empty_tables(spark):
    assert find_contamination(
        table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    actual = find_contamination(
        table(spark, [(1, "a")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert actual.collect() == [(1, 1, 0, [], False)]


def test_proximity_search_matches_brute_force(spark):
    rng, span = random.Random(2), 5
    docs = [(n, " ".join(rng.choices("abcdefg", range(1, 8), k=60))) for n in range(20)]
    query_rows = [
        (1, ["a", "g"]),
        (2, ["c", "b", "a", "b"]),
        (3, ["a"]),
        (4, ["a", "z"]),
        (5, []),
    ]
    expected = []
    for query_id, query in query_rows:
        for doc_id, text in docs:
            words = text.split()
            for start in (
                position for position, word in enumerate(words) if word in query
            ):
                ends = range(start + 1, start + span + 1)
                if match_ends := [
                    end for end in ends if set(query) <= set(words[start:end])
                ]:
                    expected.append((query_id, doc_id, start, match_ends[0]))

    queries_df = spark.createDataFrame(query_rows, "query_id int, terms array<string>")
    with ScratchSpace(spark) as scratch:
        index = build_index(table(spark, [*docs, docs[0]]), scratch.folder())
        assert to_multiset(
            proximity_matches(index, queries_df, scratch, span).drop("doc_key")
        ) == to_multiset(expected)
