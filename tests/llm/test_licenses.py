"""Test patience diff alignment and license scanning on texts with injected notices."""

import random
import re
from itertools import combinations, pairwise

import pytest

from roomloom.llm import queries
from roomloom.llm.license_templates import TEMPLATES
from roomloom.llm.licenses import scan_licenses
from roomloom.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_multiset,
    get_physical_plan,
    generate_text,
    table,
)


def run_license_scan(spark, texts):
    matches_df = scan_licenses(table(spark, list(enumerate(texts))))
    return [row.matches for row in matches_df.orderBy("doc_id").collect()]


def ascends(pairs):
    return all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_longest_increasing_subsequence_has_maximum_length():
    rng = random.Random(0)
    for size in [*range(9)] * 20:
        pairs = list(enumerate(rng.sample(range(size), size)))
        max_length = max(
            n for n in range(size + 1) if any(map(ascends, combinations(pairs, n)))
        )
        actual = longest_increasing_subsequence(pairs)
        assert (
            len(actual) == max_length and ascends(actual) and set(actual) <= set(pairs)
        )


def test_aligns_repeated_words_between_unique_anchors():
    text = "key 1 a 2 moved b 3 a 4 c".split()
    template = "key a b a c moved".split()
    assert align(text, template, (0, 0)) == [(0, 0), (2, 1), (5, 2), (7, 3), (9, 4)]


def test_alignment_is_common_subsequence():
    rng = random.Random(1)
    for _ in range(2000):
        text, template = (
            rng.choices("abcdefgh", k=rng.randint(1, 15)) for _ in range(2)
        )
        anchor = rng.randrange(len(text)), rng.randrange(len(template))
        text[anchor[0]] = template[anchor[1]]
        pairs = align(text, template, anchor)
        assert (
            anchor in pairs
            and ascends(pairs)
            and all(text[i] == template[j] for i, j in pairs)
        )


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 40)}\n{template.text}\n{generate_text(rng, 40)}"
        for template in TEMPLATES
    ]
    actual = [
        [(match.license, match.coverage) for match in matches]
        for matches in run_license_scan(spark, texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in TEMPLATES]


def test_detects_modified_notices_and_ignores_incidental_mentions(spark):
    bsd = next(
        template.text for template in TEMPLATES if template.license == "BSD-3-Clause"
    )
    # Synthetic notices; the company is fictional.
    expected = {
        bsd.replace("the copyright holder", "Nowhere Ltd").replace("\n", "\n * "): [
            "BSD-3-Clause"
        ],
        "Distributed under the MIT license. ALL RIGHTS RESERVED": [
            "MIT",
            "All-Rights-Reserved",
        ],
        "licensed under the GNU General Public License v3.0": ["GPL-3.0"],
        "All rights reserved. All rights reserved.": ["All-Rights-Reserved"] * 2,
        "licensed under the GNU General Public License, version 7": [],
        "She studied at MIT and reserved all rooms under the Apache flag.": [],
        " ".join(reversed(bsd.split())): [],
    }
    actual = [
        [match.license for match in matches]
        for matches in run_license_scan(spark, expected)
    ]
    assert actual == list(expected.values())


@pytest.mark.parametrize(
    "name", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"]
)
def test_detects_license_with_any_single_word_changed(spark, name):
    words = next(
        template.text for template in TEMPLATES if template.license == name
    ).split()
    # Generate one synthetic variant per word, with that word misspelled.
    texts = [
        " ".join([*words[:i], f"x{w}", *words[i + 1 :]]) for i, w in enumerate(words)
    ]
    assert [
        [match.license for match in matches]
        for matches in run_license_scan(spark, texts)
    ] == [[name]] * len(words)


def test_detects_license_down_to_min_coverage_with_longest_words_removed(spark):
    words = re.findall(r"\w+", TEMPLATES[0].text)
    longest_first = sorted(range(len(words)), key=lambda i: -len(words[i]))
    max_removed = len(words) // 5
    # Synthetic variants with words removed, one on each side of the coverage threshold.
    texts = [
        " ".join(
            word for i, word in enumerate(words) if i not in longest_first[:n_removed]
        )
        for n_removed in (max_removed, max_removed + 1)
    ]
    assert [
        [match.license for match in matches]
        for matches in run_license_scan(spark, texts)
    ] == [["MIT"], []]


def test_detects_license_at_end_of_long_text(spark):
    text = "😀 mit " * 50_000 + "Licensed, since 2020, under CC BY-NC 4.0."
    ((match,),) = run_license_scan(spark, [text])
    assert (match.license, match.category) == ("CC-BY-NC-4.0", "non_commercial")
    assert text[match.start : match.end] == "Licensed, since 2020, under CC BY-NC 4.0"


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []])
def test_edge_case_rows_have_no_license_matches(spark, docs):
    actual = scan_licenses(table(spark, docs))
    assert to_multiset(actual) == to_multiset((doc_id, []) for doc_id, _ in docs)
    assert "Exchange" not in get_physical_plan(actual)


def test_query_is_consistent_with_substring_search(spark, sample_dir):
    phrases = {
        "MIT": "MIT License",
        "GPL-3.0": "License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC",
    }
    texts = dict(
        queries.read_input(spark, sample_dir).select("doc_id", "text").collect()
    )
    for row in queries.license_scan(spark, sample_dir).collect():
        text = texts[row.doc_id]
        assert {name for name in phrases if phrases[name] in text} <= {
            m.license for m in row.matches
        }
        assert (
            row.license is None or "licen" in text.lower() or "reserved" in text.lower()
        )
