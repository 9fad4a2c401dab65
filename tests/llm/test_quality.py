"""Test quality rules against reference counts and labelled documents, and check the query plan."""

import random
import re
from collections import Counter

from roomloom.llm import queries
from roomloom.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_multiset,
    get_physical_plan,
    generate_text,
    table,
    split_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    alphabet = ["a", "b", "A", "😀", "#", "<", " ", " ", " ", "\n", "\r", "\t", " "]
    docs = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(60)))) for n in range(400)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        (1000, "a a a a"),
        (1001, generate_text(rng, 150_000, 300)),
    ]
    assert to_multiset(
        evaluate_quality(table(spark, docs)).select(COUNT_COLUMNS)
    ) == to_multiset(reference_counts(*d) for d in docs)


def test_each_rule_rejects_only_the_document_that_violates_it(spark):
    words = generate_text(random.Random(1), 60).split()
    lines = [" ".join(words[i : i + 12]) for i in range(0, 60, 12)]
    # Synthetic documents, keyed by the one rule each violates. The empty key is the valid case.
    texts_by_rule = {
        "": " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words * 2),
        "word_length": " ".join(word * 4 if word[0] == "w" else word for word in words),
        "symbols": " ".join(words) + "#######",
        "exclamations": " ".join(words) + "!" * 31,
        "few_letters": " ".join([*words, *map(str, range(30))]),
        "few_stop_words": " ".join(f"w{n}" for n in range(60)),
        "repeated_lines": " ".join(words) + "\nmenu" * 9,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    quality_df = evaluate_quality(
        table(spark, list(enumerate(texts_by_rule.values())))
    ).orderBy("doc_id")
    actual = [(",".join(row.broken_rules), row.kept) for row in quality_df.collect()]
    assert actual == [(name, not name) for name in texts_by_rule]


def test_filter_preserves_valid_rows_without_shuffle_or_python_udf(spark):
    docs_df = table(spark, EDGE_CASE_DOCS)
    filtered_df = drop_low_quality(
        docs_df, [QualityRule("five_words", "n_words", least=5, most=5)]
    )
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df) == to_multiset(
        row for row in docs_df.collect() if len(split_words(row.text)) == 5
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(filtered_df))
    assert drop_low_quality(table(spark, [])).isEmpty()
