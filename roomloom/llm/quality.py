"""Quality rules: a table of thresholds, compiled into built-in column expressions.

The default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A. The plan is
a scan and a projection with no shuffles or UDFs, and takes O(n log n) time in the text length.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    zip_with,
)

from roomloom.llm.corpus import SPACE, WORD, doc_id, text_or_empty
from roomloom.operators.relational import filter_without_pushdown


class QualityRule(NamedTuple):
    """Inclusive bounds on a count, or on its ratio to the count ``per``."""

    name: str
    count: str
    per: str | None = None
    least: float = 0
    most: float = float("inf")

    def broken(self) -> Column:
        """Return whether a document violates this rule. A ratio with a zero denominator passes."""
        value = try_divide(self.count, self.per) if self.per else col(self.count)
        return coalesce(~value.between(self.least, self.most), lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repetitive", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", least=2, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("exclamations", "n_exclamations", "n_words", most=0.5),
    QualityRule("few_letters", "n_letterless_words", "n_words", most=0.3),
    QualityRule("few_stop_words", "n_stop_words", "n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.7),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *"the be to of and a in that have it for on with as is was are this by from".split(),
    *"le la les de des du un une et en que est dans pour pas par sur au avec".split(),
    *"der die das und den von zu mit sich des auf für ist im dem nicht ein eine als".split(),
    *"el la los las de del que y en un una por con no su para es se".split(),
)


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words in repeated trigrams, given all trigrams in sorted order."""

    def duplicate_positions(trigram: Column, next_trigram: Column) -> Column:
        equal = [trigram[field] == next_trigram[field] for field in ("0", "1", "2")]
        positions = [
            gram["3"] + offset
            for gram in (trigram, next_trigram)
            for offset in range(3)
        ]
        return when(equal[0] & equal[1] & equal[2], array(*positions)).otherwise(
            array()
        )

    duplicates = zip_with(
        trigrams, F.slice(trigrams, 2, size(trigrams)), duplicate_positions
    )
    return size(array_distinct(flatten(duplicates)))


def _apply_quality_rules(
    docs: DataFrame,
    passthrough: Column,
    rules: Sequence[QualityRule],
    stop_words: Sequence[str],
) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    stop_word_forms = sorted(
        {form for w in stop_words for form in (w, w.capitalize(), w.upper())}
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    n_trigrams = greatest(size(words) - 2, lit(0))
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams)
    trigrams = arrays_zip(
        *(F.slice(words, start, n_trigrams) for start in (1, 2, 3)), positions
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("trigrams")),
        "n_lines": size(lines),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_letterless_words": count_matches(
            rf"(?<![^{SPACE}])[^\p{{L}}{SPACE}]++(?![^{SPACE}])"
        ),
        "n_exclamations": count_matches("!"),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matches(r"(?:\.\.\.|…)[ \t\r]*+(?:\n|\z)"),
    }
    failures = array(*(when(rule.broken(), rule.name) for rule in rules)).cast(
        "array<string>"
    )
    return (
        docs.select(passthrough, text_or_empty().alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(WORD), 0))
        .withColumn("lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD)))
        .withColumn("trigrams", sort_array(trigrams))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .drop("text", "words", "lines", "trigrams")
        .withColumn("broken_rules", array_compact(failures))
        .withColumn("kept", size("broken_rules") == 0)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``broken_rules`` and ``kept`` flag.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    lines that duplicate an earlier line. ``n_repeat_words`` counts words in any trigram that
    occurs more than once in the text.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Null text is
    treated as empty, with all counts 0. Bounds are inclusive.
    """
    return _apply_quality_rules(docs, doc_id(), rules, stop_words)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns."""
    evaluated = _apply_quality_rules(docs, struct("*").alias("row"), rules, stop_words)
    return filter_without_pushdown(evaluated, col("kept")).select("row.*")
