"""Detect license texts and notices in documents using patience alignment against templates.

Wherever a text contains one of a template's anchors, the surrounding words are aligned with the
template. ``coverage`` is the fraction of template words matched by the alignment. The anchors are
the template's k + 1 rarest words, where k is the number of words a match may omit. The scan needs
no shuffle, and a text without anchors costs only one vectorized regex search.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from roomloom.llm.corpus import doc_id, text_or_empty
from roomloom.llm.license_templates import TEMPLATES, LicenseTemplate
from roomloom.llm.patience import align

MIN_COVERAGE = 0.8

# Words are alphanumeric runs. A version is one word, normalized so that v3, 3 and 3.0 are equal.
_WORD = re.compile(r"(?:[vV](?=\d))?(\d+(?:\.0*[1-9]\d*)+|[^\W_]+)(?:(?<=\d)\.0\b)?")
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def _words(text: str) -> list[str]:
    return list(map(str.lower, _WORD.findall(text)))


class _Pattern(NamedTuple):
    template: LicenseTemplate
    words: list[str]
    keys: set[str]
    anchors: list[int]


def _select_anchors(words: list[str], min_coverage: float) -> list[int]:
    """Select positions such that every match includes one, preferring rare words, then long ones."""
    counts, n_words = Counter(words), len(words)
    max_missing = sum(
        n_matched / n_words >= min_coverage for n_matched in range(n_words)
    )
    return sorted(range(n_words), key=lambda i: (counts[words[i]], -len(words[i])))[
        : max_missing + 1
    ]


class _Alignment(NamedTuple):
    """A candidate match. ``misfit`` is missing + inserted - matched words; lower is better."""

    misfit: int
    first: int
    last: int
    coverage: float
    template: LicenseTemplate


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._min_coverage = min_coverage
        self._patterns: list[_Pattern] = []
        self._by_anchor: dict[str, set[int]] = defaultdict(set)
        for template_idx, template in enumerate(templates):
            words = _words(template.text)
            keywords = set(_words(template.keys))
            if not words or not keywords <= set(words):
                raise ValueError(
                    f"The text of {template.license} must have words and all its keys"
                )
            anchors = _select_anchors(words, min_coverage)
            self._patterns.append(_Pattern(template, words, keywords, anchors))
            for anchor in anchors:
                self._by_anchor[words[anchor]].add(template_idx)
        self.any_anchor = "|".join(map(re.escape, self._by_anchor))

    def matches(self, text: str) -> list[dict]:
        """Return the best non-overlapping license matches, ordered best first."""
        words = _words(text)
        vocabulary = set(words)
        anchor_positions = defaultdict(list)
        for position, word in enumerate(words):
            if word in self._by_anchor:
                anchor_positions[word].append(position)
        patterns = (
            self._patterns[i]
            for i in {i for w in anchor_positions for i in self._by_anchor[w]}
        )
        alignments = sorted(
            {
                alignment
                for pattern in patterns
                if self._may_match(pattern, vocabulary)
                for anchor in pattern.anchors
                for position in anchor_positions.get(pattern.words[anchor], ())
                for alignment in self._align_around(words, position, pattern, anchor)
            }
        )
        spans = (
            [word_match.span() for word_match in _WORD.finditer(text)]
            if alignments
            else []
        )
        matched_mask, matches = bytearray(len(words)), []
        for _, first, last, coverage, template in alignments:
            if not any(matched_mask[first : last + 1]):
                matched_mask[first : last + 1] = b"\1" * (last + 1 - first)
                offsets = {"start": spans[first][0], "end": spans[last][1]}
                license_info = {
                    "license": template.license,
                    "category": template.category,
                }
                matches.append({**license_info, "coverage": coverage, **offsets})
        return matches

    def _may_match(self, pattern: _Pattern, vocabulary: set[str]) -> bool:
        if not pattern.keys <= vocabulary:
            return False
        n_present = sum(word in vocabulary for word in pattern.words)
        return n_present / len(pattern.words) >= self._min_coverage

    def _align_around(
        self, words: list[str], position: int, pattern: _Pattern, anchor: int
    ) -> Iterator[_Alignment]:
        template, template_words, keywords, _ = pattern
        # Allow a match to be 50% longer than its template, since names and dates get filled in.
        padding = len(template_words) // 2 + 3
        start = max(0, position - anchor - padding)
        window = words[start : position + len(template_words) - anchor + padding]
        if not self._may_match(pattern, set(window)):
            return
        pairs = align(window, template_words, (position - start, anchor))
        coverage = len(pairs) / len(template_words)
        if coverage >= self._min_coverage and keywords <= {
            template_words[j] for _, j in pairs
        }:
            first = start + pairs[0][0]
            last = start + pairs[-1][0]
            n_missing = len(template_words) - len(pairs)
            n_inserted = last - first + 1 - len(pairs)
            yield _Alignment(
                n_missing + n_inserted - len(pairs), first, last, coverage, template
            )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id`` and the license ``matches`` in its full text, best first.

    Each match has a ``license``, ``category``, ``coverage`` and the character offsets ``start`` and
    ``end`` (exclusive). When matches overlap, only the best is kept, with ties broken by earliest
    position and then by license identifier. Rows are scanned independently, so duplicate rows and
    null ids are preserved. A null or empty text has no matches.
    """
    scanner = _LicenseScanner(templates, min_coverage)

    @arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
    def match_licenses(texts: pa.Array) -> pa.Array:
        has_anchor = pc.match_substring_regex(
            texts, scanner.any_anchor, ignore_case=True
        ).to_pylist()
        results = [
            scanner.matches(text.as_py()) if hit else []
            for text, hit in zip(texts, has_anchor)
        ]
        return pa.array(results, pa.list_(_MATCH_TYPE))

    return docs.select(doc_id(), match_licenses(text_or_empty()).alias("matches"))
