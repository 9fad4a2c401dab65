"""Infer each host's page template from equivalence classes of tokens.

See Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", SIGMOD 2003.

A token is an element or a text block, qualified by its role. Its *occurrence vector* holds its
count on each page of the host, and tokens with equal vectors form an equivalence class. Vectors
rarely match by chance, so a frequent class whose tokens are nested and consistently ordered comes
from the template. Vectors are aggregated as hashes, so no task needs all pages of a host.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    lower,
    min_by,
    regexp_extract,
    row_number,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from roomloom.llm.batches import slice_text_batches
from roomloom.llm.corpus import text_or_empty
from roomloom.llm.html_outline import Element, Outline, parse_outline
from roomloom.operators.relational import join_lookup
from roomloom.sources.workspace import ScratchSpace, materialize

MIN_PAGES = 3

# Minimum page count for text to be treated as template text when its role also has variable text.
_MIN_PAGES_TO_SPLIT_SLOT = 8
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]++)"
_OCCURRENCE_SCHEMA = pa.schema(
    {"host": pa.string()}
    | {
        name: pa.int64()
        for name in ("page", "token", "parent", "count", "position", "chars")
    }
    | {"is_text": pa.bool_(), "first": pa.int64(), "last": pa.int64()}
)


class Token(NamedTuple):
    """A token's properties, inferred from all pages of its host.

    Attributes:
        usual_chars: For an element, the mean length of its non-link text.
        is_choice: Whether it is one of a few alternative texts that always fill its element.
        is_fixed: Whether it is template text, provided its class appears in order on the page.
        class_id: Its equivalence class. ``rank`` is its position in the class's typical order,
            from 1 to ``class_size``.
    """

    token: int
    is_choice: bool
    is_fixed: bool
    class_id: int
    class_size: int
    rank: int
    usual_chars: float | None = None


def url_host() -> Column:
    """Return the lowercase host of a page's ``url``, or an empty string if it has none."""
    return regexp_extract(lower(trim(text_or_empty("url"))), _HOST_PATTERN, 1).alias(
        "host"
    )


def _compute_subtree_spans(elements: list[Element]) -> dict[Element, tuple[int, int]]:
    """Map each element to its preorder index and the last index in its subtree."""
    sizes = Counter(elements)
    for element in reversed(elements[1:]):
        sizes[element.parent] += sizes[element]
    spans = {elements[0]: (0, len(elements) - 1)}
    for element in elements:
        last = spans[element][0]
        for child in element.children:
            spans[child] = last + 1, last + sizes[child]
            last += sizes[child]
    return spans


def _iter_occurrences(outline: Outline) -> Iterator[tuple]:
    chars = Counter()
    counts = Counter()
    first_blocks = {}
    for block in outline.blocks:
        non_link_chars = len(block.text) - block.link_chars
        chars[block.element.role] += non_link_chars
        chars[block.token] += non_link_chars
        counts[block.token] += 1
        first_blocks.setdefault(block.token, block)
    spans = _compute_subtree_spans(outline.elements)
    for element in outline.elements:
        role = element.role
        parent = (element.parent or element).role
        yield role, parent, element.count, element.position, chars[role], False, *spans[
            element
        ]
    for element, token, position, *_ in first_blocks.values():
        yield token, element.role, counts[token], position, chars[token], True, *spans[
            element
        ]


def _extract_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in slice_text_batches(batches, "html"):
        rows = []
        for host, html in zip(pages["host"].to_pylist(), pages["html"].to_pylist()):
            page_hash = xxh3_64_intdigest(html) >> 1
            rows += [
                (host, page_hash, *row)
                for row in _iter_occurrences(parse_outline(html))
            ]
        yield pa.record_batch(list(zip(*rows)), _OCCURRENCE_SCHEMA)


def _rank_in_equivalence_classes(tokens: DataFrame) -> DataFrame:
    """Rank tokens within each class, and set ``nests`` if its elements contain all of its text.

    All tokens in a class occur on the same pages, so a class is never larger than one page.
    """
    by_class = Window.partitionBy("host", "pages", "vector")
    is_text = col("is_text")
    max_end = F.max(when(~is_text, col("last")).otherwise(-1)).over(
        by_class.orderBy("first")
    )
    return tokens.withColumn("inside", max_end >= col("first")).withColumns(
        {
            "nests": bool_and("inside").over(by_class),
            "class_id": xxhash64("pages", "vector"),
            "class_size": count("*").over(by_class),
            "rank": row_number().over(by_class.orderBy("position", "token")),
        }
    )


def _classify_template_text(tokens: DataFrame) -> DataFrame:
    """Flag template text based on the other content of its element across all pages."""
    is_text = col("is_text")
    is_nested = col("nests")
    is_singleton = is_text & (col("class_size") == 1)
    filters = {
        "total": ~is_text,
        "written": is_text & is_nested,
        "chosen": is_singleton,
    }
    tokens = tokens.withColumn(
        "role", when(is_text, col("parent")).otherwise(col("token"))
    )
    element_stats = tokens.groupBy("host", "role").agg(
        *(
            F.sum(when(cond, col("chars")).otherwise(0)).alias(n)
            for n, cond in filters.items()
        )
    )
    total_chars, fixed_chars, choice_chars = map(col, filters)
    # A slot whose text is mostly, but not entirely, constant contains duplicates of one article.
    can_split_slot = (fixed_chars * 2 < total_chars) & (
        col("pages") >= _MIN_PAGES_TO_SPLIT_SLOT
    )
    derived_columns = {
        "is_choice": is_singleton & (choice_chars + fixed_chars == total_chars),
        "is_fixed": is_text
        & is_nested
        & ((fixed_chars == total_chars) | can_split_slot),
        "usual_chars": when(~is_text, col("chars") / col("pages")),
    }
    return (
        join_lookup(tokens, element_stats, ["host", "role"])
        .withColumns(derived_columns)
        .where(~is_text | is_nested | col("is_choice"))
        .select("host", *Token._fields)
    )


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return the template tokens that occur on at least ``min_pages`` pages of a ``host``.

    The result has one row per :class:`Token`. Hosts of any size are supported, and pages without
    a host are ignored.
    """
    valid_pages = pages.select(url_host(), text_or_empty("html").alias("html")).where(
        "host != '' AND html != ''"
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        tokens = scratch.table(
            valid_pages.mapInArrow(
                _extract_token_occurrences, from_arrow_schema(_OCCURRENCE_SCHEMA)
            )
            .groupBy("host", "token", "parent", "is_text")
            .agg(
                count("*").alias("pages"),
                F.sum(xxhash64("page", "count").cast("decimal(20,0)")).alias("vector"),
                avg("position").alias("position"),
                F.sum("chars").alias("chars"),
                *(min_by(name, "page").alias(name) for name in ("first", "last")),
            )
            .where(col("pages") >= min_pages)
        )
        return materialize(
            _classify_template_text(scratch.table(_rank_in_equivalence_classes(tokens)))
        )


class Template:
    """A host's template, or its subset on one page. An empty template matches nothing.

    Attributes:
        usual_chars: The mean length of the non-link text in each template element.
    """

    def __init__(self, tokens_json: str | None) -> None:
        tokens = [Token(**record) for record in json.loads(tokens_json or "[]")]
        self._tokens = {t.token: t for t in tokens}
        self.usual_chars = {
            t.token: t.usual_chars for t in tokens if t.usual_chars is not None
        }

    def fixed_text(self, outline: Outline) -> set[int]:
        """Return the page's choice tokens, plus the fixed tokens whose class appears in order."""
        fixed, classes = set(), defaultdict(list)
        positions = first_token_positions(outline)
        for token in filter(None, map(self._tokens.get, positions)):
            classes[token.class_id].append(token)
            if token.is_choice:
                fixed.add(token.token)
        for tokens in classes.values():
            by_rank = {token.rank: positions[token.token] for token in tokens}
            ranked_positions = (
                by_rank.get(rank + 1, -1) for rank in range(tokens[0].class_size)
            )
            if all(a < b for a, b in pairwise(ranked_positions)):
                fixed.update(token.token for token in tokens if token.is_fixed)
        return fixed


def first_token_positions(outline: Outline) -> dict[int, int]:
    """Return the first position of each token on a page."""
    positions = {block.token: block.position for block in reversed(outline.blocks)}
    return positions | {element.role: element.position for element in outline.elements}
