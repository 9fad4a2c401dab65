"""Extract the main text of web pages from the variable slots in their host's template.

Fixed template text is treated as boilerplate. The article is located among the remaining slots by
descending the template tree while a single container holds most of the variable text. Slots that
the page marks as menus, ads, comments and so on are excluded explicitly, since their text also
varies.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, sort_array, struct, to_json

from roomloom.llm.batches import slice_text_batches
from roomloom.llm.corpus import digest, text_or_empty
from roomloom.llm.html_outline import Element, Outline, parse_outline
from roomloom.llm.page_templates import (
    Template,
    Token,
    infer_templates,
    url_host,
    first_token_positions,
)
from roomloom.operators.relational import (
    broadcast_if_small,
    join_lookup,
    disable_broadcast,
)

MAX_FULL_TEMPLATE_TOKENS = 250

# Tags, and keywords in classes, ids and ARIA roles, that identify the page chrome around an article.
_LANDMARKS = frozenset(["aside", "footer", "header", "nav"])
_CHROME_TAGS = _LANDMARKS | {"dialog", "form", "menu"}
_HEADER_WORDS = frozenset(
    "banner header masthead menubar navbar toolbar topbar".split()
)
_CHROME_WORDS = _HEADER_WORDS | frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies dialog
    disqus foot footer gdpr hidden menu modal nav navigation newsletter notice pager pagination
    popup promo related replies reply search share sharing side sidebar signup social sponsor
    sponsored subscribe widget""".split()
)
# Names like has-sidebar or tag-social describe an element's contents or topic, not its function.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|no|tag|category)[-_]\S*")
_CONTAINERS = frozenset(
    "article body center div form main section table tbody td tr".split()
)
_LISTS = _CONTAINERS | {"dl", "ol", "ul"}

# Weights for each kind of text when scoring candidate article containers.
_FIXED_WEIGHT = 0.05
_RECORD_WEIGHT = 0.25
_ARTICLE_WEIGHT = 4
_MENU_LINK_DENSITY = 0.8
_MIN_VARYING_RATIO = 0.1


class _Page:
    """A page outline, classified into template text, chrome and variable slots."""

    def __init__(self, outline: Outline, template: Template) -> None:
        self._elements, self._blocks = outline
        self._fixed = template.fixed_text(outline)
        text_chars = Counter()
        link_chars = Counter()
        fixed_chars = Counter()
        for block in self._blocks:
            text_chars[block.element] += len(block.text)
            link_chars[block.element] += block.link_chars
            if block.token in self._fixed:
                fixed_chars[block.element] += len(block.text) - block.link_chars
        self._chars, self._linked = self._with_descendants(
            text_chars
        ), self._with_descendants(link_chars)
        self._holds = {
            tag: self._with_descendants(
                Counter(e for e in self._elements if e.tag == tag)
            )
            for tag in ("article", "h1", "main", "p")
        }
        self._marks: dict[Element | None, frozenset[str]] = {None: frozenset()}
        for element in self._elements:
            self._marks[element] = self._marks[element.parent] | self._own_marks(
                element
            )

        # Average a slot's length on this page with its typical length across all pages, so that
        # short articles are still detected.
        self._varying = Counter()
        self._constant = Counter()
        for element in (element for element in text_chars if not self._marks[element]):
            non_link_chars = text_chars[element] - link_chars[element]
            typical_chars = template.usual_chars.get(element.role, non_link_chars)
            if non_link_chars > fixed_chars[element]:
                self._varying[element] = max(
                    1, (non_link_chars + typical_chars) / 2 - fixed_chars[element]
                )
            self._constant[element] = fixed_chars[element]

    def _with_descendants(self, counts: Counter[Element]) -> Counter[Element]:
        totals = counts.copy()
        for element in reversed(self._elements):
            if element.parent and element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _own_marks(self, element: Element) -> frozenset[str]:
        """Return the element's own chrome markers, or an empty set if it wraps the page content."""
        markers = _CHROME_TAGS & {element.tag}
        if element.names:
            words = re.findall("[a-z0-9]+", _DESCRIPTIVE_NAME.sub("", element.names))
            markers |= _CHROME_WORDS.intersection(words)
        if not markers or element.tag == "body" or self._holds["main"][element]:
            return frozenset()
        root = self._elements[0]
        text_ratio = self._chars[element] / max(1, self._chars[root])
        headline_count = self._holds["h1"][element]
        has_main_headline = (
            headline_count == self._holds["h1"][root] and not markers & _HEADER_WORDS
        )
        has_main_content = (
            text_ratio == 1
            or headline_count
            and (text_ratio > 0.5 or has_main_headline)
        )
        is_wrapper = (
            has_main_content
            and self._holds["p"][element]
            and element.tag not in _LANDMARKS
        )
        return frozenset() if is_wrapper else markers

    def _article(self) -> Element:
        """Find the article by descending while one container dominates and has no sibling prose."""
        scores: Counter[Element | None] = Counter()
        for element in reversed(self._elements):
            scores[element] += (
                self._varying[element] + self._constant[element] * _FIXED_WEIGHT
            )
            if element.count > 1 and element.children and element.tag != "section":
                scores[element] *= _RECORD_WEIGHT
            if element.tag in ("article", "main"):
                scores[element] *= _ARTICLE_WEIGHT
            scores[element.parent] += scores[element]

        container = self._elements[0]
        while container.children and container.tag != "article":
            best_child = max(container.children, key=scores.__getitem__)
            if best_child.tag not in _CONTAINERS or not scores[best_child]:
                break
            has_semantic_tag = (
                self._holds["article"][best_child] or self._holds["main"][best_child]
            )
            has_headline_and_body = (
                self._holds["h1"][best_child] and self._holds["p"][best_child]
            )
            siblings = (
                child for child in container.children if child is not best_child
            )
            has_sibling_prose = any(
                self._is_running_text(sibling) for sibling in siblings
            )
            is_dominant = (
                best_child.count == 1
                and scores[best_child] * 2 > scores[container]
                and not has_sibling_prose
            )
            if not (has_semantic_tag or has_headline_and_body or is_dominant):
                break
            container = best_child
        return container

    def _is_running_text(self, element: Element) -> bool:
        is_plain_leaf = (
            element.tag in ("p", "div") and not element.names and not element.children
        )
        return is_plain_leaf and self._varying[element] > 0

    def _is_menu(self, element: Element) -> bool:
        is_link_dense = (
            self._linked[element] > _MENU_LINK_DENSITY * self._chars[element]
        )
        return is_link_dense and element.tag in _LISTS

    def main_text(self) -> str:
        """Concatenate the text blocks of the article and its headline."""
        article = self._article()
        article_elements = {article}
        for element in self._elements:
            if element.parent in article_elements and not self._is_menu(element):
                article_elements.add(element)
        headlines = [
            e for e in self._elements if e.tag == "h1" and self._marks[e] <= {"header"}
        ]
        article_headlines = article_elements.intersection(headlines)
        content_elements = {
            element for element in article_elements if not self._marks[element]
        }
        content_elements |= article_headlines or {
            element for element in headlines if self._varying[element]
        }

        # If almost no text varies, the pages are duplicates and their shared text is the article.
        varying_chars = sum(self._varying[element] for element in content_elements)
        fixed_chars = sum(self._constant[element] for element in content_elements)
        excluded_tokens = (
            self._fixed
            if varying_chars >= _MIN_VARYING_RATIO * (varying_chars + fixed_chars)
            else ()
        )
        exempt_elements = article_headlines if article.tag == "article" else ()
        return "\n\n".join(
            block.text
            for block in self._blocks
            if block.element in content_elements
            and (block.token not in excluded_tokens or block.element in exempt_elements)
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    get_template = lru_cache(maxsize=256)(Template)
    for batch in slice_text_batches(batches, "html"):
        texts = [
            _Page(parse_outline(html.as_py()), get_template(tokens.as_py())).main_text()
            for html, tokens in zip(batch["html"], batch["tokens"])
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "html"):
        tokens = [
            list(first_token_positions(parse_outline(html.as_py())))
            for html in batch["html"]
        ]
        yield batch.select(["host", "page"]).append_column("tokens", pa.array(tokens))


def _aggregate_tokens(tokens_df: DataFrame, *group_keys: str) -> DataFrame:
    sorted_tokens = sort_array(collect_set(struct(*Token._fields)))
    return tokens_df.groupBy(*group_keys).agg(to_json(sorted_tokens).alias("tokens"))


def _with_templates(
    pages_df: DataFrame, templates_df: DataFrame, max_full_tokens: int
) -> DataFrame:
    """Add each page's template ``tokens``: all for a small template, else only those on the page."""
    large_hosts_df = (
        templates_df.groupBy("host")
        .count()
        .where(col("count") > max_full_tokens)
        .select("host")
    )
    small_templates_df = _aggregate_tokens(
        join_lookup(templates_df, large_hosts_df, ["host"], "left_anti"), "host"
    )
    with_full_df = join_lookup(
        pages_df, broadcast_if_small(small_templates_df), ["host"]
    )
    if large_hosts_df.isEmpty():
        return with_full_df
    large_hosts_df = broadcast_if_small(large_hosts_df)
    pages_df = join_lookup(pages_df, large_hosts_df, ["host"], "left_semi").withColumn(
        "page", digest(col("html"))
    )
    page_tokens_df = pages_df.mapInArrow(
        _extract_page_tokens, "host string, page binary, tokens array<long>"
    )
    page_tokens_df = page_tokens_df.select(
        "host", "page", explode("tokens").alias("token")
    )
    partial_templates_df = _aggregate_tokens(
        join_lookup(page_tokens_df, templates_df, ["host", "token"], "inner"),
        "host",
        "page",
    )
    with_partial_df = join_lookup(
        pages_df, disable_broadcast(partial_templates_df), ["host", "page"]
    ).drop("page")
    return join_lookup(with_full_df, large_hosts_df, ["host"], "left_anti").unionByName(
        with_partial_df
    )


def extract_main_text(
    pages_df: DataFrame,
    templates_df: DataFrame | None = None,
    max_full_tokens: int = MAX_FULL_TEMPLATE_TOKENS,
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. ``templates_df`` is the output of :func:`infer_templates` and may come
    from an earlier crawl; by default it is inferred from ``pages_df``. Templates with at most
    ``max_full_tokens`` tokens are joined to their pages in full, and larger ones are joined per
    token. This threshold does not affect the result.

    If a host is unknown or has too few pages, extraction uses only the page's own text. Null or
    empty pages, and pages without an article, produce an empty string. Duplicate rows and null ids
    are preserved. When containers tie on score, the first is chosen as the article.
    """
    templates_df = infer_templates(pages_df) if templates_df is None else templates_df
    normalized_df = pages_df.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        url_host(),
        text_or_empty("html").alias("html"),
    )
    with_template_df = _with_templates(normalized_df, templates_df, max_full_tokens)
    return with_template_df.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )
