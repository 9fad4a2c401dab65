"""Extract the title and plain text from HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    trim,
)

# The five XML entities. The ampersand comes last to avoid double decoding.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def _element_pattern(tag: str, content_pattern: str = ".*?") -> str:
    return rf"<{tag}(?:\s[^>]*+)?>{content_pattern}</{tag}\s*+>"


def _unclosed_element_pattern(tag: str) -> str:
    """Build a regex that matches from an opening tag to the end of the input.

    If one element is unclosed, so are all later ones with that tag. Using this as the last
    alternative in a pattern ends the search there and keeps matching linear.
    """
    return rf"<{tag}[\s>].*"


def _delete_elements(html: Column, tag: str) -> Column:
    return regexp_replace(
        html, f"(?is){_element_pattern(tag)}|({_unclosed_element_pattern(tag)})", "$1"
    )


def _replace_tags_with_space(html: Column) -> Column:
    """Replace tags with a space, skipping text after the last ``>``, where no tag can close."""
    suffix = substring_index(html, ">", -1)
    prefix = left(html, length(html) - length(suffix))
    return concat(regexp_replace(prefix, "<[^>]*+>", " "), suffix)


def _decode_entities(text: Column) -> Column:
    for entity, character in ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive ASCII whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"\s{2,}|[^\S ]", " "))


def strip_hidden(html: Column) -> Column:
    """Remove scripts and styles, then comments. All three may contain text that looks like tags."""
    script_style_pattern = f"(?is){_element_pattern('script')}|{_element_pattern('style')}|({_unclosed_element_pattern('(?:script|style)')})"
    prefix = regexp_replace(html, script_style_pattern, "")
    suffix = substr(
        regexp_replace(html, script_style_pattern, "$1"), length(prefix) + 1
    )
    # The suffix starts with an unclosed script or style, so only the other type can be closed.
    script_pattern = rf"(?is)(\A<script.*)|{_element_pattern('script')}|({_unclosed_element_pattern('script')})"
    suffix = regexp_replace(_delete_elements(suffix, "style"), script_pattern, "$1$2")
    return regexp_replace(concat(prefix, suffix), "(?s)<!--.*?-->|(<!--.*)", "$1")


def extract_title(visible_html: Column) -> Column:
    """Extract the first title from the output of :func:`strip_hidden`; null if missing or empty."""
    pattern = f"(?is){_element_pattern('title', '(.*?)')}|{_unclosed_element_pattern('title')}"
    title = regexp_extract(visible_html, pattern, 1)
    return nullif(collapse_whitespace(_decode_entities(title)), lit(""))


def strip_head(visible_html: Column) -> Column:
    """Remove ``<head>`` elements from the output of :func:`strip_hidden`."""
    return _delete_elements(visible_html, "head")


def extract_body_text(body_html: Column) -> Column:
    """Extract plain text from the output of :func:`strip_head`."""
    return collapse_whitespace(_decode_entities(_replace_tags_with_space(body_html)))
