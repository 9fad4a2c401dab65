"""Parse HTML into an outline of block elements and their text, in linear time.

An element is identified by its *role*: a hash of its path of tags, classes and ids from the root,
plus its position if it has no class or id. Roles are stable across pages that share a template.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

ROOT = 0

# Tags that delimit text blocks, and tags whose content is excluded from the page text.
_BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Without a class or id, these differ from their siblings only by position.
_POSITIONAL_TAGS = frozenset(["div", "table", "td", "tr", "ul"])
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d++\b")
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


@dataclass(eq=False, slots=True)
class Element:
    """All occurrences of one role on a page. ``names`` holds its classes, id and ARIA role."""

    role: int
    parent: "Element | None"
    tag: str
    names: str
    position: int
    count: int = 0
    children: list["Element"] = field(default_factory=list)


class Block(NamedTuple):
    """A contiguous block of text. ``token`` is a hash of the text and its element's role."""

    element: Element
    token: int
    position: int
    text: str
    link_chars: int


class Outline(NamedTuple):
    """A page's elements, parents before children, and its text blocks in document order."""

    elements: list[Element]
    blocks: list[Block]


def _hash_token(role: int, label: str) -> int:
    return xxh3_64_intdigest(label.encode(errors="replace"), role) >> 1


def _extract_names(attributes: str) -> str:
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = [values.get(name, "") for name in ("class", "id", "role")]
    if "hidden" in values or _INVISIBLE.search(values.get("style", "")):
        names.append("hidden")
    return " ".join(_SERIAL_NUMBER.sub("", " ".join(names)).split())


class _OutlineBuilder:
    def __init__(self) -> None:
        self.elements = {ROOT: Element(ROOT, None, "html", "", 0, 1)}
        self.blocks: list[Block] = []
        self._open: list[tuple[Element, dict[str, int]]] = [(self.elements[ROOT], {})]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False
        self._hidden_by: str | None = None

    def text(self, fragment: str) -> None:
        if self._hidden_by:
            return
        if "&" in fragment:
            fragment = html.unescape(_LONG_REFERENCE.sub(r"&#\1", fragment))
        self._pieces.append(fragment)
        self._after_break &= fragment.isspace()
        if self._in_link:
            self._link_chars += len(fragment.strip()) + 1

    def start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCKS:
            self.end_block()
            while (
                current_tag := self._open[-1][0].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
            self._enter(tag, _extract_names(attributes) if attributes else "")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            attributes
            and tag not in _VOID_TAGS
            and "hidden" in _extract_names(attributes).split()
        ):
            self._hidden_by = self._hidden_by or tag

    def end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
            while self._open_tags[tag] and self._close_innermost() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == self._hidden_by:
            self._hidden_by = None

    def end_block(self) -> None:
        self._hidden_by, self._after_break = None, False
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1][0]
            token = _hash_token(element.role, f">{text}")
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(element, token, self._position(), text, link_chars)
            )
            self._in_link = False
        self._pieces, self._link_chars = [], 0

    def _position(self) -> int:
        return len(self.elements) + len(self.blocks)

    def _enter(self, tag: str, names: str) -> None:
        parent, sibling_counts = self._open[-1]
        label = f"<{tag} {names}"
        if not names and tag in _POSITIONAL_TAGS:
            sibling_counts[tag] = sibling_counts.get(tag, 0) + 1
            label += f"#{sibling_counts[tag]}"
        role = _hash_token(parent.role, label)
        if role not in self.elements:
            self.elements[role] = Element(role, parent, tag, names, self._position())
            parent.children.append(self.elements[role])
        self.elements[role].count += 1
        self._open.append((self.elements[role], {}))
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        tag = self._open.pop()[0].tag
        self._open_tags[tag] -= 1
        return tag


def parse_outline(page: str) -> Outline:
    """Parse any text as HTML. Unclosed comments, tags, scripts and styles extend to end of input."""
    builder = _OutlineBuilder()
    unclosed_tags = set()
    pos = 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            builder.text(page[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in _SKIPPED_TAGS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            end_match = re.compile(
                rf"</{tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE
            ).search(page, pos)
            if end_match or tag in ("script", "style"):
                pos = end_match.end() if end_match else len(page)
            else:
                unclosed_tags.add(tag)
    builder.text(page[pos:])
    builder.end_block()
    return Outline(list(builder.elements.values()), builder.blocks)
