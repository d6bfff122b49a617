"""Parse HTML, including malformed markup, into a tree of layout elements and their text blocks.

Paragraphs, headings, list items and similar tags only become tree elements if they have a class or
role. Otherwise their text belongs to the enclosing element, which is kept or removed as a unit.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from shelfscore.llm.page_names import AD_KEYWORDS, ElementLabels, read_names

# HTML tags, grouped by their role in a page.
_LAYOUT_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section".split()
)
_LIST_TAGS = frozenset("dl ol table td ul".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd details dt fieldset figcaption figure hgroup legend li p pre "
    "summary tbody tfoot th thead tr".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _LIST_TAGS | _FLOW_TAGS
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
# Any block-level tag also closes a `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_EMPTY_LABELS = ElementLabels()

_BARE_TAG = re.compile(r"([a-z][a-z0-9]*)>")
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Element:
    """A layout element, with `names` from its class, id and role, and child block types in `style`."""

    parent: int
    tag: str
    names: ElementLabels
    style: list[str] = field(default_factory=list)


class TextBlock(NamedTuple):
    """A run of text, with the index of its enclosing element and its link text character count."""

    element: int
    text: str
    linked: int
    is_title: bool
    is_heading: bool
    is_paragraph: bool


class Page(NamedTuple):
    """Elements and blocks in document order. Element 0 is the body, and parents precede children."""

    elements: list[Element]
    blocks: list[TextBlock]


def parse_html(html: str) -> Page:
    """Parse the visible text of `html` into a `Page`, decoding entities and collapsing whitespace."""
    parser = _Parser()
    html = html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    parser.feed(_OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return parser.page


class _OpenElement(NamedTuple):
    tag: str
    element: int
    block_depth: int
    hidden: bool


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page([Element(0, "body", _EMPTY_LABELS)], [])
        self._open = [_OpenElement("body", 0, 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._linked = 0
        self._line_is_blank = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self._break_line()
            elif tag == "hr":
                self.end_block()
            elif tag == "body" and self._depths["title"]:
                self._close(self._depths["title"][0])
            return
        attributes = dict(attrs)
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        _, element, block_depth, hidden = self._open[-1]
        hidden = (
            hidden
            or tag in _NON_TEXT_TAGS
            or bool(attributes)
            and _is_hidden(tag, attributes)
        )
        if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS:
            block_depth = len(self._open)
        if tag in _BLOCK_TAGS and not hidden:
            self.end_block()
            element = self._enter(
                element,
                tag,
                _parse_element_labels(attributes) if attributes else _EMPTY_LABELS,
            )
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, element, block_depth, hidden))

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if not depths:
            if tag == "p" and not self._open[-1].hidden:
                self.end_block()
        elif (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._text.append(data)
            self._line_is_blank = self._line_is_blank and data.isspace()
            if self._depths["a"]:
                self._linked += len(data.strip())

    def parse_starttag(self, i: int) -> int:
        """Skip the base class's attribute parsing in the common case of a tag without attributes."""
        bare_match = _BARE_TAG.match(self.rawdata, i + 1)
        if bare_match is None or bare_match[1] in _NON_TEXT_TAGS:
            return super().parse_starttag(i)
        self.handle_starttag(bare_match[1], [])
        return bare_match.end()

    def parse_endtag(self, i: int) -> int:
        bare_match = _BARE_TAG.match(self.rawdata, i + 2)
        if bare_match is None or self.cdata_elem:
            return super().parse_endtag(i)
        self.handle_endtag(bare_match[1])
        return bare_match.end()

    def updatepos(self, i: int, j: int) -> int:
        """Skip line and column tracking, which is never used."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            _, element, block_depth, _ = self._open[-1]
            tag = self._open[block_depth].tag
            is_title = bool(self._depths["h1"])
            flags = is_title, is_title or tag in _HEADING_TAGS, tag == "p"
            self.page.blocks.append(
                TextBlock(element, text, min(self._linked, len(text)), *flags)
            )
        self._text, self._linked = [], 0

    def _break_line(self) -> None:
        """Treat a single line break as a space and a blank line as the end of the block."""
        if not self._open[-1].hidden:
            if self._line_is_blank:
                self.end_block()
            self._text.append(" ")
            self._line_is_blank = True

    def _enter(self, parent: int, tag: str, labels: ElementLabels) -> int:
        """Record a new block-level tag and return the index of the element that owns its content."""
        style = self.page.elements[parent].style
        block_type = " ".join((tag, *labels.words))
        if style[-1:] != [block_type]:
            style.append(block_type)
        if (
            labels.words
            or tag in _LAYOUT_TAGS
            or tag in _LIST_TAGS
            and not self._depths["article"]
        ):
            self.page.elements.append(Element(parent, tag, labels))
            return len(self.page.elements) - 1
        return parent

    def _end_implied(self, tag: str) -> None:
        while True:
            depth = self._open[-1].block_depth
            enclosing_tag = self._open[depth].tag
            if enclosing_tag != "p" and enclosing_tag not in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                return
            self._close(depth)

    def _close(self, depth: int) -> None:
        if self._open[depth].tag in _BLOCK_TAGS and not self._open[depth].hidden:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether the tag is invisible or an inline ad, which has no element to remove later."""
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if (
        tag not in _BLOCK_TAGS
        and AD_KEYWORDS & _parse_element_labels(attributes).declares
    ):
        return True
    return bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))


def _parse_element_labels(attributes: dict[str, str | None]) -> ElementLabels:
    labels = (
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    return read_names(" ".join(labels))
