"""Parse HTML, tolerating malformed nesting, into text blocks and the hashed element subtrees that contain them."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape
from itertools import count
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Standard HTML tags, grouped by parsing and layout behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas label object picture select svg video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)


class Subtree(NamedTuple):
    """An element spanning the text blocks from `first` (inclusive) to `last` (exclusive).

    `digest` hashes the tag names and text in the subtree. Attributes are excluded because sites vary them between
    pages, for example to highlight the current menu entry. `parent` is the parent element's id, shared by siblings.
    """

    tag: str
    attributes: str
    digest: int
    first: int
    last: int
    parent: int


@dataclass(slots=True)
class _OpenElement:
    tag: str
    attributes: str
    first: int
    number: int
    content: list[str] = field(default_factory=list)


class ParsedPage:
    """An HTML page parsed into `blocks` (text between block-level tags, in page order) and `subtrees` (in post-order).

    `linked` holds the number of link-text characters in each block. Text is omitted for scripts, styles,
    comments, controls and inline elements for which `is_hidden(attributes)` is true.
    """

    def __init__(self, html: str, is_hidden: Callable[[str], bool]) -> None:
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.subtrees: list[Subtree] = []
        self._is_hidden = is_hidden
        self._open = [_OpenElement("", "", 0, 0)]
        self._numbers = count(1)
        self._open_counts: dict[str, int] = {}
        self._text: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._muted_tag, self._muted_depth = "", 0

        tokens = iter(
            _MARKUP_PATTERN.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        )
        self._add_text(next(tokens))
        for _, slash, tag, attributes, text in zip(*[tokens] * 5, strict=True):
            if tag:
                self._add_tag(tag.lower(), attributes, bool(slash))
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._muted_depth:
            self._text.append(unescape(text))
            self._link_chars += self._in_link and len(text.strip())

    def _add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag in _INLINE_TAGS or tag in _CONTROL_TAGS:
            self._add_inline_tag(tag, attributes, is_end)
        elif tag == "br":
            self._text.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _VOID_TAGS or tag in ("html", "head"):
            return
        elif is_end:
            self._end_element(tag)
        elif not (self._muted_depth and self._muted_tag in _CONTROL_TAGS):
            self._start_element(tag, attributes)

    def _add_inline_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        if attributes.endswith("/") and tag != "a":
            return
        if self._muted_depth:
            self._muted_depth += (tag == self._muted_tag) * (-1 if is_end else 1)
        elif not is_end and (
            tag in _CONTROL_TAGS or (attributes and self._is_hidden(attributes))
        ):
            self._muted_tag, self._muted_depth = tag, 1

    def _start_element(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open[-1].tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
            self._open[-1].tag, ()
        ):
            self._close()
        self._open.append(
            _OpenElement(tag, attributes, len(self.blocks), next(self._numbers))
        )
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def _end_element(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
            tag = self._open[-1].tag
        if self._open_counts.get(tag):
            self._end_block()
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _end_block(self) -> None:
        if self._text:
            if block := " ".join("".join(self._text).split()):
                self.blocks.append(block)
                self.linked.append(self._link_chars)
                self._open[-1].content.append(block)
            self._text, self._link_chars = [], 0

    def _close(self) -> str:
        element = self._open.pop()
        self._open_counts[element.tag] -= 1
        self._muted_depth, self._in_link = 0, False
        if element.content:
            digest = (
                xxh3_64_intdigest("\0".join([element.tag, *element.content]).encode())
                >> 1
            )
            parent = self._open[-1]
            block_range = (element.first, len(self.blocks))
            self.subtrees.append(
                Subtree(
                    element.tag, element.attributes, digest, *block_range, parent.number
                )
            )
            parent.content.append(f"<{digest}>")
        return element.tag
