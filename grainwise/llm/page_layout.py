"""Classify a page's text blocks as article content or boilerplate from its HTML markup."""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from itertools import accumulate

from grainwise.llm.html_tree import ParsedPage, Subtree

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# A class name that starts with one of these (e.g. "has-sidebar") describes the page, not the element.
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())
_ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|main|post|story)([-_]?(body|content|text))?|content", re.IGNORECASE
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_HIDDEN = "hidden"
_FURNITURE = "furniture"
_NAMED_ARTICLE = "named article"
_MAIN = "main"
_ARTICLE = "article"


@functools.lru_cache(maxsize=4096)
def _classify_by_attributes(attributes: str) -> str | None:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return _HIDDEN
    if attrs.get("role") == "main":
        return _MAIN
    names = " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role", "itemprop")
    ).split()
    for name in names:
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if _BOILERPLATE_WORDS.intersection(words) and words[0] not in _MODIFIER_WORDS:
            return _FURNITURE
    return _NAMED_ARTICLE if any(map(_ARTICLE_NAME_PATTERN.fullmatch, names)) else None


def _is_hidden(attributes: str) -> bool:
    return ("hidden" in attributes or "none" in attributes) and _classify_by_attributes(
        attributes
    ) == _HIDDEN


def _classify_subtree(subtree: Subtree) -> str | None:
    kind = _classify_by_attributes(subtree.attributes) if subtree.attributes else None
    if kind in (_HIDDEN, _FURNITURE):
        return kind
    return (
        _FURNITURE
        if subtree.tag in _BOILERPLATE_TAGS
        else subtree.tag if subtree.tag in (_ARTICLE, _MAIN) else kind
    )


def subtree_block_mask(page: ParsedPage, subtrees: list[Subtree]) -> list[bool]:
    """Return a mask of the page's blocks that are inside any of `subtrees`."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for subtree in subtrees:
        depth_deltas[subtree.first] += 1
        depth_deltas[subtree.last] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


class PageLayout:
    """A parsed `page` with block masks derived from its markup: `in_article` and `in_furniture` (boilerplate)."""

    def __init__(self, html: str) -> None:
        self.page = page = ParsedPage(html, _is_hidden)
        subtrees_by_kind: dict[str | None, list[Subtree]] = defaultdict(list)
        for subtree in page.subtrees:
            subtrees_by_kind[_classify_subtree(subtree)].append(subtree)

        # Wrappers can look like boilerplate: some sites wrap the page in a form, or name a wrapper after its sidebar.
        char_offsets = [0, *accumulate(map(len, page.blocks))]
        titles = [subtree for subtree in page.subtrees if subtree.tag == "h1"]
        landmark_cumsum = [
            0,
            *accumulate(subtree_block_mask(page, titles + subtrees_by_kind[_MAIN])),
        ]

        def is_wrapper(subtree: Subtree) -> bool:
            contains_most_text = (
                2 * (char_offsets[subtree.last] - char_offsets[subtree.first])
                > char_offsets[-1]
            )
            return (
                contains_most_text
                and subtree.tag != "header"
                and landmark_cumsum[subtree.last] > landmark_cumsum[subtree.first]
            )

        boilerplate = subtrees_by_kind[_HIDDEN] + [
            subtree
            for subtree in subtrees_by_kind[_FURNITURE]
            if not is_wrapper(subtree)
        ]
        self.in_furniture = subtree_block_mask(page, boilerplate)
        content_cumsum = [
            0,
            *accumulate(not is_boilerplate for is_boilerplate in self.in_furniture),
        ]
        for kind in (_ARTICLE, _MAIN, _NAMED_ARTICLE):
            self.in_article = subtree_block_mask(
                page,
                [
                    node
                    for node in subtrees_by_kind[kind]
                    if content_cumsum[node.last] > content_cumsum[node.first]
                ],
            )
            if any(self.in_article):
                break
        # An article's header is boilerplate, but keep the title inside it.
        for block_index, is_title in enumerate(subtree_block_mask(page, titles)):
            if is_title and self.in_article[block_index]:
                self.in_furniture[block_index] = False
