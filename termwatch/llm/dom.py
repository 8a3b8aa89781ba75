"""Parse HTML into a tree of block-level elements with visible text blocks as the leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# Standard HTML tag groups: block-level, non-content (no body text) and void (no end tag).
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# ARIA roles and common class/id tokens that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)

# Modifier classes such as "has-sidebar" or "tag-cookies" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

_TAG_START_PATTERN = re.compile("<[A-Za-z/!?]")
# Truncate to eight digits: already an invalid code point, and int() rejects thousands of digits.
_NUMERIC_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """An element with its lowercase attribute tokens in ``names``, or a block of ``text``.

    ``linked`` is the link density (fraction of text inside links) and ``links`` the link count.
    """

    parent: int
    tag: str
    names: frozenset[str] = frozenset()
    text: str = ""
    linked: float = 0.0
    links: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with the root first and parents before children.

    Character references are decoded and whitespace is collapsed. Missing and unmatched end tags
    are tolerated. A single ``<br>`` becomes a space, and two in a row end the block.
    """
    builder = _TreeBuilder()
    builder.feed(_sanitize_html(html))
    builder.close()
    builder.end_block()
    return builder.nodes


def _sanitize_html(html: str) -> str:
    """Neutralize malformed markup that stalls or crashes the parser, matching browser behavior."""
    if truncated_tag := _TAG_START_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    return _NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<!-[")


class _OpenElement(NamedTuple):
    """An entry on the open-element stack, with the state inherited by the text inside it."""

    tag: str
    node: int
    in_link: bool
    is_hidden: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, "body")]
        self._open = [_OpenElement("body", 0, False, False)]
        self._depths = defaultdict(list)
        self._parts = []
        self._linked = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._in_unseen_element():
            self._close("p")
            while (
                current_tag := self.nodes[self._open[-1].node].tag
            ) in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(current_tag)
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        attributes, parent = dict(attrs), self._open[-1]
        is_hidden = (
            parent.is_hidden or tag in _NON_CONTENT_TAGS or "hidden" in attributes
        )
        is_hidden = is_hidden or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
        names = frozenset(
            map(
                str.lower, _WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
            )
        )
        # Custom elements and inline elements with boilerplate names can also act as blocks.
        is_mid_text = self._parts or self._depths["pre"] or self._depths["code"]
        acts_as_block = not is_mid_text and (
            "-" in tag or not names.isdisjoint(BOILERPLATE_WORDS)
        )
        node_index = parent.node
        if (tag in _BLOCK_TAGS or acts_as_block) and not is_hidden:
            self.end_block()
            node_index = len(self.nodes)
            self.nodes.append(Node(parent.node, tag, names))
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag, node_index, parent.in_link or "href" in attributes, is_hidden
            )
        )

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag must not close a block that was opened inside the inline element.
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS or (
            depths and self._open[depths[-1]].node == self._open[-1].node
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.is_hidden or not (self._parts or data.strip()):
            return
        self._parts.append(data)
        self._after_break = self._after_break and data.isspace()
        if context.in_link:
            self._linked.append(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = min(sum(map(len, self._linked)) / len(text), 1.0)
            parent = self._open[-1].node
            link_count = len(self._linked)
            self.nodes.append(
                Node(parent, TEXT_TAG, text=text, linked=link_density, links=link_count)
            )
        self._parts, self._linked, self._after_break = [], [], False

    def _in_unseen_element(self) -> bool:
        return self._open[-1].is_hidden and any(
            self._depths[tag] for tag in _NON_CONTENT_TAGS
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            if self._open[depth - 1].node != self._open[-1].node:
                self.end_block()
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()
