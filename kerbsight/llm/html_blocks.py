"""Split an HTML page into leaf blocks: the runs of text between block-level tags, with their DOM context."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Page zones derived from the markup. Positive zones mark content, in order of increasing specificity.
FURNITURE, WRAPPER, PLAIN, HINTED, MAIN, ARTICLE = range(-2, 4)

FEATURE_TAGS = (
    "p div section ul ol li dl table td th h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption address details "
    "article main nav aside header footer form"
).split()
TAG_BITS = {tag: 1 << bit for bit, tag in enumerate(FEATURE_TAGS)}

# Element categories from the HTML standard.
_BLOCK_TAGS = {
    *FEATURE_TAGS,
    *"body caption center dd dialog dt fieldset hgroup hr menu option summary tr".split(),
}
_CONTAINER_TAGS = set(
    "article aside center details div figure footer form header main nav section td".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_START_OF = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Zones implied by tags, ARIA roles and common class names. A wrapper is boilerplate unless it contains an article.
_TAG_ZONES = {
    **dict.fromkeys(
        "nav aside footer menu dialog button select svg".split(), FURNITURE
    ),
    **dict.fromkeys(("header", "form"), WRAPPER),
    "main": MAIN,
    "article": ARTICLE,
}
_ROLE_ZONES = {
    **dict.fromkeys(
        "navigation banner contentinfo complementary search dialog alert alertdialog".split(),
        FURNITURE,
    ),
    "main": MAIN,
    "article": ARTICLE,
    "articlebody": ARTICLE,
}
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe teaser "
    "toolbar topbar".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|template|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>(.*?)(?:</\1\b[^>]*>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_LETTERS = re.compile(r"[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_NUMERIC_CHARREF = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Box:
    """A layout container element.

    ``style`` is its tag and class, ``article`` is the start offset of the innermost enclosing ``<article>`` (possibly
    the element itself), and ``stop`` is the index of the first block after it.
    """

    parent: Box | None
    style: tuple[str, str]
    article: int | None = None
    stop: int | None = None


class Block(NamedTuple):
    text: str
    link_share: float
    tag: str
    ancestors: int
    zone: int
    annotated: bool
    box: Box
    is_title: bool


class _Element(NamedTuple):
    name: str
    block_depth: int
    ancestors: int
    zone: int
    in_link: bool
    annotated: bool
    at: int
    box: Box


def _declared_zone(name: str, attributes: dict[str, str], is_layout: bool) -> int:
    zone = _TAG_ZONES.get(name, PLAIN)
    if not attributes or name in ("html", "body"):
        return zone
    if "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "").lower()
    ):
        return FURNITURE
    zone = _ROLE_ZONES.get(
        (attributes.get("role") or attributes.get("itemprop", "")).lower(), zone
    )
    if is_layout:
        return zone
    # Ignore heading ids, which are usually just a slug of the heading text.
    names = (
        attributes.get("class", "")
        + " "
        + ("" if name[1:].isdigit() else attributes.get("id", ""))
    )
    words = _LETTERS.findall(
        _MODIFIER.sub("", f"{names} {_CAMEL_CASE_BOUNDARY.sub('-', names)}".lower())
    )
    if zone != MAIN and not _BOILERPLATE_WORDS.isdisjoint(words):
        return FURNITURE
    if zone == PLAIN and "header" in words:
        return WRAPPER
    return HINTED if zone == PLAIN and not _CONTENT_WORDS.isdisjoint(words) else zone


def _nested_zone(parent: _Element, name: str, declared: int) -> int:
    if (
        parent.zone == WRAPPER
        and name == "h1"
        and parent.ancestors & TAG_BITS["article"]
    ):
        return ARTICLE
    if parent.zone == FURNITURE:
        return MAIN if declared == MAIN else FURNITURE
    if parent.zone == WRAPPER and declared in (PLAIN, HINTED):
        return WRAPPER
    return declared if declared < PLAIN else max(parent.zone, declared)


def _decode_charrefs(text: str) -> str:
    """Decode character references. Overlong numeric ones are truncated, as Python rejects very long integer strings."""
    return (
        unescape(
            _LONG_NUMERIC_CHARREF.sub(
                lambda match: "&#0" + match[1].lstrip("0")[:8], text
            )
        )
        if "&" in text
        else text
    )


class _PageParser:
    """Tracks the stack of open elements and buffers the text since the last block boundary.

    Elements are identified by start offset. Class names and ids are ignored for those in ``layout_offsets``.
    """

    def __init__(self, layout_offsets: Container[int]) -> None:
        self.blocks: list[Block] = []
        self.around_headline: set[int] = set()
        self.title = ""
        self._layout = layout_offsets
        self._open = [
            _Element("body", 0, 0, PLAIN, False, False, -1, Box(None, ("body", "")))
        ]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0

    def read(self, text: str) -> None:
        self._parts.append(text)
        if self._open[-1].in_link:
            self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            inner = self._open[-1]
            tag = self._open[inner.block_depth].name
            link_density = self._linked / len(text)
            # A page title is often the headline plus the site name.
            is_title = len(self.title) < 2 * len(text) and text in self.title
            block = Block(
                text,
                link_density,
                tag,
                inner.ancestors,
                inner.zone,
                inner.annotated,
                inner.box,
                is_title,
            )
            self.blocks.append(block)
        self._parts, self._linked = [], 0

    def start(self, name: str, source: str, offset: int) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
            for implied_end in ("p", *_CLOSED_BY_START_OF.get(name, ())):
                if self._open[self._open[-1].block_depth].name == implied_end:
                    self.end(implied_end)
        elif name == "br":
            self.read(" ")
        elif name == "a":
            self.end("a")
        if name in _VOID_TAGS or source == "/" or source.endswith((" /", '"/', "'/")):
            return
        attributes = (
            {
                key.lower(): value.strip("\"'")
                for key, value in _ATTRIBUTE.findall(source)
            }
            if source
            else {}
        )
        parent, depth = self._open[-1], len(self._open)
        if name == "h1" and self._depths["article"] and not self.around_headline:
            self.around_headline = {element.at for element in self._open}
        in_code = self._depths["code"] or self._depths["pre"]
        declared = (
            PLAIN
            if in_code
            else _declared_zone(name, attributes, offset in self._layout)
        )
        zone = _nested_zone(
            parent, name, declared if name in _BLOCK_TAGS else min(declared, PLAIN)
        )
        annotated = (
            attributes["data-label"].lower() == "content"
            if "data-label" in attributes
            else parent.annotated
        )
        is_block = (
            name in _BLOCK_TAGS or zone != parent.zone or annotated != parent.annotated
        )
        if is_block:
            self.end_block()
        block_depth = depth if is_block else parent.block_depth
        ancestors = parent.ancestors | TAG_BITS.get(name, 0)
        article = offset if name == "article" else parent.box.article
        box = (
            Box(parent.box, (name, attributes.get("class", "")), article)
            if name in _CONTAINER_TAGS
            else parent.box
        )
        in_link = parent.in_link or name == "a"
        self._open.append(
            _Element(
                name, block_depth, ancestors, zone, in_link, annotated, offset, box
            )
        )
        self._depths[name].append(depth)

    def end(self, name: str) -> None:
        """Close an element and its descendants. Unmatched end tags, or inline ones crossing a block, close nothing."""
        depths = self._depths[name]
        block_depth = self._open[-1].block_depth
        if name in _BLOCK_TAGS or (
            depths and self._open[depths[-1]].block_depth == depths[-1]
        ):
            self.end_block()
        elif depths and depths[-1] < block_depth:
            return
        if depths:
            for _ in range(len(self._open) - depths[-1]):
                closed = self._open.pop()
                self._depths[closed.name].pop()
                if closed.name in _CONTAINER_TAGS:
                    closed.box.stop = len(self.blocks)


def _parse(html: str, layout_offsets: Container[int] = ()) -> _PageParser:
    parser, offset = _PageParser(layout_offsets), 0
    html = html.removeprefix("\ufeff")
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            parser.read(_decode_charrefs(html[offset : match.start()]))
        offset = match.end()
        raw_name, raw_text, closing, name, attributes = match.groups()
        if closing:
            parser.end(name.lower())
        elif name:
            parser.start(name.lower(), attributes, match.start())
        elif raw_name and not parser.title and raw_name.lower() == "title":
            parser.title = " ".join(_decode_charrefs(raw_text).split())
    parser.read(_decode_charrefs(html[offset:]))
    parser.end_block()
    return parser


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed. Accepts any input.

    A layout class such as ``sidebar-right`` can cause a whole article to be marked as boilerplate. If that happens to
    an article with a headline, the page is parsed again, ignoring the class names and ids of the headline's ancestors.
    """
    parser = _parse(html)
    if parser.around_headline and all(block.zone != ARTICLE for block in parser.blocks):
        parser = _parse(html, parser.around_headline)
    return parser.blocks
