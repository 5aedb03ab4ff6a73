"""Parse HTML into a stream of tag and word tokens, with the words grouped into text blocks.

Malformed HTML is common, so parsing never fails: unclosed elements are closed with their parent,
and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from itertools import count, filterfalse
from typing import NamedTuple

# Page regions inferred from markup, from boilerplate (FURNITURE) to most likely main content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# HTML element categories: inline, void, implicitly closed by the next tag of the same name,
# raw text with no readable content, and semantic boilerplate.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)

# Keywords in a class, id or ARIA role that identify menus, notices, ads and user comments.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | ({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Names such as "has-sidebar" or "tag-social" describe an element's state or topic, not its purpose.
_MODIFIER_PREFIX_RE = re.compile(r"\b(?:has|with|no|tag|category)[-_]")


class Block(NamedTuple):
    """A text block spanning ``tokens[first:first + n_words]`` of its page.

    Blocks in the same div, section or table cell share a ``container``. Blocks with the same
    ``style`` have the same enclosing tags and classes.
    """

    text: str
    first: int
    n_words: int
    place: int
    container: int
    style: int
    is_link: bool
    tag: str

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1"


class Page(NamedTuple):
    tokens: list[str]
    blocks: list[Block]


class _Element(NamedTuple):
    name: str
    place: int
    in_link: bool
    block_depth: int
    number: int
    container: int
    style: int


def read_page(html: str) -> Page:
    """Parse HTML into tokens and blocks, decoding entities and collapsing whitespace."""
    parser = _PageParser(html, spared=set())
    if parser.around_headline and all(
        block.place == FURNITURE for block in parser.page.blocks
    ):
        # A form, or a class such as "sidebar-layout", may wrap the whole page.
        parser = _PageParser(html, spared=parser.around_headline)
    return parser.page


class _PageParser:
    """Lenient HTML parser. Element numbers in ``spared`` are exempt from boilerplate detection."""

    def __init__(self, html: str, spared: set[int]):
        self.page = Page([], [])
        self.around_headline: set[int] = set()
        self._spared, self._numbers = spared, count(1)
        self._open = [_Element("", UNMARKED, False, 0, 0, 0, 0)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._styles: dict[tuple, int] = {}
        self._parts: list[str] = []
        self._linked = position = 0
        for match in _MARKUP_RE.finditer(html):
            if match.start() > position:
                self.text(html[position : match.start()])
            position = match.end()
            _, closing, name, attributes = match.groups()
            if closing:
                self.end_tag(name.lower())
            elif name:
                self.start_tag(name.lower(), attributes)
        self.text(html[position:])
        self.end_block()

    def text(self, raw: str) -> None:
        element = self._open[-1]
        # Exclude inline boilerplate, such as a hidden span, from the enclosing block.
        if (
            element.place == FURNITURE
            and self._open[element.block_depth].place != FURNITURE
        ):
            return
        self._parts.append(
            unescape(_OVERSIZED_CHARREF_RE.sub("\ufffd", raw)) if "&" in raw else raw
        )
        if element.in_link:
            self._linked += len(self._parts[-1].strip())

    def start_tag(self, name: str, attributes: str) -> None:
        is_inline = name in INLINE_TAGS
        if not is_inline:
            self.end_block()
            self.page.tokens.append(f"<{name}>")
        if name in VOID_TAGS or (name == "svg" and attributes.endswith("/")):
            return
        depth = self._open[-1].block_depth
        block_tag = self._open[depth].name
        if not is_inline and (
            block_tag == "p" or (block_tag == name and name in OPTIONAL_END_TAGS)
        ):
            self._close_from(depth)
        parent = self._open[-1]
        number = next(self._numbers)
        attrs = {
            key: "".join(value)
            for key, *value in _ATTRIBUTE_RE.findall(attributes.lower())
        }
        style_key = parent.style, name, attrs.get("class")
        element = _Element(
            name,
            (
                parent.place
                if number in self._spared
                else _classify_region(name, attrs, parent.place)
            ),
            parent.in_link or (name == "a" and "href" in attrs),
            parent.block_depth if is_inline else len(self._open),
            number,
            number if name in ("div", "section", "td") else parent.container,
            parent.style if is_inline else self._styles.setdefault(style_key, number),
        )
        if name == "h1" and not self.around_headline:
            self.around_headline = {
                e.number for e in self._open if e.name in ("div", "form")
            }
        self._depths[name].append(len(self._open))
        self._open.append(element)

    def end_tag(self, name: str) -> None:
        if name not in INLINE_TAGS:
            self.end_block()
            self.page.tokens.append(f"</{name}>")
        # An inline element cannot close the blocks that were opened inside it.
        min_depth = self._open[-1].block_depth if name in INLINE_TAGS else 0
        if self._depths[name] and self._depths[name][-1] > min_depth:
            self._close_from(self._depths[name][-1])

    def end_block(self) -> None:
        if not self._parts:
            return
        if words := "".join(self._parts).split():
            element = self._open[self._open[-1].block_depth]
            text = " ".join(words)
            context = element.place, element.container, element.style
            features = 2 * self._linked > len(text), element.name
            self.page.blocks.append(
                Block(text, len(self.page.tokens), len(words), *context, *features)
            )
            self.page.tokens.extend(words)
        self._parts, self._linked = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().name].pop()


def _classify_region(name: str, attrs: dict[str, str], parent_region: int) -> int:
    if name in ("html", "body"):
        return parent_region
    role = attrs.get("role", "")
    if "main" in (name, role):
        return max(parent_region, MAIN)
    if parent_region == FURNITURE:
        return FURNITURE

    boilerplate_markers = {name} & BOILERPLATE_TAGS
    words = set()
    if attrs:
        names = f"{attrs.get('class', '')} {attrs.get('id', '')} {role}".split()
        words = set(
            re.findall(
                "[a-z]+", " ".join(filterfalse(_MODIFIER_PREFIX_RE.search, names))
            )
        )
        boilerplate_markers |= BOILERPLATE_KEYWORDS & words
        if "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", "")):
            return FURNITURE
    # An article's own header contains its headline, so it is not boilerplate.
    if parent_region > UNMARKED or words & {"article", "entry", "post", "story"}:
        boilerplate_markers -= {"header"}
    if boilerplate_markers:
        return FURNITURE
    if "article" in (name, role) or attrs.get("itemprop") == "articlebody":
        return ARTICLE
    return parent_region
