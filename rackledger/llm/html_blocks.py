"""Extract visible text blocks from an HTML page, along with metadata derived from the markup."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_SIBLING_TAGS = set("dd dt li td th tr".split())
_PARAGRAPH_TAGS = (
    set("address caption figcaption h1 h2 h3 h4 h5 h6 p pre summary".split())
    | _SIBLING_TAGS
)
_CONTAINER_TAGS = set(
    "article blockquote body center details div dl fieldset figure main ol section table ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PARAGRAPH_TAGS | _CONTAINER_TAGS | {"br", "hr"}

# Keywords in an id, class or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])(?<!tag[-_])(?<!category[-_])"
    r"(ad|advert|advertisement|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie|footer|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor|sponsored"
    r"|subscribe)s?(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(r"(?<![a-z])header(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Zone(IntEnum):
    """The page region of a block, ordered from least to most likely to contain the main content."""

    UNSEEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """A text block. ``container`` is a hash of its enclosing elements; ``linked`` is true if it is mostly link text."""

    text: bytes
    zone: Zone
    container: int
    linked: bool


class _Element(NamedTuple):
    tag: str
    zone: Zone
    container: int


@lru_cache(maxsize=4096)
def _classify_zone(outer: Zone, tag: str, names: str) -> Zone:
    if outer == Zone.UNSEEN or tag in _INVISIBLE_TAGS:
        return Zone.UNSEEN
    if tag == "main" or "role=main" in names:
        return max(outer, Zone.MAIN)
    if outer == Zone.FURNITURE or tag in ("html", "body"):
        return outer
    if tag == "header" or _HEADER_NAME_PATTERN.search(names):
        return outer if outer == Zone.ARTICLE else Zone.FURNITURE
    if tag in _BOILERPLATE_TAGS or _BOILERPLATE_NAME_PATTERN.search(names):
        return Zone.FURNITURE
    return Zone.ARTICLE if tag == "article" else outer


class _BlockParser(HTMLParser):
    """Tracks open elements roughly like a browser: end tags close nested elements, and unmatched ones close nothing."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", Zone.UNMARKED, 0)]
        self._open_tags = Counter()
        self._unnamed = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._owner = self._open[0]

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which this parser doesn't need."""
        return end

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._close("p")
            if tag in _SIBLING_TAGS and self._open[-1].tag == tag:
                self._close(tag)
        if tag in _VOID_TAGS:
            return
        names, is_hidden = "", False
        for name, value in attrs:
            if name in ("id", "class", "role"):
                names += f" {name}={value}".lower()
            is_hidden |= (
                name == "hidden"
                or name == "style"
                and bool(_HIDDEN_STYLE_PATTERN.search(value or ""))
            )
        _, parent_zone, container = self._open[-1]
        if tag in _CONTAINER_TAGS:
            container = self._container_within(container, tag, names)
        self._open.append(
            _Element(
                tag,
                Zone.UNSEEN if is_hidden else _classify_zone(parent_zone, tag, names),
                container,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.zone == Zone.UNSEEN or not self._parts and data.isspace():
            return
        # Drop inline boilerplate and keep the surrounding text as the block.
        if not self._parts or self._owner.zone < element.zone and not data.isspace():
            self._owner, self._parts, self._linked_chars = element, [], 0
        if element.zone >= self._owner.zone:
            self._parts.append(data)
            self._linked_chars += len(data) if self._open_tags["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _container_within(self, outer: int, tag: str, names: str) -> int:
        """Hash a container by parent, tag and ``names`` without digits, or by position among unnamed same-tag peers."""
        self._unnamed[outer, tag] += not names
        identifier = re.sub(r"\d+", "", names) or self._unnamed[outer, tag]
        return crc32(f"{tag}{identifier}".encode(errors="replace"), outer)

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            is_link_heavy = 2 * self._linked_chars > len(text)
            self.blocks.append(
                Block(
                    text.encode(errors="replace"),
                    self._owner.zone,
                    self._owner.container,
                    is_link_heavy,
                )
            )
        self._parts = []


def extract_visible_blocks(html: str) -> list[Block]:
    """Return visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.blocks
