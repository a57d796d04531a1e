"""Segment an HTML page into text blocks, each linked to its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that contain prose, as opposed to layout containers.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure "
    "figcaption".split()
)

# Block tags start a new block, void tags have no end tag, and hidden tags contribute no block text.
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup "
    "legend main menu nav section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# The open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_KEYWORDS = BOILERPLATE_TAGS | frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs byline comment comments complementary consent contentinfo cookie cookies "
    "copyright disclaimer discussion disqus foot form gdpr login masthead modal navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "trending widget".split()
)

# Tags, ARIA roles and class or id keywords that indicate article content.
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

# Modifier classes such as "has-sidebar" and "tag-social" do not identify an element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element.

    Attributes:
        names: The class, id and role attribute values, separated by spaces.
        mark: 1 if the markup indicates article content, -1 for boilerplate, otherwise 0.
        blocks: The indexes of the blocks inside the element, at any depth.
    """

    tag: str
    names: str
    parent: "Element | None"
    depth: int
    mark: int
    blocks: range


@dataclass(slots=True)
class Block:
    """A contiguous run of text, with its containing element and link density."""

    text: str
    element: Element
    link_share: float


class Page(NamedTuple):
    """A page's title, with blocks and elements in document order. The first element is the root."""

    title: str
    blocks: list[Block]
    elements: list[Element]


@lru_cache(maxsize=4096)
def _get_markup_label(tag: str, names: str) -> int:
    words = {
        tag,
        *map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
        ),
    }
    if tag in HEADING_TAGS:
        words.discard("header")
    return -1 if words & _BOILERPLATE_KEYWORDS else int(bool(words & _ARTICLE_KEYWORDS))


def _is_hidden_element(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in _HIDDEN_TAGS:
        return True
    style = attributes.get("style")
    is_hidden = "hidden" in attributes or bool(
        style and _HIDDEN_STYLE_PATTERN.search(style)
    )
    return is_hidden and tag not in ("html", "body")


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None, 0, 0, range(0))]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_owner: Element | None = None
        self._after_break = False
        self._unseen_tag = ""
        self._unseen_open = Counter()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._current, min(self._link_chars / len(text), 1))
                )
            self._pieces, self._link_chars = [], 0

    def _begin_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_block()
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end_element()
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        parent = self._current
        blocks = range(len(self.blocks), 0)
        self._current = Element(
            tag, names, parent, parent.depth + 1, _get_markup_label(tag, names), blocks
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end_element(self) -> str:
        self._end_block()
        closed_element, self._current = self._current, self._current.parent
        closed_element.blocks = range(closed_element.blocks.start, len(self.blocks))
        self._open[closed_element.tag] -= 1
        if closed_element is self._link_owner:
            self._link_owner = None
        return closed_element.tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag:
            self._unseen_open[tag] += 1
        elif tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
        elif _is_hidden_element(tag, attributes := dict(attrs)):
            self._unseen_open.clear()
            self._unseen_tag, self._unseen_open[tag] = tag, 1
        elif tag in _BLOCK_TAGS:
            self._begin_element(tag, attributes)
        elif tag == "a" and "href" in attributes:
            self._link_owner = self._current

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._unseen_open[tag]:
            self._unseen_open[tag] -= 1
            if not self._unseen_open[self._unseen_tag]:
                self._unseen_tag = ""
        elif self._open[tag]:
            self._unseen_tag = ""
            while self._end_element() != tag:
                pass
        elif tag == "a":
            self._link_owner = None

    def handle_data(self, data: str) -> None:
        if self._unseen_tag == "title":
            self.title += data
        elif not self._unseen_tag:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._link_owner:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class raises on unknown sections."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # Discard a truncated trailing tag or comment, which the base class would emit as text.
        if _MARKUP_START_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._current:
            self._end_element()


def parse_page(html: str) -> Page:
    """Parse a possibly truncated page, ignoring unmatched end tags and inferring missing ones.

    Character references are decoded and whitespace is collapsed to single spaces. A single
    ``<br>`` becomes a space, and two in a row end the block.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return Page(" ".join(parser.title.split()), parser.blocks, parser.elements)
