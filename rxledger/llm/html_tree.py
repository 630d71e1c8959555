"""Lenient HTML parser that flattens a page into a list of text fragments, with elements as index ranges into it."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, groupby

import xxhash

# HTML element categories.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th caption pre blockquote figcaption summary".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "html body main article section div center nav aside header footer address form fieldset details dialog menu "
    "figure hgroup ul ol dl table thead tbody tfoot tr hr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video "
    "nav menu aside header footer dialog form button select textarea".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alert alertdialog".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation topnav subnav sidenav menu topbar toolbar breadcrumb breadcrumbs pagination "
    "header masthead footer copyright sidebar aside cookie cookies consent gdpr notice popup modal "
    "ad ads adbox adsbygoogle advert adverts advertisement advertising banner promo sponsor sponsored "
    "newsletter subscribe signup share sharing social related recommended comment comments reply replies".split()
)
# Class names and ids exempt from keyword matching: they describe a wrapper's state or topic, or the article's header.
_ALLOWED_NAME_PATTERN = re.compile(
    r"(has|with|no|tag|category)[-_]|(article|post|entry|story)[-_]+header$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS or not attributes or tag in ("html", "body"):
        return tag in BOILERPLATE_TAGS
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    words = {
        word.lower()
        for name in names
        if not _ALLOWED_NAME_PATTERN.match(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    }
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return bool(
        hidden
        or attributes.get("role") in BOILERPLATE_ROLES
        or words & BOILERPLATE_KEYWORDS
    )


@dataclass(eq=False)
class Element:
    """An HTML element that spans ``Page.pieces[start:end]``.

    ``digest`` is a hash of the subtree's tags and text. It ignores attributes and whitespace, which can vary
    across pages for the same menu.
    """

    tag: str
    start: int
    parent: "Element | None" = None
    classes: str = ""
    is_furniture: bool = False
    is_content: bool = False
    is_article: bool = False
    end: int = 0
    digest: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    children: list = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.start <= other.start and other.end <= self.end


class Page(HTMLParser):
    """A parsed HTML page. ``pieces`` holds its text fragments, with None marking each block boundary."""

    def __init__(self, html: str):
        super().__init__()
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._open_blocks = [""]
        self._open_tags = Counter()
        self.feed(html)
        self.close()
        while len(self._open) > 1:
            self._end_innermost()

    def select(
        self, include: Iterable[Element] | None, exclude: Iterable[Element]
    ) -> list[str | None]:
        """Return ``pieces``, blanking text outside ``include`` (None means the whole page) or inside ``exclude``."""
        include_mask = (
            [True] * len(self.pieces) if include is None else self.covered_by(include)
        )
        flagged = zip(self.pieces, include_mask, self.covered_by(exclude))
        return [
            piece if piece is None or included and not excluded else ""
            for piece, included, excluded in flagged
        ]

    def text(
        self, include: Iterable[Element] | None, exclude: Iterable[Element]
    ) -> str:
        """Return the text kept by ``select``, one block per line."""
        selected = self.select(include, exclude)
        blocks = (
            "".join(group).split()
            for is_break, group in groupby(selected, lambda piece: piece is None)
            if not is_break
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    def covered_by(self, elements: Iterable[Element]) -> list[int]:
        """Count how many of ``elements`` contain each fragment."""
        deltas = [0] * (len(self.pieces) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            while self._open_blocks[-1] == "p" or self._open_blocks[
                -1
            ] in IMPLIED_END_TAGS.get(tag, ()):
                self._end_innermost()
        self.pieces.append(None if tag in BLOCK_TAGS or tag == "br" else "")
        if tag not in VOID_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            is_article = "article" in (tag, attributes.get("role"))
            is_content = is_article or "main" in (tag, attributes.get("role"))
            element_args = (
                len(self.pieces) - 1,
                self._open[-1],
                attributes.get("class", ""),
            )
            self._open.append(
                Element(
                    tag,
                    *element_args,
                    _is_boilerplate(tag, attributes),
                    is_content,
                    is_article,
                )
            )
            self.elements.append(self._open[-1])
            self._open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._end_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if compact_text := "".join(data.split()):
            self._open[-1].children.append(compact_text)
            self._open[-1].chars += len(compact_text)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The standard parser fails on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def _end_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in BLOCK_TAGS:
            self._open_blocks.pop()
            self.pieces.append(None)
        if element.tag == "a":
            element.link_chars, element.links = element.chars, 1
        element.end = len(self.pieces)
        element.digest = (
            xxhash.xxh3_64_intdigest(
                " ".join([element.tag, *element.children]).encode()
            )
            - 2**63
        )
        parent = self._open[-1]
        if element.tag not in ("script", "style", "title"):
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.children.append(f"<{element.digest}>")
        return element.tag
