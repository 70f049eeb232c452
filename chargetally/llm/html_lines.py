"""Parse an HTML page into text blocks and their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags, grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "script style title noscript template svg canvas iframe object video audio select textarea button".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "body main article section div center td".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS
_BLOCK_TAGS |= frozenset(
    "p br hr ul ol li dl dt dd blockquote pre address figure figcaption details summary "
    "table caption thead tbody tfoot tr th fieldset legend hgroup".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search
    header masthead banner footer foot contentinfo copyright legal disclaimer
    sidebar side aside complementary widget related recommended teaser trending popular tags
    notice cookie cookies consent gdpr alert dialog modal popup overlay newsletter subscribe signup login
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion
    share sharing social comment comments reply replies respond discussion
    """.split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUALIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LINK_SEPARATORS = " \t\r\n\xa0|·•»/>,-"


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning lines [`first`, `stop`). `furniture` holds its boilerplate tag and keyword matches."""

    tag: str
    parent: "Element | None" = field(repr=False)
    first: int
    stop: int = 0
    label: str = ""
    furniture: frozenset[str] = frozenset()
    is_unshown: bool = False


@dataclass(slots=True)
class Line:
    """A text block with its innermost `element`, number of `links`, and character counts inside and outside links."""

    text: str
    element: Element
    links: int
    linked: int
    unlinked: int


class ParsedPage(HTMLParser):
    """Parse a page into its `title`, visible `lines` and their enclosing block `elements`, children before parents.

    Tags need not be balanced.
    """

    def __init__(self, html: str):
        super().__init__()
        self.title = ""
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._open = [Element("body", None, 0)]
        self._open_tags = Counter()
        self._unshown = 0
        self._in_link = False
        self._pieces = []
        self._links = 0
        self._linked = 0
        self._unlinked = 0
        self.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
        self.close()
        self._end_line()
        while self._open:
            self._close_innermost()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            if not self._unshown:
                self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close_innermost()
        elif not (attrs or tag in _HIDDEN_TAGS or self._open_tags[tag]):
            return
        if tag in _VOID_TAGS or tag == "html":
            return
        attributes = {} if tag == "body" else dict(attrs)
        if tag == "a" and "href" in attributes:
            self._in_link, self._links = True, self._links + 1
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or _HIDING_STYLE.search(attributes.get("style") or "")
        )
        if tag in _BLOCK_TAGS or is_hidden or self._open_tags[tag]:
            self._begin(tag, attributes, bool(is_hidden))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" or tag == "li" or tag in _BOILERPLATE_TAGS:
            self._in_link = False
        if tag in _BLOCK_TAGS and not self._unshown:
            self._end_line()
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._unshown:
            if self._open[-1].tag == "title" and not self.title:
                self.title = " ".join(data.split())
            return
        self._pieces.append(data)
        if self._in_link:
            self._linked += len(data.strip())
        else:
            self._unlinked += len(data.strip(_LINK_SEPARATORS))

    def _begin(self, tag: str, attributes: dict, is_hidden: bool) -> None:
        css_class = attributes.get("class") or ""
        boilerplate_markers = _BOILERPLATE_TAGS & {tag}
        if attributes:
            # Ignore heading ids: they repeat the heading text, so they could match a keyword by accident.
            attr_values = [
                css_class,
                attributes.get("role"),
                None if tag in HEADING_TAGS else attributes.get("id"),
            ]
            words = _WORD.findall(
                _QUALIFIER_CLASS.sub("", " ".join(filter(None, attr_values)))
            )
            boilerplate_markers |= _BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, words)
            )
        self._open.append(
            Element(
                tag,
                self._open[-1],
                len(self.lines),
                0,
                css_class,
                boilerplate_markers,
                is_hidden,
            )
        )
        self._open_tags[tag] += 1
        self._unshown += is_hidden

    def _close_innermost(self) -> str:
        if not self._unshown:
            self._end_line()
        element = self._open.pop()
        element.stop = len(self.lines)
        self._open_tags[element.tag] -= 1
        self._unshown -= element.is_unshown
        if element.stop > element.first:
            self.elements.append(element)
        return element.tag

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(
                        text, self._open[-1], self._links, self._linked, self._unlinked
                    )
                )
            self._pieces, self._links, self._linked, self._unlinked = [], 0, 0, 0
