"""Split an HTML page into text blocks, each linked to its element in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

ARTICLE = "article"
BOILERPLATE = "boilerplate"
HEADER = "header"

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = _HEADING_TAGS | frozenset("p pre blockquote li dt dd".split())

# HTML tag categories: block-level elements, void elements, and elements whose content is not rendered as text.
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside body caption center details dialog div dl fieldset figcaption figure footer form header "
    "hgroup hr html main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}

# Keywords matched against an element's tag and its class, id, role and itemprop tokens. The first matching role wins.
_ROLE_KEYWORDS = {
    BOILERPLATE: frozenset(
        "nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination pager footer foot contentinfo "
        "copyright legal aside sidebar side rail complementary widget related recommended trending tags share sharing "
        "social byline meta notice alert cookie cookies consent gdpr dialog modal popup paywall banner ad ads advert "
        "adverts advertisement advertising promo sponsor sponsored form search login signup subscribe newsletter "
        "comment comments reply replies respond discussion".split()
    ),
    HEADER: frozenset("header masthead".split()),
    ARTICLE: frozenset("article main content post entry story".split()),
}
_ROLE_ATTRIBUTES = ("class", "id", "role", "itemprop")
# State classes such as "has-sidebar" describe the surrounding page, not the element itself.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# No code point has this many digits, and Python raises when parsing an integer with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{32,}")


@dataclass(eq=False)
class Element:
    """An HTML element. `role` is inferred from its own markup, and `path` identifies its tag and class path."""

    tag: str
    parent: "Element | None" = None
    role: str | None = None
    path: int = 0
    has_class: bool = False
    is_shown: bool = True
    in_link: bool = False
    has_breaks: bool = False
    # The nearest ancestor that starts a block, or None if this element starts one itself.
    host: "Element | None" = None


@dataclass
class Block:
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.element.tag in _HEADING_TAGS


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks and the block elements in document order. Never raises on malformed HTML."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            "&#65533", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    # Unparsed input that starts with an angle bracket is a truncated tag or comment, so don't flush it as text.
    if not re.match("<[A-Za-z!/?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._paths: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].is_shown == self._host().is_shown:
            while (
                container := self._host()
            ).tag == "p" or container.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(container.tag)
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._host().has_breaks = True
                self.handle_data(" ")
            return
        attributes = dict(attrs)
        parent = self._open[-1]
        container = self._host()
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        path = self._paths.setdefault(
            (container.path, tag, attributes.get("class")), len(self._paths) + 1
        )
        is_shown = parent.is_shown and not is_hidden
        in_link = parent.in_link or "href" in attributes
        element = Element(
            tag,
            container,
            _infer_role(tag, attributes),
            path,
            "class" in attributes,
            is_shown,
            in_link,
        )
        if tag in _BLOCK_TAGS or (is_shown and element.role == BOILERPLATE):
            self.end_block()
            self.elements.append(element)
        else:
            element.host = container
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self.handle_data(" " if tag in ("p", "br") else "")
            return
        while True:
            innermost = self._open[-1]
            if innermost.host is None:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if innermost.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_shown:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a new block, unless it is blank."""
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1.0), self._host())
            )
        self._pieces, self._linked = [], 0

    def _host(self) -> Element:
        return self._open[-1].host or self._open[-1]


def _infer_role(tag: str, attributes: dict[str, str | None]) -> str | None:
    tokens = [tag]
    if attributes and tag not in ("html", "body", "main"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in _ROLE_ATTRIBUTES
        )
        tokens += map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", attribute_text)),
        )
    for role, keywords in _ROLE_KEYWORDS.items():
        if not keywords.isdisjoint(tokens):
            return role
    return None
