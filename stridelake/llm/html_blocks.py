"""Parse an HTML page into blocks of visible text, annotated with markup features. Malformed HTML is tolerated."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Python rejects int conversion of thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Tags grouped by how they are parsed and rendered.
_RAW_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "template svg canvas object audio video select datalist button".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set("p blockquote pre".split())
_BOILERPLATE_TAGS = set("nav header footer aside menu dialog".split())
_BLOCK_TAGS = (_PROSE_TAGS | _BOILERPLATE_TAGS).union(
    """address article body caption center dd details div dl dt fieldset figcaption figure form hgroup hr html legend
    li main ol section summary table tbody td tfoot th thead tr ul""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TAGS
}

# Keywords in a class, id or role that indicate boilerplate, and those that indicate main content.
_BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_NAMES = set("article content entry main post story".split())

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `box` is the nearest ancestor-or-self that starts a text block."""

    tag: str
    parent: Element | None = None
    box: Element | None = None
    invisible: bool = False
    in_link: bool = False
    furniture: bool = False
    region: int = UNMARKED
    chars: int = 0
    holds_title: bool = False
    claims_content: bool = False
    in_densest: bool = False

    @property
    def container(self) -> Element:
        """The enclosing block element, or the element itself for the root."""
        return self.parent.box if self.parent else self


@dataclass(slots=True)
class Block:
    text: str
    link_share: float
    box: Element

    @property
    def is_prose(self) -> bool:
        return self.box.tag in _PROSE_TAGS

    @property
    def is_heading(self) -> bool:
        return self.box.tag in _HEADING_TAGS


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(
        tag,
        parent,
        parent.box,
        parent.invisible or tag in _INVISIBLE_TAGS,
        parent.in_link,
    )
    names: list[set[str]] = []
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role", "itemprop") and tag not in ("html", "body"):
            names += (
                set(map(str.lower, _NAME_PART.findall(token)))
                for token in _STATE_CLASS.sub("", value).split()
            )
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            element.invisible = tag not in ("html", "body")
        elif name == "href":
            element.in_link = True
    non_boilerplate = [words for words in names if words.isdisjoint(_BOILERPLATE_NAMES)]
    element.claims_content = tag not in _PROSE_TAGS and any(
        words & _CONTENT_NAMES for words in non_boilerplate
    )
    # Skip headings, whose ids derive from their text, and highlighted code, which uses classes such as "comment".
    has_boilerplate_name = (
        tag not in _HEADING_TAGS
        and parent.box.tag != "pre"
        and len(non_boilerplate) < len(names)
    )
    element.furniture = (
        has_boilerplate_name or tag == "form" or tag in _BOILERPLATE_TAGS
    )
    if element.furniture or tag in _BLOCK_TAGS:
        element.box = element
        is_main = tag == "main" or element.claims_content
        element.region = (
            IN_ARTICLE if tag == "article" else IN_MAIN if is_main else UNMARKED
        )
    return element


class _BlockParser:
    def __init__(self) -> None:
        root = Element("")
        root.box = self.current = root
        self.elements: list[Element] = []
        self.blocks: list[Block] = []
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = 0

    def text(self, text: str) -> None:
        if text and not self.current.invisible:
            self.pieces.append(html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)))
            self.linked += len(self.pieces[-1].strip()) if self.current.in_link else 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append(
                Block(text, min(self.linked / len(text), 1), self.current.box)
            )
            self.current.box.chars += len(text)
        self.pieces, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self.current.box.tag, ()):
            self.close(self.current.box.tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            self.text(" " if tag in ("br", "hr") else "")
            return
        element = _create_element(tag, attributes, self.current)
        if element.box is element:
            self.end_block()
        self.current = element
        self.elements.append(element)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_block()
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > remaining >= 0:
            if self.current.box is self.current:
                self.end_block()
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent


def _propagate_flags(elements: list[Element], page_chars: int) -> None:
    """Propagate each element's boilerplate flag and region to its descendants."""
    for element in reversed(elements):
        element.holds_title |= element.tag in ("h1", "main")
        element.parent.holds_title |= element.holds_title
        element.parent.chars += element.chars
    for element in elements:
        parent = element.parent
        # A form or block with most of the text is a page wrapper if it contains the title or also has a content name.
        may_be_wrapper = (
            element.holds_title or element.claims_content
        ) and element.tag not in _BOILERPLATE_TAGS
        is_wrapper = may_be_wrapper and 2 * element.chars > page_chars
        in_article_header = (
            parent.tag == "header"
            and parent.region == IN_ARTICLE
            and not parent.parent.furniture
        )
        is_headline = in_article_header and element.tag in _HEADING_TAGS
        element.furniture = (element.furniture and not is_wrapper) or (
            parent.furniture and not is_headline
        )
        element.region = max(element.region, parent.region)


def _flag_densest_element(elements: list[Element], blocks: list[Block]) -> None:
    """Flag the element with the most non-link text in itself and its direct children, and all its descendants."""
    non_link_chars: Counter[Element] = Counter()
    for block in blocks:
        if not block.box.furniture:
            for container in dict.fromkeys([block.box, block.box.container]):
                non_link_chars[container] += len(block.text) * (1 - block.link_share)
    for densest, _ in non_link_chars.most_common(1):
        densest.in_densest = True
    for element in elements:
        element.in_densest |= element.parent.in_densest


def text_blocks(page: str) -> list[Block]:
    """Extract text blocks in document order, with entities decoded and whitespace collapsed. Runs in linear time."""
    parser = _BlockParser()
    position = 1 if page.startswith("\ufeff") else 0
    while match := _TAG.search(page, position):
        parser.text(page[position : match.start()])
        position = match.end()
        tag = (match[2] or "").lower()
        if match[1]:
            parser.close(tag)
        elif tag in _RAW_END_TAG_PATTERNS and not match[3].endswith("/"):
            position = _RAW_END_TAG_PATTERNS[tag].search(page, position).end()
        elif tag:
            parser.open(tag, match[3])
    parser.text(page[position:])
    parser.end_block()
    _propagate_flags(parser.elements, sum(len(block.text) for block in parser.blocks))
    _flag_densest_element(parser.elements, parser.blocks)
    return parser.blocks
