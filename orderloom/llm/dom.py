"""Parse HTML into a tree of block-level elements with text blocks as leaves."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"

# HTML tags grouped by their effect on text flow.
LAYOUT_TAGS = frozenset(
    "article aside center dialog div footer form header main nav section table tbody td tr".split()
)
PROSE_TAGS = frozenset(f"{TEXT} blockquote dd dt h2 h3 h4 h5 h6 li p pre".split())
_OTHER_BLOCK_TAGS = "address caption details dl fieldset figcaption figure h1 hgroup menu ol summary tfoot th thead ul"
_BLOCK_TAGS = LAYOUT_TAGS | PROSE_TAGS | frozenset(_OTHER_BLOCK_TAGS.split())
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags and class, id or role keywords that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(ad|advert|advertisement|alert|banner|breadcrumb|comment|complementary"
    r"|consent|contentinfo|cookie|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|pagination|popup|promo|related|reply|replies|share|sidebar|social|sponsor|sponsored|subscribe)s?(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DIGITS = re.compile(r"\d+")

# Text in deeper elements is attached to the ancestor at this depth, similar to browser behavior.
_MAX_DEPTH = 120


class Block(NamedTuple):
    """A text block starting at character `offset` in the text of page number `page`."""

    page: int
    offset: int
    text: str
    link_chars: int


@dataclass(eq=False)
class Node:
    """A tree node for one element or several aligned elements. Only nodes with equal labels can be aligned."""

    tag: str
    label: str
    marked_aside: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def walk(self, asides: bool = True) -> Iterator["Node"]:
        """Yield this node and its descendants, skipping boilerplate subtrees if `asides` is false."""
        stack = [self]
        while stack:
            node = stack.pop()
            if asides or not node.marked_aside:
                yield node
                stack += node.children

    def all_blocks(self, asides: bool = True) -> list[Block]:
        """Return the text blocks of all nodes visited by `walk`."""
        return [block for node in self.walk(asides) for block in node.blocks]


def strip_digits(text: str) -> str:
    """Remove digits to ignore counters and serial numbers that vary between pages."""
    return _DIGITS.sub("", text)


def parse(html: str, page: int = 0) -> Node:
    """Parse possibly malformed HTML into a tree, skipping text in scripts, styles, controls and hidden elements."""
    builder = _TreeBuilder(page)
    # Browsers treat marked sections as comments, but the standard library parser rejects unknown ones.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    for node in builder.around_headline:
        # A form or a class such as "sidebar-left" that contains most of the page is a layout wrapper, not boilerplate.
        if 2 * sum(len(block.text) for block in node.all_blocks()) > builder.chars:
            node.marked_aside, node.label = False, f"{node.label} frame"
    return builder.root


class _OpenElement(NamedTuple):
    """An unclosed element and the parser state for its text."""

    tag: str
    node: Node
    unread: bool = False
    in_link: bool = False
    in_article: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self, page: int):
        super().__init__()
        self.root = Node("body", "body")
        self.chars = 0
        self.around_headline: set[Node] = set()
        self._page = page
        self._open = [_OpenElement("body", self.root)]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag not in _IGNORED_TAGS:
            self._begin(tag, {name: (value or "").lower() for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        current_node = self._open[-1].node
        for depth in range(len(self._open) - 1, 0, -1):
            element = self._open[depth]
            if element.tag == tag:
                # A misnested formatting tag does not close the blocks opened inside it.
                if tag in _BLOCK_TAGS or tag == "a" or element.node is current_node:
                    if self._open[depth - 1].node is not current_node:
                        self.end_block()
                    del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        current_element = self._open[-1]
        if not current_element.unread:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if current_element.in_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = Block(
                self._page, self.chars, text, min(self._link_chars, len(text))
            )
            self._open[-1].node.children.append(Node(TEXT, TEXT, blocks=[block]))
            self.chars += len(text)
        self._pieces, self._link_chars = [], 0

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and (
            open_tag := self._innermost_block()
        ) in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self.handle_endtag(open_tag)
        parent = self._open[-1]
        attr_text = (
            " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        is_boilerplate = bool(attr_text and _BOILERPLATE_PATTERN.search(attr_text))
        skip_text = parent.unread or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        node = parent.node
        if is_block and not skip_text:
            self.end_block()
        if len(self._open) >= _MAX_DEPTH and skip_text == parent.unread:
            return
        if is_block and not skip_text:
            is_article_header = parent.in_article and (
                tag == "header" or "header" in attr_text
            )
            is_boilerplate = (
                is_boilerplate or tag in _BOILERPLATE_TAGS or tag == "form"
            ) and not is_article_header
            name = (
                strip_digits(attr_text).split()[:1]
                if tag not in PROSE_TAGS or "class" in attributes
                else []
            )
            node = Node(
                tag, " ".join([tag, *name, *["aside"] * is_boilerplate]), is_boilerplate
            )
            parent.node.children.append(node)
        self._open.append(
            _OpenElement(
                tag,
                node,
                skip_text,
                parent.in_link or tag == "a",
                parent.in_article or tag == "article",
            )
        )
        if tag in ("h1", "main"):
            ancestors = (element.node for element in self._open)
            self.around_headline.update(
                node
                for node in ancestors
                if node.marked_aside and node.tag not in _BOILERPLATE_TAGS
            )

    def _innermost_block(self) -> str | None:
        tags = (element.tag for element in reversed(self._open))
        return next(
            (tag for tag in tags if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS),
            None,
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
