"""Wrapper induction: separate a site's shared template from the content that varies between its pages.

The DOM trees are merged into a single tree, the wrapper, by simple tree matching (Yang, 1991).
Each leaf is a slot containing the text that the pages have at that position.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from orderloom.llm.dom import LAYOUT_TAGS, PROSE_TAGS, Block, Node, parse, strip_digits

# Above this count, siblings with the same label are treated as a list and merged into one wrapper node.
_LIST_LENGTH = 8
# Fraction of pages that must agree for a slot or a text to count as constant.
_CONSTANT_SHARE = 0.8
# Two pages are enough to mark a layout slot as constant. Articles and variable slots need more to rule out chance.
_PAGES_BEYOND_CHANCE = 4
_MENU_LINK_SHARE = 0.7
# A node is the article, rather than an outer container, if its direct paragraphs hold this fraction of its text.
_OWN_PROSE_SHARE = 0.1
_PEER_SHARE = 0.6
_CAPTIONED_BLOCK_WEIGHT = 0.2


class Matching(NamedTuple):
    """A linked list of matched child pairs in reverse order, with the total number of matched nodes."""

    size: int = 0
    earlier: "Matching | None" = None
    pair: "tuple[Node, Node, Matching] | None" = None


def match_children(left: Node, right: Node) -> Matching:
    """Find the maximum matching that preserves labels, parents and sibling order (simple tree matching)."""
    common_labels = {child.label for child in left.children} & {
        child.label for child in right.children
    }
    right_children = [child for child in right.children if child.label in common_labels]
    prev_row = [Matching()] * (len(right_children) + 1)
    for child in (child for child in left.children if child.label in common_labels):
        row = prev_row[:1]
        for column, right_child in enumerate(right_children):
            best = (
                prev_row[column + 1]
                if prev_row[column + 1].size >= row[column].size
                else row[column]
            )
            if child.label == right_child.label:
                subtree_matching = match_children(child, right_child)
                if (
                    size := prev_row[column].size + 1 + subtree_matching.size
                ) > best.size:
                    best = Matching(
                        size, prev_row[column], (child, right_child, subtree_matching)
                    )
            row.append(best)
        prev_row = row
    return prev_row[-1]


class Page(NamedTuple):
    """A parsed page. `number` identifies it within a cohort, and duplicate pages have the same `texts`."""

    number: int
    tree: Node
    texts: frozenset[str]

    @classmethod
    def of(cls, html: str, number: int) -> "Page":
        tree = parse(html, number)
        texts = frozenset(block.text for block in tree.all_blocks(asides=False))
        _merge_repeated_siblings(tree)
        return cls(number, tree, texts)


def extract_main_texts(pages: Sequence[str]) -> list[str]:
    """Extract the article text from each HTML page of one site, with blocks separated by blank lines."""
    return extract_articles(
        [Page.of(html, number) for number, html in enumerate(pages)]
    )


def extract_articles(pages: Sequence[Page]) -> list[str]:
    """Like `extract_main_texts`, but for parsed pages. Their trees are mutated and cannot be reused."""
    texts_by_page: dict[int, list[str]] = {page.number: [] for page in pages}
    for block in sorted(_Wrapper(pages).content()):
        texts_by_page[block.page].append(block.text)
    return ["\n\n".join(texts) for texts in texts_by_page.values()]


def _merge_nodes(node: Node, other: Node, matching: Matching) -> None:
    """Merge the text blocks of `other` into `node`. Unmatched children are inserted as optional nodes."""
    node.blocks += other.blocks
    matches = {}
    while matching.pair:
        _merge_nodes(*matching.pair)
        matches[matching.pair[1]] = matching.pair[0]
        matching = matching.earlier
    if len(matches) < len(other.children):
        insert_after, last_match = defaultdict(list), None
        for child in other.children:
            if child in matches:
                last_match = matches[child]
            else:
                insert_after[last_match].append(child)
        node.children = insert_after[None] + [
            item for child in node.children for item in (child, *insert_after[child])
        ]


def _merge_repeated_siblings(node: Node) -> tuple:
    """Merge repeated siblings so pages align regardless of paragraph count; return the structural signature."""
    if len(node.children) < 2:
        return node.label, *map(_merge_repeated_siblings, node.children)
    label_counts = Counter(child.label for child in node.children)
    unique_children: dict[object, Node] = {}
    for child in node.children:
        signature = _merge_repeated_siblings(child)
        merge_by_label = (
            child.tag in PROSE_TAGS or label_counts[child.label] > _LIST_LENGTH
        )
        target = unique_children.setdefault(
            child.label if merge_by_label else signature, child
        )
        if target is not child:
            _merge_nodes(target, child, match_children(target, child))
    node.children = list(unique_children.values())
    return node.label, *unique_children


class _Wrapper:
    def __init__(self, pages: Sequence[Page]):
        self._root = parse("")
        # Count duplicate pages once, otherwise their article would be classified as boilerplate.
        canonical_pages: dict[frozenset[str], int] = {}
        self._voter: dict[int, int] = {}
        for number, tree, texts in pages:
            self._voter[number] = canonical_pages.setdefault(texts, number)
            _merge_nodes(self._root, tree, match_children(self._root, tree))
        self._weight: dict[Node, float] = defaultdict(float)
        self._weigh(self._root)

    def content(self) -> list[Block]:
        return [
            block
            for region in self._regions(self._root)
            for block in self._varying(region, in_article=False)
        ]

    def _votes(self, blocks: list[Block]) -> Counter[str]:
        return Counter(
            text
            for text, _ in {(block.text, self._voter[block.page]) for block in blocks}
        )

    def _voters(self, blocks: list[Block]) -> int:
        return len({self._voter[block.page] for block in blocks})

    def _weigh(self, node: Node) -> float:
        """Record the subtree's weight: its non-link character count, over texts unique to one page in their slot."""
        if not node.marked_aside:
            counts = self._votes(node.blocks)
            own_weight = sum(
                len(block.text) - block.link_chars
                for block in node.blocks
                if counts[block.text] == 1
            )
            weight = own_weight + sum(map(self._weigh, node.children))
            self._weight[node] = (
                weight * _CAPTIONED_BLOCK_WEIGHT if self._is_captioned(node) else weight
            )
        return self._weight[node]

    def _is_captioned(self, node: Node) -> bool:
        """Check for a container with a constant heading, such as "12 comments". Article headings vary by page."""
        if (
            node.tag not in LAYOUT_TAGS
            or not node.children
            or node.children[0].tag not in ("h2", "h3", "h4", "h5")
        ):
            return False
        headings = node.children[0].all_blocks()
        return (
            self._voters(headings) > 1
            and len({strip_digits(block.text) for block in headings}) == 1
        )

    def _regions(self, node: Node) -> Iterator[Node]:
        """Yield the article's nodes by descending into the subtrees with the most page-specific text."""
        weights = self._weight
        top_child = max(node.children, key=weights.__getitem__, default=None)
        prose_weight = sum(
            weights[child] for child in node.children if child.tag in PROSE_TAGS
        )
        has_headline = any(
            child.tag == "h1" and weights[child] for child in node.children
        )
        is_article = (
            node.tag == "article"
            or has_headline
            or prose_weight >= _OWN_PROSE_SHARE * weights[node]
        )
        if is_article or top_child is None or top_child.tag not in LAYOUT_TAGS:
            yield node
            return
        match_label = top_child.label not in ("div", "table", "td", "tr")
        for child in node.children:
            if weights[child] >= _PEER_SHARE * weights[top_child] or (
                match_label and child.label == top_child.label
            ):
                yield from self._regions(child)
            else:
                yield from (
                    element
                    for element in child.walk(asides=False)
                    if element.tag == "h1" and weights[element]
                )

    def _varying(self, node: Node, in_article: bool) -> Iterator[Block]:
        """Yield the blocks under `node`, excluding constant text, menus, captioned containers and marked asides."""
        in_article = in_article or node.tag == "article"
        top_child = max(node.children, key=self._weight.__getitem__, default=None)
        for child in node.children:
            if child.blocks:
                if node.tag == "h1" or not _is_menu(child.blocks):
                    yield from self._without_constants(
                        child.blocks, _PAGES_BEYOND_CHANCE if in_article else 2
                    )
            elif not child.marked_aside and (
                in_article or child is top_child or not self._is_captioned(child)
            ):
                yield from self._varying(child, in_article)

    def _without_constants(self, blocks: list[Block], min_pages: int) -> list[Block]:
        counts = self._votes(blocks)
        pages = self._voters(blocks)
        unique_blocks = [block for block in blocks if counts[block.text] == 1]
        if (
            pages >= min_pages
            and pages - self._voters(unique_blocks) >= _CONSTANT_SHARE * pages
        ):
            return []
        varying = [
            block
            for block in blocks
            if counts[block.text] < max(_PAGES_BEYOND_CHANCE, _CONSTANT_SHARE * pages)
        ]
        # If most of the text in a variable slot is shared, treat the pages as revisions of one article.
        return varying if 2 * _count_chars(varying) >= _count_chars(blocks) else blocks


def _is_menu(blocks: list[Block]) -> bool:
    return sum(block.link_chars for block in blocks) > _MENU_LINK_SHARE * _count_chars(
        blocks
    )


def _count_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
