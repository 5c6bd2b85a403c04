"""Parse a web page into a tree of layout elements and their text blocks. Accepts malformed HTML."""

import collections
import html
import re
from dataclasses import dataclass, field

import xxhash

# Deeper elements are merged into their ancestor at this depth; their text is preserved.
_MAX_DEPTH = 64
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*" | =\s*'[^']*' | [^>])*)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Element categories, following the HTML standard.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SECTION_TAGS = frozenset(
    "article aside center dialog div footer form header main nav section".split()
)
_LIST_AND_CELL_TAGS = frozenset("dl menu ol table td ul".split())
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dt fieldset figcaption figure hgroup hr legend li p pre"
    " summary tbody tfoot th thead tr".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _SECTION_TAGS | _LIST_AND_CELL_TAGS | _PARAGRAPH_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)
# Boilerplate is identified by tag, or by a keyword in the class, id or role attribute.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " copyright dialog foot footer gdpr login masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo recommended related replies reply search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar trending".split()
)


@dataclass(slots=True)
class Node:
    """A layout element whose ``key`` is stable across the pages of a site."""

    key: int
    parent: int = -1
    depth: int = 0
    in_article: bool = False
    is_furniture: bool = False
    child_labels: list[str] = field(default_factory=list)
    n_namesakes: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class Block:
    """A paragraph, heading or table cell with normalised whitespace."""

    node: int
    text: str
    link_chars: int
    is_headline: bool


def hash_text(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of the text, so that it fits in a signed bigint column."""
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


class Outline:
    """A parsed page: ``nodes`` with parents before children, and ``blocks`` in document order."""

    def __init__(self, site: str, page: str):
        self.nodes = [Node(hash_text(site))]
        self.blocks: list[Block] = []
        # Stack of open elements: (tag, node index, stack index of the innermost block element).
        self._open = [("", 0, 0)]
        self._places = collections.defaultdict(list)
        self._main_nodes = []
        self._pieces, self._link_chars = [], 0
        pos = 0
        while markup := _MARKUP.search(page, pos):
            if markup.start() > pos:
                self._add_text(page[pos : markup.start()])
            pos = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(page, pos).end()
            elif tag and tag not in _DOCUMENT_TAGS:
                self._start(tag, attributes)
        self._add_text(page[pos:])
        self._end_block()
        self._mark_furniture()
        self._confine_to_article()

    def _add_text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(html.unescape(text))
            if self._places["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            node_idx = self._open[self._open[-1][2]][1]
            is_headline = bool(self._places["h1"])
            self.blocks.append(
                Block(node_idx, text, min(self._link_chars, len(text)), is_headline)
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[self._open[-1][2]][0] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(self._open[-1][2])
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._end(tag)
        if (
            tag in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        _, node_idx, block_stack_idx = self._open[-1]
        if node_idx is not None:
            label, is_boilerplate = _classify_element(
                tag, attributes, self.nodes[node_idx].in_article
            )
            if tag in _BLOCK_TAGS:
                node_idx = self._enter(node_idx, tag, label, is_boilerplate)
                block_stack_idx = len(self._open)
            elif is_boilerplate:
                # Inline boilerplate, such as a button, gets no node, so its text is dropped.
                node_idx = None
        self._places[tag].append(len(self._open))
        self._open.append((tag, node_idx, block_stack_idx))

    def _enter(
        self, parent_idx: int, tag: str, label: str, is_boilerplate: bool
    ) -> int:
        """Return a block element's node index: a new node for layout, the parent for body text."""
        parent = self.nodes[parent_idx]
        parent.child_labels.append(label)
        is_layout = tag in _SECTION_TAGS or (
            tag in _LIST_AND_CELL_TAGS and not parent.in_article
        )
        is_named = label != tag and tag not in _HEADING_TAGS
        if not is_boilerplate and (
            not (is_layout or is_named) or parent.depth >= _MAX_DEPTH
        ):
            return parent_idx
        parent.n_namesakes[label] = occurrence = parent.n_namesakes.get(label, 0) + 1
        in_article = parent.in_article or tag in ("article", "main")
        key = hash_text(f"{label} {occurrence}", parent.key)
        self.nodes.append(
            Node(key, parent_idx, parent.depth + 1, in_article, is_boilerplate)
        )
        if tag == "main":
            self._main_nodes.append(len(self.nodes) - 1)
        return len(self.nodes) - 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        stack_indices = self._places[tag]
        # An inline end tag cannot close a block that was opened inside the element.
        if stack_indices and (
            tag in _BLOCK_TAGS or stack_indices[-1] > self._open[-1][2]
        ):
            self._close_from(stack_indices[-1])

    def _close_from(self, stack_idx: int) -> None:
        while len(self._open) > stack_idx:
            self._places[self._open.pop()[0]].pop()

    def _mark_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants.

        Wrappers around the main content, such as a page-wide form or "has-sidebar", are exempt.
        """
        char_counts = [0] * len(self.nodes)
        headline_containers = set()
        main_containers = set(self._main_nodes)
        for block in self.blocks:
            char_counts[block.node] += (
                0 if block.is_headline else len(block.text) - block.link_chars
            )
            if block.is_headline:
                headline_containers.add(block.node)
        total_chars = sum(char_counts)
        for node_idx in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[node_idx]
            char_counts[node.parent] += char_counts[node_idx]
            for containers in (headline_containers, main_containers):
                if node_idx in containers:
                    containers.add(node.parent)
            if node_idx in main_containers or (
                node_idx in headline_containers
                and 2 * char_counts[node_idx] > total_chars
            ):
                node.is_furniture = False
        for node in self.nodes[1:]:
            node.is_furniture |= self.nodes[node.parent].is_furniture

    def _confine_to_article(self) -> None:
        """Flag non-article nodes as boilerplate if the article has the headline or most text."""
        content_blocks = [
            block for block in self.blocks if not self.nodes[block.node].is_furniture
        ]
        article_blocks = [
            block for block in content_blocks if self.nodes[block.node].in_article
        ]
        has_headline = any(block.is_headline for block in article_blocks)
        if has_headline or 2 * _count_non_link_chars(
            article_blocks
        ) > _count_non_link_chars(content_blocks):
            exempt_nodes = (
                set()
                if has_headline
                else {block.node for block in content_blocks if block.is_headline}
            )
            for node_idx, node in enumerate(self.nodes):
                node.is_furniture |= (
                    not node.in_article and node_idx not in exempt_nodes
                )


def _count_non_link_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return an element's style label and whether it is boilerplate.

    The label is the tag followed by the words in its class, id and role, ignoring their digits.
    """
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article)
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or (tag not in _HEADING_TAGS and not _BOILERPLATE_WORDS.isdisjoint(words))
        or ("header" in (tag, *words) and not in_article)
    )
    return " ".join([tag, *words]), is_boilerplate
