"""Parse an HTML page into containers and text blocks, with ids for merging a site's pages.

A node's id hashes its path from the root: tag, id, classes and position among matching siblings.
Every container is a *presentation* node. Its direct text, including plain paragraphs and headings,
forms its *content* node. The parser tolerates unclosed and unmatched tags as browsers do.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Element roles inferred from the markup; FURNITURE means boilerplate. A named container inside the
# main content (BOX_IN_MAIN) may still be part of the site template.
UNDECLARED = "undeclared"
MAIN = "main"
BOX_IN_MAIN = "box"
FURNITURE = "furniture"

# HTML tags grouped by their function in a page.
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary "
    "tr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main "
    "menu nav ol section table td th ul".split()
)
_EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or ARIA role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe".split()
)
# Modifiers that exempt a name from keyword matching, as in "has-sidebar" or "tag-cookies".
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

_MAX_DEPTH = 48
_MAX_LINK_DENSITY = 0.8

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"class|hidden|id|role|style", re.IGNORECASE)


@dataclass
class Node:
    """A node in one page's tree. ``path`` holds the ids from the root down to the node itself."""

    path: tuple[int, ...]
    role: str
    children: list["Node"] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)


@dataclass
class _OpenElement:
    """An unclosed element on the parser stack. ``block`` is the depth of the nearest block."""

    tag: str
    node: Node
    block: int
    unseen: bool


class Outline:
    """A parsed page: the tree under ``root``, and (content node, text) ``blocks`` in page order.

    A content node's role is inferred from the markup alone. If a page marks its main content,
    everything outside it is treated as boilerplate.
    """

    def __init__(self, html: str, site_id: int):
        self.root = Node((site_id,), UNDECLARED)
        self._stack = [_OpenElement("", self.root, 0, False)]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._characters = Counter()
        self._linked = Counter()
        self._pending: list[str] = []
        self._found: list[tuple[Node, str]] = []

        parts = _MARKUP_PATTERN.split(html)
        self._read(parts[0])
        for closing_slash, tag, attributes, text in zip(
            *(parts[i::5] for i in (2, 3, 4, 5))
        ):
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
            if text:
                self._read(text)
        self._end_block()
        self.blocks = self._content_blocks()

    def _read(self, text: str) -> None:
        if not self._stack[-1].unseen:
            self._pending.append(text := unescape(text))
            if self._open_tags["a"]:
                self._linked[self._stack[-1].node.path[-1]] += len(text.strip())

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self._found.append((node := self._stack[-1].node, text))
            self._characters[node.path[-1]] += len(text) - text.count(" ")
        self._pending.clear()

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _EMPTY_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            if tag == "br":
                self._read(" ")
            elif tag == "hr":
                self._end_block()
            return
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._stack[self._stack[-1].block].tag in tags_to_close:
                self._pop_to(self._stack[-1].block)

        parent = self._stack[-1]
        names, role, hidden = _classify_element(tag, attributes, parent.node.role)
        skip_text = (
            parent.unseen
            or hidden
            or (not is_block and role == FURNITURE != parent.node.role)
        )
        node = parent.node
        if is_block and (names or tag in _CONTAINER_TAGS):
            node = self._child(parent.node, f"{tag} {names} {role}", role)
        self._stack.append(
            _OpenElement(
                tag, node, len(self._stack) if is_block else parent.block, skip_text
            )
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end_block()
        if self._open_tags[tag]:
            stop_depth = (
                0 if is_block or tag in _NON_TEXT_TAGS else self._stack[-1].block
            )
            for depth in range(len(self._stack) - 1, stop_depth, -1):
                if self._stack[depth].tag == tag:
                    self._pop_to(depth)
                    break

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open_tags[self._stack.pop().tag] -= 1

    def _child(self, parent: Node, label: str, role: str) -> Node:
        self._siblings[sibling_key := (parent.path[-1], label)] += 1
        hash_input = f"{label} {self._siblings[sibling_key]}".encode(errors="replace")
        node_id = xxhash.xxh64_intdigest(hash_input, parent.path[-1] % 2**64) - 2**63
        # Nodes deeper than _MAX_DEPTH keep their text, but their path omits the nearest ancestors.
        parent.children.append(
            child := Node((*parent.path[:_MAX_DEPTH], node_id), role)
        )
        return child

    def _content_blocks(self) -> list[tuple[Node, str]]:
        has_main = any(
            container.role in (MAIN, BOX_IN_MAIN) for container, _ in self._found
        )
        content_nodes, blocks = {}, []
        for container, text in self._found:
            if (key := container.path[-1]) not in content_nodes:
                is_link_dense = (
                    self._linked[key] > _MAX_LINK_DENSITY * self._characters[key]
                )
                is_boilerplate = container.role == UNDECLARED and (
                    has_main or is_link_dense
                )
                role = FURNITURE if is_boilerplate else container.role
                content_nodes[key] = self._child(container, f"#text {role}", role)
            content_nodes[key].texts.append(text)
            blocks.append((content_nodes[key], text))
        return blocks


def _classify_element(
    tag: str, attributes: str, parent_role: str
) -> tuple[str, str, bool]:
    """Return an element's id/class/ARIA names (digits removed), inferred role and hidden flag."""
    attr_values = {}
    if _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        attr_values = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
    hidden = tag in _NON_TEXT_TAGS or "hidden" in attr_values
    names, keywords = "", set()
    if attr_values:
        hidden = hidden or "display:none" in attr_values.get("style", "").replace(
            " ", ""
        )
        names = " ".join(
            attr_values[key] for key in ("id", "class", "role") if key in attr_values
        )
        word_sets = (set(re.findall("[a-z]+", name)) for name in names.split())
        keywords = keywords.union(
            *(words for words in word_sets if words.isdisjoint(_MODIFIER_KEYWORDS))
        )
        names = re.sub(r"\d+", "", names)

    is_page_header = (
        tag == "header" or "header" in names.split()
    ) and parent_role == UNDECLARED
    if tag == "main" or attr_values.get("role") == "main":
        role = MAIN
    elif (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    ):
        role = FURNITURE
    elif tag == "article" and parent_role != FURNITURE:
        role = MAIN
    else:
        role = (
            BOX_IN_MAIN
            if parent_role == MAIN and (names or tag == "div")
            else parent_role
        )
    return names, role, hidden
