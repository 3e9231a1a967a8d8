"""Parse possibly malformed HTML into a tree of block elements with text at the leaves."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

from inkweave.llm.batches import bounded_cache

MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea)(?=[\s/>])[^>]*+.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Character references far beyond the Unicode range, which can exceed Python's int digit limit.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{99,};?")
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?comments(?: \(\d+\))?:?", re.IGNORECASE
)
NAME_PART_PATTERN = re.compile(r"[a-z]+")
# From this depth on, an element nested in another with the same tag is flattened: its children move
# to its parent and inherit its boilerplate level. This bounds the height of the tree.
MAX_DEPTH = 100

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (HEADING_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS).union(
    """address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p
    pre summary tfoot th thead ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# Maps a start tag to the open tags it implicitly closes and the tags that bound the search scope.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that also mark boilerplate when used as a prefix, as in `ad-leaderboard`.
BOILERPLATE_PREFIXES = frozenset(
    "ad ads advert advertisement comment comments promo sponsored".split()
)
COMMENT_NAMES = frozenset("comment comments replies".split())
# Words that only describe layout or position, such as `bar` in `cookie-bar`.
LAYOUT_NAMES = frozenset(
    """area articles bar block body bottom box button buttons container content form icons inner
    item items left links list main panel posts right section signup slot stories text top unit wrap
    wrapper""".split()
)
# Words that indicate an element's features or topic rather than its type, as in `has-sidebar`.
MODIFIER_NAMES = frozenset(
    "category closed disabled enabled free has layout no open tag topic with without".split()
)
TEXT_LABEL = "#text"


class BoilerplateLevel(IntEnum):
    """How strongly an element's markup indicates that it is boilerplate."""

    NONE = 0
    HINTED = 1
    NAMED = 2
    COMMENTS = 3


class Node(NamedTuple):
    """A tree node. Leaves hold `texts`, one per block; adjacent similar paragraphs share a leaf.

    `label` is the tag, followed by a dot and the first word of the class or id if there is one.
    Likely boilerplate, such as a menu or an advert, keeps its text and has its `BoilerplateLevel`
    recorded in `doubt`.
    """

    label: str
    texts: list[str]
    link_chars: int
    children: list[Node]
    doubt: int = BoilerplateLevel.NONE

    @property
    def tag(self) -> str:
        """The tag name, or `TEXT_LABEL` for a bare text node alongside other blocks."""
        return self.label.partition(".")[0]

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


class _OpenElement(NamedTuple):
    tag: str
    label: str
    doubt: BoilerplateLevel
    is_hidden: bool
    children: list[Node]


def _is_comment_section(node: Node) -> bool:
    """Return whether `node` starts with a heading for reader comments."""
    if not node.children or node.children[0].tag not in HEADING_TAGS:
        return False
    return any(map(COMMENTS_HEADING_PATTERN.fullmatch, node.children[0].texts))


def _classify_name(words: list[str]) -> BoilerplateLevel:
    """Classify a name by its last non-layout word: `share-price` is a price, not a share button."""
    if BOILERPLATE_NAMES.isdisjoint(words):
        return BoilerplateLevel.NONE
    head_word = next(word for word in reversed(words) if word not in LAYOUT_NAMES)
    is_boilerplate = head_word in BOILERPLATE_NAMES or words[0] in BOILERPLATE_PREFIXES
    if not is_boilerplate or not MODIFIER_NAMES.isdisjoint(words):
        return BoilerplateLevel.HINTED
    return (
        BoilerplateLevel.NAMED
        if COMMENT_NAMES.isdisjoint(words)
        else BoilerplateLevel.COMMENTS
    )


@bounded_cache(4096)
def _classify_element(tag: str, names: str) -> tuple[str, BoilerplateLevel]:
    """Return an element's label and boilerplate level, based on its tag, classes, id and role."""
    words = list(filter(None, map(NAME_PART_PATTERN.findall, names.split())))
    level = max(map(_classify_name, words), default=BoilerplateLevel.NONE)
    if tag in BOILERPLATE_TAGS:
        level = max(level, BoilerplateLevel.NAMED)
    elif tag in HEADING_TAGS or tag in ("th", "thead", "tr"):
        level = min(level, BoilerplateLevel.HINTED)
    return f"{tag}.{words[0][0]}" if words else tag, level


def _is_named_after_its_heading(node: Node) -> bool:
    """Return whether `node` is a section like `<section id=advertising><h2>Advertising</h2>`."""
    if (
        node.tag != "section"
        or not node.children
        or node.children[0].tag not in HEADING_TAGS
    ):
        return False
    name = node.label.partition(".")[2]
    return any(text.lower().startswith(name) for text in node.children[0].texts)


class _TreeBuilder:
    def __init__(self) -> None:
        self.stack = [_OpenElement("body", "body", BoilerplateLevel.NONE, False, [])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

    def text(self, raw_text: str) -> None:
        if not self.stack[-1].is_hidden:
            self._pieces.append(
                html.unescape(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
            )
            self._link_chars += len(raw_text) * self._in_link

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        attributes = (
            dict(ATTRIBUTE_PATTERN.findall(raw_attrs.lower())) if raw_attrs else {}
        )
        names = [
            attributes[key] for key in ("class", "id", "role") if key in attributes
        ]
        label, level = _classify_element(tag, " ".join(names))
        is_hidden = tag in NON_TEXT_TAGS or "hidden" in attributes
        is_hidden |= "style" in attributes and bool(
            HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            self._end_implied(tag)
        elif not (
            is_hidden := is_hidden or level >= BoilerplateLevel.NAMED
        ) or raw_attrs.endswith("/"):
            self._in_link |= tag == "a" and "href" in attributes
            return
        is_hidden |= self.stack[-1].is_hidden
        self._depths[tag].append(len(self.stack))
        self.stack.append(_OpenElement(tag, label, level, is_hidden, []))

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_block()
        self._in_link &= tag != "a" and tag not in CONTAINER_TAGS
        if depth := self._innermost(tag):
            self.close_to(depth)

    def close_to(self, depth: int) -> Node:
        """Close open elements from the innermost through the one at `depth`, and return its node."""
        while True:
            self._end_block()
            element = self.stack.pop()
            del self._depths[element.tag][-1:]
            node = self._finished(element)
            self._in_link &= node.doubt < BoilerplateLevel.NAMED
            if self.stack and not element.is_hidden:
                if node.children and self._innermost(element.tag) >= MAX_DEPTH:
                    self._hand_on(node)
                else:
                    self._attach(node)
            if len(self.stack) == depth:
                return node

    def _innermost(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        return depths[-1] if (depths := self._depths.get(tag)) else 0

    def _end_implied(self, tag: str) -> None:
        if self.stack[-1].tag == "p":
            self.close_to(len(self.stack) - 1)
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._innermost, tags)) for tags in IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self.close_to(close_depth)

    def _end_block(self) -> None:
        if self._pieces and not self.stack[-1].is_hidden:
            if block := " ".join("".join(self._pieces).split()):
                self._attach(
                    Node(TEXT_LABEL, [block], min(self._link_chars, len(block)), [])
                )
            self._pieces, self._link_chars = [], 0

    def _attach(self, node: Node) -> None:
        siblings = self.stack[-1].children
        previous = siblings[-1] if siblings else None
        matches_previous = previous and (previous.label, previous.doubt) == (
            node.label,
            node.doubt,
        )
        if matches_previous and previous.texts and node.texts and node.tag != "div":
            previous.texts.extend(node.texts)
            link_chars = previous.link_chars + node.link_chars
            siblings[-1] = Node(
                previous.label, previous.texts, link_chars, [], previous.doubt
            )
        else:
            siblings.append(node)

    def _hand_on(self, node: Node) -> None:
        parent, children = self.stack[-1], node.children
        if node.doubt > parent.doubt:
            children = [
                child._replace(doubt=max(child.doubt, node.doubt)) for child in children
            ]
        parent.children.extend(children)

    def _finished(self, element: _OpenElement) -> Node:
        children = element.children
        if len(children) == 1 and children[0].label == TEXT_LABEL:
            level = max(element.doubt, children[0].doubt)
            return Node(
                element.label, children[0].texts, children[0].link_chars, [], level
            )
        node = Node(element.label, [], 0, children, element.doubt)
        if self.stack and _is_comment_section(node):
            return node._replace(doubt=BoilerplateLevel.COMMENTS)
        if node.doubt == BoilerplateLevel.NAMED and _is_named_after_its_heading(node):
            return node._replace(doubt=BoilerplateLevel.HINTED)
        return node


def parse(page: str) -> Node:
    """Parse an HTML page and return the root node.

    Character references are decoded and whitespace is collapsed. `<br>` ends a block. Scripts,
    styles, HTML comments, controls and hidden elements are dropped. Unclosed elements are closed
    with their parent, and unmatched end tags are ignored.
    """
    builder, position = _TreeBuilder(), 0
    for match in MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            builder.text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, raw_attrs = match.groups()
        if tag and closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), raw_attrs)
    builder.text(page[position:])
    return builder.close_to(0)
