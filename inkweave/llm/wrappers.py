"""Wrapper induction: separate a site's shared template from the content of each page.

Page trees are aligned one at a time by simple tree matching (Yang, 1991) and merged into a single
wrapper tree, as in Zhai and Liu (2005). Text that recurs in a slot is template text. Slots whose
text varies are content, and the region with the most content is the article.

Slots are identified across wrappers by their label path from the root. Observations from all of a
site's wrappers can therefore be aggregated, and every page is classified using the same counts.

Tags and classes that suggest boilerplate are only signals, so all text takes part in the alignment.
Varying prose overrides a `HINTED` boilerplate level, and even `NAMED` if the page has no other
article.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import xxhash

from inkweave.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_LABEL,
    BoilerplateLevel,
    Node,
)

# Above this many slot-node pairs, vectorised alignment is faster and gives the same result.
MAX_PLAIN_PAIRS = 1024
REMEMBERED_ROWS = 64
# Text is template if it appears in at least this fraction of the distinct articles in its slot.
CONSTANT_SHARE = 0.8
# Template text must appear in two articles, or five if the markup declares it part of the article.
MIN_ARTICLES, MIN_ARTICLES_IF_DECLARED = 2, 5
# A child is taken to contain the article if it exceeds this fraction of its parent's content.
DOMINANT_SHARE = 0.6
# Weight multiplier for content with a headline, applied again for a declared article.
EMPHASIS = 4
MAX_LINK_SHARE = 0.7
# Text above this fraction of a page's prose counts as the bulk of the page.
BULK_SHARE = 0.75
RUNNING_TEXT = HEADING_TAGS | {TEXT_LABEL, "p", "pre", "blockquote"}
DECLARING_TAGS = frozenset({"article", "main"})
NOTICE_TAGS = frozenset({TEXT_LABEL, "p", "div", "section"})


TemplateConstants = Mapping[tuple[int, int], int]
"""Maps the `(path, text)` fingerprints of each constant text to its article count."""


def fingerprint(text: str) -> int:
    """Return a signed 64-bit hash of `text`."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass")) - 2**63


class Slot:
    """A wrapper tree node that tracks its articles, their texts and how much of the text varies."""

    def __init__(self, label: str, parent_path: int = 0):
        self.label = label
        self.path = fingerprint(f"{parent_path}/{label}")
        self.children: list[Slot] = []
        self.articles: set[int] = set()
        self.articles_by_text: dict[str | int, set[int]] = defaultdict(set)
        self.n_pages = self.content_chars = 0

    def walk(self) -> Iterator[Slot]:
        """Yield this slot and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += reversed(slot.children)


Matching = tuple[int, dict[int, tuple[int, "Matching"]]]
"""The number of matched nodes, and a map from child index to `(slot index, child matching)`."""


def match(slot: Slot, node: Node) -> Matching:
    """Return a maximum order- and ancestry-preserving matching of trees with equal root labels."""
    size, pairs = 0, {}
    if n_pairs := len(slot.children) * len(node.children):
        align = _align if n_pairs <= MAX_PLAIN_PAIRS else _align_vectorised
        size, pairs = align(slot.children, node.children)
    # Text already seen in this slot counts as one extra matched node.
    return 1 + size + bool(node.texts and node.texts[0] in slot.articles_by_text), pairs


def _align(slots: Sequence[Slot], nodes: Sequence[Node]) -> Matching:
    scores = [[0] * (len(nodes) + 1) for _ in range(len(slots) + 1)]
    selected: dict[tuple[int, int], Matching] = {}
    for i in reversed(range(len(slots))):
        row = scores[i]
        next_row = scores[i + 1]
        label = slots[i].label
        for j in reversed(range(len(nodes))):
            row[j] = max(next_row[j], row[j + 1])
            if nodes[j].label == label:
                child_matching = match(slots[i], nodes[j])
                if next_row[j + 1] + child_matching[0] >= row[j]:
                    row[j], selected[i, j] = (
                        next_row[j + 1] + child_matching[0],
                        child_matching,
                    )
    i, j, pairs = 0, 0, {}
    while i < len(slots) and j < len(nodes):
        if (i, j) in selected:
            pairs[j] = i, selected[i, j]
            i, j = i + 1, j + 1
        elif scores[i + 1][j] >= scores[i][j + 1]:
            i += 1
        else:
            j += 1
    return scores[0][0], pairs


def _tree_shape(tree: Slot | Node) -> Node:
    return Node(tree.label, (), 0, tuple(map(_tree_shape, tree.children)))


class _MatchingCache:
    """Memoises slot-node matchings, keyed by tree shape and shared texts."""

    def __init__(self, slots: Sequence[Slot], nodes: Sequence[Node]):
        self._slots, self._nodes = slots, nodes
        slot_shapes, shapes = {}, {}
        self._first_alike = [
            slot_shapes.setdefault(_tree_shape(s), i) for i, s in enumerate(slots)
        ]
        self._kinds = np.array(
            [shapes.setdefault(_tree_shape(node), len(shapes)) for node in nodes]
        )
        self._labels = [shape.label for shape in shapes]
        self._texts = [
            [n.texts[0] if n.texts else None for n in node.walk()] for node in nodes
        ]
        self._holders = defaultdict(set)
        for j, texts in enumerate(self._texts):
            for text in texts:
                self._holders[text].add(j)
        self._places = list(map(self._places_of_shared_texts, slots))
        self._matchings: dict[tuple, Matching] = {}
        self._by_shape: dict[int, np.ndarray] = {}
        self._rows: dict[tuple, np.ndarray] = {}

    def matching(self, i: int, j: int) -> Matching:
        """Return the matching of slot `i` with node `j`, which must have the same label."""
        key = (
            self._first_alike[i],
            self._kinds[j],
            *map(self._places[i].get, self._texts[j]),
        )
        if key not in self._matchings:
            self._matchings[key] = match(self._slots[i], self._nodes[j])
        return self._matchings[key]

    def sizes(self, i: int) -> np.ndarray:
        """Return the matching size of slot `i` with each node, or 0 where their labels differ."""
        label = self._slots[i].label
        shape_id = self._first_alike[i]
        if shape_id not in self._by_shape:
            # Sizes without shared text. Computed lazily (-1 = unset) so no subtree is matched twice.
            self._by_shape[shape_id] = -np.array(
                [other == label for other in self._labels], np.int32
            )
        if (key := (shape_id, *self._places[i].items())) not in self._rows:
            if len(self._rows) >= REMEMBERED_ROWS:
                self._rows.clear()
            base_sizes = self._by_shape[shape_id]
            row = base_sizes[self._kinds]
            for j in set().union(*(self._holders[text] for text in self._places[i])):
                if row[j]:
                    row[j] = self.matching(i, j)[0]
            for j in np.flatnonzero(row < 0):
                row[j] = base_sizes[self._kinds[j]] = self.matching(i, j)[0]
            self._rows[key] = row
        return self._rows[key]

    def _places_of_shared_texts(self, slot: Slot) -> dict[str | int, tuple[int, ...]]:
        positions = {}
        for position, descendant in enumerate(slot.walk()):
            for text in descendant.articles_by_text:
                if text in self._holders:
                    positions[text] = *positions.get(text, ()), position
        return positions


def _align_vectorised(slots: Sequence[Slot], nodes: Sequence[Node]) -> Matching:
    """Like `_align`, but fills the DP table a row at a time and stores only two bits per cell."""
    cache = _MatchingCache(slots, nodes)
    traceback_rows = []
    scores = np.zeros(len(nodes) + 1, np.int32)
    for i in reversed(range(len(slots))):
        sizes = cache.sizes(i)
        match_scores = scores[1:] + sizes
        row = np.maximum.accumulate(np.maximum(scores[:-1], match_scores)[::-1])[::-1]
        traceback_rows.append(
            np.packbits(
                [(sizes > 0) & (match_scores == row), scores[:-1] == row], axis=1
            )
        )
        scores[:-1] = row
    j, pairs = 0, {}
    for i, packed in enumerate(reversed(traceback_rows)):
        if j == len(nodes):
            break
        is_matched, can_skip_slot = np.unpackbits(packed, axis=1)
        j += int((is_matched | can_skip_slot)[j:].argmax())
        if is_matched[j]:
            pairs[j] = i, cache.matching(i, j)
            j += 1
    return int(scores[0]), pairs


@dataclass(slots=True)
class SubtreeStats:
    """Statistics for a part's subtree. Prose excludes links and headings; content is varying prose."""

    tags: set[str] = field(default_factory=set)
    varying_tags: set[str] = field(default_factory=set)
    prose_chars: int = 0
    content_chars: int = 0
    n_paragraphs: int = 0

    def add(self, other: SubtreeStats) -> None:
        """Merge in a child's statistics."""
        self.tags |= other.tags
        self.varying_tags |= other.varying_tags
        self.prose_chars += other.prose_chars
        self.content_chars += other.content_chars
        self.n_paragraphs += other.n_paragraphs


def _places(slot: Slot, node: Node) -> list[int | None]:
    """Return a more specific path for each child that shares its label (and path) with a sibling.

    The path includes the labels of the adjacent siblings, so it is consistent across pages even if
    they are merged into different wrappers. Children with a unique label get None.
    """
    labels = [child.label for child in node.children]
    if len(set(labels)) == len(labels):
        return [None] * len(labels)
    counts = Counter(labels)
    padded_labels = ["", *labels, ""]
    return [
        (
            fingerprint(f"{slot.path}/{padded_labels[i : i + 3]}")
            if counts[label] > 1
            else None
        )
        for i, label in enumerate(labels)
    ]


class Part:
    """A page node paired with its slot. Constructing one merges the page into the wrapper."""

    def __init__(self, slot: Slot, node: Node, matching: Matching, article_id: int):
        self.slot = slot
        self.node = node
        self.tag = node.tag
        slot.n_pages += 1
        slot.articles.add(article_id)
        for text in node.texts:
            slot.articles_by_text[text].add(article_id)
        self.children: list[Part] = []
        merged_slots, n_consumed = [], 0
        for child_index, child in enumerate(node.children):
            if child_index in matching[1]:
                slot_index, child_matching = matching[1][child_index]
                merged_slots += slot.children[n_consumed : slot_index + 1]
                n_consumed = slot_index + 1
            else:
                child_matching = 0, {}
                merged_slots.append(Slot(child.label, slot.path))
            self.children.append(
                Part(merged_slots[-1], child, child_matching, article_id)
            )
        slot.children = merged_slots + slot.children[n_consumed:]
        self.repeats: list[int] = []
        self.doubt, self.is_furniture = node.doubt, False
        self.holds = SubtreeStats()

    def walk(self) -> Iterator[Part]:
        """Yield this part and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    @property
    def content_chars(self) -> int:
        """The length of the varying text in this subtree, excluding boilerplate, links and headings."""
        return 0 if self.is_furniture else self.holds.content_chars

    @property
    def has_headline(self) -> bool:
        """Whether this subtree contains a varying `<h1>` outside boilerplate."""
        return not self.is_furniture and "h1" in self.holds.varying_tags

    @property
    def has_article(self) -> bool:
        """Whether this subtree declares an article (`<article>` or `<main>`) outside boilerplate."""
        return not self.is_furniture and not self.holds.tags.isdisjoint(DECLARING_TAGS)

    def settle(self, constants: TemplateConstants) -> None:
        """Classify template text and boilerplate for the whole page. Call after merging all pages."""
        self._count_repeats(constants, None)
        self._measure()
        if self._claim_copied_texts():
            self._measure()
        if not (self.has_headline or self.has_article) and self._overrule_names(
            self.content_chars
        ):
            self._measure()
        for part in self.walk():
            part.slot.content_chars += part.content_chars

    def _count_repeats(self, constants: TemplateConstants, place: int | None) -> None:
        self.repeats = [
            max(
                constants.get((self.slot.path, text_hash), 0),
                constants.get((place, text_hash), 0),
            )
            for text_hash in map(fingerprint, self.node.texts)
        ]
        for child, context_path in zip(
            self.children, _places(self.slot, self.node), strict=True
        ):
            child._count_repeats(constants, context_path)

    def _measure(self, in_article: bool = False) -> None:
        self.holds = stats = SubtreeStats()
        for child in self.children:
            child._measure(in_article or self.tag in DECLARING_TAGS)
            if not child.is_furniture:
                stats.add(child.holds)
        varying_chars = sum(map(len, self._varying())) if self.node.texts else 0
        if varying_chars and (self.tag in HEADING_TAGS or not self._is_links()):
            stats.varying_tags.add(self.tag)
        if self.children or (
            varying_chars if self.tag in DECLARING_TAGS else self.node.texts
        ):
            stats.tags.add(self.tag)
        if self.node.texts and self.tag not in HEADING_TAGS:
            stats.content_chars = max(0, varying_chars - self.node.link_chars)
            stats.prose_chars = max(
                0, sum(map(len, self.node.texts)) - self.node.link_chars
            )
            stats.n_paragraphs = len(self.node.texts) * (self.tag == "p")
        self.is_furniture = bool(self.doubt) and not self._belies_its_markup(in_article)

    def _belies_its_markup(self, in_article: bool) -> bool:
        """Return whether suspected boilerplate, possibly an unclosed tag, contains article content."""
        tags = self.holds.tags
        if "main" in tags or {"article", "h1"} <= tags:
            return True
        if in_article and not tags.isdisjoint(
            HEADING_TAGS if self.tag == "header" else {"h1"}
        ):
            return True
        if self.doubt == BoilerplateLevel.HINTED:
            return bool(self.holds.varying_tags)
        is_container = self.tag in CONTAINER_TAGS and "header" not in self.node.label
        return is_container and "h1" in tags and self.holds.n_paragraphs > 1

    def _overrule_names(self, other_chars: int) -> bool:
        """Unflag boilerplate that contains a varying heading and the bulk of the page's content."""
        if self.doubt == BoilerplateLevel.COMMENTS:
            return False
        chars = self.holds.content_chars
        is_article = self.is_furniture and chars > BULK_SHARE * (chars + other_chars)
        is_article &= not self.holds.varying_tags.isdisjoint(HEADING_TAGS)
        if is_article or any(
            child._overrule_names(other_chars) for child in self.children
        ):
            self.doubt = BoilerplateLevel.NONE
            return True
        return False

    def _claim_copied_texts(self) -> bool:
        """If this page is a near-duplicate, reclassify its least frequent constant texts as content.

        A page is a near-duplicate if other pages share its headings and the bulk of its prose, and
        those pages are either few or also share its headline or declared article. Otherwise it is
        treated as a short article in a long template.
        """
        stats = self.holds
        is_mostly_constant = stats.content_chars < (1 - BULK_SHARE) * stats.prose_chars
        if not (is_mostly_constant and stats.varying_tags.isdisjoint(HEADING_TAGS)):
            return False
        min_repeats = min(
            (n for part in self.walk() for n in part.repeats if n), default=0
        )
        if min_repeats >= MIN_ARTICLES_IF_DECLARED and stats.tags.isdisjoint(
            {"h1", "article"}
        ):
            return False
        for part in self.walk():
            part.repeats = [
                0 if n * CONSTANT_SHARE <= min_repeats else n for n in part.repeats
            ]
        return True

    def weight(self) -> float:
        """Score this part by its own content plus the average content per page in its slot."""
        if self.is_furniture:
            return 0
        content = self.content_chars + self.slot.content_chars / self.slot.n_pages
        return (content + self.has_article) * EMPHASIS ** (
            self.has_headline + self.has_article
        )

    def continues(self, other: Part) -> bool:
        """Return whether this part belongs to the same article as its sibling `other`."""
        if self.has_headline and not other.has_headline:
            return True
        is_same_kind = self.node.label == other.node.label != "div" and self.tag != "td"
        is_prose = self.tag in RUNNING_TEXT and not other.has_article
        return self.content_chars > 0 and (is_same_kind or is_prose)

    def main_region(self) -> Part:
        """Return the innermost part that contains the whole article."""
        if self.tag == "article" or not self.children:
            return self
        best = max(
            self.children, key=lambda c: (c.has_article and c.has_headline, c.weight())
        )
        is_declared = (
            best.has_article and sum(child.has_article for child in self.children) == 1
        )
        total_weight = sum(child.weight() for child in self.children)
        is_dominant = (
            best.tag in CONTAINER_TAGS and best.weight() > DOMINANT_SHARE * total_weight
        )
        is_complete = not any(
            child.continues(best) for child in self.children if child is not best
        )
        return (
            best.main_region() if (is_declared or is_dominant) and is_complete else self
        )

    def blocks(self, in_article: bool = False) -> Iterator[str]:
        """Yield this subtree's text blocks, excluding boilerplate, template text and link lists."""
        if self.is_furniture:
            return
        in_article |= self.tag == "article"
        if in_article and self.tag not in NOTICE_TAGS:
            yield from self.node.texts
        elif in_article:
            yield from self._varying(MIN_ARTICLES_IF_DECLARED)
        elif self.tag in RUNNING_TEXT - {TEXT_LABEL} or not self._is_links():
            yield from self._varying()
        for child in self.children:
            yield from child.blocks(in_article)

    def _varying(self, min_articles: int = MIN_ARTICLES) -> Iterator[str]:
        return (
            t
            for t, n in zip(self.node.texts, self.repeats, strict=True)
            if n < min_articles
        )

    def _is_links(self) -> bool:
        return self.node.link_chars > MAX_LINK_SHARE * sum(map(len, self.node.texts))


def _iter_own_texts(node: Node) -> Iterator[str]:
    if node.tag not in HEADING_TAGS:
        yield from node.texts
    for child in node.children:
        may_wrap_article = (
            child.doubt == BoilerplateLevel.NAMED and child.tag in CONTAINER_TAGS
        )
        if (
            child.doubt < BoilerplateLevel.NAMED
            or may_wrap_article
            and any(n.tag in HEADING_TAGS for n in child.walk())
        ):
            yield from _iter_own_texts(child)


def outline(tree: Node) -> tuple[int, Node]:
    """Return a page's article fingerprint and its tree with texts replaced by fingerprints.

    The article fingerprint covers all text except headings and obvious boilerplate. Duplicates that
    differ only in title or adverts therefore count once, so their text is not mistaken for template.
    """

    def hash_texts(node: Node) -> Node:
        text_hashes = list(map(fingerprint, node.texts))
        return Node(node.label, text_hashes, 0, list(map(hash_texts, node.children)))

    return fingerprint("\n".join(_iter_own_texts(tree))), hash_texts(tree)


class TextObservation(NamedTuple):
    """An occurrence of a text at a path in an article. If `text` is None, only the path is recorded.

    `n_rivals` counts the articles that fill the same slot without this text; only one observation
    per slot and text reports it. `is_apart` is true if the text is constant in an optional slot,
    meaning one that some articles with this path do not fill.
    """

    path: int
    text: int | None
    article: int
    n_rivals: int = 0
    is_apart: bool = False


def collect_observations(
    outlines: Iterable[tuple[int, Node]],
) -> Iterator[TextObservation]:
    """Align a batch of page outlines from one site and yield the observations for each slot."""
    wrapper = Slot("body")
    articles_by_path = defaultdict(set)
    for article_id, tree in outlines:
        for part in Part(wrapper, tree, match(wrapper, tree), article_id).walk():
            for child, context_path in zip(
                part.node.children, _places(part.slot, part.node), strict=True
            ):
                if context_path is not None and child.texts:
                    yield from (
                        TextObservation(context_path, text, article_id)
                        for text in (None, *child.texts)
                    )
    slots = list(wrapper.walk())
    for slot in slots:
        articles_by_path[slot.path] |= slot.articles
    for path, articles in articles_by_path.items():
        yield from (TextObservation(path, None, article_id) for article_id in articles)
    for slot in slots:
        is_optional = len(slot.articles) < len(articles_by_path[slot.path])
        min_articles = max(MIN_ARTICLES, CONSTANT_SHARE * len(slot.articles))
        for text, articles in slot.articles_by_text.items():
            first, *others = articles
            is_optional_constant = is_optional and len(articles) >= min_articles
            yield TextObservation(
                slot.path,
                text,
                first,
                len(slot.articles) - len(articles),
                is_optional_constant,
            )
            yield from (
                TextObservation(slot.path, text, article_id) for article_id in others
            )


def is_constant(n_articles, n_with_path, n_without_text, is_optional_constant):
    """Return whether a text is constant, given site-wide observation totals as scalars or columns.

    The text must reach `CONSTANT_SHARE` of the articles with its path or, if the alignment found it
    constant in an optional slot, of the articles that fill its own slots.
    """
    dominates_slots = n_articles >= CONSTANT_SHARE * (n_articles + n_without_text)
    return (n_articles >= CONSTANT_SHARE * n_with_path) | (
        is_optional_constant & dominates_slots
    )


def _find_constants(observations: Iterable[TextObservation]) -> TemplateConstants:
    articles = defaultdict(set)
    without_text_counts = defaultdict(int)
    optional_flags = defaultdict(bool)
    for path, text, article_id, n_without_text, is_optional_constant in observations:
        articles[path, text].add(article_id)
        without_text_counts[path, text] += n_without_text
        optional_flags[path, text] |= is_optional_constant
    return {
        key: len(article_ids)
        for key, article_ids in articles.items()
        if key[1] is not None
        and len(article_ids) >= MIN_ARTICLES
        and is_constant(
            len(article_ids),
            len(articles[key[0], None]),
            without_text_counts[key],
            optional_flags[key],
        )
    }


def extract_main_texts(
    pages: Sequence[Node], constants: TemplateConstants | None = None
) -> list[str]:
    """Induce a wrapper from a batch of one site's page trees and return each page's article text.

    `constants` are the site-wide template constants. If omitted, they are computed from `pages`.
    """
    if constants is None:
        constants = _find_constants(collect_observations(map(outline, pages)))
    wrapper = Slot("body")
    parts = [
        Part(wrapper, tree, match(wrapper, tree), i) for i, tree in enumerate(pages)
    ]
    for part in parts:
        part.settle(constants)
    return ["\n".join(part.main_region().blocks()) for part in parts]
