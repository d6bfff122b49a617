"""Remove boilerplate by mapping a page to its site style tree and pruning low-importance subtrees.

Entropy detects content that repeats across a site. It cannot detect ads or comments that differ on
every page, or anything on a single-page site, so tags and class, id and role labels are used as a
prior. This prior never removes the subtree found to contain the page's main content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from heapq import nlargest
from operator import add
from typing import NamedTuple

import xxhash

from shelfscore.llm import page_names
from shelfscore.llm.html_tree import TextBlock, Page

# An element's children get weight ATTENUATION ** styles; its presentation importance gets the rest.
ATTENUATION = 0.9

# Text with a higher fraction of its characters inside links is treated as navigation.
MAX_LINK_DENSITY = 0.7

# Above this count, unlabelled siblings with the same tag are treated as a list and share one node.
MAX_DISTINCT_SIBLINGS = 8

# Importance multipliers for elements whose labels, respectively, hint at boilerplate, declare
# boilerplate, or declare ads or comments.
HINTED_PRIOR = 0.5
FRAME_PRIOR = 0.2
FOREIGN_PRIOR = 0.02

# Semantic HTML tags for main content and for boilerplate.
_CONTENT_TAGS = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())


class NodeImportance(NamedTuple):
    """How much a node varies across a site's pages. Scores range from 0 (constant) to 1.

    Attributes:
        styles: Number of distinct child sequences (styles) of the node.
        presentation: Entropy of those styles.
        content: One minus the mean entropy of the node's text blocks across pages.
        fixed: Hashes of template blocks that appear on nearly every page within otherwise varying text.
    """

    styles: int = 1
    presentation: float = 1.0
    content: float = 1.0
    fixed: frozenset[int] = frozenset()

    def is_template(self, block: TextBlock) -> bool:
        """Return whether `block` is a template paragraph.

        Recurring headings, list items and table cells are considered part of the article.
        """
        return (
            bool(self.fixed) and block.is_paragraph and _hash(block.text) in self.fixed
        )


_DEFAULT_IMPORTANCE = NodeImportance()


def compute_node_keys(
    page: Page, host: str, max_siblings: int = MAX_DISTINCT_SIBLINGS
) -> list[int]:
    """Return the style tree node key of each element: a hash of the host and the element's path."""
    signatures = [(e.parent, " ".join((e.tag, *e.names.words))) for e in page.elements]
    sibling_counts = Counter(signatures)
    ordinals = Counter()
    node_keys = [_hash(host)]
    for element, signature in zip(page.elements[1:], signatures[1:]):
        ordinals[signature] += (
            not element.names.words and sibling_counts[signature] <= max_siblings
        )
        node_keys.append(
            _hash(f"{node_keys[element.parent]} {signature[1]} {ordinals[signature]}")
        )
    return node_keys


def features(page: Page, node_keys: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Yield the page's style tree features as (node key, feature hash, length, article hash).

    A feature is either a text block or a style, which has length 0. The article hash covers the
    longest blocks and is used to deduplicate pages, so that copies are not mistaken for a template.
    """
    article_hash = _hash(
        "\n".join(nlargest(3, (block.text for block in page.blocks), key=len))
    )
    styles = {key: element.style for key, element in zip(node_keys, page.elements)}
    for key, style in styles.items():
        yield key, _hash(",".join(style)), 0, article_hash
    for block in page.blocks:
        yield node_keys[block.element], _hash(block.text), len(block.text), article_hash


def get_main_text(
    page: Page,
    node_keys: list[int],
    style_tree: Mapping[int, NodeImportance],
    threshold: float,
) -> str:
    """Return the text of `page` after pruning boilerplate and low-importance subtrees."""
    importances = [style_tree.get(key, _DEFAULT_IMPORTANCE) for key in node_keys]
    in_boilerplate = _PageTextStats(page).framed(importances, threshold)
    stats = _PageTextStats(
        Page(page.elements, [b for b in page.blocks if not in_boilerplate[b.element]])
    )
    in_declared_content = stats.downwards(stats.declared_content())
    eligible = (
        in_declared_content
        if any(in_declared_content)
        else [True] * len(in_declared_content)
    )
    content_scores = [
        importances[i].content if eligible[i] and stats.is_prose(i) else 0.0
        for i in stats.indexes
    ]
    if any(in_declared_content):
        # Use a relative threshold to keep a declared article even if it repeats on most pages.
        threshold *= max(content_scores)
    # Static boilerplate lowers a subtree's score, so never prune one that has clearly unique text.
    max_scores = stats.upwards(content_scores, max)
    composite_scores = stats.composite_importance(importances, content_scores)
    prunable = [
        score < threshold and peak < 2 * threshold
        for score, peak in zip(composite_scores, max_scores)
    ]
    pruned = stats.downwards(prunable)
    hinted = stats.downwards(stats.hints())
    adjusted_scores = [
        score * HINTED_PRIOR if has_hint else score
        for score, has_hint in zip(content_scores, hinted)
    ]
    keep_mask = [
        eligible[i] and not pruned[i] and adjusted_scores[i] >= threshold
        for i in stats.indexes
    ]
    stats = _PageTextStats(
        Page(page.elements, [b for b in stats.blocks if keep_mask[b.element]])
    )
    in_article = (
        in_declared_content
        if any(in_declared_content)
        else stats.downwards(stats.titled_bulk())
    )
    return "\n".join(
        block.text
        for block in stats.blocks
        if in_article[block.element]
        and not importances[block.element].is_template(block)
    )


class _PageTextStats:
    """Per-element text, link, title and heading statistics for a page."""

    def __init__(self, page: Page) -> None:
        self.elements, self.blocks = page
        self.indexes = range(len(self.elements))
        self.in_content = self.downwards(
            [e.tag in _CONTENT_TAGS for e in self.elements]
        )
        self.own, self.linked, title_lengths, heading_counts = (
            [0] * len(self.elements) for _ in range(4)
        )
        for block in self.blocks:
            i = block.element
            self.own[i] += len(block.text)
            title_lengths[i] += len(block.text) * block.is_title
            heading_counts[i] += block.is_heading
            if not (block.is_title or block.is_heading and self._is_own_header(i)):
                self.linked[i] += block.linked
        self.total = self.upwards(self.own, add)
        self.titled = self.upwards(title_lengths, add)
        self.headed = self.upwards(heading_counts, add)

    def upwards(self, values: list, combine: Callable) -> list:
        """Aggregate `values` bottom-up over each element's subtree using `combine`."""
        values = values.copy()
        for i in reversed(self.indexes[1:]):
            parent = self.elements[i].parent
            values[parent] = combine(values[parent], values[i])
        return values

    def downwards(self, mask: list[bool]) -> list[bool]:
        """Propagate `mask` top-down from each flagged element to all its descendants."""
        mask = mask.copy()
        for i in self.indexes[1:]:
            mask[i] = mask[i] or mask[self.elements[i].parent]
        return mask

    def is_prose(self, index: int) -> bool:
        return (
            self.own[index] > 0
            and self.linked[index] <= MAX_LINK_DENSITY * self.own[index]
        )

    def framed(self, importances: list[NodeImportance], threshold: float) -> list[bool]:
        """Return a mask of elements inside boilerplate, never flagging the article or its ancestors."""
        mask = [self._is_frame(i) for i in self.indexes]
        i = self._article_region(mask, importances, threshold)
        while i:
            mask[i], i = False, self.elements[i].parent
        return self.downwards(mask)

    def hints(self) -> list[bool]:
        """Return a mask of elements with a boilerplate keyword and at most half of the page's text."""
        return [
            2 * total <= self.total[0]
            and not page_names.BOILERPLATE_KEYWORDS.isdisjoint(element.names.words)
            for element, total in zip(self.elements, self.total)
        ]

    def declared_content(self) -> list[bool]:
        """Return a mask of the innermost elements plausibly tagged or labelled as main content."""
        text_fractions = [total / max(self.total[0], 1) for total in self.total]
        matches_tag = [e.tag in _CONTENT_TAGS for e in self.elements]
        has_keyword = [
            not page_names.CONTENT_KEYWORDS.isdisjoint(e.names.words)
            for e in self.elements
        ]
        matches_label = [
            has_keyword[i] and text_fractions[i] > 0.5 for i in self.indexes
        ]
        candidates = [
            bool(self.titled[i]) and (matches_tag[i] or matches_label[i])
            for i in self.indexes
        ]
        if not any(candidates):
            candidates = [
                matches_tag[i] and text_fractions[i] > 0.25 for i in self.indexes
            ]
        return self._innermost(candidates)

    def titled_bulk(self) -> list[bool]:
        """Return a mask of the innermost element with the title and most of the text, or else the body."""
        return self._innermost([i == 0 or self._wraps_article(i) for i in self.indexes])

    def composite_importance(
        self, importances: list[NodeImportance], content_scores: list[float]
    ) -> list[float]:
        """Return a weighted average of presentation and mean text importance for each subtree."""
        weighted_sums = [
            score * length for score, length in zip(content_scores, self.own)
        ]
        composite_scores = [0.0] * len(content_scores)
        for i in reversed(self.indexes):
            if self.total[i]:
                child_weight = ATTENUATION ** importances[i].styles
                subtree_mean = weighted_sums[i] / self.total[i]
                composite_scores[i] = (1 - child_weight) * importances[
                    i
                ].presentation + child_weight * subtree_mean
                weighted_sums[self.elements[i].parent] += (
                    composite_scores[i] * self.total[i]
                )
        return composite_scores

    def _is_frame(self, index: int) -> bool:
        """Return whether the element is declared boilerplate, excluding article headings and wrappers."""
        tag = self.elements[index].tag
        labels = self.elements[index].names
        is_article_title = (
            self.titled[index]
            and self.in_content[index]
            and tag in _CONTENT_TAGS | {"h1"}
        )
        if is_article_title or self.headed[index] and self._is_own_header(index):
            return False
        is_declared = tag == "form" or bool(labels.declares)
        return (
            tag in _BOILERPLATE_TAGS or is_declared and not self._wraps_article(index)
        )

    def _is_own_header(self, index: int) -> bool:
        tag = self.elements[index].tag
        declared = self.elements[index].names.declares
        return self.in_content[index] and (
            declared == {"header"} or tag == "header" and not declared
        )

    def _article_region(
        self, mask: list[bool], importances: list[NodeImportance], threshold: float
    ) -> int:
        """Return the index of the region (flagged element or body) with the highest weighted text score.

        An element flagged as boilerplate in `mask` is a candidate only if there is evidence against
        its label: text inside a content tag or, if the rest of the page has no article, a heading
        or text that varies across pages.
        """
        region = [0] * len(mask)
        region_scores = Counter({0: 0})
        tagged_regions = set()
        varying_regions = set()
        for i, element in enumerate(self.elements):
            region[i] = i if mask[i] else region[element.parent]
            if self.is_prose(i) and importances[i].content >= threshold:
                region_scores[region[i]] += self.own[i] * importances[i].content
                if self.in_content[i]:
                    tagged_regions.add(region[i])
                if importances[i] is not _DEFAULT_IMPORTANCE:
                    varying_regions.add(region[i])
        title_elements = {b.element for b in self.blocks if b.is_title}
        has_article = 0 in tagged_regions or any(
            element.tag == "article"
            or i in title_elements
            and importances[i].content >= threshold
            for i, element in enumerate(self.elements)
            if not region[i]
        )
        off_topic_keywords = (
            e.names.declares & page_names.OFF_TOPIC_KEYWORDS for e in self.elements
        )
        off_topic = self.downwards(
            [
                flag and bool(keywords)
                for flag, keywords in zip(mask, off_topic_keywords)
            ]
        )

        def get_prior(i: int) -> float:
            is_eligible = (
                not has_article and self.elements[i].tag not in _BOILERPLATE_TAGS
            )
            if off_topic[i]:
                return FOREIGN_PRIOR if is_eligible and self.headed[i] else 0
            if i == 0 or i in tagged_regions:
                return FRAME_PRIOR if i and 0 in tagged_regions else 1
            return (
                FRAME_PRIOR
                if is_eligible and (self.headed[i] or i in varying_regions)
                else 0
            )

        return max(region_scores, key=lambda i: get_prior(i) * region_scores[i])

    def _wraps_article(self, index: int) -> bool:
        body_length = self.total[index] - self.titled[index]
        return (
            self.titled[index] > 0 and 2 * body_length > self.total[0] - self.titled[0]
        )

    def _innermost(self, mask: list[bool]) -> list[bool]:
        subtree_counts = self.upwards([int(flag) for flag in mask], add)
        return [flag and count == 1 for flag, count in zip(mask, subtree_counts)]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
