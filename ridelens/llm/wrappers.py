"""Wrapper induction: infer the DOM template shared by the pages of one host.

Pages are aligned to the wrapper one by one with the simple tree matching of Yang, "Identifying
Syntactic Differences Between Two Programs" (1991), and unmatched subtrees are inserted as optional
nodes. Text that is constant across pages is template text; the rest is variable content.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

from ridelens.llm.dom import FLOW_TAGS, HEADINGS, Node, Page, extract_outline

_CONSTANT_TEXT_THRESHOLD = 0.8
_MIN_SUPPORT_PAGES = 4
_MIN_LIST_RECORDS = 3
_MAX_SIBLING_GROUPS = 64


@dataclass(eq=False)
class Slot:
    """A wrapper tree node, with a page count for each text value seen at its position."""

    label: tuple[str, str]
    children: list[Slot] = field(default_factory=list)
    repeats: bool = False
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)


class _Shape:
    """Similar siblings collapsed into one node, so that lists of different lengths still match."""

    def __init__(self, members: list[Node]) -> None:
        self.members = members
        self.label = (members[0].tag, members[0].style)
        children = [child for member in members for child in member.children]
        self.children = (
            [_Shape(group) for group in _group_siblings(children)] if children else []
        )


Alignment = list[tuple[int, int, "Alignment"]]


class Wrapper:
    """A wrapper tree induced from a set of pages, with a mapping from DOM nodes to slots.

    Pages with the same title and headings are treated as duplicates and counted once, so that a
    republished article is not mistaken for template text.
    """

    def __init__(self, pages: Iterable[Page]) -> None:
        self.slot_of: dict[Node, Slot] = {}
        self.root, seen = Slot(("body", "")), set()
        for page in pages:
            shape = _Shape([page.root])
            story_key = story_of(page)
            self._merge(
                self.root,
                shape,
                _match_trees(self.root, shape)[1],
                counts=story_key not in seen,
            )
            seen.add(story_key)
        self._fixed = {
            slot for slot in set(self.slot_of.values()) if self._is_fixed(slot)
        }

    def is_constant(self, node: Node) -> bool:
        """Return whether the text has minimum support and fills its slot on nearly all pages."""
        min_pages = max(_MIN_SUPPORT_PAGES, _CONSTANT_TEXT_THRESHOLD * self.root.pages)
        return self.slot_of[node].texts[node.text] >= min_pages

    def is_template(self, node: Node) -> bool:
        """Return whether the text is constant, or recurs in a slot of mostly recurring values."""
        slot = self.slot_of[node]
        return slot.texts[node.text] > 1 and (
            slot in self._fixed or self.is_constant(node)
        )

    def _is_fixed(self, slot: Slot) -> bool:
        recurring_count = sum(
            page_count for page_count in slot.texts.values() if page_count > 1
        )
        has_min_support = slot.pages >= min(_MIN_SUPPORT_PAGES, self.root.pages)
        return (
            has_min_support
            and recurring_count >= _CONSTANT_TEXT_THRESHOLD * slot.texts.total()
        )

    def _merge(
        self, slot: Slot, shape: _Shape, alignment: Alignment, counts: bool
    ) -> None:
        self.slot_of.update(dict.fromkeys(shape.members, slot))
        slot.repeats |= len({node.parent for node in shape.members}) < len(
            shape.members
        )
        if counts:
            slot.pages += 1
            slot.texts.update({node.text for node in shape.members if node.text})
        matches = {
            shape_idx: (slot_idx, child_pairs)
            for slot_idx, shape_idx, child_pairs in alignment
        }
        merged, num_copied = [], 0
        for shape_idx, child in enumerate(shape.children):
            slot_idx, child_pairs = matches.get(shape_idx, (None, []))
            if slot_idx is None:
                merged.append(Slot(child.label))
            else:
                merged += slot.children[num_copied : slot_idx + 1]
                num_copied = slot_idx + 1
            self._merge(merged[-1], child, child_pairs, counts)
        slot.children = merged + slot.children[num_copied:]


def _match_trees(slot: Slot, shape: _Shape) -> tuple[int, Alignment]:
    """Return the score and pairs of the best matching that preserves labels, parents and order.

    Text already seen in the slot scores double, to disambiguate structurally identical siblings.
    """
    best: list[tuple[int, Alignment]] = [(0, [])] * (len(shape.children) + 1)
    for i, slot_child in enumerate(slot.children):
        prev_row = best.copy()
        for j, shape_child in enumerate(shape.children):
            if best[j][0] > best[j + 1][0]:
                best[j + 1] = best[j]
            if slot_child.label == shape_child.label:
                (score, child_pairs), (prev_score, pairs) = (
                    _match_trees(slot_child, shape_child),
                    prev_row[j],
                )
                if prev_score + score > best[j + 1][0]:
                    best[j + 1] = prev_score + score, [*pairs, (i, j, child_pairs)]
    score, pairs = best[-1]
    return score + 1 + (shape.members[0].text in slot.texts), pairs


def _group_siblings(siblings: list[Node]) -> Iterable[list[Node]]:
    """Group running text and same-style blocks; group unstyled blocks only if they form a list."""
    if len(siblings) == 1:
        return [siblings]

    def get_signature(node: Node) -> tuple:
        is_unstyled_block = not node.style and node.tag not in FLOW_TAGS
        return (
            node.tag,
            node.style,
            is_unstyled_block and frozenset((c.tag, c.style) for c in node.children),
        )

    signatures = list(map(get_signature, siblings))
    signature_counts = Counter(signatures)
    groups = defaultdict(list)
    for node, key in zip(siblings, signatures):
        if len(signature_counts) > _MAX_SIBLING_GROUPS:
            key = node.tag
        elif key[-1] and signature_counts[key] < _MIN_LIST_RECORDS:
            key = node
        groups[key].append(node)
    return groups.values()


def story_of(page: Page) -> tuple[str, ...]:
    """Return the page's deduplication key: title and headings, using all text if either is absent."""
    headings = [node.text for node in page.texts if node.parent.tag in HEADINGS]
    return page.title, *(
        headings if page.title and headings else [t.text for t in page.texts]
    )


def extract_story_key(html: str) -> tuple[str, ...]:
    """Return the deduplication key, parsing the body only if the title or headings are missing."""
    page = Page(extract_outline(html))
    has_title_and_headings = page.title and any(
        node.parent.tag in HEADINGS for node in page.texts
    )
    return story_of(page if has_title_and_headings else Page(html))
