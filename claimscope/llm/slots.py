"""Matching a page against its host's template to validate classes, weight slots and extract the article."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, takewhile
from typing import NamedTuple

from claimscope.llm.html_tokens import END, START, TEXT, TEXT_LEVEL_TAGS

# Fraction of the text weight in repeated records, such as comments and teasers, credited to the enclosing slot.
RECORD_SHARE = 0.25

# Pages are duplicates of one article if their highest-weight slot holds less than this fraction of their shared text.
COPY_SHARE = 0.1


class Page(NamedTuple):
    """A page's tokens in columnar form, with one list per field."""

    ids: Sequence[int]
    kinds: Sequence[int] = ()
    tags: Sequence[str] = ()
    weights: Sequence[int] = ()
    texts: Sequence[str | None] = ()


class TemplatePosition(NamedTuple):
    """A template token's ``index`` within a class of ``size`` tokens that occurs on ``support`` pages.

    A slot is the gap between consecutive tags of a class. ``mean_weight`` is the mean text weight of the slot
    that follows this tag.
    """

    class_id: int
    index: int
    size: int
    repeats: bool
    support: int = 1
    mean_weight: float = 0.0


Template = Mapping[int, TemplatePosition]


def misfits(page: Page, classes: Template) -> list[int]:
    """Return the IDs of classes whose tokens are out of order on this page or span a token of an enclosing class."""
    expected_index, invalid_ids = {}, set()
    for entry in filter(None, map(classes.get, page.ids)):
        if entry.index != expected_index.get(entry.class_id, 0):
            invalid_ids.add(entry.class_id)
        elif entry.index:
            invalid_ids.update(
                takewhile(entry.class_id.__ne__, reversed(expected_index))
            )
        expected_index[entry.class_id] = entry.index + 1
        if entry.index + 1 == entry.size:
            del expected_index[entry.class_id]
    return list(invalid_ids)


def compute_slot_weights(page: Page, template: Template) -> dict[int, float]:
    """Return the weight of non-template text in each slot, keyed by the position of the slot's opening tag.

    Classes nest within the slots of other classes. Text in a repeating class counts toward the enclosing slot.
    """
    open_slots, slot_weights = {}, {}
    for pos, entry in enumerate(map(template.get, page.ids)):
        slot, share = next(reversed(open_slots.values()), (None, 0.0))
        if page.kinds[pos] == TEXT:
            if share and not entry:
                slot_weights[slot] += share * page.weights[pos]
        elif not entry:
            continue
        elif entry.index + 1 == entry.size:
            open_slots.pop(entry.class_id, None)
        elif not entry.repeats:
            open_slots[entry.class_id], slot_weights[pos] = (pos, 1.0), 0.0
        elif entry.index == 0:
            is_paragraph = entry.size == 2 and page.tags[pos] in TEXT_LEVEL_TAGS
            open_slots[entry.class_id] = slot, (
                share if is_paragraph else share * RECORD_SHARE
            )
    return slot_weights


def extract_article_blocks(
    page: Page, template: Template, min_notice_pages: int
) -> list[str]:
    """Return the text blocks of the element enclosing the slot with the highest page weight plus host mean weight.

    If the template identifies no region below the body, classes are inferred from the page's own elements.
    """
    tree, slot_weights = _ElementTree(page, template), compute_slot_weights(
        page, template
    )
    mean_weights = {pos: template[page.ids[pos]].mean_weight for pos in slot_weights}
    slot = max(
        slot_weights, key=lambda pos: slot_weights[pos] + mean_weights[pos], default=0
    )
    shared = [
        pos
        for pos, token in enumerate(page.ids)
        if page.texts[pos] and token in template
    ]
    if slot_weights and slot_weights[slot] + mean_weights[slot] < COPY_SHARE * sum(
        page.weights[pos] for pos in shared
    ):
        return extract_article_blocks(page, {}, min_notice_pages)
    region = tree.region_around(slot)
    if page.tags[region] == "body":
        slot_weights = compute_slot_weights(
            page, {**template, **_infer_page_template(page)}
        )
        region = tree.region_around(max(slot_weights, key=slot_weights.get))

    block_positions = [
        pos for pos in range(region, tree.ends[region]) if page.texts[pos]
    ]
    notices = {
        pos
        for pos in set(block_positions) & set(shared)
        if template[page.ids[pos]].support >= min_notice_pages
    }
    if sum(page.weights[pos] for pos in notices) > 2 * max(
        mean_weights.get(slot, 0.0), tree.weight(region)
    ):
        notices = set()
    if block_positions and all(page.tags[pos] != "h1" for pos in block_positions):
        preceding_headings = (
            pos for pos in range(region) if page.texts[pos] and page.tags[pos] == "h1"
        )
        block_positions[:0] = [
            pos for pos in preceding_headings if page.ids[pos] not in template
        ][-1:]
    return [page.texts[pos] for pos in block_positions if pos not in notices]


def _infer_page_template(page: Page) -> Template:
    counts = Counter(
        token for token, kind in zip(page.ids, page.kinds) if kind == START
    )
    return {
        token: TemplatePosition(element, index, 2, count > 1)
        for element, count in counts.items()
        for index, token in enumerate((element, ~element))
    }


class _ElementTree:
    """A page's element tree, with each element identified by the position of its start tag."""

    def __init__(self, page: Page, template: Template):
        self._page = page
        self._around = []
        self._children = defaultdict(list)
        self.ends = {}
        content_weights = (
            0 if token in template else weight
            for token, weight in zip(page.ids, page.weights)
        )
        self._weight_before = [0, *accumulate(content_weights)]
        stack = [-1]
        for pos, kind in enumerate(page.kinds):
            if kind == START:
                self._children[stack[-1]].append(pos)
                stack.append(pos)
            elif kind == END:
                self.ends[stack.pop()] = pos
            self._around.append(stack[-1])

    def weight(self, element: int) -> int:
        return self._weight_before[self.ends[element]] - self._weight_before[element]

    def region_around(self, pos: int) -> int:
        """Return the enclosing ``article``, or else the nearest layout ancestor that is not one of several sections."""
        tags, path = self._page.tags, [self._around[pos]]
        while path[-1]:
            path.append(self._around[path[-1] - 1])
        if articles := [element for element in path if tags[element] == "article"]:
            return articles[0]
        return next(
            element
            for element in path
            if tags[element] not in TEXT_LEVEL_TAGS and not self._is_part(element)
        )

    def _is_part(self, element: int) -> bool:
        """Check whether siblings with the same structure also hold substantial text, as article sections do."""
        siblings = self._children[self._around[element - 1]]
        shape = self._shape(element)
        peer_weight = sum(
            self.weight(other)
            for other in siblings
            if other != element and self._shape(other) == shape
        )
        return 3 * peer_weight > self.weight(element) > 0

    def _shape(self, element: int) -> tuple:
        tags = self._page.tags
        return tags[element], {tags[child] for child in self._children[element]}
