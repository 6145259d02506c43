"""Classify a layout's slots as article content or boilerplate, using slot statistics from all pages of its host.

The body is the container with the most text that varies across pages, and the article spans from its headline
through the body. Within that span, containers with constant or rotating content are boilerplate. Repeated records
with a byline or a link, such as comments and teasers, are also excluded. Boilerplate markers in the markup apply
only where they are consistent with the page statistics.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from stayrank.llm.dom import DECLARED, HINTED, TEXT
from stayrank.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Slot roles, which determine whether a slot's text blocks are kept. KEPT_WITH_LABEL also keeps the preceding block,
# and applies to structured elements, such as lists, that appear in most articles.
DROPPED, KEPT_UNLESS_CONSTANT, KEPT, KEPT_WITH_LABEL = range(4)

# Container scoring weights. They only affect which container is selected as the body, not what is dropped from it.
CONSTANT_WEIGHT = 0.02
HEADING_WEIGHT = 0.1
RECORD_WEIGHT = 0.25
WEIGHT_IF_MARK_IS_DOUBTED = {HINTED: 0.25, DECLARED: 0.05}
WEIGHT_IF_MARK_HOLDS = {HINTED: 0.001, DECLARED: 0.0}

# When no content is known to vary, the container nearest a headline needs only this fraction of the best score.
NEAR_HEADLINE_SHARE = 0.15

# Standard HTML tags for headings, candidate records, and elements that are part of the surrounding text.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
RECORD_TAGS = {"article", "div", "li", "section"}
LIST_TAGS = {"ul", "ol"}
STRUCTURE_TAGS = {*LIST_TAGS, "dl", "table", "pre", "blockquote", "figure"}
PROSE_TAGS = {
    TEXT,
    *HEADING_TAGS,
    *STRUCTURE_TAGS,
    "p",
    "li",
    "dt",
    "dd",
    "figcaption",
} - {"table"}


@dataclass(eq=False)
class SlotStats:
    """A layout slot and its statistics, as documented in ``wrappers.add_slot_stats``."""

    index: int
    depth: int
    label: str
    mark: int
    pages: int
    marked: int
    nodes: int
    chars: int
    link_chars: int
    sentences: int
    fillings: int
    variety: float
    constants: list[int] | None
    constant_chars: int

    def __post_init__(self) -> None:
        self.tag = self.label.partition(".")[0]
        self.is_links = 3 * self.link_chars > 2 * self.chars
        self.parent: SlotStats | None = None
        self.children: list[SlotStats] = []
        # The enclosing heading and structured element (possibly this slot), and the container its text counts towards.
        self.heading, self.structure, self.container = None, None, self
        self.is_record, self.in_record, self.weight, self.score = False, False, 1.0, 0.0

    def sum_up(self) -> None:
        """Aggregate statistics for this subtree. The children must be aggregated first."""
        children = self.children
        self.end = children[-1].end if children else self.index + 1
        self.first_text = children[0].first_text if children else self
        self.tags = {self.tag}.union(*(child.tags for child in children))
        self.unmarked_tags = {child.tag for child in children if not child.mark}
        self.repeats = (
            any(child.repeats for child in children)
            if children
            else self.nodes > self.pages
        )
        # One text slot per (parent label, is_links) key, excluding text inside structured elements.
        self.fields = (
            {}
            if children or not self.parent
            else {(self.parent.label, self.is_links): self}
        )
        for child in children:
            self.fields |= {} if child.tag in STRUCTURE_TAGS else child.fields
        kind_counts = Counter(child.kind for child in children)
        for child in children:
            is_repeated = (
                kind_counts[child.kind] > 1
                or child.nodes * self.pages > child.pages * self.nodes
            )
            child.is_record = (
                child.tag in RECORD_TAGS and is_repeated and child.has_record_fields
            )
        self.record_chars = sum(
            child.chars if child.is_record else child.record_chars for child in children
        )

    @property
    def kind(self) -> tuple[str, ...]:
        """Grouping key for siblings from one template. A bare div is too generic, so its first child is included."""
        return (
            (self.label, self.children[0].label)
            if self.label == "div"
            else (self.label,)
        )

    @property
    def has_record_fields(self) -> bool:
        """Whether the slot has multiple fields, including a link or a byline.

        A container that starts with a non-link heading is a section rather than a record.
        """
        if len(self.fields) < 2 or (
            self.first_text.heading and not self.first_text.is_links
        ):
            return False
        non_headings = [text for text in self.fields.values() if not text.heading]
        has_byline = len(non_headings) > 1 and any(
            2 * text.sentences <= text.nodes for text in non_headings
        )
        return has_byline or any(text.is_links for text in self.fields.values())

    def path(self) -> list[SlotStats]:
        """Return this slot and its ancestors, excluding the page root."""
        slots = [self]
        while slots[-1].parent:
            slots.append(slots[-1].parent)
        return slots[:-1]


def assign_roles(slots: list[dict]) -> dict:
    """Return the ``roles`` of a layout's slots and ``constants``, the hashes of boilerplate blocks in its prose."""
    stats = [SlotStats(**slot) for slot in slots]
    roles = [DROPPED] * len(slots)
    containers = set()
    _aggregate_slot_stats(stats)
    if body := _select_body(stats):
        article = _Article(stats, body)
        for text in article.texts():
            parent = text.parent.parent if text.parent.tag == "p" else text.parent
            roles[text.index] = (
                KEPT_WITH_LABEL if article.may_have_label(text) else KEPT
            )
            if (
                parent.constants
                and article.is_usual(parent)
                and not (text.heading or article.is_structured(text))
            ):
                roles[text.index] = KEPT_UNLESS_CONSTANT
                containers.add(parent)
    return {
        "roles": roles,
        "constants": sorted(
            {constant for parent in containers for constant in parent.constants}
        ),
    }


def _aggregate_slot_stats(slots: list[SlotStats]) -> None:
    path = slots[:1]
    for slot in slots[1:]:
        path[slot.depth :] = [slot]
        parent = slot.parent = path[slot.depth - 1]
        parent.children.append(slot)
        slot.heading = slot if slot.tag in HEADING_TAGS else parent.heading
        slot.structure = slot if slot.tag in STRUCTURE_TAGS else parent.structure
    for slot in reversed(slots):
        slot.sum_up()


def _select_body(slots: list[SlotStats]) -> SlotStats | None:
    """Select the article body, scoring each container by its varying prose per node on an average page."""
    page = slots[0]
    for slot in slots[1:]:
        slot.weight = slot.parent.weight * _own_weight(slot, page)
        slot.in_record = slot.is_record or slot.parent.in_record
        container = slot.container = (
            slot.parent.container
            if slot.tag in PROSE_TAGS and not slot.is_record
            else slot
        )
        if slot.label == TEXT:
            prose_chars = (
                (slot.chars - slot.link_chars)
                / slot.pages
                * container.pages
                / container.nodes
            )
            is_constant = slot.fillings == 1 < slot.pages
            container.score += (
                slot.weight
                * prose_chars
                * max(0 if is_constant else slot.variety**2, CONSTANT_WEIGHT)
            )
    best: dict[SlotStats, SlotStats] = {}
    for slot in reversed(slots):
        best[slot] = max(
            [slot, *map(best.get, slot.children)], key=lambda candidate: candidate.score
        )
    if not best[page].score:
        return None
    min_weight = WEIGHT_IF_MARK_IS_DOUBTED[HINTED] * best[page].weight
    best_varies = best[page].fillings > 1
    headings = [
        s
        for s in slots
        if s.tag in ("h1", "h2") and not s.in_record and s.parent.weight >= min_weight
    ]
    headlines = sorted(
        (s for s in headings if s.fillings > 1 or not best_varies),
        key=lambda heading: heading.tag,
    )
    for headline in headlines[:2]:
        for scope in headline.path():
            is_article = (
                scope.tag == "article"
                and headline.tag == headlines[0].tag
                and scope.chars > headline.chars
            )
            is_teaser = headline.tag != "h1" and headline.is_links
            meets_threshold = (
                not best_varies
                and best[scope].score >= NEAR_HEADLINE_SHARE * best[page].score
            )
            if best[scope].score and (
                (is_article and not is_teaser) or meets_threshold
            ):
                return best[scope]
    return best[page]


def _own_weight(slot: SlotStats, page: SlotStats) -> float:
    weight = (
        RECORD_WEIGHT
        if slot.is_record
        else HEADING_WEIGHT if slot.tag in HEADING_TAGS else 1.0
    )
    if not slot.mark or 2 * slot.marked <= slot.pages or _is_main_content(slot):
        return weight
    has_varying_content = slot.fillings > 1 and (
        slot.mark == HINTED or 2 * slot.chars > page.chars
    )
    is_mark_unreliable = has_varying_content or not slot.tags.isdisjoint(
        {"h1", "h2", "h3", "main", "article"}
    )
    return (
        weight
        * (WEIGHT_IF_MARK_IS_DOUBTED if is_mark_unreliable else WEIGHT_IF_MARK_HOLDS)[
            slot.mark
        ]
    )


def _is_main_content(slot: SlotStats) -> bool:
    """Return whether the slot's tag indicates main content, or it starts with the page headline followed by prose."""
    if slot.tag == "main" or (slot.tag == "article" and slot.mark == HINTED):
        return True
    title = slot.first_text.heading
    if not title or title.tag != "h1" or title.is_links or slot.tag == "header":
        return False
    return slot.tag == "article" or (
        title.fillings > 1 and slot.chars - slot.link_chars > 2 * title.chars
    )


class _Article:
    """The slots that make up an article, derived from its body container."""

    def __init__(self, slots: list[SlotStats], body: SlotStats):
        self.slots = slots
        self.body = body
        path = body.path()
        self.around_body = set(path)
        records = [slot for slot in path if slot.is_record]
        self.root = next(
            (slot for slot in path if slot.tag == "article"),
            records[-1] if records else body,
        )
        for record in records:
            for sibling in record.parent.children:
                sibling.is_record &= sibling.kind != record.kind

        prose = [
            slot
            for slot in slots
            if slot.label == TEXT and slot.container is body and not slot.heading
        ]
        primary = max(
            prose,
            key=lambda text: (text.chars - text.link_chars)
            / text.pages
            * text.fillings,
            default=body,
        )
        # Pages that share most of their body text, or their article headline, count as versions of one article.
        first_text = self.root.first_text
        has_constant_title = (
            self.root.tag == "article"
            and first_text.parent.tag == "h1"
            and first_text.fillings == 1
        )
        is_duplicate = 2 * body.constant_chars > sum(
            text.chars / text.pages for text in prose
        )
        self.n_stories = 1 if has_constant_title or is_duplicate else primary.fillings
        self.variety = primary.variety
        self.last_prose = max(
            (text.index for text in prose if self._varies(text)), default=0
        )

    def texts(self) -> list[SlotStats]:
        """Return the article's text slots. A constant heading is kept if it introduces varying content."""
        visited, stack = set(), self._parts()
        while stack:
            visited.add(slot := stack.pop())
            stack += [
                child
                for child in slot.children
                if child in self.around_body or not self._is_extra(child)
            ]
        selected: list[SlotStats] = []
        for text in (
            slot
            for slot in reversed(self.slots)
            if slot in visited and slot.label == TEXT
        ):
            is_content = self._varies(text) and not (
                text.heading and text.heading.mark == DECLARED
            )
            if (
                is_content
                or self.is_structured(text)
                or (selected and self._introduces(text, selected[-1]))
            ):
                selected.append(text)
        return selected[::-1]

    def is_structured(self, slot: SlotStats) -> bool:
        """Return whether the slot is a structured element or is inside one, ignoring any that wraps the whole body."""
        return slot.structure is not None and slot.structure not in self.around_body

    def may_have_label(self, text: SlotStats) -> bool:
        return self.is_structured(text) and self.is_usual(text.structure)

    def is_usual(self, slot: SlotStats) -> bool:
        """Return whether the slot appears in multiple distinct articles and in at least half of all articles."""
        return (
            self._stories_with(slot) > 1
            and 2 * self._stories_with(slot) >= self.n_stories
        )

    def _stories_with(self, slot: SlotStats) -> int:
        """Return a lower bound on the number of distinct articles that contain the slot.

        Each page without the slot removes at most one article, so duplicate pages cannot inflate the count.
        """
        return self.n_stories - max(self.body.pages - slot.pages, 0)

    def _varies(self, slot: SlotStats) -> bool:
        """Return False only if a common slot changes at most half as often as the article and most values repeat."""
        is_repetitive = (
            2 * slot.fillings <= self._stories_with(slot)
            and 2 * slot.variety <= self.variety
        )
        return not (is_repetitive and self.is_usual(slot))

    def _is_known_to_vary(self, slot: SlotStats) -> bool:
        return slot.fillings > 1 and self._varies(slot)

    def _introduces(self, text: SlotStats, next_text: SlotStats) -> bool:
        if not text.heading:
            return self.may_have_label(next_text)
        # A constant h1 directly above another heading is treated as the site name.
        return not next_text.heading or "h1" != text.heading.tag < next_text.heading.tag

    def _parts(self) -> list[SlotStats]:
        """Return the root, its headline, the slots between them, and any siblings that continue the article."""
        root, headline, candidates = self.root, self._headline(), []
        index = headline.end if headline else root.index
        while index < root.index:
            slot = self.slots[index]
            candidates += [] if slot in self.around_body else [slot]
            index = index + 1 if slot in self.around_body else slot.end
        for slot in root.path() if root.tag != "article" else ():
            is_under_headline = (
                bool(headline) and slot.index > headline.index and slot.depth > 1
            )
            if slot is root or is_under_headline:
                candidates += [
                    s
                    for s in slot.parent.children
                    if _is_continuation(slot, s, is_under_headline)
                ]
        selected = [
            slot
            for slot in candidates
            if slot not in self.around_body and not self._is_extra(slot)
        ]
        return [root, *selected, *filter(None, [headline])]

    def _headline(self) -> SlotStats | None:
        """Find the nearest varying headline before the root, if the root has no h1.

        An h2 or h3 qualifies only if it is the only text in its container.
        """
        root = self.root
        for slot in root.path() if "h1" not in root.tags else ():
            candidates = []
            for sibling in slot.parent.children[: slot.parent.children.index(slot)]:
                for heading in (
                    self.slots[sibling.index : sibling.end]
                    if not sibling.is_record
                    else ()
                ):
                    meets_min_weight = heading.parent.weight >= root.parent.weight
                    is_standalone = (
                        heading.tag in ("h2", "h3")
                        and meets_min_weight
                        and heading.chars == sibling.chars
                    )
                    is_likely_headline = meets_min_weight and not (
                        root.tag == "article" and root.first_text.heading
                    )
                    varies = (
                        self._varies if is_likely_headline else self._is_known_to_vary
                    )
                    candidates += (
                        [heading]
                        if (heading.tag == "h1" or is_standalone) and varies(heading)
                        else []
                    )
            if candidates:
                return min(
                    candidates,
                    key=lambda s: (s.tag, -s.index if s.tag == "h1" else s.index),
                )
        return None

    def _is_extra(self, slot: SlotStats) -> bool:
        """Return whether a slot in the article is a record, a menu, other boilerplate, or a container of these."""
        if slot.is_record:
            is_within_prose = (
                slot.parent is self.body
                and slot.index < self.last_prose
                and not slot.link_chars
            )
            if not is_within_prose and (
                slot.tag != "li" or slot.parent.parent is not self.body
            ):
                return True
        if slot.mark and not self._overrules_mark(slot):
            return True
        if slot.tag in (TEXT, "p") or self.is_structured(slot.parent):
            return False
        if "h1" in slot.tags or (
            slot.first_text.heading and slot.first_text.end == slot.end
        ):
            return False
        if slot.tag in STRUCTURE_TAGS:
            return not self._varies(slot) or (
                slot.is_links and slot.tag in {*LIST_TAGS, "table"}
            )
        return (
            slot.is_links
            or 2 * slot.record_chars > slot.chars
            or not self._varies(slot)
            or self._is_widget(slot)
        )

    def _overrules_mark(self, slot: SlotStats) -> bool:
        """Return whether to ignore the slot's boilerplate marker.

        A hint is ignored if the slot varies too much to be boilerplate, or has a tag that boilerplate rarely uses.
        """
        if slot.heading or slot.mark == DECLARED:
            return bool(slot.heading)
        if 2 * slot.fillings <= self._stories_with(slot):
            return False
        matches_unmarked_sibling = slot.tag in slot.parent.unmarked_tags
        is_text = matches_unmarked_sibling and (
            slot.tag == "section" or (slot.tag == "p" and self.n_stories > 1)
        )
        is_text |= slot.tag in STRUCTURE_TAGS - LIST_TAGS
        has_content_markup = (
            slot.tag != "div"
            or slot.repeats
            or not slot.tags.isdisjoint({"h2", *STRUCTURE_TAGS})
        )
        return (
            (slot.fillings > 1 and has_content_markup) or is_text or "h1" in slot.tags
        )

    def _is_widget(self, slot: SlotStats) -> bool:
        """Return whether the slot is a fixed-layout widget with a constant label, such as an ad.

        Article sections are distinguished by having prose, a structured element or a title.
        """
        label = slot.first_text
        if (
            self._varies(label)
            or slot.tag == "section"
            or slot.repeats
            or not slot.tags.isdisjoint(STRUCTURE_TAGS)
        ):
            return False
        is_within_prose = slot.parent is self.body and slot.index < self.last_prose
        return is_within_prose or not (
            label.heading and label.heading.tag in ("h2", "h3")
        )


def _is_continuation(
    slot: SlotStats, sibling: SlotStats, is_under_headline: bool
) -> bool:
    """Return whether the sibling is the same container type, or a later section or paragraph sharing the headline."""
    if (
        sibling.label == slot.label and "." in slot.label
    ) or sibling.tag == slot.tag == "section":
        return True
    heading = slot.first_text.heading
    sibling_heading = sibling.first_text.heading
    is_section = sibling.tag == "section" or bool(
        heading and sibling_heading and heading.tag == sibling_heading.tag
    )
    is_main_text = slot.parent.tag == "main" and sibling.first_text.parent.tag == "p"
    is_prose = is_main_text or sibling.tag in {*PROSE_TAGS, "table"}
    return is_under_headline and sibling.index > slot.index and (is_section or is_prose)
