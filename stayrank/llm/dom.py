"""Parse raw HTML into text blocks and a DOM outline, tolerating malformed or deeply nested markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from operator import add, attrgetter, sub

import xxhash

from stayrank.session import register_pickle_by_value

register_pickle_by_value(__name__)

TEXT = "#text"

# Boilerplate marks derived from an element's markup: no signal, possible boilerplate, or explicit boilerplate.
UNMARKED, HINTED, DECLARED = 0, 1, 2

# An outline lists a page's slots in document order. A slot represents consecutive siblings of the same shape, so
# articles that differ only in paragraph count share an outline. A block's holder is the slot that contains its
# paragraph, and is null for later blocks with duplicate text in that slot.
PAGE_SCHEMA = """
    shape long,
    outline array<struct<depth int, label string, mark int>>,
    measures array<struct<nodes long, chars long, link_chars long, sentences long, filling long>>,
    blocks array<struct<text string, slot int, holder int>>
"""

# Standard HTML elements and landmark roles, grouped by how the parser handles them. All other elements are inline.
RAW_TAGS = "script style title noscript template textarea iframe svg".split()
BREAK_TAGS = {"br", "hr"}
VOID_TAGS = set("area base col embed img input link meta source track wbr".split())
SUBHEADING_TAGS = {"h2", "h3", "h4", "h5", "h6"}
QUOTING_TAGS = {"table", "pre", "blockquote"}
BOILERPLATE_TAGS = set(
    "nav aside footer menu dialog form button select video audio object canvas".split()
)
BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog menu navigation search toolbar".split()
)
BLOCK_TAGS = BOILERPLATE_TAGS | set(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup li main ol p pre section summary table td th tr ul".split()
)
# Open elements that each start tag implicitly closes. Any block element closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Class and id keywords that indicate boilerplate. Adverts and other third-party content vary between pages just
# as articles do, so variation does not rule them out as boilerplate.
ADVERT_WORDS = set("ad ads advert adverts advertisement advertising".split())
THIRD_PARTY_WORDS = ADVERT_WORDS | set(
    "comment comments promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = THIRD_PARTY_WORDS | set(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog discussion footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup related replies reply share sharing "
    "sidebar social subscribe toolbar widget".split()
)
# A heading made up of only these words, such as "Reader comments", is a widget title rather than an article topic.
WIDGET_TITLE_WORDS = BOILERPLATE_WORDS | set(
    "all content latest links our reader readers recent top user your".split()
)

# Prefixes and suffixes of classes that describe an element's topic or state, such as "category-social" and "ad-free".
QUALIFIER_PREFIXES = set("category tag topic has with without no".split())
QUALIFIER_SUFFIXES = set("free open closed enabled disabled".split())

SENTENCE_ENDS = tuple(".!?…。！？")

_MARKUP = re.compile(
    rf"""<(?:(?P<raw>{"|".join(RAW_TAGS)})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*+>|\Z))
        |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        |!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile("&#0*[1-9][0-9]{7,}+;?|(&#)0+(?=[0-9])")


@dataclass(eq=False, slots=True)
class _Node:
    """A block element or, when labelled ``TEXT``, the inline content between two blocks.

    Its subtree covers the page's text blocks from ``start`` (inclusive) to ``end`` (exclusive).
    """

    label: str
    start: int
    end: int = 0
    mark: int = UNMARKED
    shape: int = 0
    attributes: dict[str, str] | None = None
    children: list[_Node] = field(default_factory=list)


def parse(html: str) -> dict:
    """Parse HTML into a ``PAGE_SCHEMA`` record, decoding character references and collapsing whitespace.

    Scripts, styles, hidden elements, inline adverts and standard boilerplate elements are dropped.
    A slot's ``filling`` is a hash of all the text in its subtree.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for is_end, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if tag and is_end:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), _parse_attributes(attributes))
        if text:
            builder.add_text(text)
    return _serialize_page(builder.finish(), builder.texts, builder.totals)


class _TreeBuilder:
    def __init__(self) -> None:
        self.tags, self.nodes = [""], [_Node("", 0)]
        self.pending: list[str] = []
        self.link_chars, self.in_link = 0, False
        # Tag of the inline element being skipped, once per nesting level. Cleared at the latest when its block ends.
        self.skipping: list[str] = []
        self.n_open = defaultdict(int)
        # Text blocks parsed so far, and the prefix sums used to compute slot measures.
        self.texts, self.totals = [], [(0, 0, 0, 0)]
        self.n_opened = defaultdict(int)
        self.titles_before_furniture = {}

    def add_text(self, text: str) -> None:
        if self.skipping:
            return
        if "&" in text:
            text = unescape(
                _OVERLONG_REFERENCE.sub(lambda match: match[1] or "�", text)
            )
        self.pending.append(text)
        self.link_chars += len(text) if self.in_link else 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self._end_text()
            while self.tags[-1] == "p" or self.tags[-1] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            self._open(tag, attributes)
        elif tag in BREAK_TAGS:
            self._end_text()
        elif self.skipping:
            self.skipping += [tag] if tag == self.skipping[0] else []
        elif (
            "-" in tag
            and self.tags[-1] != "p"
            and _is_custom_boilerplate(tag, attributes)
        ):
            self._end_text()
            self._open(tag, attributes)
        elif (
            attributes
            and tag not in VOID_TAGS
            and (_is_hidden(attributes) or _is_advert(attributes))
        ):
            self.skipping = [tag]
        elif tag == "a":
            self.in_link = "href" in attributes

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or self.n_open.get(tag):
            self._end_text()
            self.in_link, self.skipping = False, []
            if self.n_open[tag]:
                while self._close() != tag:
                    pass
        elif tag in self.skipping[:1]:
            self.skipping.pop()
        elif tag == "a":
            self.in_link = False

    def finish(self) -> _Node:
        self._end_text()
        while len(self.tags) > 1:
            self._close()
        return self._seal(self.nodes[0])

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        node, self.skipping = _Node(tag, len(self.texts), attributes=attributes), []
        if attributes or tag == "header":
            node.label, node.mark = _classify_element(
                tag, attributes, bool(self.n_open["article"] or self.n_open["main"])
            )
        if tag in BOILERPLATE_TAGS or (attributes and _is_boilerplate(attributes)):
            self.titles_before_furniture[node] = self._titles(tag)
        self.tags.append(tag)
        self.nodes.append(node)
        self.n_open[tag] += 1
        self.n_opened[tag] += 1

    def _close(self) -> str:
        node, tag = self.nodes.pop(), self.tags.pop()
        self.n_open[tag] -= 1
        if node in self.titles_before_furniture:
            node.mark = DECLARED
            if self.titles_before_furniture.pop(node) == self._titles(tag):
                del self.texts[node.start :], self.totals[node.start + 1 :]
        elif (
            node.mark == DECLARED
            and node.children
            and node.children[0].label[:2] in SUBHEADING_TAGS
        ):
            node.mark = _adjust_mark_for_heading(tag, node, self.texts[node.start])
        if len(self.texts) > node.start:
            self.nodes[-1].children.append(self._seal(node))
        return tag

    def _titles(self, boilerplate_tag: str) -> int:
        """Count main-content tags seen so far, to detect boilerplate that wraps the page (a form or unclosed menu)."""
        content_tags = (
            ("h1", "main", "h2", "article")
            if boilerplate_tag == "form"
            else ("h1", "main")
        )
        return sum(self.n_opened[tag] for tag in content_tags)

    def _seal(self, node: _Node) -> _Node:
        shapes = [shape for shape, _ in groupby(child.shape for child in node.children)]
        node.end, node.shape = len(self.texts), _hash(
            f"{node.label} {node.mark} {shapes}"
        )
        return node

    def _end_text(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.nodes[-1].children.append(
                    _Node(TEXT, len(self.texts), len(self.texts) + 1)
                )
                self.texts.append(text)
                block_measures = (
                    len(text),
                    min(self.link_chars, len(text)),
                    text.endswith(SENTENCE_ENDS),
                    _hash(text),
                )
                self.totals.append(tuple(map(add, self.totals[-1], block_measures)))
            self.pending, self.link_chars = [], 0


def _parse_attributes(markup: str) -> dict[str, str]:
    """Parse attributes into a dict, keeping the first value of any duplicate."""
    return (
        {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(markup))
        }
        if markup
        else {}
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_DISPLAY_NONE.search(attributes["style"]))
    )


def _is_advert(attributes: dict[str, str]) -> bool:
    return not ADVERT_WORDS.isdisjoint(attributes.get("class", "").lower().split())


def _is_boilerplate(attributes: dict[str, str]) -> bool:
    return (
        _is_hidden(attributes)
        or attributes.get("aria-hidden", "").lower() == "true"
        or attributes.get("role", "").lower() in BOILERPLATE_ROLES
    )


def _is_custom_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether a custom element, otherwise treated as inline, is a boilerplate block."""
    return (
        _is_boilerplate(attributes)
        or _classify_element(tag, attributes, in_article=True)[1] == DECLARED
    )


def _classify_element(
    tag: str, attributes: dict[str, str], in_article: bool
) -> tuple[str, int]:
    """Return an element's label (its tag plus the first word of its class or id) and its boilerplate mark.

    A class made up entirely of boilerplate words gives ``DECLARED``. A partial match only gives ``HINTED``, as do
    ids and the names of sections, tables and quotations, since these often describe the content's topic. Classes
    that describe a topic or state do not affect the mark.
    """
    *classes, id_words = map(
        _split_name, [*attributes.get("class", "").split(), attributes.get("id", "")]
    )
    label = ".".join([tag, *next(filter(None, [*classes, id_words]), [])[:1]])
    classes = [
        name
        for name in classes
        if name
        and name[0] not in QUALIFIER_PREFIXES
        and name[-1] not in QUALIFIER_SUFFIXES
    ]
    words = [word for name in [*classes, id_words] for word in name]
    is_declared = (
        (tag not in QUOTING_TAGS and not THIRD_PARTY_WORDS.isdisjoint(words))
        or (not in_article and "header" in (tag, *words))
        or (tag != "section" and any(map(BOILERPLATE_WORDS.issuperset, classes)))
    )
    return label, (
        DECLARED
        if is_declared
        else UNMARKED if BOILERPLATE_WORDS.isdisjoint(words) else HINTED
    )


def _adjust_mark_for_heading(tag: str, node: _Node, heading: str) -> int:
    """Re-evaluate the boilerplate mark of an element that starts with a subheading.

    A header containing only a subheading belongs to an article, and an id that matches the heading is a section anchor.
    """
    if len(node.children) == 1:
        return _classify_element(tag, node.attributes, in_article=True)[1]
    id_words = _split_name(node.attributes.get("id", ""))
    if id_words != _split_name(heading) or WIDGET_TITLE_WORDS.issuperset(id_words):
        return node.mark
    return max(
        HINTED, _classify_element(tag, node.attributes | {"id": ""}, in_article=True)[1]
    )


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _serialize_page(root: _Node, texts: list[str], prefix_sums: list[tuple]) -> dict:
    outline = []
    measures = []
    blocks = [None] * len(texts)
    seen = set()
    stack = [([root], 0, 0)]
    while stack:
        nodes, depth, container_slot = stack.pop()
        slot, label = len(outline), nodes[0].label
        node_measures = (
            map(sub, prefix_sums[node.end], prefix_sums[node.start]) for node in nodes
        )
        *counts, content_hash = map(sum, zip(*node_measures, strict=True))
        outline.append((depth, label, nodes[0].mark))
        measures.append((len(nodes), *counts, content_hash % 2**63))
        if label == TEXT:
            for node in nodes:
                text = texts[node.start]
                blocks[node.start] = (
                    text,
                    slot,
                    None if (container_slot, text) in seen else container_slot,
                )
                seen.add((container_slot, text))
            continue
        runs = (
            [list(run) for _, run in groupby(node.children, attrgetter("shape"))]
            for node in nodes
        )
        child_groups = [
            [child for run in aligned_runs for child in run]
            for aligned_runs in zip(*runs, strict=True)
        ]
        container_slot = container_slot if label.partition(".")[0] == "p" else slot
        stack += [
            (group, depth + 1, container_slot) for group in reversed(child_groups)
        ]
    return {
        "shape": root.shape,
        "outline": outline,
        "measures": measures,
        "blocks": blocks,
    }


def _hash(text: str) -> int:
    """Return a hash that is stable across processes and fits a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
