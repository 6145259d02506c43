"""Align and merge labelled trees with simple tree matching (Yang, 1991). Iterative, so there is no depth limit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise, takewhile

from stayrank.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(eq=False)
class Slot:
    """A tree node. ``pages`` is the number of pages that contain it."""

    label: str
    children: list[Slot] = field(default_factory=list)
    pages: int = 1

    @classmethod
    def from_rows(cls, rows: Iterable[tuple[int, str, int]]) -> Slot:
        """Build a tree from ``(depth, label, pages)`` rows in document order."""
        path = [cls("")]
        for depth, label, pages in rows:
            path[depth + 1 :] = [cls(label, [], pages)]
            path[depth].children.append(path[-1])
        return path[1]

    def walk(self) -> Iterator[tuple[int, Slot]]:
        """Yield ``(depth, node)`` for every node in document order."""
        stack = [(0, self)]
        while stack:
            depth, node = stack.pop()
            yield depth, node
            stack += [(depth + 1, child) for child in reversed(node.children)]

    def absorb(self, other: Slot) -> Slot:
        """Merge another tree in place, summing page counts of matched nodes and inserting the rest between them."""
        matches = dict(Matcher(self).align(other))
        for node, target_node in matches.items():
            target_node.pages += node.pages
            position = 0
            for child in node.children:
                if child in matches:
                    position = target_node.children.index(matches[child], position)
                else:
                    target_node.children.insert(position, child)
                position += 1
        return self


class Matcher:
    """Matches any number of trees against a single ``target``.

    Structurally identical subtrees share a shape id, so the target is traversed once and each shape pair is compared
    once. ``steps`` counts the nodes assigned a shape id and the sibling pairs compared.
    """

    def __init__(self, target: Slot):
        self.target, self.steps = target, 0
        self.numbers: dict[tuple, int] = {}
        self.shapes: dict[Slot, int] = {}
        self.sizes: dict[tuple[int, int], int] = {}
        self._number(target)

    def align(self, tree: Slot) -> list[tuple[Slot, Slot]]:
        """Return a maximum matching of (node, target node) pairs that preserves labels, parents and sibling order."""
        if tree.label != self.target.label:
            return []
        self._number(tree)
        self._measure(tree)
        matching = [(tree, self.target)]
        for node, other in matching:
            matching += self._children(node, other)
        return matching

    def _number(self, tree: Slot) -> None:
        for _, node in reversed(list(tree.walk())):
            child_shapes = [self.shapes[child] for child in node.children]
            shape = self.shapes[node] = self.numbers.setdefault(
                (node.label, *child_shapes), len(self.numbers)
            )
            self.sizes[shape, shape] = 1 + sum(
                self.sizes[child_shape, child_shape] for child_shape in child_shapes
            )
            self.steps += 1

    def _measure(self, tree: Slot) -> None:
        """Compute the maximum matching size for every candidate pair of subtrees, bottom-up."""
        pending, stack = {}, [(tree, self.target)]
        while stack:
            node, other = stack.pop()
            if (
                key := (self.shapes[node], self.shapes[other])
            ) not in self.sizes and key not in pending:
                pending[key] = node, other
                _, nodes, others = self._without_common_ends(node, other)
                candidates = defaultdict(dict)
                for target in others:
                    candidates[target.label][self.shapes[target]] = target
                distinct_nodes = {self.shapes[child]: child for child in nodes}.values()
                stack += [
                    (child, target)
                    for child in distinct_nodes
                    for target in candidates[child.label].values()
                ]
        # Children have lower shape ids than their parents, so sorted order is bottom-up.
        for key in sorted(pending):
            self.sizes[key] = 1 + sum(
                self._size(*pair) for pair in self._children(*pending[key])
            )

    def _size(self, node: Slot, other: Slot) -> int:
        return (
            self.sizes[self.shapes[node], self.shapes[other]]
            if node.label == other.label
            else 0
        )

    def _children(self, node: Slot, other: Slot) -> list[tuple[Slot, Slot]]:
        """Return the pairs of children in a maximum matching."""
        end_pairs, nodes, others = self._without_common_ends(node, other)
        return (
            end_pairs + self._between(nodes, others) if nodes and others else end_pairs
        )

    def _without_common_ends(
        self, node: Slot, other: Slot
    ) -> tuple[list[tuple[Slot, Slot]], list[Slot], list[Slot]]:
        """Pair and trim the common prefix and suffix of same-shape children. This never reduces the matching size."""
        nodes, others = node.children, other.children
        prefix = list(takewhile(self._is_alike, zip(nodes, others, strict=False)))
        nodes = nodes[len(prefix) :]
        others = others[len(prefix) :]
        suffix = list(
            takewhile(
                self._is_alike, zip(reversed(nodes), reversed(others), strict=False)
            )
        )
        return (
            prefix + suffix,
            nodes[: len(nodes) - len(suffix)],
            others[: len(others) - len(suffix)],
        )

    def _is_alike(self, pair: tuple[Slot, Slot]) -> bool:
        return self.shapes[pair[0]] == self.shapes[pair[1]]

    def _between(
        self, nodes: list[Slot], others: list[Slot]
    ) -> list[tuple[Slot, Slot]]:
        """Match two sibling lists, breaking size ties by the highest total page count of the matched ``others``."""
        labels = {child.label for child in nodes}
        others = [target for target in others if target.label in labels]
        self.steps += len(nodes) * len(others)
        weight = 1 + sum(target.pages for target in others)
        gains: dict[int, list[int]] = {}
        # Each DP cell holds the score of the best matching of two prefixes, and that matching as a linked list.
        prev_row: list[tuple[int, tuple]] = [(0, ())] * (len(others) + 1)
        for child in nodes:
            if (shape := self.shapes[child]) not in gains:
                gains[shape] = [
                    (size := self._size(child, target)) and size * weight + target.pages
                    for target in others
                ]
            row = [best := prev_row[0]]
            for target, gain, ((score, chain), upper) in zip(
                others, gains[shape], pairwise(prev_row), strict=True
            ):
                if upper[0] >= best[0]:
                    best = upper
                if score + gain > best[0]:
                    best = (score + gain, ((child, target), chain))
                row.append(best)
            prev_row = row
        matching, chain = [], prev_row[-1][1]
        while chain:
            pair, chain = chain
            matching.append(pair)
        return matching
