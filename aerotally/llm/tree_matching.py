"""Align pages with their host's skeleton using simple tree matching (Yang, 1991).

The skeleton is the union of aligned pages. It only assigns ids to positions in a page; whether a
position is constant is determined from all of the host's pages. The content between a page's
matched nodes forms its variable slots.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

from aerotally.llm.dom import TEXT, Node

# Weight text matches above tag matches so a mapping favors more blocks over deeper nesting.
_SAME_TEXT = 4
_NAME = re.compile(r"[a-z_-]*")


@dataclass(eq=False)
class Shape:
    """A labeled tree whose ``marks`` are the fingerprints of all text blocks in the subtree.

    A mark hashes a block's text, its ancestor labels, and its occurrence number and total count
    among identical blocks on the page. This makes marks unique within a page and keeps data table
    cells from appearing constant.
    """

    label: str
    children: list["Shape"]
    marks: set[int]
    block: Node | None = None

    @classmethod
    def of(cls, page: Node) -> "Shape":
        """Build a page's shape. Each label is a tag plus its first class or id, without numbers."""
        keys = dict(_iter_block_keys(page, 0))
        totals, seen = Counter(keys.values()), Counter()

        def build(node: Node) -> Shape:
            if not node.text:
                return cls._over(
                    _label(node), [build(child) for child in node.children]
                )
            key = keys[node]
            seen[key] += 1
            return cls(TEXT, [], {_hash(f"{seen[key]}/{totals[key]}", key)}, node)

        return build(page)

    @classmethod
    def loads(cls, serialized: str) -> "Shape":
        def decode(value: list | int) -> Shape:
            if isinstance(value, int):
                return cls(TEXT, [], {value})
            return cls._over(value[0], [decode(child) for child in value[1:]])

        return decode(json.loads(serialized))

    def dumps(self) -> str:
        def encode(shape: Shape) -> list | int:
            return (
                min(shape.marks)
                if shape.label == TEXT
                else [shape.label, *shape.children]
            )

        return json.dumps(self, default=encode, separators=(",", ":"))

    def reduced_to(self, marks: set[int]) -> "Shape":
        """Return this tree pruned to the subtrees that contain at least one of ``marks``."""
        if self.label == TEXT:
            return self
        matching = (
            child for child in self.children if not child.marks.isdisjoint(marks)
        )
        return self._over(self.label, [child.reduced_to(marks) for child in matching])

    @classmethod
    def _over(cls, label: str, children: list["Shape"]) -> "Shape":
        return cls(label, children, set().union(*(child.marks for child in children)))


class Mapping(NamedTuple):
    """A linked list of matched child pairs: the ``last`` pair and the mapping ``before`` it."""

    weight: int = 0
    last: tuple[int, int] = (-1, -1)
    before: "Mapping | None" = None

    def pairs(self) -> list[tuple[int, int]]:
        """Return the index pairs of the matched children, in order."""
        index_pairs, mapping = [], self
        while mapping.before is not None:
            index_pairs.append(mapping.last)
            mapping = mapping.before
        return index_pairs[::-1]


def match(left: Shape, right: Shape) -> Mapping:
    """Find the maximum-weight mapping of two subtrees that preserves ancestry and sibling order.

    Subtrees can match if they share a mark, which implies equal labels. The dynamic programming
    table only increases at such pairs, so each row is stored sparsely as ``steps``. This is exact
    and scales to fully aligning many thousands of siblings.
    """
    indices_by_mark = defaultdict(list)
    for j, right_child in enumerate(right.children):
        for mark in right_child.marks & left.marks:
            indices_by_mark[mark].append(j)

    steps = [Mapping()]
    for i, child in enumerate(left.children):
        candidates = {
            j for mark in child.marks & right.marks for j in indices_by_mark[mark]
        }
        # Iterate right to left so each pair builds on the previous row of the table.
        for j in sorted(candidates, reverse=True):
            gain = (
                _SAME_TEXT
                if child.label == TEXT
                else 1 + match(child, right.children[j]).weight
            )
            start = bisect_left(steps, j, key=lambda step: step.last[1])
            extended = Mapping(steps[start - 1].weight + gain, (i, j), steps[start - 1])
            end = bisect_right(
                steps, extended.weight, start, key=lambda step: step.weight
            )
            if end == len(steps) or steps[end].last[1] > j:
                steps[start:end] = [extended]
    return steps[-1]


def build_skeleton(pages: Iterable[Shape]) -> Shape:
    """Merge pages into one tree covering all their nodes. Takes ownership of their subtrees."""
    skeleton = Shape("body", [], set())
    for page in pages:
        _merge_shape(page, skeleton)
    return skeleton


def align_blocks(
    shape: Shape, skeleton: Shape, path: str = ""
) -> Iterator[tuple[Shape, int]]:
    """Yield each block that aligns with identical text in the skeleton, with its position id."""
    if shape.label == TEXT:
        yield shape, _hash(path, min(shape.marks))
    for i, j in match(shape, skeleton).pairs():
        yield from align_blocks(shape.children[i], skeleton.children[j], f"{path}/{j}")


def match_page_blocks(page: Node, skeleton: Shape) -> dict[Node, int]:
    """Map a parsed page's blocks to their position ids using :func:`align_blocks`."""
    layout = Shape.of(page).reduced_to(skeleton.marks)
    return {leaf.block: position for leaf, position in align_blocks(layout, skeleton)}


def _merge_shape(shape: Shape, skeleton: Shape) -> None:
    merged, shape_start, skeleton_start = [], 0, 0
    for i, j in match(shape, skeleton).pairs():
        _merge_shape(shape.children[i], skeleton.children[j])
        merged += (
            shape.children[shape_start:i] + skeleton.children[skeleton_start : j + 1]
        )
        shape_start, skeleton_start = i + 1, j + 1
    skeleton.children = (
        merged + shape.children[shape_start:] + skeleton.children[skeleton_start:]
    )
    skeleton.marks |= shape.marks


def _iter_block_keys(node: Node, path_hash: int) -> Iterator[tuple[Node, int]]:
    """Yield each block under ``node`` with a hash of its text and ancestor labels."""
    for child in node.children:
        if child.text:
            yield child, _hash(child.text, path_hash)
        else:
            yield from _iter_block_keys(child, _hash(_label(child), path_hash))


def _label(element: Node) -> str:
    name = element.attributes.get("class") or element.attributes.get("id")
    return f"{element.tag}.{_NAME.match(name)[0]}" if name else element.tag


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1
