"""A lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"

# Elements that start a new text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, and structural elements common to every page.
_SKIPPED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Open elements that a start tag implicitly closes; any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Elements nested deeper than this still end text blocks, but add no level to the tree.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | [!?][^>]*>?
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python rejects integer strings with thousands of digits, which are invalid code points anyway.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(eq=False)
class Node:
    """An element or a text block. ``linked`` counts the characters of ``text`` inside links."""

    tag: str
    parent: "Node | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked: int = 0

    def blocks(self) -> list["Node"]:
        """Return the text blocks in this subtree, in document order."""
        if self.text:
            return [self]
        return [block for child in self.children for block in child.blocks()]

    def ancestors(self) -> Iterator["Node"]:
        """Yield this node's ancestors, from its parent up to the root."""
        node = self
        while node := node.parent:
            yield node


def parse(html: str, treat_as_block: Callable[[Node], bool]) -> Node:
    """Parse a page into a tree, dropping scripts, styles and comments.

    Inline elements are merged into the surrounding text unless ``treat_as_block`` returns true.
    Character references are decoded and whitespace is collapsed to single spaces. Unclosed and
    unmatched tags are tolerated.
    """
    builder, cursor = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > cursor:
            builder.add_text(html[cursor : markup.start()])
        cursor = markup.end()
        _, closing, tag, raw_attrs = markup.groups()
        if tag is None or (tag := tag.lower()) in _SKIPPED_TAGS:
            continue
        if tag in ("br", "hr"):
            builder.add_text(" ")
        elif closing:
            builder.close(tag)
        elif tag in _BLOCK_TAGS:
            builder.end_implied(_IMPLIED_END_TAGS.get(tag, ("p",)))
            builder.open(Node(tag, attributes=_parse_attributes(raw_attrs)))
        elif tag == "a" or not raw_attrs.endswith("/"):
            element = Node(tag, attributes=_parse_attributes(raw_attrs))
            if builder.is_open(tag) or treat_as_block(element):
                builder.open(element)
        if tag == "a":
            builder.in_link = not closing
    builder.add_text(html[cursor:])
    return builder.finish()


def _parse_attributes(markup: str) -> dict[str, str]:
    return {
        name: "".join(values) for name, *values in _ATTRIBUTE.findall(markup.lower())
    }


class _TreeBuilder:
    """Parser state: the stack of open elements and the pending text block."""

    def __init__(self) -> None:
        self.in_link = False
        self._stack = [("body", Node("body"))]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def is_open(self, tag: str) -> bool:
        return self._open_tags.get(tag, 0) > 0

    def add_text(self, raw: str) -> None:
        self._pieces.append(unescape(_OVERSIZED_CHAR_REF.sub("&#0;", raw)))
        if self.in_link:
            self._linked += len(self._pieces[-1].strip())

    def open(self, element: Node) -> None:
        self._end_block()
        self._open_tags[element.tag] += 1
        container = (
            self._stack[-1][1]
            if len(self._stack) > _MAX_DEPTH
            else self._append(element)
        )
        self._stack.append((element.tag, container))

    def close(self, tag: str) -> None:
        if self.is_open(tag):
            while self._pop() != tag:
                pass

    def end_implied(self, tags: tuple[str, ...]) -> None:
        while self._stack[-1][0] in tags:
            self._pop()

    def finish(self) -> Node:
        self._end_block()
        return self._stack[0][1]

    def _pop(self) -> str:
        self._end_block()
        tag, _ = self._stack.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._append(Node(TEXT, text=text, linked=min(self._linked, len(text))))
            self._pieces, self._linked = [], 0

    def _append(self, node: Node) -> Node:
        node.parent = self._stack[-1][1]
        node.parent.children.append(node)
        return node
