"""Markup-based heuristics for separating article content from boilerplate.

Comparing pages distinguishes static from varying content, but ads and user comments also vary, and
a host may have only one page. These rules determine which blocks are candidates for article text.
"""

import re
from collections import Counter

from aerotally.llm.dom import Node

# Elements and roles that are never article text.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class or id tokens that indicate boilerplate. Flags such as "has-sidebar" are excluded.
_BOILERPLATE_NAME = re.compile(
    r"(?:^|\s)(?!(?:has|is|no|with|tag|category)[-_]|(?:article|entry|post|story)[-_]+header)"
    r"(?:\S*[-_])?(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?"
    r"|footer|header|masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup"
    r"|promo|related|replies|share|sidebar|social|sponsor[a-z]*|subscribe|widget)(?![a-z])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Elements that make up body text.
_PROSE_TAGS = frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split()
)


def is_furniture(element: Node) -> bool:
    """Return whether an element is hidden or marked up as boilerplate (menu, ad, form, etc.)."""
    if element.tag in _BOILERPLATE_TAGS or element.tag in ("form", "header"):
        return True
    attrs = element.attributes
    return bool(attrs) and bool(
        attrs.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
        or _BOILERPLATE_NAME.search(f"{attrs.get('class', '')} {attrs.get('id', '')}")
    )


def find_article_candidates(root: Node) -> dict[Node, bool]:
    """Map each candidate article block to whether it is in a body text container."""
    content_blocks = _collect_content_blocks(root, _find_content_wrappers(root))
    semantic_blocks = _select_semantic_region(content_blocks)
    blocks = semantic_blocks or _select_headline_region(content_blocks)
    containers = {block: _find_container(block) for block in blocks}
    text_lengths = Counter()
    for block, container in containers.items():
        text_lengths[container] += len(block.text) - block.linked
    prose_containers = {node for node in text_lengths if _is_region(node)}
    prose_containers.update(
        node for node, length in text_lengths.most_common(1) if length
    )
    return {
        block: container in prose_containers
        for block, container in containers.items()
        if semantic_blocks
        or container in prose_containers
        or 2 * block.linked <= len(block.text)
    }


def _is_main(element: Node) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_region(element: Node) -> bool:
    return element.tag == "article" or _is_main(element)


def _non_link_text_length(blocks: list[Node]) -> int:
    return sum(len(block.text) - block.linked for block in blocks)


def _find_content_wrappers(root: Node) -> set[Node]:
    """Find article wrappers to keep even if they look like boilerplate, e.g. a page-wide form."""
    blocks = root.blocks()
    wrappers = set()
    text_lengths = Counter()
    for block in blocks:
        for element in block.ancestors():
            text_lengths[element] += len(block.text) - block.linked
    for element in text_lengths:
        if _is_main(element):
            wrappers.update([element], element.ancestors())
        elif element.tag == "header" and element.parent.tag == "article":
            wrappers.add(element)
        elif element.tag == "h1":
            ancestors = list(element.ancestors())
            in_region = any(map(_is_region, ancestors))
            wrappers.update(
                n
                for n in ancestors
                if in_region or _contains_most_text(n, text_lengths, root)
            )
    return {element for element in wrappers if element.tag not in _BOILERPLATE_TAGS}


def _contains_most_text(element: Node, text_lengths: Counter, root: Node) -> bool:
    return (
        element.tag != "header" and 3 * text_lengths[element] > 2 * text_lengths[root]
    )


def _collect_content_blocks(node: Node, wrappers: set[Node]) -> list[Node]:
    if node.text:
        return [node]
    if node not in wrappers and is_furniture(node):
        return []
    return [
        block
        for child in node.children
        for block in _collect_content_blocks(child, wrappers)
    ]


def _select_semantic_region(blocks: list[Node]) -> list[Node]:
    """Return the blocks in article or main elements, preferring elements with a headline."""
    regions_by_block = {
        block: list(filter(_is_region, block.ancestors())) for block in blocks
    }
    headline_regions = {
        regions[0]
        for block, regions in regions_by_block.items()
        if regions and block.parent.tag == "h1"
    }
    if headline_regions:
        return [
            block
            for block, regions in regions_by_block.items()
            if headline_regions.intersection(regions)
        ]
    return [block for block, regions in regions_by_block.items() if regions]


def _select_headline_region(blocks: list[Node]) -> list[Node]:
    """Return the blocks in the last headline's nearest ancestor with over half the body text."""
    body_blocks = [block for block in blocks if block.parent.tag != "h1"]
    headline = next(
        (block for block in reversed(blocks) if block.parent.tag == "h1"), None
    )
    for element in headline.ancestors() if headline else ():
        descendants = set(element.blocks())
        if 2 * _non_link_text_length(
            [block for block in body_blocks if block in descendants]
        ) > _non_link_text_length(body_blocks):
            return [block for block in blocks if block in descendants]
    return blocks


def _find_container(block: Node) -> Node:
    """Return the block's nearest ancestor that has a class or is not a prose element."""
    return next(
        n
        for n in block.ancestors()
        if n.tag not in _PROSE_TAGS or "class" in n.attributes
    )
