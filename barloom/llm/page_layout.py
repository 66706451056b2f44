"""Extract a page's nodes, styles, text blocks and boilerplate flags for its site's style tree."""

from __future__ import annotations

import re
from collections import Counter

import xxhash

from barloom.llm.dom import PROSE_TAGS, Element, Page, parse_page

# Tags, ARIA roles and class/id words that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Nodes are listed in order of first appearance. ``place`` is a node's 0-based index and ``above`` is its parent's.
# Siblings that differ only by ordinal share a ``kind``. Nodes at index ``end`` or later come after all of this
# node's elements.
OUTLINE_FIELDS = (
    "nodes array<struct<node: bigint, parent: bigint, above: int, tag: string, kind: int, end: int>>, "
    "looks array<struct<style: bigint, marked: int, elements: int>>, "
    "blocks array<struct<place: int, text: string, link_chars: int>>"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def outline(html: str) -> dict[str, list[tuple]]:
    """Parse a page into ``OUTLINE_FIELDS``. Matching nodes get the same id across pages, at any depth.

    A node is identified by its parent, tag, class/id words and visibility. Unnamed layout elements and table cells
    also use their ordinal among siblings of the same kind. Elements with the same identity are merged into one node.
    """
    page, sibling_counts = parse_page(html), Counter()
    nodes = [(0, None, -1, "body", 0)]
    node_indices = [0]
    index_by_name = {}
    index_by_kind = {}
    for element in page.elements[1:]:
        parent_index = node_indices[element.parent]
        words = _class_and_id_words(element)
        name = kind = " ".join([element.tag, *words])
        if not words and (element.tag not in PROSE_TAGS or element.tag == "td"):
            sibling_counts[element.parent, kind] += 1
            name = f"{kind} {sibling_counts[element.parent, kind]}"
        node_indices.append(index_by_name.setdefault((parent_index, name), len(nodes)))
        if node_indices[-1] == len(nodes):
            parent_id = nodes[parent_index][0]
            kind_index = index_by_kind.setdefault((parent_index, kind), len(nodes))
            nodes.append(
                (
                    _text_id(f"{parent_id} {name}"),
                    parent_id,
                    parent_index,
                    element.tag,
                    kind_index,
                )
            )

    styles = [{} for _ in nodes]
    is_marked = [True] * len(nodes)
    ends = [0] * len(nodes)
    n_seen = 0
    for index, element, is_boilerplate in zip(
        node_indices, page.elements, _flag_boilerplate(page)
    ):
        styles[index] |= element.children
        is_marked[index] &= is_boilerplate
        ends[index] = n_seen = max(n_seen, index + 1)
    style_ids = (_text_id(" ".join(tags)) for tags in styles)
    return {
        "nodes": [(*node, end) for node, end in zip(nodes, ends)],
        "looks": list(
            zip(style_ids, map(int, is_marked), Counter(node_indices).values())
        ),
        "blocks": [
            (node_indices[element], text, link_chars)
            for element, text, link_chars in page.blocks
        ],
    }


def _flag_boilerplate(page: Page) -> list[bool]:
    """Return, for each element, whether it or an ancestor is marked as boilerplate.

    Markers are ignored on an element that contains both the headline or article and most of the page's text.
    """
    elements = page.elements
    chars = [0] * len(elements)
    for block in page.blocks:
        chars[block.element] += len(block.text) - block.link_chars
    is_main = [
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
        for element in elements
    ]
    has_headline = any(element.tag == "h1" for element in elements)
    contains_main = (
        [element.tag in ("h1", "main") for element in elements]
        if has_headline
        else is_main.copy()
    )
    for index in range(len(elements) - 1, 0, -1):
        chars[elements[index].parent] += chars[index]
        contains_main[elements[index].parent] |= contains_main[index]

    flags, in_main = [False], [False]
    for index, element in enumerate(elements[1:], start=1):
        is_wrapper = contains_main[index] and 2 * chars[index] > chars[0]
        is_title = element.tag == "header" and in_main[element.parent]
        flags.append(
            flags[element.parent]
            or (_has_boilerplate_marker(element) and not is_wrapper and not is_title)
        )
        in_main.append(in_main[element.parent] or is_main[index])
    return flags


def _has_boilerplate_marker(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in BOILERPLATE_TAGS or not attributes:
        return element.tag in BOILERPLATE_TAGS
    has_boilerplate_word = not BOILERPLATE_WORDS.isdisjoint(
        _class_and_id_words(element)
    )
    return (
        _is_hidden(element)
        or has_boilerplate_word
        or attributes.get("role") in BOILERPLATE_ROLES
    )


def _is_hidden(element: Element) -> bool:
    return (
        "hidden" in element.attributes
        or _HIDDEN_STYLE_PATTERN.search(element.attributes.get("style", "")) is not None
    )


def _class_and_id_words(element: Element) -> list[str]:
    """Tokenize an element's class and id. Ids of prose elements are skipped, as they are text-derived anchors."""
    if not element.attributes:
        return []
    identifier = "" if element.tag in PROSE_TAGS else element.attributes.get("id", "")
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            f"{element.attributes.get('class', '')} {identifier}"
        )
    }
    return sorted(words) + ["(hidden)"] * _is_hidden(element)


def _text_id(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
