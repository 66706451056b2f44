"""A lenient single-pass HTML parser that extracts block elements and visible text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Block-level tags, split into text content and page layout.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td tfoot th thead tr "
    "ul".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "summary".split()
)
# Open elements that a start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (?P<raw>script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES_PATTERN}>?(?P<content>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z)
      | (?P<widget>audio|button|canvas|iframe|noscript|object|select|svg|template|video)(?=[\s/>])
        (?:[^<]++|<(?!/?(?P=widget)\b))*+</(?P=widget)[^>]*+>?
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Numeric character references far outside the Unicode range, which may exceed Python's int conversion limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{20,};?")


class Element(NamedTuple):
    """A block element. ``parent`` is an index into ``Page.elements``; ``children`` holds the distinct child tags."""

    parent: int
    tag: str
    attributes: dict[str, str]
    children: dict[str, None]


class TextBlock(NamedTuple):
    """A run of text with entities decoded and whitespace collapsed, and its approximate link character count."""

    element: int
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page, with elements and text blocks in document order. Element 0 is the root."""

    elements: list[Element] = field(
        default_factory=lambda: [Element(-1, "body", {}, {})]
    )
    blocks: list[TextBlock] = field(default_factory=list)
    links: list[str] = field(default_factory=list)
    title: str | None = None


def parse_page(html: str) -> Page:
    """Parse any string as HTML. Unclosed elements close with their parent, and unmatched end tags are ignored.

    Comments, scripts, styles and embedded widgets produce no text, and ``<br>`` is treated as whitespace.
    """
    page, stack, n_open = Page(), [0], Counter()
    elements, fragments, link_chars, in_link, position = page.elements, [], 0, False, 0

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            page.blocks.append(TextBlock(stack[-1], text, min(link_chars, len(text))))
        fragments.clear()
        link_chars = 0

    def close_element() -> str:
        closed_tag = elements[stack.pop()].tag
        n_open[closed_tag] -= 1
        return closed_tag

    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            fragments.append(_decode_entities(html[position : markup.start()]))
            link_chars += len(fragments[-1]) * in_link
        position = markup.end()
        raw_tag, content, _, end_slash, tag, attributes = markup.groups()
        if tag is None:
            if raw_tag and raw_tag.lower() == "title" and page.title is None:
                page.title = " ".join(_decode_entities(content).split())
            continue
        tag = tag.lower()
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            if fragments:
                flush_block()
            if end_slash:
                in_link = False
                while n_open[tag] and close_element() != tag:
                    pass
                continue
            while elements[stack[-1]].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                close_element()
            elements[stack[-1]].children[tag] = None
            if tag != "hr":
                elements.append(
                    Element(stack[-1], tag, _parse_attributes(attributes), {})
                )
                stack.append(len(elements) - 1)
                n_open[tag] += 1
        elif tag == "a":
            href = None if end_slash else _parse_attributes(attributes).get("href")
            if in_link := href is not None:
                page.links.append(_decode_entities(href))
        elif tag == "br":
            fragments.append(" ")
        elif not end_slash:
            elements[stack[-1]].children[tag] = None
    fragments.append(_decode_entities(html[position:]))
    flush_block()
    return page


def _parse_attributes(text: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(text)
        }
        if text
        else {}
    )


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
