"""Just enough HTML to read a flat table, as JVM-side expressions."""

from __future__ import annotations

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_element_at,
    unhex,
    when,
)

_ATTRIBUTES_PATTERN = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""
_NON_CONTENT_PATTERN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
_ENTITY_PATTERN = r"&#?[0-9A-Za-z]{1,31};"
# The entity names of HTML 4, plus the newer names for ASCII characters such as '&percnt;'.
_NAMED_ENTITIES = {
    f"&{name}": text
    for name, text in html5.items()
    if name.endswith(";") and (name[:-1] in name2codepoint or text.isascii())
}


def _element_pattern(tag: str) -> str:
    return rf"(?is)<{tag}(?=[\s>]){_ATTRIBUTES_PATTERN}>.*?</{tag}\s*>"


def extract_first_table(html: Column) -> Column:
    """The markup of a page's first table; '' when it has none."""
    return regexp_extract(
        regexp_replace(html, _NON_CONTENT_PATTERN, ""), _element_pattern("table"), 0
    )


def extract_table_rows(table: Column) -> Column:
    """The markup of each row."""
    return regexp_extract_all(table, lit(_element_pattern("tr")), 0)


def extract_row_cells(row: Column) -> Column:
    """The markup of each header or data cell."""
    return regexp_extract_all(row, lit(_element_pattern("t[dh]")), 0)


def is_header_cell(cell: Column) -> Column:
    """Whether a cell's markup is a ``th`` element."""
    return cell.rlike(r"(?i)\A<th")


def cell_text(cell: Column) -> Column:
    """A cell without its tags, with entities decoded and outer white space trimmed."""
    text = regexp_replace(cell, rf"</?[A-Za-z]{_ATTRIBUTES_PATTERN}>", "")
    pieces = regexp_extract_all(text, lit(rf"{_ENTITY_PATTERN}|[^&]+|&"), 0)
    return strip(array_join(transform(pieces, _decode_entity), ""))


def strip(text: Column) -> Column:
    """Trim all Unicode white space, where ``trim`` only takes spaces."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def _decode_entity(piece: Column) -> Column:
    named = from_json(lit(json.dumps(_NAMED_ENTITIES)), "map<string,string>")
    code_point = coalesce(
        regexp_extract(piece, r"\A&#(\d{1,8});", 1).try_cast("long"),
        conv(regexp_extract(piece, r"\A&#[xX](\p{XDigit}{1,8});", 1), 16, 10).try_cast(
            "long"
        ),
    )
    is_character = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    numbered = when(
        is_character, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
    return when(
        piece.startswith("&"), coalesce(numbered, try_element_at(named, piece), piece)
    ).otherwise(piece)
