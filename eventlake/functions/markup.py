"""Extract rows, cells and links from HTML tables, using regexes so that parsing stays in the JVM.

Tag case, attributes and quoting style do not matter. Nested tables and unclosed cells are not
supported, as they do not occur in generated directory pages.
"""

import json
from html.entities import html5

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
    replace,
    substr,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

# Patterns for an attribute value and for the rest of a tag after its name. Quoted values may contain ">".
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_REST = rf"(?:[^=>]++|=\s*+{_ATTRIBUTE_VALUE})*+>"

_NON_RENDERED_CONTENT = r"(?is)<!--.*?-->|<(script|style)[\s>].*?</\1\s*>"
_ENTITY = r"#\d++;?|#[xX]\p{XDigit}++;?|\p{Alnum}++[;=]?"


def extract_table_rows(page: Column) -> Column:
    """Extract the inner HTML of every table row in a page, ignoring comments, scripts and styles."""
    return _extract_tag_contents(regexp_replace(page, _NON_RENDERED_CONTENT, ""), "tr")


def extract_data_cells(row: Column) -> Column:
    """Extract the inner HTML of the row's ``td`` cells."""
    return _extract_tag_contents(row, "td")


def extract_first_href(cell: Column) -> Column:
    """Extract the ``href`` of the cell's first link without decoding entities; empty if there is none."""
    link = regexp_extract(cell, rf"(?i)<a(?=[\s/>])({_TAG_REST})", 1)
    other_attribute = rf"[\s/]*+(?!href\s*+=)[^\s/=>]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?"
    href = regexp_extract(
        link,
        rf"(?i)^(?:{other_attribute})*+[\s/]*+href\s*+=\s*+({_ATTRIBUTE_VALUE})",
        1,
    )
    return regexp_replace(href, r"""(?s)^(["'])(.*)\1\z""", "$2")


def strip_tags(markup: Column) -> Column:
    return regexp_replace(markup, rf"</?[A-Za-z]{_TAG_REST}", "")


def collapse_whitespace(text: Column) -> Column:
    """Collapse Unicode whitespace, including no-break spaces, to single spaces and trim both ends."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}++", " "))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities, leaving any other ``&`` unchanged."""
    text = replace(text, lit("&nbsp;"), lit(html5["nbsp;"]))
    tokens = regexp_extract_all(text, lit(rf"&(?:{_ENTITY})?|[^&]++"), 0)
    decoded = array_join(transform(tokens, _decode_entity), "")
    return when(text.contains("&"), decoded).otherwise(text)


def _decode_entity(piece: Column) -> Column:
    hex_code_point = conv(
        regexp_extract(piece, r"^&#[xX]0*(\p{XDigit}{1,6});?\z", 1), 16, 10
    )
    code_point = coalesce(
        hex_code_point, regexp_extract(piece, r"^&#(\d++)", 1)
    ).try_cast("int")
    is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
        0xD800, 0xDFFF
    )
    decoded_numeric = when(
        is_valid_code_point, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
    entity_map = from_json(lit(json.dumps(html5)), "map<string,string>")
    decoded_named = try_element_at(entity_map, substr(piece, lit(2)))
    return coalesce(
        when(piece.startswith("&#"), decoded_numeric).when(
            piece.startswith("&"), decoded_named
        ),
        piece,
    )


def _extract_tag_contents(markup: Column, tag: str) -> Column:
    element_pattern = (
        rf"(?is)<{tag}(?=[\s/>]){_TAG_REST}((?:[^<]++|<(?!/?{tag}[\s/>]))*+)</{tag}\s*>"
    )
    return regexp_extract_all(markup, lit(element_pattern), 1)
