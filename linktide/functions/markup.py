"""Column expressions that extract links from HTML, parsing tags and attributes as a browser does.

Unclosed constructs extend to the end of the page, so scanning takes linear time even on malformed markup.
"""

from __future__ import annotations

import html
import json
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTE_VALUE = r"""(?>"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_REST_OF_TAG = rf"(?:{_ATTRIBUTE})*+[\s/]*+"
_HREF = r"[\s/]*+href(?=[\s/>=])"
_UP_TO_HREF = rf"<(?:a|base)(?=[\s/])(?:(?!{_HREF}){_ATTRIBUTE})*+{_HREF}"

_LINK_TAG = rf"((?={_UP_TO_HREF})<[a-z]++{_REST_OF_TAG}>)"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT = rf"<(script|style)(?=[\s/>]){_REST_OF_TAG}.*?(?=</\2[\s/>]|\z)"
_OTHER_TAG = rf"</?[a-z][^\s/>]*+{_REST_OF_TAG}"
_DECLARATION = r"<[!?/][^>]*+"
_MARKUP = (
    rf"(?is)(?=<)(?:{_LINK_TAG}|{_COMMENT}|{_RAW_TEXT}|{_OTHER_TAG}|{_DECLARATION})"
)

# In an attribute, a named reference without a semicolon is not decoded if "=" follows, as in "?a=1&copy=2".
_CHAR_REFERENCE = r"\A&(#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++(?:;|(?!=)))"

# Named character references, plus the numeric references that HTML remaps to other code points.
_HTML_ENTITIES = html5 | {
    f"#{code}": html.unescape(f"&#{code};") for code in (0, *range(0x80, 0xA0))
}


def extract_link_tags(page: Column) -> Column:
    """Extract ``<a>`` and ``<base>`` start tags that have an ``href``, skipping comments, scripts and styles."""
    return F.array_remove(F.regexp_extract_all(page, F.lit(_MARKUP), 1), "")


def is_base_tag(tag: Column) -> Column:
    return tag.rlike(r"(?i)\A<base")


def href_of(tag: Column) -> Column:
    """Return the first ``href`` of a tag from :func:`extract_link_tags`, decoded, then trimmed of ASCII whitespace."""
    raw_value = F.regexp_extract(
        tag, rf"(?i)\A{_UP_TO_HREF}\s*+=\s*+({_ATTRIBUTE_VALUE})", 1
    )
    value = F.regexp_replace(raw_value, r"""(?s)\A["'](.*).\z""", "$1")
    return F.regexp_extract(_decode_char_references(value), r"(?s)\A\s*+(.*\S)", 1)


def _decode_char_references(value: Column) -> Column:
    return F.array_join(
        F.transform(F.split(value, "(?=&)"), _decode_leading_reference), ""
    )


def _decode_leading_reference(piece: Column) -> Column:
    entity_map = F.from_json(F.lit(json.dumps(_HTML_ENTITIES)), "map<string, string>")
    entity = F.regexp_extract(piece, _CHAR_REFERENCE, 1)
    decoded = F.when(
        entity.startswith("#"), _decode_numeric_reference(entity, entity_map)
    ).otherwise(F.try_element_at(entity_map, entity))
    return F.coalesce(
        F.when(
            entity != "",
            F.concat(decoded, F.regexp_replace(piece, _CHAR_REFERENCE, "")),
        ),
        piece,
    )


def _decode_numeric_reference(entity: Column, entity_map: Column) -> Column:
    """Decode a reference such as ``#233`` or ``#xE9``. Surrogates and out-of-range code points become U+FFFD."""
    digits = F.regexp_extract(entity, r"\A#[xX]?0*(\w{1,8})", 1)
    code_point = (
        F.when(entity.rlike(r"\A#[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("long")
    )
    is_valid = (code_point <= sys.maxunicode) & ~code_point.between(0xD800, 0xDFFF)
    # Prepend a byte order mark (BOM) so that an encoded U+FEFF is not itself consumed as the BOM.
    utf32 = F.unhex(
        F.concat(
            F.lit("0000FEFF"),
            F.lpad(F.hex(F.when(is_valid, code_point).otherwise(0xFFFD)), 8, "0"),
        )
    )
    remapped = F.try_element_at(
        entity_map, F.concat(F.lit("#"), code_point.cast("string"))
    )
    return F.coalesce(remapped, F.decode(utf32, "UTF-32"))
