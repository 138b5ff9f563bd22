"""Column expressions for extracting URL hosts and visible text from web pages."""

from functools import reduce
from html.entities import entitydefs
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    transform,
    trim,
    unhex,
    when,
)

from tallyhouse.functions.columns import nested_literal, let_bind

_WHITESPACE_CHARS = "\t\r\n"
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]+\]|[^/?#:\s]+)"
)

# HTML elements that start or end a line of text.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header"
    "|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
_HIDDEN_CONTENT_PATTERN = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
_TAG_PATTERN = r"<[/a-zA-Z][^<>]*+>"
_INLINE_TAG_PATTERN = rf"(?!/?(?:{_BLOCK_TAGS})\b)[/!?a-z][^<>]*+>"

_ENTITY_PATTERN = r"^&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-zA-Z0-9]{2,8});"
# Named entities from HTML 4 and XML. A non-breaking space decodes to a regular space.
_NAMED_ENTITIES = entitydefs | {"nbsp": " ", "apos": "'"}


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, scripts, styles and comments from HTML, producing one line per block element."""
    blocks_only = regexp_replace(
        html, f"<(?is:{_HIDDEN_CONTENT_PATTERN}|{_INLINE_TAG_PATTERN})", ""
    )
    lines = array_remove(
        split(blocks_only, rf"{_TAG_PATTERN}(?:\s*+{_TAG_PATTERN})*+"), ""
    )
    return strip_whitespace(array_join(transform(lines, _decode_entities), "\n"))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace.

    Trimming characters other than spaces scans the whole string, so it is only done when needed.
    """

    def trim_remaining(trimmed: Column) -> Column:
        needs_trim = reduce(
            or_,
            (
                trimmed.startswith(char) | trimmed.endswith(char)
                for char in _WHITESPACE_CHARS
            ),
        )
        return when(needs_trim, btrim(trimmed, lit(" " + _WHITESPACE_CHARS))).otherwise(
            trimmed
        )

    return let_bind(trim(text), trim_remaining)


def _decode_entities(line: Column) -> Column:
    """Decode HTML entities in a single pass, leaving unknown entities unchanged."""

    def decode_fragment(fragment: Column) -> Column:
        def replace_entity(name: Column) -> Column:
            return concat(_resolve_entity(name), substr(fragment, length(name) + 3))

        return coalesce(
            let_bind(regexp_extract(fragment, _ENTITY_PATTERN, 1), replace_entity),
            fragment,
        )

    decoded = array_join(transform(split(line, "(?=&)"), decode_fragment), "")
    return when(line.contains("&"), decoded).otherwise(line)


def _resolve_entity(name: Column) -> Column:
    def decode_code_point(code_point: Column) -> Column:
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        return when(is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))

    hex_as_decimal = conv(substr(name, lit(3)), 16, 10)
    digits = when(lower(name).startswith("#x"), hex_as_decimal).otherwise(
        substr(name, lit(2))
    )
    numeric_case = when(
        name.startswith("#"), let_bind(digits.cast("int"), decode_code_point)
    )
    return numeric_case.when(
        name != "", nested_literal(_NAMED_ENTITIES, "map<string, string>")[name]
    )
