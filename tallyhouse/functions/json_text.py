"""Strict JSON parsing for cases where `from_json` alone is too permissive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    lit,
    regexp_replace,
    when,
)

from tallyhouse.functions.columns import let_bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Group 1 matches everything up to the next unquoted number that is not a plain integer, i.e. one
# with a decimal point or an exponent, or negative zero. Group 2 captures that number.
_UNQUOTED_DECIMAL_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def parse_json_object(text: Column) -> Column:
    """Parse `text` into a string map, or return null unless it is exactly one valid JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped as
    the first element of a two-element array, which only parses as such if nothing trails the object.
    """
    wrapped_json = concat(lit("["), text, lit(",null]"))
    parsed = from_json(wrapped_json, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    return let_bind(
        parsed, lambda arr: when((array_size(arr) == 2) & arr[1].isNull(), arr[0])
    )


def quote_decimals(text: Column) -> Column:
    """Quote the decimal numbers in a JSON string so that parsing preserves their exact digits.

    Spark parses unquoted decimals as doubles, which turns 12345678.5 into 1.23456785E7.
    """
    quoted = regexp_replace(text, _UNQUOTED_DECIMAL_PATTERN, '$1"$2"')
    return when(text.rlike(r"\d[.eE]|-0\D"), quoted).otherwise(text)
