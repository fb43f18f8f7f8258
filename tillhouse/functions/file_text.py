"""Column expressions for parsing raw CSV and JSON text.

Spark's readers apply a single schema to every file in a scan. Landed files have varying headers
and keys, so these expressions return arrays whose fields can be resolved by name for each file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    exists,
    from_json,
    get,
    lit,
    ltrim,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)

from tillhouse.functions.labels import decode_labels

BYTE_ORDER_MARK = "\ufeff"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)({_NUMBER})(?=\s*+[,\]}}])'
# Sentinel key that never occurs in real data. Appended to check that the whole input is parsed.
_END_SENTINEL_KEY = "end-of-document-5b1f0c7e"
_TYPE_BY_TAG = {
    "s": "string",
    "n": "number",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    has_bom = text.startswith(BYTE_ORDER_MARK)
    return when(has_bom, substr(text, lit(2))).otherwise(text)


def has_content(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return ltrim(text, lit(" \t\n\x0b\f\r")) != ""


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings, keeping blank lines."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def split_fields(line: Column, separator: str) -> Column:
    """Split a CSV line. Quoted fields may contain the separator, and ``""`` escapes a quote."""
    sep = re.escape(separator)
    field_pattern = rf'\G(?:"((?:[^"]++|"")*+)"|([^{sep}]*+)){sep}'
    newline_delimited = regexp_replace(
        concat(line, lit(separator)), field_pattern, "$1$2\n"
    )
    unescaped = replace(newline_delimited, lit('""'), lit('"'))
    parsed_fields = split(regexp_replace(unescaped, r"\n\z", ""), "\n")
    return when(line.contains('"'), parsed_fields).otherwise(split(line, sep))


def _parse_objects(document: Column, preprocessed: Column) -> Column:
    """Parse preprocessed JSON into an array of maps, or null unless it contains only objects."""
    is_array = document.rlike(r"\A\s*+\[")
    wrapped_json = concat(
        when(is_array, "[").otherwise("[["),
        preprocessed,
        when(is_array, "").otherwise("]"),
        lit(f',[{{"{_END_SENTINEL_KEY}":"end"}}]]'),
    )
    parsed = from_json(
        wrapped_json, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
    )

    def extract_if_valid(parts: Column) -> Column:
        objects = get(parts, 0)
        has_sentinel = (size(parts) == 2) & (
            get(get(parts, 1), 0)[_END_SENTINEL_KEY] == "end"
        )
        no_nulls = ~exists(objects, lambda entry: entry.isNull())
        return when(
            has_sentinel & no_nulls & ((size(objects) == 1) | is_array), objects
        )

    # Bind the result to a lambda variable via a one-element array, so the JSON is parsed only once.
    return get(transform(array(parsed), extract_if_valid), 0)


def json_objects(document: Column) -> Column:
    """Parse a JSON object or array of objects into string maps; return null for any other input.

    Numbers are quoted first, because the parser would normalize ``12.50`` to ``12.5``. Duplicate
    keys in an object are preserved in its map.
    """
    return _parse_objects(document, regexp_replace(document, _NEXT_NUMBER, '$1"$2"'))


def tagged_json_objects(document: Column) -> Column:
    """Parse like ``json_objects``, prefixing strings and keys with ``s`` and numbers with ``n``."""
    strings_tagged = regexp_replace(
        document, rf'\G([^"]*+)"({_STRING_BODY})"', '$1"s$2"'
    )
    return _parse_objects(
        document, regexp_replace(strings_tagged, _NEXT_NUMBER, '$1"n$2"')
    )


def json_type(tagged: Column) -> Column:
    """Return the JSON type of a value from ``tagged_json_objects``."""
    return decode_labels(substring(tagged, 1, 1), _TYPE_BY_TAG, "null")


def json_scalar(tagged: Column) -> Column:
    """Extract a tagged string, number or boolean as text; return null for other types."""
    tag = substring(tagged, 1, 1)
    return when(tag.isin("s", "n"), substr(tagged, lit(2))).when(
        tag.isin("t", "f"), tagged
    )


def json_string(tagged: Column) -> Column:
    """Extract the value of a tagged string; return null for other types."""
    return when(tagged.startswith("s"), substr(tagged, lit(2)))


def json_integer(tagged: Column) -> Column:
    """Parse a tagged 32-bit integer with no fraction or exponent; return null otherwise."""
    return when(tagged.rlike(r"\An-?\d++\z"), substr(tagged, lit(2)).try_cast("int"))


def json_array(tagged: Column) -> Column:
    """Parse a JSON array into its tagged elements; return null for other types."""
    return from_json(when(tagged.startswith("["), tagged), "array<string>")


def json_object(tagged: Column) -> Column:
    """Parse a JSON object into a map of its tagged members; return null for other types."""
    return from_json(when(tagged.startswith("{"), tagged), "map<string,string>")


def json_member(members: Column, key: Column | str) -> Column:
    """Look up an exact key in a tagged map, returning the last value if the key is duplicated."""
    position = array_position(reverse(map_keys(members)), concat(lit("s"), lit(key)))
    return get(reverse(map_values(members)), position.cast("int") - 1)
