"""Text cleaning expressions. ``trim`` strips only U+0020, not tabs or non-breaking spaces."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    split,
    substring_index,
    trim,
    upper,
    url_decode,
)


def trim_text(text: Column) -> Column:
    """Trim leading and trailing spaces, preserving case."""
    return trim(text)


def normalize_code(text: Column) -> Column:
    """Trim spaces and uppercase, so that variants of the same key compare equal."""
    return upper(trim(text))


def plain_label(text: Column | str) -> Column:
    """Normalize a label by trimming all Unicode whitespace and uppercasing."""
    return upper(regexp_replace(text, r"\A[\h\v]+|[\h\v]+\z", ""))


def title_case(text: Column) -> Column:
    """Trim spaces and capitalize each space-separated word, e.g. ``Ana-maría O'brien``."""
    return initcap(trim(text))


def full_name(*parts: Column) -> Column:
    """Join the non-null parts with spaces, returning ``''`` if there are none."""
    return concat_ws(" ", *parts)


def split_code(code: Column, separator: str) -> tuple[Column, Column]:
    """Return the first two parts of a composite code. The second is trimmed, or null if missing."""
    parts = split(code, re.escape(separator), 3)
    return get(parts, 0), trim(get(parts, 1))


def pad_to_min_width(text: Column, width: int, fill: str) -> Column:
    """Left-pad values to ``width``. Unlike ``lpad``, this does not truncate longer values."""
    return lpad(text, greatest(length(text), lit(width)), lit(fill))


def decode_uri(uri: Column | str) -> Column:
    """Percent-decode a file URI or URI component without converting plus signs to spaces."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def base_name(path: Column | str) -> Column:
    """Return the path component after the last ``/``."""
    return substring_index(path, "/", -1)


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return coalesce(text, lit("")) != ""


def fold_text(text: Column) -> Column:
    """Lowercase, strip accents and collapse repeated spaces for name matching.

    Spark has no built-in Unicode decomposition, so that step runs in an Arrow UDF. Apply this to
    distinct values only.
    """

    @arrow_udf("string")
    def decompose(texts):
        import pyarrow.compute

        return pyarrow.compute.utf8_normalize(texts, "NFD")

    unaccented = regexp_replace(decompose(lower(text)), r"\p{M}", "")
    return trim(regexp_replace(unaccented, " +", " "))
