"""Column expressions that derive labels from codes, identifiers, ranges and rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    create_map,
    lit,
    try_element_at,
    when,
)


def first_matching_label(
    cases: Iterable[tuple[str, Column]], default: str | Column | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    (label, condition), *remaining_cases = cases
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr if default is None else case_expr.otherwise(default)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in order. Null conditions count as false."""
    labels = (
        when(condition, label).otherwise("") for label, condition in cases.items()
    )
    return array_remove(array(*labels), "")


def lookup_literal(key: Column, mapping: Mapping) -> Column:
    """Look up a key in a small mapping of literals, returning null if it is missing."""
    map_expr = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(map_expr, key)


def decode_labels(
    code: Column, labels: Mapping[int | str, str], default: str
) -> Column:
    """Map a code to its label, returning ``default`` for unknown and null codes."""
    return coalesce(lookup_literal(code, labels), lit(default))


def classify_identifier(
    identifier: Column, rules: Sequence[tuple[str, int, str]]
) -> Column:
    """Return the label of the first matching ``(label, length, prefix)`` rule, or null."""
    length = F.length(identifier)
    return first_matching_label(
        (label, (length == size) & identifier.startswith(prefix))
        for label, size, prefix in rules
    )


def bucket_labels(
    value: Column, upper_bounds: Sequence[int], labels: Sequence[str]
) -> Column:
    """Bucket a number by inclusive upper bounds. Values above all bounds get the last label."""
    if len(labels) != len(upper_bounds) + 1 or list(upper_bounds) != sorted(
        upper_bounds
    ):
        raise ValueError("expected ascending bounds and one label more than bounds")
    conditions = [*(value <= bound for bound in upper_bounds), value.isNotNull()]
    return first_matching_label(zip(labels, conditions))
