"""Column expressions for lenient numeric parsing and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, substring_index, when

MONEY_TYPE = "decimal(38,2)"
# Subtotals above this magnitude are treated as data errors.
MAX_AMOUNT = 1e15

_INTEGER_PART_PATTERN = r"\A\s*[+-]?\d+(?:\.\d*)?\s*\z"
_FRACTION_ONLY_PATTERN = r"\A\s*[+-]?\.\d+\s*\z"
_FLOAT_PATTERN = (
    r"(?i)\A\s*(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)|nan)\s*\z"
)


def lenient_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction: ``' 3.9'`` is 3, ``'1e3'`` is null."""
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(_INTEGER_PART_PATTERN), integer_part).when(
        text.rlike(_FRACTION_ONLY_PATTERN), 0
    )


def lenient_double(text: Column) -> Column:
    """Parse a double with ``.`` as the decimal separator; ``'19,90'`` and ``'$5'`` are null.

    The regex check avoids a Spark exception per invalid value and rejects Java literals like ``5d``.
    """
    return when(text.rlike(_FLOAT_PATTERN), text.try_cast("double"))


def line_amount(units: Column, price: Column) -> Column:
    """Multiply units by price, returning an unrounded double."""
    return units * price.cast("double")


def is_positive(number: Column) -> Column:
    """Return whether a double is finite and positive. NaN fails, as Spark sorts it above infinity."""
    return (number > 0) & (number < float("inf"))


def is_valid_amount(subtotal: Column) -> Column:
    """Check that a subtotal is not null or NaN and is within +/- ``MAX_AMOUNT``. Never null."""
    return coalesce(F.abs(subtotal) <= MAX_AMOUNT, lit(False))


def to_money(subtotal: Column) -> Column:
    """Round a subtotal half-up to cents so sums are exact in any order. Invalid amounts become 0."""
    return (
        when(is_valid_amount(subtotal), subtotal).otherwise(0.0).cast("decimal(28,2)")
    )


def sum_or_zero(value: Column) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_money(amount: Column) -> Column:
    """Sum a group's amounts as an exact decimal, returning 0 if there are none."""
    return sum_or_zero(amount).cast(MONEY_TYPE)


def discrete_percentile(column: str, fraction: float) -> Column:
    """Return the ``ceil(fraction * n)``-th smallest of a group's n non-null integers.

    Each task keeps one counter per distinct value, so this suits low-cardinality columns such as
    durations in days or minutes.
    """
    return expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY `{column}`)").cast(
        "long"
    )
