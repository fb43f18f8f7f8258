"""Helpers for parsing dates from dirty strings and computing order age."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    lit,
    substring,
    to_date,
    trim,
    trunc,
    try_to_date,
    when,
)


def require_date(value: date | str) -> date:
    """Convert a job parameter to a date. Only dates and valid ``yyyy-MM-dd`` strings are accepted."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        try:
            return date.fromisoformat(value)
        except ValueError:
            pass
    raise ValueError(f"expected a yyyy-MM-dd date, got {value!r}")


def require_naive_datetime(value: datetime | date | str) -> datetime:
    """Convert a job parameter to a naive datetime, rejecting time zones. Dates map to midnight."""
    try:
        parsed = datetime.fromisoformat(str(value))
    except ValueError:
        parsed = None
    if parsed is None or parsed.tzinfo:
        raise ValueError(f"expected yyyy-MM-dd or yyyy-MM-dd HH:mm, got {value!r}")
    return parsed


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def _date_format_to_regex(date_format: str) -> str:
    """Convert a numeric date format to an anchored regex with one digit per pattern letter."""
    if re.search(r"(?![yMd])[A-Za-z]", date_format):
        raise ValueError(f"only the letters y, M and d may occur in {date_format!r}")
    pattern = re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
    return r"\A" + re.sub("[yMd]", "[0-9]", pattern) + r"\z"


def parse_date(text: Column, date_format: str) -> Column:
    """Parse a date strictly. Return null for padded values, format mismatches and invalid dates."""
    return when(
        text.rlike(_date_format_to_regex(date_format)), try_to_date(text, date_format)
    )


def parse_date_formats(text: Column, date_formats: Sequence[str]) -> Column:
    """Trim spaces and parse with the first matching format. ``yy`` maps to 2000-2099."""
    return coalesce(
        *(parse_date(trim(text), date_format) for date_format in date_formats)
    )


def days_open(
    status: Column, start_date: Column, as_of: date | str, open_statuses: Sequence[str]
) -> Column:
    """Return days from ``start_date`` to ``as_of`` (negative for future orders); null unless open."""
    return when(
        status.isin(*open_statuses), datediff(lit(require_date(as_of)), start_date)
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(to_date(date_col).cast("string"), 1, 7)
