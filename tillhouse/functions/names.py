"""Normalization of space-separated and CamelCase feed field names to snake_case column names.

Each conversion has a Python version for renaming DataFrame columns, and a column expression
version for normalizing field names across millions of files without collecting their headers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, regexp_replace, translate

_INNER_CAPITAL = r"(?<=[\s\S])([A-Z])"


def spaced_name(name: str) -> str:
    """Convert a name like ``Fecha Orden`` to ``fecha_orden``, keeping accents and punctuation."""
    return name.replace(" ", "_").lower()


def spaced_name_column(name: Column) -> Column:
    """Apply the ``spaced_name`` conversion as a column expression."""
    return lower(translate(name, " ", "_"))


def camel_name(name: str) -> str:
    """Convert CamelCase to snake_case. Acronyms are split: ``VentaID`` becomes ``venta_i_d``."""
    return re.sub(_INNER_CAPITAL, r"_\1", name).lower()


def camel_name_column(name: Column) -> Column:
    """Apply the ``camel_name`` conversion as a column expression."""
    return lower(regexp_replace(name, _INNER_CAPITAL, "_$1"))


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
