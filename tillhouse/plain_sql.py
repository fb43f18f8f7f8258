"""Reference implementations in plain DuckDB SQL, used to validate job output.

Each statement lives in the ``sql`` folder next to its job and reads the feed tables as views. It is
written for clarity rather than scale, uses the jobs' default dates, and omits load timestamps.

``{{name}}`` includes another statement; ``{{name: x}}`` also substitutes ``x`` for its ``$input``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)(?:: (.+?))?\}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` in ``sql`` with the named statement, in parentheses."""
    return _INCLUDE.sub(
        lambda match: f"(\n{load_statement(match[1], match[2] or '')})", sql
    )


def load_statement(name: str, argument: str = "") -> str:
    """Load ``<name>.sql``, substituting ``argument`` for ``$input`` and expanding includes."""
    return expand_includes(
        _files()[name].read_text(encoding="utf-8").replace("$input", argument)
    )
