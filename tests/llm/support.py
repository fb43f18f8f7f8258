"""Helpers for building small test corpora. All texts here and in the test modules are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<float>"

# Null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, " ".join(f"long{number}" for number in range(200_000))),
    (
        905,
        "twice the very same row, with its id, in more words than any window or shingle needs",
    ),
    (
        905,
        "twice the very same row, with its id, in more words than any window or shingle needs",
    ),
    (906, "one id for two texts"),
    (906, "Ünïcödé\xa0Text ▁ with\x00nul and \U0001f9ff"),
    (
        None,
        "twice the very same row, with its id, in more words than any window or shingle needs",
    ),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def words_in(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Sample ``count`` words with replacement from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def mutate(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def normalize_rows(rows: Iterable[tuple]) -> list[str]:
    """Convert rows to sorted strings for null-safe, order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)


def sha256(text: str) -> str:
    """Return the lowercase hex SHA-256 digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()
