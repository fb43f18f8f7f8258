"""Compare spelling variant grouping with brute-force edit enumeration on synthetic words."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_ROWS, documents, normalize_rows, lower_ascii
from tests.support import make_df
from tillhouse.llm import jobs, spellings
from tillhouse.llm.position_index import PositionIndex
from tillhouse.llm.spellings import group_spellings, extract_words


def reference_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", lower_ascii(text))


def single_edit_variants(word: str, alphabet: Iterable[str]) -> set[str]:
    splits = [
        (word[:i], word[i + skip :]) for i in range(len(word) + 1) for skip in (0, 1)
    ]
    return {
        left + char + right for left, right in splits for char in ("", *alphabet)
    } - {word}


def brute_force_spellings(
    words: Iterable[str], min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> list[tuple]:
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    parents = {}
    n_near = {}
    for word, n in counts.items():
        variants = sorted(
            single_edit_variants(word, alphabet) & counts.keys(),
            key=lambda w: (-counts[w], w),
        )
        n_near[word] = len(variants)
        parents[word] = (
            variants[0] if variants and counts[variants[0]] >= dominance * n else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return [
        (w, parents[w], find_root(w), n, n_near[w], counts.get(parents[w]))
        for w, n in counts.items()
    ]


def make_words_df(spark, words: Iterable[str | None]):
    return make_df(spark, ((word,) for word in words), "word string")


@pytest.mark.parametrize("width", [1, 2, 4])
def test_index_finds_all_words_at_edit_distance_one(width):
    words = [
        "".join(w) for size in (width, width + 1) for w in product("abc", repeat=size)
    ] * 2
    random.Random(width).shuffle(words)
    letters = np.array([list(word.ljust(width + 1).encode()) for word in words])
    boundary = len(words) // 3
    spans = [
        (0, boundary) if i < boundary else (boundary, len(words))
        for i in range(len(words))
    ]
    index = PositionIndex(letters, np.array([len(word) > width for word in words]))
    starts, ends = np.array(spans).T
    actual = index.near(starts, ends, at_end=starts > 0)
    for word, (start, end), count, first_match in zip(words, spans, *actual):
        variants = {
            w for w in single_edit_variants(word, "abc") if width in (len(w), len(word))
        }
        variants = {w for w in variants if start > 0 or w[:width] != word[:width]}
        matches = [i for i in range(start, end) if words[i] in variants]
        assert count == len(matches) and (not matches or first_match == matches[0])


@pytest.mark.parametrize("family_words", [4096, 5], ids=["whole", "split"])
def test_handles_dense_vocabulary_with_shared_prefix(spark, monkeypatch, family_words):
    monkeypatch.setattr(spellings, "FAMILY_WORDS", family_words)
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def make_word(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    vocabulary = [make_word("ab", 9) for _ in range(500)]
    vocabulary += ["prefixed" + make_word("abc", 5) for _ in range(400)]
    vocabulary += [make_word("\0 é\uffff\U0001f9ff", 3) for _ in range(150)]
    words = [
        w for w in sorted(set(vocabulary)) for _ in range(rng.choice([1, 2, 4, 8, 16]))
    ]
    actual = group_spellings(
        make_words_df(session, [*words, None, ""]), 1, 1, 2
    ).collect()
    assert normalize_rows(actual) == normalize_rows(
        brute_force_spellings(words, 1, 1, 2)
    )


def test_variants_resolve_transitively_to_root(spark):
    counts = {
        "aaaaaaa": 2,
        "aaaaaab": 20,
        "aaaaabb": 200,
        "aaaaabbc": 2000,
        "aaaaabbd": 2000,
    }
    counts |= {"zzzzzzz": 2, "zzzzzzy": 19, "zzzzzzx": 1, "zzzzzz": 500}
    assert sorted(
        group_spellings(make_words_df(spark, Counter(counts).elements())).collect()
    ) == [
        ("aaaaaaa", "aaaaaab", "aaaaabbc", 2, 1, 20),
        ("aaaaaab", "aaaaabb", "aaaaabbc", 20, 2, 200),
        ("aaaaabb", "aaaaabbc", "aaaaabbc", 200, 3, 2000),
        ("aaaaabbc", None, "aaaaabbc", 2000, 2, None),
        ("aaaaabbd", None, "aaaaabbd", 2000, 2, None),
        ("zzzzzzy", None, "zzzzzzy", 19, 1, None),
        ("zzzzzzz", None, "zzzzzzz", 2, 1, None),
    ]


def test_handles_edge_case_documents_and_very_long_words(spark):
    long_word = "ab" * 1000
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ÉCOLIER×1écolier÷ ÉcOlIeR× écolier÷"),
        (2, f"{long_word} {long_word}c " * 2),
    ]
    rows += [(3, ("z" * 300_000 + " ") * 2)]
    conflicting_columns = {name: lit(name) for name in ("word", "n", "a.b", "_0")}
    words_df = extract_words(documents(spark, rows).withColumns(conflicting_columns))
    expected = [
        (doc_id, word) for doc_id, text in rows for word in reference_words(text)
    ]
    assert Counter(map(tuple, words_df.collect())) == Counter(expected)
    actual = group_spellings(
        words_df.withColumns({"n": lit(0), "count": lit(0)})
    ).collect()
    assert {row.word: row.n_near for row in actual} == {
        "shingle": 0,
        "Écolier×": 0,
        "écolier÷": 0,
        long_word: 1,
        f"{long_word}c": 1,
        "z" * 300_000: 0,
    }


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []


def test_spelling_variants_job_matches_brute_force(spark, sample_dir):
    docs = jobs.load(spark, sample_dir, "documents").collect()
    expected = brute_force_spellings(
        word for row in docs for word in reference_words(row.text)
    )
    actual = jobs.spelling_variants(spark, sample_dir).collect()
    assert normalize_rows(actual) == normalize_rows(expected)
