"""Test winnowing-based decontamination against a brute-force n-gram search on synthetic texts."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    lower_ascii,
    mutate,
    random_words,
    sha256,
)
from tests.support import make_df
from tillhouse.llm import decontamination, jobs
from tillhouse.llm.decontamination import MAX_BROADCAST_BYTES, find_benchmark_text

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    ngram_index: dict[tuple, set] = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    result = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                bool(hit_positions),
            )
        )
    return result


@pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffle"]
)
def test_finds_all_shared_ngrams(spread_spark, limit):
    rng = random.Random(0)
    passages = [
        random_words(rng, length) for length in (1, 2, 5, 9, 10, 11, 30, 30, 60)
    ]
    passages += [random_words(rng, 40, 2), ["la"] * 25, ["É", "b"]]
    items = [
        *enumerate(map(" ".join, passages), 5),
        (50, None),
        (51, " - "),
        (None, "same row"),
    ]
    items.append(items[6])
    texts = ["é b", "É B", " ".join(["la"] * 9)]
    for _ in range(300):
        leaked_words = mutate(rng, rng.choice(passages), rng.randrange(4))
        words = (
            random_words(rng, rng.randrange(15), 2)
            + leaked_words
            + random_words(rng, 2)
        )
        text = rng.choice([" ", ", ", "_"]).join(words[: rng.randrange(1, 70)])
        texts.append(text.upper() if rng.random() < 0.3 else text)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = documents(spread_spark, rows)
    benchmark = make_df(spread_spark, items, BENCHMARK_SCHEMA)
    actual = find_benchmark_text(docs, benchmark, max_broadcast_bytes=limit).collect()
    summary = (
        (r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in actual
    )
    assert normalize_rows(summary) == normalize_rows(
        brute_force_contamination(rows, items)
    )
    assert all(
        sum(end - start for start, end in row.hits) == row.n_hit for row in actual
    )


@pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffle"]
)
def test_empty_benchmark_produces_no_matches(spark, limit):
    docs = documents(spark, [(1, "a b")])
    benchmark = make_df(spark, [], BENCHMARK_SCHEMA)
    actual = find_benchmark_text(docs, benchmark, max_broadcast_bytes=limit).first()
    assert (actual.n_words, actual.n_hit, actual.item_ids, actual.contaminated) == (
        2,
        0,
        [],
        False,
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    rng = random.Random(1)
    original_join = decontamination.join_header_lines
    join_row_counts = []
    phrase = random_words(rng, 9)
    texts = [
        " ".join(random_words(rng, 40) + phrase + random_words(rng, 40))
        for _ in range(1300)
    ]
    rows = list(enumerate(texts[:300]))
    items = list(enumerate(texts[300:]))

    def spy_on_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(decontamination, "join_header_lines", spy_on_join)
    docs = documents(spark, rows)
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    actual = find_benchmark_text(docs, benchmark, max_broadcast_bytes=0)
    actual = actual.drop("text", "hits").collect()
    assert normalize_rows(actual) == normalize_rows(
        brute_force_contamination(rows, items)
    )
    assert join_row_counts == [sum(len(row.item_ids) for row in actual)]


def test_benchmark_overlap_job_matches_brute_force(spark, sample_dir):
    rows = jobs.load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    items = (
        jobs.load(spark, sample_dir, "benchmark").select("item_id", "text").collect()
    )
    expected = (
        (*id_and_counts, len(item_ids), sha256(",".join(item_ids)), is_contaminated)
        for *id_and_counts, item_ids, is_contaminated in brute_force_contamination(
            rows, items
        )
    )
    actual = jobs.benchmark_overlap(spark, sample_dir).collect()
    assert normalize_rows(actual) == normalize_rows(expected)
