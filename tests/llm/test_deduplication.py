"""Compare the four deduplication methods with brute force on synthetic, highly duplicated text."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    lower_ascii,
    mutate,
    random_words,
    sha256,
    words_in,
)
from tillhouse.llm import exact_duplicates, exchange, jobs, near_duplicates
from tillhouse.llm.exchange import HOT_KEY_THRESHOLD, _salt_hot_keys
from tillhouse.llm.repeated_lines import remove_repeated_lines, within_one_edit
from tillhouse.llm.repeated_passages import remove_repeats
from tillhouse.llm.superminhash import compute_signatures
from tillhouse.llm.words import HASH_MULTIPLIER, Words, mix64


def assign_random_ids(rng: random.Random, texts: list[str]) -> list[tuple]:
    return list(zip(rng.sample(range(-300, 900), len(texts)), texts))


@pytest.fixture(params=["direct", "relayed"])
def any_route(request, monkeypatch):
    """Shuffle records to their buckets directly, or through the relays used for large corpora."""
    if request.param == "relayed":
        for name, value in {
            "BUCKET_BYTES": 50_000,
            "FAN_OUT": 3,
            "RELAY_FAN_OUT": 4,
        }.items():
            monkeypatch.setattr(exchange, name, value)


@pytest.fixture(scope="module")
def sample_rows(spark, sample_dir) -> list[tuple]:
    return sorted(
        jobs.load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("collide", [False, True])
def test_marks_exact_duplicates(spread_spark, monkeypatch, collide):
    if collide:
        monkeypatch.setattr(exact_duplicates, "content_hash", lambda text: lit(b"same"))
    rows = [
        (5, "a  b"),
        (3, "a\t\r\nb"),
        (3, "a b"),
        (None, "a b"),
        (7, "a b "),
        (8, "A b"),
    ]
    rows += [
        (9, None),
        (10, ""),
        (11, "\n"),
        (12, " "),
        (None, "alone"),
        (13, "a\xa0b"),
    ]
    marked = exact_duplicates.mark_copies(documents(spread_spark, rows)).drop("text")
    assert normalize_rows(marked.collect()) == normalize_rows(
        [(5, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True), (None, 3, 4, False)]
        + [(7, 7, 1, True), (8, 8, 1, True), (9, 9, 2, True), (10, 9, 2, False)]
        + [
            (11, 11, 2, True),
            (12, 11, 2, False),
            (None, None, 1, True),
            (13, 13, 1, True),
        ]
    )


def reference_signature(elements: np.ndarray, size: int) -> list[int]:
    """Compute a SuperMinHash signature over every element and slot, without early stopping."""
    signature = [1 << 64] * size
    for element in elements.tolist():
        slots = list(range(size))
        for rank in range(size):
            seed = np.array(
                [(element + (rank + 1) * int(HASH_MULTIPLIER)) % (1 << 64)], np.uint64
            )
            high, low = divmod(int(mix64(seed)[0]), 1 << 32)
            swap_index = rank + (high * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(signature[slots[rank]], rank << 32 | low)
    return signature


def test_early_stopping_preserves_signatures():
    counts = [1, 2, 7, 40, 150]
    set_ids = np.repeat(range(5), counts)
    elements = mix64(np.arange(sum(counts), dtype=np.uint64))
    actual = compute_signatures(set_ids, elements, 5, 16).tolist()
    assert actual == [
        reference_signature(elements[set_ids == set_id], 16) for set_id in range(5)
    ]


def test_superminhash_has_lower_variance_than_minhash():
    n_pairs, size = 2000, 64
    elements = mix64(np.arange(n_pairs * 30, dtype=np.uint64)).reshape(n_pairs, 30)
    set_ids = np.repeat(np.arange(n_pairs), 20)
    sets = elements[:, :20], elements[:, 10:]
    left, right = (
        compute_signatures(set_ids, members.ravel(), n_pairs, size) for members in sets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.005)
    assert estimates.var() < 0.7 * (1 / 3) * (2 / 3) / size


def brute_force_groups(rows: list[tuple], size: int) -> list[tuple]:
    def get_shingles(text):
        words = words_in(lower_ascii(text))
        return {
            tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            None not in (a, b)
            and overlap
            and 5 * overlap >= 4 * (len(left) + len(right) - overlap)
        ):
            merged = roots[a], roots[b]
            roots = {
                node: min(merged) if root in merged else root
                for node, root in roots.items()
            }
    return [
        (doc_id, len(s), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, s in shingle_sets
    ]


@pytest.mark.parametrize("block_members", [400, 12])
def test_near_duplicates_match_brute_force(spread_spark, monkeypatch, block_members):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block_members)
    rng = random.Random(1)
    base = random_words(rng, 100)
    chain = [random_words(rng, 60)]
    for _ in range(25):
        chain.append(mutate(rng, chain[-1], 1))
    texts = [mutate(rng, base, rng.randrange(9)) for _ in range(150)] + chain
    texts += [mutate(rng, text, 1) for text in texts[:40]]
    texts = [" ".join(words) for words in texts] + ["Ab c", "aB\tC", "c ab", "É", "é"]
    texts += ["a b c d e f g h", "a b c d e f g", "i j k l m n o", "i j k l m n"]
    rows = assign_random_ids(rng, texts) + EDGE_CASE_ROWS
    actual = near_duplicates.group_near_duplicates(
        documents(spread_spark, rows), shingle_words=4
    )
    assert normalize_rows(actual.drop("text").collect()) == normalize_rows(
        brute_force_groups(rows, 4)
    )


@pytest.mark.parametrize("shortest_tail", [0, 13])
def test_boilerplate_only_overlap_skips_pairwise_comparison(
    spread_spark, monkeypatch, shortest_tail
):
    # Two texts sharing the 100 boilerplate shingles match if their tails total at most 25 words.
    rng = random.Random(4)
    within_reach = near_duplicates._within_reach
    compared_ids = set()
    boilerplate = random_words(rng, 103)
    lengths = [shortest_tail, 25, 25, *(rng.randrange(26, 60) for _ in range(150))]
    lengths += [rng.randrange(13, 26) for _ in range(30)]
    tails = [[f"t{n}w{i}" for i in range(length)] for n, length in enumerate(lengths)]
    texts = [boilerplate + tail for tail in tails] + [
        boilerplate + t[:-1] for t in tails[3:40]
    ]
    rows = assign_random_ids(rng, [" ".join(words) for words in texts])

    def within_reach_spy(*args):
        members = within_reach(*args)
        compared_ids.update(
            row.row_id for row in members.where("NOT in_core").collect()
        )
        return members

    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 6)
    monkeypatch.setattr(near_duplicates, "_within_reach", within_reach_spy)
    actual = near_duplicates.group_near_duplicates(
        documents(spread_spark, rows), shingle_words=4
    )
    assert normalize_rows(actual.drop("text").collect()) == normalize_rows(
        brute_force_groups(rows, 4)
    )
    assert len(compared_ids) < len(rows) / 3


def brute_force_passages(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_windows(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    first_doc_ids: dict[tuple, int] = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for window in get_windows(words_in(text)):
            first_doc_ids.setdefault(window, doc_id)
    result = []
    for doc_id, text in rows:
        words, removed = words_in(text), set()
        for i, window in enumerate(get_windows(words)):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                removed.update(range(i, i + window_size))
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        result.append((doc_id, len(words), len(removed), kept_text))
    return result


@pytest.mark.parametrize("window", [13, 4, 1])
def test_removes_repeated_passages(spread_spark, any_route, window):
    rng = random.Random(window)
    common = random_words(rng, 11)
    rare = random_words(rng, 60)
    texts = [
        random_words(rng, 5, 2) + common + random_words(rng, 5, 2) for _ in range(250)
    ]
    texts += [random_words(rng, offset) + mutate(rng, rare, 3) for offset in range(15)]
    texts += [random_words(rng, 80, 2) for _ in range(20)] + [
        ["la"] * 300,
        ["la"] * 13,
        ["la"] * 12,
    ]
    rows = assign_random_ids(rng, [rng.choice([" ", "\n\t"]).join(t) for t in texts])
    rows += EDGE_CASE_ROWS
    actual = remove_repeats(documents(spread_spark, rows), window).collect()
    assert normalize_rows(
        (r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in actual
    ) == (normalize_rows(brute_force_passages(rows, window)))
    assert all(
        sum(end - start for start, end in r.repeats) == r.n_removed for r in actual
    )


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_within_one_edit_matches_edit_distance():
    rng = random.Random(2)
    for _ in range(2000):
        left, right = (random_words(rng, rng.randrange(5), 2) for _ in range(2))
        assert within_one_edit(left, right) == (edit_distance(left, right) <= 1)


@pytest.mark.parametrize("max_edits", [0, 1])
def test_removes_repeated_lines(spread_spark, any_route, max_edits):
    rng = random.Random(3)
    bases = [random_words(rng, length) for length in (3, 5, 6, 20)]

    def make_line() -> str:
        mutated = mutate(rng, rng.choice(bases), rng.randrange(4))
        template = ["posted", "by", *random_words(rng, 1), "on", "a", "monday"]
        candidates = [
            mutated,
            template,
            random_words(rng, rng.randrange(11), 3),
            bases[2],
        ]
        return rng.choice([" ", "  "]).join(rng.choice(candidates))

    rows = assign_random_ids(
        rng, ["\n".join(make_line() for _ in range(4)) for _ in range(160)]
    )
    rows += EDGE_CASE_ROWS
    corpus_lines = [
        ((doc_id, line_no), words)
        for doc_id, text in rows
        for line_no, words in enumerate(map(words_in, (text or "").split("\n")))
        if words and doc_id is not None
    ]

    def is_duplicate(position: tuple, words: list[str]) -> bool:
        earlier = (
            other for other_position, other in corpus_lines if other_position < position
        )
        return bool(words) and any(
            words == other
            or (
                max_edits
                and min(len(words), len(other)) >= 5
                and within_one_edit(words, other)
            )
            for other in earlier
        )

    expected = []
    for doc_id, text in rows:
        doc_lines = text.split("\n") if text else []
        eligible_lines = enumerate(doc_lines if doc_id is not None else [])
        removed = [
            i for i, text in eligible_lines if is_duplicate((doc_id, i), words_in(text))
        ]
        kept_text = text and "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed
        )
        expected.append((doc_id, len(doc_lines), len(removed), removed, kept_text))
    actual = remove_repeated_lines(documents(spread_spark, rows), max_edits).drop(
        "text"
    )
    assert normalize_rows(actual.collect()) == normalize_rows(expected)


def test_hot_key_routes_only_earliest_records_to_unsalted_bucket():
    keys = mix64(
        np.where(np.arange(9000) % 3, np.arange(9000), 0).astype(np.uint64)
        + HASH_MULTIPLIER
    )
    indices, routing_keys = _salt_hot_keys(keys, np.arange(9000))
    assert indices[routing_keys == keys[0]].tolist() == list(
        range(0, 3 * HOT_KEY_THRESHOLD + 1, 3)
    )
    assert set(indices.tolist()) == set(range(9000))


def packed(first_id: int, count: int, n_buckets: int, hot: int = 0) -> pa.RecordBatch:
    """Pack a batch of records, 300 per document, giving the first ``hot`` records the key 5."""
    keys = mix64(np.arange(count, dtype=np.uint64) + np.uint64(1 + first_id * count))
    keys[:hot], spans = 5, exchange._fanout_spans(n_buckets)
    ids = first_id + np.arange(count) // 300
    records = pa.table({"doc_id": ids, "key": keys.astype(np.uint32)})
    return exchange._pack_blocks(
        keys, exchange._place(keys, spans[0]), records, 0, *spans[:2]
    )


def test_packed_size_stays_bounded_as_bucket_count_grows():
    baseline, scaled = (packed(0, 800_000, n_buckets) for n_buckets in (102, 100_000))
    assert len(scaled) <= exchange.FAN_OUT and scaled.nbytes < 1.5 * baseline.nbytes


def test_relay_salts_key_that_is_hot_only_across_batches():
    blocks = [
        packed(first_id, 300, 1000, hot=HOT_KEY_THRESHOLD)[:1]
        for first_id in range(100)
    ]
    (relayed,) = exchange._repartition_blocks(
        exchange.RELAY_FAN_OUT, 1, iter(blocks[::-1])
    )
    buckets = [
        exchange._unpack_block(block).to_pandas().query("key == 5")
        for block in relayed["block"]
    ]
    assert buckets[0].doc_id.tolist() == [0] * HOT_KEY_THRESHOLD + [1]
    assert max(map(len, buckets)) == 100 * HOT_KEY_THRESHOLD


def test_hash_collisions_do_not_create_false_matches(spark):
    left = "customer99y9z8z9"
    right = "javhujzkf5c2jzii"
    assert len(set(Words([left.encode(), right.encode()]).hashes)) == 1
    rows = list(
        enumerate(
            [left, right, f"a b c {left}", f"a b c {right}", f"{left} {right} " * 9]
        )
    )
    actual = near_duplicates.group_near_duplicates(
        documents(spark, rows), shingle_words=4
    )
    assert normalize_rows(actual.drop("text").collect()) == normalize_rows(
        brute_force_groups(rows, 4)
    )


def make_templated_docs(count: int, n_paragraphs: int) -> list[tuple]:
    """Build documents from a shared 100-word prefix and three sampled 12-word paragraphs."""
    rng = random.Random(5)
    prefix, *paragraphs = (
        " ".join(random_words(rng, n)) for n in [100] + [12] * n_paragraphs
    )
    return [
        (doc_id, " ".join([prefix, *rng.sample(paragraphs, 3)]))
        for doc_id in range(count)
    ]


def test_templated_doc_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 10)
    rows = make_templated_docs(600, 40)
    actual = near_duplicates.group_near_duplicates(
        documents(spark, rows), shingle_words=4
    )
    assert normalize_rows(actual.drop("text").collect()) == normalize_rows(
        brute_force_groups(rows, 4)
    )


def test_text_shuffle_scales_near_linearly_for_templated_docs(spark, monkeypatch):
    original_join = near_duplicates.join_lookup
    row_counts = []

    def join_spy(df, lookup, *args):
        row_counts[-1] += df.count() if "text" in lookup.columns else 0
        return original_join(df, lookup, *args)

    monkeypatch.setattr(near_duplicates, "join_lookup", join_spy)
    for count in (3000, 12_000):
        row_counts.append(0)
        near_duplicates.group_near_duplicates(
            documents(spark, make_templated_docs(count, 200)), 4
        )
    assert 0 < row_counts[1] <= 5 * row_counts[0]


def test_near_duplicate_job_matches_brute_force(spark, sample_dir, sample_rows):
    actual = jobs.near_duplicate_groups(spark, sample_dir).collect()
    assert normalize_rows(actual) == normalize_rows(brute_force_groups(sample_rows, 4))


def test_exact_duplicate_job_matches_brute_force(spark, sample_dir, sample_rows):
    groups = defaultdict(list)
    for doc_id, text in sample_rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert normalize_rows(
        jobs.exact_copies(spark, sample_dir).collect()
    ) == normalize_rows(expected)


def test_repeated_passages_job_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (*row[:3], sha256(row[3])) for row in brute_force_passages(sample_rows, 13)
    ]
    assert (
        sorted(map(tuple, jobs.repeated_passages(spark, sample_dir).collect()))
        == expected
    )


def test_repeated_lines_job_matches_brute_force(spark, sample_dir, sample_rows):
    # Lines of five words or more that are one edit apart begin or end with the same two words.
    seen = set()
    blocks = defaultdict(set)
    expected = []
    for doc_id, text in sample_rows:
        lines, removed = text.split("\n") if text else [], []
        for line_no, words in enumerate(tuple(words_in(line)) for line in lines):
            block_keys = (
                [("first", words[:2]), ("last", words[-2:])] if len(words) >= 5 else []
            )
            matches = (
                within_one_edit(words, other)
                for key in block_keys
                for other in blocks[key]
            )
            if words and (words in seen or any(matches)):
                removed.append(line_no)
            for line_set in (seen, *(blocks[key] for key in block_keys)):
                line_set.add(words)
        kept_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected.append((doc_id, len(lines), len(removed), removed, sha256(kept_text)))
    assert (
        sorted(map(tuple, jobs.repeated_lines(spark, sample_dir).collect())) == expected
    )
