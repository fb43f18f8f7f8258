"""Compare token IDs and counts with SentencePiece and tiktoken on synthetic and sample texts."""

from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_ROWS, documents, sha256
from tests.support import make_df
from tillhouse.llm import jobs
from tillhouse.llm.backtracking import BacktrackingEncoder
from tillhouse.llm.sentence_pieces import decode_pieces, default_model, encode_pieces
from tillhouse.llm.token_counts import (
    PRE_TOKEN,
    apply_edits,
    attach_edits,
    build_token_trees,
    default_ranks,
)

EDITS_SCHEMA = "doc_id long, seq long, start long, length long, replacement string"
FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r\n",
    "\t",
    "▁",
    "the",
    "ing",
    "Un",
    "é",
    "é",
    "'s",
]
FRAGMENTS += [
    "'",
    "ll",
    "12",
    ");",
    "...",
    "世界",
    "\U0001f9ff",
    "\x00",
    "\x1c",
    "\xa0",
    "　",
]
FRAGMENTS += ["<s>", "<0x41>", "<|endoftext|>", "�", "aaaa", "-----"]


def random_text(rng: random.Random, fragment_limit: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


@pytest.fixture(scope="module")
def count_tokens():
    pairs = map(bytes.split, Path(default_ranks()).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding(
        "bpe", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_backtracking_matches_bpe_merging_for_random_scores():
    rng = random.Random(0)
    for _ in range(200):
        pieces = ("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(25))
        encoder = BacktrackingEncoder({piece: rng.randrange(6) for piece in pieces})
        for _ in range(20):
            text = "".join(rng.choices("abcx", [5, 5, 5, 1], k=rng.randrange(30)))
            assert encoder.split(text) == encoder.merge(text)


def test_encoding_and_decoding_match_sentencepiece(spark, library):
    rng = random.Random(1)
    texts = [random_text(rng, 40) for _ in range(3000)] + [" " * n for n in range(70)]
    rows = [*enumerate([*texts, "a" * 50_000]), *EDGE_CASE_ROWS]
    for row in decode_pieces(encode_pieces(documents(spark, rows))).collect():
        assert row.ids == library.encode(row.text or "") and row.n_tokens == len(
            row.ids
        )
        assert row.decoded == library.decode(row.ids)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(2)
    id_pool = [0, 1, 2, 35, 68, 132, 153, 229, 243, 258, 259, 264, 28705, 1318]
    id_sequences = [rng.choices(id_pool, k=rng.randrange(7)) for _ in range(2000)]
    expected = {str(ids): library.decode(ids) for ids in id_sequences}
    expected |= {"None": "", "[None, -1, 32000]": library.decode([0, 0, 0])}
    rows = [(ids,) for ids in (*id_sequences, None, [None, -1, 32000])]
    decoded = decode_pieces(make_df(spark, rows, "ids array<int>")).collect()
    assert {str(row.ids): row.decoded for row in decoded} == expected


def test_round_trip_job_matches_sentencepiece(spark, sample_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = set()
    for row in jobs.load(spark, sample_dir, "documents").collect():
        ids = library.encode(row.text or "")
        digests = digest(",".join(map(str, ids))), digest(library.decode(ids))
        expected.add((row.doc_id, len(ids), *digests))
    assert (
        set(map(tuple, jobs.piece_round_trip(spark, sample_dir).collect())) == expected
    )


def attach_and_apply_edits(spark, docs, edits):
    return apply_edits(attach_edits(docs, make_df(spark, edits, EDITS_SCHEMA)))


def test_incremental_token_counts_match_full_recount(spark, count_tokens):
    rng = random.Random(3)
    texts = {doc_id: random_text(rng, rng.choice([3, 2000])) for doc_id in range(150)}
    docs = build_token_trees(documents(spark, texts.items()))
    assert all(row.n_tokens == count_tokens(row.text) for row in docs.collect())
    for _ in range(2):
        edits = []
        for doc_id in texts:
            for seq in range(12):
                text = texts[doc_id]
                replacement = random_text(rng, rng.choice([2, 5, 600]))
                start = rng.randint(0, len(text))
                length = rng.choice([0, 1, 4, 900])
                texts[doc_id] = text[:start] + replacement + text[start + length :]
                edits.append((doc_id, seq, start, length, replacement))
        docs = attach_and_apply_edits(spark, docs, edits)
    for row in docs.collect():
        assert (row.text, row.n_tokens) == (
            texts[row.doc_id],
            count_tokens(texts[row.doc_id]),
        )


def test_handles_edge_case_edits_and_long_text(spark, count_tokens):
    edits = [
        (901, None, 5, 9, "new"),
        (902, 1, None, 1, "x"),
        (904, 1, 700_000, None, "!"),
    ]
    edits += [
        (905, 1, -2, 8, None),
        (903, 1, 0, 99, ""),
        (None, 1, 0, 0, "x"),
        (77, 1, 0, 0, "x"),
    ]
    rows = attach_and_apply_edits(
        spark, build_token_trees(documents(spark, EDGE_CASE_ROWS)), edits
    ).collect()
    assert all(row.n_tokens == count_tokens(row.text) for row in rows)
    by_id = {row.doc_id: row for row in rows}
    assert [by_id[n].text[:8] for n in (901, 902, 903, 905)] == [
        "new",
        "",
        "",
        "the very",
    ]
    assert 0 < by_id[904].reencoded_chars < 1000 < len(by_id[904].text)


def test_handles_unspaced_text_and_long_whitespace_runs(spark, count_tokens):
    rows = [
        (1, "天地玄黄，宇宙洪荒。" * 24_000),
        (2, "a" + " " * 2_000_000 + "b"),
        (3, "k=7;" * 50_000),
    ]
    edits = [(doc_id, 1, 100_001, 1, "字") for doc_id in (1, 3)]
    docs = attach_and_apply_edits(
        spark, build_token_trees(documents(spark, rows)), edits
    )
    chinese, spaces, code = docs.orderBy("doc_id").collect()
    for row in (chinese, code):
        assert row.n_tokens == count_tokens(row.text) and 0 < row.reencoded_chars < 500
    # tiktoken overflows on the full text, so extrapolate: each extra space adds one token.
    assert spaces.n_tokens == count_tokens("a" + " " * 1000 + "b") + 1_999_000


def test_edits_handle_empty_input_and_column_name_conflicts(spark):
    conflicting_columns = {name: lit(name) for name in ("seq", "start", "edits", "a.b")}
    docs = build_token_trees(
        documents(spark, [(1, "one")]).withColumns(conflicting_columns)
    )
    row = attach_and_apply_edits(spark, docs, [(1, 1, 3, 0, " more")]).first()
    assert (row.text, row.seq, row.start, row["a.b"]) == (
        "one more",
        "seq",
        "start",
        "a.b",
    )
    assert attach_and_apply_edits(spark, docs, []).first().text == "one"
    assert (
        attach_and_apply_edits(spark, docs.limit(0), [(1, 1, 0, 0, "x")]).collect()
        == []
    )


def test_edited_token_counts_job_matches_full_recount(
    spark, sample_dir, tmp_path, count_tokens
):
    rng, edits, expected = random.Random(4), [], set()
    docs = jobs.load(spark, sample_dir, "documents")
    for doc_id, text in docs.select("doc_id", "text").collect():
        original_count = count_tokens(text)
        for seq in range(rng.randrange(3)):
            start = rng.randint(0, len(text))
            replacement = random_text(rng, 5)
            text = text[:start] + replacement + text[start + 3 :]
            edits.append((doc_id, seq, start, 3, replacement))
        expected.add((doc_id, original_count, count_tokens(text), sha256(text)))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, edits, EDITS_SCHEMA).write.parquet(f"{tmp_path}/edits.parquet")
    actual = jobs.edited_token_counts(spark, str(tmp_path)).drop("reencoded_chars")
    assert set(map(tuple, actual.collect())) == expected
