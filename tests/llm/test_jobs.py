"""Test the jobs on the sample tables, and the input contract shared by all operators."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_ROWS, documents, normalize_rows
from tests.support import assert_matches_sql, make_df, get_physical_plan
from tillhouse.llm import jobs
from tillhouse.llm.decontamination import find_benchmark_text
from tillhouse.llm.exact_duplicates import mark_copies
from tillhouse.llm.language import identify_language, learn_profiles
from tillhouse.llm.near_duplicates import group_near_duplicates
from tillhouse.llm.repeated_lines import remove_repeated_lines
from tillhouse.llm.repeated_passages import remove_repeats
from tillhouse.llm.sentence_pieces import decode_pieces, encode_pieces
from tillhouse.llm.token_counts import apply_edits, build_token_trees
from tillhouse.llm.toxicity import train_toxicity_model, score_toxicity
from tillhouse.plain_sql import load_statement


def _make_benchmark(docs):
    return make_df(
        docs.sparkSession, [(1, "very same row")], "item_id long, text string"
    )


def _make_labels(docs):
    return make_df(docs.sparkSession, [(905, 1), (906, 0)], "doc_id long, toxic int")


OPERATORS = {
    "copies": mark_copies,
    "near_duplicates": group_near_duplicates,
    "lines": remove_repeated_lines,
    "passages": remove_repeats,
    "benchmark": lambda docs: find_benchmark_text(docs, _make_benchmark(docs)),
    "language": lambda docs: identify_language(
        docs, learn_profiles(docs, lang_col="a.b")
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, _make_labels(docs))
    ),
    "pieces": lambda docs: decode_pieces(encode_pieces(docs)),
    "tokens": lambda docs: apply_edits(
        build_token_trees(docs).withColumn("edits", lit(None))
    ),
}
INTERNAL_COLUMNS = "a.b _0 row_id row_hash found hash root spans shared near".split()
RESULT_COLUMNS = [
    "kept",
    "n_removed",
    "n_words",
    "SCORE",
    "ids",
    "n_tokens",
    "tree",
    "decoded",
]


@pytest.mark.parametrize(
    "name",
    ["exact_copies", "near_duplicate_groups", "repeated_passages", "benchmark_overlap"],
)
def test_jobs_match_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, sample_dir), load_statement(name), sample_dir
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, name):
    extra_columns = {
        column: lit(column) for column in (*INTERNAL_COLUMNS, *RESULT_COLUMNS)
    }
    result = OPERATORS[name](
        documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns)
    )
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    rows = result.collect()
    assert normalize_rows((row.doc_id, row.text) for row in rows) == normalize_rows(
        EDGE_CASE_ROWS
    )
    assert all(row[column] == column for row in rows for column in INTERNAL_COLUMNS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert (
        OPERATORS[name](documents(spark, []).withColumn("a.b", lit("en"))).collect()
        == []
    )


def test_exact_duplicate_job_uses_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(jobs.exact_copies(spark, sample_dir))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
