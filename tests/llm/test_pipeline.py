"""Test that each corpus pipeline stage handles its seeded cases and leaves other rows unchanged."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, random_words
from tests.support import make_df


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    # All texts are synthetic; "grumbok" is a placeholder for a toxic word.
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("planted")
    suffixes = [["grumbok"] * 3] * 20 + [[]] * 100
    texts = {
        n: " ".join(random_words(rng, 100, 300) + suffix)
        for n, suffix in enumerate(suffixes)
    }
    texts[200] = texts[50]
    texts[201] = texts[51] + "\n" + " ".join(random_words(rng, 20, 300))
    texts[202] = texts[52] + " with three more"
    leaked_text = " ".join(random_words(rng, 12, 300))
    texts[203] = " ".join([*random_words(rng, 50, 300), leaked_text])
    docs = documents(spark, [*texts.items(), *EDGE_CASE_ROWS]).withColumn(
        "n_chars", length("text")
    )
    conflicting_columns = {
        name: lit(name) for name in ("kept", "predicted", "others", "a.b", "ids")
    }
    tables = {
        "documents": docs.withColumns(conflicting_columns),
        "labels": make_df(
            spark, [(n, int(n < 20)) for n in range(5, 110)], "doc_id long, toxic int"
        ),
        "benchmark": make_df(spark, [(1, leaked_text)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, planted_dir, tmp_path):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, planted_dir).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.schema == input_docs.schema
        id_counts = [
            Counter(row.doc_id for row in df.collect()) for df in (input_docs, docs)
        ]
        dropped_ids[name] = sorted(id_counts[0] - id_counts[1])
    assert dropped_ids == {
        "toxicity": list(range(20)),
        "line_dedup": [200],
        "near_dedup": [202],
        "decontamination": [203],
    }
    shortened = docs.where("doc_id = 201").first()
    assert len(shortened.text.split()) == 20 and shortened.n_chars == len(
        shortened.text
    )
    assert (shortened.kept, shortened.predicted, shortened["a.b"]) == (
        "kept",
        "predicted",
        "a.b",
    )

    encoded = corpus_pipeline.run(spark, planted_dir).collect()
    assert Counter(row.doc_id for row in encoded) == id_counts[1]
    assert [row.doc_id for row in encoded if not row.round_trip] == [906]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, planted_dir, name, stage):
    assert stage(spark, documents(spark, []), planted_dir).collect() == []


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_drop_no_rows(spark, tmp_path, label):
    docs = documents(
        spark, [(1, "one text"), (2, "another text"), (3, "a third"), *EDGE_CASE_ROWS]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = make_df(
        spark, [(doc_id, label) for doc_id in (1, 2, 3)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()
    )


def test_null_id_rows_are_filtered_independently(spark, planted_dir):
    leaked_text = spark.read.parquet(f"{planted_dir}/benchmark.parquet").first().text
    docs = documents(
        spark,
        [(None, leaked_text), (None, "grumbok grumbok"), (1, "fine"), (None, "fine")],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = documents(spark, stage(spark, docs, planted_dir).collect())
    assert Counter(map(tuple, docs.collect())) == {(1, "fine"): 1, (None, "fine"): 1}
