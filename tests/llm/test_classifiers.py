"""Test the language and toxicity classifiers on held-out rows and against brute-force references."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import documents, random_words
from tests.support import make_df
from tillhouse.llm import jobs
from tillhouse.llm.language import identify_language, learn_profiles
from tillhouse.llm.toxicity import (
    train_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tillhouse.llm.words import Words

LABELS_SCHEMA = "doc_id long, toxic int"


def reference_profile(texts: list[str], size: int) -> dict[str, int]:
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    ngram_counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    ranked = sorted(
        ngram_counts.keys() - {" "}, key=lambda ngram: (-ngram_counts[ngram], ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_language_score_uses_out_of_place_distance(spark):
    train_rows = [
        ("en", "The cat and the hat"),
        ("en", "that is that"),
        ("de", "Über die Brücke, 7"),
    ]
    ignored_rows = [(None, "zzz"), ("fr", None), ("es", "123")]
    profiles = learn_profiles(
        make_df(spark, train_rows + ignored_rows, "lang string, text string"), size=20
    )
    texts = ["the hat", "Die Brücke über", "zzz", None, "", "12 + 3"]
    predictions_df = identify_language(documents(spark, enumerate(texts)), profiles)
    actual = {row.text: row[2:] for row in predictions_df.collect()}
    for text in texts[:3]:
        doc_profile, scores = reference_profile([text], 20), {}
        for lang in ("de", "en"):
            lang_profile = reference_profile(
                [t for label, t in train_rows if label == lang], 20
            )
            distance = sum(
                abs(rank - lang_profile[g]) if g in lang_profile else 20
                for g, rank in doc_profile.items()
            )
            scores[lang] = 1 - distance / (20 * len(doc_profile))
        assert actual[text] == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )
    assert [actual[text] for text in texts[3:]] == [("und", 0.0)] * 3


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = jobs.load(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out_df = jobs.document_languages(spark, sample_dir).where("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.97


def test_language_job_matches_reference(spark, sample_dir):
    docs = jobs.load(spark, sample_dir, "documents").collect()
    train_rows = [
        row for row in docs if row.lang and zlib.crc32(b"%d" % row.doc_id) % 4 != 2
    ]
    profiles = {
        lang: reference_profile(
            [row.text for row in train_rows if row.lang == lang], 500
        )
        for lang in sorted({row.lang for row in train_rows})
    }
    actual = {
        row.doc_id: row[2:]
        for row in jobs.document_languages(spark, sample_dir).collect()
    }
    for row in docs:
        doc_profile = reference_profile([row.text], 500)
        scores = {} if doc_profile else {"und": 0.0}
        for lang, lang_profile in profiles.items() if doc_profile else ():
            distance = sum(
                abs(rank - lang_profile[g]) if g in lang_profile else 500
                for g, rank in doc_profile.items()
            )
            scores[lang] = 1 - distance / (500 * len(doc_profile))
        best_lang = max(scores, key=scores.get)
        assert actual[row.doc_id] == (best_lang, pytest.approx(scores[best_lang]))


def reference_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best_segment = (offset + a, offset + b, sum(scores[a:b]))
    return [
        *reference_segments(scores[:a], offset),
        best_segment,
        *reference_segments(scores[b:], offset + b),
    ]


def test_finds_all_maximal_segments():
    rng = random.Random(0)
    for _ in range(1000):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(16))]
        assert list(
            find_maximal_segments(np.array(scores, float))
        ) == reference_segments(scores)


def test_detects_toxic_passage_in_long_clean_text(spark):
    # The synthetic insults share a stem so the model can generalize to an unseen variant.
    rng = random.Random(1)
    insults = ["grumbok", "grumbel", "grumbix", "snarfle"]
    rows = []
    labels = [(None, 1), (3, None), (9999, 1)]
    for doc_id in range(300):
        words = random_words(rng, 80, 400) + rng.choices(
            insults, k=3 * (doc_id % 5 == 0)
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    model = train_toxicity_model(
        documents(spark, rows), make_df(spark, labels, "doc_id long, toxic int")
    )

    clean_words = random_words(rng, 30_000, 400)
    words_with_insults = [
        *clean_words,
        "Grumbok,",
        "w1",
        "grumbaz",
        "SNARFLE!",
        *clean_words,
    ]
    texts = [" ".join(words_with_insults), " ".join(clean_words), "", None]
    actual = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in actual] == [1, 0, 0, 0]
    assert actual[0].passages[0].text == "grumbok, w1 grumbaz snarfle"
    assert (actual[0].passages[0].start, actual[0].passages[0].end) == (30_000, 30_004)
    assert 0 <= actual[2].score == actual[3].score <= actual[1].score


def test_toxicity_held_out_recall_and_false_positive_rate(spark, large_sample_dir):
    held_out_df = jobs.toxicity_scores(spark, large_sample_dir).where("held_out")
    rows = held_out_df.join(
        jobs.load(spark, large_sample_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.005


def reference_log_odds(
    word: str, examples: list[tuple], prior: float, base_rate: float
) -> float:
    def count_matching_docs(predicate) -> tuple[int, int]:
        labels = [label for words, label in examples if any(map(predicate, words))]
        return sum(labels), len(labels)

    toxic_freq, doc_freq = count_matching_docs(lambda token: token == word)
    stem_toxic_freq, stem_doc_freq = count_matching_docs(
        lambda token: token[:5] == word[:5]
    )
    toxic_rate = (stem_toxic_freq - toxic_freq + 2 * prior * base_rate) / (
        stem_doc_freq - doc_freq + 2 * prior
    )
    toxic_rate = (toxic_freq + prior * toxic_rate) / (doc_freq + prior)
    return math.log(toxic_rate / (1 - toxic_rate)) - math.log(
        base_rate / (1 - base_rate)
    )


def test_log_odds_calibration_and_scores_match_reference(spark):
    rng, examples = random.Random(2), []
    for doc_id in range(80):
        label, insults = int(doc_id % 6 == 0), ["grumbok", "grumbel", "snarfle"]
        words = random_words(rng, 25, 90) + rng.choices(
            insults, k=2 * label + (doc_id < 3)
        )
        examples.append((rng.sample(words, len(words)), label))
    # Add a non-toxic outlier with far more passages than any other example.
    examples.append(((["snarfle"] + ["calm"] * 3) * 60, 0))
    docs = documents(
        spark, ((n, " ".join(words)) for n, (words, _) in enumerate(examples))
    )
    model = train_toxicity_model(
        docs, make_df(spark, ((n, e[1]) for n, e in enumerate(examples)), LABELS_SCHEMA)
    )

    feature_counts = [
        (len({*words}) + len({w[:5] for w in words}), label)
        for words, label in examples
    ]
    base_rate = (sum(n * label for n, label in feature_counts) + 1) / (
        sum(n for n, _ in feature_counts) + 2
    )

    def score_segments(words: list[str], train_examples: list[tuple]) -> list[float]:
        log_odds = {
            word: reference_log_odds(word, train_examples, model.prior, base_rate)
            for word in {*words}
        }
        return [
            score
            for *_, score in reference_segments(
                [log_odds[word] - model.cost for word in words]
            )
        ]

    def predict_probability(words: list[str], scores: list[float]) -> float:
        evidence = sum(
            max(model.decay * s - math.log(model.rate * len(words)), 0) for s in scores
        )
        return 1 / (1 + math.exp(-model.intercept - model.slope * math.log1p(evidence)))

    leave_one_out = [
        (*e, score_segments(e[0], examples[:n] + examples[n + 1 :]))
        for n, e in enumerate(examples)
    ]
    clean_scores = [
        score for _, label, scores in leave_one_out if not label for score in scores
    ]
    n_clean_words = sum(len(words) for words, label in examples if not label)
    assert len(leave_one_out[-1][2]) == 60
    assert model.rate == pytest.approx((len(clean_scores) + 1) / (n_clean_words + 1))
    assert model.decay == pytest.approx(
        (len(clean_scores) + 1) / (sum(clean_scores) + 1)
    )
    residuals = [
        label - predict_probability(words, scores)
        for words, label, scores in leave_one_out
    ]
    assert abs(sum(residuals)) < 0.2 and model.slope > 0
    actual = score_toxicity(docs, model).orderBy("doc_id").collect()
    expected = [
        predict_probability(words, score_segments(words, examples))
        for words, _ in examples
    ]
    assert [row.score for row in actual] == pytest.approx(expected)
    assert model.log_odds(Words([b"calm"])).item() < 0


def test_training_uses_all_examples_and_counts_duplicates_once(spark):
    rng = random.Random(3)
    footer = " ".join(random_words(rng, 60))
    texts = [f"only{doc_id} {footer}" for doc_id in range(1000)] + [
        "the same copied text"
    ] * 500
    labels_df = make_df(
        spark, ((doc_id, 1) for doc_id in range(len(texts))), LABELS_SCHEMA
    )
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    toxic_counts = dict(zip(model.tokens, model.toxic))
    assert all(
        toxic_counts[Words([b"only%d" % doc_id]).hashes[0]] > 0
        for doc_id in range(1000)
    )
    assert toxic_counts[Words([b"copied"]).hashes[0]] == pytest.approx(1)


@pytest.mark.parametrize(
    "job, folds, fold, table, column",
    [
        (jobs.document_languages, 4, 2, "documents", "lang"),
        (jobs.toxicity_scores, 3, 1, "labels", "toxic"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, tmp_path, job, folds, fold, table, column
):
    tables = {
        name: jobs.load(spark, sample_dir, name) for name in ("documents", "labels")
    }
    corrupted_label = when(
        jobs.is_held_out(folds, fold), "xx" if column == "lang" else 1 - col(column)
    )
    tables[table] = tables[table].withColumn(
        column, corrupted_label.otherwise(col(column))
    )
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    baseline, with_corrupted_labels = (
        sorted(job(spark, data_dir).collect()) for data_dir in (sample_dir, tmp_path)
    )
    assert baseline == with_corrupted_labels
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in baseline
    )
