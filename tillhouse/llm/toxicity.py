"""Toxicity classification based on the maximal-scoring passages of a text.

A word's score is its log-odds of coming from a toxic document, estimated with Dirichlet priors,
minus a constant penalty that makes ordinary text score negatively. The linear-time algorithm of
Ruzzo and Tompa (1999) finds all maximal passages. In clean text their scores follow an
extreme-value distribution (Karlin and Altschul, 1990), which gives each passage a length-adjusted
significance. This keeps a long text from diluting one abusive paragraph, and keeps long clean texts
from becoming false positives by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    get,
    greatest,
    lit,
    log,
    log1p,
    size,
    xxhash64,
)

from tillhouse.llm.corpus import (
    Corpus,
    map_chunks,
    chunked_udf,
    take_rows,
    to_utf8_bytes,
)
from tillhouse.llm.words import LETTER_OR_DIGIT, Words, lookup_sorted, mix64, run_starts
from tillhouse.sources.storage import Materializer, scratch_tables

MAX_EXAMPLES = 30_000
# The model is broadcast, so training fails if the vocabulary exceeds this size.
MAX_TOKENS = 5_000_000
# Candidate (prior strength, per-word penalty) pairs for the grid search.
HYPERPARAMETER_GRID = tuple(product((1.0, 4.0, 16.0), (1.0, 2.0)))

# A word's prior is centred on its stem (its leading bytes). A stem's prior is centred on the global
# toxic rate, with twice the strength.
_STEM_BYTES = 5
# MinHash permutation count and shingle size in words. Texts whose MinHash values all match form one
# near-duplicate group, or family.
_FAMILY_ORDERS, _FAMILY_WORDS = 3, 8
_RIDGE_PENALTY = 0.01

_PASSAGE_SCHEMA = (
    "struct<start: long, end: long, score: double, p_value: double, text: string>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and clean document frequencies per word and stem, plus calibration parameters.

    ``prior`` is the strength of a word's prior, in documents, and ``cost`` is the penalty subtracted
    from each word's log-odds. Clean text is expected to have ``rate * exp(-decay * s)`` passages per
    word scoring at least ``s``. ``intercept`` and ``slope`` define the logistic function that maps
    log evidence to the probability of toxicity.
    """

    tokens: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float
    prior: float = 1.0
    cost: float = 1.0
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    def log_odds(
        self, words: Words, held_out_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's log-odds.

        With ``held_out_labels``, exclude each text's own family from the counts (leave-one-out).
        """
        stem_counts, word_counts = map(self._counts, _hash_tokens(words))
        if held_out_labels is not None:
            held_out = np.stack([held_out_labels, 1 - held_out_labels])[:, words.row]
            stem_counts = (stem_counts - held_out).clip(0)
            word_counts = (word_counts - held_out).clip(0)
        sibling_counts = (stem_counts - word_counts).clip(0)
        stem_prior = 2 * self.prior
        p_toxic = (sibling_counts[0] + stem_prior * self.toxic_share) / (
            sibling_counts.sum(0) + stem_prior
        )
        p_toxic = (word_counts[0] + self.prior * p_toxic) / (
            word_counts.sum(0) + self.prior
        )
        return _logit(p_toxic) - _logit(self.toxic_share)

    def _counts(self, tokens: np.ndarray) -> np.ndarray:
        unique_tokens, inverse = np.unique(tokens, return_inverse=True)
        found, vocab_idx = lookup_sorted(unique_tokens, self.tokens)
        counts = np.zeros((2, len(unique_tokens)))
        counts[:, found] = self.toxic[vocab_idx], self.clean[vocab_idx]
        return counts.take(inverse, axis=1)

    def passages(
        self, words: Words, held_out_labels: np.ndarray | None = None
    ) -> list[list[tuple]]:
        """Return each text's maximal passages as (start, end, score), using word offsets."""
        scores = self.log_odds(words, held_out_labels) - self.cost
        bounds = words.first.tolist()
        return [
            list(find_maximal_segments(scores[start:end]))
            for start, end in zip(bounds, bounds[1:])
        ]

    def surprise(self, score, n_words):
        """Return the negative log E-value of a passage score.

        The E-value is the expected number of passages scoring at least ``score`` in a clean text
        of ``n_words`` words.
        """
        return self.decay * score - np.log(self.rate * np.maximum(n_words, 1))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Return the probability of toxicity from the total ``surprise`` of significant passages."""
        return 0.5 + 0.5 * np.tanh(
            (self.intercept + self.slope * np.log1p(evidence)) / 2
        )


def find_maximal_segments(scores: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Yield (start, end, sum) for every maximal-scoring segment, in order and in linear time."""
    positive_idx = np.flatnonzero(scores > 0)
    if not len(positive_idx):
        return
    highs = np.cumsum(scores)[positive_idx]
    lows = highs - scores[positive_idx]
    # Entries are (start, end, low, high, prev). low and high are the cumulative sums before and
    # after the segment, and prev is the index of the nearest earlier entry with a smaller low.
    stack: list[tuple[int, int, float, float, int]] = []
    for position, low, high in zip(
        positive_idx.tolist(), lows.tolist(), highs.tolist()
    ):
        start, prev = position, len(stack) - 1
        while True:
            while prev >= 0 and stack[prev][2] >= low:
                prev = stack[prev][4]
            if prev < 0 or stack[prev][3] >= high:
                break
            start, _, low, _, merged_prev = stack[prev]
            del stack[prev:]
            prev = merged_prev
        stack.append((start, position + 1, low, high, prev))
    for start, end, low, high, _ in stack:
        yield start, end, high - low


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on ``labels`` (doc_id, toxic), sampling up to ``max_examples`` ids by hash.

    Every sampled row is used without truncation; each near-duplicate family has a total weight of
    1. Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. Each
    entry of ``HYPERPARAMETER_GRID`` is calibrated on the leave-one-out scores of all passages in
    all examples, and the one with the lowest loss is selected. If either class is missing, the
    model gives every text the same score, at most 0.5.
    """
    corpus = Corpus(docs, id_col, text_col)
    labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic")
    )
    sample = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    with scratch_tables(corpus.spark) as store:
        examples = corpus.rows.select("doc_id", "text").join(
            broadcast(store(sample)), "doc_id"
        )
        fingerprint = chunked_udf(_near_duplicate_fingerprint, "family long", "text")[
            "family"
        ].alias("family")
        examples = store(examples.select("toxic", "text", fingerprint))
        weights = examples.groupBy("toxic", "family").agg(
            (1 / count("*")).alias("weight")
        )
        examples = examples.join(store(weights), ["toxic", "family"])
        return _calibrate(_count_tokens(examples, store), examples, store)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``passages`` columns.

    Each passage has a half-open range of word offsets, a score, a p-value and its lowercased text.
    It is included if clean text of the same length is expected to have fewer than one passage
    scoring as high. Scores depend only on the text, which is never truncated. Texts with no
    passages, including null and empty texts, get the minimum score, which is at most 0.5.
    """
    corpus = Corpus(docs, id_col, text_col)
    broadcast_model = corpus.spark.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        words = _tokenize(chunk["text"])
        local_model = broadcast_model.value
        evidence = np.zeros(len(chunk))
        significant_passages = []
        for row, passages in enumerate(local_model.passages(words)):
            significant_passages.append([])
            for start, end, passage_score in passages:
                surprise = local_model.surprise(passage_score, words.counts[row])
                if surprise > 0:
                    evidence[row] += surprise
                    offset = words.first[row : row + 1]
                    text = words.spans(offset + start, offset + end)[0].decode(
                        errors="replace"
                    )
                    p_value = -math.expm1(-math.exp(-surprise))
                    significant_passages[-1].append(
                        (start, end, passage_score, p_value, text)
                    )
        scores = local_model.probability(evidence)
        predicted = (scores >= threshold).astype(np.int32)
        return {
            "score": scores,
            "predicted": predicted,
            "passages": significant_passages,
        }

    schema = f"score double, predicted int, passages array<{_PASSAGE_SCHEMA}>"
    return corpus.annotated(corpus.rows, chunked_udf(score_chunk, schema, "text"))


def _logit(p):
    return np.log(p / (1 - p))


def _tokenize(texts: pa.Array) -> Words:
    return Words(to_utf8_bytes(pc.utf8_lower(texts)), LETTER_OR_DIGIT)


def _hash_tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the stem hash and full-word hash of each word."""
    lengths = np.minimum(words.ends - words.starts, _STEM_BYTES)
    return mix64(~words.leading_bytes(words.starts, lengths)), words.hashes


def _near_duplicate_fingerprint(chunk: pa.RecordBatch) -> dict:
    """Compute a MinHash fingerprint for each text.

    Exact duplicates always match, near-duplicates usually do, and texts sharing a passage rarely do.
    """
    words = _tokenize(chunk["text"])
    starts = words.window_starts(_FAMILY_WORDS)
    shingle_hashes = words.window_hashes(_FAMILY_WORDS)[starts]
    fingerprints = np.zeros(len(chunk), np.uint64)
    np.add.at(
        fingerprints,
        words.row,
        words.hashes * (words.counts < _FAMILY_WORDS)[words.row],
    )
    for _ in range(_FAMILY_ORDERS):
        shingle_hashes = mix64(shingle_hashes)
        min_hashes = np.full(len(chunk), np.iinfo(np.uint64).max)
        np.minimum.at(min_hashes, words.row[starts], shingle_hashes)
        fingerprints = mix64(fingerprints + min_hashes)
    return {"family": fingerprints.view(np.int64)}


def _count_tokens(examples: DataFrame, store: Materializer) -> ToxicityModel:
    def count_chunk(chunk: pa.RecordBatch) -> dict:
        words = _tokenize(chunk["text"])
        tokens = np.concatenate(_hash_tokens(words))
        row = np.tile(words.row, 2)
        order = np.argsort(tokens, kind="stable")
        unique_idx = order[run_starts(tokens[order], row[order])]
        label, weight = (
            chunk[name].to_numpy()[row[unique_idx]] for name in ("toxic", "weight")
        )
        group_starts = run_starts(tokens[unique_idx])
        return {
            "token": tokens[unique_idx][group_starts].view(np.int64),
            "toxic": np.add.reduceat(weight * label, group_starts),
            "clean": np.add.reduceat(weight * (1 - label), group_starts),
        }

    sums = [F.sum(name).cast("float").alias(name) for name in ("toxic", "clean")]
    counts = map_chunks(examples, count_chunk, "token long, toxic double, clean double")
    counts = store(counts.groupBy("token").agg(*sums))
    if (vocab_size := counts.count()) > MAX_TOKENS:
        raise ValueError(
            f"the examples have {vocab_size} different tokens; lower max_examples"
        )
    tokens, toxic, clean = (column.to_numpy() for column in counts.toArrow().columns)
    order = np.argsort(tokens.view(np.uint64))
    toxic_total, clean_total = (
        float(freqs[order].sum(dtype=np.float64)) for freqs in (toxic, clean)
    )
    toxic_share = (toxic_total + 1) / (toxic_total + clean_total + 2)
    return ToxicityModel(
        tokens[order].view(np.uint64), toxic[order], clean[order], toxic_share
    )


def _calibrate(
    base_model: ToxicityModel, examples: DataFrame, store: Materializer
) -> ToxicityModel:
    """Calibrate a model per hyperparameter setting and return the one with the lowest loss.

    The extreme-value distribution is fitted on clean examples and the logistic calibration on all
    examples. Passages are aggregated in Spark; the driver collects only the totals and a histogram
    of the evidence.
    """
    scored = store(_score_held_out_passages(base_model, examples))
    weight = col("weight")
    stat_cols = {"n_words": col("n_words"), "peaks": size("scores")}
    stat_cols["total"] = aggregate("scores", lit(0.0), lambda acc, score: acc + score)
    clean_by_setting = scored.where("toxic = 0").groupBy("setting")
    models = [
        replace(base_model, prior=prior, cost=cost)
        for prior, cost in HYPERPARAMETER_GRID
    ]
    for stats in clean_by_setting.agg(
        *((F.sum(weight * c) + 1).alias(n) for n, c in stat_cols.items())
    ).collect():
        rate, decay = stats.peaks / stats.n_words, stats.peaks / stats.total
        models[stats.setting] = replace(models[stats.setting], rate=rate, decay=decay)

    rate = get(lit([model.rate for model in models]), "setting")
    decay = get(lit([model.decay for model in models]), "setting")
    log_expected = log(rate * greatest("n_words", lit(1)))
    evidence = aggregate(
        "scores",
        lit(0.0),
        lambda acc, score: acc + greatest(decay * score - log_expected, lit(0.0)),
    )
    histogram = scored.groupBy("setting", "toxic", F.round(log1p(evidence), 3)).sum(
        "weight"
    )
    bins = np.array(sorted(histogram.collect())).reshape(-1, 4)
    fits = (
        _fit_logistic_calibration(m, *bins[bins[:, 0] == i, 1:].T)
        for i, m in enumerate(models)
    )
    return min(fits, key=itemgetter(0))[1]


def _score_held_out_passages(
    base_model: ToxicityModel, examples: DataFrame
) -> DataFrame:
    """Return leave-one-out passage ``scores`` for each example and hyperparameter ``setting``."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(base_model)

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        words = _tokenize(chunk["text"])
        labels = chunk["toxic"].to_numpy()
        setting, row = np.divmod(
            np.arange(len(HYPERPARAMETER_GRID) * len(chunk)), len(chunk)
        )
        models = (
            replace(broadcast_model.value, prior=prior, cost=cost)
            for prior, cost in HYPERPARAMETER_GRID
        )
        passage_lists = (
            passages for model in models for passages in model.passages(words, labels)
        )
        return {
            **take_rows(chunk, ["toxic", "weight"], row),
            "setting": setting.astype(np.int32),
            "n_words": words.counts[row],
            "scores": [
                [score for _, _, score in passages] for passages in passage_lists
            ],
        }

    schema = "toxic int, weight double, setting int, n_words long, scores array<double>"
    return map_chunks(examples, score_chunk, schema)


def _fit_logistic_calibration(
    model: ToxicityModel,
    labels: np.ndarray,
    log_evidence: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, ToxicityModel]:
    """Fit a logistic regression with Newton's method and return the loss and calibrated model."""
    if labels.all() or not labels.any():
        return 0.0, replace(model, intercept=-math.log1p(weights[labels == 0].sum()))
    features = np.stack([np.ones(len(labels)), log_evidence])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(coefs @ features / 2)
        gradient = features @ (weights * (labels - probs)) - _RIDGE_PENALTY * coefs
        hessian = (
            features * weights * probs * (1 - probs)
        ) @ features.T + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(1, np.abs(step).max())
    intercept = min(float(coefs[0]), 0.0)
    slope = max(float(coefs[1]), 0.0)
    loss = weights @ np.logaddexp(
        0, (1 - 2 * labels) * (intercept + slope * log_evidence)
    )
    return round(float(loss), 6), replace(model, intercept=intercept, slope=slope)
