"""A text quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by its
log-count ratio between the two classes, and a hinge-loss model is fitted by dual coordinate descent (Hsieh et al.
2008). Platt scaling, fitted on out-of-fold margins, then converts margins to probabilities (Platt 1999).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.llm.columns import unit_hash, with_struct_fields, with_derived_columns
from locusmill.llm.hashing import mix, window_hashes
from locusmill.llm.spans import (
    NON_WHITESPACE,
    Spans,
    list_array,
    run_starts,
    sorted_distinct,
)
from locusmill.llm.workers import BroadcastModel, map_texts, sanitize_text
from locusmill.runtime.arrow import to_vector
from locusmill.runtime.joins import join_lookup
from locusmill.runtime.scratch import materialize_with_metrics

FEATURE_BITS = 20
WORD_NGRAMS, SHAPE_NGRAMS = (1, 2), (1, 2, 3)
CALIBRATION_FOLDS = 3
# Coordinate descent stops when no example's projected gradient exceeds TOLERANCE, or after MOST_PASSES epochs.
TOLERANCE, MOST_PASSES = 0.1, 30

# A word's shape is the set of character classes it contains. A repeat of the previous word gets REPEATED_SHAPE.
CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
CHAR_CLASS_BITS = np.uint64(
    [
        sum(1 << bit for bit, chars in enumerate(CHAR_CLASSES) if chr(byte) in chars)
        for byte in range(256)
    ]
)
REPEATED_SHAPE = 1 << len(CHAR_CLASSES)


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier with log odds ``weights`` . x + ``bias``.

    x is the text's binary feature vector, scaled by ``ratios`` and L2-normalized.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, examples: Sequence[np.ndarray]) -> np.ndarray:
        return (
            np.array(
                [
                    self.weights[features] @ _l2_normalize(self.ratios[features])
                    for features in examples
                ]
            )
            + self.bias
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.margins(_to_numpy_rows(ngram_features(texts))))


def ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return the sorted, distinct feature indices of each full text."""
    words = Spans.of_runs(texts, NON_WHITESPACE)
    hashes = words.hashes()
    text_indices = words.owners()
    shapes = np.bitwise_or.reduceat(CHAR_CLASS_BITS.take(words.data), words.starts)
    shapes[~run_starts(hashes) & ~run_starts(text_indices)] = REPEATED_SHAPE
    ngrams = [(hashes, width) for width in WORD_NGRAMS] + [
        (mix(~shapes), width) for width in SHAPE_NGRAMS
    ]
    features = [
        window_hashes(tokens, words.bounds, width) >> (64 - FEATURE_BITS)
        for tokens, width in ngrams
    ]
    packed_keys = sorted_distinct(
        (np.array(features).view(np.int64) | text_indices << FEATURE_BITS).ravel()
    )
    offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return list_array(
        offsets, (packed_keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_features: int = 16_000_000,
    cost: float = 1.0,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the model to the documents whose id has a ``label`` of 1 (good) or 0 (bad) in ``labels``.

    Training runs on the driver, using a hash sample of at most ``max_examples`` full texts. The sample is reduced
    further if it has more than ``max_features`` n-grams in total.

    Other label values, null ids and ids with conflicting labels are ignored, and duplicate rows count once. With
    only one class, all texts get the same score on that class's side of 0.5. With no examples, they all score 0.5.
    """
    valid_labels = labels.where(F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("y")
    )
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    consistent_labels = (
        valid_labels.groupBy("id")
        .agg(F.min("y").alias("y"), F.max("y").alias("highest"))
        .where("y = highest")
    )
    sampled_labels = (
        consistent_labels.join(texts, "id", "left_semi")
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
        .select("id", "y")
    )

    feature_struct = map_texts(
        lambda batch: {"features": ngram_features(batch)},
        "features array<int>",
        sanitize_text("text"),
    )
    rows = with_struct_fields(
        join_lookup(texts, sampled_labels, "id", max_examples), feature_struct
    )
    rows = rows.select(
        unit_hash("text", "id").alias("draw"), "y", "features"
    ).dropDuplicates(["draw"])
    materialized, (n_rows, n_features) = materialize_with_metrics(
        rows, "count(1)", "coalesce(sum(size(features)), 0)"
    )
    sample_fraction = min(
        max_examples / max(1, n_rows), max_features / max(1, n_features)
    )
    sample = materialized.where(F.col("draw") < sample_fraction).toArrow()

    examples = [
        features
        for chunk in sample["features"].chunks
        for features in _to_numpy_rows(chunk)
    ]
    order = np.argsort(to_vector(sample["draw"]))
    return fit_calibrated_svm(
        [examples[i] for i in order], to_vector(sample["y"])[order] == 1, cost
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the text is good, and ``predicted``: 1 if ``score >= threshold``, else 0.

    A null or empty text has no n-grams and is scored from the bias alone. Scores depend only on the row's
    untruncated text and need no shuffle, so other columns may be null and duplicate rows get identical results.
    Empty input produces empty output, and result columns overwrite input columns with the same name.
    """
    broadcast = BroadcastModel(documents.sparkSession, model)
    score = map_texts(
        lambda texts: {"score": broadcast.get().scores(texts)},
        "score double",
        sanitize_text(text),
    )["score"]
    return with_derived_columns(
        documents,
        score,
        lambda p: {"score": p, "predicted": (p >= threshold).cast("int")},
    )


def fit_calibrated_svm(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit an SVM on all examples and calibrate its margins to log odds with cross-validated Platt scaling."""
    holdout_margins = np.zeros(len(labels))
    folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        train_indices, holdout_indices = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        svm = fit_svm([examples[i] for i in train_indices], labels[train_indices], cost)
        holdout_margins[holdout_indices] = svm.margins(
            [examples[i] for i in holdout_indices]
        )
    slope, intercept = _fit_platt_scaling(holdout_margins, labels)
    svm = fit_svm(examples, labels, cost)
    return QualityModel(svm.ratios, slope * svm.weights, slope * svm.bias + intercept)


def fit_svm(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit a linear SVM, minimizing class-balanced hinge loss plus half the squared L2 norm of weights and bias."""
    ratios = log_count_ratios(examples, labels)
    feature_values = [_l2_normalize(ratios[features]) for features in examples]
    signs = np.where(labels, 1.0, -1.0).tolist()
    upper_bounds = (
        cost * len(labels) / 2 / np.where(labels, labels.sum(), (~labels).sum())
    ).tolist()
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(MOST_PASSES):
        max_gradient = 0.0
        for i in rng.permutation(len(labels)).tolist():
            features, x, sign = examples[i], feature_values[i], signs[i]
            active_weights = weights.take(features)
            gradient = sign * (float(active_weights @ x) + bias) - 1
            dual = min(
                max(duals[i] - gradient / (float(x @ x) + 1), 0.0), upper_bounds[i]
            )
            if step := sign * (dual - duals[i]):
                weights[features] = active_weights + step * x
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)


def log_count_ratios(examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each n-gram's smoothed log-count ratio of positive to negative examples. Unseen n-grams get 0.

    The two pseudo-counts are split in proportion to class size, so rare n-grams are not biased towards either class.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for features, label in zip(examples, labels, strict=True):
        counts[int(label)][features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freq, positive_freq = counts / totals + 2 / totals.sum()
    return np.log(positive_freq / negative_freq)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic regression on smoothed labels. The slope is never negative."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    prior_log_odds = float(np.log((n_positive + 1) / (n_negative + 1)))
    if not n_positive or not n_negative:
        return 0.0, prior_log_odds
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(labels))])
    # A quarter of the Gram matrix is an upper bound on the Hessian, so every step improves the fit.
    inv_hessian_bound = np.linalg.pinv(design.T @ design / 4)
    coefs = np.zeros(2)
    for _ in range(2000):
        coefs += inv_hessian_bound @ (design.T @ (targets - _sigmoid(design @ coefs)))
    return (float(coefs[0]), float(coefs[1])) if coefs[0] > 0 else (1.0, prior_log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds.astype(np.float64)))


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.sqrt(values @ values) or 1)


def _to_numpy_rows(lists: pa.ListArray) -> list[np.ndarray]:
    values = to_vector(lists.values)
    return (
        [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]
        if len(lists)
        else []
    )
