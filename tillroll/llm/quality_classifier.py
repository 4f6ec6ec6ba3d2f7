"""An NBSVM quality classifier: a support vector machine with Naive Bayes features (Wang and Manning, 2012).

A text is represented by its set of hashed n-grams: word unigrams and bigrams, plus word-shape bigrams and trigrams,
which generalise across topics and languages. Each binary feature is scaled by its Naive Bayes log-count ratio,
counted by Spark over all labelled texts. A linear hinge-loss model is then fitted by dual coordinate descent
(Hsieh et al., 2008) on a bounded sample, and its cross-validated margins calibrate the scores (Platt, 1999).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import splitmix64, run_start_mask
from tillroll.llm.training import (
    bounded_sample,
    count_feature_indices,
    join_labels,
    sigmoid,
    clean_labels,
)
from tillroll.llm.words import PUNCTUATION_ISOLATED, Words

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
SAMPLE_BYTES = 24 << 20
CALIBRATION_FOLDS = 3

# A word shape starts with the word's first byte, with digits mapped to "0", capitals to "A" and other letters to "a".
_FIRST_BYTE_SHAPES = np.array(
    [
        ord(
            "a"
            if code > 127 or char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else char
        )
        for code, char in enumerate(map(chr, range(256)))
    ]
)


class Example(NamedTuple):
    """An L2-normalised sparse feature vector (zero for an empty text) and its label."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_indices, features = extract_ngram_features(texts)
        values = _l2_normalise(self.ratios[features], text_indices)
        return sigmoid(
            np.bincount(text_indices, values * self.weights[features], len(texts))
            + self.bias
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit a classifier to the binary labels in ``label_col``. Use ``score_texts`` to apply the model.

    The SVM is trained on a sample of at most ``sample_bytes`` of labelled text. Null texts are treated as empty,
    labels are filtered by ``clean_labels``, and other columns are ignored. With labels of only one class, all scores
    fall on that class's side of 0.5; with no labels, all scores are 0.5.
    """
    labelled = join_labels(docs, clean_labels(labels, label_col))
    counts = count_feature_indices(
        labelled, _class_feature_indices, 2 * FEATURES
    ).reshape(2, FEATURES)
    # Scale each example by leave-one-out ratios. Otherwise its rare n-grams would leak its label.
    loo_ratios = np.stack(
        [
            log_count_ratios(counts, excluded_counts)
            for excluded_counts in ((1, 0), (0, 1))
        ]
    )
    examples = [
        ex
        for batch in bounded_sample(labelled, sample_bytes)
        for ex in _build_examples(batch, loo_ratios)
    ]
    weights, bias = dual_coordinate_descent(examples, FEATURES, cost)
    slope, intercept = _fit_platt_scaling(
        _out_of_fold_margins(examples, cost),
        np.array([ex.label for ex in examples], int),
    )
    return QualityModel(
        log_count_ratios(counts), slope * weights, slope * bias + intercept
    )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram feature index) pairs as two parallel arrays."""
    words = Words(texts, PUNCTUATION_ISOLATED)
    bigrams = words.windows(2)
    trigrams = words.windows(3)
    is_repeat = np.zeros(len(words.starts), np.int64)
    is_repeat[bigrams + 1] = words.hashes[bigrams] == words.hashes[bigrams + 1]
    shapes = (
        _FIRST_BYTE_SHAPES[words.heads & 0xFF] << 3
        | np.minimum(words.lengths // 4, 3) << 1
        | is_repeat
    )
    ngrams = [
        (words.owners, words.hashes),
        (words.owners[bigrams], words.run_hashes(bigrams, 2)),
        (
            words.owners[bigrams],
            splitmix64(shapes[bigrams] << 16 | shapes[bigrams + 1]),
        ),
        (
            words.owners[trigrams],
            splitmix64(
                shapes[trigrams] << 32
                | shapes[trigrams + 1] << 16
                | shapes[trigrams + 2]
            ),
        ),
    ]
    keys = np.concatenate(
        [
            indices << FEATURE_BITS | hashes.view(np.int64) & FEATURES - 1
            for indices, hashes in ngrams
        ]
    )
    keys.sort()
    distinct = keys[run_start_mask(keys)]
    return distinct >> FEATURE_BITS, distinct & FEATURES - 1


def log_count_ratios(
    counts: np.ndarray, excluded_counts: tuple[int, int] = (0, 0)
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    The two smoothing pseudocounts are split in proportion to class size, so that an unseen feature is neutral.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = (
        np.maximum(counts - np.array(excluded_counts)[:, None], 0) / totals
        + 2 / totals.sum()
    )
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def dual_coordinate_descent(
    examples: Sequence[Example],
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 50,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss."""
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(examples))
    hessian_diag = [float(ex.values @ ex.values) + 1 for ex in examples]
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        largest_step = 0.0
        for index in rng.permutation(len(examples)):
            features, values, label = examples[index]
            sign = 2 * label - 1
            gradient = sign * (weights.take(features) @ values + bias) - 1
            if (
                step := min(max(duals[index] - gradient / hessian_diag[index], 0), cost)
                - duals[index]
            ):
                duals[index] += step
                weights[features] += sign * step * values
                bias += sign * step
                largest_step = max(largest_step, abs(step) * hessian_diag[index])
        if largest_step < tolerance:
            break
    return weights, bias


def _class_feature_indices(labelled: pa.RecordBatch) -> np.ndarray:
    text_indices, features = extract_ngram_features(labelled["text"])
    return labelled["label"].to_numpy()[text_indices] * FEATURES + features


def _l2_normalise(values: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return (
        values
        / np.sqrt(np.bincount(text_indices, values * values) + 1e-9)[text_indices]
    )


def _build_examples(
    labelled: pa.RecordBatch, ratios_by_label: np.ndarray
) -> list[Example]:
    text_indices, features = extract_ngram_features(labelled["text"])
    labels = labelled["label"].to_numpy()
    values = _l2_normalise(
        ratios_by_label[labels[text_indices], features], text_indices
    ).astype(np.float32)
    features, offsets = features.astype(np.int32), np.searchsorted(
        text_indices, np.arange(len(labels) + 1)
    )
    return [
        Example(features[start:end], values[start:end], label)
        for (start, end), label in zip(pairwise(offsets), labels.tolist())
    ]


def _out_of_fold_margins(examples: Sequence[Example], cost: float) -> np.ndarray:
    """Return each example's margin under a model fitted on the other folds."""
    margins = np.zeros(len(examples))
    for fold in range(CALIBRATION_FOLDS):
        train_examples = [
            ex for index, ex in enumerate(examples) if index % CALIBRATION_FOLDS != fold
        ]
        weights, bias = dual_coordinate_descent(train_examples, FEATURES, cost)
        held_out = slice(fold, None, CALIBRATION_FOLDS)
        margins[held_out] = [
            weights[ex.features] @ ex.values + bias for ex in examples[held_out]
        ]
    return margins


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the logistic slope and intercept that map margins to log odds, using targets smoothed by class size."""
    class_sizes = np.bincount(labels, minlength=2)
    targets = np.where(
        labels, (class_sizes[1] + 1) / (class_sizes[1] + 2), 1 / (class_sizes[0] + 2)
    )
    inputs = np.column_stack([margins * class_sizes.all(), np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + 1e-3 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, inputs.T @ (scores - targets))
    return coefficients
