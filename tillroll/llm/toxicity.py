"""A toxicity classifier trained on positive (confirmed toxic) and unlabelled texts, with no labelled negatives.

A known fraction of the unlabelled text, the class prior, is toxic. The loss on clean text is therefore the loss on
unlabelled text minus the prior times the loss on toxic text. Overfitting the few positives drives this estimate
below zero, so non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017) then switches to gradient ascent.

The model is logistic. Its features are the words, stems and bigrams that are significantly more frequent in the
positives than in the corpus, with Spark counting both in full. Term weights are non-negative, so benign words cannot
offset toxic ones.

Counts, samples and the prior are all computed over distinct texts, so duplicates do not affect the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillroll.llm.arrays import lengths_to_offsets, splitmix64, run_start_mask
from tillroll.llm.training import (
    bounded_sample,
    count_feature_indices,
    deduplicate_texts,
    sigmoid,
)
from tillroll.llm.words import PUNCTUATION_REMOVED, Words
from tillroll.sources.scratch import Workspace

STEM_BYTES = (4, 5, 6, 7, 8)
SAMPLE_BYTES = 8 << 20
UNLABELLED_PER_TOXIC = 4
MIN_TERM_EXAMPLES = 2
MIN_EVIDENCE = 10.83
"""Minimum likelihood-ratio statistic for selecting a term, corresponding to a significance level of 0.001."""

TRAINING_STEPS = 600
LEARNING_RATE = 0.1


class TermMatrix(NamedTuple):
    """A sparse COO matrix with one row per text and two columns per term: log count and length-normalised frequency."""

    n_texts: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the logit for each text. The last weight is the bias."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.n_texts)
            + weights[-1]
        )

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss with every text labelled negative) and its gradient."""
        scores = sigmoid(self.margins(weights))
        margin_gradients = scores * (1 - scores) / self.n_texts
        weight_gradients = np.bincount(
            self.columns, self.values * margin_gradients[self.rows], len(weights) - 1
        )
        return scores.mean(), np.append(weight_gradients, margin_gradients.sum())


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _build_term_matrix([texts], self.vocabulary).margins(self.weights)
        )


def fit_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    penalty: float = 0.03,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on the ``text`` of both DataFrames. ``prior`` is the toxic fraction of distinct unlabelled texts.

    Training samples at most ``sample_bytes`` of toxic text and ``UNLABELLED_PER_TOXIC`` times as much unlabelled text.
    ``penalty`` is the L2 regularisation strength: the cost of half a squared weight, in misclassified positives.
    Use ``score_texts`` to apply the model.

    Null text is treated as empty, duplicates count once, and other columns are ignored. If either DataFrame is
    empty, the model always predicts the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    positives, corpus = (
        df.selectExpr("coalesce(text, '') AS text") for df in (toxic, unlabelled)
    )
    positive_sample = [
        batch["text"] for batch in bounded_sample(positives, sample_bytes)
    ]
    unlabelled_sample = [
        batch["text"]
        for batch in bounded_sample(corpus, UNLABELLED_PER_TOXIC * sample_bytes)
    ]
    if not positive_sample or not unlabelled_sample:
        return ToxicityModel(
            np.zeros(0, np.uint64), np.array([np.log(prior / (1 - prior))])
        )
    vocabulary = _select_vocabulary(
        _extract_candidate_terms(positive_sample), positives, corpus, prior
    )
    weights = minimise_risk(
        _build_term_matrix(positive_sample, vocabulary),
        _build_term_matrix(unlabelled_sample, vocabulary),
        2 * len(vocabulary) + 1,
        prior,
        penalty,
    )
    return ToxicityModel(vocabulary, weights)


def estimate_toxic_prior(labelled: DataFrame) -> float:
    """Return the smoothed fraction of distinct texts that have ``label`` 1 in at least one row."""
    distinct_texts = labelled.groupBy(expr("sha2(coalesce(text, ''), 256)")).agg(
        F.max("label").alias("label")
    )
    return distinct_texts.selectExpr(
        "(count_if(label = 1) + 0.1D) / (count(*) + 1)"
    ).first()[0]


def minimise_risk(
    positives: TermMatrix,
    unlabelled: TermMatrix,
    n_weights: int,
    prior: float,
    penalty: float,
) -> np.ndarray:
    """Minimise the nnPU risk under the sigmoid loss with Adam-style updates, clipping term weights at zero."""
    weights = np.append(np.zeros(n_weights - 1), np.log(prior / (1 - prior)))
    weight_decay = np.append(
        np.full(n_weights - 1, penalty * prior / positives.n_texts), 0
    )
    first_moment = np.zeros(n_weights)
    second_moment = np.zeros(n_weights)
    for step in range(1, TRAINING_STEPS + 1):
        positive_score, positive_grad = positives.mean_score(weights)
        unlabelled_score, unlabelled_grad = unlabelled.mean_score(weights)
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        grad = weight_decay * weights + (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += (grad**2 - second_moment) / step
        weights -= LEARNING_RATE * first_moment / (np.sqrt(second_moment) + 1e-12)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence, and the word count of each text."""
    words = Words(pc.utf8_lower(texts), PUNCTUATION_REMOVED)
    bigram_starts = words.windows(2)
    text_indices = [words.owners, words.owners[bigram_starts]]
    hashes = [words.hashes, words.run_hashes(bigram_starts, 2)]
    for stem_bytes in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths > stem_bytes)
        text_indices.append(words.owners[word_indices])
        hashes.append(splitmix64(words.heads[word_indices] << 64 - 8 * stem_bytes))
    return np.concatenate(text_indices), np.concatenate(hashes), words.counts


def _count_vocabulary_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, term index, term count and text word count for each vocabulary term in each text."""
    text_indices, hashes, n_words = _extract_terms(texts)
    term_indices = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    keys, counts = np.unique(
        (text_indices << 32 | term_indices)[term_indices >= 0], return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts, n_words[keys >> 32]


def _build_term_matrix(
    batches: Sequence[pa.Array], vocabulary: np.ndarray
) -> TermMatrix:
    row_offsets = lengths_to_offsets(np.array(list(map(len, batches))))
    batch_stats = [_count_vocabulary_terms(texts, vocabulary) for texts in batches]
    rows = np.concatenate(
        [offset + stats[0] for offset, stats in zip(row_offsets, batch_stats)]
    )
    _, term_indices, counts, n_words = map(np.concatenate, zip(*batch_stats))
    values = np.concatenate(
        [np.log2(1 + counts), np.log2(1 + 50 * counts / (n_words + 50))]
    )
    return TermMatrix(
        int(row_offsets[-1]),
        np.tile(rows, 2),
        np.concatenate([term_indices, term_indices + len(vocabulary)]),
        values,
    )


def _extract_candidate_terms(positive_sample: Sequence[pa.Array]) -> np.ndarray:
    """Return the distinct terms in the positive sample. No other term has a positive example to train on."""
    hashes = np.concatenate([_extract_terms(texts)[1] for texts in positive_sample])
    hashes.sort()
    return hashes[run_start_mask(hashes)]


def _select_vocabulary(
    candidates: np.ndarray, positives: DataFrame, corpus: DataFrame, prior: float
) -> np.ndarray:
    """Select frequent, discriminative candidates by document frequency in all positives and the full corpus."""
    positive_counts, n_positives = _count_document_frequencies(positives, candidates)
    is_frequent = positive_counts >= MIN_TERM_EXAMPLES
    corpus_counts, n_texts = _count_document_frequencies(
        corpus, candidates[is_frequent]
    )
    return candidates[is_frequent][
        _select_discriminative_terms(
            positive_counts[is_frequent],
            n_positives,
            (corpus_counts + 1) / (n_texts + 2),
            prior,
        )
    ]


def _count_document_frequencies(
    df: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each term's document frequency over distinct texts, and the number of distinct texts."""
    broadcast_terms = df.sparkSession.sparkContext.broadcast(terms)

    def extract_indices(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(
            _count_vocabulary_terms(batch["text"], broadcast_terms.value)[1],
            np.full(batch.num_rows, len(broadcast_terms.value)),
        )

    with Workspace(df.sparkSession) as workspace:
        counts = count_feature_indices(
            deduplicate_texts(df, workspace), extract_indices, len(terms) + 1
        )
    broadcast_terms.unpersist()
    return counts[:-1], int(counts[-1])


def _select_discriminative_terms(
    positive_counts: np.ndarray,
    n_positives: int,
    corpus_rates: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the indices of terms significantly overrepresented in the positives and with high estimated precision."""
    expected = n_positives * corpus_rates
    g_statistic = 2 * (
        positive_counts * np.log(positive_counts / expected)
        - positive_counts
        + expected
    )
    precision = prior * positive_counts / expected
    return np.flatnonzero((g_statistic >= MIN_EVIDENCE) & (precision >= np.sqrt(prior)))
