"""Classify text quality using regularized quadratic discriminant analysis on document statistics.

See Friedman, "Regularized Discriminant Analysis", 1989. Each class is a Gaussian over the transformed statistics.
Good text clusters tightly while junk deviates in many directions, so a linear decision boundary can't separate them.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.llm.examples import (
    MAX_EXAMPLES,
    fit_logistic,
    sample_labelled_examples,
    sigmoid,
)
from tillroll.llm.texts import (
    Words,
    is_ascii_letter,
    is_digit,
    is_not_space,
    to_list_array,
    owners,
    sum_segments,
    mix_hashes,
    sorted_unique,
    get_bytes_and_offsets,
    apply_text_udf,
)
from tillroll.sources import scratch

STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "words_per_sentence",
    "capitals",
    "digits",
    "symbols",
    "short_words",
    "commonest_word",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
)

# Search grids for shrinking each class covariance towards the pooled covariance, and then towards a spherical one.
_POOLING_GRID = (0.0, 0.1, 0.3, 0.6)
_SHRINKAGE_GRID = (0.01, 0.1, 0.3)
_NUM_FOLDS = 5
# Keeps ratios away from 0 and 1, so that a single phone number or stray symbol doesn't cause a large jump in the logit.
_LOGIT_SMOOTHING = 0.03


@dataclass(frozen=True)
class Gaussian:
    """A multivariate Gaussian. Stores its covariance's inverse Cholesky factor, so scoring is one matrix product."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Create a Gaussian from a mean and a positive definite covariance matrix."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-density up to a constant: -(squared Mahalanobis distance + log-determinant) / 2."""
        whitened = (features - self.mean) @ self.whitener.T
        return np.log(np.diag(self.whitener)).sum() - (whitened**2).sum(axis=1) / 2


@dataclass(frozen=True)
class Discriminant:
    """The class-conditional densities of junk and good text."""

    junk: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, pooling: float, sphering: float
    ) -> "Discriminant":
        """Estimate both densities. If either class has no examples, the densities are identical and uninformative."""
        class_samples = [features[labels == label] for label in (0, 1)]
        num_features = features.shape[1]
        if not all(map(len, class_samples)):
            return cls(*[Gaussian.of(np.zeros(num_features), np.eye(num_features))] * 2)
        scatter_matrices = [
            len(samples) * np.cov(samples.T, bias=True) for samples in class_samples
        ]
        # The shrinkage target is spherical after scaling each feature by its standard deviation over all examples.
        pooled_covariance = sum(scatter_matrices) / len(features)
        variances = features.var(axis=0) + 1e-2
        densities = []
        for samples, scatter in zip(class_samples, scatter_matrices):
            covariance = (1 - pooling) * scatter / len(
                samples
            ) + pooling * pooled_covariance
            shrinkage_target = np.diag(variances) * (
                (np.diag(covariance) / variances).mean() + 1 / len(samples)
            )
            densities.append(
                Gaussian.of(
                    samples.mean(axis=0),
                    (1 - sphering) * covariance + sphering * shrinkage_target,
                )
            )
        return cls(*densities)

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio, damped by arcsinh as real data has much heavier tails than a Gaussian."""
        return np.arcsinh(
            self.good.log_density(features) - self.junk.log_density(features)
        )


@dataclass(frozen=True)
class QualityModel:
    """A discriminant and the linear calibration that converts its output to log-odds."""

    discriminant: Discriminant
    intercept: float
    slope: float

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that the ``text`` column is of good quality."""
        return apply_text_udf(spark, "double", self._score)

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                self.intercept
                + self.slope
                * self.discriminant.evidence(compute_text_statistics(texts))
            )
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a quality model on up to ``max_examples`` documents that have a ``label`` in ``labels`` (1 means good).

    Shrinkage and calibration are selected by cross-validation, with ties going to the least shrinkage.
    If either class has no examples, all documents get the same score. With no examples at all, that score is 0.5.
    """
    with scratch.scope():
        statistics = apply_text_udf(
            docs.sparkSession, "array<double>", _compute_statistics_array
        )
        examples = sample_labelled_examples(docs, labels, max_examples)
        table = (
            examples.select("draw", "label", statistics.alias("point"))
            .toArrow()
            .sort_by("draw")
        )
    features = pc.list_flatten(table["point"]).to_numpy().reshape(-1, len(STATISTICS))
    targets = table["label"].to_numpy()
    folds = table["draw"].to_numpy() % _NUM_FOLDS

    trials = []
    for shrinkage in product(_POOLING_GRID, _SHRINKAGE_GRID):
        cv_scores = np.zeros(len(targets))
        for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
            cv_scores[held_out] = Discriminant.fit(
                features[~held_out], targets[~held_out], *shrinkage
            ).evidence(features[held_out])
        intercept, slope = fit_logistic(cv_scores, targets, prior=(0.0, 1.0))
        loss = np.logaddexp(
            0, (1 - 2 * targets) * (intercept + slope * cv_scores)
        ).sum()
        trials.append((loss, shrinkage, intercept, slope))
    _, shrinkage, intercept, slope = min(trials)
    return QualityModel(
        Discriminant.fit(features, targets, *shrinkage), intercept, slope
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` from 0 to 1. Empty and null texts are scored as having no words."""
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text: log-scaled sizes and logit-scaled ratios, all finite."""
    data, offsets = get_bytes_and_offsets(texts)
    words = Words.of(pc.ascii_lower(texts))
    word_count = np.diff(words.bounds)
    text_indices = owners(words.bounds)

    def count_chars(characters: str) -> np.ndarray:
        return sum_segments(
            np.logical_or.reduce([data == ord(character) for character in characters]),
            offsets,
        )

    non_whitespace = sum_segments(is_not_space(data), offsets)
    digits = sum_segments(is_digit(data), offsets)
    letters = sum_segments(is_ascii_letter(data) | (data >= 0x80), offsets)
    capitals = sum_segments((data >= ord("A")) & (data <= ord("Z")), offsets)
    sentences = sum_segments(np.isin(data[words.ends - 1], list(b".?!")), words.bounds)

    text_word_keys = np.sort(text_indices << 32 | words.codes)
    run_starts = np.flatnonzero(np.diff(text_word_keys, prepend=-1))
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_word_repeats,
        text_word_keys[run_starts] >> 32,
        np.diff(run_starts, append=len(text_word_keys)) - 1,
    )
    distinct_words = np.bincount(text_word_keys[run_starts] >> 32, minlength=len(texts))
    consecutive_repeats = sum_segments(
        np.diff(text_indices << 32 | words.codes, prepend=-1) == 0, words.bounds
    )

    return np.column_stack(
        [
            np.log1p(np.log1p(word_count)),
            np.log((non_whitespace + 25) / (word_count + 5)),
            np.log((word_count + 30) / (count_chars("\n") + 2)),
            np.log((word_count + 20) / (sentences + 2)),
            _logit(capitals, letters + 25),
            _logit(digits, non_whitespace + 25),
            _logit(
                non_whitespace - letters - digits - count_chars(".,'"),
                non_whitespace + 25,
            ),
            _logit(
                sum_segments(words.ends - words.starts <= 3, words.bounds) + 2,
                word_count + 5,
            ),
            _logit(max_word_repeats, word_count + 5),
            _logit(word_count - distinct_words, word_count + 5),
            _logit(consecutive_repeats, word_count + 5),
            _logit(
                _count_repeated_trigrams(words.codes, text_indices, len(texts)),
                word_count + 5,
            ),
        ]
    )


def _count_repeated_trigrams(
    codes: np.ndarray, text_indices: np.ndarray, texts: int
) -> np.ndarray:
    """Count the word trigrams in each text that already occurred earlier in the same text."""
    codes = codes.astype(np.uint64)
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigram_hashes = mix_hashes(
        mix_hashes(mix_hashes(codes[:-2]) ^ codes[1:-1]) ^ codes[2:]
    )[in_same_text]
    text_mask = np.uint64(2 ** texts.bit_length() - 1)
    distinct = (
        sorted_unique(
            trigram_hashes & ~text_mask
            | text_indices[2:][in_same_text].astype(np.uint64)
        )
        & text_mask
    )
    return np.bincount(text_indices[2:][in_same_text], minlength=texts) - np.bincount(
        distinct.astype(int), minlength=texts
    )


def _logit(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.log(
        (count / total + _LOGIT_SMOOTHING) / (1 - count / total + _LOGIT_SMOOTHING)
    )


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    return to_list_array(
        compute_text_statistics(texts).ravel(),
        len(STATISTICS) * np.arange(len(texts) + 1),
    )
