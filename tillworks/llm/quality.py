"""Prose vs. junk classification with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed document features, with its own covariance.
This suits the task because prose forms a tight cluster, while junk varies in many directions. The
features use no word lists, so one model works for any language with space-delimited words.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    matrix_to_list_array,
    reduce_rows,
    row_indices,
    unique_counts,
)
from tillworks.llm.labels import get_valid_labels
from tillworks.llm.logistic import sigmoid
from tillworks.llm.runtime import map_slices, apply_text_udf
from tillworks.llm.words import WHITESPACE_TABLE, Words, concat_texts

# Weights for shrinking each class covariance towards the pooled one, then towards a spherical one.
POOLING = 0.25
SHRINKAGE = 0.02
MIN_QUALITY_SCORE = 0.3

FEATURE_NAMES = (
    "words",
    "word_length",
    "short_words",
    "letterless_words",
    "echoed_words",
    "commonest_word",
    "repeated_phrases",
    "capitals",
    "symbols",
    "exclamations",
)

# Byte classes. Unlisted bytes, including all non-ASCII bytes, count as lowercase letters.
_SMALL, _CAPITAL, _DIGIT, _NEUTRAL, _EXCLAMATION, _SYMBOL = range(6)
_CHARS_BY_CLASS = {
    _CAPITAL: string.ascii_uppercase,
    _DIGIT: string.digits,
    _NEUTRAL: string.whitespace + ".,;:'\"()-",
    _EXCLAMATION: "!?",
    _SYMBOL: "#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_CLASSES = bytes(
    next(
        (
            byte_class
            for byte_class, chars in _CHARS_BY_CLASS.items()
            if chr(byte) in chars
        ),
        _SMALL,
    )
    for byte in range(256)
)
# Pseudo-counts of typical words, added to every text so that short texts are not outliers.
_PRIOR_WORDS = 20
_PRIOR_SHORT_WORDS = 8
_PRIOR_BYTES = 100
# Fraction of the overall variance added to each variance, so a single-example class can be fitted.
_RIDGE = 1e-3
_HASH_BITS = 44


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` per text: logs of sizes and square roots of ratios."""
    words = Words.of(texts, WHITESPACE_TABLE)
    byte_classes = np.frombuffer(
        concat_texts(texts)[0].translate(_BYTE_CLASSES), np.uint8
    )
    n_words = words.counts + _PRIOR_WORDS
    n_bytes = reduce_rows(np.add, words.lengths, words.bounds) + _PRIOR_BYTES

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, mask, words.bounds) / n_words

    def byte_ratio(byte_class: int) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(byte_classes == byte_class), words.text_bounds
                )
            )
            / n_bytes
        )

    word_keys = _prefix_with_text_index(words.hashes(), words.bounds)
    word_repeats, word_offsets = _count_repeats(word_keys, len(texts))
    phrase_repeats, phrase_offsets = _count_repeats(
        _prefix_with_text_index(*words.shingles(3)), len(texts)
    )
    ratios = [
        word_ratio(words.lengths <= 3) + _PRIOR_SHORT_WORDS / n_words,
        word_ratio(np.minimum.reduceat(byte_classes, words.starts) > _DIGIT),
        word_ratio(np.diff(word_keys, prepend=np.uint64(0)) == 0),
        reduce_rows(np.maximum, word_repeats, word_offsets) / n_words,
        reduce_rows(np.add, phrase_repeats, phrase_offsets) / n_words,
        *map(byte_ratio, (_CAPITAL, _SYMBOL, _EXCLAMATION)),
    ]
    return np.column_stack(
        [np.log(n_words), np.log(n_bytes / n_words), *np.sqrt(ratios)]
    )


@dataclass(frozen=True)
class ClassMoments:
    """The count, mean and covariance of one class's examples."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Gaussian:
    """A class density. ``whitener`` is the covariance's precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, count: int, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(count) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The junk and prose class densities, or only a ``prior`` if a class had no examples."""

    prior: float
    classes: Sequence[Gaussian] = ()

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if not self.classes:
            return np.full(len(texts), self.prior)
        features = extract_features(texts)
        junk_score, prose_score = (
            gaussian.log_density(features) for gaussian in self.classes
        )
        has_words = features[:, 0] > np.log(_PRIOR_WORDS + 0.5)
        return np.where(has_words, sigmoid(prose_score - junk_score), 0.0)

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is prose, or 0 if it is null or has no words."""
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double", text
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit a model on all documents whose ``quality`` in ``labels`` is 0 or 1.

    Moments are aggregated in Spark, so there is no limit on training set size. Documents are not
    deduplicated. If either class has no examples, every text scores the smoothed positive rate,
    which is 0.5 for an empty training set.
    """

    def featurise(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = matrix_to_list_array(extract_features(batch["text"]))
        return pa.record_batch({"doc_id": batch["doc_id"], "x": features})

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    doc_features = map_slices(texts, featurise, "doc_id long, x array<double>")
    moments = dict(
        _class_moments(doc_features.join(get_valid_labels(labels, "quality"), "doc_id"))
    )
    counts = [moments[label].count if label in moments else 0 for label in (0, 1)]
    prior = (counts[1] + 1) / (sum(counts) + 2)
    if not all(counts):
        return QualityModel(prior)
    return QualityModel(
        prior, regularise_covariances([moments[0], moments[1]], pooling, shrinkage)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, unchanged.

    A model fitted without examples of both classes cannot classify texts, so all rows are kept.
    """
    return (
        docs.filter(model.score(F.col("text")) >= min_score) if model.classes else docs
    )


def regularise_covariances(
    classes: Sequence[ClassMoments], pooling: float, shrinkage: float
) -> list[Gaussian]:
    """Shrink the covariances, scaling the spherical target by each feature's overall variance."""
    counts = [moments.count for moments in classes]
    pooled = np.average(
        [moments.covariance for moments in classes], axis=0, weights=counts
    )
    means = np.array([moments.mean for moments in classes])
    overall_var = np.maximum(
        (pooled + np.cov(means.T, fweights=counts, ddof=0)).diagonal(), 1e-6
    )
    densities = []
    for moments in classes:
        covariance = (1 - pooling) * moments.covariance + pooling * pooled
        scale = shrinkage * np.mean(covariance.diagonal() / overall_var) + _RIDGE
        shrunk = (1 - shrinkage) * covariance + np.diag(scale * overall_var)
        densities.append(Gaussian.of(moments.count, moments.mean, shrunk))
    return densities


def _class_moments(examples: DataFrame) -> Iterator[tuple[int, ClassMoments]]:
    """Yield each label's moments, using a single aggregation grouped by label and feature."""
    covariances = [
        F.covar_pop("value", F.col("x")[i]) for i in range(len(FEATURE_NAMES))
    ]
    rows = (
        examples.select("label", "x", F.posexplode("x").alias("place", "value"))
        .groupBy("label", "place")
        .agg(F.count("*"), F.avg("value"), F.array(*covariances))
        .collect()
    )
    for label in {row.label for row in rows}:
        _, _, counts, means, covariance = zip(
            *sorted(row for row in rows if row.label == label)
        )
        yield label, ClassMoments(counts[0], np.array(means), np.array(covariance))


def _prefix_with_text_index(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack the text index into the high bits of each hash, so one sort handles all texts."""
    return (
        row_indices(offsets).view(np.uint64) << _HASH_BITS | hashes >> 64 - _HASH_BITS
    )


def _count_repeats(keys: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key's duplicate count within its text, and the per-text offsets."""
    distinct, counts = unique_counts(keys)
    return counts - 1, np.searchsorted(
        distinct >> _HASH_BITS, np.arange(n_texts + 1, dtype="u8")
    )
