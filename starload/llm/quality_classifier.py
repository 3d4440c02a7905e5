"""A positive-unlabelled (PU) quality classifier, trained with trusted documents as positives.

Unlabelled text is positive (high quality) with probability equal to the class prior, and negative otherwise. The
negative risk is therefore the unlabelled risk minus the prior-weighted risk on trusted text. Overfitting drives
this estimate below zero, so training keeps it non-negative, following Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator" (2017). The prior is estimated from the purest score range, following
Garg et al., "Mixture proportion estimation and PU learning" (2021).

The features are language-agnostic: text structure (byte classes, repetition) and hashed words.
"""

import logging
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import (
    byte_view,
    to_binary_array,
    valid_window_mask,
    with_text_columns,
)
from starload.llm.selection import with_membership_flag
from starload.llm.words import Words
from starload.sources.folders import materialize

logger = logging.getLogger(__name__)

# Bytes not listed here, such as lowercase letters and non-ASCII bytes, form one additional class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_COUNT = len(_BYTE_CLASSES) + 1
_FORM_FEATURES = _BYTE_CLASS_COUNT**2 + 2
_WORD_BUCKETS = 128
_FEATURE_COUNT = _FORM_FEATURES + _WORD_BUCKETS

# Smoothing terms added to text length so that very short texts don't produce inflated frequencies.
_PADDING_BYTES, _PADDING_WORDS = 60, 10

_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-5

# Extra decay for weights that could overfit individual texts. Divided by the number of trusted documents.
_CONFIDENCE_PENALTY = 0.2


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `text_features` with its estimated positive class prior. The last weight is the bias."""

    weights: np.ndarray
    prior: float

    def margins(self, features: pa.Array) -> np.ndarray:
        return _unpack_features(features) @ self.weights

    def scores(self, features: pa.Array) -> np.ndarray:
        return _sigmoid(self.margins(features))


def score_quality(
    docs_df: DataFrame,
    trusted_ids_df: DataFrame,
    sample_rows: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1 for how closely its full `text` resembles trusted text.

    `trusted_ids_df` lists the `doc_id`s of known good documents. Weights are fitted on at most `sample_rows` trusted
    and `sample_rows` unlabelled documents, while the class prior is estimated on all documents. Null texts are
    scored as empty strings. If there are no trusted documents, every row scores 0.5. Duplicate rows and rows
    with a null id are preserved. Other columns are ignored, and empty input produces no rows.
    """
    features_df = _featurize(docs_df)
    model = fit_model(
        with_membership_flag(features_df, trusted_ids_df, "trusted"), sample_rows, seed
    )
    return features_df.select(
        "doc_id", _apply_feature_udf(model.scores, "double").alias("score")
    )


def drop_low_quality(
    docs_df: DataFrame,
    trusted_ids_df: DataFrame,
    min_score: float,
    sample_rows: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least `min_score`, with all columns. Texts are not shuffled."""
    model = fit_model(
        with_membership_flag(_featurize(docs_df), trusted_ids_df, "trusted"),
        sample_rows,
        seed,
    )

    def score_batch(texts: pa.Array) -> dict:
        return {"score": model.scores(_pack_features(text_features(texts)))}

    scored_df = with_text_columns(
        docs_df.select(F.struct("*").alias("row"), "text"),
        lambda: score_batch,
        "score double",
    )
    return scored_df.filter(F.col("score") >= min_score).select("row.*")


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute square-root frequencies of byte-class bigrams, adjacent repeats, words in repeated trigrams and hashed words."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(chars.encode())] = class_id
    data, offsets = byte_view(texts)
    class_ids = byte_to_class.take(data)
    bigrams = class_ids[:-1] * _BYTE_CLASS_COUNT + class_ids[1:]
    spans = zip(offsets.tolist(), np.maximum(offsets[1:] - 1, 0).tolist())
    bigram_counts = np.array(
        [
            np.bincount(bigrams[start:end], minlength=_BYTE_CLASS_COUNT**2)
            for start, end in spans
        ]
    )

    words = Words(texts)
    is_adjacent_repeat = (words.ids == np.roll(words.ids, -1)) & valid_window_mask(
        words.offsets, 2
    )
    repeat_counts = np.column_stack(
        [
            words.sum_by_text(is_adjacent_repeat),
            words.sum_by_text(words.in_repeated_window(3)),
        ]
    )
    flat_indices = words.text_of * _WORD_BUCKETS + (
        words.hashes() % np.uint64(_WORD_BUCKETS)
    ).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * _WORD_BUCKETS
    ).reshape(len(texts), -1)
    byte_freqs = bigram_counts / (np.diff(offsets) + _PADDING_BYTES)[:, None]
    word_freqs = (
        np.hstack([repeat_counts, bucket_counts])
        / (words.counts + _PADDING_WORDS)[:, None]
    )
    return np.sqrt(np.hstack([byte_freqs, word_freqs]))


def fit_model(features_df: DataFrame, sample_rows: int, seed: int) -> QualityModel:
    """Fit a model on `doc_id`, `features` and `trusted`. The unlabelled set includes all rows, trusted or not."""
    total_count, trusted_count = features_df.agg(
        F.count("*"), F.count_if("trusted")
    ).first()
    if not trusted_count:
        return QualityModel(np.zeros(_FEATURE_COUNT + 1), prior=0.5)
    positives = _sample_features(
        features_df.filter("trusted"), trusted_count, sample_rows, seed
    )
    unlabelled = _sample_features(features_df, total_count, sample_rows, seed)
    # Estimate the prior on held-out positives, since training positives would rank too high and bias it downward.
    ranking_weights = fit_ranking(positives[::2], unlabelled)
    holdout = positives[min(1, len(positives) - 1) :: 2]
    prior = _estimate_class_prior(
        features_df,
        total_count,
        QualityModel(ranking_weights, prior=0.5),
        holdout @ ranking_weights,
    )
    logger.info(
        "estimated that %.1f%% of %d documents are like the trusted ones",
        100 * prior,
        total_count,
    )
    return QualityModel(
        minimise_risk(positives, unlabelled, prior, ranking_weights), prior
    )


def fit_ranking(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit logistic regression on trusted vs. unlabelled text. The weights rank well but give no decision threshold."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return _weighted_feature_mean(
            unlabelled, _sigmoid(unlabelled @ weights)
        ) - _weighted_feature_mean(positives, _sigmoid(-(positives @ weights)))

    return _run_adam(
        compute_gradient,
        np.zeros(positives.shape[1]),
        _CONFIDENCE_PENALTY / len(positives),
    )


def minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    ranking_weights: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk, starting from the ranking weights with the bias shifted to match the prior."""
    initial_weights = ranking_weights.copy()
    initial_weights[-1] -= np.quantile(unlabelled @ ranking_weights, 1 - prior)
    weight_decay = _WEIGHT_DECAY + np.repeat(
        [0, _CONFIDENCE_PENALTY / len(positives)], [_FORM_FEATURES, _WORD_BUCKETS]
    )
    return _run_adam(
        lambda weights: risk_gradient(weights, positives, unlabelled, prior),
        initial_weights,
        weight_decay,
    )


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the unbiased PU risk under sigmoid loss.

    If the negative-class risk is below zero, return that term's negated gradient instead, so descent increases it.
    """
    positive_scores = _sigmoid(positives @ weights)
    unlabelled_scores = _sigmoid(unlabelled @ weights)
    positive_grad = prior * _weighted_feature_mean(
        positives, positive_scores * (1 - positive_scores)
    )
    negative_grad = (
        _weighted_feature_mean(unlabelled, unlabelled_scores * (1 - unlabelled_scores))
        - positive_grad
    )
    if unlabelled_scores.mean() < prior * positive_scores.mean():
        return -negative_grad
    return negative_grad - positive_grad


def _estimate_class_prior(
    features_df: DataFrame,
    total_count: int,
    ranking_model: QualityModel,
    positive_margins: np.ndarray,
) -> float:
    """Estimate the prior as the fraction of all texts above a margin threshold divided by that of trusted texts.

    This assumes no negatives reach the threshold. Lower thresholds overestimate the prior and higher ones are
    noisier, so the threshold with the lowest upper confidence bound is used.
    """
    thresholds = (
        np.unique(
            np.quantile(positive_margins, np.arange(0, 0.9, 0.01), method="lower")
        )
        - 1e-6
    )
    margin_bin = _apply_feature_udf(
        lambda features: np.searchsorted(
            thresholds, ranking_model.margins(features), "right"
        ),
        "bigint",
    )
    histogram = np.zeros(len(thresholds) + 1)
    for bin_index, count in (
        features_df.select(margin_bin.alias("passed"))
        .groupBy("passed")
        .count()
        .collect()
    ):
        histogram[bin_index] = count
    unlabelled_tail = 1 - np.cumsum(histogram)[:-1] / total_count
    positive_tail = (positive_margins >= thresholds[:, None]).mean(axis=1)
    uncertainty = 1.4 * (len(positive_margins) ** -0.5 + total_count**-0.5)
    best_index = np.argmin((unlabelled_tail + uncertainty) / positive_tail)
    return float(min(1.0, unlabelled_tail[best_index] / positive_tail[best_index]))


def _pack_features(features: np.ndarray) -> pa.Array:
    """Pack each feature vector as float16 into one binary value, which Spark transfers much faster than an array."""
    return to_binary_array(
        features.astype("<f2"), np.arange(len(features) + 1) * 2 * _FEATURE_COUNT
    )


def _unpack_features(features: pa.Array) -> np.ndarray:
    """Unpack features into a matrix and append a column of ones for the bias."""
    return np.column_stack(
        [
            byte_view(features)[0].view("<f2").reshape(-1, _FEATURE_COUNT),
            np.ones(len(features)),
        ]
    )


def _apply_feature_udf(
    batch_fn: Callable[[pa.Array], np.ndarray], return_type: str
) -> Column:
    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(batch_fn(features)) for features in batches)

    return apply("features")


def _featurize(docs_df: DataFrame) -> DataFrame:
    def extract_features(texts: pa.Array) -> dict:
        return {"features": _pack_features(text_features(texts))}

    features_df = with_text_columns(
        docs_df.select("doc_id", "text"), lambda: extract_features, "features binary"
    )
    return materialize(features_df.drop("text"))


def _sample_features(
    features_df: DataFrame, row_count: int, max_rows: int, seed: int
) -> np.ndarray:
    """Return the feature matrix for a hash-based sample of at most `max_rows` rows."""
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "features"), F.lit(row_count)
    )
    for candidates_df in (features_df.filter(hash_bucket < max_rows), features_df):
        # The filtered sample is empty only if all rows are duplicates of a few, since duplicates share a bucket.
        features = (
            candidates_df.orderBy(hash_bucket, "features")
            .limit(max_rows)
            .select("features")
            .toArrow()["features"]
        )
        if len(features):
            break
    return _unpack_features(features.combine_chunks())


def _run_adam(
    gradient_fn: Callable, weights: np.ndarray, weight_decay: float | np.ndarray
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay and an L2 penalty on all weights except the bias."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + np.append(weight_decay * weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights


def _weighted_feature_mean(
    features: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    return sample_weights @ features / len(features)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
