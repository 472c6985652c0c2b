"""Toxicity scores from a linear model on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012), with a logistic loss so that scores are probabilities. Features are
sublinear term frequencies of hashed n-grams, taken from the lowercased words of the whole text.
N-grams are extracted only once per distinct word in each chunk of texts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from stormkin.llm.frames import (
    Batches,
    sum_corpus_counts,
    map_text_chunks,
    sanitize_text,
    with_text_columns,
)
from stormkin.llm.ragged import Ragged, lengths_to_offsets
from stormkin.llm.words import (
    Words,
    is_in_char_range,
    to_lowercase_code_points,
    iter_text_chunks,
    hash_char_ngrams,
)
from stormkin.scratch import batch_scratch, materialize_with_metrics

NGRAM_SIZES = range(4, 11)
MAX_EXAMPLES = 20_000
FEATURES = 4096

_BUCKET_BITS = 21
_BUCKETS = 2**_BUCKET_BITS
_FEATURE_DTYPE = np.dtype([("place", "<i4"), ("value", "<f4")])
# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
_SMOOTHING = 8
_MAX_ITERATIONS = 2000
# Pseudocounts (clean, toxic) for a prior of 10% toxic texts.
_CLASS_PRIOR_COUNTS = (9, 1)


def _words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Split on ASCII whitespace and punctuation; return the distinct words and each text's word codes."""
    characters = to_lowercase_code_points(texts)
    code_points = characters.values
    in_word = (
        (code_points > 127)
        | is_in_char_range(code_points, "a", "z")
        | is_in_char_range(code_points, "0", "9")
    )
    return Words.of_kinds(characters, in_word).distinct()


def _count_ngrams(counts: np.ndarray, batches: Batches) -> None:
    """Accumulate per-class n-gram counts in place, counting each word once per text that contains it."""
    for chunk in iter_text_chunks(batches):
        for label, label_counts in enumerate(counts.reshape(2, -1)):
            unique_words, codes = _words(
                chunk["text"].filter(pc.equal(chunk["label"], label))
            )
            doc_freqs = np.bincount(codes.as_sets().values)
            for ngrams in hash_char_ngrams(unique_words, NGRAM_SIZES, _BUCKET_BITS):
                np.add.at(
                    label_counts, ngrams.values, np.repeat(doc_freqs, ngrams.lengths)
                )


def _extract_features(texts: pa.Array, buckets: np.ndarray) -> Ragged:
    """Return each text's sparse features: ``place`` indexes ``buckets`` and ``value`` is 1 + log(count)."""
    bucket_to_feature = np.full(
        _BUCKETS, len(buckets), dtype=np.min_scalar_type(len(buckets))
    )
    bucket_to_feature[buckets] = np.arange(len(buckets))
    unique_words, codes = _words(texts)
    matches = []
    for ngrams in hash_char_ngrams(unique_words, NGRAM_SIZES, _BUCKET_BITS):
        feature_ids = bucket_to_feature.take(ngrams.values)
        match_indices = np.flatnonzero(feature_ids < len(buckets))
        matches.append(
            (
                np.searchsorted(ngrams.offsets, match_indices, "right") - 1,
                feature_ids[match_indices],
            )
        )
    word_ids, feature_ids = map(np.concatenate, zip(*matches))
    word_features = Ragged(
        feature_ids[np.argsort(word_ids)],
        lengths_to_offsets(np.bincount(word_ids, minlength=len(unique_words))),
    )
    ordered_features = word_features.take(codes.values)
    text_features, counts = Ragged(
        ordered_features.values, ordered_features.offsets[codes.offsets]
    ).tallied()
    features = np.empty(len(counts), _FEATURE_DTYPE)
    features["place"], features["value"] = text_features.values, 1 + np.log(counts)
    return text_features.holding(features)


def _select_significant_buckets(
    counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that differ most significantly between classes (G-test) and their log-count ratios."""
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    totals = np.maximum(counts.sum(axis=1), 1)
    pooled_freqs = counts.sum(axis=0)[nonempty_buckets] / totals.sum()
    observed = counts[:, nonempty_buckets]
    expected = np.outer(totals, pooled_freqs)
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    significant = np.flatnonzero(g_statistic > _SIGNIFICANCE_THRESHOLD)
    buckets = nonempty_buckets[
        significant[np.argsort(-g_statistic[significant], kind="stable")[:max_features]]
    ]
    # Smooth both relative frequencies equally so rare n-grams are not biased toward the minority class.
    clean, toxic = counts[:, buckets] / totals[:, None] + _SMOOTHING / totals.sum()
    return buckets, np.log(toxic / clean)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a smooth, strictly convex function with L-BFGS. ``objective`` returns its value and gradient."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step -= alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if value - trial[0] <= 1e-6 * max(value, 1):
            return x + step
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    raise ArithmeticError(
        f"the classifier has not converged in {_MAX_ITERATIONS} steps; raise its penalty"
    )


def _fit_logistic(
    examples: Ragged,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    ratios: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression; return the weights, scaled by ``ratios``, and the bias."""
    rows = examples.owners().astype(np.intp)
    columns = examples.values["place"].astype(np.intp)
    values = examples.values["value"] * ratios[columns]
    # Preconditioning each coefficient by its curvature avoids most of the iterations.
    sum_squares = np.bincount(
        columns, sample_weights[rows] * np.square(values), len(ratios)
    )
    scales = 1 / np.sqrt(penalty + 0.01 * np.append(sum_squares, sample_weights.sum()))

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = (x * scales)[:-1]
        bias = x[-1] * scales[-1]
        margins = np.bincount(rows, coefficients[columns] * values, len(labels)) + bias
        errors = sample_weights * (_sigmoid(margins) - labels)
        loss = sample_weights @ (np.logaddexp(0, margins) - labels * margins)
        gradient = (
            np.bincount(columns, errors[rows] * values, len(ratios))
            + penalty * coefficients
        )
        return (
            loss + penalty / 2 * (coefficients @ coefficients),
            np.append(gradient, errors.sum()) * scales,
        )

    fitted_params = _minimise(objective, np.zeros(len(scales))) * scales
    return fitted_params[:-1] * ratios, float(fitted_params[-1])


def _sample_training_examples(
    labelled: DataFrame,
    class_counts: np.ndarray,
    buckets: np.ndarray,
    max_examples: int,
) -> pa.Table:
    """Sample up to ``max_examples`` distinct texts by hash, about half per class, and return their features."""
    sample_rates = np.minimum(1, max_examples / 2 / class_counts).tolist()
    sample_key = (xxhash64("text") / 2.0**64 + 0.5) / lit(sample_rates)[col("label")]

    def featurize(chunk: pa.RecordBatch) -> pa.RecordBatch:
        features = _extract_features(chunk["text"], buckets).to_binary()
        return chunk.select(["draw", "label"]).append_column("features", features)

    sampled = labelled.withColumn("draw", sample_key).filter("draw <= 1")
    examples = map_text_chunks(
        sampled, featurize, "draw double, label int, features binary"
    )
    return examples.distinct().orderBy("draw", "label").limit(max_examples).toArrow()


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model on hashed n-gram ``buckets``. A text's margin is ``features @ weights + bias``."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = _extract_features(texts, self.buckets)
        terms = self.weights[features.values["place"]] * features.values["value"]
        return _sigmoid(np.bincount(features.owners(), terms, len(texts)) + self.bias)


def fit_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    max_features: int = FEATURES,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train on texts labelled 1 (toxic) or 0; rows with a null or any other label are ignored.

    All labelled rows are used to compute the log-count ratios and to select up to ``max_features`` of the
    most discriminative n-grams. The linear weights are fitted on a sample of at most ``max_examples``
    distinct texts, reweighted to the true class proportions, with an L2 ``penalty``. If either class is
    missing, including for empty input, the model predicts the smoothed toxic rate for every text.
    """
    label = col(label_col).try_cast("double")
    columns = (sanitize_text(text_col).alias("text"), label.cast("int").alias("label"))
    rows = labelled.filter(label.isin(0, 1)).select(*columns)
    with batch_scratch(rows.sparkSession):
        rows, metrics = materialize_with_metrics(
            rows, clean=expr("count_if(label = 0)"), toxic=expr("count_if(label = 1)")
        )
        class_counts = np.array([metrics["clean"], metrics["toxic"]])
        if not class_counts.all():
            clean, toxic = class_counts + _CLASS_PRIOR_COUNTS
            return ToxicityModel(
                np.empty(0, int), np.empty(0), float(np.log(toxic / clean))
            )
        ngram_counts = sum_corpus_counts(rows, _count_ngrams, 2 * _BUCKETS).reshape(
            2, -1
        )
        buckets, ratios = _select_significant_buckets(ngram_counts, max_features)
        examples = _sample_training_examples(rows, class_counts, buckets, max_examples)
    labels = examples["label"].to_numpy()
    sample_weights = (
        (class_counts / class_counts.sum())[labels]
        * len(labels)
        / np.bincount(labels)[labels]
    )
    features = Ragged.from_binary(examples["features"], _FEATURE_DTYPE)
    return ToxicityModel(
        buckets, *_fit_logistic(features, labels, sample_weights, ratios, penalty)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) without a shuffle.

    Texts are never truncated, and a null or empty text is scored on the bias alone. All rows are
    kept, including duplicates, and existing ``score`` and ``predicted`` columns are overwritten.
    """

    def score_texts(texts: pa.Array) -> pa.RecordBatch:
        scores = model.probabilities(texts)
        return pa.record_batch(
            {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}
        )

    return with_text_columns(docs, text_col, score_texts, "score double, predicted int")
