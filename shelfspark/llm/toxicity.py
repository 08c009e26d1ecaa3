"""Convolutional toxicity classifier with per-language threshold calibration.

A word's vector is the sum of hashed embeddings for the word itself and for two of its prefixes,
so inflected forms share parameters. Filters of several widths are convolved over the whole text,
followed by global max pooling and a logistic output layer. Output weights are non-negative, so an
insult counts as much in a long text as in a short one, and benign padding cannot hide it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.draws import DEFAULT_SEED
from shelfspark.llm.arrays import HashIndex, apply_text_udf, sigmoid
from shelfspark.llm.columns import join_lookup, null_safe_key
from shelfspark.llm.labelled import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    draw_sample,
    deduplicate_labels,
)
from shelfspark.llm.tokens import word_and_stem_hashes
from shelfspark.operators.joins import broadcast_if_small
from shelfspark.scratch import materialize_counted

DEFAULT_THRESHOLD = 0.3

# Large enough that hash collisions between benign and toxic words are rare.
_BUCKET_BITS = 30
_MIN_TEXTS_PER_BUCKET = 3
# The last embedding row is the zero vector, used for padding and out-of-vocabulary buckets.
_BLANK_BUCKET = -1
_WORDS_PER_BATCH = 8192
_LEARNING_RATE = 0.03
# Embeddings rarely get a gradient through max pooling, so they use a higher rate than filters.
_EMBEDDING_LR_MULTIPLIER = 3
_WORD_DROPOUT = 0.15
# The z-score a word's toxic rate must exceed for the word to be initialized as a toxic feature.
_CONFIDENCE_SCALE = 3
_MIN_STEPS = 1000
_THRESHOLD_STEPS = 100


@dataclass
class ToxicityModel:
    # Index of the hash buckets that have an embedding.
    buckets: HashIndex
    embeddings: np.ndarray
    # One row per filter, sized to the widest window. ``taps`` masks entries past a filter's width.
    filters: np.ndarray
    taps: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def untrained(
        cls,
        buckets: np.ndarray,
        dimensions: int,
        widths: np.ndarray,
        rng: np.random.Generator,
    ) -> ToxicityModel:
        fan_in = widths[:, None] * dimensions
        taps = (np.arange(fan_in.max()) < fan_in).astype(np.float32)
        filters = (rng.normal(0, 0.3, taps.shape) * taps / np.sqrt(fan_in)).astype(
            np.float32
        )
        embeddings = np.zeros((len(buckets) + 1, dimensions), np.float32)
        biases, weights = np.zeros((2, len(filters)), np.float32)
        return cls(HashIndex(buckets), embeddings, filters, taps, biases, weights, 0.0)

    def score(self, text: bytes) -> float:
        pooled, _ = self._pool(self.buckets.find(_hash_word_buckets(text)))
        return float(sigmoid(float(pooled @ self.weights) + self.bias))

    def learn(self, token_ids: np.ndarray, label: int, rate: float) -> None:
        """Take one SGD step on the log loss, through each filter's max-pooled window only."""
        pooled, max_windows = self._pool(token_ids)
        step = rate * (label - float(sigmoid(float(pooled @ self.weights) + self.bias)))
        activation_steps = step * self.weights * (pooled > 0)
        embedding_steps = (activation_steps[:, None] * self.filters).reshape(
            *max_windows.shape[:2], 1, -1
        )
        inputs = self._vectors(max_windows).reshape(self.filters.shape)
        np.add.at(
            self.embeddings, max_windows, _EMBEDDING_LR_MULTIPLIER * embedding_steps
        )
        self.embeddings[_BLANK_BUCKET] = 0
        self.filters += activation_steps[:, None] * inputs * self.taps
        self.filter_biases += activation_steps
        self.weights = np.maximum(self.weights + step * pooled, 0)
        self.bias += step

    def _pool(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation and the token ids of its argmax window."""
        width = self.filters.shape[1] // self.embeddings.shape[1]
        padded = np.concatenate(
            [token_ids, np.full((width, token_ids.shape[1]), _BLANK_BUCKET)]
        )
        filter_indices = np.arange(len(self.filters))
        max_activations = np.full(len(self.filters), -np.inf, np.float32)
        window_starts = np.zeros(len(self.filters), int)
        for offset in range(0, len(token_ids) + 1, _WORDS_PER_BATCH):
            vectors = self._vectors(
                padded[offset : offset + _WORDS_PER_BATCH + width - 1]
            )
            window_count = len(vectors) - width + 1
            windows = np.hstack(
                [vectors[tap : tap + window_count] for tap in range(width)]
            )
            activations = self.filters @ windows.T
            batch_argmax = activations.argmax(axis=1)
            batch_max = activations[filter_indices, batch_argmax]
            window_starts = np.where(
                batch_max > max_activations, offset + batch_argmax, window_starts
            )
            max_activations = np.maximum(batch_max, max_activations)
        max_windows = padded[window_starts[:, None] + np.arange(width)]
        return np.maximum(max_activations + self.filter_biases, 0), max_windows

    def _vectors(self, token_ids: np.ndarray) -> np.ndarray:
        return self.embeddings.take(np.moveaxis(token_ids, -1, 0), axis=0).sum(axis=0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    dimensions: int = 12,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 12,
    epochs: int = 3,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled documents and ``sample_bytes`` of their text.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. If either class is
    missing, every text gets the same score: the smoothed toxic rate, or 0 if no example is toxic.
    """
    labels = deduplicate_labels(labels, id_column, label_column)
    sample = draw_sample(
        docs, labels, id_column, text_column, sample_rows, sample_bytes, seed
    )
    rng = np.random.default_rng(seed)
    encoded_texts = [_hash_word_buckets(text) for text in sample.texts]
    seen_buckets = np.concatenate(
        [np.empty(0, np.int32), *map(np.unique, encoded_texts)]
    )
    seen_buckets, doc_freqs = np.unique(seen_buckets, return_counts=True)
    vocab = seen_buckets[doc_freqs >= _MIN_TEXTS_PER_BUCKET]
    widths = np.repeat(widths, filters_per_width)
    model = ToxicityModel.untrained(vocab, dimensions, widths, rng)
    if not sample.has_both_labels:
        model.bias = sample.prior if sample.labels.any() else -np.inf
        return model
    for buckets in encoded_texts:
        buckets[:] = model.buckets.find(buckets)
    _init_embeddings_from_counts(model, encoded_texts, sample.labels, rng)
    for i, decay in sample.schedule(epochs, _MIN_STEPS, rng):
        dropout_mask = rng.random((len(encoded_texts[i]), 1)) < _WORD_DROPOUT
        masked_ids = np.where(dropout_mask, _BLANK_BUCKET, encoded_texts[i])
        model.learn(masked_ids, int(sample.labels[i]), _LEARNING_RATE * decay)
    model.bias += sample.prior_shift
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 that depends only on the row's full text, without a shuffle.

    Null, empty and wordless texts all get the same score, and duplicate texts score identically.
    Empty input produces empty output, and other columns are preserved.
    """
    return docs.withColumn(
        "score", apply_text_udf(model.score, text_column, pa.float64())
    )


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    label_column: str = "toxic",
    language_column: str = "lang",
    default: float = DEFAULT_THRESHOLD,
    regularization: float = 4.0,
) -> DataFrame:
    """Fit a ``threshold`` per ``language``, in steps of 0.01, on all labelled ``scored`` rows.

    The threshold minimizes misclassification cost: a false positive costs ``default`` and a false
    negative costs ``1 - default``, which makes ``default`` optimal for perfectly calibrated scores.
    Deviating from it adds an L1 penalty weighted by ``regularization``, so a language with few
    labels stays near it. Null is treated as its own language, and ties go to the lowest threshold.
    """
    labels, label_count = materialize_counted(
        deduplicate_labels(labels, id_column, label_column)
    )
    scored = scored.select(id_column, language_column, "score").toDF(
        "id", "language", "score"
    )
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("band")
    labelled = scored.join(broadcast_if_small(labels, label_count), "id")
    counts = labelled.groupBy("language", "label", score_bin).count()

    step = F.col("step")
    candidates = counts.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    is_flagged = F.col("band") >= step
    is_toxic = F.col("label") == 1
    cost = (
        F.when(is_flagged == is_toxic, 0)
        .when(is_flagged, default)
        .otherwise(1 - default)
    )
    threshold = step / _THRESHOLD_STEPS
    total_cost = F.sum(cost * F.col("count")) + regularization * F.abs(
        threshold - default
    )
    costs = candidates.groupBy("language", "step").agg(
        F.round(total_cost, 6).alias("cost")
    )
    best_threshold = F.min_by(threshold, F.struct("cost", "step"))
    return costs.groupBy("language").agg(best_threshold.alias("threshold"))


def flag_toxic(
    scored: DataFrame,
    thresholds: DataFrame,
    *,
    id_column: str = "doc_id",
    language_column: str = "lang",
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add each language's ``threshold`` (or ``default``) and set ``toxic`` if the score meets it."""
    by_language = thresholds.select(null_safe_key("language").alias("key"), "threshold")
    by_language, language_count = materialize_counted(by_language)

    def build_output_columns(match: Column) -> dict[str, Column]:
        threshold = F.coalesce(match["threshold"], F.lit(default))
        return {"threshold": threshold, "toxic": F.col("score") >= threshold}

    join_key = null_safe_key(language_column)
    return join_lookup(
        scored,
        join_key,
        by_language,
        build_output_columns,
        at_most=language_count,
        spread_by=id_column,
    )


def _hash_word_buckets(text: bytes) -> np.ndarray:
    """Return one row per word, with the hash buckets of the word and its prefixes."""
    return (word_and_stem_hashes(text) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)


def _init_embeddings_from_counts(
    model: ToxicityModel,
    encoded_texts: list[np.ndarray],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Initialize each embedding with noise, plus a count-based toxicity signal in one dimension.

    Max pooling passes a gradient to only one window per filter, so a purely random initialization
    would rarely find the one predictive word among thousands. Filters are initially assigned to
    dimensions round-robin, so that they detect different words.
    """
    class_counts = np.zeros((2, len(model.embeddings)))
    for token_ids, label in zip(encoded_texts, labels):
        class_counts[label, token_ids] += 1
    toxic_freqs = class_counts[1, :_BLANK_BUCKET]
    doc_freqs = class_counts[:, :_BLANK_BUCKET].sum(axis=0)
    # Lower bound of the Wilson score interval for the toxic rate.
    margin = _CONFIDENCE_SCALE * np.sqrt(
        toxic_freqs * (1 - toxic_freqs / doc_freqs) + _CONFIDENCE_SCALE**2 / 4
    )
    lower_bound = (toxic_freqs + _CONFIDENCE_SCALE**2 / 2 - margin) / (
        doc_freqs + _CONFIDENCE_SCALE**2
    )
    evidence = np.maximum(lower_bound - labels.mean(), 0) / (1 - labels.mean())

    vocab_ids = np.arange(len(doc_freqs))
    dimensions = model.embeddings.shape[1]
    model.embeddings[vocab_ids] = rng.normal(0, 0.02, (len(vocab_ids), dimensions))
    model.embeddings[vocab_ids, vocab_ids % dimensions] += 4 * evidence**2
    filter_indices = np.arange(len(model.filters))
    model.filters[filter_indices, filter_indices % dimensions] = 1
