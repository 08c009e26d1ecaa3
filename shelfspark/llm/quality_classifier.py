"""Supervised quality classifier over averaged subword embeddings.

Each word and each of its character n-grams, including the word boundaries, is hashed to a learned
embedding. A document is represented by the mean of these embeddings, and a softmax layer predicts
its label (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016). Case and
punctuation are preserved because they are strong quality signals. A word that repeats the previous
one also adds a shared repeated-word feature, since mean pooling cannot otherwise distinguish
keyword stuffing from prose.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.functions.draws import DEFAULT_SEED
from shelfspark.llm.arrays import apply_text_udf
from shelfspark.llm.labelled import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    LabelledSample,
    draw_sample,
    deduplicate_labels,
)
from shelfspark.llm.tokens import (
    SPACE,
    code_points,
    classify_code_points,
    pieces,
    iter_run_hashes,
)

_BUCKET_BITS = 19
# A prime close to 2**32 divided by the golden ratio: the usual multiplier for 32-bit hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_REPEATED_WORD_HASH = np.uint32(0)
# Smooth each text's mean with this many zero vectors, so very short texts score near the prior.
_BLANK_FEATURES = 200
_MIN_STEPS = 6000


@dataclass(frozen=True)
class QualityModel:
    # Embeddings premultiplied by the output layer. Averaging is linear, so these suffice to score.
    logits: np.ndarray
    biases: np.ndarray
    ngram_lengths: range

    def score(self, text: bytes) -> float:
        logit_sums, n_features = np.zeros(2), 0
        for buckets in _iter_feature_buckets(text, self.ngram_lengths):
            logit_sums += self.logits.take(buckets, axis=1).sum(axis=1)
            n_features += len(buckets)
        return float(
            _softmax(logit_sums / (n_features + _BLANK_FEATURES) + self.biases)[1]
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES // 2,
    ngram_lengths: range = range(2, 5),
    dimensions: int = 8,
    epochs: int = 5,
    learning_rate: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents and ``sample_bytes`` of their text.

    Null labels and ids are ignored, and conflicting labels for a document resolve to 1. Unless the
    sample contains both classes, every text's score is the smoothed proportion of label 1, which is
    0.5 when there are no labels.
    """
    labels = deduplicate_labels(labels, id_column, label_column)
    sample = draw_sample(
        docs, labels, id_column, text_column, sample_rows, sample_bytes, seed
    )
    if not sample.has_both_labels:
        logits = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
        return QualityModel(logits, np.array([0, sample.prior]), ngram_lengths)
    logits, biases = _train_sgd(
        sample, ngram_lengths, dimensions, epochs, learning_rate, seed
    )
    return QualityModel(logits, biases + [0, sample.prior_shift], ngram_lengths)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the full text alone.

    Null, empty and blank texts all get the score of the zero vector. Duplicate rows get the same
    score, and empty input gives empty output. Other columns pass through, and there is no shuffle.
    """
    return docs.withColumn(
        "score", apply_text_udf(model.score, text_column, pa.float64())
    )


def _train_sgd(
    sample: LabelledSample,
    lengths: range,
    dimensions: int,
    epochs: int,
    rate: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with stochastic gradient descent, one document per step."""
    rng = np.random.default_rng(seed)
    bags = [_bag_of_features(text, lengths) for text in sample.texts]
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    biases = np.zeros(2, np.float32)
    # Averaging many embeddings dilutes their updates, so scale up their step size to compensate.
    step_scale = 1 / max(float(np.median([freqs @ freqs for _, freqs in bags])), 1e-4)
    for idx, decay in sample.schedule(epochs, _MIN_STEPS, rng):
        buckets, freqs = bags[idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(mean @ output_weights + biases)
        error[sample.labels[idx]] -= 1
        error *= rate * decay
        # Clip the step size for texts with very few features, whose mean would overshoot.
        clipped_scale = step_scale / max(1, step_scale * float(freqs @ freqs) / 4)
        embeddings[buckets] = vectors - np.outer(
            clipped_scale * freqs, output_weights @ error
        )
        output_weights -= np.outer(mean, error)
        biases -= error
    return np.ascontiguousarray((embeddings @ output_weights).T), biases


def _bag_of_features(text: bytes, lengths: range) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their smoothed relative frequencies."""
    features = np.concatenate(
        [np.empty(0, np.uint32), *_iter_feature_buckets(text, lengths)]
    )
    buckets, counts = np.unique(features, return_counts=True)
    return buckets, (counts / (len(features) + _BLANK_FEATURES)).astype(np.float32)


def _iter_feature_buckets(text: bytes, lengths: range) -> Iterator[np.ndarray]:
    """Yield word and character n-gram buckets per chunk. Chunking doesn't affect the features."""
    decoded = map(code_points, pieces(b" %b " % text))
    for_words, for_ngrams = tee(
        (codes, classify_code_points(codes) != SPACE) for codes in decoded
    )
    for words, ngrams in zip(
        _iter_word_hashes(for_words, len(lengths)),
        _iter_ngram_hashes(for_ngrams, lengths),
    ):
        yield np.concatenate([*words, *ngrams]) >> (32 - _BUCKET_BITS)


def _iter_word_hashes(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], n_markers: int
) -> Iterator[list]:
    """Yield each chunk's word hashes, plus ``n_markers`` markers per consecutive word repeat."""
    prev_word = None
    for hashes, is_word in iter_run_hashes(chunks):
        words = (hashes[:, 0][is_word] >> np.uint64(32)).astype(np.uint32)
        n_repeats = np.count_nonzero(words[1:] == words[:-1])
        if len(words):
            n_repeats = n_repeats + (int(words[0]) == prev_word)
            prev_word = int(words[-1])
        yield [words, np.full(n_repeats * n_markers, _REPEATED_WORD_HASH)]


def _iter_ngram_hashes(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], lengths: range
) -> Iterator[list]:
    """Yield the hashes of the n-grams that end in each chunk, as one array per n-gram length."""
    overlap = np.empty(0, np.uint32)
    for codes, is_non_space in chunks:
        characters = np.concatenate(
            [overlap, (codes.astype(np.uint32) + 1) * is_non_space]
        )
        n_overlap = len(overlap)
        overlap = characters[-lengths.stop :]
        in_word = characters > 0
        characters = np.maximum(characters, 1)
        hashes = characters * _GOLDEN_RATIO_32
        within_word = in_word[:-1] | in_word[1:]
        result = []
        for length in range(2, lengths.stop):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + characters[length - 1 :]
            ) * _GOLDEN_RATIO_32
            if length in lengths:
                offset = max(n_overlap - length + 1, 0)
                result.append(hashes[offset:][within_word[offset:]])
            # At the next length, each n-gram's last character is interior, so it can't be a space.
            within_word = within_word[:-1] & in_word[length - 1 : -1]
        yield result


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
