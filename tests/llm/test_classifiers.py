"""Tests for the toxicity and quality classifiers. Toxic examples use made-up words."""

from __future__ import annotations

import copy
import math
import os
import random
import zlib

import numpy as np
import pytest

from shelfspark.llm import queries
from shelfspark.llm.labelled import draw_sample, deduplicate_labels
from shelfspark.llm.quality_classifier import QualityModel, fit_quality, score_quality
from shelfspark.llm.tokens import token_hashes
from shelfspark.llm.toxicity import (
    ToxicityModel,
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_dataframe,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int, quality int"


@pytest.mark.parametrize(
    "query, column, folds, held_out_fold, least_accuracy",
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.97),
        (queries.quality_scores, "quality", 5, 0, 0.98),
    ],
)
def test_held_out_accuracy(spark, query, column, folds, held_out_fold, least_accuracy):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(
        collect_rows(
            queries.read_table(spark, data_dir, "labels").select("doc_id", column)
        )
    )
    scored = collect_rows(
        query(spark, data_dir).select("doc_id", "held_out", "score", "predicted")
    )
    assert len(scored) == queries.read_table(spark, data_dir, "documents").count()
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == held_out_fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert np.mean(correct) >= least_accuracy


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(i, f"text {i:04}") for i in range(1000)] + EDGE_CASE_ROWS
    labels = [(i, int(i < 60)) for i in range(1000)]
    labels += [(0, 0), (None, 1), (9002, None), (9003, 7)]
    labels = deduplicate_labels(
        make_dataframe(spark, labels, LABEL_SCHEMA), "doc_id", "toxic"
    )
    samples = [
        draw_sample(
            documents(spark, rows, num_partitions),
            labels,
            "doc_id",
            "text",
            100,
            max_bytes,
            1,
        )
        for num_partitions, max_bytes in [(1, 10_000), (5, 450)]
    ]
    assert len(samples[0].texts) == 100 and 35 < samples[0].labels.sum() < 61
    assert samples[1].texts == samples[0].texts[:50]
    assert samples[0].prior == pytest.approx(math.log(60.5 / 940.5))


def test_training_step_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    model = ToxicityModel.untrained(np.arange(9), 4, np.array([1, 2, 3, 3]), rng)
    model.embeddings = np.vstack([rng.normal(size=(9, 4)), np.zeros(4)])
    model.filters, model.weights = model.filters.astype(float), rng.random(4)
    embedding_ids = rng.integers(0, 9, (30, 3))

    def loss(model: ToxicityModel) -> float:
        return np.logaddexp(
            0, model._pool(embedding_ids)[0] @ model.weights + model.bias
        )

    updated = copy.deepcopy(model)
    updated.learn(embedding_ids, 0, 1e-3)
    for layer, lr_multiplier in [("weights", 1), ("filters", 1), ("embeddings", 3)]:
        step = getattr(updated, layer) - getattr(model, layer)
        perturbed = copy.deepcopy(model)
        setattr(perturbed, layer, getattr(model, layer) + 1e-3 * step)
        assert loss(model) - loss(perturbed) == pytest.approx(
            (step**2).sum() / lr_multiplier, rel=1e-3
        )


def test_toxicity_model_detects_learned_phrase_at_any_offset(spark):
    rng = random.Random(0)

    def make_text(phrase: str, offset: int = 15) -> str:
        return f"{generate_text(rng, offset, 60)} {phrase} {generate_text(rng, 15, 60)}"

    # Both classes contain both words, so only a filter wider than one word can separate them.
    rows = [
        (i, make_text("blarg snorf" if i % 2 else "snorf wa blarg")) for i in range(400)
    ]
    labels = make_dataframe(spark, [(i, i % 2) for i in range(400)], LABEL_SCHEMA)
    model = fit_toxicity(documents(spark, [*rows, *EDGE_CASE_ROWS]), labels, epochs=30)
    toxic_texts = [make_text("Blarg, SNORF!", offset) for offset in (0, 8191, 30_000)]
    test_rows = [
        *enumerate(toxic_texts),
        (3, make_text("snorf wa blarg")),
        *EDGE_CASE_ROWS,
    ]
    scored = score_toxicity(documents(spark, test_rows), model)
    scores = dict(collect_rows(scored.select("doc_id", "score")))
    assert min(scores[i] for i in range(3)) > 0.7 and scores[3] < 0.3
    assert scores[9001] == scores[9002] == scores[9003] < 0.3
    assert_extra_columns_preserved(scored)


def test_thresholds_are_calibrated_per_language(spark):
    cases = [
        ("high", 0.555, 0),
        ("high", 0.9, 1),
        (None, 0.02, 0),
        (None, 0.125, 1),
    ] * 20
    cases += [("few", 0.8, 0)]
    rows = [(i, score, language) for i, (language, score, _) in enumerate(cases)]
    scored = make_dataframe(
        spark, [*rows, (900, 0.3, "new")], "doc_id long, score double, lang string"
    )
    labels = make_dataframe(
        spark, [(i, label) for i, (*_, label) in enumerate(cases)], LABEL_SCHEMA
    )
    thresholds = calibrate_thresholds(scored, labels)
    assert dict(collect_rows(thresholds)) == {"high": 0.56, None: 0.12, "few": 0.3}
    flagged = flag_toxic(scored, thresholds)
    expected = {i: bool(label) for i, (*_, label) in enumerate(cases)} | {
        80: True,
        900: True,
    }
    assert dict(collect_rows(flagged.select("doc_id", "toxic"))) == expected


def test_quality_model_generalises_to_unseen_words_via_char_ngrams(spark):
    rng = random.Random(1)

    def make_text(suffix: str, num_words: int = 60) -> str:
        return " ".join(f"{rng.getrandbits(24):x}{suffix}" for _ in range(num_words))

    rows = [(i, make_text("ñez" if i % 2 else "zñe")) for i in range(200)]
    labels = make_dataframe(
        spark, [(i, None, i % 2) for i in [*range(200), 9001, 9005]], LABEL_SCHEMA
    )
    model = fit_quality(documents(spark, [*rows, *EDGE_CASE_ROWS]), labels)
    test_rows = [
        (0, make_text("zñe")),
        (1, make_text("ñez")),
        (2, f"{make_text('zñe')} {make_text('ñez', 30_000)}"),
    ]
    scored = score_quality(documents(spark, [*test_rows, *EDGE_CASE_ROWS]), model)
    scores = dict(collect_rows(scored.select("doc_id", "score")))
    assert scores[0] < 0.1 and min(scores[1], scores[2]) > 0.9
    assert 0 < scores[9001] == scores[9002] == scores[9003] < 1
    assert_extra_columns_preserved(scored)


@pytest.mark.parametrize(
    "rows, labels", [([], []), (EDGE_CASE_ROWS, [(9004, 0, None)])]
)
def test_scores_are_constant_when_a_class_is_missing(spark, rows, labels):
    docs = documents(spark, rows)
    labels = make_dataframe(spark, labels, LABEL_SCHEMA)
    toxicity = queries.classify_toxicity(docs, labels).select("score", "toxic")
    assert collect_rows(toxicity) == [(0.0, False)] * len(rows)
    quality = score_quality(docs, fit_quality(docs, labels)).select("score")
    assert collect_rows(quality) == [(0.5,)] * len(rows)


def test_toxicity_scores_match_reference_forward_pass():
    def get_buckets(word: str) -> list[int]:
        return [
            int(token_hashes(part.encode())[0]) >> 34
            for part in (word, word[:4], word[:6])
        ]

    rng = np.random.default_rng(0)
    words = generate_text(random.Random(0), 40, 10**8).split()
    known_buckets = sorted(
        {bucket for word in words[:30] for bucket in get_buckets(word)}
    )
    widths = np.array([1, 2, 3, 3])
    model = ToxicityModel.untrained(np.array(known_buckets, np.int32), 5, widths, rng)
    for weights in (model.embeddings[:-1], model.filter_biases, model.weights):
        weights[:] = rng.normal(0, 0.5, weights.shape)

    embeddings = dict(zip(known_buckets, model.embeddings))
    zero_vector = np.zeros(5)
    vectors = [
        sum(embeddings.get(bucket, zero_vector) for bucket in get_buckets(word))
        for word in words
    ]
    vectors += [zero_vector] * 3
    logit = model.bias
    for width, kernel, bias, weight in zip(
        widths, model.filters, model.filter_biases, model.weights
    ):
        windows = (
            np.concatenate(vectors[i : i + width]) for i in range(len(words) + 1)
        )
        logit += weight * max(
            0, *(window @ kernel[: len(window)] + bias for window in windows)
        )
    assert model.score(" ".join(words).encode()) == pytest.approx(
        1 / (1 + math.exp(-logit)), 1e-5
    )


def test_quality_scores_match_reference_forward_pass():
    def hash_ngram(ngram: str) -> int:
        value = 0
        for character in ngram:
            value = ((value ^ value >> 15) + ord(character) + 1) * 0x9E3779B1 % 2**32
        return value

    words, hashes = [*generate_text(random.Random(0), 30, 10**6).split(), "a", "a"], []
    for prev_word, word in zip([None, *words], words):
        hashes += [int(token_hashes(word.encode())[0]) >> 32] + [0] * 3 * (
            word == prev_word
        )
        padded = f"\0{word}\0"
        ngrams = (
            padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)
        )
        hashes += map(hash_ngram, ngrams)
    logits = np.random.default_rng(0).normal(0, 9, (2, 1 << 19))
    biases = np.array([0.1, -0.2])
    neg_logit, pos_logit = (
        sum(logits[:, value >> 13] for value in hashes) / (len(hashes) + 200) + biases
    )
    score = QualityModel(logits, biases, range(2, 5)).score(" ".join(words).encode())
    assert score == pytest.approx(1 / (1 + math.exp(neg_logit - pos_logit)))
