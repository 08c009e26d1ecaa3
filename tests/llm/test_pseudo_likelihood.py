from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from shelfspark.llm import queries
from shelfspark.llm.pseudo_likelihood import fit_language_model, score_pseudo_likelihood
from shelfspark.llm.tokens import token_hashes
from tests.comparison import disable_broadcast_joins, get_query_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)


def generate_paired_text(rng: random.Random, num_pairs: int) -> str:
    """Generate synthetic text in which each ``openN`` token is followed by its ``closeN`` token."""
    return " ".join(f"open{n} close{n}" for n in rng.choices(range(8), k=num_pairs))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(doc_id, generate_paired_text(rng, 500)) for doc_id in range(600)]
    return fit_language_model(
        documents(spark, [*rows, *EDGE_CASE_ROWS]), vocabulary_size=16
    )


def probability_at(model, text: str, position: int) -> float:
    windows = model.network.windows(token_hashes(text.encode()))
    return math.exp(model.network.log_likelihood(windows[position : position + 1]))


def compute_log_likelihoods(spark, model, texts: list[str]) -> list[float]:
    scored_df = score_pseudo_likelihood(documents(spark, enumerate(texts)), model)
    return [
        value
        for _, value in sorted(
            collect_rows(scored_df.select("doc_id", "pseudo_log_likelihood"))
        )
    ]


def test_probabilities_sum_to_one(model):
    network = model.network
    tail_counts = dict(collect_rows(model.tail))
    words = [f"{stem}{n}" for stem in ("open", "close") for n in range(8)]
    vocabulary_mass = sum(
        probability_at(model, f"close1 open2 {word} open3", 2) for word in words
    )
    context = token_hashes(b"close1 open2 open3").view(np.int64)

    def unseen_probability(token: int) -> float:
        return math.exp(
            network.log_likelihood(network.windows(np.insert(context, 2, token))[2:3])
        )

    unseen_mass = sum(map(unseen_probability, range(network.vocabulary.classes)))
    tail_mass = sum(
        2 * count * unseen_probability(token) for token, count in tail_counts.items()
    )
    assert tail_counts and vocabulary_mass + tail_mass + unseen_mass == pytest.approx(
        1, abs=1e-5
    )


def test_untrained_model_scores_tokens_by_unigram_frequency(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 200) for _ in range(20)]
    counts = Counter(" ".join(texts).split())
    docs = documents(spark, enumerate(texts))
    eval_texts = [*texts, *counts, "unseen"]
    with disable_broadcast_joins(spark):
        model = fit_language_model(docs, vocabulary_size=100, tail_classes=4, epochs=0)
        actual = compute_log_likelihoods(spark, model, eval_texts)
    total = counts.total() + 4 * 0.5
    unigram_probs = (
        [counts.get(word, 0.5) / total for word in text.split()] for text in eval_texts
    )
    assert actual == pytest.approx(
        [np.log(probs).sum() for probs in unigram_probs], rel=1e-5
    )


def test_tail_tokens_predict_each_other(spark):
    rng = random.Random(3)
    rows = [(doc_id, generate_paired_text(rng, 500)) for doc_id in range(600)] + [
        (600, "filler " * 50_000)
    ]
    model = fit_language_model(documents(spark, rows), vocabulary_size=1)
    text = generate_paired_text(rng, 100)
    shuffled = " ".join(rng.sample(text.split(), 200))
    original_score, shuffled_score = compute_log_likelihoods(
        spark, model, [text, shuffled]
    )
    assert original_score > shuffled_score + 200


def test_every_token_is_a_training_target(spark):
    docs = documents(spark, [(1, " ".join(f"word{n}" for n in range(1000)))])
    networks = (fit_language_model(docs, epochs=n).network for n in (0, 1))
    untrained, trained = (network.layers()[2] for network in networks)
    # Each word occurs once, and a tree node's weights only update if a word below it is a target.
    assert (trained != untrained).any(axis=1).all()


def test_token_is_predicted_from_left_or_right_context(model):
    for position in (2, 3):
        assert (
            probability_at(model, "open1 close1 open5 close5 open2 close2", position)
            > 0.7
        )


def test_held_out_text_outscores_shuffled_text_and_all_tokens_are_scored(spark, model):
    rng = random.Random(1)
    text = generate_paired_text(rng, 100)
    long_text = generate_paired_text(rng, 20_000)
    shuffled = " ".join(rng.sample(text.split(), 200))
    rows = [
        (1, text),
        (2, shuffled),
        (3, long_text),
        (4, "Open1, close1!?"),
        *EDGE_CASE_ROWS,
    ]
    scored_df = score_pseudo_likelihood(documents(spark, rows), model)
    metrics_df = scored_df.select(
        "doc_id", "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
    )
    scores = {doc_id: metrics for doc_id, *metrics in collect_rows(metrics_df)}
    assert scores[1][2] < 1.5 and scores[2][2] > 16
    expected = model.network.log_likelihood(
        model.network.windows(token_hashes(long_text.encode()))
    )
    assert (
        scores[3][:2] == [40_000, pytest.approx(expected, rel=1e-5)]
        and scores[4][0] == 4
    )
    assert scores[9001] == scores[9002] == scores[9003] == [0, 0.0, None]
    assert_extra_columns_preserved(scored_df)


def test_duplicate_rows_and_ids_are_scored_independently(spark, model):
    texts = [text for _, text, *_ in EDGE_CASE_ROWS]
    scored_df = score_pseudo_likelihood(documents(spark, EDGE_CASE_ROWS), model)
    actual = collect_rows(scored_df.select("text", "pseudo_log_likelihood"))
    assert Counter(actual) == Counter(
        zip(texts, compute_log_likelihoods(spark, model, texts))
    )


def test_trained_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_data
):
    docs = queries.read_table(spark, medium_data, "documents")
    models = (
        fit_language_model(docs.filter("doc_id % 10 > 0"), epochs=n) for n in (0, 1)
    )
    scored_dfs = (
        score_pseudo_likelihood(docs.filter("doc_id % 10 = 0"), lm) for lm in models
    )
    totals_dfs = (
        df.groupBy().sum("n_tokens", "pseudo_log_likelihood") for df in scored_dfs
    )
    untrained, trained = (df.first() for df in totals_dfs)
    assert trained[1] / trained[0] > untrained[1] / untrained[0] + 0.1


def test_model_weights_are_independent_of_partition_count(spark):
    rng = random.Random(4)
    rows = [(doc_id, generate_paired_text(rng, 100)) for doc_id in range(300)]
    single_partition_weights, multi_partition_weights = (
        fit_language_model(
            documents(spark, rows, partitions), block_tokens=4000
        ).network.weights
        for partitions in (1, 24)
    )
    assert np.abs(single_partition_weights - multi_partition_weights).max() < 1e-5


def test_trained_scores_match_reference_implementation(spark, model):
    network = model.network
    text = generate_paired_text(random.Random(5), 6) + " close3 close3"
    (embeddings, hidden_weights, tree), vocabulary = (
        network.layers(),
        network.vocabulary,
    )
    padding = [vocabulary.edge] * 2
    leaves = [
        *padding,
        *vocabulary.encode(token_hashes(text.encode()).view(np.int64)),
        *padding,
    ]
    expected = 0.0
    for i in range(2, len(leaves) - 2):
        inputs = np.concatenate(
            [embeddings[leaves[i + offset]] for offset in (-2, -1, 1, 2)]
        )
        hidden = [
            1,
            *(unit / (1 + abs(unit)) for unit in (inputs @ hidden_weights)[1:]),
        ]
        path = vocabulary.path_starts[leaves[i]] + np.arange(
            vocabulary.path_lengths[leaves[i]]
        )
        for node, sign in zip(vocabulary.nodes[path], vocabulary.signs[path]):
            expected -= math.log1p(math.exp(-sign * sum(hidden * tree[node])))
    assert compute_log_likelihoods(spark, model, [text]) == [
        pytest.approx(expected, rel=1e-5)
    ]


def test_query_scores_every_document(spark, small_data):
    texts = dict(
        collect_rows(
            queries.read_table(spark, small_data, "documents")["doc_id", "text"]
        )
    )
    scores = queries.pseudo_likelihood_scores(spark, small_data).collect()
    counts = {
        doc_id: len(token_hashes((text or "").encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.n_tokens for row in scores} == counts
    assert all(row.pseudo_log_likelihood < 0 for row in scores if row.n_tokens)


def test_empty_corpus_produces_uniform_model(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    assert collect_rows(score_pseudo_likelihood(empty_df, model)) == []
    first_score, second_score = compute_log_likelihoods(
        spark, model, ["any words", "two others"]
    )
    assert first_score == second_score


def test_path_matrices_match_tree_traversal(model):
    network = model.network
    vocabulary = model.network.vocabulary
    paths = network.path_matrices()
    tree = network.layers()[2]
    for leaf, (start, length) in enumerate(
        zip(vocabulary.path_starts, vocabulary.path_lengths)
    ):
        path_slice = slice(start, start + length)
        expected = (
            -vocabulary.signs[path_slice, None] * tree[vocabulary.nodes[path_slice]]
        )
        assert np.array_equal(paths.stacks[length][paths.places[leaf]], expected)


def test_tail_token_lookup_uses_shuffled_hash_join(spark, model):
    with disable_broadcast_joins(spark):
        scored_df = score_pseudo_likelihood(
            documents(spark, [(1, "open1 close1")]), model
        )
        assert "ShuffledHashJoin [token" in get_query_plan(scored_df, "simple")
