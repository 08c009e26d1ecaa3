from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from shelfspark.llm import queries
from shelfspark.llm.mixing import mix_sources, repeat_rows
from tests.comparison import assert_same_rows, disable_broadcast_joins, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_dataframe,
    generate_text,
    split_words,
)


def reference_targets(sizes: dict, weights: dict, max_epochs: int) -> dict:
    """Compute water-filling targets in exact arithmetic, capping one source at a time."""
    budget = sum(sizes.values())
    uncapped = dict(weights)
    targets = {}
    while uncapped:
        level = Fraction(budget, sum(uncapped.values()))
        allocations = {name: level * weight for name, weight in uncapped.items()}
        over_cap = [
            name for name in uncapped if allocations[name] > max_epochs * sizes[name]
        ]
        if not over_cap:
            return targets | allocations
        targets[over_cap[0]] = max_epochs * sizes[over_cap[0]]
        budget -= targets[over_cap[0]]
        del uncapped[over_cap[0]]
    return targets


def test_water_filling_targets_are_met_within_half_a_document(spark):
    rng = random.Random(0)
    counts = Counter({"B": 400, "a": 40, "b": 25, "c": 5, "￿": 90, "\U0001f6d2": 9})
    sources = enumerate(counts.elements())
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 60)), "en", name)
        for doc_id, name in sources
    ]
    rows += EDGE_CASE_ROWS
    names = sorted({row[3] for row in rows}, key=lambda name: (name is None, name))
    sizes = {
        name: sum(len(split_words(r[1])) for r in rows if r[3] == name)
        for name in names
    }
    targets = reference_targets(
        sizes, {name: i % 3 + 1 for i, name in enumerate(names)}, 3
    )
    assert 2 < sum(targets[name] == 3 * sizes[name] for name in names) < len(names) - 1

    columns = ["doc_id", "source", "size", "source_size", "target", "repeats"]
    mixed = queries.mix_by_word_count(documents(spark, rows))
    actual = collect_rows(mixed.select(*columns))
    assert len(actual) == len(rows)
    for name in names:
        source_rows = [row for row in actual if row[1] == name]
        _, _, word_counts, source_sizes, source_targets, repeats = zip(*source_rows)
        assert set(source_sizes) == {sizes[name]}
        assert source_targets == pytest.approx(
            [float(targets[name])] * len(word_counts)
        )
        assert (
            abs(
                sum(n * num_repeats for n, num_repeats in zip(word_counts, repeats))
                - targets[name]
            )
            <= 30
        )
        assert max(repeats) <= min(3, min(repeats) + 1)
    assert repeat_rows(mixed).count() == sum(row[-1] for row in actual)
    assert_extra_columns_preserved(repeat_rows(mixed))
    with disable_broadcast_joins(spark):
        reordered_mix = queries.mix_by_word_count(
            documents(spark, rows[::-1], partitions=7)
        )
        assert_same_rows(collect_rows(reordered_mix.select(*columns)), actual)


def test_excludes_unweighted_sources_and_caps_repeats_at_max_epochs(spark):
    rows = [(1, "a", 10), (2, "b", 10), (3, "c", 10), (4, "a", None), (5, "d", 10)]
    docs = make_dataframe(spark, rows, "doc_id long, source string, size int")
    weights = [("a", 1), ("b", None), ("d", -1), ("x", 5)]
    weights = make_dataframe(spark, weights, "source string, weight int")
    mixed = mix_sources(
        docs, weights, draw_columns=("doc_id",), budget_share=9, max_epochs=2
    )
    assert dict(collect_rows(mixed.select("doc_id", "repeats"))) == {
        1: 2,
        2: 0,
        3: 0,
        4: 2,
        5: 0,
    }


def test_seed_determines_partial_epoch_sample(spark):
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "'a' AS source", "1 AS size", "'' AS text"
    )
    weights = make_dataframe(spark, [("a", 1)], "source string, weight int")
    mixes = (mix_sources(docs, weights, budget_share=0.5, seed=seed) for seed in (1, 2))
    sample_a, sample_b = (
        set(collect_rows(repeat_rows(mix).select("doc_id"))) for mix in mixes
    )
    assert len(sample_a) == len(sample_b) == 50 and sample_a != sample_b


def test_query_meets_source_targets_with_whole_documents(spark, medium_data):
    docs = {
        d.doc_id: d
        for d in queries.read_table(spark, medium_data, "documents").collect()
    }
    sampled_words, max_doc_size = Counter(), Counter()
    for row in queries.source_mix(spark, medium_data).collect():
        assert row.size == len(split_words(docs[row.doc_id].text))
        assert row.taken in [num_repeats * row.size for num_repeats in range(4)]
        source_key = docs.pop(row.doc_id).source, row.target
        sampled_words[source_key] += row.taken
        max_doc_size[source_key] = max(max_doc_size[source_key], row.size)
    assert not docs and all(
        abs(sampled_words[s] - s[1]) <= max_doc_size[s] / 2 + 1 for s in sampled_words
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(queries.mix_by_word_count(documents(spark, []))) == []
