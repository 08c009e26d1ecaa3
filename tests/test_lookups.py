from __future__ import annotations

from contextlib import nullcontext

import pytest

from shelfspark.operators import lookups
from shelfspark.operators.lookups import narrowed_to, without_keys
from shelfspark.plans.loading.order_feed import validate_and_append_feed
from tests.comparison import measured, disable_broadcast_joins
from tests.datasets import make_order_feed, populate_order_history, order


@pytest.mark.parametrize(
    "kind, count, may_broadcast, bloom_words, most_others",
    [
        ("long", 0, False, 1 << 22, 0),
        ("long", 50, False, 1 << 22, 0),
        ("long", 3000, True, 1 << 22, 0),
        ("int", 3000, False, 1 << 22, 30),
        ("string", 3000, False, 1 << 22, 30),
        ("long", 3000, False, 750, 1000),
    ],
)
def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, kind, count, may_broadcast, bloom_words, most_others
):
    monkeypatch.setattr(lookups, "MAX_BLOOM_WORDS", bloom_words)
    keys_df = spark.range(count).selectExpr(
        f"CAST(nullif(30 * id - 60, 0) AS {kind}) AS k"
    )
    target_key_type = "string" if kind == "string" else "long"
    target_df = spark.range(-100, 100_000).selectExpr(
        f"CAST(nullif(id, 1) AS {target_key_type}) AS k"
    )
    expected_keys = {str(30 * i - 60) for i in range(count)} - {"0"}
    with nullcontext() if may_broadcast else disable_broadcast_joins(spark):
        candidate_keys, unmatched_keys = (
            [str(row.k) for row in filter_fn(target_df, keys_df, count, "k").collect()]
            for filter_fn in (narrowed_to, without_keys)
        )
    assert (
        expected_keys <= set(candidate_keys)
        and len(candidate_keys) <= len(expected_keys) + most_others
    )
    assert len(unmatched_keys) == 100_100 - len(
        expected_keys
    ) and not expected_keys & set(unmatched_keys)


def test_validation_shuffle_scales_with_feed_size_without_broadcast_joins(
    spark, warehouse
):
    populate_order_history(warehouse, 1_000_000)
    feed_df = make_order_feed(spark, [order(999 * i) for i in range(1, 2001)])
    with disable_broadcast_joins(spark), measured(spark) as metrics:
        results = validate_and_append_feed(warehouse, feed_df).collect()
    assert len(results) == 2000 and all(
        row.accepted == row.order_id % 2 for row in results
    )
    assert metrics.rows_shuffled < 20 * len(results)
