from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product as all_pairs

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.operators.baskets import Baskets
from shelfspark.operators.constraints import count_violations
from shelfspark.operators.distinct import count_distinct_ids
from shelfspark.operators.joins import join_dimension
from shelfspark.operators.ordering import (
    RunningTotal,
    with_position,
    with_running_totals,
)
from shelfspark.operators.quantiles import exact_quantiles
from shelfspark.schema import ORDERS, PRODUCTS, STORES
from shelfspark.session import fits_broadcast
from tests.comparison import assert_same_rows, disable_broadcast_joins, collect_rows
from tests.datasets import make_dataframe, order, make_product, store


@pytest.mark.parametrize("rows_per_range", [7, 200, 10_000])
def test_running_totals_span_ranges_and_reset_per_group(spark, rows_per_range):
    rng = random.Random(2)
    groups = ["hot"] * 6 + ["", 'a"b', "é", "\U0001f6d2", "z\\"]
    keys = rng.sample(range(-(2**60), 2**60), 900)
    rows = [(rng.choice(groups), key, key % 5) for key in keys]
    totals_df = with_running_totals(
        spark.createDataFrame(rows, "name string, key long, amount long"),
        ["name", "key"],
        RunningTotal("position"),
        RunningTotal("nth", within=["name"]),
        RunningTotal("gathered", of="amount", within=["name"]),
        rows_per_range=rows_per_range,
    )
    expected, counts, sums = [], Counter(), Counter()
    for position, (name, key, amount) in enumerate(sorted(rows), start=1):
        counts[name] += 1
        sums[name] += amount
        expected.append((name, key, amount, position, counts[name], sums[name]))
    assert_same_rows(collect_rows(totals_df), expected)


def test_row_numbering_distributes_skewed_group_across_partitions(spark):
    df = spark.range(400_000).withColumn("name", F.lit("hot"))
    numbered_df = with_running_totals(
        df, ["name", "id"], RunningTotal("nth", within=["name"])
    )
    correct_row_count = F.count_if(F.col("nth") == F.col("id") + 1)
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        correct_row_count
    )
    sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert sum(sizes) == 400_000 and max(sizes) < 100_000


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df = with_position(
        spark.range(50_000).select(F.xxhash64("id").alias("id")), ["id"], "n"
    )
    before = collect_rows(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(collect_rows(numbered_df)) == sorted(before)
    assert [row_number for _, row_number in sorted(before)] == list(range(1, 50_001))


def test_with_position_handles_empty_input(spark):
    assert with_position(spark.range(0), ["id"], "position").count() == 0


def test_count_distinct_ids_handles_negative_sparse_and_extreme_values(spark):
    ids = [-(2**63), -65, -64, -1, 0, 0, 1, 63, 64, 64, 2**40, 2**63 - 1]
    orders_df = make_dataframe(
        spark, ORDERS, [order(1, product_id=value) for value in ids]
    )
    assert collect_rows(
        count_distinct_ids(orders_df, ["store_id"], "product_id", "n")
    ) == [(1, 10)]


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        1: [round(rng.lognormvariate(4, 3) - 50, 2) for _ in range(3001)],
        2: [7.5],
        3: [0.01] * 50 + [9999999999.99] * 50,
    }
    orders_df = make_dataframe(
        spark, ORDERS, [order(1, key, value=v) for key in groups for v in groups[key]]
    )
    quantiles = {"lowest": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "highest": 1.0}
    expected = [
        (key, *np.quantile(groups[key], list(quantiles.values()))) for key in groups
    ]
    assert_same_rows(
        collect_rows(
            exact_quantiles(orders_df, ["store_id"], "total_value", quantiles)
        ),
        expected,
    )


@pytest.fixture
def without_broadcasts(spark):
    with disable_broadcast_joins(spark):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_dimension_join_matches_plain_join(spark, without_broadcasts, how):
    orders_df = make_dataframe(
        spark, ORDERS, [order(i, [1, 1, 1, 2, 404, None][i % 6]) for i in range(900)]
    )
    stores_df = make_dataframe(spark, STORES, [store(1), store(2), store(3)])
    salted_df = join_dimension(orders_df, stores_df, "store_id", how)
    assert_same_rows(
        collect_rows(salted_df),
        collect_rows(orders_df.join(stores_df, "store_id", how)),
    )


def test_join_distributes_hot_key_across_partitions(spark, without_broadcasts):
    store_id = F.when(F.col("id") < 1_000_000, 0).otherwise(F.col("id") % 5000)
    orders_df = spark.range(2_000_000).select(
        F.xxhash64("id").alias("order_id"), store_id.alias("key")
    )
    joined_df = join_dimension(orders_df, spark.range(5000).toDF("key"), "key")
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("order_id")
    )
    sizes = [size for _, size, _ in collect_rows(partition_counts_df)]
    assert sum(sizes) == 2_000_000 and max(sizes) < 600_000


@pytest.mark.parametrize("item_count", [9, 64, 150])
def test_basket_counts_match_brute_force(spark, item_count):
    rng = random.Random(item_count)
    names = [f"item {i:03d}" for i in range(item_count)]
    popular_items = [*rng.sample(range(item_count), 4), item_count - 1]
    basket_items = [
        rng.choices(popular_items, k=6) + [rng.randrange(item_count)] for _ in range(57)
    ]
    basket_items += [[404]] * 3
    order_lines = [
        order(1, basket, item)
        for basket, items in enumerate(basket_items)
        for item in items
    ]
    products = [make_product(i, sub_category=name) for i, name in enumerate(names)]
    baskets = Baskets(
        make_dataframe(spark, ORDERS, order_lines),
        make_dataframe(spark, PRODUCTS, products),
        "sub_category",
    )

    names_per_basket = [
        sorted({names[item] for item in items if item != 404}) for items in basket_items
    ]
    pair_counts = Counter(
        pair for items in names_per_basket for pair in all_pairs(items, repeat=2)
    )
    itemset_counts = Counter(
        s
        for items in names_per_basket
        for size in range(1, 8)
        for s in combinations(items, size)
    )
    assert baskets.count == 60
    assert_same_rows(
        collect_rows(baskets.pair_counts()),
        [(*pair, n) for pair, n in pair_counts.items()],
    )
    frequent_itemsets = [
        (list(items), count) for items, count in itemset_counts.items() if count >= 3
    ]
    assert_same_rows(collect_rows(baskets.frequent_sets(0.05)), frequent_itemsets)


def test_counts_violations_per_constraint(spark):
    order_lines = [order(1), order(1), order(2, 404), order(3, None)]
    order_lines += [order(4, quantity=0), order(5, value=0)]
    violations_df = count_violations(
        make_dataframe(spark, ORDERS, order_lines),
        ORDERS,
        parent=make_dataframe(spark, STORES, [store(1)]),
        stored=make_dataframe(spark, ORDERS, [order(5)]),
    )
    assert dict(collect_rows(violations_df.select("rule", "breaches"))) == {
        "missing": 1,
        "date": 0,
        "quantity": 1,
        "value": 1,
        "duplicate_order_id": 2,
        "store": 1,
    }


@pytest.mark.parametrize(
    "value",
    [
        "repeat('é', size)",
        "CAST(repeat('x', size) AS binary)",
        "array_repeat(id, size)",
        "named_struct('a.b', array(named_struct('text', repeat('x', size)), NULL))",
        "map(id, repeat('x', size))",
    ],
)
def test_few_rows_with_large_values_are_not_broadcast(spark, value):
    def can_broadcast(size: int) -> bool:
        df = spark.range(20).withColumn("size", F.lit(size))
        return fits_broadcast(
            df.selectExpr("id", f"if(id = 0, NULL, {value}) AS row"), 20
        )

    assert can_broadcast(1000) and not can_broadcast(1_000_000)
