"""Test estimates and models against NumPy and DuckDB reference results or held-out data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfspark.plans.insights import estimates, queries, regression
from shelfspark.plans.insights.forecast import weekly_demand_forecast
from shelfspark.plans.insights.price_levels import store_price_levels
from shelfspark.plans.insights.recommendations import (
    PRIOR_LINES,
    assortment_recommendations,
)
from shelfspark.plans.insights.segments import assign_store_segments, segment_stores
from shelfspark.plans.sql_fragments import (
    LATEST_DAY,
    ORDERS_WITH_STORE_AND_PRODUCT,
    ORDERS_WITH_PRODUCT,
)
from shelfspark.schema import ORDERS, PRODUCTS, STORES
from shelfspark.sources.star import Star
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    measured,
    disable_broadcast_joins,
    collect_rows,
    to_pandas,
)
from tests.datasets import (
    CATEGORIES,
    DEFAULT_DATE,
    order,
    make_product,
    make_star_schema,
    store,
    write_tables,
)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_matched_order_lines(data_dir: str, condition: str = "true") -> pd.DataFrame:
    query = f"SELECT *, {LATEST_DAY} - order_date AS age FROM {ORDERS_WITH_STORE_AND_PRODUCT} WHERE {condition}"
    return connect_duckdb(data_dir).sql(query).df()


@pytest.mark.parametrize(
    "job",
    [
        queries.frequent_sub_category_sets,
        queries.approx_reach_rollup,
        queries.approx_order_value_quartiles,
        queries.approx_frequent_products,
        queries.order_quantity_model,
        queries.order_value_model,
        queries.store_price_levels,
        queries.store_segments,
        queries.weekly_demand_forecast,
        queries.assortment_recommendations,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def test_frequent_itemsets_match_depth_first_search(spark, medium_data):
    lines = "FROM retail_orders LEFT JOIN retail_products USING (product_id)"
    lines = connect_duckdb(medium_data).sql(lines).df()
    lines["basket"] = lines.groupby(["store_id", "order_date"]).ngroup()
    baskets_by_item = lines.groupby("sub_category").basket.agg(set).to_dict()
    num_baskets = lines.basket.nunique()

    def mine_itemsets(prefix: list[str], baskets: set[int]):
        for item in sorted(baskets_by_item):
            common_baskets = baskets & baskets_by_item[item]
            if [item] > prefix[-1:] and len(common_baskets) * 200 >= num_baskets:
                yield [*prefix, item], len(prefix) + 1, len(common_baskets), len(
                    common_baskets
                ) / num_baskets
                yield from mine_itemsets([*prefix, item], common_baskets)

    actual = collect_rows(queries.frequent_sub_category_sets(spark, medium_data))
    assert_same_rows(actual, mine_itemsets([], set(lines.basket)))


def test_reach_estimates_are_within_five_percent(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(
        f"""SELECT category, grain, CASE grain WHEN 'month' THEN date_trunc('month', order_date)
                WHEN 'quarter' THEN date_trunc('quarter', order_date) END::DATE,
            count(*), count(DISTINCT store_id), count(DISTINCT product_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'all']) AS grain FROM {ORDERS_WITH_PRODUCT})
        GROUP BY ALL"""
    )
    expected = {
        row[:4]: pytest.approx(row[4:], rel=0.05) for row in expected.fetchall()
    }
    assert {
        r[:4]: r[4:] for r in collect_rows(queries.approx_reach_rollup(spark, data_dir))
    } == expected


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = (
        load_matched_order_lines(data_dir)
        .groupby(["store_type", "category"])
        .total_value
    )
    estimated = collect_rows(queries.approx_order_value_quartiles(spark, data_dir))
    assert len(estimated) == groups.ngroups
    for store_type, category, count, *quartiles in estimated:
        values = groups.get_group((store_type, category))
        assert count == len(values)
        for probability, quartile in zip((0.25, 0.5, 0.75), map(float, quartiles)):
            assert (values == quartile).any()
            assert (values < quartile).sum() <= (probability + 0.002) * count + 1
            assert (values <= quartile).sum() >= (probability - 0.002) * count - 1


@pytest.mark.parametrize("partitions", [1, 11])
def test_frequent_products_are_found_when_cardinality_exceeds_sketch_size(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(estimates, "_TASKS_PER_MERGE", 3)
    row_id = F.col("id")
    heavy_hitter_id = (
        F.when(row_id < 1001, -1).when(row_id < 1500, -2).when(row_id > 350_000, -3)
    )
    product_id = heavy_hitter_id.otherwise(row_id)
    orders_df = spark.range(0, 500_000, 1, partitions).select(
        product_id.alias("product_id")
    )
    actual = sorted(collect_rows(estimates.approx_frequent_products(orders_df)))
    assert [(row[0], row[2]) for row in actual] == [(-3, 500_000), (-1, 500_000)]
    assert [row[1] for row in actual] == pytest.approx([149_999, 1001], abs=125)


def test_quantity_model_solves_likelihood_equations(spark, data_dir):
    groups = load_matched_order_lines(
        data_dir, "quantity > 0 AND avg_sales_multiplier > 0"
    ).groupby("category")
    fits = collect_rows(queries.order_quantity_model(spark, data_dir))
    assert {fit[0]: fit[1] for fit in fits} == groups.size().to_dict()
    for category, _, base, exponent, dispersion in fits:
        lines = groups.get_group(category)
        quantity = lines.quantity.astype(float)
        multiplier = lines.avg_sales_multiplier
        if multiplier.nunique() < 2:
            assert base is exponent is dispersion is None
            continue
        fitted = base * multiplier**exponent
        assert fitted.sum() == pytest.approx(quantity.sum(), rel=1e-9)
        assert fitted @ np.log(multiplier) == pytest.approx(
            quantity @ np.log(multiplier), rel=1e-9
        )
        assert dispersion == pytest.approx(
            ((quantity - fitted) ** 2 / fitted).mean(), rel=1e-9
        )


def test_value_model_matches_least_squares(spark, data_dir):
    features = ["quantity", "unit_price", "avg_sales_multiplier"]
    positive_filter = " AND ".join(f"{name} > 0" for name in [*features, "total_value"])
    expected = []
    for category, lines in load_matched_order_lines(data_dir, positive_filter).groupby(
        "category"
    ):
        design_matrix = np.c_[np.ones(len(lines)), np.log(lines[features])]
        target = np.log(lines.total_value)
        weights, _, rank, _ = np.linalg.lstsq(design_matrix, target)
        rmse = np.sqrt(np.mean((design_matrix @ weights - target) ** 2))
        fit = (np.exp(weights[0]), *weights[1:], rmse) if rank == 4 else (None,) * 5
        expected.append((category, len(lines), *fit))
    assert_same_rows(collect_rows(queries.order_value_model(spark, data_dir)), expected)


def test_value_model_returns_nulls_for_collinear_features(spark):
    star = make_star_schema(
        spark,
        products=[make_product(product_id, product_id**2) for product_id in (2, 3, 7)],
        stores=[store(1), store(2, multiplier=2)],
        orders=[
            order(1, s, p, quantity=p, value=s + p) for s in (1, 2) for p in (2, 3, 7)
        ],
    )
    assert collect_rows(regression.order_value_model(star)) == [
        ("Snacks", 6, *[None] * 5)
    ]


def reference_store_effects(data_dir: str) -> dict[int, float]:
    lines = load_matched_order_lines(
        data_dir, "quantity > 0 AND total_value > 0 AND unit_price > 0"
    )
    log_markup = np.log(
        lines.total_value / lines.quantity / lines.unit_price
    ).to_numpy()
    store_idx, store_ids = pd.factorize(lines.store_id)
    product_idx, _ = pd.factorize(lines.product_id)
    product_effects = np.zeros(product_idx.max() + 1)
    for _ in range(5000):
        store_effects = np.bincount(
            store_idx, log_markup - product_effects[product_idx]
        ) / np.bincount(store_idx)
        product_effects = np.bincount(
            product_idx, log_markup - store_effects[store_idx]
        ) / np.bincount(product_idx)
    return dict(zip(store_ids, np.exp(store_effects)))


def test_price_levels_match_converged_alternating_means(spark, data_dir):
    levels_df = queries.store_price_levels(spark, data_dir).select(
        "store_id", "price_level"
    )
    assert dict(collect_rows(levels_df)) == pytest.approx(
        reference_store_effects(data_dir), rel=1e-7
    )


def test_price_levels_converge_on_path_graph_with_isolated_store(spark, tmp_path):
    connected_orders = [
        order(1, s, p, value=10 + s * s + 7 * p) for s in range(6) for p in (s, s + 1)
    ]
    tables = {
        PRODUCTS: [make_product(product_id) for product_id in range(9)],
        STORES: [store(store_id) for store_id in range(7)],
        ORDERS: [*connected_orders, order(2, 6, 8, value=30)],
    }
    input_dir = write_tables(tmp_path, tables)
    levels_df = store_price_levels(Star.from_folder(spark, input_dir), max_passes=10)
    actual = dict(collect_rows(levels_df.select("store_id", "price_level")))
    assert actual == pytest.approx(reference_store_effects(input_dir), rel=1e-7)


def test_segments_are_compact_deterministic_and_persisted(spark, data_dir, warehouse):
    sales = load_matched_order_lines(data_dir, "total_value > 0")
    sales = sales.pivot_table(
        "total_value", "store_id", "category", "sum", fill_value=0
    )
    profiles = sales.div(sales.sum(axis=1), axis=0)
    star = Star.from_folder(spark, data_dir)
    segments_df = segment_stores(star, warehouse)
    stores = to_pandas(segments_df).set_index("store_id").sort_index()
    assert list(stores.segment.unique()) == [1, 2, 3, 4, 5]
    assert stores.revenue.to_dict() == pytest.approx(sales.sum(axis=1).to_dict())

    centroids = profiles.groupby(stores.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(stores)), stores.segment - 1]
    assert list(stores.distance) == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()

    assert_same_rows(
        collect_rows(assign_store_segments(star, warehouse)), collect_rows(segments_df)
    )
    repartitioned_star = Star(lambda table: star.read(table).repartition(5))
    assert_same_rows(
        collect_rows(segment_stores(repartitioned_star, warehouse)),
        collect_rows(segments_df),
    )


@pytest.mark.parametrize("profiles", [1, 3])
def test_segment_count_is_capped_by_distinct_profiles(spark, warehouse, profiles):
    lines = [
        order(
            1,
            store_id,
            product_id,
            value=(store_id + 1) * (0.1 + product_id * (store_id % profiles)),
        )
        for store_id in range(9)
        for product_id in (0, 1)
    ]
    products = [make_product(0), make_product(1, category="Health")]
    star = make_star_schema(
        spark, products=products, stores=[store(s) for s in range(9)], orders=lines
    )
    segments_df = segment_stores(star, warehouse).select(
        "store_id", "segment", "distance"
    )
    assert_same_rows(
        collect_rows(segments_df), [(s, s % profiles + 1, 0) for s in range(9)]
    )


def test_forecast_has_correct_actuals_and_baselines(spark, data_dir):
    expected_sql = f"""
        WITH lines AS (
            SELECT *, order_date - ({LATEST_DAY} - 27) AS day, unnest([0, 7, 14, 21]) AS start
            FROM {ORDERS_WITH_STORE_AND_PRODUCT} WHERE quantity > 0)
        SELECT store_id, category, {LATEST_DAY} - 27 + start,
            sum(if(day BETWEEN start AND start + 6, quantity, 0)),
            sum(if(day BETWEEN -28 AND -1, quantity, 0)) / 4
        FROM lines GROUP BY store_id, category, start HAVING min(day) < 0"""
    rows = collect_rows(queries.weekly_demand_forecast(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(data_dir).sql(expected_sql).fetchall(),
    )
    assert all(0 <= row[-1] < np.inf for row in rows)


@pytest.mark.parametrize("last_day", ["2025-12-31", "2025-08-15", "2025-02-10"])
def test_forecast_outperforms_baseline_on_holdout_weeks(spark, medium_data, last_day):
    star = Star.from_folder(spark, medium_data)
    star.orders = star.orders.where(F.col("order_date") <= last_day)
    forecast = to_pandas(weekly_demand_forecast(star))
    squared_errors = (
        forecast[["forecast_units", "baseline_units"]].sub(
            forecast.actual_units, axis=0
        )
        ** 2
    )
    assert squared_errors.forecast_units.sum() < squared_errors.baseline_units.sum()


def test_holdout_data_does_not_leak_into_forecasts_or_scores(spark, small_data):
    def perturb_holdout(holdout_days: int, column: str) -> Star:
        star = Star.from_folder(spark, small_data)
        latest_date = star.orders.agg(F.max("order_date")).first()[0]
        is_holdout = F.col("order_date") > latest_date - timedelta(days=holdout_days)
        star.orders = star.orders.withColumn(
            column, F.when(is_holdout, 7).otherwise(F.col(column))
        )
        return star

    models = [
        (weekly_demand_forecast, 28, "quantity", "actual_units"),
        (assortment_recommendations, 90, "product_id", "hit"),
    ]
    for model, holdout_days, column, label_column in models:
        before = sorted(
            collect_rows(model(perturb_holdout(0, column)).drop(label_column))
        )
        after = sorted(
            collect_rows(
                model(perturb_holdout(holdout_days, column)).drop(label_column)
            )
        )
        assert before == after


def reference_popularity_ranking(data_dir: str) -> list[tuple]:
    lines = load_matched_order_lines(data_dir)
    train_codes_by_store = lines[lines.age >= 90].groupby("store_id").psku_code.agg(set)
    holdout_pairs = set(
        zip(lines[lines.age < 90].store_id, lines[lines.age < 90].psku_code)
    )
    store_counts = Counter(code for codes in train_codes_by_store for code in codes)
    ranking = sorted(store_counts, key=lambda code: (-store_counts[code], code))
    return [
        (
            store_id,
            position,
            code,
            store_counts[code],
            (store_id, code) in holdout_pairs,
        )
        for store_id, codes in train_codes_by_store.items()
        for position, code in enumerate(
            [c for c in ranking if c not in codes][:10], start=1
        )
    ]


def test_recommendations_match_brute_force_scoring(spark, medium_data):
    lines = load_matched_order_lines(medium_data, "age >= 90")
    category_counts = pd.crosstab(lines.store_id, lines.category)
    expected_counts = np.outer(
        category_counts.sum(axis=1), category_counts.sum() / len(lines)
    )
    affinities = (
        ((category_counts + PRIOR_LINES) / (expected_counts + PRIOR_LINES))
        .stack()
        .rename("taste")
    )
    family_popularity = (
        lines.groupby(["psku_code", "category"]).store_id.nunique().rename("stores")
    )
    pairs = (
        affinities.reset_index()
        .merge(family_popularity.reset_index())
        .eval("score = stores * taste")
    )
    purchased_pairs = set(zip(lines.store_id, lines.psku_code))
    candidates = pairs[
        [pair not in purchased_pairs for pair in zip(pairs.store_id, pairs.psku_code)]
    ]
    ranked = candidates.sort_values(
        ["score", "psku_code"], ascending=[False, True]
    ).groupby("store_id")

    recommendations = to_pandas(queries.assortment_recommendations(spark, medium_data))
    columns = ["store_id", "psku_code", "score"]
    assert_same_rows(
        recommendations[columns].values.tolist(),
        ranked.head(10)[columns].values.tolist(),
    )
    assert recommendations.hit.sum() >= sum(
        row[-1] for row in reference_popularity_ranking(medium_data)
    )


@pytest.mark.parametrize(
    "job", [queries.assortment_recommendations, queries.store_price_levels]
)
def test_model_output_is_unchanged_without_broadcast_joins(spark, awkward_data, job):
    expected = collect_rows(job(spark, awkward_data))
    with disable_broadcast_joins(spark):
        assert_same_rows(collect_rows(job(spark, awkward_data)), expected)


def test_recommendations_learn_strong_category_affinity(spark, tmp_path):
    rng = random.Random(5)

    def sample_product_id(store_id: int) -> int:
        base_product_id = 6 * rng.randrange(150)
        return base_product_id + (
            store_id % 6 if rng.random() < 0.9 else rng.randrange(6)
        )

    tables = {
        PRODUCTS: [
            make_product(n, category=CATEGORIES[n % 6], psku_code=f"F{n}")
            for n in range(900)
        ],
        STORES: [store(store_id) for store_id in range(60)],
        ORDERS: [
            order(
                1, store_id, sample_product_id(store_id), DEFAULT_DATE + timedelta(days)
            )
            for store_id in range(60)
            for days in range(0, 360, 2)
        ],
    }
    input_dir = write_tables(tmp_path, tables)
    recommendations = to_pandas(queries.assortment_recommendations(spark, input_dir))
    assert recommendations.hit.sum() > 2 * sum(
        row[-1] for row in reference_popularity_ranking(input_dir)
    )
    ranked = recommendations.sort_values(
        ["store_id", "score", "psku_code"], ascending=[True, False, True]
    )
    assert list(ranked.position) == list(range(1, 11)) * 60
    assert recommendations.merge(
        load_matched_order_lines(input_dir, "age >= 90"), on=["store_id", "psku_code"]
    ).empty


def test_price_level_iterations_do_not_shuffle_per_product_rows(spark, tmp_path):
    # Each product is sold by two adjacent stores in a path graph, so convergence takes one iteration per store.
    product_ids = range(2000)
    store_product_pairs = [
        (product_id % 5 + offset, product_id)
        for product_id in product_ids
        for offset in (0, 1)
    ]
    tables = {
        ORDERS: [
            order(i, *pair, value=10 * (pair[0] + 1))
            for i, pair in enumerate(store_product_pairs)
        ],
        PRODUCTS: [make_product(product_id) for product_id in product_ids],
        STORES: [store(store_id) for store_id in range(6)],
    }
    star = Star.from_folder(spark, write_tables(tmp_path, tables))
    with measured(spark) as metrics:
        levels = to_pandas(store_price_levels(star)).sort_values("store_id").price_level
    assert list(levels / levels.min()) == pytest.approx([1, 2, 3, 4, 5, 6])
    assert metrics.rows_shuffled < 2.5 * len(store_product_pairs)
