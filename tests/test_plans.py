"""Tests for the query plan properties that scalability depends on."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from shelfspark.operators.joins import prepare_repeated_join
from shelfspark.plans.maintenance.history import cap_by_whole_days
from shelfspark.plans.reports import brands, formats, products, stores
from shelfspark.plans.reports.pack import STANDARD_REPORTS
from shelfspark.sources.star import Star
from tests.comparison import disable_broadcast_joins, get_query_plan, capture_job_plans


@pytest.fixture
def star(spark, small_data) -> Star:
    return Star.from_folder(spark, small_data)


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_report_runs_without_broadcasts_cross_joins_or_python_udfs(spark, star, name):
    with disable_broadcast_joins(spark):
        plan = capture_job_plans(lambda: STANDARD_REPORTS[name](star))
    assert not re.search("Broadcast|CartesianProduct|EvalPython|InPandas", plan)


def test_shared_rollup_prunes_unused_columns(star):
    assert set(
        re.findall("ReadSchema: (.*)", get_query_plan(brands.top_brands(star)))
    ) == {
        "struct<product_id:bigint,total_value:decimal(12,2)>",
        "struct<product_id:bigint,brand:string>",
    }


def test_small_dimensions_are_broadcast_without_shuffling_fact_table(star):
    plan = get_query_plan(star.lines(store=["store_type"], product=["category"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_top_n_reports_push_down_limits(star):
    assert "TakeOrderedAndProject" in get_query_plan(products.product_velocity(star))
    assert "WindowGroupLimit" in get_query_plan(formats.top_products_per_format(star))


def test_cutoff_date_filter_is_pushed_down_to_scan(star):
    assert "LessThanOrEqual(order_date" in get_query_plan(
        cap_by_whole_days(star.orders, 100)
    )


def test_hot_keys_are_sampled_once_per_table_and_key(spark, star):
    select_patch = patch.object(star.orders, "select", wraps=star.orders.select)
    with disable_broadcast_joins(spark), select_patch as select_spy:
        for _ in range(3):
            star.lines(store=["region"], product=["brand"])
    assert select_spy.call_count == 2


def test_regional_report_scans_orders_once_without_materializing(spark, star):
    with disable_broadcast_joins(spark):
        plans = capture_job_plans(lambda: stores.regional_performance(star))
    assert plans.count("retail_orders") == plans.count("== Physical Plan ==") == 1


def test_repeated_join_shuffles_only_the_dimension(spark, star):
    prices_df = star.products.select("product_id", "unit_price")
    with disable_broadcast_joins(spark):
        joined_df = prepare_repeated_join(
            star.orders, "product_id", prices_df, 120, "order_id"
        )(prices_df)
        plan = get_query_plan(joined_df, "simple")
        assert joined_df.count() == star.orders.join(prices_df, "product_id").count()
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
