"""Tests for reports and publishing, using hand-calculated results for eight order lines."""

from __future__ import annotations

from datetime import date

import pytest

from shelfspark.plans.publishing import publish_tables
from shelfspark.plans.reports import (
    brands,
    formats,
    overview,
    periods,
    products,
    stores,
)
from shelfspark.plans.reports.pack import STANDARD_REPORTS, publish_reports
from shelfspark.sources.warehouse import Warehouse
from tests.comparison import collect_rows
from tests.datasets import money, order, make_product, make_star_schema, store


@pytest.fixture(scope="module")
def star(spark):
    return make_star_schema(
        spark,
        products=[
            make_product(1, 10, weight_unit="ML"),
            make_product(2, 20, weight_unit="G"),
            make_product(3, 25, brand="Bolt", psku_code="FAM2"),
            make_product(4, 100, brand="Bolt", psku_code="FAM3", category="Health"),
        ],
        stores=[
            store(1, "Hypermarket"),
            store(2, "Supermarket"),
            store(3, "Mobile"),
            store(4),
        ],
        orders=[
            order(1, 1, 1, date(2023, 6, 4), 5, 49.99),
            order(2, 1, 4, date(2023, 6, 4), 10, 2000),
            order(3, 1, 3, date(2023, 6, 4), 2, 50),
            order(4, 2, 1, date(2023, 6, 5), 10, 150.01),
            order(5, 2, 3, date(2023, 8, 4), 4, 150),
            order(6, 3, 2, date(2023, 8, 6), 1, 8),
            order(7, 3, 3, date(2023, 8, 6), 1, 8),
            order(8, 2, 4, date(2024, 1, 1), 4, 600),
        ],
    )


def test_brands_with_equal_revenue_share_a_rank(star):
    snacks_df = brands.brand_market_share(star).filter("category = 'Snacks'")
    shares_df = snacks_df.select(
        "brand", "category_market_share_pct", "rank_in_category"
    )
    assert collect_rows(shares_df) == [("Acme", 50, 1), ("Bolt", 50, 1)]


def test_top_products_include_ties_at_cutoff(star):
    top_products_df = formats.top_products_per_format(star, places=1)
    assert [row.store_type for row in top_products_df.collect()].count("Mobile") == 2


def test_quartiles_are_interpolated(star):
    hypermarket = stores.format_comparison(star).first()
    assert hypermarket[-3:] == pytest.approx((49.995, 50, 1025))


def test_sunday_has_index_zero_and_padded_name(star):
    assert periods.daily_volume(star).first()[:3] == (date(2023, 6, 4), 0, "Sunday   ")


def test_monthly_growth_skips_months_without_sales(star):
    growth = [row.mom_growth_pct for row in periods.category_growth(star).collect()]
    assert growth == [None, None, money(-33.6), -70]


def test_price_segment_lower_bound_is_inclusive(star):
    segments_df = overview.price_segments(star).select("price_segment", "order_count")
    assert collect_rows(segments_df) == [
        ("₹0-50", 3),
        ("₹50-100", 1),
        ("₹100-200", 2),
        ("₹500-1000", 1),
        ("₹2000+", 1),
    ]


def test_average_days_between_orders(star):
    velocity_df = products.product_velocity(star, min_lines=2)
    intervals_df = velocity_df.select("product_id", "avg_days_between_orders")
    assert collect_rows(intervals_df) == [(3, 31.5), (1, 1), (4, 211)]


def test_units_used_are_sorted_or_null(star):
    price_ladder_df = products.family_price_ladder(star, min_packs=1, limit=2)
    assert collect_rows(price_ladder_df.select("price_range_ratio", "units_used")) == [
        (2, "G, ML"),
        (1, None),
    ]


def test_cooccurrence_is_percentage_of_all_baskets(star):
    assert collect_rows(overview.category_cooccurrence(star)) == [
        ("Health", "Snacks", 1, 20)
    ]


def test_stores_are_ranked_before_limit_is_applied(spark):
    revenues = [90, 50, 50, 50, 10]
    star_schema = make_star_schema(
        spark,
        stores=[store(i) for i in range(len(revenues))],
        orders=[order(i, i, value=revenue) for i, revenue in enumerate(revenues)],
    )
    ranking_df = stores.store_ranking(star_schema, limit=2)
    actual_df = ranking_df.select(
        "store_id", "rank_within_type", "percentile_within_type"
    )
    assert collect_rows(actual_df) == [(0, 1, 100), (1, 2, 25)]


def test_selected_reports_are_overwritten_and_queryable_via_sql(spark, star, warehouse):
    for _ in range(2):
        totals_df = publish_reports(star, warehouse, ["top_brands"], "published")
    assert collect_rows(totals_df) == [("top_brands", 2, 3016)]
    assert collect_rows(spark.sql("FROM published.top_brands")) == [
        ("Bolt", 2808),
        ("Acme", 208),
    ]
    assert warehouse.table_names == ["top_brands"] and len(STANDARD_REPORTS) == 24
    with pytest.raises(ValueError, match="unknown reports: nonsense"):
        publish_reports(star, warehouse, ["nonsense"])


def test_report_failure_preserves_previously_published_tables(spark, star, warehouse):
    def failing_report(_):
        raise InterruptedError

    publish_tables(star, warehouse, [brands.top_brands], "editions")
    with pytest.raises(InterruptedError):
        publish_tables(
            make_star_schema(spark),
            warehouse,
            [brands.top_brands, failing_report],
            "editions",
        )
    assert Warehouse(spark, warehouse.root).read("top_brands").count() == 2
    assert spark.table("editions.top_brands").count() == 2
