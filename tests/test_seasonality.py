from __future__ import annotations

from datetime import date, timedelta

import pytest

from shelfspark.plans.insights.seasonality import seasonal_effects
from tests.datasets import order, make_product, make_star_schema

MONDAY = date(2024, 1, 1)


def test_decomposes_linear_trend_and_weekly_seasonality(spark):
    days = [MONDAY + timedelta(i) for i in range(42)]
    order_lines = [
        order(i, day=day, value=i + 70 * (i % 7 == 5)) for i, day in enumerate(days)
    ]
    # The first day's only order line references an unknown product, so that day's revenue is 0.
    star = make_star_schema(
        spark,
        products=[make_product(1)],
        orders=[order(0, 1, 404, MONDAY), *order_lines[1:]],
    )
    rows = seasonal_effects(star, trend_days=7).orderBy("sales_date").collect()
    assert [row.sales_date for row in rows] == days
    for i, row in enumerate(rows):
        assert row.trend == (i + 10 if 3 <= i < 39 else None)
        assert row[4:] == pytest.approx((60 if i % 7 == 5 else -10, 0, i + 10))
    assert {row[3:] for row in seasonal_effects(star).collect()} == {(None,) * 4}
