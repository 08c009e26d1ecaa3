"""Tests that each validation check detects the defect it targets."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from shelfspark.plans.audits.orders import price_variance_audit
from shelfspark.schema import BRAND_POLICY
from tests.comparison import collect_rows
from tests.datasets import (
    DEFAULT_DATE,
    order,
    make_product,
    make_star_schema,
    store,
    make_transaction,
)

# The mobile store's average order value is exactly half the supermarket's, which is still valid.
VALID_TABLES = {
    "products": [make_product(1), make_product(2)],
    "stores": [store(1), store(2, "Mobile"), store(3, "Supermarket")],
    "orders": [order(1, 2, value=0.15), order(2, 3, value=0.1), order(3, 3, value=0.5)],
    "transactions": [make_transaction(1, order(1))],
}

DEFECTS = {
    "orphan_orders": ("orders", order(9, store_id=404)),
    "orphan_transactions": ("transactions", make_transaction(9, order(404))),
    "brand_violations": ("products", make_product(9, category="Health")),
    "small_families": ("products", make_product(9, psku_code="ALONE")),
    "null_products": ("products", make_product(9, sku=None, unit_price=None)),
    "bad_quantities": ("orders", order(9, quantity=0)),
    "bad_values": ("orders", order(9, value=0)),
    "first_date": ("orders", order(9, day=DEFAULT_DATE - timedelta(days=1))),
    "last_date": ("orders", order(9, day=DEFAULT_DATE + timedelta(days=1))),
    "mobile_ratio": ("orders", order(9, 2, value=0.16)),
}


def test_price_at_variance_threshold_is_not_flagged(spark):
    order_lines = [
        order(i, value=value) for i, value in enumerate([8.57, 8.58, 11.62, 11.63])
    ]
    star = make_star_schema(
        spark, products=[make_product(1, 10.1)], stores=[store(1)], orders=order_lines
    )
    flagged_df = price_variance_audit(star).select("order_id", "direction")
    assert sorted(collect_rows(flagged_df)) == [(0, "low"), (3, "high")]
