"""Tests that the denormalized sales table is built with one shuffle and supports data skipping."""

from __future__ import annotations

from shelfspark.plans.dashboards.drill_down import publish_sales_detail
from shelfspark.schema import PRODUCTS
from shelfspark.session import estimated_bytes
from shelfspark.sources.star import Star
from tests.comparison import broadcast_limit, measured, collect_rows
from tests.datasets import populate_order_history, make_dataframe, make_product

NUM_ORDER_LINES = 360_000
NUM_KNOWN_PRODUCTS = 15_000


def test_order_lines_are_shuffled_once_when_products_exceed_broadcast_threshold(
    spark, warehouse
):
    products_df = make_dataframe(
        spark, PRODUCTS, [make_product(i) for i in range(NUM_KNOWN_PRODUCTS)]
    )
    populate_order_history(warehouse, NUM_ORDER_LINES).publish("products", products_df)
    star = Star.from_warehouse(warehouse)
    with broadcast_limit(spark, estimated_bytes(star.stores)), measured(
        spark
    ) as metrics:
        published_df = publish_sales_detail(star, warehouse, "wide")
    assert (
        published_df.count() == NUM_ORDER_LINES
        and metrics.rows_shuffled < 1.2 * NUM_ORDER_LINES
    )

    store_sales_df = spark.table("wide.sales_detail").filter("store_id = 7")
    with measured(spark) as metrics:
        rows = collect_rows(store_sales_df.select("product_id", "sku_code"))
    assert (
        len(rows) == NUM_ORDER_LINES / 100
        and metrics.rows_read < 0.15 * NUM_ORDER_LINES
    )
    assert all(
        sku == (f"SKU{product_id}" if product_id < NUM_KNOWN_PRODUCTS else None)
        for product_id, sku in rows
    )
