"""DuckDB reference queries that the tests compare with each stream's final result."""

from __future__ import annotations

from shelfspark.plans.sql_fragments import (
    LEDGER_COLUMNS,
    LEDGER_HIGH_WATERMARK,
    VALID_DELIVERY,
    ORDERS_WITH_STORE,
    percent,
)

STREAM_TRANSACTIONS = f"""
SELECT 2 * (order_id - 1) + unnest([1, 2]) AS transaction_id, {LEDGER_COLUMNS}
FROM retail_orders WHERE order_id > {LEDGER_HIGH_WATERMARK}
"""

STREAM_TRANSACTION_AUDIT = """
SELECT order_date, count(order_date) AS orders, coalesce(sum(copies), 0)::BIGINT AS transactions,
    count(order_date) FILTER (copies = 2) AS complete_orders,
    count(order_date) FILTER (copies IS NULL) AS unposted_orders,
    count(order_date) FILTER (copies <> 2) AS irregular_orders
FROM retail_orders
FULL JOIN (SELECT order_id, count(*) AS copies FROM retail_transactions GROUP BY 1) USING (order_id)
GROUP BY order_date
"""

STREAM_DAILY_VOLUME = f"""
SELECT order_date, store_type, count(*) AS daily_orders, sum(total_value) AS daily_revenue,
    avg(total_value) AS avg_order_value, count(DISTINCT store_id) AS stores_ordering
FROM {ORDERS_WITH_STORE} GROUP BY ALL
"""

STREAM_ORDERING_SPELLS = f"""
WITH days AS (
    SELECT store_id, cycle_days, order_date, count(*) AS orders, sum(total_value) AS revenue
    FROM {ORDERS_WITH_STORE} GROUP BY ALL),
gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY store_id ORDER BY order_date) AS gap
    FROM days),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > cycle_days) OVER (PARTITION BY store_id ORDER BY order_date) AS spell
    FROM gaps)
SELECT store_id, min(order_date) AS first_date, max(order_date) AS last_date,
    count(*) AS order_days, sum(orders)::BIGINT AS orders, sum(revenue) AS revenue
FROM numbered GROUP BY store_id, spell
"""

STREAM_FEED_MONITOR = f"""
WITH deliveries AS (
    SELECT received_at::DATE AS received_date, copies, {VALID_DELIVERY} AS is_valid,
        received_at::DATE - order_date AS delay
    FROM (SELECT *, count(*) AS copies FROM order_feed GROUP BY ALL))
SELECT received_date, count(*) AS deliveries, sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (NOT is_valid) AS invalid, count(*) FILTER (is_valid AND delay > 0) AS late,
    (max(delay) FILTER (is_valid AND delay > 0))::INT AS max_delay_days
FROM deliveries GROUP BY received_date
"""

STREAM_BRAND_MARKET_SHARE = f"""
WITH latest AS (
    SELECT * FROM order_feed WHERE {VALID_DELIVERY}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_id DESC) = 1)
SELECT *,
    {percent("revenue", "sum(revenue) OVER (PARTITION BY category)")} AS category_market_share_pct
FROM (SELECT category, brand, count(*) AS orders, sum(quantity)::BIGINT AS units,
        sum(total_value) AS revenue
      FROM latest JOIN retail_products USING (product_id) GROUP BY ALL)
"""
