"""What each dashboard table holds, stated as plain SQL for DuckDB. The tests compare the two."""

from __future__ import annotations

from shelfspark.plans.sql_fragments import (
    VALIDATED_TABLE_CTES,
    MERGED_FACT_CTES,
    MONTH,
    VALID_DELIVERY,
    ORDERS_WITH_PRODUCT,
    ORDERS_WITH_STORE,
    percent,
)

SALES_OVERVIEW = f"""
SELECT 'month' AS level, {MONTH} AS month, count(*) AS orders, sum(quantity)::BIGINT AS units,
    sum(total_value) AS revenue
FROM retail_orders GROUP BY 2
UNION ALL
SELECT 'total', NULL, count(*), coalesce(sum(quantity), 0)::BIGINT, coalesce(sum(total_value), 0)
FROM retail_orders
"""

STORE_PERFORMANCE = """
SELECT store_type, count(DISTINCT store_id) AS stores,
    count(DISTINCT store_id) FILTER (order_id IS NOT NULL) AS active_stores,
    count(order_id) AS orders, coalesce(sum(total_value), 0) AS revenue,
    avg(total_value) AS avg_order_value
FROM retail_stores LEFT JOIN retail_orders USING (store_id) GROUP BY ALL
"""

REGIONAL_BREAKDOWN = f"""
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level,
    state, city, count(DISTINCT store_id) AS stores, count(*) AS orders,
    sum(total_value) AS revenue
FROM {ORDERS_WITH_STORE} GROUP BY ROLLUP (state, city) HAVING count(*) > 0
"""

PRODUCT_HIERARCHY = f"""
SELECT CASE grouping(category, brand, psku_code, sku_code)
        WHEN 0 THEN 'sku' WHEN 1 THEN 'family' WHEN 3 THEN 'brand' WHEN 7 THEN 'category'
        ELSE 'total' END AS level,
    category, brand, psku_code, sku_code, count(*) AS orders, sum(quantity)::BIGINT AS units,
    sum(total_value) AS revenue
FROM {ORDERS_WITH_PRODUCT} GROUP BY ROLLUP (category, brand, psku_code, sku_code) HAVING count(*) > 0
"""

PERIOD_OVER_PERIOD = f"""
WITH periods AS (
    SELECT 'day' AS grain, order_date AS period_start, count(*) AS orders,
        sum(total_value) AS revenue
    FROM retail_orders GROUP BY 2
    UNION ALL
    SELECT 'month', {MONTH}, count(*), sum(total_value) FROM retail_orders GROUP BY 2)
SELECT *, {percent("orders - prev_orders", "prev_orders")} AS orders_change_pct,
    {percent("revenue - prev_revenue", "prev_revenue")} AS revenue_change_pct
FROM (SELECT *, lag(orders) OVER in_time AS prev_orders, lag(revenue) OVER in_time AS prev_revenue
      FROM periods WINDOW in_time AS (PARTITION BY grain ORDER BY period_start))
"""

TRANSACTION_AUDIT = """
WITH posted AS (
    SELECT count(transaction_id) AS copies
    FROM retail_orders LEFT JOIN retail_transactions USING (order_id) GROUP BY order_id),
counted AS (
    SELECT count(*) AS orders, (SELECT count(*) FROM retail_transactions) AS transactions,
        (SELECT count(*) FROM retail_transactions ANTI JOIN retail_orders USING (order_id))
            AS orphan_transactions,
        count(*) FILTER (copies = 0) AS orders_with_none,
        count(*) FILTER (copies = 1) AS orders_with_one,
        count(*) FILTER (copies = 2) AS orders_with_two,
        count(*) FILTER (copies > 2) AS orders_with_more
    FROM posted)
SELECT orders, transactions, transactions / nullif(orders, 0) AS ratio,
    transactions = 2 * orders AS ratio_ok, * EXCLUDE (orders, transactions),
    orphan_transactions = 0 AND orders_with_two = orders AS passed
FROM counted
"""

PUBLISH_SALES_DETAIL = f"""
SELECT order_id, store_id, product_id, order_date, {MONTH} AS month, quantity, total_value,
    store_type, region, state, city, area_type, category, sub_category, brand, sub_brand, psku,
    psku_code, sku, sku_code, unit_price AS list_price
FROM retail_orders
LEFT JOIN retail_stores USING (store_id) LEFT JOIN retail_products USING (product_id)
"""

DRILL_DOWN_SALES = f"""
WITH accepted AS (
    SELECT * FROM order_feed ANTI JOIN retail_orders USING (order_id) WHERE {VALID_DELIVERY}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_id) = 1),
sold AS (
    SELECT store_id, order_date AS sales_date, count(*) AS orders, sum(quantity)::BIGINT AS units,
        sum(total_value) AS revenue
    FROM (FROM retail_orders UNION ALL BY NAME FROM accepted) GROUP BY ALL),
posted AS (
    SELECT store_id, date AS sales_date, count(*) AS ledger_rows, sum(value) AS ledger_value
    FROM retail_transactions GROUP BY ALL),
days AS (
    SELECT store_id, sales_date, coalesce(orders, 0) AS orders, coalesce(units, 0) AS units,
        coalesce(revenue, 0) AS revenue, coalesce(ledger_rows, 0) AS ledger_rows,
        coalesce(ledger_value, 0) AS ledger_value
    FROM sold FULL JOIN posted USING (store_id, sales_date))
SELECT 'period' AS selection, * FROM days WHERE sales_date BETWEEN '2025-04-15' AND '2025-12-15'
UNION ALL
SELECT 'store', * FROM days
WHERE store_id = (SELECT store_id FROM retail_orders GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""

_DASHBOARD_UNION = f"""
SELECT dashboard, level, key_1, key_2, key_3, key_4, orders, revenue, transactions FROM (
    SELECT 'sales_overview' AS dashboard, month::VARCHAR AS key_1, * FROM ({SALES_OVERVIEW})
    UNION ALL BY NAME
    SELECT 'store_performance' AS dashboard, store_type AS key_1, * FROM ({STORE_PERFORMANCE})
    UNION ALL BY NAME
    SELECT 'regional_breakdown' AS dashboard, state AS key_1, city AS key_2, *
    FROM ({REGIONAL_BREAKDOWN})
    UNION ALL BY NAME
    SELECT 'product_hierarchy' AS dashboard, category AS key_1, brand AS key_2, psku_code AS key_3,
        sku_code AS key_4, *
    FROM ({PRODUCT_HIERARCHY})
    UNION ALL BY NAME
    SELECT 'period_over_period' AS dashboard, grain AS level, period_start::VARCHAR AS key_1, *
    FROM ({PERIOD_OVER_PERIOD})
    UNION ALL BY NAME
    SELECT 'transaction_audit' AS dashboard, * FROM ({TRANSACTION_AUDIT}))
"""
_VALID_TABLE_CTES = ", ".join(
    f"retail_{name} AS (SELECT * EXCLUDE (reason) FROM {name} WHERE reason IS NULL)"
    for name in ("products", "stores", "orders", "transactions")
)

# Each inner WITH gives the tables' names to their next state.
KEEP_DASHBOARDS_CURRENT = f"""{MERGED_FACT_CTES}
SELECT 1 AS edition, * FROM ({_DASHBOARD_UNION})
UNION ALL FROM (
    WITH retail_orders AS (FROM merged), retail_transactions AS (FROM posted)
    SELECT 2, * FROM ({_DASHBOARD_UNION})
    UNION ALL FROM ({VALIDATED_TABLE_CTES} FROM (WITH {_VALID_TABLE_CTES} SELECT 3, * FROM ({_DASHBOARD_UNION}))))
"""
