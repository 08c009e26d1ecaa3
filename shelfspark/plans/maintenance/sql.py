"""What each upkeep job returns, stated as plain SQL for DuckDB. The tests compare the two."""

from __future__ import annotations

from shelfspark.plans.sql_fragments import (
    VALIDATED_TABLE_CTES,
    MERGED_FACT_CTES,
    MONTH,
    ORDERS_WITH_PRODUCT,
)
from shelfspark.schema import ORDERS, TRANSACTIONS

CLUSTER_FACT_TABLES = f"""
SELECT table_name, {MONTH} AS month, count(*) AS row_count, count(DISTINCT store_id) AS stores,
    min(order_date) AS first_date, max(order_date) AS last_date, sum(quantity)::BIGINT AS units,
    sum(total_value) AS total_value
FROM (SELECT 'orders' AS table_name, store_id, order_date, quantity, total_value FROM retail_orders
      UNION ALL SELECT 'transactions', store_id, date, quantity, value FROM retail_transactions)
GROUP BY ALL
"""

REFRESH_MONTHLY_MART = f"""
SELECT {MONTH} AS month, store_id, category, count(*) AS orders, sum(quantity)::BIGINT AS units,
    sum(total_value) AS revenue
FROM {ORDERS_WITH_PRODUCT} GROUP BY ALL
"""

NUMBER_ORDER_LINES = """
SELECT order_id, order_date, store_id,
    row_number() OVER (PARTITION BY store_id, order_date ORDER BY order_id) AS line_no,
    row_number() OVER (ORDER BY order_date, store_id, order_id) AS new_order_id
FROM retail_orders
"""

CAP_ORDERS_BY_WHOLE_DAYS = """
SELECT * EXCLUDE (created_timestamp) FROM retail_orders
QUALIFY count(*) OVER () < 2 OR rank() OVER (ORDER BY order_date) - 1 < count(*) OVER () // 2
"""

QUARANTINE_BROKEN_ROWS = f"""{VALIDATED_TABLE_CTES}
FROM (SELECT 'products' AS table_name, product_id AS row_id, reason FROM products
      UNION ALL SELECT 'stores', store_id, reason FROM stores
      UNION ALL SELECT 'orders', order_id, reason FROM orders
      UNION ALL SELECT 'transactions', transaction_id, reason FROM transactions)
WHERE reason IS NOT NULL
"""

# The statistics after the upkeep, with exact counts where the job has estimates.
EXACT_FACT_STATISTICS = MERGED_FACT_CTES + " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, month, '{column}' AS column_name,
        count(*) FILTER (is_live) AS row_count,
        count(*) FILTER (is_live AND {column} IS NULL) AS null_count,
        (min({column}) FILTER (is_live))::VARCHAR AS min_value,
        (max({column}) FILTER (is_live))::VARCHAR AS max_value,
        count(DISTINCT {column}) FILTER (is_live) AS distinct_estimate,
        coalesce(bool_or(versions = 1), false) AS changed
    FROM (
        SELECT * EXCLUDE (is_live), date_trunc('month', {table.day_column})::DATE AS month,
            bool_or(is_live) AS is_live, count(*) AS versions
        FROM (SELECT *, true AS is_live FROM {live} UNION ALL
              SELECT {", ".join(table.supplied_columns)}, false FROM {table.input_name})
        GROUP BY ALL)
    GROUP BY ROLLUP (month) HAVING month IS NULL OR bool_or(is_live)"""
    for table, live in ((ORDERS, "merged"), (TRANSACTIONS, "posted"))
    for column in table.supplied_columns
)
