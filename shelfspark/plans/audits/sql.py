"""What each audit returns, stated as plain SQL for DuckDB. The tests compare the two."""

from __future__ import annotations

from collections.abc import Iterator

from shelfspark.plans.sql_fragments import (
    ALLOWED_PAIRS,
    LATEST_DAY,
    LEDGER_HIGH_WATERMARK,
    LISTED_BRANDS,
    ORDERS_WITH_STORE_AND_PRODUCT,
    ORDERS_WITH_STORE,
)
from shelfspark.schema import STAR_TABLES, Table

CATALOG_POLICY_GATE = f"""
SELECT product_id, sku_code, sku, brand, category,
    if(brand IN (SELECT brand FROM {LISTED_BRANDS}), 'category_not_allowed', 'unlisted_brand')
        AS reason
FROM retail_products ANTI JOIN {ALLOWED_PAIRS} USING (brand, category)
"""

BRAND_CATEGORY_VIOLATIONS = f"""
SELECT brand, category, count(*) AS sku_count
FROM ({CATALOG_POLICY_GATE}) WHERE reason = 'category_not_allowed' GROUP BY ALL
"""

CATALOG_PROFILE = """
WITH families AS (
    SELECT 'category' AS level, category, count(*) AS packs
    FROM retail_products GROUP BY category, psku_code
    UNION ALL SELECT 'total', NULL, count(*) FROM retail_products GROUP BY psku_code
    UNION ALL SELECT 'total', NULL, NULL)
SELECT level, category, coalesce(sum(packs), 0)::BIGINT AS sku_count, count(packs) AS family_count,
    count(*) FILTER (packs = 1) AS single_sku_families, avg(packs) AS skus_per_family
FROM families GROUP BY ALL
ORDER BY sku_count DESC, level DESC, category
"""

ORDER_PROFILE = f"""
SELECT 'format' AS level, store_type, count(*) AS orders, min(order_date) AS first_date,
    max(order_date) AS last_date, avg(total_value) AS avg_order_value
FROM {ORDERS_WITH_STORE} GROUP BY store_type
UNION ALL
SELECT 'total', NULL, count(*), min(order_date), max(order_date), avg(total_value)
FROM retail_orders
ORDER BY avg_order_value DESC, level, store_type
"""

ORPHAN_ORDERS = """
SELECT * EXCLUDE (created_timestamp),
    store_id NOT IN (SELECT store_id FROM retail_stores) AS unknown_store,
    product_id NOT IN (SELECT product_id FROM retail_products) AS unknown_product
FROM retail_orders WHERE unknown_store OR unknown_product
"""

REPEATED_ORDER_LINES = """
SELECT *, total_value::DECIMAL(22,2) * (copies - 1) AS excess_value
FROM (SELECT store_id, product_id, order_date, quantity, total_value, count(*) AS copies,
        min(order_id) AS first_order_id, max(order_id) AS last_order_id
      FROM retail_orders GROUP BY ALL HAVING copies > 1)
"""

PRICE_VARIANCE_AUDIT = f"""
SELECT *, total_value::DOUBLE / expected_value::DOUBLE AS price_ratio,
    if(total_value < expected_value, 'low', 'high') AS direction
FROM (SELECT order_id, store_id, product_id, total_value,
        quantity::DECIMAL(20,0) * unit_price * avg_sales_multiplier AS expected_value
      FROM {ORDERS_WITH_STORE_AND_PRODUCT} WHERE quantity > 0 AND unit_price > 0 AND avg_sales_multiplier > 0)
WHERE total_value NOT BETWEEN 0.85 * expected_value - 0.005 AND 1.15 * expected_value + 0.005
"""

CYCLE_ADHERENCE = f"""
WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY store_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT store_id, order_date FROM retail_orders))
SELECT store_id, cycle_days, count(order_date) AS order_days,
    count(*) FILTER (gap = cycle_days) AS on_cycle_gaps,
    count(*) FILTER (cycle_days > 0 AND gap > cycle_days AND gap % nullif(cycle_days, 0) = 0)
        AS skipped_gaps,
    count(gap) - on_cycle_gaps - skipped_gaps AS off_cycle_gaps,
    max(gap)::INT AS longest_gap, ({LATEST_DAY} - max(order_date))::INT AS days_silent
FROM retail_stores LEFT JOIN gaps USING (store_id) GROUP BY store_id, cycle_days
"""

TRANSACTION_RECONCILIATION = f"""
WITH matched AS (
    SELECT order_id, count(o.order_date) > 0 AS is_order, count(transaction_id) AS ledger_rows,
        count(*) FILTER (o.store_id <> t.store_id OR o.product_id <> t.product_id
            OR order_date <> date OR o.quantity <> t.quantity OR total_value <> value)
            AS differing_rows,
        coalesce(sum(value), 0) - 2 * coalesce(max(total_value), 0) AS value_gap
    FROM retail_orders o FULL JOIN retail_transactions t USING (order_id) GROUP BY 1)
SELECT order_id,
    CASE WHEN NOT is_order THEN 'orphan'
        WHEN ledger_rows = 0 AND order_id > {LEDGER_HIGH_WATERMARK} THEN 'pending'
        WHEN ledger_rows = 0 THEN 'missing'
        WHEN ledger_rows <> 2 THEN 'wrong_count'
        WHEN differing_rows > 0 THEN 'mismatch' END AS status,
    ledger_rows, differing_rows, value_gap
FROM matched WHERE status IS NOT NULL
"""

_FAMILY_SIZES = "(SELECT count(*) AS packs FROM retail_products GROUP BY psku_code)"
_IS_ZERO = "observed IS NOT DISTINCT FROM 0"

# Each check with what it observes and its pass rule.
_CHECKS = {
    "product_rows": ("count(*) FROM retail_products", "observed >= 100000"),
    "store_rows": ("count(*) FROM retail_stores", "NULL"),
    "order_rows": ("count(*) FROM retail_orders", "observed >= 900000000"),
    "transaction_rows": ("count(*) FROM retail_transactions", "NULL"),
    "orphan_orders": (
        "count(*) FROM retail_orders ANTI JOIN retail_stores USING (store_id)",
        _IS_ZERO,
    ),
    "orphan_transactions": (
        "count(*) FROM retail_transactions ANTI JOIN retail_orders USING (order_id)",
        _IS_ZERO,
    ),
    "brand_violations": (f"count(*) FROM ({BRAND_CATEGORY_VIOLATIONS})", _IS_ZERO),
    "small_families": (f"count(*) FROM {_FAMILY_SIZES} WHERE packs < 2", _IS_ZERO),
    "null_products": (
        "count(*) FROM retail_products WHERE product_id IS NULL OR category IS NULL "
        "OR brand IS NULL OR psku IS NULL OR sku IS NULL OR unit_price IS NULL",
        _IS_ZERO,
    ),
    "bad_quantities": ("count(*) FILTER (quantity < 1) FROM retail_orders", _IS_ZERO),
    "bad_values": ("count(*) FILTER (total_value <= 0) FROM retail_orders", _IS_ZERO),
    "first_date": ("min(order_date) - DATE '2023-06-01' FROM retail_orders", _IS_ZERO),
    "last_date": ("max(order_date) - DATE '2025-12-31' FROM retail_orders", _IS_ZERO),
    "families": (f"count(*) FROM {_FAMILY_SIZES}", "observed >= 5000"),
    "skus_per_family": (f"avg(packs) FROM {_FAMILY_SIZES}", "NULL"),
    "mobile_ratio": (
        "avg(total_value) FILTER (store_type = 'Mobile') "
        f"/ nullif(avg(total_value) FILTER (store_type = 'Supermarket'), 0) FROM {ORDERS_WITH_STORE}",
        "observed <= 0.5",
    ),
}

VALIDATE_DATASET = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, observed, ({rule})::BOOLEAN AS passed "
    f"FROM (SELECT (SELECT {observation})::DOUBLE AS observed)"
    for name, (observation, rule) in _CHECKS.items()
)


def _violation_count_exprs(table: Table) -> Iterator[tuple[str, str]]:
    yield "missing", f"count(*) FILTER ({' OR '.join(f'{c} IS NULL' for c in table.required)})"
    for rule, check in table.checks.items():
        yield rule, f"count(*) FILTER (NOT ({check}))"
    for key in table.keys:
        yield f"duplicate_{key}", f"count({key}) - count(DISTINCT {key})"
    if table.foreign_key:
        rule, column, parent = table.foreign_key
        yield rule, f"count(*) FILTER ({column} NOT IN (SELECT {column} FROM {parent.input_name}))"


CONSTRAINT_AUDIT = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, '{rule}' AS rule, {count} AS breaches "
    f"FROM {table.input_name}"
    for table in STAR_TABLES
    for rule, count in _violation_count_exprs(table)
)

TRACE_PRODUCT_RECALL = f"""
SELECT order_id, transaction_id, line.product_id, sku_code, line.store_id, city, state, order_date,
    line.quantity, total_value, value AS ledger_value
FROM retail_orders line JOIN ({CATALOG_POLICY_GATE}) USING (product_id)
LEFT JOIN retail_stores USING (store_id) LEFT JOIN retail_transactions USING (order_id)
"""
