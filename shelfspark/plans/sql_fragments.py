"""DuckDB SQL fragments shared by the plain-SQL statements of several packages."""

from __future__ import annotations

ORDERS_WITH_PRODUCT = "retail_orders JOIN retail_products USING (product_id)"
ORDERS_WITH_STORE = "retail_orders JOIN retail_stores USING (store_id)"
ORDERS_WITH_STORE_AND_PRODUCT = (
    f"{ORDERS_WITH_STORE} JOIN retail_products USING (product_id)"
)

MONTH = "date_trunc('month', order_date)::DATE"
LATEST_DAY = "(SELECT max(order_date) FROM retail_orders)"
LEDGER_HIGH_WATERMARK = "(SELECT coalesce(max(order_id), 0) FROM retail_transactions)"

VALID_DELIVERY = """coalesce(
    order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND total_value > 0
    AND order_date BETWEEN '2023-06-01' AND '2025-12-31'
    AND store_id IN (SELECT store_id FROM retail_stores), false)"""

# Range checks and required columns per table, defined independently of the code that enforces them.
IN_RANGE = {
    "products": """unit_price > 0 AND category IN ('Food & Beverages', 'Personal Care',
        'Home Care', 'Snacks', 'Baby & Childcare', 'Health')""",
    "stores": """cycle_days BETWEEN 5 AND 7 AND avg_sales_multiplier BETWEEN 0.01 AND 2.5
        AND store_type IN ('Hypermarket', 'Supermarket', 'Large', 'Medium', 'Small', 'Mobile')""",
    "orders": """quantity > 0 AND total_value > 0
        AND order_date BETWEEN '2023-06-01' AND '2025-12-31'""",
    "transactions": "quantity > 0 AND value > 0 AND date BETWEEN '2023-06-01' AND '2025-12-31'",
}
REQUIRED_COLUMNS = {
    "products": "product_id category sub_category brand psku psku_code sku sku_code unit_price",
    "stores": "store_id store_type cycle_days avg_sales_multiplier",
    "orders": "order_id store_id product_id order_date quantity total_value",
    "transactions": "transaction_id order_id store_id product_id date quantity value",
}
MISSING_REQUIRED = {
    table: " OR ".join(f"{column} IS NULL" for column in columns.split())
    for table, columns in REQUIRED_COLUMNS.items()
}

VALIDATED_TABLE_CTES = f"""
WITH products AS (
    SELECT *, CASE WHEN NOT ({IN_RANGE["products"]}) THEN 'range'
        WHEN product_id > min(product_id) FILTER ({IN_RANGE["products"]})
            OVER (PARTITION BY sku_code) THEN 'duplicate' END AS reason
    FROM retail_products),
stores AS (SELECT *, if({IN_RANGE["stores"]}, NULL, 'range') AS reason FROM retail_stores),
orders AS (
    SELECT *, CASE WHEN NOT ({IN_RANGE["orders"]}) THEN 'range'
        WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'orphan'
        WHEN store_id IN (SELECT store_id FROM stores WHERE reason NOTNULL) THEN 'parent'
        END AS reason
    FROM retail_orders),
transactions AS (
    SELECT *, CASE WHEN NOT ({IN_RANGE["transactions"]}) THEN 'range'
        WHEN order_id NOT IN (SELECT order_id FROM orders) THEN 'orphan'
        WHEN order_id IN (SELECT order_id FROM orders WHERE reason NOTNULL) THEN 'parent'
        END AS reason
    FROM retail_transactions)
"""

LISTED_BRANDS = """(
    SELECT entry.key AS brand, list_distinct(coalesce(entry.value, [])) AS categories
    FROM (SELECT unnest(map_entries(
            (content -> 'brand_category_mappings')::MAP(VARCHAR, VARCHAR[]))) AS entry
          FROM brand_policy WHERE json_valid(content)))"""
ALLOWED_PAIRS = (
    f"(SELECT DISTINCT brand, unnest(categories) AS category FROM {LISTED_BRANDS})"
)


def rounded_divide(
    dividend: str, divisor: str, result_type: str = "DECIMAL(18,2)"
) -> str:
    """Return SQL that divides in integer arithmetic, rounding half away from zero to 2 decimals."""
    scaled_dividend = f"(({dividend}) * 100)::HUGEINT"
    scaled_divisor = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    thousandths = f"({scaled_dividend} * 1000 // {scaled_divisor})::DECIMAL(34,0)"
    return f"TRY_CAST(round({thousandths} * 0.001, 2) AS {result_type})"


def percent(part: str, total: str) -> str:
    return rounded_divide(f"100 * ({part})", total)


LEDGER_COLUMNS = f"""order_id, store_id, product_id, order_date AS date, quantity,
    total_value AS value,
    {rounded_divide("total_value", "quantity::BIGINT", "DECIMAL(10,2)")} AS unit_price"""

LINE_VALUE_COLUMNS = "store_id, product_id, order_date, quantity, total_value"

# The fact tables after upserting the order feed and appending new orders to the ledger.
MERGED_FACT_CTES = f"""
WITH winners AS (
    SELECT order_id, {LINE_VALUE_COLUMNS} FROM order_feed WHERE {VALID_DELIVERY}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_id DESC) = 1),
merged AS (
    FROM winners UNION ALL
    SELECT order_id, {LINE_VALUE_COLUMNS} FROM retail_orders ANTI JOIN winners USING (order_id)),
posted AS (
    FROM retail_transactions UNION ALL
    SELECT (SELECT coalesce(max(transaction_id), 0) FROM retail_transactions)
        + row_number() OVER (ORDER BY order_id), {LEDGER_COLUMNS}
    FROM (SELECT *, unnest([1, 2]) FROM merged)
    WHERE order_id > {LEDGER_HIGH_WATERMARK}
        AND (SELECT count(*) FROM retail_transactions) < 2 * (SELECT count(*) FROM merged))
"""
