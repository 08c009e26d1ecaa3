"""What each report returns, stated as plain SQL for DuckDB. The tests compare the two."""

from __future__ import annotations

from shelfspark.plans.sql_fragments import (
    LATEST_DAY,
    MONTH,
    ORDERS_WITH_STORE_AND_PRODUCT,
    ORDERS_WITH_PRODUCT,
    ORDERS_WITH_STORE,
    percent,
    rounded_divide,
)

BRAND_MARKET_SHARE = f"""
SELECT *,
    {percent("revenue", "sum(revenue) OVER (PARTITION BY category)")} AS category_market_share_pct,
    (rank() OVER (PARTITION BY category ORDER BY revenue DESC))::INT AS rank_in_category
FROM (SELECT category, brand, sum(total_value) AS revenue, count(*) AS orders,
        sum(quantity)::BIGINT AS units
      FROM {ORDERS_WITH_PRODUCT} GROUP BY ALL)
ORDER BY category, revenue DESC, brand
"""

BRAND_PERFORMANCE = f"""
SELECT brand, category, count(DISTINCT psku_code) AS psku_count,
    count(DISTINCT sku_code) AS sku_count, sum(total_value) AS revenue,
    sum(quantity)::BIGINT AS units, count(*) AS orders, avg(total_value) AS avg_order_value,
    count(DISTINCT store_id) AS store_reach
FROM {ORDERS_WITH_PRODUCT} GROUP BY ALL
ORDER BY revenue DESC, brand, category
"""

TOP_BRANDS = f"""
SELECT brand, sum(total_value) AS revenue FROM {ORDERS_WITH_PRODUCT} GROUP BY ALL
ORDER BY revenue DESC, brand LIMIT 10
"""

CATEGORY_SHARE = f"""
SELECT *, {percent("revenue", "sum(revenue) OVER ()")} AS pct
FROM (SELECT category, sum(total_value) AS revenue FROM {ORDERS_WITH_PRODUCT} GROUP BY ALL)
ORDER BY revenue DESC, category
"""

TOP_SKUS = f"""
SELECT sku, sku_code, brand, sub_brand, category, sub_category, psku, unit_price,
    sum(total_value) AS revenue, sum(quantity)::BIGINT AS units_sold, count(*) AS order_count,
    avg(total_value) AS avg_order_value, count(DISTINCT store_id) AS store_penetration
FROM {ORDERS_WITH_PRODUCT}
GROUP BY product_id, sku, sku_code, brand, sub_brand, category, sub_category, psku, unit_price
ORDER BY revenue DESC, sku_code, product_id LIMIT 100
"""

FAMILY_PERFORMANCE = f"""
SELECT psku, psku_code, category, brand, sub_brand, count(DISTINCT sku_code) AS sku_count,
    sum(quantity)::BIGINT AS total_quantity, sum(total_value) AS total_revenue,
    avg(total_value) AS avg_order_value, count(*) AS order_count,
    count(DISTINCT store_id) AS store_penetration,
    min(unit_price) AS min_sku_price, max(unit_price) AS max_sku_price
FROM {ORDERS_WITH_PRODUCT} GROUP BY ALL
ORDER BY total_revenue DESC, psku_code, psku, category, brand, sub_brand NULLS LAST LIMIT 200
"""

FAMILY_PRICE_LADDER = f"""
SELECT psku, psku_code, category, brand, sub_brand, count(DISTINCT sku_code) AS sku_variants,
    min(unit_price) AS min_price, max(unit_price) AS max_price, avg(unit_price) AS avg_price,
    {rounded_divide("max(unit_price)", "min(unit_price)")} AS price_range_ratio,
    min(weight_value) AS min_weight, max(weight_value) AS max_weight,
    string_agg(DISTINCT weight_unit, ', ' ORDER BY weight_unit) AS units_used
FROM retail_products GROUP BY ALL HAVING sku_variants >= 5
ORDER BY sku_variants DESC, psku_code, psku, category, brand, sub_brand NULLS LAST LIMIT 200
"""

PRODUCT_VELOCITY = """
SELECT product_id, category, brand, psku, sku, count(*) AS order_frequency,
    sum(quantity)::BIGINT AS total_units, sum(total_value) AS total_revenue,
    avg(quantity) AS avg_units_per_order, avg(gap) AS avg_days_between_orders,
    min(order_date) AS first_order, max(order_date) AS last_order
FROM (SELECT *,
        order_date - lag(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS gap
      FROM retail_orders)
JOIN retail_products USING (product_id)
GROUP BY ALL HAVING order_frequency >= 10
ORDER BY order_frequency DESC, product_id LIMIT 500
"""

SLOW_MOVERS = f"""
SELECT product_id, sku_code, category, brand, count(order_id) AS order_frequency,
    count(DISTINCT store_id) AS stores, coalesce(sum(total_value), 0) AS revenue,
    max(order_date) AS last_order, ({LATEST_DAY} - max(order_date))::INT AS days_idle
FROM retail_products LEFT JOIN retail_orders USING (product_id)
GROUP BY product_id, sku_code, category, brand HAVING order_frequency < 10
"""

SKU_REVENUE_CONCENTRATION = f"""
SELECT *, row_number() OVER best_first AS position,
    sum(revenue) OVER best_first AS cumulative_revenue,
    (sum(revenue) OVER best_first)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (SELECT product_id, sku_code, sum(total_value) AS revenue FROM {ORDERS_WITH_PRODUCT} GROUP BY ALL)
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
"""

STORE_TYPE_REVENUE = f"""
SELECT store_type, count(*) AS orders, sum(total_value) AS revenue FROM {ORDERS_WITH_STORE} GROUP BY ALL
ORDER BY revenue DESC, store_type
"""

SALES_BY_STORE_TYPE = f"""
SELECT store_type, cycle_days, avg_sales_multiplier, count(*) AS total_orders,
    sum(total_value) AS total_revenue, avg(total_value) AS avg_order_value,
    sum(quantity)::BIGINT AS total_units, min(total_value) AS min_order_value,
    max(total_value) AS max_order_value, stddev_samp(total_value) AS stddev_order_value
FROM {ORDERS_WITH_STORE} GROUP BY ALL
ORDER BY total_revenue DESC, store_type, cycle_days, avg_sales_multiplier
"""

FORMAT_COMPARISON = f"""
SELECT store_type, cycle_days, avg_sales_multiplier, count(DISTINCT store_id) AS store_count,
    count(*) AS total_orders, avg(total_value) AS avg_order_value,
    stddev_samp(total_value) AS stddev_order_value, sum(total_value) AS total_revenue,
    sum(quantity)::BIGINT AS total_units,
    min(total_value) AS min_order, max(total_value) AS max_order,
    quantile_cont(total_value::DOUBLE, 0.25) AS p25_order_value,
    quantile_cont(total_value::DOUBLE, 0.5) AS median_order_value,
    quantile_cont(total_value::DOUBLE, 0.75) AS p75_order_value
FROM {ORDERS_WITH_STORE} WHERE store_type IN ('Mobile', 'Supermarket', 'Hypermarket') GROUP BY ALL
ORDER BY total_revenue DESC, store_type, cycle_days, avg_sales_multiplier
"""

STORE_RANKING = f"""
WITH sales AS (
    SELECT store_id, store_type, city, region, state, avg_sales_multiplier,
        count(*) AS total_orders, sum(total_value) AS total_revenue,
        avg(total_value) AS avg_order_value, sum(quantity)::BIGINT AS total_units,
        count(DISTINCT product_id) AS unique_products_ordered
    FROM {ORDERS_WITH_STORE} GROUP BY ALL),
placed AS (
    SELECT *, (rank() OVER (peers ORDER BY total_revenue DESC))::INT AS rank_within_type,
        rank() OVER (peers ORDER BY total_revenue) - 1 AS below, count(*) OVER peers - 1 AS others
    FROM sales WINDOW peers AS (PARTITION BY store_type))
SELECT * EXCLUDE (below, others),
    coalesce({percent("below", "others")}, 0) AS percentile_within_type
FROM placed
ORDER BY total_revenue DESC, store_id LIMIT 500
"""

REGIONAL_PERFORMANCE = f"""
SELECT *, {rounded_divide("total_revenue", "store_count", "DECIMAL(22,2)")} AS revenue_per_store
FROM (SELECT region, state, count(DISTINCT store_id) AS store_count, count(*) AS total_orders,
        sum(total_value) AS total_revenue, avg(total_value) AS avg_order_value,
        sum(quantity)::BIGINT AS total_units, count(DISTINCT product_id) AS unique_products,
        count(DISTINCT brand) AS unique_brands
      FROM {ORDERS_WITH_STORE_AND_PRODUCT} GROUP BY ALL)
ORDER BY total_revenue DESC, region NULLS FIRST, state NULLS FIRST
"""

ORDER_VALUE_BY_TYPE_AND_CATEGORY = f"""
SELECT store_type, category, count(*) AS order_count, avg(total_value) AS avg_order_value,
    sum(total_value) AS total_revenue, sum(quantity)::BIGINT AS total_units,
    stddev_samp(total_value) AS stddev_order_value
FROM {ORDERS_WITH_STORE_AND_PRODUCT} GROUP BY ALL
ORDER BY store_type, avg_order_value DESC, category
"""

CATEGORY_PENETRATION = f"""
SELECT *, {percent("revenue", "sum(revenue) OVER (PARTITION BY store_type)")} AS category_share_pct
FROM (SELECT store_type, category, count(DISTINCT product_id) AS unique_products,
        count(DISTINCT psku_code) AS unique_pskus, sum(quantity)::BIGINT AS units_sold,
        sum(total_value) AS revenue, count(*) AS orders, avg(total_value) AS avg_order_value
      FROM {ORDERS_WITH_STORE_AND_PRODUCT} GROUP BY ALL)
ORDER BY store_type, revenue DESC, category
"""

TOP_PRODUCTS_PER_FORMAT = f"""
SELECT *, (rank() OVER (PARTITION BY store_type ORDER BY revenue DESC))::INT AS revenue_rank
FROM (SELECT store_type, brand, psku, sku, sum(total_value) AS revenue,
        sum(quantity)::BIGINT AS units_sold, count(*) AS order_count
      FROM {ORDERS_WITH_STORE_AND_PRODUCT} GROUP BY ALL)
QUALIFY revenue_rank <= 20
ORDER BY store_type, revenue_rank, brand, psku, sku
"""

DAILY_VOLUME = """
SELECT order_date, dayofweek(order_date)::INT AS day_of_week,
    rpad(dayname(order_date), 9, ' ') AS day_name, count(*) AS daily_orders,
    sum(total_value) AS daily_revenue, avg(total_value) AS avg_order_value,
    count(DISTINCT store_id) AS stores_ordering, count(DISTINCT product_id) AS products_ordered
FROM retail_orders GROUP BY ALL
ORDER BY order_date
"""

MONTHLY_TREND = f"""
SELECT {MONTH} AS month, count(*) AS orders, sum(total_value) AS revenue,
    avg(total_value) AS avg_order_value, sum(quantity)::BIGINT AS units,
    count(DISTINCT store_id) AS active_stores, count(DISTINCT product_id) AS unique_products
FROM retail_orders GROUP BY ALL
ORDER BY month
"""

MONTHLY_REVENUE = f"""
SELECT {MONTH} AS month, count(*) AS order_count, sum(total_value) AS total_revenue
FROM retail_orders GROUP BY ALL
ORDER BY month
"""

QUARTERLY_SALES = """
SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, count(*) AS orders,
    sum(total_value) AS revenue, avg(total_value) AS avg_order_value,
    sum(quantity)::BIGINT AS units, count(DISTINCT store_id) AS active_stores,
    count(DISTINCT product_id) AS products_sold
FROM retail_orders GROUP BY ALL
ORDER BY year, quarter
"""

CATEGORY_GROWTH = f"""
WITH months AS (
    SELECT {MONTH} AS month, category, count(*) AS orders, sum(total_value) AS revenue,
        avg(total_value) AS avg_order_value, sum(quantity)::BIGINT AS units
    FROM {ORDERS_WITH_PRODUCT} GROUP BY ALL)
SELECT *, {percent("revenue - prev_month_revenue", "prev_month_revenue")} AS mom_growth_pct
FROM (SELECT *, lag(revenue) OVER (PARTITION BY category ORDER BY month) AS prev_month_revenue
      FROM months)
ORDER BY month, revenue DESC, category
"""

QUARTERLY_YEAR_OVER_YEAR = f"""
WITH quarters AS (
    SELECT category, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
        count(*) AS orders, sum(total_value) AS revenue
    FROM {ORDERS_WITH_PRODUCT} GROUP BY ALL)
SELECT later.*, earlier.revenue AS prior_year_revenue,
    {percent("later.revenue - earlier.revenue", "earlier.revenue")} AS yoy_growth_pct
FROM quarters later LEFT JOIN quarters earlier
    ON earlier.category = later.category AND earlier.quarter = later.quarter
    AND earlier.year = later.year - 1
"""

PRICE_SEGMENTS = f"""
WITH bands(price_segment, low, high) AS (VALUES
    ('₹0-50', -1e11, 50), ('₹50-100', 50, 100), ('₹100-200', 100, 200), ('₹200-500', 200, 500),
    ('₹500-1000', 500, 1000), ('₹1000-2000', 1000, 2000), ('₹2000+', 2000, 1e11))
SELECT * EXCLUDE (low), {percent("order_count", "sum(order_count) OVER ()")} AS order_pct,
    {percent("total_revenue", "sum(total_revenue) OVER ()")} AS revenue_pct
FROM (SELECT low, price_segment, count(*) AS order_count, sum(total_value) AS total_revenue,
        avg(total_value) AS avg_order_value, avg(quantity) AS avg_quantity
      FROM retail_orders JOIN bands ON total_value >= low AND total_value < high GROUP BY ALL)
ORDER BY low
"""

CATEGORY_COOCCURRENCE = f"""
WITH held AS (SELECT DISTINCT store_id, order_date, category FROM {ORDERS_WITH_PRODUCT}),
baskets AS (SELECT DISTINCT store_id, order_date FROM retail_orders)
SELECT a.category AS category_1, b.category AS category_2, count(*) AS co_occurrence_count,
    {percent("count(*)", "SELECT count(*) FROM baskets")} AS co_occurrence_pct
FROM held a JOIN held b USING (store_id, order_date) WHERE a.category < b.category GROUP BY 1, 2
ORDER BY co_occurrence_count DESC, category_1, category_2 LIMIT 50
"""

DATASET_SUMMARY = """
WITH stacked AS (
    SELECT 'Products' AS table_name, psku_code, sku_code, unit_price AS price FROM retail_products
    UNION ALL BY NAME SELECT 'Stores' AS table_name FROM retail_stores
    UNION ALL BY NAME SELECT 'Orders' AS table_name, total_value AS price, order_date AS date
        FROM retail_orders
    UNION ALL BY NAME SELECT 'Transactions' AS table_name, value AS price, date
        FROM retail_transactions)
SELECT table_name, count(stacked.table_name) AS total_rows,
    if(table_name = 'Products', count(DISTINCT psku_code), NULL) AS unique_pskus,
    if(table_name = 'Products', count(DISTINCT sku_code), NULL) AS unique_skus,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
    max(date) - min(date) + 1 AS date_range_days, min(date) AS min_date, max(date) AS max_date
FROM (VALUES ('Products'), ('Stores'), ('Orders'), ('Transactions')) AS names(table_name)
LEFT JOIN stacked USING (table_name) GROUP BY table_name
"""

# Each standard report with its SQL and the column that holds its revenue.
_REPORT_PACK = {
    "sales_by_store_type": (SALES_BY_STORE_TYPE, "total_revenue"),
    "top_skus": (TOP_SKUS, "revenue"),
    "monthly_trend": (MONTHLY_TREND, "revenue"),
    "order_value_by_type_and_category": (
        ORDER_VALUE_BY_TYPE_AND_CATEGORY,
        "total_revenue",
    ),
    "family_performance": (FAMILY_PERFORMANCE, "total_revenue"),
    "brand_performance": (BRAND_PERFORMANCE, "revenue"),
    "format_comparison": (FORMAT_COMPARISON, "total_revenue"),
    "quarterly_sales": (QUARTERLY_SALES, "revenue"),
    "category_penetration": (CATEGORY_PENETRATION, "revenue"),
    "brand_market_share": (BRAND_MARKET_SHARE, "revenue"),
    "daily_volume": (DAILY_VOLUME, "daily_revenue"),
    "family_price_ladder": (FAMILY_PRICE_LADDER, "NULL"),
    "store_ranking": (STORE_RANKING, "total_revenue"),
    "product_velocity": (PRODUCT_VELOCITY, "total_revenue"),
    "regional_performance": (REGIONAL_PERFORMANCE, "total_revenue"),
    "category_growth": (CATEGORY_GROWTH, "revenue"),
    "price_segments": (PRICE_SEGMENTS, "total_revenue"),
    "category_cooccurrence": (CATEGORY_COOCCURRENCE, "NULL"),
    "top_products_per_format": (TOP_PRODUCTS_PER_FORMAT, "revenue"),
    "dataset_summary": (DATASET_SUMMARY, "NULL"),
    "top_brands": (TOP_BRANDS, "revenue"),
    "monthly_revenue": (MONTHLY_REVENUE, "total_revenue"),
    "store_type_revenue": (STORE_TYPE_REVENUE, "revenue"),
    "category_share": (CATEGORY_SHARE, "revenue"),
}

PUBLISH_REPORT_PACK = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, "
    f"sum({revenue})::DECIMAL(22,2) AS revenue_total FROM ({statement})"
    for name, (statement, revenue) in _REPORT_PACK.items()
)
