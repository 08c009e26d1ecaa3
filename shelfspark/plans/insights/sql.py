"""The analyses that plain SQL can state, for DuckDB. The tests compare the two."""

from __future__ import annotations

from shelfspark.plans.sql_fragments import ORDERS_WITH_PRODUCT

SUB_CATEGORY_AFFINITY = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY sub_category) AS holders
    FROM (SELECT DISTINCT store_id, order_date, sub_category FROM {ORDERS_WITH_PRODUCT})),
pairs AS (
    SELECT a.sub_category AS antecedent, b.sub_category AS consequent, count(*) AS baskets,
        any_value(a.holders) AS with_antecedent, any_value(b.holders) AS with_consequent,
        (SELECT count(DISTINCT (store_id, order_date)) FROM retail_orders) AS all_baskets
    FROM held a JOIN held b USING (store_id, order_date)
    WHERE a.sub_category <> b.sub_category GROUP BY 1, 2)
SELECT antecedent, consequent, baskets, baskets / all_baskets AS support,
    baskets / with_antecedent AS confidence, confidence / (with_consequent / all_baskets) AS lift
FROM pairs
"""

SEASONAL_EFFECTS = f"""
WITH sales AS (
    SELECT category, order_date AS sales_date, sum(total_value) AS revenue
    FROM {ORDERS_WITH_PRODUCT} GROUP BY ALL),
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS sales_date
    FROM retail_orders),
series AS (
    SELECT category, sales_date, coalesce(revenue, 0) AS revenue
    FROM (FROM (SELECT DISTINCT category FROM sales), days)
    LEFT JOIN sales USING (category, sales_date)),
trends AS (
    SELECT *, if(count(*) OVER around = 365, avg(revenue) OVER around, NULL) AS trend FROM series
    WINDOW around AS (
        PARTITION BY category ORDER BY sales_date ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)),
weekly AS (
    SELECT *, avg(revenue - trend) OVER (PARTITION BY category, dayofweek(sales_date))
        AS weekday_effect
    FROM trends)
SELECT *,
    avg(revenue - trend - weekday_effect) OVER (PARTITION BY category, month(sales_date))
        AS month_effect,
    revenue - weekday_effect - month_effect AS adjusted_revenue
FROM weekly
"""
