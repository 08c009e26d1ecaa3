"""Registry of analyses that need only the four star tables, excluding standard reports and dashboards."""

from __future__ import annotations

from shelfspark.plans.audits import ledger, orders, rules
from shelfspark.plans.insights import (
    affinity,
    estimates,
    forecast,
    price_levels,
    recommendations,
    regression,
    seasonality,
)
from shelfspark.plans.reports import periods, products

ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        periods.quarterly_year_over_year,
        products.slow_movers,
        products.sku_revenue_concentration,
        rules.constraint_audit,
        orders.order_profile,
        orders.orphan_orders,
        orders.repeated_order_lines,
        orders.price_variance_audit,
        orders.cycle_adherence,
        ledger.transaction_reconciliation,
        affinity.sub_category_affinity,
        affinity.frequent_sub_category_sets,
        estimates.approx_order_value_quartiles,
        regression.order_quantity_model,
        regression.order_value_model,
        price_levels.store_price_levels,
        seasonality.seasonal_effects,
        forecast.weekly_demand_forecast,
        recommendations.assortment_recommendations,
    )
}
