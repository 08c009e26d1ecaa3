"""Publish the standard reports as tables from a single warehouse snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.money import MONEY_TOTAL_TYPE
from shelfspark.operators.joins import stack
from shelfspark.plans.publishing import publish_tables
from shelfspark.plans.reports import (
    brands,
    formats,
    overview,
    periods,
    products,
    stores,
)
from shelfspark.sources.sql_catalog import DEFAULT_DATABASE
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import Warehouse

STANDARD_REPORTS = {
    report.__name__: report
    for report in (
        stores.sales_by_store_type,
        products.top_skus,
        periods.monthly_trend,
        formats.order_value_by_type_and_category,
        products.family_performance,
        brands.brand_performance,
        stores.format_comparison,
        periods.quarterly_sales,
        formats.category_penetration,
        brands.brand_market_share,
        periods.daily_volume,
        products.family_price_ladder,
        stores.store_ranking,
        products.product_velocity,
        stores.regional_performance,
        periods.category_growth,
        overview.price_segments,
        overview.category_cooccurrence,
        formats.top_products_per_format,
        overview.dataset_summary,
        brands.top_brands,
        periods.monthly_revenue,
        stores.store_type_revenue,
        brands.category_share,
    )
}

_REVENUE_COLUMNS = ("revenue", "total_revenue", "daily_revenue")


def publish_reports(
    star: Star,
    warehouse: Warehouse,
    report_names: Sequence[str] | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Overwrite the given reports (default: all) and return their row counts and revenue totals."""
    unknown_names = sorted(set(report_names or ()) - STANDARD_REPORTS.keys())
    if unknown_names:
        raise ValueError(f"unknown reports: {', '.join(unknown_names)}")
    if not report_names:
        star.store_rollups()
    reports = [
        STANDARD_REPORTS[name]
        for name in dict.fromkeys(report_names or STANDARD_REPORTS)
    ]
    return _control_totals(publish_tables(star, warehouse, reports, database))


def _control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    totals = []
    for name, df in reports.items():
        revenue = next(
            (F.sum(c) for c in _REVENUE_COLUMNS if c in df.columns), F.lit(None)
        )
        totals.append(
            df.agg(
                F.lit(name).alias("report"),
                F.count("*").alias("row_count"),
                revenue.cast(MONEY_TOTAL_TYPE).alias("revenue_total"),
            )
        )
    return stack(*totals)
