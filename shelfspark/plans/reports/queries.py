"""Report entry points. Each reads its source tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans.reports import (
    brands,
    formats,
    overview,
    pack,
    periods,
    products,
    stores,
)
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import create_scratch_warehouse


def brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's revenue share and rank within its category."""
    return brands.brand_market_share(Star.from_folder(spark, data_dir))


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and distinct family, SKU and store counts per brand and category."""
    return brands.brand_performance(Star.from_folder(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 brands by revenue."""
    return brands.top_brands(Star.from_folder(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of total revenue."""
    return brands.category_share(Star.from_folder(spark, data_dir))


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 SKUs by revenue with their distinct store counts."""
    return products.top_skus(Star.from_folder(spark, data_dir))


def family_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 product families by revenue."""
    return products.family_performance(Star.from_folder(spark, data_dir))


def family_price_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size and price ranges for the 200 largest families with at least five SKUs."""
    return products.family_price_ladder(Star.from_folder(spark, data_dir))


def product_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 products by order frequency with the average days between order lines."""
    return products.product_velocity(Star.from_folder(spark, data_dir))


def slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with fewer than 10 order lines as candidates for delisting."""
    return products.slow_movers(Star.from_folder(spark, data_dir))


def sku_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share of sold products, ranked by descending revenue."""
    return products.sku_revenue_concentration(Star.from_folder(spark, data_dir))


def store_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line count and revenue per store format."""
    return stores.store_type_revenue(Star.from_folder(spark, data_dir))


def sales_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per store format, order cycle and sales multiplier."""
    return stores.sales_by_store_type(Star.from_folder(spark, data_dir))


def format_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare line values across mobile stores, supermarkets and hypermarkets, with exact quartiles."""
    return stores.format_comparison(Star.from_folder(spark, data_dir))


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 stores by revenue, each ranked within its store format."""
    return stores.store_ranking(Star.from_folder(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, assortment size and revenue per store for each region and state."""
    return stores.regional_performance(Star.from_folder(spark, data_dir))


def order_value_by_type_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of line values per store format and category."""
    return formats.order_value_by_type_and_category(Star.from_folder(spark, data_dir))


def category_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue share and distinct product count per store format."""
    return formats.category_penetration(Star.from_folder(spark, data_dir))


def top_products_per_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue per store format, including ties."""
    return formats.top_products_per_format(Star.from_folder(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with the day of week, to show order cycle and weekday patterns."""
    return periods.daily_volume(Star.from_folder(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and distinct store and product counts per month."""
    return periods.monthly_trend(Star.from_folder(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line count and revenue per month."""
    return periods.monthly_revenue(Star.from_folder(spark, data_dir))


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and distinct store and product counts per calendar quarter."""
    return periods.quarterly_sales(Star.from_folder(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth per category."""
    return periods.category_growth(Star.from_folder(spark, data_dir))


def quarterly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth per category and quarter."""
    return periods.quarterly_year_over_year(Star.from_folder(spark, data_dir))


def price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of order lines and revenue across seven line value buckets."""
    return overview.price_segments(Star.from_folder(spark, data_dir))


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category pairs most often ordered by the same store on the same day."""
    return overview.category_cooccurrence(Star.from_folder(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, price ranges and date ranges for the four source tables."""
    return overview.dataset_summary(Star.from_folder(spark, data_dir))


def publish_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 24 standard reports as tables, and return a control total for each."""
    return pack.publish_reports(
        Star.from_folder(spark, data_dir), create_scratch_warehouse(spark)
    )
