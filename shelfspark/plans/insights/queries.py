"""Entry points for the analyses and models. Each reads its input tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans.insights import (
    affinity,
    estimates,
    forecast,
    price_levels,
    recommendations,
    regression,
    seasonality,
    segments,
)
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import create_scratch_warehouse


def sub_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for each pair of sub-categories ordered together."""
    return affinity.sub_category_affinity(Star.from_folder(spark, data_dir))


def frequent_sub_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-category itemsets that appear in at least 0.5% of baskets."""
    return affinity.frequent_sub_category_sets(Star.from_folder(spark, data_dir))


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sketches per category, then estimate distinct stores and products."""
    summaries_df = estimates.reach_summaries(Star.from_folder(spark, data_dir))
    published_df = create_scratch_warehouse(spark).publish(
        estimates.REACH_SUMMARIES, summaries_df
    )
    return estimates.roll_up_reach(published_df)


def approx_order_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order line value quartiles for each store type and category."""
    return estimates.approx_order_value_quartiles(Star.from_folder(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products in roughly 0.5% or more of order lines, without computing exact counts."""
    return estimates.approx_frequent_products(Star.from_folder(spark, data_dir).orders)


def order_quantity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress order quantity on the store multiplier for each category."""
    return regression.order_quantity_model(Star.from_folder(spark, data_dir))


def order_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress line value on quantity, list price and store multiplier for each category."""
    return regression.order_value_model(Star.from_folder(spark, data_dir))


def store_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's price level from its orders to validate its listed multiplier."""
    return price_levels.store_price_levels(Star.from_folder(spark, data_dir))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into five segments by category mix and save the centroids."""
    return segments.segment_stores(
        Star.from_folder(spark, data_dir), create_scratch_warehouse(spark)
    )


def seasonal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's daily revenue into trend, weekday and month effects."""
    return seasonality.seasonal_effects(Star.from_folder(spark, data_dir))


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per store and category for each of the last four weeks."""
    return forecast.weekly_demand_forecast(Star.from_folder(spark, data_dir))


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new product families per store and flag those ordered in the last 90 days."""
    return recommendations.assortment_recommendations(Star.from_folder(spark, data_dir))
