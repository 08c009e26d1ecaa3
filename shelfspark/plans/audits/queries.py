"""Read-only entry points for auditing the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans.audits import orders, recall, rules
from shelfspark.plans.maintenance.layout import cluster_facts, suggested_buckets
from shelfspark.schema import PRODUCTS, STAR_TABLES
from shelfspark.sources.inputs import read_input
from shelfspark.sources.star import Star
from shelfspark.sources.tables import Layout
from shelfspark.sources.warehouse import create_working_copy


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each not-null, range, unique and foreign key constraint."""
    return rules.constraint_audit(Star.from_folder(spark, data_dir))


def order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line count, date range and mean value per store format and overall."""
    return orders.order_profile(Star.from_folder(spark, data_dir))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that reference an unknown store or product."""
    return orders.orphan_orders(Star.from_folder(spark, data_dir))


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order lines and the amount by which they overstate revenue."""
    return orders.repeated_order_lines(Star.from_folder(spark, data_dir))


def price_variance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines priced more than 15% above or below the store-adjusted list price."""
    return orders.price_variance_audit(Star.from_folder(spark, data_dir))


def cycle_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each store followed, skipped or deviated from its replenishment cycle."""
    return orders.cycle_adherence(Star.from_folder(spark, data_dir))
