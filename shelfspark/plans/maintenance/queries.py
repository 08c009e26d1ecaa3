"""Entry points for the maintenance jobs. None of them modifies ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from shelfspark.plans.loading.order_feed import merge_feed
from shelfspark.plans.maintenance import (
    history,
    layout,
    mart,
    quarantine,
    statistics,
    upkeep,
)
from shelfspark.schema import (
    ORDER_FEED,
    ORDERS,
    PRODUCTS,
    STAR_TABLES,
    STORES,
    TRANSACTIONS,
)
from shelfspark.sources.inputs import read_input
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import create_scratch_warehouse, create_working_copy

FIRST_REFRESH = date(2025, 7, 1)


def cluster_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders and transactions by month and store, and return their control totals."""
    facts = layout.cluster_facts(
        create_working_copy(spark, data_dir, ORDERS, TRANSACTIONS)
    )
    return layout.monthly_control_totals(facts)


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect and store table sizes and per-column null and distinct counts."""
    return statistics.collect_statistics(
        create_working_copy(spark, data_dir, *STAR_TABLES)
    )


def refresh_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from orders posted before ``FIRST_REFRESH``, add the rest, and return it."""
    orders, products = (
        read_input(spark, data_dir, table) for table in (ORDERS, PRODUCTS)
    )
    warehouse = create_scratch_warehouse(spark)
    mart.refresh_mart(
        warehouse, orders.filter(orders.created_timestamp < FIRST_REFRESH), products
    )
    return mart.refresh_mart(warehouse, orders, products)


def quarantine_broken_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid rows and return the rejection reason for each quarantined row."""
    source = Star.from_folder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    return quarantine.quarantine_broken_rows(source, warehouse, database="retail_sound")


def number_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense new ids to all order lines, putting late-arriving lines back in date order."""
    return history.number_order_lines(read_input(spark, data_dir, ORDERS))


def cap_orders_by_whole_days(
    spark: SparkSession, data_dir: str, row_limit: int | None = None
) -> DataFrame:
    """Return orders through the day that reaches ``row_limit`` (default: half of all lines)."""
    orders = read_input(spark, data_dir, ORDERS).select(*ORDERS.supplied_columns)
    if row_limit is None:
        row_limit = orders.count() // 2
    return history.cap_by_whole_days(orders, row_limit)
