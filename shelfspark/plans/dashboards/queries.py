"""Dashboard entry points. Each publishes its table, then reads it back and returns it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.joins import stack
from shelfspark.plans.dashboards import drill_down, refresh, tables
from shelfspark.plans.loading.order_feed import merge_feed, validate_and_append_feed
from shelfspark.plans.maintenance.layout import FACT_TABLES, cluster_facts
from shelfspark.plans.maintenance.quarantine import remove_broken_rows
from shelfspark.plans.maintenance.statistics import analyze_tables
from shelfspark.plans.publishing import Report, publish_tables
from shelfspark.schema import ORDER_FEED, ORDERS, STAR_TABLES, STORES
from shelfspark.sources.inputs import read_input
from shelfspark.sources.sql_catalog import run_sql
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import create_scratch_warehouse, create_working_copy

DRILL_DOWN_PERIOD = (date(2025, 4, 15), date(2025, 12, 15))


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order line counts, units and revenue per month and in total."""
    return _publish(spark, data_dir, tables.sales_overview)


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the size, activity and sales of each store format."""
    return _publish(spark, data_dir, tables.store_performance)


def regional_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue per city, with subtotals per state and a grand total."""
    return _publish(spark, data_dir, tables.regional_breakdown)


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales at every drill-down level from category to SKU."""
    return _publish(spark, data_dir, tables.product_hierarchy)


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish day-over-day and month-over-month changes in order line count and revenue."""
    return _publish(spark, data_dir, tables.period_over_period)


def publish_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every order line with its store, location and product hierarchy."""
    star = Star.from_folder(spark, data_dir)
    return drill_down.publish_sales_detail(star, create_scratch_warehouse(spark))


def drill_down_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fact tables, append the feed, and query a date range and the busiest store."""
    database = "retail_live"
    warehouse = create_working_copy(spark, data_dir, STORES, *FACT_TABLES)
    order_counts = warehouse.read(ORDERS.name).groupBy("store_id").count()
    top_stores = order_counts.orderBy(F.desc("count"), "store_id").take(1)
    cluster_facts(warehouse)
    validate_and_append_feed(warehouse, read_input(spark, data_dir, ORDER_FEED))
    analyze_tables(warehouse, FACT_TABLES, database)
    queries = [drill_down.period_sales_sql(*DRILL_DOWN_PERIOD)]
    queries += [drill_down.store_sales_sql(store["store_id"]) for store in top_stores]
    return run_sql(
        warehouse, " UNION ALL ".join(queries), database, output_table="drill_down"
    )


def _publish(spark: SparkSession, data_dir: str, report: Report) -> DataFrame:
    star = Star.from_folder(spark, data_dir)
    return publish_tables(star, create_scratch_warehouse(spark), [report])[
        report.__name__
    ]
