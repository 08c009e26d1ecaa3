"""Entry points for the load jobs. Each writes to a new working copy, never to ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans.loading import (
    catalog_upsert,
    csv_loads,
    order_feed,
    refresh,
    transfer,
)
from shelfspark.plans.loading.order_history import merge_and_log_feed
from shelfspark.schema import (
    BRAND_POLICY,
    CSV_SOURCES,
    ORDER_FEED,
    ORDERS,
    PRODUCTS,
    STAR_TABLES,
    STORES,
    TRANSACTIONS,
    Table,
)
from shelfspark.scratch import scratch_folder
from shelfspark.sources.inputs import read_input
from shelfspark.sources.sql_catalog import create_database
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import create_scratch_warehouse, create_working_copy


def load_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product files that have no bad record, and return the products added."""
    warehouse = create_working_copy(spark, data_dir, PRODUCTS)
    outcome = csv_loads.load_records(
        warehouse, _read_csv_records(spark, data_dir, PRODUCTS)
    )
    return outcome.added[PRODUCTS].select(*PRODUCTS.supplied_columns)


def load_store_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store files that have no bad record, and return the stores added."""
    warehouse = create_working_copy(spark, data_dir, STORES)
    return csv_loads.load_records(
        warehouse, _read_csv_records(spark, data_dir, STORES)
    ).added[STORES]


def load_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction files that have no bad record, and return the ledger rows added."""
    warehouse = create_working_copy(spark, data_dir, TRANSACTIONS, ORDERS)
    outcome = csv_loads.load_records(
        warehouse, _read_csv_records(spark, data_dir, TRANSACTIONS)
    )
    return outcome.added[TRANSACTIONS]


def commit_csv_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each load's product, store and transaction files atomically, and return its status."""
    warehouse = create_working_copy(spark, data_dir, *STAR_TABLES)
    return csv_loads.load_records(
        warehouse, _read_csv_records(spark, data_dir, *CSV_SOURCES)
    ).loads


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every CSV record that would make its load fail."""
    warehouse = create_working_copy(spark, data_dir, *STAR_TABLES)
    return csv_loads.quarantine_bad_records(
        warehouse, _read_csv_records(spark, data_dir, *CSV_SOURCES)
    )


def upsert_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products from the product files, and return the merged catalog."""
    records = read_input(spark, data_dir, CSV_SOURCES[PRODUCTS])
    return catalog_upsert.upsert_products(
        create_working_copy(spark, data_dir, PRODUCTS), records
    )


def transfer_warehouse_by_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the valid rows of all four tables through CSV, and return the imported rows."""
    folders = transfer.table_folders(scratch_folder(spark))
    transfer.export_warehouse(Star.from_folder(spark, data_dir), folders)
    warehouse = create_scratch_warehouse(spark)
    transfer.import_warehouse(warehouse, folders)
    return transfer.to_csv_records(Star.from_warehouse(warehouse))


def screen_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's valid new lines, quarantine the rest, and return a result per delivery."""
    feed = read_input(spark, data_dir, ORDER_FEED)
    return order_feed.validate_and_append_feed(
        create_working_copy(spark, data_dir, ORDERS, STORES), feed
    )


def merge_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected lines, and return the merged order table."""
    feed = read_input(spark, data_dir, ORDER_FEED)
    return order_feed.merge_feed(
        create_working_copy(spark, data_dir, ORDERS, STORES), feed
    )


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, and return the log of every insert and update with its old values."""
    warehouse = create_working_copy(spark, data_dir, ORDERS, STORES)
    return merge_and_log_feed(warehouse, read_input(spark, data_dir, ORDER_FEED))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the feed to the orders, ledger and summary, and return the changes per month."""
    warehouse = create_working_copy(spark, data_dir, *STAR_TABLES)
    feed = read_input(spark, data_dir, ORDER_FEED)
    return refresh.refresh_warehouse(warehouse, feed, database="retail_refreshed")


def _read_csv_records(
    spark: SparkSession, data_dir: str, *targets: Table
) -> dict[Table, DataFrame]:
    return {table: read_input(spark, data_dir, CSV_SOURCES[table]) for table in targets}
