"""Streaming entry points. Each processes the files in ``data_dir`` and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.schema import ORDERS, TRANSACTIONS
from shelfspark.scratch import scratch_folder
from shelfspark.sources.inputs import read_input, stream_input
from shelfspark.sources.warehouse import create_scratch_warehouse
from shelfspark.streaming import feed, ledger, orders
from shelfspark.streaming.live_tables import LIVE_TABLES
from shelfspark.streaming.sinks import run_available_now


def stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows for streamed orders above the stored ledger's highest order ID."""
    output_dir = scratch_folder(spark)
    stored_ledger = read_input(spark, data_dir, TRANSACTIONS)
    run_available_now(
        ledger.post_transactions(
            stream_input(spark, data_dir, ORDERS), stored_ledger, output_dir
        )
    )
    return spark.read.schema(TRANSACTIONS.schema).parquet(output_dir)


def stream_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order and transaction streams and report posting completeness by order date."""
    return _materialize_live_table(spark, data_dir, ledger.TRANSACTION_AUDIT)


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order stream's line count, revenue and store count by date and store type."""
    return _materialize_live_table(spark, data_dir, orders.DAILY_VOLUME)


def stream_ordering_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the order stream into continuous replenishment periods for each store."""
    return _materialize_live_table(spark, data_dir, orders.ORDERING_SPELLS)


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid and late feed deliveries by received date."""
    return _materialize_live_table(spark, data_dir, feed.FEED_MONITOR)


def stream_brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand market share from the feed, applying corrections as upserts."""
    return _materialize_live_table(spark, data_dir, feed.BRAND_MARKET_SHARE)


def _materialize_live_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    run_available_now(LIVE_TABLES[table_name].writer(warehouse, data_dir))
    return warehouse.read(table_name)
