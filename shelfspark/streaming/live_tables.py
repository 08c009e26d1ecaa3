"""Registry of stream-maintained tables and the inputs each reads from a data directory."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import DataStreamWriter

from shelfspark.schema import ORDER_FEED, ORDERS, PRODUCTS, STORES, TRANSACTIONS, Table
from shelfspark.sources.inputs import FILES_PER_BATCH, read_input, stream_input
from shelfspark.sources.warehouse import Warehouse
from shelfspark.streaming import feed, ledger, orders


class LiveTable(NamedTuple):
    job: Callable[..., DataStreamWriter]
    streamed: list[Table]
    static: list[Table]

    def writer(
        self,
        warehouse: Warehouse,
        data_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataStreamWriter:
        spark = warehouse.spark
        streams = [
            stream_input(spark, data_dir, table, files_per_batch)
            for table in self.streamed
        ]
        dimensions = [read_input(spark, data_dir, table) for table in self.static]
        return self.job(*streams, *dimensions, warehouse)


LIVE_TABLES = {
    orders.DAILY_VOLUME: LiveTable(orders.daily_volume, [ORDERS], [STORES]),
    orders.ORDERING_SPELLS: LiveTable(orders.ordering_spells, [ORDERS], [STORES]),
    feed.FEED_MONITOR: LiveTable(feed.feed_monitor, [ORDER_FEED], [STORES]),
    feed.BRAND_MARKET_SHARE: LiveTable(
        feed.brand_market_share, [ORDER_FEED], [STORES, PRODUCTS]
    ),
    ledger.TRANSACTION_AUDIT: LiveTable(
        ledger.transaction_audit, [ORDERS, TRANSACTIONS], []
    ),
}
