"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfspark.schema import ORDER_FEED, ORDERS, PRODUCTS, STORES, TRANSACTIONS, Table
from shelfspark.sources.inputs import input_path, read_input, stream_input
from shelfspark.sources.warehouse import Warehouse
from shelfspark.streaming import feed, ledger, orders, sql
from shelfspark.streaming.live_tables import LIVE_TABLES
from shelfspark.streaming.sinks import run_available_now
from tests.comparison import assert_matches_sql
from tests.datasets import (
    CATEGORIES,
    DEFAULT_DATE,
    POSTED_AT,
    make_arrow_table,
    make_edge_case_tables,
    make_delivery,
    order,
    make_product,
    store,
)

REFERENCE_QUERIES = {
    orders.DAILY_VOLUME: sql.STREAM_DAILY_VOLUME,
    orders.ORDERING_SPELLS: sql.STREAM_ORDERING_SPELLS,
    feed.FEED_MONITOR: sql.STREAM_FEED_MONITOR,
    feed.BRAND_MARKET_SHARE: sql.STREAM_BRAND_MARKET_SHARE,
    ledger.TRANSACTION_AUDIT: sql.STREAM_TRANSACTION_AUDIT,
}


class FileArrivalSimulator:
    """Simulate a file source by writing shuffled edge-case rows in three batches."""

    def __init__(
        self, data_dir: Path, streaming_tables: list[Table], static_tables: list[Table]
    ):
        self.data_dir = str(data_dir)
        self._streamed = streaming_tables
        self._tables = make_edge_case_tables()
        for table in streaming_tables:
            random.Random(table.name).shuffle(self._tables[table])
        for table in static_tables:
            self.add(table, "all", self._tables[table])

    def add(self, table: Table, file_stem: str, rows: list[dict]) -> None:
        table_dir = Path(input_path(self.data_dir, table))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), table_dir / f"{file_stem}.parquet"
        )

    def deliver(self, batch_index: int) -> None:
        for table in self._streamed:
            self.add(table, f"third-{batch_index}", self._tables[table][batch_index::3])


def delete_last_batch_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after the sink write so that Spark replays the last micro-batch."""
    last_batch_id = max(
        path.name for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for path in (checkpoint_dir / "commits").glob(f"*{last_batch_id}*"):
        path.unlink()


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_result_matches_reference_after_each_batch_and_restart(
    spark, tmp_path, stopped_at_commit, table
):
    live_table = LIVE_TABLES[table]
    root = tmp_path / "warehouse"
    source = FileArrivalSimulator(
        tmp_path / "data", live_table.streamed, live_table.static
    )

    def run_and_verify() -> None:
        warehouse = Warehouse(spark, str(root))
        run_available_now(
            live_table.writer(warehouse, source.data_dir, files_per_batch=1)
        )
        assert_matches_sql(
            warehouse.read(table), REFERENCE_QUERIES[table], source.data_dir
        )

    source.deliver(0)
    run_and_verify()
    source.deliver(1)
    with stopped_at_commit(error=StreamingQueryException):
        run_and_verify()
    source.deliver(2)
    run_and_verify()
    delete_last_batch_commit(root / "_checkpoints" / table)
    run_and_verify()


def test_orders_are_posted_exactly_once(spark, tmp_path):
    source = FileArrivalSimulator(tmp_path / "data", [ORDERS], [TRANSACTIONS])
    output_dir = tmp_path / "posted"

    def run_and_verify() -> None:
        orders_stream = stream_input(spark, source.data_dir, ORDERS, files_per_batch=1)
        transactions_df = read_input(spark, source.data_dir, TRANSACTIONS)
        run_available_now(
            ledger.post_transactions(orders_stream, transactions_df, str(output_dir))
        )
        posted_df = spark.read.parquet(str(output_dir))
        assert_matches_sql(posted_df, sql.STREAM_TRANSACTIONS, source.data_dir)

    source.deliver(0)
    run_and_verify()
    delete_last_batch_commit(output_dir / "_checkpoint")
    source.deliver(1)
    source.deliver(2)
    run_and_verify()
    run_and_verify()


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_incremental_batch_updates_only_affected_state_keys(tmp_path, warehouse, table):
    live_table = LIVE_TABLES[table]
    source = FileArrivalSimulator(tmp_path / "data", [], [])
    source.add(STORES, "all", [store(i) for i in range(50)])
    source.add(
        PRODUCTS, "all", [make_product(i, category=CATEGORIES[i]) for i in range(6)]
    )
    source.add(TRANSACTIONS, "none", [])

    def ingest_and_count_state_updates(order_lines: list[dict]) -> int:
        source.add(ORDERS, str(len(order_lines)), order_lines)
        deliveries = [
            make_delivery(row["order_id"], row, row["created_timestamp"])
            for row in order_lines
        ]
        source.add(ORDER_FEED, str(len(order_lines)), deliveries)
        query = (
            live_table.writer(warehouse, source.data_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return sum(
            batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress
        )

    def make_order_line(
        order_id: int, store_id: int, product_id: int, days: int
    ) -> dict:
        offset = timedelta(days)
        return order(
            order_id,
            store_id,
            product_id,
            DEFAULT_DATE + offset,
            created_timestamp=POSTED_AT + offset,
        )

    orders_per_key = (
        1 << feed.ORDER_BLOCK_BITS if table == feed.BRAND_MARKET_SHARE else 1
    )
    historical_orders = [
        make_order_line(i, i % 50, i % 6, i // 10) for i in range(1000)
    ]
    assert ingest_and_count_state_updates(historical_orders) == math.ceil(
        1000 / orders_per_key
    )
    before = set(warehouse.folders(table))
    new_orders = [make_order_line(1000 + i, 7, 0, i) for i in range(10)]
    assert ingest_and_count_state_updates(new_orders) == math.ceil(10 / orders_per_key)
    assert len(before) > 1 and len(before - set(warehouse.folders(table))) == 1
    assert_matches_sql(warehouse.read(table), REFERENCE_QUERIES[table], source.data_dir)
