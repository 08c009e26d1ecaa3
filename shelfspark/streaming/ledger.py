"""Streaming jobs that post orders to the ledger and audit its transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.functions.logic import any_of
from shelfspark.functions.measures import sum_if
from shelfspark.operators.joins import stack
from shelfspark.plans.audits.balance import ledger_extent
from shelfspark.plans.generation.ledger import ledger_rows
from shelfspark.schema import LEDGER_COPIES
from shelfspark.sources.warehouse import Warehouse
from shelfspark.streaming.sinks import IncrementalTable, month_number, with_state

TRANSACTION_AUDIT = "live_transaction_audit"

_COUNTERS = ("order_rows", "ledger_rows")


def post_transactions(
    orders: DataFrame, stored_ledger: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Append ledger rows to ``output_dir`` for orders above the stored ledger's highest order ID.

    Transaction IDs are derived from order IDs, so the stream is stateless and needs no shuffle.
    Spark's file sink guarantees exactly-once output.
    """
    pending_orders = orders.filter(
        F.col("order_id") > ledger_extent(stored_ledger).last_order_id
    )
    transactions = ledger_rows(pending_orders, F.col("order_id") * LEDGER_COPIES)
    return transactions.writeStream.format("parquet").options(
        path=output_dir, checkpointLocation=f"{output_dir}/_checkpoint"
    )


def transaction_audit(
    orders: DataFrame, transactions: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count the orders that are complete, unposted or irregular in the ledger, by order date.

    Transactions whose order is late or missing are counted under a null date. The state holds each
    order's date and row counts. Each micro-batch retracts the previous contribution of its orders
    and adds the updated one.
    """
    has_order = F.col("order_date").isNotNull()
    transaction_count = F.col("ledger_rows")
    metrics = {
        "orders": has_order,
        "transactions": transaction_count,
        "complete_orders": has_order & (transaction_count == LEDGER_COPIES),
        "unposted_orders": has_order & (transaction_count == 0),
        "irregular_orders": has_order & ~transaction_count.isin(0, LEDGER_COPIES),
    }

    def aggregate_by_date(df: DataFrame) -> DataFrame:
        daily_totals = df.groupBy("order_date").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        return daily_totals.filter(any_of(F.col(name) != 0 for name in metrics))

    def build_signed_state(
        sign: int, order_count: Column, ledger_count: Column
    ) -> Column:
        order_date = F.when(order_count > 0, F.max("order_date")).alias("order_date")
        return F.struct(
            F.lit(sign).alias("sign"), order_date, ledger_count.alias("ledger_rows")
        )

    def compute_deltas(batch: DataFrame) -> DataFrame:
        current = [sum_if(F.col("is_state"), name) for name in _COUNTERS]
        previous = [
            n - sum_if(~F.col("is_state"), name) for n, name in zip(current, _COUNTERS)
        ]
        states = F.array(
            build_signed_state(1, *current), build_signed_state(-1, *previous)
        ).alias("standings")
        signed_df = batch.groupBy("order_id").agg(states).select(F.inline("standings"))
        deltas = {
            name: F.col("sign") * metric.cast("long")
            for name, metric in metrics.items()
        }
        return aggregate_by_date(signed_df.withColumns(deltas))

    events = stack(
        orders.select("order_id", "order_date", F.lit(1).alias("order_rows")),
        transactions.select("order_id", F.lit(1).alias("ledger_rows")),
    )
    aggregates = [
        F.max("order_date").alias("order_date"),
        *(F.sum(n).alias(n) for n in _COUNTERS),
    ]
    table = IncrementalTable(
        TRANSACTION_AUDIT, compute_deltas, month_number("order_date"), aggregate_by_date
    )
    return table.writer(with_state(events, ["order_id"], *aggregates), warehouse)
