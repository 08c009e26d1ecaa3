"""Streaming aggregations over orders. The state is one counter per store and order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.functions.measures import merged_revenue
from shelfspark.functions.money import MONEY_TOTAL_TYPE, money_sum
from shelfspark.operators.baskets import BASKET
from shelfspark.sources.warehouse import Warehouse
from shelfspark.streaming.sinks import (
    IncrementalTable,
    is_new_key,
    month_number,
    with_state,
)

DAILY_VOLUME = "live_daily_volume"
ORDERING_SPELLS = "live_ordering_spells"

_STORE_PARTITIONS = 32


def daily_volume(
    orders: DataFrame, stores: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Aggregate order lines, revenue and the exact distinct store count by date and store type."""
    group_keys = ["order_date", "store_type"]

    def merge_totals(df: DataFrame) -> DataFrame:
        line_count = F.sum("daily_orders")
        revenue = F.sum("daily_revenue").cast(MONEY_TOTAL_TYPE)
        return df.groupBy(*group_keys).agg(
            line_count.alias("daily_orders"),
            revenue.alias("daily_revenue"),
            (revenue.cast("double") / line_count).alias("avg_order_value"),
            F.sum("stores_ordering").alias("stores_ordering"),
        )

    def compute_deltas(batch: DataFrame) -> DataFrame:
        store_days = _aggregate_store_days(stores, batch).select(
            *group_keys, "orders", "revenue", "new_days"
        )
        return merge_totals(
            store_days.toDF(
                *group_keys, "daily_orders", "daily_revenue", "stores_ordering"
            )
        )

    table = IncrementalTable(
        DAILY_VOLUME, compute_deltas, month_number("order_date"), merge_totals
    )
    return table.writer(_with_basket_state(orders), warehouse)


def ordering_spells(
    orders: DataFrame, stores: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Sessionize each store's order dates into spells: runs of dates at most one cycle apart.

    Each date in a micro-batch starts as a one-day spell and merges with stored spells within that
    gap, so a late order line can extend a spell or merge two. The row count per store is bounded
    by the number of calendar days.
    """

    def compute_deltas(batch: DataFrame) -> DataFrame:
        store_days = _aggregate_store_days(stores, batch).withColumn(
            "last_date", F.col("order_date")
        )
        store_days = store_days.withColumnsRenamed(
            {"order_date": "first_date", "new_days": "order_days"}
        )
        return store_days.drop("cycle_days")

    def merge_spells(spells: DataFrame) -> DataFrame:
        window = Window.partitionBy("store_id").orderBy("first_date")
        previous_end = F.max("last_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_spell = F.datediff("first_date", previous_end) > F.greatest(
            "cycle_days", F.lit(0)
        )
        return (
            spells.join(stores.select("store_id", "cycle_days"), "store_id", "left")
            .withColumn("is_break", is_new_spell)
            .withColumn("spell", F.count_if("is_break").over(window))
            .groupBy("store_id", "spell")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("order_days").alias("order_days"),
                F.sum("orders").alias("orders"),
                merged_revenue(),
            )
            .drop("spell")
        )

    partition_expr = F.pmod(F.hash("store_id"), F.lit(_STORE_PARTITIONS))
    table = IncrementalTable(
        ORDERING_SPELLS, compute_deltas, partition_expr, merge_spells
    )
    return table.writer(_with_basket_state(orders), warehouse)


def _with_basket_state(orders: DataFrame) -> DataFrame:
    return with_state(orders.select(*BASKET, "total_value"), BASKET)


def _aggregate_store_days(stores: DataFrame, batch: DataFrame) -> DataFrame:
    """Aggregate a micro-batch by store and order date, dropping unknown stores.

    ``new_days`` is 1 the first time a store and date pair is seen, and 0 afterwards.
    """
    store_days = batch.groupBy(*BASKET).agg(
        F.count_if(~F.col("is_state")).alias("orders"),
        money_sum("total_value").alias("revenue"),
        is_new_key().cast("long").alias("new_days"),
    )
    return store_days.join(
        stores.select("store_id", "store_type", "cycle_days"), "store_id"
    )
