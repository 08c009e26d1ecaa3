"""Streaming aggregations over the raw order feed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout

from shelfspark.functions.measures import merged_totals
from shelfspark.functions.money import percent, to_paise, to_rupees
from shelfspark.plans.loading.order_feed import is_valid, with_violations
from shelfspark.sources.warehouse import Warehouse
from shelfspark.streaming.sinks import (
    IncrementalTable,
    is_new_key,
    month_number,
    with_state,
)

FEED_MONITOR = "live_feed_monitor"
BRAND_MARKET_SHARE = "live_brand_market_share"
ORDER_BLOCK_BITS = 8

_CATEGORY_PARTITIONS = 32


def feed_monitor(
    feed: DataFrame, stores: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count unique, duplicate, invalid and late deliveries per received date.

    The state holds one counter per delivery, to distinguish its first occurrence from duplicates.
    """
    received_date = F.col("received_at").cast("date")
    delay_days = F.datediff(received_date, "order_date")
    validated_df = with_violations(feed, stores).select(
        "delivery_id",
        received_date.alias("received_date"),
        is_valid().alias("valid"),
        F.when(is_valid() & (delay_days > 0), delay_days).alias("delay"),
    )
    is_new = F.col("is_new")
    counts = {
        "deliveries": F.count_if(is_new),
        "repeats": F.sum("copies") - F.count_if(is_new),
        "invalid": F.count_if(is_new & ~F.col("valid")),
        "late": F.count_if(is_new & F.col("delay").isNotNull()),
    }

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        deliveries_df = batch_df.groupBy("delivery_id").agg(
            *(F.max(name).alias(name) for name in ("received_date", "valid", "delay")),
            F.count_if(~F.col("is_state")).alias("copies"),
            is_new_key().alias("is_new"),
        )
        return deliveries_df.groupBy("received_date").agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max("delay").alias("max_delay_days"),
        )

    def merge_aggregates(daily_df: DataFrame) -> DataFrame:
        max_delay = F.max("max_delay_days").alias("max_delay_days")
        return daily_df.groupBy("received_date").agg(
            *(F.sum(n).alias(n) for n in counts), max_delay
        )

    table = IncrementalTable(
        FEED_MONITOR, compute_deltas, month_number("received_date"), merge_aggregates
    )
    return table.writer(with_state(validated_df, ["delivery_id"]), warehouse)


def brand_market_share(
    feed: DataFrame, stores: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Compute brand market share per category, using each order's latest valid delivery."""
    keys = ["category", "brand"]

    def compute_deltas(revisions_df: DataFrame) -> DataFrame:
        sign = F.col("sign")
        product_deltas_df = revisions_df.groupBy("product_id").agg(
            F.sum(sign).alias("orders"),
            F.sum(sign * F.col("quantity")).alias("units"),
            F.sum(to_rupees(sign * F.col("paise"))).alias("revenue"),
        )
        return (
            product_deltas_df.join(products, "product_id")
            .groupBy(*keys)
            .agg(*merged_totals())
        )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        share = percent(
            F.col("revenue"), F.sum("revenue").over(Window.partitionBy("category"))
        )
        brands_df = df.groupBy(*keys).agg(*merged_totals()).where(F.col("orders") > 0)
        return brands_df.withColumn("category_market_share_pct", share)

    partition_expr = F.pmod(F.hash("category"), F.lit(_CATEGORY_PARTITIONS))
    table = IncrementalTable(
        BRAND_MARKET_SHARE, compute_deltas, partition_expr, merge_aggregates
    )
    return table.writer(
        _track_revisions(with_violations(feed, stores).where(is_valid())), warehouse
    )


def _track_revisions(deliveries_df: DataFrame) -> DataFrame:
    """Emit each order's new latest delivery with ``sign`` 1, and retract the previous one with -1.

    Built-in aggregations don't emit retractions, so a custom stateful function keeps one array per
    block of order ids. Each task first deduplicates its rows to the latest per order, so a
    frequently corrected order doesn't become a hot key. The functions are nested so that they are
    serialized with the tasks and executors don't need the package installed.
    """
    columns = ["order_id", "delivery_id", "product_id", "quantity", "paise"]
    schema = ", ".join(f"{name} long" for name in columns)

    def get_latest_per_order(rows: np.ndarray) -> np.ndarray:
        newest_first = rows[np.argsort(rows[:, 1])[::-1]]
        return newest_first[np.unique(newest_first[:, 0], return_index=True)[1]]

    def deduplicate_batches(batches):
        return (
            pd.DataFrame(get_latest_per_order(pdf.to_numpy()), columns=columns)
            for pdf in batches
        )

    def update_state(_, batches, state):
        stored_values = np.frombuffer(state.get[0] if state.exists else b"", np.int64)
        previous = current = stored_values.reshape(-1, len(columns))
        for pdf in batches:
            current = get_latest_per_order(
                np.concatenate([current, pdf[columns].to_numpy()])
            )
        state.update((current.tobytes(),))
        for sign, rows, other_rows in ((1, current, previous), (-1, previous, current)):
            changed_rows = rows[~np.isin(rows[:, 1], other_rows[:, 1])]
            yield pd.DataFrame(changed_rows, columns=columns).assign(sign=sign)

    with_paise_df = deliveries_df.withColumn("paise", to_paise("total_value"))
    latest_df = with_paise_df.select(
        *(F.col(n).cast("long") for n in columns)
    ).mapInPandas(deduplicate_batches, schema)
    grouped_by_block = latest_df.withColumn(
        "block", F.shiftright("order_id", ORDER_BLOCK_BITS)
    ).groupBy("block")
    return grouped_by_block.applyInPandasWithState(
        update_state,
        f"{schema}, sign long",
        "latest binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
