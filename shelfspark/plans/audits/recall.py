"""Trace products or orders to all related order lines, stores and ledger rows.

Both fact tables are filtered to the requested ids at scan time. If they are clustered, a short id
list prunes the scan to the matching buckets and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import join_dimension, stack
from shelfspark.operators.lookups import narrowed_to
from shelfspark.scratch import materialize, materialize_counted
from shelfspark.sources.star import Star

TRACE_COLUMNS = [
    *(
        "order_id",
        "transaction_id",
        "product_id",
        "sku_code",
        "store_id",
        "city",
        "state",
    ),
    *("order_date", "quantity", "total_value", "ledger_value"),
]


def trace_order_lines(star: Star, target_ids: DataFrame) -> DataFrame:
    """Return the order lines matching ``target_ids``, with one row per related ledger row.

    ``target_ids`` has a single column, ``product_id`` or ``order_id``, and any number of rows.
    Ledger rows are joined on ``order_id`` only, regardless of their product. A line with no ledger
    rows appears once. Missing ledger, product or store attributes are null.
    """
    (join_key,) = target_ids.columns
    ids, id_count = materialize_counted(target_ids.distinct())
    candidates = narrowed_to(
        star.orders.drop("created_timestamp"), ids, id_count, join_key
    )
    lines, line_count = materialize_counted(
        join_dimension(candidates, ids, join_key, "left_semi", at_most=id_count),
        columnar=True,
    )
    ledger = narrowed_to(star.transactions, lines, line_count, "order_id")
    ledger = ledger.select(
        "order_id", "transaction_id", F.col("value").alias("ledger_value")
    )
    ledger = materialize(ledger, columnar=True)

    # Avoid skew: an outer join would send all of an order's ledger rows to a single task.
    matched_lines = join_dimension(
        ledger, lines, "order_id", spread_by="transaction_id", at_most=line_count
    )
    result = stack(
        matched_lines,
        lines.join(ledger.select("order_id").distinct(), "order_id", "anti"),
    )
    row_key = F.struct("order_id", "transaction_id")
    products = star.products.select("product_id", "sku_code")
    for dimension in (products, star.stores.select("store_id", "city", "state")):
        join_key = dimension.columns[0]
        result = join_dimension(
            result, dimension, join_key, "left", spread_by=row_key, key_source=lines
        )
    return result.select(*TRACE_COLUMNS)
