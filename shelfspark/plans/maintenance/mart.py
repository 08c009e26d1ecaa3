"""A monthly mart by store and category, updated incrementally from newly posted orders.

The ids of applied order lines are committed with the mart as a bitmap, 64 ids per word. This makes
updates idempotent: each line is counted once, regardless of replays or its posting time.
``sync_mart_with_orders`` also applies updates and deletes from the warehouse's own orders table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.measures import (
    line_totals,
    merged_totals,
    month_of,
    signed_totals,
    sum_if,
)
from shelfspark.operators.changes import SIGN, Changes
from shelfspark.operators.constraints import ConstraintViolation
from shelfspark.operators.distinct import bitmap_bit_mask, bitmap_word_index
from shelfspark.operators.joins import broadcast_if_small, join_dimension, stack
from shelfspark.schema import ORDERS, PRODUCTS, SUMMARY
from shelfspark.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)
from shelfspark.session import run_concurrently
from shelfspark.sources.change_log import Reader
from shelfspark.sources.tables import MONTH_PARTITION
from shelfspark.sources.warehouse import Commit, Warehouse

MONTHLY_MART = SUMMARY.name
APPLIED_LINES = "monthly_mart_lines"
MART_KEYS = ["month", "store_id", "category"]

_TOTALS = ("orders", "units", "revenue")
# Commit metadata key for the totals of lines excluded because their product is unknown.
_UNCOUNTED_KEY = "monthly_mart uncounted"


def apply_increment(
    warehouse: Warehouse, lines: DataFrame, products: DataFrame
) -> None:
    """Merge unapplied lines into the mart in one commit, rewriting only the affected months."""
    _apply(warehouse, lines, products, F.lit(0))


def refresh_mart(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Merge unapplied lines into the mart and return it.

    Commits once per posting year, oldest first, then once for lines with a null posting timestamp.
    A later refresh may add lines to any of these batches.
    """
    _apply(warehouse, orders, products, F.year("created_timestamp"))
    return warehouse.read(MONTHLY_MART)


def sync_mart_with_orders(commit: Commit) -> Changes:
    """Sync the mart with the commit's orders table, rewriting only the months that differ.

    Reads incrementally from the orders change log. Falls back to a full recompute if the product
    catalog has changed or another job has written to the mart. Raises ConstraintViolation if the
    resulting totals do not reconcile with the orders table.
    """
    reader = Reader(commit, MONTHLY_MART)
    is_incremental = reader.can_follow(ORDERS) and reader.has_seen(
        PRODUCTS.name, MONTHLY_MART
    )
    if MONTHLY_MART not in commit.table_names:
        commit.create(MONTHLY_MART, SUMMARY.schema, partition_by=MONTH_PARTITION)
    orders = commit.read(ORDERS.name)
    existing = commit.read(MONTHLY_MART)
    lines = (
        reader.changes(ORDERS) if is_incremental else orders.withColumn(SIGN, F.lit(1))
    )
    lines = _join_lines_to_products(lines, commit.read(PRODUCTS.name), "left")
    has_product = F.col("category").isNotNull()
    totals, metrics = materialize_with_metrics(
        lines.groupBy(*MART_KEYS).agg(*signed_totals(SIGN)),
        months=F.collect_set("month"),
        **{name: sum_if(~has_product, name) for name in _TOTALS},
    )
    updated, unmatched_totals = totals.filter(has_product), [
        metrics[name] for name in _TOTALS
    ]
    if is_incremental:
        existing = existing.filter(F.col("month").isin(metrics["months"]))
        updated = stack(existing, updated).groupBy(*MART_KEYS).agg(*merged_totals())
        updated = updated.filter(F.col("orders") > 0)
        unmatched_totals = [
            Decimal(old) + new
            for old, new in zip(commit.mark(_UNCOUNTED_KEY), unmatched_totals)
        ]

    changes = Changes.between(SUMMARY, existing, updated, *MART_KEYS)
    if changes.count:
        changed_partitions = updated.filter(F.col("month").isin(changes.months))
        commit.replace_partitions(MONTHLY_MART, changed_partitions, changes.months)
    write_ids = commit.append if is_incremental else commit.replace
    write_ids(
        APPLIED_LINES, _build_id_bitmap(lines.filter(has_product & (F.col(SIGN) > 0)))
    )
    commit.set_mark(_UNCOUNTED_KEY, [str(total) for total in unmatched_totals])
    reader.advance(commit, ORDERS)

    mart_totals = commit.read(MONTHLY_MART).agg(*merged_totals()).first()
    expected = [total or 0 for total in orders.agg(*line_totals()).first()]
    if [
        (total or 0) + unmatched
        for total, unmatched in zip(mart_totals, unmatched_totals)
    ] != expected:
        raise ConstraintViolation(
            "the monthly summary would not add up to the order table"
        )
    return changes


def _apply(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame, batch_key: Column
) -> None:
    lines = _join_lines_to_products(
        _pending_lines(warehouse, orders), products
    ).withColumn("increment", batch_key)
    totals = lines.groupBy("increment", *MART_KEYS).agg(*line_totals())
    batch_months = F.collect_set(F.struct("increment", "month"))
    (totals, metrics), id_bitmap = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize_with_metrics(
                totals, columnar=True, touched=batch_months
            ),
            lambda: materialize(_build_id_bitmap(lines, "increment"), columnar=True),
        ],
    )
    if MONTHLY_MART not in warehouse.table_names:
        with warehouse.commit() as commit:
            commit.create(MONTHLY_MART, SUMMARY.schema, partition_by=MONTH_PARTITION)
            commit.create(APPLIED_LINES, id_bitmap.drop("increment").schema)
    for batch_id in sorted(
        {n for n, _ in metrics["touched"]}, key=lambda n: (n is None, n)
    ):
        months = [month for n, month in metrics["touched"] if n == batch_id]
        in_batch = F.col("increment").eqNullSafe(batch_id)
        existing = warehouse.read(MONTHLY_MART).filter(F.col("month").isin(months))
        with warehouse.commit() as commit:
            merged = (
                stack(totals.filter(in_batch), existing)
                .groupBy(*MART_KEYS)
                .agg(*merged_totals())
            )
            commit.replace_partitions(MONTHLY_MART, merged, months)
            commit.append(APPLIED_LINES, id_bitmap.filter(in_batch).drop("increment"))


def _join_lines_to_products(
    orders: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    joined = join_dimension(
        orders, products.select("product_id", "category"), "product_id", how
    )
    return joined.select("*", month_of("order_date"))


def _build_id_bitmap(lines: DataFrame, *keys: str) -> DataFrame:
    by_word = lines.groupBy(*keys, bitmap_word_index("order_id").alias("word"))
    return by_word.agg(F.bit_or(bitmap_bit_mask("order_id")).alias("bits"))


def _unapplied_ids(lines: DataFrame, applied: DataFrame) -> DataFrame:
    bitmaps = stack(
        _build_id_bitmap(lines), applied.withColumnRenamed("bits", "applied")
    ).fillna(0)
    unapplied_bits = F.bit_or("bits").bitwiseAND(F.bitwise_not(F.bit_or("applied")))
    return (
        bitmaps.groupBy("word")
        .agg(unapplied_bits.alias("bits"))
        .filter(F.col("bits") != 0)
    )


def _pending_lines(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Return unapplied lines. Only the id bitmap is shuffled, unless it is too big to broadcast."""
    if APPLIED_LINES not in warehouse.table_names:
        return orders
    bitmap, word_count = materialize_counted(
        _unapplied_ids(orders, warehouse.read(APPLIED_LINES))
    )
    is_new = (bitmap_word_index("order_id") == bitmap.word) & (
        bitmap_bit_mask("order_id").bitwiseAND(bitmap.bits) != 0
    )
    return orders.join(broadcast_if_small(bitmap, word_count), is_new, "left_semi")
