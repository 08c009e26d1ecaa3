"""Propagation of new and corrected orders to the order table, the ledger and the monthly summary.

The first refresh reconciles the whole ledger. Later ones are incremental: the ledger and summary
consume the change logs, so only orders changed by the feed or any other job are processed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.logic import any_of
from shelfspark.functions.measures import month_of
from shelfspark.functions.money import MONEY_TOTAL_TYPE, price_per_unit
from shelfspark.operators.changes import Changes, change_type, row_struct
from shelfspark.operators.constraints import ConstraintViolation
from shelfspark.operators.joins import join_dimension, stack
from shelfspark.operators.lookups import narrowed_to, build_key_prefilter
from shelfspark.operators.ordering import RunningTotal, with_running_totals
from shelfspark.plans.audits.balance import current_extent
from shelfspark.plans.audits.ledger import ledger_totals
from shelfspark.plans.generation.ledger import ledger_rows
from shelfspark.plans.loading.order_feed import FEED_QUARANTINE, stage_feed
from shelfspark.plans.maintenance import mart
from shelfspark.schema import LEDGER_COPIES, ORDERS, TRANSACTIONS
from shelfspark.scratch import materialize_counted, materialize_with_metrics
from shelfspark.session import run_concurrently
from shelfspark.sources.change_log import Reader
from shelfspark.sources.sql_catalog import DEFAULT_DATABASE, register_table
from shelfspark.sources.star import Star
from shelfspark.sources.tables import apply_changes
from shelfspark.sources.warehouse import Commit, Warehouse

LEDGER_QUARANTINE = "transaction_quarantine"

# The ledger columns that correspond, by position, to ORDERS.supplied_columns.
_POSTED_COLUMNS = ["order_id", "store_id", "product_id", "date", "quantity", "value"]
_COPY_COLUMNS = [f"copy_{i + 1}" for i in range(LEDGER_COPIES)]


def refresh_warehouse(
    warehouse: Warehouse, feed: DataFrame, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Merge the feed, reconcile the ledger to exactly two rows per order, and update the summary.

    The three tables change in one commit, which is aborted unless the ledger balances and the
    summary totals match the orders. The refresh is idempotent, so an interrupted run is safe to
    retry. Returns the inserted, updated, deleted and unchanged row counts and amounts per table
    and month.
    """
    if mart.MONTHLY_MART not in warehouse.table_names:
        with warehouse.commit() as commit:
            mart.sync_mart_with_orders(commit)
    with warehouse.commit() as commit:
        changes = {"orders": stage_feed(warehouse, commit, feed)}
        sync_tasks = [
            lambda: _reconcile_ledger(commit),
            lambda: mart.sync_mart_with_orders(commit),
        ]
        changes["transactions"], changes["summary"] = run_concurrently(
            warehouse.spark, sync_tasks
        )

    for name in (
        *(c.table.name for c in changes.values()),
        FEED_QUARANTINE,
        LEDGER_QUARANTINE,
    ):
        register_table(warehouse, name, database)
    return stack(
        *(
            _summarize_changes(c, commit.read(c.table.name), label)
            for label, c in changes.items()
        )
    )


def _reconcile_ledger(commit: Commit) -> Changes:
    reader = Reader(commit, "ledger reconciliation")
    filter_changed_orders = _changed_orders_filter(reader)

    def read_filtered_star() -> Star:
        return Star(lambda table: filter_changed_orders(commit.read(table.name)))

    changes = _ledger_changes(read_filtered_star(), current_extent(commit).last_id)
    deleted = changes.rows.filter(F.col("new").isNull()).select("old.*")
    apply_changes(commit, changes)
    commit.append(LEDGER_QUARANTINE, deleted)
    reader.advance(commit, ORDERS, TRANSACTIONS)

    order_count, ledger_count, *_ = current_extent(commit)
    orphan_count = ledger_totals(read_filtered_star()).first().orphan_transactions
    if orphan_count or ledger_count != LEDGER_COPIES * order_count:
        raise ConstraintViolation(
            f"the ledger would have {ledger_count} rows for {order_count} orders, and {orphan_count} without an order"
        )
    return changes


def _changed_orders_filter(reader: Reader) -> Callable[[DataFrame], DataFrame]:
    """Return a filter for the orders that may be unbalanced. On the first run it keeps all rows."""
    if not reader.can_follow(ORDERS, TRANSACTIONS):
        return lambda df: df
    ids = stack(
        *(reader.changes(table).select("order_id") for table in (ORDERS, TRANSACTIONS))
    )
    return build_key_prefilter(*materialize_counted(ids.distinct()), "order_id")


def _ledger_changes(star: Star, last_id: int) -> Changes:
    """Compute the changes that reconcile the ledger with the orders.

    Each order's two oldest rows are kept and updated if stale. Missing rows are inserted, and all
    other rows are deleted.
    """
    has_missing_rows = F.col("lacking") > 0
    has_surplus = F.col("lacking") < 0
    unbalanced, metrics = materialize_with_metrics(
        _find_unbalanced_orders(star),
        columnar=True,
        incomplete=F.count_if(has_missing_rows),
        overfull=F.count_if(has_surplus),
    )
    row = row_struct(TRANSACTIONS)
    null_row = F.lit(None).cast(TRANSACTIONS.schema)

    with_id_offsets = with_running_totals(
        unbalanced.filter(has_missing_rows).select(*ORDERS.supplied_columns, "lacking"),
        ["order_id"],
        RunningTotal("added", of="lacking"),
        row_count=metrics["incomplete"],
    )
    inserts = ledger_rows(with_id_offsets, F.col("added") + last_id, F.col("lacking"))

    outdated = unbalanced.withColumn("old", F.explode(F.array(*_COPY_COLUMNS)))
    updates = outdated.filter(F.col("old").isNotNull()).withColumns(
        {
            "transaction_id": F.col("old.transaction_id"),
            "date": F.col("order_date"),
            "value": F.col("total_value"),
            "unit_price": price_per_unit("total_value", "quantity"),
        }
    )

    orders_with_surplus = unbalanced.filter(has_surplus).select("order_id", "last_kept")
    deletes = _surplus_rows(star.transactions, orders_with_surplus, metrics["overfull"])
    change_specs = [
        (inserts, null_row, row),
        (updates, F.col("old"), row),
        (deletes, row, null_row),
    ]
    change_dfs = (
        df.select(old.alias("old"), new.alias("new")) for df, old, new in change_specs
    )
    return Changes(TRANSACTIONS, stack(*change_dfs))


def _find_unbalanced_orders(star: Star) -> DataFrame:
    """Find the order ids whose ledger rows must change, shuffling each table once.

    ``lacking`` is the number of rows to insert, or negative if rows after the id ``last_kept`` must
    be deleted. Orphan rows are never kept. Each of ``_COPY_COLUMNS`` holds a retained row if it is
    outdated, and null otherwise.
    """
    # Spark also applies this limit before the shuffle, so an order with many rows causes no skew.
    row_number = F.row_number().over(
        Window.partitionBy("order_id").orderBy("transaction_id")
    )
    oldest = star.transactions.withColumn("copy", row_number).filter(
        F.col("copy") <= LEDGER_COPIES + 1
    )
    fields = TRANSACTIONS.schema.fieldNames()
    pivot_columns = (
        F.first(F.when(F.col("copy") == i, F.struct(*fields)), ignorenulls=True).alias(
            name
        )
        for i, name in enumerate(_COPY_COLUMNS, start=1)
    )
    posted = oldest.groupBy("order_id").agg(
        F.max("copy").alias("copies"), *pivot_columns
    )
    joined = star.orders.withColumn("due", F.lit(LEDGER_COPIES)).join(
        posted, "order_id", "full"
    )
    order_exists = F.col("due").isNotNull()

    def is_outdated(name: str) -> Column:
        ledger_values = (
            F.col(name)[src].alias(dst)
            for src, dst in zip(_POSTED_COLUMNS, ORDERS.supplied_columns)
        )
        differs = F.struct(*ORDERS.supplied_columns) != F.struct(*ledger_values)
        return order_exists & F.col(name).isNotNull() & differs

    missing_count = F.coalesce("due", F.lit(0)) - F.coalesce("copies", F.lit(0))
    return joined.filter(
        (missing_count != 0) | any_of(map(is_outdated, _COPY_COLUMNS))
    ).select(
        *ORDERS.supplied_columns,
        missing_count.alias("lacking"),
        F.when(order_exists, F.col(_COPY_COLUMNS[-1])["transaction_id"]).alias(
            "last_kept"
        ),
        *(F.when(is_outdated(name), F.col(name)).alias(name) for name in _COPY_COLUMNS),
    )


def _surplus_rows(
    ledger: DataFrame, orders_with_surplus: DataFrame, order_count: int
) -> DataFrame:
    """Return the ledger rows after each order's ``last_kept`` id, plus any orphan rows."""
    candidates = narrowed_to(ledger, orders_with_surplus, order_count, "order_id")
    candidates = join_dimension(
        candidates,
        orders_with_surplus,
        "order_id",
        spread_by="transaction_id",
        at_most=order_count,
    )
    is_retained = (F.col("transaction_id") <= F.col("last_kept")).eqNullSafe(True)
    return stack(
        candidates.filter(~is_retained), ledger.filter(F.col("order_id").isNull())
    )


def _summarize_changes(changes: Changes, refreshed: DataFrame, label: str) -> DataFrame:
    """Return row counts and amounts per month and action.

    Unchanged totals are the refreshed table's totals minus those of the inserted and updated rows.
    """
    day_column = changes.table.day_column
    amount_column = changes.table.amount_column

    def aggregate_by_month(df: DataFrame, sign: int = 1) -> DataFrame:
        measures = {"row_count": F.count("*"), "amount": F.sum(amount_column)}
        signed = (measure if sign > 0 else -measure for measure in measures.values())
        return (
            df.groupBy(month_of(day_column), "action")
            .agg(*signed)
            .toDF("month", "action", *measures)
        )

    changed = changes.rows.select(change_type(), F.coalesce("new", "old").alias("row"))
    unchanged_action = {"action": F.lit("unchanged")}
    subtotals = stack(
        aggregate_by_month(changed.select("action", "row.*")),
        aggregate_by_month(refreshed.withColumns(unchanged_action)),
        aggregate_by_month(changes.new_rows().withColumns(unchanged_action), -1),
    )
    totals = subtotals.groupBy(F.lit(label).alias("table_name"), "month", "action").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
    )
    return totals.filter(F.col("row_count") > 0)
