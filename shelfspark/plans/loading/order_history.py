"""An audit trail of the order feed: every delivery that inserted or updated an order.

An order's deliveries are numbered by ``with_running_totals``, and each is joined to the previous
version. To avoid skew, no step requires all of an order's deliveries in a single partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.changes import Changes
from shelfspark.operators.joins import join_dimension, stack
from shelfspark.operators.lookups import build_key_prefilter
from shelfspark.operators.ordering import RunningTotal, with_running_totals
from shelfspark.plans.loading.order_feed import (
    is_valid,
    latest_deliveries,
    with_violations,
)
from shelfspark.schema import ORDERS, STORES
from shelfspark.scratch import materialize, materialize_counted
from shelfspark.sources.change_log import Reader
from shelfspark.sources.sql_catalog import DEFAULT_DATABASE, register_table
from shelfspark.sources.tables import apply_changes
from shelfspark.sources.warehouse import Commit, Warehouse

ORDER_CHANGE_LOG = "order_change_log"

_VALUE_COLUMNS = ORDERS.supplied_columns[1:]
_SORT_KEYS = ["order_id", "delivery_id"]


def merge_and_log_feed(
    warehouse: Warehouse, feed: DataFrame, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Merge the feed into the orders, log each change, and return the full change log.

    An order's valid deliveries are replayed in ascending id order on top of its existing row. Each
    one that inserts the order or changes a value is logged with the previous values. Only
    deliveries after an order's last logged one are applied, so reruns are idempotent. The log and
    the orders are committed atomically.
    """
    valid = with_violations(feed, warehouse.read(STORES.name)).filter(is_valid())
    deliveries, count = materialize_counted(
        valid.select(*_SORT_KEYS, *_VALUE_COLUMNS).distinct()
    )
    prefilter_orders = build_key_prefilter(deliveries, count, "order_id")
    deliveries = deliveries.withColumn("logged", F.lit(0))
    if ORDER_CHANGE_LOG in warehouse.table_names:
        existing_log = prefilter_orders(warehouse.read(ORDER_CHANGE_LOG))
        deliveries, count = _unlogged_deliveries(deliveries, count, existing_log)

    changes = _replay_deliveries(
        deliveries, count, prefilter_orders(warehouse.read(ORDERS.name))
    )
    changes, count = materialize_counted(changes)
    if count or ORDER_CHANGE_LOG not in warehouse.table_names:
        with warehouse.commit() as commit:
            added = commit.append(ORDER_CHANGE_LOG, _to_change_log_rows(changes, count))
            latest = latest_deliveries(added, _VALUE_COLUMNS)
            apply_changes(
                commit, Changes.upsert(ORDERS, warehouse.read(ORDERS.name), latest)
            )
    register_table(warehouse, ORDER_CHANGE_LOG, database)
    return with_latest_flag(warehouse.read(ORDER_CHANGE_LOG))


def with_latest_flag(change_log: DataFrame) -> DataFrame:
    """Flag each order's last change as ``latest``. Computed on read, as the log is append-only."""
    superseded = change_log.select(
        "order_id", (F.col("change_no") - 1).alias("change_no")
    )
    joined = change_log.join(
        superseded.withColumn("followed", F.lit(True)), superseded.columns, "left"
    )
    return joined.select(
        *change_log.columns, F.col("followed").isNull().alias("latest")
    )


@contextmanager
def unread_changes(
    warehouse: Warehouse, reader_name: str
) -> Iterator[tuple[DataFrame, Commit]]:
    """Yield the change log rows after a named reader's offset, and a commit for its output.

    The offset advances with that commit. If the block fails, the next read returns the same rows.
    """
    reader = Reader(warehouse, f"{ORDER_CHANGE_LOG} {reader_name}")
    with warehouse.commit() as commit:
        yield with_latest_flag(reader.unread(ORDER_CHANGE_LOG)), commit
        reader.advance(commit)


def _unlogged_deliveries(
    deliveries: DataFrame, count: int, change_log: DataFrame
) -> tuple[DataFrame, int]:
    """Return the deliveries after their order's last logged one, and their row count.

    ``logged`` holds the number of changes already logged for the order.
    """
    aggregates = [
        F.max("delivery_id").alias("last_id"),
        F.max("change_no").alias("last_no"),
    ]
    high_water_marks = change_log.groupBy("order_id").agg(*aggregates)
    joined = join_dimension(
        deliveries,
        high_water_marks,
        "order_id",
        "left",
        spread_by="delivery_id",
        at_most=count,
    )
    unlogged = joined.filter(
        F.col("last_id").isNull() | (F.col("delivery_id") > F.col("last_id"))
    )
    with_logged_count = unlogged.withColumn("logged", F.coalesce("last_no", "logged"))
    return materialize_counted(with_logged_count.select(*deliveries.columns))


def _replay_deliveries(
    deliveries: DataFrame, count: int, existing_orders: DataFrame
) -> DataFrame:
    """Return the deliveries that change their order, with the ``old`` values (null for inserts)."""
    values = F.struct(*_VALUE_COLUMNS)
    numbered = materialize(_with_step_number(deliveries, count))
    versions = stack(numbered, existing_orders.withColumn("step", F.lit(0)))
    previous = versions.select(
        "order_id", (F.col("step") + 1).alias("step"), values.alias("old")
    )
    with_previous = numbered.join(previous, ["order_id", "step"], "left").drop("step")
    return with_previous.filter(~values.eqNullSafe(F.col("old")))


def _to_change_log_rows(changes: DataFrame, count: int) -> DataFrame:
    old = F.col("old")
    return _with_step_number(changes, count).select(
        "delivery_id",
        "order_id",
        (F.col("logged") + F.col("step")).alias("change_no"),
        F.when(old.isNull(), "inserted").otherwise("updated").alias("action"),
        *_VALUE_COLUMNS,
        *(old[name].alias(f"old_{name}") for name in _VALUE_COLUMNS),
    )


def _with_step_number(deliveries: DataFrame, count: int) -> DataFrame:
    step = RunningTotal("step", within=["order_id"])
    return with_running_totals(deliveries, _SORT_KEYS, step, row_count=count)
