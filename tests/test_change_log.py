"""Whatever follows the change logs ends up as if made from scratch, at the cost of the changes."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfspark.operators.changes import Changes
from shelfspark.operators.constraints import ConstraintViolation
from shelfspark.plans.dashboards.refresh import refresh_dashboards
from shelfspark.plans.dashboards.tables import DASHBOARDS
from shelfspark.plans.loading.order_feed import merge_feed
from shelfspark.plans.loading.order_history import merge_and_log_feed, unread_changes
from shelfspark.plans.loading.refresh import refresh_warehouse
from shelfspark.plans.maintenance.layout import cluster_facts
from shelfspark.plans.maintenance.mart import MONTHLY_MART
from shelfspark.plans.maintenance.upkeep import maintain_facts
from shelfspark.schema import ORDERS, PRODUCTS, STORES, TRANSACTIONS, Table
from shelfspark.sources import change_log
from shelfspark.sources.change_log import Reader
from shelfspark.sources.star import Star
from shelfspark.sources.tables import append_rows, apply_changes, replace_rows
from shelfspark.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, collect_rows
from tests.datasets import (
    make_order_feed,
    populate_warehouse,
    make_dataframe,
    order,
    make_product,
    store,
    make_transaction,
)

APRIL = date(2024, 4, 1)
NUM_ORDER_LINES = 60_000


def append(warehouse: Warehouse, table: Table, *rows: dict) -> None:
    with warehouse.commit() as commit:
        append_rows(commit, table, make_dataframe(warehouse.spark, table, rows))


def upsert(warehouse: Warehouse, table: Table, *rows: dict) -> None:
    incoming = make_dataframe(warehouse.spark, table, rows)
    with warehouse.commit() as commit:
        apply_changes(commit, Changes.upsert(table, commit.read(table.name), incoming))


def delete_rows(warehouse: Warehouse, table: Table, condition: str) -> None:
    with warehouse.commit() as commit:
        apply_changes(
            commit, Changes.removal(table, commit.read(table.name).filter(condition))
        )


def assert_summary_is_fresh(warehouse: Warehouse) -> None:
    lines = warehouse.read("orders").join(warehouse.read("products"), "product_id")
    groups = lines.groupBy(F.trunc("order_date", "month"), "store_id", "category")
    fresh = groups.agg(F.count("*"), F.sum("quantity"), F.sum("total_value"))
    assert_same_rows(collect_rows(warehouse.read(MONTHLY_MART)), collect_rows(fresh))


def test_each_reader_has_its_own_position_and_knows_when_to_start_again(
    spark, warehouse
):
    def unread(name: str) -> list[tuple] | None:
        reader = Reader(Warehouse(spark, warehouse.root), name)
        changes = reader.changes(ORDERS).select("order_id", "quantity", "sign")
        return sorted(collect_rows(changes)) if reader.can_follow(ORDERS) else None

    def advance(name: str) -> None:
        with warehouse.commit() as commit:
            Reader(commit, name).advance(commit, ORDERS)
            change_log.purge_consumed_changes(commit, ORDERS)

    append(populate_warehouse(warehouse), ORDERS, order(1))
    assert "orders_changes" not in warehouse.table_names and unread("slow") is None
    advance("slow")
    append(warehouse, ORDERS, order(2))
    advance("fast")
    upsert(warehouse, ORDERS, order(1, quantity=5), order(2))
    cluster_facts(warehouse)
    assert unread("fast") == [(1, 1, -1), (1, 5, 1)]
    assert unread("slow") == [(1, 1, -1), (1, 5, 1), (2, 1, 1)]
    advance("slow")
    assert unread("slow") == [] and warehouse.read("orders_changes").count() == 2

    with warehouse.commit() as commit:
        replace_rows(commit, ORDERS, make_dataframe(spark, ORDERS, [order(8)]))
    assert unread("slow") is None
    advance("fast")
    delete_rows(warehouse, ORDERS, "true")
    assert (unread("slow"), unread("fast")) == (None, [(8, 1, -1)])


def test_dashboards_follow_facts_and_dimensions_and_survive_failures(
    spark, warehouse, stopped_at_commit
):
    def assert_current(**settings) -> None:
        published = refresh_dashboards(warehouse, "boards", **settings)
        star = Star.from_warehouse(warehouse)
        for dashboard in DASHBOARDS:
            by_name = spark.table(f"boards.{dashboard.__name__}")
            fresh = dashboard(star)
            assert (
                published[dashboard.__name__].dtypes == by_name.dtypes == fresh.dtypes
            )
            assert_same_rows(collect_rows(by_name), collect_rows(fresh))

    lines = [order(1), order(2, 2, 2), order(3, day=APRIL)]
    ledger = [make_transaction(at, order(at // 2)) for at in range(1, 7)]
    dimensions = {
        "products": [make_product(1), make_product(2)],
        "stores": [store(1), store(2)],
    }
    refresh_dashboards(
        populate_warehouse(warehouse, orders=lines, transactions=ledger, **dimensions),
        "boards",
    )
    first_edition = collect_rows(spark.table("boards.sales_overview"))
    upsert(warehouse, ORDERS, order(3, 1, 2, value=4), order(0))
    delete_rows(warehouse, ORDERS, "order_id = 2")
    delete_rows(warehouse, TRANSACTIONS, "transaction_id = 2")
    upsert(warehouse, STORES, store(1, city="Lowton"))
    maintain_facts(warehouse, "boards")
    with stopped_at_commit():
        refresh_dashboards(warehouse, "boards")
    assert collect_rows(spark.table("boards.sales_overview")) == first_edition
    assert_current()
    commits = warehouse.number
    refresh_dashboards(warehouse, "boards")
    assert warehouse.number == commits

    # A made-up log entry, for a line that was never written.
    forged = make_dataframe(spark, ORDERS, [order(9)]).withColumn("sign", F.lit(1))
    with warehouse.commit() as commit:
        commit.append("orders_changes", forged)
    with pytest.raises(ConstraintViolation, match="sales_overview"):
        refresh_dashboards(warehouse, "boards")
    assert_current(rebuild=True)


def test_the_order_log_continues_and_its_readers_miss_nothing(
    spark, warehouse, stopped_at_commit
):
    def logged(lines: list[dict]) -> list[tuple]:
        log = merge_and_log_feed(warehouse, make_order_feed(spark, lines), "history")
        columns = [
            "delivery_id",
            "order_id",
            "change_no",
            "old_quantity",
            "quantity",
            "latest",
        ]
        return sorted(collect_rows(log.select(*columns)))

    def read_as(name: str) -> list[int]:
        with unread_changes(warehouse, name) as (changes, _):
            return sorted(row.delivery_id for row in changes.collect())

    populate_warehouse(warehouse, stores=[store(1)], orders=[order(1)])
    first = [order(1), order(1, quantity=4), order(2, quantity=0), order(2), order(2)]
    assert logged(first) == [(1, 1, 1, 1, 4, True), (3, 2, 1, None, 1, True)]
    assert read_as("billing") == [1, 3]
    for _ in range(2):
        assert logged([*first, order(1)]) == [
            (1, 1, 1, 1, 4, False),
            (3, 2, 1, None, 1, True),
            (5, 1, 2, 4, 1, True),
        ]
    with stopped_at_commit():
        read_as("billing")
    assert [read_as(name) for name in ("billing", "billing", "audit")] == [
        [5],
        [],
        [1, 3, 5],
    ]
    assert spark.table("history.order_change_log").count() == 3
    assert sorted(collect_rows(warehouse.read("orders")["order_id", "quantity"])) == [
        (1, 1),
        (2, 1),
    ]


def test_an_order_with_a_vast_number_of_deliveries_is_replayed_in_order(
    spark, warehouse
):
    populate_warehouse(warehouse, stores=[store(1)], orders=[order(1)])
    delivery_id = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(89_999)))
    feed = make_order_feed(spark, [order(1)]).withColumn("delivery_id", delivery_id)
    log = merge_and_log_feed(
        warehouse, feed.withColumn("quantity", F.expr("int(delivery_id DIV 2) + 1"))
    )
    is_right = "change_no = old_quantity AND delivery_id = 2 * change_no"
    assert log.count() == log.filter(is_right).count() == 44_999
    assert collect_rows(log.filter("latest").select("quantity")) == [(45_000,)]
