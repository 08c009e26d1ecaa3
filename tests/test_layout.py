"""Test that clustered fact tables enable data skipping and that every write path preserves it."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest
from shelfspark.plans.loading.order_feed import merge_feed, validate_and_append_feed
from shelfspark.plans.maintenance.layout import cluster_facts
from shelfspark.plans.maintenance.quarantine import (
    quarantine_broken_rows,
    remove_broken_rows,
)
from shelfspark.plans.maintenance.statistics import analyze_tables
from shelfspark.plans.maintenance.upkeep import maintain_facts, unused_folders
from shelfspark.schema import ORDERS, PRODUCTS
from shelfspark.sources import tables
from shelfspark.sources.sql_catalog import run_sql
from shelfspark.sources.star import Star
from shelfspark.sources.tables import Layout
from shelfspark.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, connect_duckdb, measured, collect_rows
from tests.datasets import (
    make_order_feed,
    populate_warehouse,
    populate_order_history,
    get_month_folders,
    make_dataframe,
    order,
    store,
)

MARCH, APRIL, MAY, JUNE = (date(2024, month, 1) for month in (3, 4, 5, 6))
NUM_ORDER_LINES = 90_000
ROW_GROUP_SIZE = 1000


def test_data_skipping_for_product_in_every_basket_requires_product_sort(
    spark, tmp_path
):
    warehouse = Warehouse(spark.newSession(), str(tmp_path))
    warehouse.spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    orders_df = populate_order_history(warehouse, 900_000).read("orders")
    warehouse.publish(
        "orders", orders_df.withColumn("product_id", orders_df.order_id % 97)
    )
    rows_read = []
    for layout in (Layout(), Layout(by_product=True)):
        cluster_facts(warehouse, layout)
        with measured(spark) as metrics:
            assert warehouse.read("orders").filter("product_id = 1").count() == 9278
        rows_read.append(metrics.rows_read)
    assert rows_read[0] == 900_000 and rows_read[1] < 100_000


def test_tiled_layout_skips_data_by_store_and_product_across_writes(spark, tmp_path):
    warehouse = Warehouse(spark.newSession(), str(tmp_path))
    warehouse.spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    orders_df = populate_order_history(warehouse, 900_000).read("orders")
    warehouse.publish(
        "orders", orders_df.withColumn("product_id", orders_df.order_id % 97)
    )

    def assert_data_skipping(expected_counts: dict[str, int]) -> None:
        for condition, count in expected_counts.items():
            with measured(spark) as metrics:
                assert warehouse.read("orders").filter(condition).count() == count
            assert metrics.rows_read < 110_000, condition

    cluster_facts(warehouse, Layout(tile_rows=tables.TILE_ROWS))
    assert_data_skipping({"product_id = 1": 9278, "store_id = 3": 9000})
    merge_feed(
        warehouse,
        make_order_feed(warehouse.spark, [order(2, 3, 1, APRIL), order(1, 3, 1, MAY)]),
    )
    assert_data_skipping({"product_id = 1": 9280})
    maintain_facts(warehouse, "tiled")
    assert_data_skipping({"product_id = 1": 9280, "store_id = 3": 9002})
    assert warehouse.read("orders").count() == 900_001
    with pytest.raises(ValueError, match="no other option"):
        cluster_facts(warehouse, Layout(order_buckets=2, tile_rows=100))


def test_optimizer_estimates_reflect_appended_skew_and_outliers(spark, warehouse):
    cluster_facts(populate_order_history(warehouse, 9000))
    analyze_tables(warehouse, [ORDERS], "skewed")
    lines = [order(-i, 7, value=1_000_000 if i == 1 else 20) for i in range(1, 4501)]
    with warehouse.commit() as commit:
        tables.append_rows(commit, ORDERS, make_dataframe(spark, ORDERS, lines))

    def estimate_row_count(condition: str) -> float:
        statement = f"EXPLAIN COST SELECT * FROM orders WHERE {condition}"
        plan = run_sql(warehouse, statement, "skewed").first().plan
        return float(re.search(r"rowCount=([^)]+)", plan.splitlines()[1])[1])

    assert estimate_row_count("store_id = 7") == pytest.approx(4590, rel=0.15)
    assert estimate_row_count("store_id = 50") < 300
    assert estimate_row_count("total_value > 1000") < 300


def test_append_updates_optimizer_statistics_incrementally(spark, warehouse):
    cluster_facts(populate_order_history(warehouse, 9000))
    analyze_tables(warehouse, [ORDERS, PRODUCTS], "analyzed")
    folders = warehouse.folders("orders")
    with measured(spark) as metrics, warehouse.commit() as commit:
        tables.append_rows(
            commit, ORDERS, make_dataframe(spark, ORDERS, [order(-5, 100, value=0.4)])
        )
    assert metrics.rows_read < 50 and warehouse.folders("orders")[:-1] == folders
    assert spark.table("analyzed.orders").columns == ORDERS.schema.fieldNames()

    def estimate_row_count(statement: str) -> float:
        plan = run_sql(warehouse, f"EXPLAIN COST {statement}", "analyzed").first().plan
        return float(re.search(r"rowCount=([^)]+)", plan.splitlines()[1])[1])

    def get_relation(table: str):
        plan = spark.table(f"analyzed.{table}")._jdf.queryExecution().optimizedPlan()
        return plan.collectLeaves().head()

    def get_column_stats(table: str, column_name: str):
        relation = get_relation(table)
        column_idx = warehouse.read(table).columns.index(column_name)
        return (
            relation.stats().attributeStats().apply(relation.output().apply(column_idx))
        )

    assert get_relation("orders").stats().rowCount().get() == 9001
    assert spark.table("analyzed.orders").count() == 9001
    store_stats = get_column_stats("orders", "store_id")
    assert (
        store_stats.distinctCount().get(),
        store_stats.min().get(),
        store_stats.max().get(),
    ) == (101, 0, 100)
    assert str(get_column_stats("orders", "total_value").min().get()) == "0.40"
    assert get_column_stats("products", "sku_code").distinctCount().get() == 2
    assert estimate_row_count("SELECT * FROM orders WHERE store_id = 7") == 90


def test_maintenance_compacts_only_changed_months_and_is_idempotent(
    spark, warehouse, stopped_at_commit
):
    def compact_changed_months() -> set[date | None]:
        changed_df = maintain_facts(warehouse, "kept").filter(
            "changed AND table_name = 'orders'"
        )
        return {row.month for row in changed_df.collect()}

    lines = [order(1), order(2), order(3, day=APRIL), order(4, day=MAY)]
    populate_warehouse(warehouse, stores=[store(1)], orders=lines)
    assert compact_changed_months() == {None, MARCH, APRIL, MAY}
    april_folders = get_month_folders(warehouse, "orders", APRIL)
    pre_merge_df = spark.table("kept.orders")
    merge_feed(warehouse, make_order_feed(spark, [order(5)]))
    merge_feed(
        warehouse, make_order_feed(spark, [order(4), order(6, day=JUNE)], first_id=1)
    )
    expected = collect_rows(warehouse.read("orders"))
    assert (
        len(get_month_folders(warehouse, "orders", MARCH)) == 3
        and pre_merge_df.count() == 6
    )

    with stopped_at_commit():
        maintain_facts(warehouse, "kept")
    assert_same_rows(collect_rows(spark.table("kept.orders")), expected)
    assert compact_changed_months() == {None, MARCH, JUNE}
    assert_same_rows(collect_rows(spark.table("kept.orders")), expected)
    assert len(warehouse.read("orders").inputFiles()) == 3
    assert get_month_folders(warehouse, "orders", APRIL) == april_folders
    folders = {name: warehouse.folders(name) for name in warehouse.table_names}
    assert compact_changed_months() == set()
    assert {name: warehouse.folders(name) for name in warehouse.table_names} == folders

    def list_parquet_files(*roots: str) -> list[Path]:
        return sorted(
            f
            for root in roots
            for f in Path(root.removeprefix("file:")).rglob("*.parquet")
        )

    unused = list(unused_folders(warehouse))
    assert unused and list_parquet_files(
        *unused, *sum(folders.values(), [])
    ) == list_parquet_files(warehouse.root)


def test_both_quarantine_operations_preserve_layout(spark, warehouse):
    lines = [
        order(1),
        order(2, quantity=0),
        order(3, day=APRIL),
        order(4, day=MAY, value=0),
    ]
    cluster_facts(
        populate_warehouse(warehouse, stores=[store(1)], orders=lines),
        Layout(2, by_product=True),
    )
    april_folders = get_month_folders(warehouse, "orders", APRIL)
    assert sorted(
        row.row_id for row in remove_broken_rows(warehouse, "sound").collect()
    ) == [2, 4]
    assert get_month_folders(warehouse, "orders", APRIL) == april_folders
    assert (
        quarantine_broken_rows(
            Star.from_warehouse(warehouse), warehouse, "sound"
        ).count()
        == 0
    )
    assert tables.get_layout(warehouse, ORDERS) == Layout(2, by_product=True)
    assert all(
        len(get_month_folders(warehouse, "orders", month)) == 1
        for month in (MARCH, APRIL)
    )
    assert sorted(collect_rows(spark.table("sound.orders").select("order_id"))) == [
        (1,),
        (3,),
    ]
