from __future__ import annotations

from datetime import date
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from shelfspark.plans.maintenance import queries
from shelfspark.plans.maintenance.history import cap_by_whole_days
from shelfspark.plans.maintenance.layout import cluster_facts
from shelfspark.plans.maintenance.mart import (
    MONTHLY_MART,
    apply_increment,
    refresh_mart,
)
from shelfspark.plans.maintenance.quarantine import quarantine_broken_rows
from shelfspark.plans.reports.periods import monthly_revenue
from shelfspark.schema import ORDERS, PRODUCTS, TRANSACTIONS
from shelfspark.sources.sql_catalog import register_table
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import create_working_copy
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    get_query_plan,
    collect_rows,
)
from tests.datasets import (
    get_month_folders,
    make_dataframe,
    order,
    make_product,
    make_star_schema,
    store,
    make_transaction,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def test_clustered_tables_preserve_rows_and_prune_month_partitions(spark, awkward_data):
    warehouse = create_working_copy(spark, awkward_data, ORDERS, TRANSACTIONS)
    rows_before = {
        name: collect_rows(warehouse.read(name)) for name in warehouse.table_names
    }
    for _ in range(2):
        cluster_facts(warehouse)
    for name, rows in rows_before.items():
        assert_same_rows(collect_rows(warehouse.read(name)), rows)

    report_df = monthly_revenue(
        Star.from_warehouse(warehouse, (date(2024, 3, 2), APRIL))
    )
    assert "PartitionFilters: [isnotnull(month" in get_query_plan(report_df)
    orders_in_range = [row for row in rows_before["orders"] if MARCH < row[3] <= APRIL]
    assert (
        sum(row.order_count for row in report_df.collect()) == len(orders_in_range) > 0
    )
    orders_df = warehouse.read("orders")
    for file in orders_df.inputFiles():
        rows = pq.ParquetFile(unquote(urlparse(file).path)).read().to_pylist()
        sort_keys = [(row["store_id"], row["order_date"]) for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_quarantine_cascades_to_child_rows_and_leaves_valid_tables(spark, warehouse):
    lines = [
        order(1),
        order(2, 2),
        order(3, 404),
        order(4, 404, value=0),
        order(5, product_id=1),
    ]
    source = make_star_schema(
        spark,
        products=[
            make_product(1, 0, sku_code="A"),
            make_product(2, sku_code="A"),
            make_product(3, sku_code="A"),
        ],
        stores=[store(1), store(2, cycle_days=4)],
        orders=lines,
        transactions=[make_transaction(i, order(i)) for i in (1, 2, 3, 404)],
    )
    assert sorted(collect_rows(quarantine_broken_rows(source, warehouse, "sound"))) == [
        *(("orders", 2, "parent"), ("orders", 3, "orphan"), ("orders", 4, "range")),
        *(
            ("products", 1, "range"),
            ("products", 3, "duplicate"),
            ("stores", 2, "range"),
        ),
        *(("transactions", 2, "parent"), ("transactions", 3, "parent")),
        ("transactions", 404, "orphan"),
    ]
    assert spark.table("sound.orders").count() == 2
    assert (
        quarantine_broken_rows(
            Star.from_warehouse(warehouse), warehouse, "sound"
        ).count()
        == 0
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_statistics_are_within_tolerance_and_persisted(spark, request, data):
    data_dir = request.getfixturevalue(data)
    statistics = queries.table_statistics(spark, data_dir).collect()
    conn = connect_duckdb(data_dir)
    table_sizes = {row.table_name: row.table_bytes for row in statistics}
    assert spark.table("retail.table_statistics").count() == len(statistics) == 40
    for (
        table,
        column_name,
        row_count,
        null_count,
        distinct_count,
        size,
        rank,
    ) in statistics:
        count_exprs = (
            f"count(*), count(*) - count({column_name}), count(DISTINCT {column_name})"
        )
        *exact_counts, exact_distinct = conn.execute(
            f"SELECT {count_exprs} FROM {table}"
        ).fetchone()
        assert [
            row_count,
            null_count,
        ] == exact_counts and distinct_count == pytest.approx(exact_distinct, rel=0.08)
        assert size > 0 and rank == 1 + sum(
            other_size > size for other_size in table_sizes.values()
        )


def test_increment_is_idempotent_and_rewrites_only_affected_months(
    spark, warehouse, stopped_at_commit
):
    products_df = make_dataframe(spark, PRODUCTS, [make_product(1)])
    late_orders_df = make_dataframe(spark, ORDERS, [order(3, day=date(2024, 3, 31))])
    apply_increment(
        warehouse,
        make_dataframe(spark, ORDERS, [order(1), order(2, day=APRIL)]),
        products_df,
    )
    april_folders = get_month_folders(warehouse, MONTHLY_MART, APRIL)
    with stopped_at_commit():
        apply_increment(warehouse, late_orders_df, products_df)
    for _ in range(2):
        apply_increment(warehouse, late_orders_df, products_df)
    monthly_df = warehouse.read(MONTHLY_MART).select("month", "orders", "revenue")
    assert sorted(collect_rows(monthly_df)) == [(MARCH, 2, 20), (APRIL, 1, 10)]
    assert get_month_folders(warehouse, MONTHLY_MART, APRIL) == april_folders


def test_refresh_adds_late_arriving_orders_to_processed_year(spark, warehouse):
    products_df = make_dataframe(spark, PRODUCTS, [make_product(1)])
    null_timestamp = {"created_timestamp": None}
    lines = [
        order(1),
        order(-2, **null_timestamp),
        order(3),
        order(4, **null_timestamp),
    ]
    for input_count, expected_count in [(2, 2), (4, 4), (2, 4), (4, 4)]:
        summary_df = refresh_mart(
            warehouse, make_dataframe(spark, ORDERS, lines[:input_count]), products_df
        )
        assert collect_rows(summary_df.select("orders")) == [(expected_count,)]
    register_table(warehouse, MONTHLY_MART, "marts")
    catalog_df = spark.table(f"marts.{MONTHLY_MART}").filter("month = '2024-03-01'")
    assert collect_rows(catalog_df) == collect_rows(summary_df)
    assert "PartitionFilters: [isnotnull(month" in get_query_plan(catalog_df)


@pytest.mark.parametrize("limit, kept", [(0, 4), (1, 3), (3, 3), (4, 4), (99, 4)])
def test_row_limit_keeps_entire_boundary_day(spark, limit, kept):
    orders_df = make_dataframe(
        spark, ORDERS, [order(1, day=APRIL), order(2), order(3), order(4)]
    )
    assert cap_by_whole_days(orders_df, limit).count() == kept
