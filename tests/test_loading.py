"""Test warehouse state after loads, including interrupted runs and reruns."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from shelfspark.operators.constraints import ConstraintViolation
from shelfspark.plans.loading import csv_loads
from shelfspark.plans.loading.catalog_upsert import PRODUCT_QUARANTINE, upsert_products
from shelfspark.plans.loading.order_feed import (
    FEED_QUARANTINE,
    merge_feed,
    validate_and_append_feed,
)
from shelfspark.plans.loading.refresh import LEDGER_QUARANTINE, refresh_warehouse
from shelfspark.plans.maintenance.layout import cluster_facts
from shelfspark.plans.maintenance.mart import MONTHLY_MART
from shelfspark.schema import CSV_SOURCES, ORDER_FEED, PRODUCTS, STORES, TRANSACTIONS
from shelfspark.sources.warehouse import Warehouse
from tests.comparison import measured, collect_rows
from tests.datasets import (
    POSTED_AT,
    make_csv_records,
    make_delivery,
    populate_warehouse,
    get_month_folders,
    make_dataframe,
    order,
    make_product,
    store,
    make_transaction,
)


def make_product_record(product_id: int, code: str | None = None, price="10") -> str:
    name_fields = (
        f"Snacks,Crisps,Acme,Crunch,Crunch Salted,FAM1,Crunch Salted {product_id}"
    )
    return f"{product_id},{name_fields},{code or f'SKU{product_id}'},,,,{price}"


def make_store_record(store_id: int, cycle=5) -> str:
    return f"{store_id},Small,{cycle},0.6,,,,,,"


def records(spark, table, files):
    return make_dataframe(spark, CSV_SOURCES[table], make_csv_records(files))


def column(warehouse: Warehouse, table: str, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(
            Warehouse(warehouse.spark, warehouse.root).read(table).select(*columns)
        )
    )


def test_fields_are_unquoted_and_rounded_but_never_trimmed(spark):
    csv_record = '"7",Small,5,2.504," a,""b""\n\\","",,-0012, ,2012-02-29'
    parsed_df = csv_loads.parse_records(
        records(spark, STORES, {1: [csv_record]}), STORES
    ).rows
    assert collect_rows(parsed_df.select(*STORES.supplied_columns, "fault")) == [
        (
            7,
            "Small",
            5,
            Decimal("2.5"),
            ' a,"b"\n\\',
            "",
            None,
            -12,
            " ",
            date(2012, 2, 29),
            None,
        )
    ]


def test_load_is_atomic_and_idempotent(spark, warehouse, stopped_at_commit):
    sources = {
        PRODUCTS: records(
            spark,
            PRODUCTS,
            {1: [make_product_record(1)], 2: [make_product_record(2)], 3: []},
        ),
        STORES: records(
            spark,
            STORES,
            {1: [make_store_record(1)], 2: [make_store_record(2, cycle=4)]},
        ),
    }
    populate_warehouse(warehouse)
    with stopped_at_commit():
        csv_loads.load_records(warehouse, sources)
    assert column(warehouse, "products", "product_id") == []

    first_run = csv_loads.load_records(warehouse, sources)
    assert sorted(collect_rows(first_run.loads)) == [
        (1, 2, 0, True, 1, 1, 0),
        (2, 2, 1, False, 0, 0, 0),
        (3, 0, 0, True, 0, 0, 0),
    ]
    rerun = csv_loads.load_records(warehouse, sources)
    assert sorted(collect_rows(rerun.loads)) == sorted(collect_rows(first_run.loads))
    assert first_run.failed_loads == rerun.failed_loads == 1
    assert warehouse.read(csv_loads.LOAD_JOURNAL).count() == 5
    assert column(warehouse, "stores", "store_id") == [(1,)]
    ((created, updated),) = column(
        warehouse, "products", "created_timestamp", "updated_timestamp"
    )
    assert created is not None and updated is None


# Synthetic records that violate a constraint or that a permissive CSV parser would repair.
INVALID_STORE_RECORDS = [
    *(
        make_store_record(2, cycle=4),
        make_store_record(1),
        make_store_record(9),
        "2,x",
        "",
    ),
    *('2,Small,5,"0,1",,,,,,', "+2,Small,5,0.6,,,,,,", '2,Small,5,0.6,"open,,,,,'),
    *(
        make_store_record(2) + "2020",
        make_store_record(2) + "2020-01-05 junk",
        '2,Small,5,0.6,a"b"c,,,,,',
    ),
]


@pytest.mark.parametrize("bad", INVALID_STORE_RECORDS)
def test_csv_files_load_atomically(warehouse, tmp_path, bad):
    paths = {PRODUCTS: tmp_path / "products.csv", STORES: tmp_path / "stores.csv"}
    paths[PRODUCTS].write_text(f"header\n{make_product_record(1, price='1.005')}\n")
    paths[STORES].write_text(f"header\r\n{make_store_record(1)}\r\n{bad}\r\n")
    files = {table: str(path) for table, path in paths.items()}
    with pytest.raises(ConstraintViolation):
        csv_loads.load_files(populate_warehouse(warehouse, stores=[store(9)]), files)
    assert column(warehouse, "products", "product_id") == []

    paths[STORES].write_text(f"header\r\n{make_store_record(1)}\r\n")
    csv_loads.load_files(warehouse, files)
    assert column(warehouse, "products", "unit_price") == [(Decimal("1.01"),)]
    assert column(warehouse, "stores", "store_id") == [(1,), (9,)]


def test_upsert_timestamps_only_changed_rows_and_quarantines_invalid_records(
    spark, warehouse
):
    populate_warehouse(
        warehouse, products=[make_product(1), make_product(2), make_product(3)]
    )
    updates = [
        make_product_record(1),
        make_product_record(2, price="5"),
        make_product_record(2, price="7"),
    ]
    invalid_records = [
        make_product_record(2, price="0"),
        make_product_record(5, code="SKU3"),
    ]
    source_df = records(
        spark, PRODUCTS, {1: [*updates, *invalid_records, make_product_record(4)]}
    )

    merged_df = upsert_products(warehouse, source_df).select(
        "product_id", "unit_price", "action"
    )
    assert sorted(collect_rows(merged_df)) == [
        (1, 10, "unchanged"),
        (2, 7, "updated"),
        (3, 10, "unchanged"),
        (4, 10, "inserted"),
    ]
    timestamps = column(
        warehouse, "products", "product_id", "created_timestamp", "updated_timestamp"
    )
    assert [created > POSTED_AT for _, created, _ in timestamps] == [
        False,
        False,
        False,
        True,
    ]
    assert [updated is not None for _, _, updated in timestamps] == [
        False,
        True,
        False,
        False,
    ]

    assert {row.action for row in upsert_products(warehouse, source_df).collect()} == {
        "unchanged"
    }
    quarantined = column(warehouse, PRODUCT_QUARANTINE, "record", "reason")
    assert quarantined == list(zip(invalid_records, ["range", "duplicate"]))


def test_upsert_shuffles_only_referenced_products(spark, warehouse):
    populate_warehouse(
        warehouse, products=[make_product(product_id) for product_id in range(1, 5001)]
    )
    updates = [
        make_product_record(2, price="7"),
        make_product_record(9000, code="SKU3"),
    ]
    with measured(spark) as metrics:
        merged_df = upsert_products(warehouse, records(spark, PRODUCTS, {1: updates}))
    assert metrics.rows_shuffled < 500
    assert collect_rows(
        merged_df.filter("action != 'unchanged'").select("product_id")
    ) == [(2,)]
    quarantined = column(warehouse, PRODUCT_QUARANTINE, "record", "reason")
    assert quarantined == [(updates[1], "duplicate")]


def test_feed_append_is_idempotent_and_strict_failure_writes_nothing(spark, warehouse):
    populate_warehouse(warehouse, stores=[store(1)], orders=[order(1)])
    lines = [order(1), order(2, 404, quantity=0), order(2), order(2, quantity=5)]
    feed_df = make_dataframe(
        spark, ORDER_FEED, [make_delivery(i, line) for i, line in enumerate(lines)] * 2
    )
    with pytest.raises(ConstraintViolation, match="3 deliveries"):
        validate_and_append_feed(warehouse, feed_df, strict=True)
    assert FEED_QUARANTINE not in warehouse.table_names
    assert column(warehouse, "orders", "order_id") == [(1,)]

    for _ in range(2):
        assert collect_rows(
            validate_and_append_feed(warehouse, feed_df).filter("accepted")
        ) == [(2, 2, 2, "", True)]
        assert column(warehouse, FEED_QUARANTINE, "delivery_id", "violations") == [
            (0, "duplicate"),
            (1, "quantity,store"),
            (3, "duplicate"),
        ]
    assert column(warehouse, "orders", "order_id", "quantity") == [(1, 1), (2, 1)]
    assert warehouse.read("orders").filter("created_timestamp IS NULL").count() == 0


def test_merge_rewrites_only_month_partitions_with_updates(
    spark, warehouse, stopped_at_commit
):
    existing_orders = [
        order(order_id, day=date(2024, 1 + order_id // 3, 1)) for order_id in range(9)
    ]
    cluster_facts(
        populate_warehouse(warehouse, stores=[store(1)], orders=existing_orders)
    )
    files_before = set(warehouse.read("orders").inputFiles())
    new_date = date(2025, 1, 1)
    lines = [order(0, day=new_date), order(0, value=0), order(8), order(20)]
    feed_df = make_dataframe(
        spark, ORDER_FEED, [make_delivery(i, line) for i, line in enumerate(lines)]
    )

    with stopped_at_commit():
        merge_feed(warehouse, feed_df)
    changed_df = merge_feed(warehouse, feed_df).filter("action <> 'unchanged'")
    assert dict(collect_rows(changed_df.select("order_id", "action"))) == {
        0: "updated",
        20: "inserted",
    }
    assert len(files_before & set(warehouse.read("orders").inputFiles())) == 2
    merged = column(warehouse, "orders", "order_id", "order_date", "created_timestamp")
    assert (
        len(merged) == 10
        and merged[0] == (0, new_date, POSTED_AT)
        and merged[-1][2] > POSTED_AT
    )

    merge_feed(warehouse, feed_df)
    assert (
        column(warehouse, "orders", "order_id", "order_date", "created_timestamp")
        == merged
    )
    assert column(warehouse, FEED_QUARANTINE, "violations") == [("value",)]
    merge_feed(
        warehouse,
        make_dataframe(spark, ORDER_FEED, [make_delivery(9, order(8, quantity=2))]),
    )
    assert (
        sum(quantity for (quantity,) in column(warehouse, "orders", "quantity")) == 11
    )


def test_refresh_reconciles_orders_ledger_and_summary(
    spark, warehouse, stopped_at_commit
):
    march, april, may = (date(2024, month, 1) for month in (3, 4, 5))
    order_to_update = order(1)
    unchanged_order = order(2, day=april)
    ledger = [
        make_transaction(i, line)
        for i, line in enumerate([order_to_update, *[unchanged_order] * 3, order(404)])
    ]
    populate_warehouse(
        warehouse,
        products=[make_product(1)],
        stores=[store(1)],
        orders=[order_to_update, unchanged_order],
    )
    warehouse.publish("transactions", make_dataframe(spark, TRANSACTIONS, ledger))
    cluster_facts(warehouse)
    lines = [order(1, day=may, value=7), order(3, day=may), order(4, quantity=0)]
    feed_df = make_dataframe(
        spark, ORDER_FEED, [make_delivery(i, line) for i, line in enumerate(lines)]
    )

    with stopped_at_commit(2):
        refresh_warehouse(warehouse, feed_df, "refreshed")
    april_folders = [
        get_month_folders(warehouse, name, april) for name in ("orders", MONTHLY_MART)
    ]
    assert sorted(collect_rows(refresh_warehouse(warehouse, feed_df, "refreshed"))) == [
        ("orders", april, "unchanged", 1, 10),
        ("orders", may, "inserted", 1, 10),
        ("orders", may, "updated", 1, 7),
        ("summary", march, "deleted", 1, 10),
        ("summary", april, "unchanged", 1, 10),
        ("summary", may, "inserted", 1, 17),
        ("transactions", march, "deleted", 1, 10),
        ("transactions", april, "deleted", 1, 10),
        ("transactions", april, "unchanged", 2, 20),
        ("transactions", may, "inserted", 3, 27),
        ("transactions", may, "updated", 1, 7),
    ]
    assert [
        get_month_folders(warehouse, name, april) for name in ("orders", MONTHLY_MART)
    ] == april_folders
    rerun_df = refresh_warehouse(warehouse, feed_df, "refreshed")
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}
    assert column(warehouse, LEDGER_QUARANTINE, "transaction_id") == [(3,), (4,)]
    assert column(warehouse, FEED_QUARANTINE, "order_id") == [(4,)]
    ids = collect_rows(
        spark.table("refreshed.transactions").select("transaction_id", "order_id")
    )
    assert sorted(ids) == [(0, 1), (1, 2), (2, 2), (5, 1), (6, 3), (7, 3)]
