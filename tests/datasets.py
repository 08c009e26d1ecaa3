"""Builders for small test tables. All names and malformed text are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfspark import schema
from shelfspark.schema import Table
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import Warehouse

Rows = Sequence[dict]

CATEGORIES = list(schema.CATEGORY_CODES)
DEFAULT_DATE = date(2024, 3, 1)
POSTED_AT = datetime(2024, 3, 1, 12)


def money(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))


def make_product(product_id: int, price=10, **values) -> dict:
    return {
        "product_id": product_id,
        "category": "Snacks",
        "sub_category": "Crisps",
        "brand": "Acme",
        "sub_brand": "Crunch",
        "psku": "Crunch Salted",
        "psku_code": "FAM1",
        "sku": f"Crunch Salted {product_id}",
        "sku_code": f"SKU{product_id}",
        "unit_price": money(price),
        "created_timestamp": POSTED_AT,
        **values,
    }


def store(
    store_id: int, store_type="Large", cycle_days=5, multiplier=1, **values
) -> dict:
    return {
        "store_id": store_id,
        "store_type": store_type,
        "cycle_days": cycle_days,
        "avg_sales_multiplier": money(multiplier),
        "city": "Upton",
        "region": "North",
        "state": "Hills",
        **values,
    }


def order(
    order_id, store_id=1, product_id=1, day=DEFAULT_DATE, quantity=1, value=10, **values
) -> dict:
    return {
        "order_id": order_id,
        "store_id": store_id,
        "product_id": product_id,
        "order_date": day,
        "quantity": quantity,
        "total_value": None if value is None else money(value),
        "created_timestamp": POSTED_AT,
        **values,
    }


def make_transaction(transaction_id: int, order_line: dict, **values) -> dict:
    renamed_fields = {
        "date": order_line["order_date"],
        "value": order_line["total_value"],
    }
    return {"transaction_id": transaction_id, **order_line, **renamed_fields, **values}


def make_delivery(delivery_id: int, order_line: dict, received_at=POSTED_AT) -> dict:
    return {"delivery_id": delivery_id, **order_line, "received_at": received_at}


def make_template(template_id: int, sizes=(50,), prices=(10,), **values) -> dict:
    return {
        "template_id": template_id,
        "category": "Snacks",
        "sub_category": "Crisps",
        "brand": "Acme",
        "sub_brand": "Crunch",
        "family_name": "Salted",
        "unit": "G",
        "sizes": [None if size is None else Decimal(str(size)) for size in sizes],
        "base_prices": [None if price is None else money(price) for price in prices],
        "per_unit": False,
        "sigma": 0.0,
        **values,
    }


def make_filler_rule(category: str, target_families: int, rank=1, **values) -> dict:
    brand_lines = [
        {"brand": "Acme", "sub_brand": name, "sub_category": "Crisps"} for name in "ABC"
    ]
    return {
        "category": category,
        "category_rank": rank,
        "target_families": target_families,
        "sku_divisor": 2,
        "brand_lines": brand_lines,
        "sizes": [25, 50, 100, 200],
        "unit": "G",
        "min_packs": 2,
        "max_packs": 3,
        "min_rate": money(1),
        "max_rate": money(3),
        **values,
    }


def make_policy_document(mappings: Mapping, name="policy.json", **extra_fields) -> dict:
    content = json.dumps(
        {"brand_category_mappings": mappings, **extra_fields}, indent=2
    )
    return {"file_name": name, "content": content}


def make_csv_records(records_by_load: Mapping[int, Sequence[str | None]]) -> list[dict]:
    """Build numbered CSV records for each load, prepending a header record."""
    rows = [
        {"load_id": load_id, "record_no": record_no, "record": record}
        for load_id, records in records_by_load.items()
        for record_no, record in enumerate(["\ufeffheader", *records], start=1)
    ]
    return [
        {"record_id": record_id, **row} for record_id, row in enumerate(rows, start=1)
    ]


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_star_schema(spark: SparkSession, **rows: Rows) -> Star:
    dfs = {
        t.name: make_dataframe(spark, t, rows.get(t.name, []))
        for t in schema.STAR_TABLES
    }
    return Star.from_frames(**dfs)


def populate_warehouse(warehouse: Warehouse, **rows: Rows) -> Warehouse:
    """Create the four star schema tables and append the given rows, keyed by table name."""
    with warehouse.commit() as commit:
        for table in schema.STAR_TABLES:
            commit.create(table.name, table.schema)
            if table.name in rows:
                commit.append(
                    table.name, make_dataframe(warehouse.spark, table, rows[table.name])
                )
    return warehouse


def populate_order_history(warehouse: Warehouse, num_lines: int) -> Warehouse:
    """Load three months of orders, leaving the ledger empty.

    The orders have even IDs, span 100 stores and use one product ID per 20 lines.
    """
    populate_warehouse(
        warehouse,
        stores=[store(i) for i in range(100)],
        products=[make_product(1), make_product(2)],
    )
    orders = warehouse.spark.range(num_lines).selectExpr(
        "2 * id + 2 AS order_id",
        "id % 100 AS store_id",
        "id DIV 20 AS product_id",
        f"DATE '{DEFAULT_DATE}' + int(id * 90 DIV {num_lines}) AS order_date",
        "1 AS quantity",
        "CAST(10 AS decimal(12,2)) AS total_value",
        f"TIMESTAMP_NTZ '{POSTED_AT}' AS created_timestamp",
    )
    with warehouse.commit() as commit:
        commit.append("orders", orders)
    return warehouse


def make_order_feed(
    spark: SparkSession, order_lines: Rows, first_id: int = 0
) -> DataFrame:
    deliveries = [
        make_delivery(i, line) for i, line in enumerate(order_lines, first_id)
    ]
    return make_dataframe(spark, schema.ORDER_FEED, deliveries)


def get_month_folders(warehouse: Warehouse, table_name: str, month: date) -> list[str]:
    return [
        folder
        for folder in warehouse.folders(table_name)
        if folder.endswith(f"month={month}")
    ]


def write_tables(data_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in schema.INPUT_TABLES:
        arrow_table = make_arrow_table(table, tables.get(table, []))
        pq.write_table(arrow_table, data_dir / f"{table.input_name}.parquet")
    return str(data_dir)


def make_edge_case_tables() -> dict[Table, Rows]:
    """Build every input table with ties, nulls, skewed keys, zero totals and extreme values."""
    rng = random.Random(7)
    products = _make_edge_case_products(rng)
    stores = _make_edge_case_stores()
    orders = _make_edge_case_orders(rng, products, stores)
    product_csv, store_csv, transaction_csv = schema.CSV_SOURCES.values()
    return {
        schema.PRODUCTS: products,
        schema.STORES: stores,
        schema.ORDERS: orders,
        schema.TRANSACTIONS: _make_edge_case_ledger(rng, orders),
        schema.ORDER_FEED: _make_edge_case_feed(rng, orders),
        product_csv: _make_edge_case_product_records(),
        store_csv: _make_edge_case_store_records(),
        transaction_csv: _make_edge_case_transaction_records(orders[5]["order_id"]),
        schema.PACK_TEMPLATES: _make_edge_case_templates(),
        schema.FILLER_RULES: [
            make_filler_rule("Snacks", 12, rank=2),
            make_filler_rule("Health", 5, unit="PC", sizes=[6, 6, None], max_packs=9),
            make_filler_rule("Home Care", 5, sku_divisor=0),
            make_filler_rule("Pet Care", 3),
            make_filler_rule("Personal Care", 5, brand_lines=[]),
        ],
        schema.CODE_ABBREVIATIONS: [
            {"kind": "brand", "full_name": "Bolt", "abbreviation": "ACME"},
            {"kind": "sub_category", "full_name": "Acme", "abbreviation": "NEVER"},
            {"kind": "sub_category", "full_name": "Nut Mix", "abbreviation": "NUT"},
        ],
        schema.BRAND_POLICY: _make_edge_case_policy(),
    }


def _make_edge_case_products(rng: random.Random) -> list[dict]:
    brands = ["Acme", "acme", "Acme ", "Bolt", "Café", "Cafe\u0301", "CafÃ©", "Idle"]
    products = [
        make_product(
            i * 37 - 100,
            rng.choice([0, -5, 0.01, 8, 10.05, 250]),
            category=[*CATEGORIES, "Pet Care"][i % 14 % 7],
            sub_category=f"Shelf {i % 70}",
            brand=brands[i % 14 % 8],
            sub_brand=[None, "", "Crunch"][i % 14 % 3],
            psku=f"Family {i % 14}",
            psku_code=f"FAM{i % 14 % 12}",
            sku=rng.choice(
                ["Twin", ' a,"b"\\ ', "two\nlines", "cr\rlf\r\n", f"Pack {i}"]
            ),
            sku_code=f"SKU{i % 112}",
            weight_value=rng.choice([None, Decimal("18.500"), Decimal("0")]),
            weight_unit=rng.choice([None, "G", "ml", ""]) if i % 14 else None,
            created_timestamp=rng.choice([None, POSTED_AT]),
        )
        for i in range(120)
    ]
    net_zero_product = make_product(
        2**40, category="Nets To Zero", psku_code="ALONE", sku='"x,' * 3000
    )
    return [*products, net_zero_product, make_product(2**41, psku_code="UNSOLD")]


def _make_edge_case_stores() -> list[dict]:
    return [
        store(1, "Hypermarket", 7, 2),
        store(2, "Hypermarket", 7, 2, city=None),
        store(3, "Supermarket", 6, 1.5, state=None, region=None),
        store(4, "Mobile", 0, 0.4, state="Coast"),
        store(-65, "mobile", -3, 0, city=None, state=None),
        store(2**35, "Small", 2**31 - 1, 99.99),
        store(7, "Supermarket", 6, 1.25),
        store(8, "Supermarket", 6, 1.25),
        store(9, "Supermarket", 5, 1),
        store(10, "Medium", 5, -1),
    ]


def _make_edge_case_orders(
    rng: random.Random, products: Rows, stores: Rows
) -> list[dict]:
    dates = [
        date(2023, 6, 1) + timedelta(days=d)
        for d in (0, 6, 7, 14, 28, 29, 61, 370, 760, 944)
    ]
    dates += [DEFAULT_DATE + timedelta(days=d) for d in range(0, 280, 7)] + [
        date(1969, 12, 31)
    ]
    store_ids = [1, 1, 1, 404] + [row["store_id"] for row in stores[:6]]
    product_ids = (
        [-100] * 50 + [-63] * 10 + [404] * 5 + [r["product_id"] for r in products[:110]]
    )
    values = [
        0,
        -20,
        0.01,
        5.35,
        8.49,
        8.5,
        49.99,
        50,
        100,
        1999.99,
        2000,
        9999999999.99,
    ]
    timestamps = [
        None,
        POSTED_AT,
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
    ]
    random_orders = [
        order(
            i * 11 - 30,
            *map(rng.choice, (store_ids, product_ids, dates)),
            rng.choice([0, -2, 1, 1, 2, 3, 2**31 - 1]),
            rng.choice(values),
            created_timestamp=rng.choice(timestamps),
        )
        for i in range(600)
    ]
    tied_orders = [
        order(7000 + store_id, store_id, -100, value=64) for store_id in (7, 8, 9)
    ]
    offsetting_orders = [
        order(7100, 1, 2**40, value=12.5),
        order(7101, 1, 2**40, value=-12.5),
    ]
    duplicate_orders = [{**random_orders[0], "order_id": 2**45 + i} for i in range(3)]
    return random_orders + tied_orders + offsetting_orders + duplicate_orders


def _make_edge_case_ledger(rng: random.Random, orders: Rows) -> list[dict]:
    posted_lines = [
        line for line in orders[:450] for _ in range(rng.choice([0, 1, 2, 2, 2, 3]))
    ]
    posted_lines += [orders[3]] * 150 + [order(1)] * 2 + [order(2)]
    overrides = [{}] * 20 + [
        {"quantity": 9},
        {"value": money(1)},
        {"date": DEFAULT_DATE},
        {"store_id": 0},
    ]
    return [
        make_transaction(3 * i, line, **rng.choice(overrides))
        for i, line in enumerate(posted_lines)
    ]


def _make_edge_case_feed(rng: random.Random, orders: Rows) -> list[dict]:
    new_lines = [
        order(10**10 + offset, 1, -100) for offset in (0, 0, 0, 0, 1, 2, 3, 4, 5, 6)
    ]
    overrides = [{}] * 6 + [{"product_id": 404}, {"product_id": -63}]
    overrides += [{"order_date": date(2025, 1, 1)}]
    overrides += [{name: None} for name in schema.ORDERS.required]
    timestamps = [
        None,
        POSTED_AT,
        datetime(2026, 1, 1),
        datetime(2025, 12, 31, 23, 59, 59),
    ]
    feed = [
        make_delivery(
            i * 3,
            {**rng.choice([*orders[:60], *new_lines * 6]), **rng.choice(overrides)},
            rng.choice(timestamps),
        )
        for i in range(300)
    ]
    feed += feed[:30] + feed[:1] * 100
    rng.shuffle(feed)
    return feed


def _make_edge_case_product_records() -> list[dict]:
    def make_record(
        product_id, sku_code, sku="Pack", category="Snacks", price="1.005", sub_brand=""
    ) -> str:
        return f"{product_id},{category},Crisps,Acme,{sub_brand},Fam,F,{sku},{sku_code},1.0005,G,,{price}"

    valid = [
        make_record(9001, "N1", '"a,""b""\nc\\"', sub_brand='""'),
        make_record('"9002"', "N2", " padded ", price='"0.005"'),
        make_record("0009003", "N3", '"' + 'x""' * 20_000 + '"', price="99999999.994"),
    ]
    invalid = [
        None,
        "",
        make_record(9004, "N4") + ",",
        make_record(9005, "N5", 'stray"quote'),
        make_record(9006, "N6", '"open'),
        make_record(9007, "N7", '"a"b'),
        make_record(" 9008", "N8"),
        make_record("+9009", "N9"),
        make_record(2**63, "N10"),
        make_record(9011, "N11", price="99999999.995"),
        make_record(9012, "N12", price="1e3"),
        make_record(9013, "N13", price='""'),
        make_record(9014, "N14", price="5."),
        make_record(9015, "N15", price="5\n"),
        make_record(9016, ""),
        make_record(9017, "N17", price="0.004"),
        make_record(9018, "N18", category="snacks"),
        make_record(9018, "N19"),
        make_record(9020, "N1"),
        make_record(-100, "REVISED"),
        make_record(-63, "SKU50"),
    ]
    loads = {
        1: valid,
        2: [],
        3: [make_record(9004, "N4")],
        4: [make_record(9030, "N30"), "short"],
    }
    return make_csv_records(
        {**loads, **{10 + i: [record] for i, record in enumerate(invalid)}}
    )


def _make_edge_case_store_records() -> list[dict]:
    def make_record(
        store_id, cycle="5", multiplier="2.504", opened="2012-02-29"
    ) -> str:
        return f'{store_id},Small,{cycle},{multiplier},"Upton, Old Town",,"",-1,Urban,{opened}'

    invalid = [
        make_record(1),
        make_record(102, cycle="4"),
        make_record(103, cycle="5.0"),
        make_record(104, cycle=str(2**31)),
        make_record(105, multiplier="2.505"),
        make_record(106, multiplier="100"),
        make_record(107, opened="2013-02-29"),
        make_record(108, opened="2013-2-1"),
        make_record(109, opened="0000-01-01"),
        make_record("١١٠"),
    ]
    loads = {
        1: [make_record(100), make_record(101, opened="")],
        4: [make_record(120)],
        5: [make_record(121)],
    }
    return make_csv_records(
        {**loads, **{10 + i: [record] for i, record in enumerate(invalid)}}
    )


def _make_edge_case_transaction_records(known_order_id: int) -> list[dict]:
    def make_record(
        transaction_id, order_id=known_order_id, day="2025-12-31", quantity=1
    ) -> str:
        return f"{transaction_id},{order_id},404,404,{day},{quantity},9.995,-1.005"

    invalid = [
        make_record(3),
        make_record(9101, 1),
        make_record(9102, ""),
        make_record(9103, day="2026-01-01"),
    ]
    invalid += [make_record(9104, quantity=0), make_record(9104)]
    loads = {1: [make_record(9000 + i) for i in range(40)], 3: [make_record(9100, 1)]}
    return make_csv_records(
        {**loads, **{10 + i: [record] for i, record in enumerate(invalid)}}
    )


def _make_edge_case_templates() -> list[dict]:
    return [
        make_template(
            9,
            (12.75, 12.1, 450, 0, 0.5),
            range(1, 6),
            labels=["g", None],
            flavour="épicé",
        ),
        make_template(-3, (), ()),
        make_template(4, (6, 1200, 0), (9, 8), unit="PC", brand="Bolt", flavour=""),
        make_template(
            5, (None, 10, 20), (1, None, 0.35, 7), per_unit=True, sub_category="Nut Mix"
        ),
        make_template(
            6, brand="Öl & Co", category="Garden", sub_category="a b c d e f"
        ),
        make_template(7, brand="Z", category="Pet Care"),
        make_template(2**40, category="Health"),
    ]


def _make_edge_case_policy() -> list[dict]:
    details = {
        "Acme": {"sub_brands": ["Crunch", "Crunch", "Snap"], "focus": 'Says "crisp"'},
        "Bolt": {"sub_brands": ["Crunch"]},
        "Idle": {"sub_brands": [], "focus": "Withdrawn"},
        "Bare": {},
    }
    mappings = {
        "Acme": ["Snacks", "Snacks", None],
        "Café": CATEGORIES,
        "Idle": [],
        "Bolt": [],
    }
    valid_json = make_policy_document({"acme": CATEGORIES})["content"]
    return [
        make_policy_document(mappings, brand_details=details),
        make_policy_document({"Bolt": ["Snacks"], "Null": None}, "more.json"),
        {"file_name": "cut.json", "content": valid_json[:-1]},
        {"file_name": "trailing.json", "content": valid_json + " and more"},
        {"file_name": "quotes.json", "content": valid_json.replace('"', "'")},
        {"file_name": "other.json", "content": '{"other": 1}'},
        {"file_name": "blank.json", "content": ""},
    ]
