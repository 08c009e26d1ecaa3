"""Schemas and load-time constraints for the warehouse tables, and schemas for the raw inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FIRST_ORDER_DAY = date(2023, 6, 1)
LAST_ORDER_DAY = date(2025, 12, 31)

# Maps each product category to its two-letter abbreviation in product codes.
CATEGORY_CODES = {
    "Food & Beverages": "FB",
    "Personal Care": "PC",
    "Home Care": "HC",
    "Snacks": "SN",
    "Baby & Childcare": "BC",
    "Health": "HE",
}


class StoreFormat(NamedTuple):
    store_type: str
    percent_of_network: int
    cycle_days: int
    base_multiplier: float


# Store formats, ordered from largest to smallest.
STORE_FORMATS = (
    StoreFormat("Hypermarket", 10, 7, 2.0),
    StoreFormat("Supermarket", 15, 6, 1.5),
    StoreFormat("Large", 22, 5, 1.0),
    StoreFormat("Medium", 28, 5, 0.8),
    StoreFormat("Small", 18, 5, 0.6),
    StoreFormat("Mobile", 7, 7, 0.4),
)


class ForeignKey(NamedTuple):
    """A constraint that each value of ``column`` exists in the same column of ``parent``."""

    rule: str
    column: str
    parent: Table


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    Each entry in ``keys`` is a separate unique key. ``checks`` maps rule names to SQL conditions;
    as with a SQL CHECK constraint, a condition that evaluates to null passes. Fact tables also
    specify their date and monetary amount columns.
    """

    name: str
    schema: StructType
    input_prefix: str = ""
    required: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_key: ForeignKey | None = None
    day_column: str | None = None
    amount_column: str | None = None
    comment: str = ""
    column_comments: Mapping[str, str] = field(default_factory=dict)

    @property
    def input_name(self) -> str:
        """The table's name in an input directory."""
        return self.input_prefix + self.name

    @property
    def supplied_schema(self) -> StructType:
        """The schema that source data provides: all columns except the audit timestamps."""
        return StructType([f for f in self.schema if f.name not in AUDIT_COLUMNS])

    @property
    def supplied_columns(self) -> list[str]:
        return self.supplied_schema.fieldNames()


AUDIT_COLUMNS = ("created_timestamp", "updated_timestamp")

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
LINE_VALUE = DecimalType(12, 2)
PACK_SIZE = DecimalType(12, 3)
MULTIPLIER = DecimalType(4, 2)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _one_of(column: str, values: Iterable[object]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


def _in_order_window(column: str) -> str:
    return f"{column} BETWEEN DATE '{FIRST_ORDER_DAY}' AND DATE '{LAST_ORDER_DAY}'"


PRODUCTS = Table(
    "products",
    _build_schema(
        product_id=_ID,
        category=_TEXT,
        sub_category=_TEXT,
        brand=_TEXT,
        sub_brand=_TEXT,
        psku=_TEXT,
        psku_code=_TEXT,
        sku=_TEXT,
        sku_code=_TEXT,
        weight_value=PACK_SIZE,
        weight_unit=_TEXT,
        count_value=PACK_SIZE,
        unit_price=PRICE,
        created_timestamp=_TIMESTAMP,
        updated_timestamp=_TIMESTAMP,
    ),
    input_prefix="retail_",
    required=(
        "product_id",
        "category",
        "sub_category",
        "brand",
        "psku",
        "psku_code",
        "sku",
        "sku_code",
        "unit_price",
    ),
    keys=("product_id", "sku_code"),
    checks={"category": _one_of("category", CATEGORY_CODES), "price": "unit_price > 0"},
    comment="The catalog: one row per sellable pack",
    column_comments={
        "psku": "Name of the family that the pack belongs to",
        "psku_code": "Family code, made of brand, category, sub-category and a counter",
        "sku": "Name of the pack",
        "sku_code": "Unique pack code, made of family code, size, flavour and a counter",
        "unit_price": "List price in rupees",
    },
)

STORES = Table(
    "stores",
    _build_schema(
        store_id=_ID,
        store_type=_TEXT,
        cycle_days=_INT,
        avg_sales_multiplier=MULTIPLIER,
        city=_TEXT,
        region=_TEXT,
        state=_TEXT,
        pin_code=_INT,
        area_type=_TEXT,
        established_date=_DATE,
    ),
    input_prefix="retail_",
    required=("store_id", "store_type", "cycle_days", "avg_sales_multiplier"),
    keys=("store_id",),
    checks={
        "store_type": _one_of("store_type", (f.store_type for f in STORE_FORMATS)),
        "cycle": _one_of("cycle_days", (5, 6, 7)),
        "multiplier": "avg_sales_multiplier > 0 AND avg_sales_multiplier <= 2.5",
    },
    comment="The store network: one row per outlet",
    column_comments={
        "store_type": "Format of the outlet",
        "cycle_days": "Days from one order to the next",
        "avg_sales_multiplier": "Scales both the quantities and the prices of its orders",
    },
)

ORDERS = Table(
    "orders",
    _build_schema(
        order_id=_ID,
        store_id=_ID,
        product_id=_ID,
        order_date=_DATE,
        quantity=_INT,
        total_value=LINE_VALUE,
        created_timestamp=_TIMESTAMP,
    ),
    input_prefix="retail_",
    required=(
        "order_id",
        "store_id",
        "product_id",
        "order_date",
        "quantity",
        "total_value",
    ),
    keys=("order_id",),
    checks={
        "date": _in_order_window("order_date"),
        "quantity": "quantity >= 1",
        "value": "total_value > 0",
    },
    foreign_key=ForeignKey("store", "store_id", STORES),
    day_column="order_date",
    amount_column="total_value",
    comment="What the stores ordered: one row per order line",
    column_comments={
        "quantity": "Packs ordered",
        "total_value": "Value of the whole line in rupees",
        "created_timestamp": "When the line was posted",
    },
)

TRANSACTIONS = Table(
    "transactions",
    _build_schema(
        transaction_id=_ID,
        order_id=_ID,
        store_id=_ID,
        product_id=_ID,
        date=_DATE,
        quantity=_INT,
        value=LINE_VALUE,
        unit_price=PRICE,
    ),
    input_prefix="retail_",
    required=(
        "transaction_id",
        "order_id",
        "store_id",
        "product_id",
        "date",
        "quantity",
        "value",
    ),
    keys=("transaction_id",),
    checks={
        "date": _in_order_window("date"),
        "quantity": "quantity >= 1",
        "value": "value > 0",
    },
    foreign_key=ForeignKey("order", "order_id", ORDERS),
    day_column="date",
    amount_column="value",
    comment="The ledger: two full copies of every order line",
    column_comments={
        "value": "Full value of the order line in rupees, so the ledger sums to twice the revenue",
        "unit_price": "Value over quantity",
    },
)

LEDGER_COPIES = 2
STAR_TABLES = (PRODUCTS, STORES, ORDERS, TRANSACTIONS)

SUMMARY = Table(
    "monthly_mart",
    _build_schema(
        month=_DATE,
        store_id=_ID,
        category=_TEXT,
        orders=LongType(),
        units=LongType(),
        revenue=DecimalType(22, 2),
    ),
    day_column="month",
    amount_column="revenue",
)

ORDER_FEED = Table(
    "order_feed",
    _build_schema(
        delivery_id=_ID,
        **{f.name: f.dataType for f in ORDERS.supplied_schema},
        received_at=_TIMESTAMP,
    ),
    comment="Order lines as they arrive, unscreened; an order may come again, corrected",
    column_comments={
        "delivery_id": "Rises with sending; rows that share one are exact copies"
    },
)

# One row per raw record. ``record_id`` increases in arrival order. Each load has at most one file
# per table, and ``record_no`` is the position in that file, starting at 1 for the header.
_CSV_RECORD_SCHEMA = _build_schema(
    record_id=_ID, load_id=_ID, record_no=_INT, record=_TEXT
)

# Maps each table loaded from CSV to the input table containing its raw records.
CSV_SOURCES = {
    PRODUCTS: Table("product_csv", _CSV_RECORD_SCHEMA),
    STORES: Table("store_csv", _CSV_RECORD_SCHEMA),
    TRANSACTIONS: Table("transaction_csv", _CSV_RECORD_SCHEMA),
}

PACK_TEMPLATES = Table(
    "pack_templates",
    _build_schema(
        template_id=_ID,
        category=_TEXT,
        sub_category=_TEXT,
        brand=_TEXT,
        sub_brand=_TEXT,
        family_name=_TEXT,
        unit=_TEXT,
        sizes=ArrayType(PACK_SIZE),
        base_prices=ArrayType(PRICE),
        per_unit=BooleanType(),
        labels=ArrayType(_TEXT),
        sigma=DoubleType(),
        flavour=_TEXT,
    ),
    comment="The curated product families; sizes, base_prices and labels match by position",
    column_comments={
        "unit": "G, ML, or PC for packs that are counted",
        "per_unit": "Whether base_prices are per unit of size and not per pack",
        "labels": "The text that follows the size in a pack's name",
        "sigma": "Relative spread of the list price around the base price",
    },
)

FILLER_RULES = Table(
    "filler_rules",
    _build_schema(
        category=_TEXT,
        category_rank=_INT,
        target_families=_INT,
        sku_divisor=_INT,
        brand_lines=ArrayType(
            _build_schema(brand=_TEXT, sub_brand=_TEXT, sub_category=_TEXT)
        ),
        sizes=ArrayType(_INT),
        unit=_TEXT,
        min_packs=_INT,
        max_packs=_INT,
        min_rate=PRICE,
        max_rate=PRICE,
    ),
    comment="How each category is topped up with generic families",
    column_comments={
        "category_rank": "The category's place in the catalog",
        "sku_divisor": "How many curated packs count as one family",
        "min_rate": "Lowest price per unit of size",
        "max_rate": "Highest price per unit of size",
    },
)

CODE_ABBREVIATIONS = Table(
    "code_abbreviations",
    _build_schema(kind=_TEXT, full_name=_TEXT, abbreviation=_TEXT),
    comment="Short forms for product codes; kind is brand or sub_category",
)

BRAND_POLICY = Table(
    "brand_policy",
    _build_schema(file_name=_TEXT, content=_TEXT),
    comment="JSON documents that say which brand may sell in which categories",
)

INPUT_TABLES = (
    *STAR_TABLES,
    ORDER_FEED,
    *CSV_SOURCES.values(),
    PACK_TEMPLATES,
    FILLER_RULES,
    CODE_ABBREVIATIONS,
    BRAND_POLICY,
)
