"""Line-level drill-down data: the live fact tables and a denormalized sales table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.measures import month_of
from shelfspark.functions.money import MONEY_TOTAL_TYPE
from shelfspark.operators.joins import join_dimension_sorted
from shelfspark.schema import Table
from shelfspark.session import fits_broadcast
from shelfspark.sources.sql_catalog import DEFAULT_DATABASE, register_table
from shelfspark.sources.star import Star
from shelfspark.sources.tables import append_sorted, create_clustered_table
from shelfspark.sources.warehouse import Warehouse

SALES_DETAIL = "sales_detail"

_STORE_COLUMNS = ["store_type", "region", "state", "city", "area_type"]
_PRODUCT_COLUMNS = [
    *("category", "sub_category", "brand", "sub_brand"),
    *("psku", "psku_code", "sku", "sku_code"),
]


def publish_sales_detail(
    star: Star, warehouse: Warehouse, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Overwrite and return the table of order lines enriched with store and product attributes.

    Attributes of an unknown store or product are null. The table is clustered by month and store,
    and the string columns are joined only after sorting. A failed run leaves the previous version
    in place.
    """
    stores = star.stores.select("store_id", *_STORE_COLUMNS)
    products = star.products.select("product_id", *_PRODUCT_COLUMNS, "unit_price")

    def join_products(lines: DataFrame) -> DataFrame:
        lines_with_month = lines.withColumn("month", month_of("order_date"))
        sort_cols = ["month", "store_id", "order_date"]
        return join_dimension_sorted(
            lines_with_month, products, "product_id", sort_cols, spread_by="order_id"
        )

    if fits_broadcast(stores):
        lines = join_products(star.orders).join(F.broadcast(stores), "store_id", "left")
    else:
        lines = join_products(star.lines(store=_STORE_COLUMNS, how="left"))
    detail_df = lines.select(
        *("order_id", "store_id", "product_id", "order_date", "month"),
        *("quantity", "total_value", *_STORE_COLUMNS, *_PRODUCT_COLUMNS),
        F.col("unit_price").alias("list_price"),
    )
    table = Table(
        SALES_DETAIL, detail_df.schema, keys=("order_id",), day_column="order_date"
    )
    with warehouse.commit() as commit:
        create_clustered_table(commit, table)
        published_df = append_sorted(commit, table, detail_df)
    register_table(warehouse, SALES_DETAIL, database)
    return published_df


def period_sales_sql(start_date: date, end_date: date) -> str:
    """Build SQL for daily sales and ledger totals per store over an inclusive date range."""
    return _daily_sales_sql(
        "period", f"sales_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )


def store_sales_sql(store_id: int) -> str:
    """Build SQL for one store's daily sales and ledger totals."""
    return _daily_sales_sql("store", f"store_id = {store_id:d}")


def _daily_sales_sql(label: str, predicate: str) -> str:
    """Build the daily totals query. ``predicate`` uses literals, so Spark pushes it into both scans."""
    return f"""
        SELECT '{label}' AS selection, store_id, sales_date,
            count_if(is_order) AS orders,
            coalesce(sum(quantity), 0) AS units,
            CAST(coalesce(sum(total_value), 0) AS {MONEY_TOTAL_TYPE}) AS revenue,
            count_if(NOT is_order) AS ledger_rows,
            CAST(coalesce(sum(value), 0) AS {MONEY_TOTAL_TYPE}) AS ledger_value
        FROM (
            SELECT true AS is_order, store_id, order_date AS sales_date, quantity, total_value,
                NULL AS value
            FROM orders
            UNION ALL
            SELECT false, store_id, date, NULL, NULL, value FROM transactions)
        WHERE {predicate}
        GROUP BY store_id, sales_date
    """
