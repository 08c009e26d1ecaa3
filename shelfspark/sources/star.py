"""The four star schema tables, with the order rollups shared across reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.measures import line_dispersion_stats, line_totals
from shelfspark.operators.joins import join_dimension
from shelfspark.schema import ORDERS, PRODUCTS, STORES, TRANSACTIONS, Table
from shelfspark.scratch import materialize
from shelfspark.session import run_concurrently
from shelfspark.sources.inputs import read_input
from shelfspark.sources.tables import is_clustered
from shelfspark.sources.warehouse import Warehouse


class Star:
    """Lazily loaded products, stores, orders and transactions tables.

    Reports start from a rollup where possible. Partial aggregation reduces a hot store or product
    to one row per scan task, so the subsequent join has no skew and needs no broadcast. Spark
    prunes the measures that a report doesn't use.
    """

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = read

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Star:
        return cls(partial(read_input, spark, data_dir))

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, date_range: tuple[date, date] | None = None
    ) -> Star:
        """Read from a warehouse, optionally filtering fact tables to an inclusive date range."""

        def read_table(table: Table) -> DataFrame:
            if not date_range or not table.day_column:
                return warehouse.read(table.name)
            in_range = F.col(table.day_column).between(*date_range)
            if not is_clustered(warehouse, table):
                return warehouse.read(table.name).filter(in_range)
            in_range &= F.col("month").between(
                date_range[0].replace(day=1), date_range[1]
            )
            return (
                warehouse.table(table.name)
                .filter(in_range)
                .select(*table.schema.fieldNames())
            )

        return cls(read_table)

    @classmethod
    def from_frames(cls, **dataframes: DataFrame) -> Star:
        return cls(lambda table: dataframes[table.name])

    @cached_property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @cached_property
    def stores(self) -> DataFrame:
        return self.read(STORES)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read(TRANSACTIONS)

    def lines(
        self,
        store: Sequence[str] | None = None,
        product: Sequence[str] | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Return order lines enriched with the given store and product columns.

        Passing a list, even an empty one, joins that dimension. The default inner join drops
        unmatched lines.
        """
        lines_df = self.orders
        if store is not None:
            lines_df = join_dimension(
                lines_df, self.stores.select("store_id", *store), "store_id", how
            )
        if product is not None:
            products_df = self.products.select("product_id", *product)
            lines_df = join_dimension(
                lines_df, products_df, "product_id", how, key_source=self.orders
            )
        return lines_df

    @cached_property
    def sales_by_product(self) -> DataFrame:
        return self.orders.groupBy("product_id").agg(
            *line_totals(),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )

    @cached_property
    def sales_by_store(self) -> DataFrame:
        return self.orders.groupBy("store_id").agg(
            *line_totals(),
            *line_dispersion_stats(),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )

    @cached_property
    def sales_by_day(self) -> DataFrame:
        return self.orders.groupBy("order_date").agg(*line_totals())

    @cached_property
    def sales_by_format_and_product(self) -> DataFrame:
        lines_df = self.lines(store=["store_type"])
        return lines_df.groupBy("store_type", "product_id").agg(*line_totals())

    @property
    def sold_products(self) -> DataFrame:
        """Products with at least one order line, joined to their sales totals."""
        return self.sales_by_product.join(self.products, "product_id")

    @property
    def active_stores(self) -> DataFrame:
        """Stores with at least one order line, joined to their sales totals."""
        return self.sales_by_store.join(self.stores, "store_id")

    def latest_order_date(self) -> Column:
        """Return the latest order date as a scalar subquery."""
        return self.orders.agg(F.max("order_date")).scalar()

    def store_rollups(self) -> None:
        """Materialize the shared rollups so that multiple reports can reuse them."""
        names = ("sales_by_product", "sales_by_store", "sales_by_format_and_product")
        jobs = [partial(materialize, getattr(self, name)) for name in names]
        for name, rollup_df in zip(
            names, run_concurrently(self.orders.sparkSession, jobs)
        ):
            setattr(self, name, rollup_df)
