"""Expose warehouse tables to SQL and BI tools as views in a configurable database."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shelfspark.sources import catalog
from shelfspark.sources.warehouse import Warehouse

DEFAULT_DATABASE = "retail"

# Without these, Spark plans queries using only table sizes and ignores column statistics.
CBO_CONFIG_KEYS = ("spark.sql.cbo.enabled", "spark.sql.cbo.joinReorder.enabled")


def register_views(warehouse: Warehouse, names: Iterable[str] | None = None) -> None:
    """Register the named tables (all by default) as temporary views in this session."""
    for name in warehouse.table_names if names is None else names:
        query = f"SELECT * FROM {warehouse.view_name(name)}"
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {catalog.quoted(name)} AS {query}"
        )


def create_database(warehouse: Warehouse, database: str = DEFAULT_DATABASE) -> None:
    catalog.create_database(warehouse.spark, database, warehouse.root)


def register_table(
    warehouse: Warehouse, name: str, database: str = DEFAULT_DATABASE
) -> None:
    """Register the table in the database as a view that also reflects later commits."""
    spark = warehouse.spark
    full_name = catalog.qualified_name(database, name)
    if spark.catalog.tableExists(full_name):
        if spark.catalog.getTable(full_name).tableType != "VIEW":
            raise ValueError(
                f"{full_name} is another table, and replacing it could lose data"
            )
    create_database(warehouse, database)
    query = f"SELECT * FROM {warehouse.view_name(name)}"
    catalog.create_view(spark, database, name, warehouse.state(name).schema, query)


def run_sql(
    warehouse: Warehouse,
    statement: str,
    database: str = DEFAULT_DATABASE,
    output_table: str | None = None,
) -> DataFrame:
    """Run a query on the database's registered tables, and optionally publish the full result.

    The query runs in a separate session with cost-based optimization enabled, so the caller's
    current database and temporary views don't affect it.
    """
    session = warehouse.spark.newSession()
    for config_key in CBO_CONFIG_KEYS:
        session.conf.set(config_key, "true")
    session.catalog.setCurrentDatabase(catalog.quoted(database))
    result_df = session.sql(statement)
    if output_table is None:
        return result_df
    published_df = warehouse.publish(output_table, result_df)
    register_table(warehouse, output_table, database)
    return published_df
