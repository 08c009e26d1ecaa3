"""Table and column statistics, collected after a bulk load and updated on every write."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import stack
from shelfspark.schema import STAR_TABLES, Table
from shelfspark.session import run_concurrently
from shelfspark.sources.sql_catalog import DEFAULT_DATABASE, register_table
from shelfspark.sources.statistics import (
    analyze,
    merge_partition_statistics,
    statistics_table_name,
)
from shelfspark.sources.warehouse import Warehouse

STATISTICS = "table_statistics"


def analyze_tables(
    warehouse: Warehouse, tables: Collection[Table], database: str = DEFAULT_DATABASE
) -> None:
    """Register the tables in the SQL catalog with sizes, row and distinct counts, ranges and skew.

    Each table is scanned at most once. Subsequent writes analyze only the rows they write.
    """
    unanalyzed = [
        table for table in tables if not warehouse.state(table.name).statistics
    ]
    if unanalyzed:
        with warehouse.commit() as commit:
            run_concurrently(
                warehouse.spark,
                [partial(analyze, commit, table) for table in unanalyzed],
            )
    for table in tables:
        register_table(warehouse, table.name, database)


def collect_statistics(
    warehouse: Warehouse, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Analyze the four tables, then publish and return a SQL table of per-column statistics.

    Row and null counts are exact. Distinct counts are approximate, with an error of about 2%.
    """
    analyze_tables(warehouse, STAR_TABLES, database)
    sizes = {
        t: sum(map(warehouse.files.size, warehouse.folders(t.name)))
        for t in STAR_TABLES
    }
    table_stats = [
        merge_partition_statistics(
            warehouse.read(statistics_table_name(table)), table
        ).select(
            F.lit(table.input_name).alias("table_name"),
            "column_name",
            F.col("row_count").alias("table_rows"),
            "null_count",
            "distinct_estimate",
            F.lit(size).cast("long").alias("table_bytes"),
            F.lit(1 + sum(other > size for other in sizes.values())).alias("size_rank"),
        )
        for table, size in sizes.items()
    ]
    statistics = warehouse.publish(STATISTICS, stack(*table_stats))
    register_table(warehouse, STATISTICS, database)
    return statistics
