"""Routine maintenance of the fact tables after appends, updates and deletes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import stack
from shelfspark.plans.maintenance.layout import FACT_TABLES
from shelfspark.schema import Table
from shelfspark.session import run_concurrently
from shelfspark.sources import change_log, tables
from shelfspark.sources.catalog import COMMIT_NO, parse_commit_number
from shelfspark.sources.sql_catalog import DEFAULT_DATABASE, register_table
from shelfspark.sources.statistics import (
    analyze,
    merge_partition_statistics,
    statistics_table_name,
)
from shelfspark.sources.warehouse import Commit, Warehouse

_STATISTIC_COLUMNS = [
    "column_name",
    "row_count",
    "null_count",
    "min_value",
    "max_value",
    "distinct_estimate",
]


def maintain_facts(warehouse: Warehouse, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Compact and analyze modified month partitions and purge consumed changes in one commit.

    Other partitions keep their files and statistics, so a second run rewrites nothing. An
    unclustered table is clustered in full. Data values are unchanged. Returns column statistics per
    month and for the whole table (null month), each with a ``changed`` flag.
    """
    with warehouse.commit() as commit:
        jobs = [partial(_maintain_table, commit, table) for table in FACT_TABLES]
        table_stats = run_concurrently(warehouse.spark, jobs)
    for table in FACT_TABLES:
        register_table(warehouse, table.name, database)
    return stack(*table_stats)


def unused_folders(warehouse: Warehouse) -> Iterator[str]:
    """Yield folders left by replaced partitions or failed writes, for a retention policy to delete.

    Skips folders that belong to a commit that may still be in progress.
    """

    def find_unused(
        folder: str, used: set[str], used_prefixes: set[str]
    ) -> Iterator[str]:
        if folder not in used_prefixes:
            yield folder
        elif folder not in used:
            for name in warehouse.files.names_in(folder):
                if "=" in name:
                    yield from find_unused(f"{folder}/{name}", used, used_prefixes)

    for table in warehouse.table_names:
        table_root, used = f"{warehouse.root}/{table}", set(warehouse.folders(table))
        used_prefixes = {
            prefix
            for path in used
            for prefix in accumulate(path.split("/"), "{}/{}".format)
        }
        for name in warehouse.files.names_in(table_root):
            if (
                name.startswith(f"{COMMIT_NO}=")
                and parse_commit_number(name) <= warehouse.number
            ):
                yield from find_unused(f"{table_root}/{name}", used, used_prefixes)


def _maintain_table(commit: Commit, table: Table) -> DataFrame:
    month = F.col("month")
    changed = F.lit(not tables.is_compacted(commit, table))
    if tables.is_clustered(commit, table):
        changed &= month.isNull() | month.cast("string").isin(
            tables.get_uncompacted_months(commit, table)
        )
        tables.compact(commit, table)
    else:
        tables.cluster(commit, table)
    analyze(commit, table)
    change_log.purge_consumed_changes(commit, table)

    partition_stats = commit.read(statistics_table_name(table))
    rollup = stack(
        merge_partition_statistics(partition_stats, table, "month"),
        merge_partition_statistics(partition_stats, table),
    )
    return rollup.filter(F.col("column_name").isin(table.supplied_columns)).select(
        F.lit(table.name).alias("table_name"),
        month,
        *_STATISTIC_COLUMNS,
        changed.alias("changed"),
    )
