"""Fact table clustering, so that filters on date, store, product or order skip most data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.measures import month_of
from shelfspark.functions.money import MONEY_TOTAL_TYPE, money_sum
from shelfspark.operators.joins import stack
from shelfspark.schema import ORDERS, TRANSACTIONS, Table
from shelfspark.session import run_concurrently
from shelfspark.sources.tables import Layout, cluster
from shelfspark.sources.warehouse import Warehouse

FACT_TABLES = (ORDERS, TRANSACTIONS)

_BYTES_PER_BUCKET = 1 << 30
# The maximum is Spark's default bucket limit.
_MIN_BUCKETS, _MAX_BUCKETS = 2, 100_000


def cluster_facts(
    warehouse: Warehouse, layout: Layout = Layout()
) -> dict[Table, DataFrame]:
    """Cluster both fact tables and return the rewritten data. Later writes preserve the layout."""
    with warehouse.commit() as commit:
        jobs = [partial(cluster, commit, table, layout) for table in FACT_TABLES]
        return dict(zip(FACT_TABLES, run_concurrently(warehouse.spark, jobs)))


def suggested_buckets(warehouse: Warehouse) -> int:
    """Return a bucket count that gives each task about 1 GiB of the two fact tables combined."""
    folders = [
        folder for table in FACT_TABLES for folder in warehouse.folders(table.name)
    ]
    num_buckets = sum(map(warehouse.files.size, folders)) // _BYTES_PER_BUCKET
    return min(max(num_buckets, _MIN_BUCKETS), _MAX_BUCKETS)


def monthly_control_totals(facts: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute monthly control totals to reconcile the clustered fact tables with the source."""
    totals = []
    for table, df in facts.items():
        date_column = table.day_column
        amount_column = table.amount_column
        store_totals = df.groupBy(month_of(date_column), "store_id").agg(
            F.count("*").alias("row_count"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
            F.sum("quantity").alias("units"),
            money_sum(amount_column).alias("total_value"),
        )
        totals.append(store_totals.withColumn("table_name", F.lit(table.name)))
    return (
        stack(*totals)
        .groupBy("table_name", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("stores"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("units").alias("units"),
            F.sum("total_value").cast(MONEY_TOTAL_TYPE).alias("total_value"),
        )
    )
