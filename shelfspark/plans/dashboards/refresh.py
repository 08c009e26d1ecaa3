"""Incrementally refresh the six dashboards from the live tables.

All six derive from the two dimensions and four small persisted aggregates: sales per day, per store
and per product, and the ledger audit counts. A refresh applies signed deltas from the fact tables
to the aggregates, then rebuilds the dashboards using the current dimensions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.measures import (
    line_totals,
    merged_totals,
    or_zero,
    signed_totals,
)
from shelfspark.operators.changes import SIGN
from shelfspark.operators.constraints import ConstraintViolation
from shelfspark.operators.joins import stack
from shelfspark.plans.audits import ledger
from shelfspark.plans.dashboards.tables import DASHBOARDS, sales_overview
from shelfspark.schema import ORDERS, PRODUCTS, STORES, TRANSACTIONS
from shelfspark.session import run_concurrently
from shelfspark.sources.change_log import Reader
from shelfspark.sources.sql_catalog import DEFAULT_DATABASE, register_table
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import Commit, Warehouse

DASHBOARD_NAMES = [dashboard.__name__ for dashboard in DASHBOARDS]

_AUDIT_TABLE = ledger.transaction_audit.__name__
# The grouping key of each persisted ``Star`` aggregate.
_AGGREGATE_KEYS = {
    "sales_by_day": "order_date",
    "sales_by_store": "store_id",
    "sales_by_product": "product_id",
}
# The key columns of each dashboard, in addition to its level or grain.
_DASHBOARD_KEYS = {
    "sales_overview": ["month"],
    "store_performance": ["store_type"],
    "regional_breakdown": ["state", "city"],
    "product_hierarchy": ["category", "brand", "psku_code", "sku_code"],
    "period_over_period": ["period_start"],
    _AUDIT_TABLE: [],
}


def refresh_dashboards(
    warehouse: Warehouse, database: str = DEFAULT_DATABASE, rebuild: bool = False
) -> dict[str, DataFrame]:
    """Refresh the dashboards from the current warehouse state and return the published tables.

    Aggregates are fully recomputed on the first run, after a fact table is replaced, or if
    ``rebuild`` is set. Otherwise nothing is written unless the data has changed. Totals that do not
    reconcile with the fact tables raise ConstraintViolation. Any failure keeps the previous version.
    """
    reader = Reader(warehouse, "dashboards")
    is_current = reader.has_seen(PRODUCTS.name, STORES.name, *DASHBOARD_NAMES)
    if rebuild or not (is_current and reader.is_current(ORDERS, TRANSACTIONS)):
        star = Star.from_warehouse(warehouse)
        can_apply_deltas = reader.can_follow(ORDERS, TRANSACTIONS) and reader.has_seen(
            _AUDIT_TABLE, *_AGGREGATE_KEYS
        )
        aggregates = (
            _carried(warehouse, reader)
            if can_apply_deltas and not rebuild
            else _aggregate_facts(star)
        )
        with warehouse.commit() as commit:
            _replace_all(commit, aggregates)
            for name in _AGGREGATE_KEYS:
                setattr(star, name, commit.read(name))
            _replace_all(
                commit,
                {d.__name__: d(star) for d in DASHBOARDS if d.__name__ != _AUDIT_TABLE},
            )
            _check_totals(commit, star)
            Reader(commit, "dashboards").advance(commit, ORDERS, TRANSACTIONS)
    for name in DASHBOARD_NAMES:
        register_table(warehouse, name, database)
    return {name: warehouse.read(name) for name in DASHBOARD_NAMES}


def union_dashboards(dashboards: dict[str, DataFrame]) -> DataFrame:
    """Union the keys and main metrics of all dashboards into one table for comparing versions."""
    dfs = []
    for name, df in dashboards.items():
        keys = {
            f"key_{i}": F.col(key).cast("string")
            for i, key in enumerate(_DASHBOARD_KEYS[name], start=1)
        }
        labeled_df = df.withColumnRenamed("grain", "level").withColumn(
            "dashboard", F.lit(name)
        )
        dfs.append(labeled_df.withColumns(keys))
    keys = (f"key_{i + 1}" for i in range(max(map(len, _DASHBOARD_KEYS.values()))))
    return stack(*dfs).select(
        "dashboard", "level", *keys, "orders", "revenue", "transactions"
    )


def _aggregate_facts(star: Star) -> dict[str, DataFrame]:
    aggregates = {
        name: star.orders.groupBy(key).agg(*line_totals())
        for name, key in _AGGREGATE_KEYS.items()
    }
    return {**aggregates, _AUDIT_TABLE: ledger.transaction_audit(star)}


def _carried(warehouse: Warehouse, reader: Reader) -> dict[str, DataFrame]:
    order_changes = reader.changes(ORDERS)
    aggregates = {}
    for name, key in _AGGREGATE_KEYS.items():
        combined_df = stack(
            warehouse.read(name), order_changes.groupBy(key).agg(*signed_totals(SIGN))
        )
        aggregates[name] = (
            combined_df.groupBy(key).agg(*merged_totals()).filter(F.col("orders") > 0)
        )
    star = Star.from_warehouse(warehouse)
    audit_delta = ledger.audit_changes(
        star, order_changes, reader.changes(TRANSACTIONS)
    )
    counts = stack(warehouse.read(_AUDIT_TABLE), audit_delta).agg(
        *(F.sum(c).alias(c) for c in audit_delta.columns)
    )
    return {**aggregates, _AUDIT_TABLE: ledger.with_verdict(counts)}


def _replace_all(commit: Commit, tables: dict[str, DataFrame]) -> None:
    run_concurrently(
        commit.spark, [partial(commit.replace, *table) for table in tables.items()]
    )


def _check_totals(commit: Commit, star: Star) -> None:
    """Reconcile totals against a single scan of the fact tables, shuffling only one row per task."""
    overview = commit.read(sales_overview.__name__).filter(F.col("level") == "month")
    aggregates = {name: commit.read(name) for name in _AGGREGATE_KEYS} | {
        sales_overview.__name__: overview
    }
    totals = {name: df.agg(*merged_totals()) for name, df in aggregates.items()}
    totals[ORDERS.name] = star.orders.agg(*line_totals())
    filled_totals = [df.select(*map(or_zero, df.columns)) for df in totals.values()]
    jobs = [
        star.transactions.count,
        commit.read(_AUDIT_TABLE).first,
        *(df.first for df in filled_totals),
    ]
    transaction_count, audit, *total_rows = run_concurrently(commit.spark, jobs)
    totals_by_table = dict(zip(totals, total_rows))
    mismatched_tables = [
        name
        for name, row in totals_by_table.items()
        if row != totals_by_table[ORDERS.name]
    ]
    if (audit.orders, audit.transactions) != (
        totals_by_table[ORDERS.name][0],
        transaction_count,
    ):
        mismatched_tables.append(_AUDIT_TABLE)
    if mismatched_tables:
        raise ConstraintViolation(
            f"the totals of {', '.join(mismatched_tables)} differ from the fact tables'"
        )
