"""Enforcing table constraints by quarantining invalid rows and the rows that reference them."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.logic import any_of
from shelfspark.operators.changes import Changes
from shelfspark.operators.constraints import failed_checks
from shelfspark.operators.id_sets import ids_outside
from shelfspark.operators.joins import broadcast_if_small, join_dimension, stack
from shelfspark.operators.lookups import narrowed_to, without_keys
from shelfspark.plans.loading.setup import register_star
from shelfspark.schema import STAR_TABLES, Table
from shelfspark.scratch import materialize_counted
from shelfspark.session import run_concurrently
from shelfspark.sources.sql_catalog import DEFAULT_DATABASE, register_table
from shelfspark.sources.star import Star
from shelfspark.sources.tables import apply_changes, replace_rows
from shelfspark.sources.warehouse import Warehouse


class ValidationResult(NamedTuple):
    """A table's rows, with the ``row_id`` and ``reason`` of its ``broken_count`` invalid rows.

    Splitting valid from invalid rows shuffles only potentially invalid rows, regardless of how many
    valid rows there are.
    """

    rows: DataFrame
    row_id: str
    reasons: DataFrame
    broken_count: int

    @property
    def kept(self) -> DataFrame:
        return without_keys(self.rows, self.reasons, self.broken_count, self.row_id)

    @property
    def broken(self) -> DataFrame:
        candidates = narrowed_to(
            self.rows, self.reasons, self.broken_count, self.row_id
        )
        return candidates.join(
            broadcast_if_small(self.reasons, self.broken_count), self.row_id
        )


def quarantine_name(table: Table) -> str:
    return f"broken_{table.name}"


def validate_tables(star: Star) -> dict[Table, ValidationResult]:
    """Validate the four tables, parents first. Each table's primary key must already be unique.

    The rejection reason is the first that applies: ``range``; ``duplicate``, if an in-range row
    with a lower id shares a secondary key; ``orphan``; or ``parent``, if its parent is rejected.
    """
    results: dict[Table, ValidationResult] = {}
    for table in STAR_TABLES:
        df, primary_key = star.read(table), table.keys[0]
        reasons, count = materialize_counted(
            _rejection_reasons(df, table, results), columnar=True
        )
        results[table] = ValidationResult(df, primary_key, reasons, count)
    return results


def quarantine_broken_rows(
    source: Star, warehouse: Warehouse, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Overwrite the four warehouse tables with the valid rows of ``source``, and ``broken_<table>``
    with the invalid rows, in one commit. Returns each quarantined row's table, id and reason.
    """
    results = validate_tables(source)
    with warehouse.commit() as commit:
        writes = [
            partial(replace_rows, commit, t, result.kept)
            for t, result in results.items()
        ]
        for table, result in results.items():
            writes.append(
                partial(commit.replace, quarantine_name(table), result.broken)
            )
        quarantined = run_concurrently(warehouse.spark, writes)[len(results) :]
    return _publish_quarantine(warehouse, database, quarantined)


def remove_broken_rows(
    warehouse: Warehouse, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Move invalid rows from the warehouse's own tables to ``broken_<table>`` in one commit.

    Only the affected month partitions are rewritten, and change log readers see the deletes.
    Returns the table, id and reason of each row quarantined by this run.
    """
    results = validate_tables(Star.from_warehouse(warehouse))
    with warehouse.commit() as commit:

        def quarantine_rows(table: Table) -> DataFrame:
            invalid_rows = commit.append(quarantine_name(table), results[table].broken)
            apply_changes(commit, Changes.removal(table, invalid_rows))
            return invalid_rows

        quarantined = run_concurrently(
            warehouse.spark, [partial(quarantine_rows, table) for table in results]
        )
    return _publish_quarantine(warehouse, database, quarantined)


def _publish_quarantine(
    warehouse: Warehouse, database: str, quarantined: list[DataFrame]
) -> DataFrame:
    register_star(warehouse, database)
    rejections = []
    for table, df in zip(STAR_TABLES, quarantined):
        register_table(warehouse, quarantine_name(table), database)
        rejections.append(df.select(F.lit(table.name), table.keys[0], "reason"))
    return stack(*(df.toDF("table_name", "row_id", "reason") for df in rejections))


def _rejection_reasons(
    df: DataFrame, table: Table, results: dict[Table, ValidationResult]
) -> DataFrame:
    primary_key, *secondary_keys = table.keys
    out_of_range = any_of(failed_checks(table).values())
    joined, reason = df, F.when(out_of_range, "range")
    for key in secondary_keys:
        min_ids = (
            df.filter(~out_of_range)
            .groupBy(key)
            .agg(F.min(primary_key).alias(f"{key}_owner"))
        )
        joined = join_dimension(
            joined, min_ids, key, "left", spread_by=primary_key, key_source=df
        )
        reason = reason.when(F.col(f"{key}_owner") < F.col(primary_key), "duplicate")
    cascaded_reasons = []
    if table.foreign_key:
        _, key, parent = table.foreign_key
        reason = reason.when(F.col(key).isNull(), "orphan")
        child_keys = joined.filter(reason.isNull()).select(primary_key, key)
        cascaded_reasons.append(
            _cascaded_rejection_reasons(child_keys, df, results[parent])
        )
    direct_reasons = joined.select(primary_key, reason.alias("reason")).dropna(
        subset="reason"
    )
    return stack(direct_reasons, *cascaded_reasons)


def _cascaded_rejection_reasons(
    child_keys: DataFrame, df: DataFrame, parent_result: ValidationResult
) -> DataFrame:
    """Return rejection reasons for child rows whose parent is missing or rejected.

    ``child_keys`` holds the primary key and foreign key of the rows of ``df`` to check.
    """
    primary_key, foreign_key = child_keys.columns
    missing_keys = ids_outside(df, parent_result.rows, foreign_key).withColumn(
        "is_unknown", F.lit(True)
    )
    invalid_keys, count = materialize_counted(
        stack(missing_keys, parent_result.reasons.select(foreign_key))
    )
    candidates = narrowed_to(child_keys, invalid_keys, count, foreign_key)
    rejected = join_dimension(
        candidates, invalid_keys, foreign_key, spread_by=primary_key, at_most=count
    )
    reason = F.when(F.col("is_unknown"), "orphan").otherwise("parent")
    return rejected.select(primary_key, reason.alias("reason"))
