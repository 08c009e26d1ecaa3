"""Table constraint checks as DataFrame operations, since Parquet does not enforce constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfspark.functions.logic import any_of
from shelfspark.functions.measures import sum_or_zero
from shelfspark.operators.id_sets import blocks_outside, ids_outside
from shelfspark.operators.joins import stack
from shelfspark.operators.lookups import MAX_IN_LIST_KEYS, narrowed_to
from shelfspark.schema import Table
from shelfspark.scratch import materialize_counted


class ConstraintViolation(ValueError):
    """Raised when rows are rejected for violating a constraint. Nothing is written."""


def has_missing_required(table: Table) -> Column:
    return any_of(F.col(name).isNull() for name in table.required)


def failed_checks(table: Table) -> dict[str, Column]:
    """Return a violation predicate for each check constraint. Null values pass every check."""
    return {
        name: F.expr(check).eqNullSafe(False) for name, check in table.checks.items()
    }


def find_first_key_occurrences(
    incoming: DataFrame,
    at_most: int,
    table: Table,
    sequence_column: str,
    stored: DataFrame,
) -> DataFrame:
    """Return ``sequence_column`` for rows whose keys are in neither ``stored`` nor an earlier row.

    ``at_most`` is an upper bound on the number of incoming rows. They are deduplicated by key
    before any join, so a heavily repeated key does not cause skew.
    """
    first_occurrences = []
    for key in table.keys:
        earliest = incoming.groupBy(key).agg(
            F.min(sequence_column).alias(sequence_column)
        )
        existing_keys = narrowed_to(stored.select(key), incoming, at_most, key)
        first_occurrences.append(
            earliest.join(existing_keys, key, "left_anti").select(sequence_column)
        )
    return reduce(lambda a, b: a.join(b, sequence_column), first_occurrences)


def count_violations(
    df: DataFrame,
    table: Table,
    parent: DataFrame | None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return one row per constraint: ``table_name``, ``rule`` and violation count (``breaches``).

    Every occurrence of a key after the first is a violation, as is the first if the key already
    exists in ``stored``. When ``stored`` is given, ``df`` is treated as an incoming batch, and only
    the stored keys it may reference are shuffled. Integer ids are shuffled in blocks.
    """
    rules = {"missing": has_missing_required(table), **failed_checks(table)}
    row_level_counts = df.agg(
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items())
    )
    counts = [row_level_counts.unpivot([], list(rules), "rule", "breaches")]

    for key in table.keys:
        existing_keys = df.select(key).limit(0)
        if stored is not None:
            existing_keys = _prefilter_stored_keys(stored, df, key)
        counts.append(
            _sum_rule_violations(
                _count_duplicate_keys(df, existing_keys, key), f"duplicate_{key}"
            )
        )

    if table.foreign_key:
        rule, column, _ = table.foreign_key
        if stored is not None:
            parent = _prefilter_stored_keys(parent, df, column)
        orphan_keys, key_count = materialize_counted(ids_outside(df, parent, column))
        candidates = narrowed_to(df.select(column), orphan_keys, key_count, column)
        orphan_counts = _count_by_value(candidates, column).join(
            orphan_keys, column, "left_semi"
        )
        counts.append(_sum_rule_violations(orphan_counts, rule))
    return stack(*counts).select(F.lit(table.name).alias("table_name"), "*")


def _prefilter_stored_keys(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the stored keys that may match ``incoming``, or all if filtering would cost more."""
    stored_keys = stored.select(key)
    incoming_count = incoming.count()
    if incoming_count > MAX_IN_LIST_KEYS and incoming_count >= stored_keys.count():
        return stored_keys
    return narrowed_to(stored_keys, incoming, incoming_count, key)


def _count_duplicate_keys(
    df: DataFrame, existing_keys: DataFrame, key: str
) -> DataFrame:
    """Return partial ``count`` values that sum to the number of duplicate-key rows.

    The total is the rows with a non-null key, minus one per distinct key not in ``existing_keys``.
    """
    if isinstance(df.schema[key].dataType, IntegralType):
        blocks = blocks_outside(df, existing_keys, key)
        return blocks.select((F.col("count") - F.size("places")).alias("count"))
    key_counts = _count_by_value(df, key)
    conflicts = (
        existing_keys.join(key_counts, key, "left_semi")
        .distinct()
        .select(F.lit(1).alias("count"))
    )
    return key_counts.select((F.col("count") - 1).alias("count")).unionByName(conflicts)


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull()).groupBy(column).count()


def _sum_rule_violations(counts: DataFrame, rule: str) -> DataFrame:
    return counts.agg(F.lit(rule).alias("rule"), sum_or_zero("count").alias("breaches"))
