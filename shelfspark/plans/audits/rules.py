"""Validate stored rows against the constraints enforced at load time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfspark.operators.constraints import count_violations
from shelfspark.operators.joins import stack
from shelfspark.schema import STAR_TABLES
from shelfspark.sources.star import Star


def constraint_audit(star: Star) -> DataFrame:
    """Count the stored rows that violate each constraint of the four star schema tables.

    Parquet does not enforce constraints, so bulk-loaded rows may violate any of them.
    """
    violation_counts = []
    for table in STAR_TABLES:
        parent_df = star.read(table.foreign_key.parent) if table.foreign_key else None
        violation_counts.append(count_violations(star.read(table), table, parent_df))
    return stack(*violation_counts)
