"""Sales measures shared by the reports.

Aggregation has two stages, so order lines can be pre-aggregated to one row per store or product
before any join: ``line_*`` aggregates order lines, and ``merged_*`` merges the partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.money import MONEY_TOTAL_TYPE, money_sum


def line_totals() -> list[Column]:
    """Aggregate order lines into ``orders``, ``units`` and ``revenue``."""
    return [
        F.count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        money_sum("total_value").alias("revenue"),
    ]


def signed_totals(sign_column: str) -> list[Column]:
    """Compute the net change in totals. ``sign_column`` is 1 for added lines, -1 for retracted."""
    sign = F.col(sign_column).cast("long")
    return [
        F.sum(sign).alias("orders"),
        F.sum(sign * F.col("quantity")).alias("units"),
        money_sum("total_value", sign).alias("revenue"),
    ]


def merged_totals() -> list[Column]:
    """Merge partial ``orders``, ``units`` and ``revenue`` totals."""
    return [
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        merged_revenue(),
    ]


def merged_revenue() -> Column:
    return F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue")


def mean_value() -> Column:
    """Compute the mean line value from a row of totals; null if there are no lines."""
    return F.try_divide(F.col("revenue").cast("double"), F.col("orders"))


def line_dispersion_stats() -> list[Column]:
    """Aggregate line values into their min, max and sum of squared deviations from the mean."""
    return [
        F.min("total_value").alias("min_value"),
        F.max("total_value").alias("max_value"),
        (F.var_pop("total_value") * F.count("*")).alias("squared_deviations"),
    ]


def merged_dispersion_stats() -> list[Column]:
    """Merge ``line_totals`` and ``line_dispersion_stats`` rows into min, max and sample stddev.

    The between-group sum of squares is derived from two covariances. Unlike a difference of sums
    of squares, this is numerically stable when values are large and close together.
    """
    line_count = F.sum("orders")
    overall_mean = F.sum("revenue").cast("double") / line_count
    between_group_ss = F.count("*") * (
        F.covar_pop("revenue", mean_value())
        - overall_mean * F.covar_pop("orders", mean_value())
    )
    has_variance = F.min("min_value") < F.max("max_value")
    total_ss = F.when(
        has_variance, F.abs(F.sum("squared_deviations") + between_group_ss)
    ).otherwise(0.0)
    return [
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sqrt(F.try_divide(total_ss, line_count - 1)).alias("stddev_order_value"),
    ]


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``; 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def sum_or_zero(column: str) -> Column:
    """Sum ``column``; 0 if there are no rows."""
    return F.coalesce(F.sum(column), F.lit(0))


def or_zero(name: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return F.coalesce(F.col(name), F.lit(0)).alias(name)


def month_of(date_column: str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return F.trunc(date_column, "month").alias("month")
