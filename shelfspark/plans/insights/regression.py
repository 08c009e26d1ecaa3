"""Per-category regressions, solved from sufficient statistics after one pass over order lines."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.logic import all_of
from shelfspark.sources.star import Star

# Upper bound on the fitted exponent, given 32-bit quantities and four-digit multipliers.
_MAX_EXPONENT = 2.0**18
_BISECTION_STEPS = 72

_VALUE_FACTORS = {
    "quantity_exponent": "quantity",
    "price_exponent": "unit_price",
    "multiplier_exponent": "avg_sales_multiplier",
}
# A feature is collinear if the others leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def order_quantity_model(star: Star) -> DataFrame:
    """Fit quantity as Poisson with mean ``base * multiplier**exponent`` by maximum likelihood.

    Each category is aggregated to one cell per distinct multiplier. Multipliers are four-digit
    decimals, so a category has fewer than 10,000 cells.
    """
    multiplier = F.col("avg_sales_multiplier")
    cells_df = (
        star.lines(store=["avg_sales_multiplier"], product=["category"])
        .filter((F.col("quantity") > 0) & (multiplier > 0))
        .groupBy("category", multiplier)
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.var_pop("quantity").alias("variance"),
        )
        .withColumn("x", F.log(multiplier))
    )
    category_stats_df = cells_df.groupBy("category").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        (F.sum(F.col("units") * F.col("x")) / F.sum("units")).alias("mean_x"),
        F.min("x").alias("lowest_x"),
        F.max("x").alias("highest_x"),
        F.sort_array(F.collect_list(F.struct("x", "lines", "units", "variance"))).alias(
            "cells"
        ),
    )
    exponent = F.col("multiplier_exponent")
    peak_mean = F.col("peak_mean")
    fitted_df = category_stats_df.withColumn(
        "multiplier_exponent", F.when(F.size("cells") > 1, _max_likelihood_exponent())
    ).withColumn(
        "peak_mean",
        F.col("units")
        / _sum_over_cells(lambda cell: cell["lines"] * _relative_mean(cell, exponent)),
    )

    def compute_pearson_chi2(cell: Column) -> Column:
        fitted_mean = peak_mean * _relative_mean(cell, exponent)
        squared_error = (
            cell["variance"] + (cell["units"] / cell["lines"] - fitted_mean) ** 2
        )
        return F.try_divide(cell["lines"] * squared_error, fitted_mean)

    return fitted_df.select(
        "category",
        "lines",
        (peak_mean * F.exp(-exponent * _peak_x(exponent))).alias("base_quantity"),
        exponent,
        (_sum_over_cells(compute_pearson_chi2) / F.col("lines")).alias("dispersion"),
    )


def _max_likelihood_exponent() -> Column:
    """Bisect for the exponent at which fitted and observed units have the same mean of ``x``."""

    def bisect_step(exponent: Column, iteration: Column) -> Column:
        moment_error = _sum_over_cells(
            lambda cell: cell["lines"]
            * _relative_mean(cell, exponent)
            * (cell["x"] - F.col("mean_x"))
        )
        return exponent - F.signum(moment_error) * _MAX_EXPONENT * F.pow(0.5, iteration)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), F.lit(0.0), bisect_step
    )


def _peak_x(exponent: Column) -> Column:
    return F.when(exponent > 0, F.col("highest_x")).otherwise(F.col("lowest_x"))


def _relative_mean(cell: Column, exponent: Column) -> Column:
    """Return the cell's fitted mean, normalized by the largest fitted mean to avoid overflow."""
    return F.exp(exponent * (cell["x"] - _peak_x(exponent)))


def _sum_over_cells(term_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate("cells", F.lit(0.0), lambda acc, cell: acc + term_fn(cell))


def order_value_model(star: Star) -> DataFrame:
    """Fit a log-log least-squares regression of line value on quantity, list price and multiplier.

    The fit is null for a category in which a feature is constant or collinear with the others.
    """
    variables = [*_VALUE_FACTORS.values(), "total_value"]
    feature_indices = range(len(_VALUE_FACTORS))
    target_index = len(_VALUE_FACTORS)
    lines_df = star.lines(
        store=["avg_sales_multiplier"], product=["category", "unit_price"]
    )
    lines_df = lines_df.filter(all_of(F.col(name) > 0 for name in variables))
    log_values_df = lines_df.select(
        "category", *(F.log(name).alias(name) for name in variables)
    )
    covariance = {}
    for a, b in combinations_with_replacement(variables, 2):
        covariance[a, b] = covariance[b, a] = F.covar_pop(a, b)
    moments_df = log_values_df.groupBy("category").agg(
        F.count("*").alias("lines"),
        F.array(*map(F.avg, variables)).alias("means"),
        F.array(
            *(F.array(*(covariance[a, b] for b in variables)) for a in variables)
        ).alias("cov"),
        all_of(F.min(name) < F.max(name) for name in _VALUE_FACTORS.values()).alias(
            "all_vary"
        ),
    )

    initial_matrix = F.when(F.col("all_vary"), F.col("cov"))
    solved_df = moments_df.withColumn(
        "swept", F.aggregate(F.lit(list(feature_indices)), initial_matrix, _sweep)
    )
    slopes = [F.col("swept")[i][target_index] for i in feature_indices]
    intercept = F.col("means")[target_index] - sum(
        slopes[i] * F.col("means")[i] for i in feature_indices
    )
    return solved_df.select(
        "category",
        "lines",
        F.exp(intercept).alias("base_factor"),
        *(slope.alias(name) for slope, name in zip(slopes, _VALUE_FACTORS)),
        F.sqrt(F.abs(F.col("swept")[target_index][target_index])).alias("rmse"),
    )


def _sweep(matrix: Column, at: Column) -> Column:
    """Apply one Gauss-Jordan step to the covariance matrix, pivoting on index ``at``.

    Returns null if that feature is collinear. After one step per feature, the last column holds the
    slopes and the residual variance.
    """
    pivot = matrix[at][at]

    def reduce_row(row: Column, row_index: Column) -> Column:
        normalized_row = F.transform(row, lambda value: value / pivot)
        eliminated_row = F.zip_with(
            row,
            matrix[at],
            lambda value, pivot_row_value: value - row[at] * pivot_row_value / pivot,
        )
        return F.when(row_index == at, normalized_row).otherwise(eliminated_row)

    return F.when(
        pivot > _COLLINEARITY_TOLERANCE * F.col("cov")[at][at],
        F.transform(matrix, reduce_row),
    )
