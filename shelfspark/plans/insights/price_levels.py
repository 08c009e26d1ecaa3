"""Estimate each store's effective price level, controlling for incorrect product list prices.

The log ratio of line value to list value is decomposed into store and product fixed effects. The
solution is the limit of alternating store and product means, starting from product effects of 0.
The conjugate gradient method reaches the same solution in far fewer iterations, especially when
groups of stores share few products. The Chronopoulos-Gear variant needs only one job per iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfspark.functions.logic import all_of
from shelfspark.operators.joins import prepare_repeated_join, stack
from shelfspark.scratch import (
    materialize,
    materialize_bucketed,
    materialize_with_metrics,
)
from shelfspark.session import fits_lookup_broadcast
from shelfspark.sources.star import Star

_STATE_COLUMNS = ["lines", "effect", "residual", "direction", "direction_image"]


def store_price_levels(
    star: Star, tolerance: float = 1e-9, max_passes: int = 1000
) -> DataFrame:
    """Return the fitted ``price_level`` and listed multiplier of each store with valid lines.

    Converges when another alternating-means update would change no store effect by more than
    ``tolerance``.
    """
    total_value, quantity, unit_price = map(
        F.col, ("total_value", "quantity", "unit_price")
    )
    log_markup = F.log(
        total_value.cast("double") / (unit_price.cast("double") * quantity)
    )
    pairs_df = (
        star.lines(store=[], product=["unit_price"])
        .filter(all_of(column > 0 for column in (total_value, quantity, unit_price)))
        .groupBy("store_id", "product_id")
        .agg(F.count("*").alias("weight"), F.avg(log_markup).alias("markup"))
    )
    matrix = _MarkupMatrix.of(pairs_df, star)
    store_aggs = F.sum("weight").alias("lines"), _weighted_mean(F.col("markup")).alias(
        "effect"
    )
    store_means_df = materialize(matrix.by_store(matrix.pairs).agg(*store_aggs))
    effects_df = _solve_store_effects(matrix, store_means_df, tolerance, max_passes)
    return effects_df.join(star.stores, "store_id").select(
        "store_id",
        "lines",
        "avg_sales_multiplier",
        F.exp("effect").alias("price_level"),
    )


@dataclass(frozen=True)
class _MarkupMatrix:
    """Sparse store-by-product matrix of line counts (``weight``) and mean log ``markup``.

    Each iteration joins one value per store or product to the pairs without reshuffling them.
    """

    pairs: DataFrame
    join_stores: Callable[[DataFrame], DataFrame]
    join_products: Callable[[DataFrame], DataFrame]
    by_store: Callable[[DataFrame], GroupedData]

    @classmethod
    def of(cls, pairs_df: DataFrame, star: Star) -> _MarkupMatrix:
        """Materialize the pairs, bucketed by product if one value per store can be broadcast.

        The broadcast limit also bounds the pairs per product. Product means are then computed and
        joined within each bucket, so an iteration shuffles only one partial sum per store and core,
        regardless of the number of pairs.
        """
        lookup_template_df = star.stores.select("store_id", F.lit(0.0))
        store_count = star.stores.count()
        if fits_lookup_broadcast(lookup_template_df, store_count):
            pairs_df = materialize_bucketed(pairs_df, "product_id")
            num_cores = pairs_df.sparkSession.sparkContext.defaultParallelism
            return cls(
                pairs_df,
                lambda store_df: pairs_df.join(F.broadcast(store_df), "store_id"),
                lambda product_df: pairs_df.join(
                    product_df.hint("shuffle_hash"), "product_id"
                ),
                lambda df: df.coalesce(num_cores).groupBy("store_id"),
            )
        pairs_df, product_count = (
            materialize(pairs_df, columnar=True),
            star.products.count(),
        )
        return cls(
            pairs_df,
            prepare_repeated_join(
                pairs_df,
                "store_id",
                lookup_template_df,
                store_count,
                spread_by="product_id",
            ),
            prepare_repeated_join(
                pairs_df,
                "product_id",
                lookup_template_df,
                product_count,
                spread_by="store_id",
            ),
            lambda df: df.groupBy("store_id"),
        )

    def with_average(
        self, state_df: DataFrame, store_column: str, value: Column
    ) -> DataFrame:
        """Add ``averaged``, each store's line-weighted mean of the product means of ``value``."""
        product_means_df = (
            self.join_stores(state_df.select("store_id", store_column))
            .groupBy("product_id")
            .agg(_weighted_mean(value).alias("product_mean"))
        )
        store_means_df = self.by_store(self.join_products(product_means_df)).agg(
            _weighted_mean(F.col("product_mean")).alias("averaged")
        )
        # Use a union: a join would square Spark's size estimate of the state on every iteration.
        grouped = stack(
            state_df.select("store_id", *_STATE_COLUMNS), store_means_df
        ).groupBy("store_id")
        return grouped.agg(
            *(F.max(name).alias(name) for name in (*_STATE_COLUMNS, "averaged"))
        )


def _solve_store_effects(
    matrix: _MarkupMatrix, store_means_df: DataFrame, tolerance: float, max_passes: int
) -> DataFrame:
    line_count, effect, residual, direction, direction_image = map(
        F.col, _STATE_COLUMNS
    )
    residual_image = residual - F.col("averaged")

    state_df = store_means_df.withColumns(dict.fromkeys(_STATE_COLUMNS[2:], F.lit(0.0)))
    state_df = matrix.with_average(state_df, "effect", F.col("markup") - effect)
    state_df = materialize(state_df.withColumn("residual", -F.col("averaged")))
    squared_norm, alpha = float("inf"), 1.0
    for _ in range(max_passes):
        state_df, metrics = materialize_with_metrics(
            matrix.with_average(state_df, "residual", residual),
            norm=F.sum(line_count * residual * residual),
            energy=F.sum(line_count * residual * residual_image),
            unsettled=F.count_if(F.abs(residual) > tolerance),
        )
        if not metrics["unsettled"]:
            return state_df
        beta = metrics["norm"] / squared_norm
        squared_norm = metrics["norm"]
        alpha = squared_norm / (metrics["energy"] - beta * squared_norm / alpha)
        state_df = state_df.withColumns(
            {
                "direction": residual + beta * direction,
                "direction_image": residual_image + beta * direction_image,
            }
        ).withColumns(
            {
                "effect": effect + alpha * direction,
                "residual": residual - alpha * direction_image,
            }
        )
    raise RuntimeError(f"store effects did not settle in {max_passes} passes")


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("weight") * value) / F.sum("weight")
