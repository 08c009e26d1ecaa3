"""Approximate aggregations that use mergeable sketches to avoid shuffling every order line."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.measures import month_of
from shelfspark.plans.reports.stores import QUARTILES
from shelfspark.sources.star import Star

REACH_SUMMARIES = "reach_summaries"

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_REACH_PRECISION = 14
_REACH_IDS = {"stores": "store_id", "products": "product_id"}
_TASKS_PER_MERGE = 1000


def reach_summaries(star: Star) -> DataFrame:
    """Build line counts and HyperLogLog sketches of stores and products per category and month."""
    sketches = [
        F.hll_sketch_agg(id_column, _REACH_PRECISION).alias(name)
        for name, id_column in _REACH_IDS.items()
    ]
    grouped = star.lines(product=["category"]).groupBy(
        "category", month_of("order_date")
    )
    return grouped.agg(F.count("*").alias("orders"), *sketches)


def roll_up_reach(summaries_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct stores and products by month, quarter and all time."""
    period_starts = {
        "month": F.col("month"),
        "quarter": F.trunc("month", "quarter"),
        "all": F.lit(None),
    }
    grains = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
        for name in _REACH_IDS
    ]
    periods_df = summaries_df.select(
        "*", F.explode(grains).alias("grain", "period_start")
    )
    grouped = periods_df.groupBy("category", "grain", "period_start")
    return grouped.agg(F.sum("orders").alias("orders"), *estimates)


def approx_order_value_quartiles(star: Star, rank_error: float = 0.001) -> DataFrame:
    """Estimate line value quartiles per store type and category. Each is an observed value."""
    quartiles = F.percentile_approx(
        "total_value", list(QUARTILES.values()), round(1 / rank_error)
    )
    lines_df = star.lines(store=["store_type"], product=["category"])
    return lines_df.groupBy("store_type", "category").agg(
        F.count("*").alias("orders"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
    )


def approx_frequent_products(orders: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all products above ``min_share`` of order lines, and none below half that share.

    A frequent-items sketch with k counters has an error of at most 3.5 N / k, regardless of input
    order. It is sized for an error of ``min_share / 8``, with the cutoff midway between the bounds.
    Sketches are merged in two stages so that no single task receives one from every partition.
    """
    num_counters = math.ceil(3.5 * 8 / min_share)
    threshold = 0.75 * min_share
    partial_sketches_df = (
        orders.withColumn(
            "merge_group", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias(
                "sketch"
            ),
        )
    )
    merged_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.sum("lines").alias("total_lines"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_products = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    estimates_df = merged_df.select(
        F.inline(top_products).alias("product_id", "lines_estimate"), "total_lines"
    )
    return estimates_df.filter(
        F.col("lines_estimate") >= threshold * F.col("total_lines")
    )
