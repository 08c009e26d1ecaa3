"""Sales reports by store, store format and region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.measures import (
    line_totals,
    mean_value,
    merged_dispersion_stats,
    merged_totals,
)
from shelfspark.functions.money import MONEY_TOTAL_TYPE, percent, divide_half_up
from shelfspark.operators.distinct import (
    bitmap_bit_mask,
    count_distinct_ids,
    bitmap_word_index,
)
from shelfspark.operators.joins import broadcast_if_small, join_dimension
from shelfspark.operators.quantiles import exact_quantiles
from shelfspark.scratch import materialize
from shelfspark.sources.star import Star

QUARTILES = {
    "p25_order_value": 0.25,
    "median_order_value": 0.5,
    "p75_order_value": 0.75,
}

_STORE_PROFILE_COLUMNS = ["store_type", "cycle_days", "avg_sales_multiplier"]


def store_type_revenue(star: Star) -> DataFrame:
    """Return order line count and revenue per store format."""
    format_totals = star.active_stores.groupBy("store_type").agg(*merged_totals())
    return format_totals.drop("units").orderBy(F.desc("revenue"), "store_type")


def sales_by_store_type(star: Star) -> DataFrame:
    """Return sales and line value statistics per store format, order cycle and sales multiplier."""
    profile_stats = star.active_stores.groupBy(*_STORE_PROFILE_COLUMNS).agg(
        *merged_totals(), *merged_dispersion_stats()
    )
    return profile_stats.select(
        *_STORE_PROFILE_COLUMNS,
        F.col("orders").alias("total_orders"),
        F.col("revenue").alias("total_revenue"),
        mean_value().alias("avg_order_value"),
        F.col("units").alias("total_units"),
        F.col("min_value").alias("min_order_value"),
        F.col("max_value").alias("max_order_value"),
        "stddev_order_value",
    ).orderBy(F.desc("total_revenue"), *_STORE_PROFILE_COLUMNS)


def format_comparison(
    star: Star, store_types: Sequence[str] = ("Mobile", "Supermarket", "Hypermarket")
) -> DataFrame:
    """Return the line value distribution for the given store formats, with exact quartiles."""
    stores = star.stores.filter(F.col("store_type").isin(*store_types))
    profile_stats = (
        star.sales_by_store.join(stores, "store_id")
        .groupBy(*_STORE_PROFILE_COLUMNS)
        .agg(
            F.count("*").alias("store_count"),
            *merged_totals(),
            *merged_dispersion_stats(),
        )
    )
    order_lines = join_dimension(
        star.orders, stores.select("store_id", *_STORE_PROFILE_COLUMNS), "store_id"
    )
    quartiles = exact_quantiles(
        order_lines, _STORE_PROFILE_COLUMNS, "total_value", QUARTILES
    )
    with_quartiles = profile_stats.join(quartiles, _STORE_PROFILE_COLUMNS)
    return with_quartiles.select(
        *_STORE_PROFILE_COLUMNS,
        "store_count",
        F.col("orders").alias("total_orders"),
        mean_value().alias("avg_order_value"),
        "stddev_order_value",
        F.col("revenue").alias("total_revenue"),
        F.col("units").alias("total_units"),
        F.col("min_value").alias("min_order"),
        F.col("max_value").alias("max_order"),
        *QUARTILES,
    ).orderBy(F.desc("total_revenue"), *_STORE_PROFILE_COLUMNS)


def store_ranking(star: Star, limit: int = 500) -> DataFrame:
    """Return the top stores by revenue with their rank and percentile within their store format.

    Avoids a full sort per format: any store that outranks a top-N store is also in the top N, so
    only those stores need ranking. The lower-ranked store count used for the percentile is the
    format's active store count minus the higher-ranked and tied stores.
    """
    store_cols = [
        "store_id",
        "store_type",
        "city",
        "region",
        "state",
        "avg_sales_multiplier",
    ]
    active_stores = materialize(
        star.active_stores.select(*store_cols, "orders", "units", "revenue")
    )
    top_stores = active_stores.orderBy(F.desc("revenue"), "store_id").limit(limit)

    store_counts = active_stores.groupBy("store_type").agg(F.count("*").alias("peers"))
    tie_counts = active_stores.groupBy("store_type", "revenue").agg(
        F.count("*").alias("level")
    )
    order_lines = star.orders.join(
        broadcast_if_small(top_stores, limit), "store_id", "left_semi"
    )
    product_counts = count_distinct_ids(
        order_lines, ["store_id"], "product_id", "unique_products_ordered"
    )

    rank_window = Window.partitionBy("store_type").orderBy(F.desc("revenue"))
    ranked = (
        top_stores.withColumn("rank_within_type", F.rank().over(rank_window))
        .join(tie_counts, ["store_type", "revenue"])
        .join(store_counts, "store_type")
        .join(product_counts, "store_id")
    )
    lower_ranked_count = (
        F.col("peers") - (F.col("rank_within_type") - 1) - F.col("level")
    )
    return ranked.select(
        *store_cols,
        F.col("orders").alias("total_orders"),
        F.col("revenue").alias("total_revenue"),
        mean_value().alias("avg_order_value"),
        F.col("units").alias("total_units"),
        "unique_products_ordered",
        "rank_within_type",
        percent(lower_ranked_count, F.greatest(F.col("peers") - 1, F.lit(1))).alias(
            "percentile_within_type"
        ),
    ).orderBy(F.desc("total_revenue"), "store_id")


def regional_performance(star: Star) -> DataFrame:
    """Return sales, assortment size and revenue per store for each region and state.

    Order lines for unknown products are excluded. A single scan computes two grouping sets: store
    ID bitmaps, which also hold the sales totals, and product ID bitmaps per brand. These roll up
    to the distinct store, product and brand counts.
    """
    region_cols = ["region", "state"]
    word_indexes = {
        "store_word": bitmap_word_index("store_id"),
        "product_word": bitmap_word_index("product_id"),
    }
    order_lines = star.lines(store=region_cols, product=["brand"]).withColumns(
        word_indexes
    )
    grouping_sets = [
        [*region_cols, "store_word"],
        [*region_cols, "brand", "product_word"],
    ]
    bitmaps = order_lines.groupingSets(
        grouping_sets, *region_cols, "brand", *word_indexes
    ).agg(
        F.bit_count(F.bit_or(bitmap_bit_mask("store_id"))).alias("stores"),
        F.bit_count(F.bit_or(bitmap_bit_mask("product_id"))).alias("products"),
        *line_totals(),
    )
    is_store_grouping = F.col("store_word").isNotNull()
    store_measures = {
        c: F.when(is_store_grouping, F.col(c))
        for c in ("stores", "orders", "units", "revenue")
    }
    regional_totals = (
        bitmaps.withColumns(
            {
                **store_measures,
                "products": F.when(~is_store_grouping, F.col("products")),
            }
        )
        .groupBy(*region_cols)
        .agg(
            *merged_totals(),
            F.sum("stores").alias("store_count"),
            F.sum("products").alias("unique_products"),
            F.count_distinct("brand").alias("unique_brands"),
        )
    )
    revenue_per_store = divide_half_up(F.col("revenue"), F.col("store_count")).cast(
        MONEY_TOTAL_TYPE
    )
    return regional_totals.select(
        *region_cols,
        "store_count",
        F.col("orders").alias("total_orders"),
        F.col("revenue").alias("total_revenue"),
        mean_value().alias("avg_order_value"),
        F.col("units").alias("total_units"),
        "unique_products",
        "unique_brands",
        revenue_per_store.alias("revenue_per_store"),
    ).orderBy(F.desc("total_revenue"), *region_cols)
