"""Sales reports by SKU and product family.

Top-N reports rank on per-product totals first, then count distinct stores for the top N only.
Counting distinct stores for the full catalog would shuffle nearly every order line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.measures import (
    line_totals,
    mean_value,
    merged_totals,
    or_zero,
)
from shelfspark.functions.money import MONEY_TOTAL_TYPE, RATIO_TYPE, divide_half_up
from shelfspark.operators.distinct import count_distinct_ids
from shelfspark.operators.joins import broadcast_if_small, join_dimension
from shelfspark.operators.ordering import RunningTotal, with_running_totals
from shelfspark.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)
from shelfspark.sources.star import Star

FAST_MOVER_LINES = 10

_FAMILY_COLUMNS = ["psku", "psku_code", "category", "brand", "sub_brand"]


def top_skus(star: Star, limit: int = 100) -> DataFrame:
    """Return the top SKUs by revenue with their distinct store counts."""
    sort_keys = [F.desc("revenue"), "sku_code", "product_id"]
    top_products = materialize(star.sold_products.orderBy(*sort_keys).limit(limit))
    top_products = broadcast_if_small(top_products, limit)
    order_lines = star.orders.join(top_products, "product_id", "left_semi")
    store_counts = count_distinct_ids(
        order_lines, ["product_id"], "store_id", "store_penetration"
    )
    ranked = (
        store_counts.join(top_products, "product_id").orderBy(*sort_keys).limit(limit)
    )
    return ranked.select(
        "sku",
        "sku_code",
        "brand",
        "sub_brand",
        "category",
        "sub_category",
        "psku",
        "unit_price",
        "revenue",
        F.col("units").alias("units_sold"),
        F.col("orders").alias("order_count"),
        mean_value().alias("avg_order_value"),
        "store_penetration",
    )


def family_performance(star: Star, limit: int = 200) -> DataFrame:
    """Return the top product families by revenue, aggregating only SKUs with sales."""
    family_totals = star.sold_products.groupBy(*_FAMILY_COLUMNS).agg(
        F.count_distinct("sku_code").alias("sku_count"),
        F.min("unit_price").alias("min_sku_price"),
        F.max("unit_price").alias("max_sku_price"),
        F.min("product_id").alias("family_id"),
        *merged_totals(),
    )
    sort_keys = [F.desc("revenue"), *_family_tie_break()]
    top_families = materialize(family_totals.orderBy(*sort_keys).limit(limit))

    family_products = _products_in_families(
        star.products, top_families, limit, "family_id"
    )
    family_products, product_count = materialize_counted(
        family_products.select("product_id", "family_id")
    )
    order_lines = join_dimension(
        star.orders, family_products, "product_id", at_most=product_count
    )
    store_counts = count_distinct_ids(
        order_lines, ["family_id"], "store_id", "store_penetration"
    )

    family_metrics = store_counts.join(
        broadcast_if_small(top_families, limit), "family_id"
    )
    ranked = family_metrics.orderBy(*sort_keys).limit(limit)
    return ranked.select(
        *_FAMILY_COLUMNS,
        "sku_count",
        F.col("units").alias("total_quantity"),
        F.col("revenue").alias("total_revenue"),
        mean_value().alias("avg_order_value"),
        F.col("orders").alias("order_count"),
        "store_penetration",
        "min_sku_price",
        "max_sku_price",
    )


def family_price_ladder(star: Star, min_packs: int = 5, limit: int = 200) -> DataFrame:
    """Return size and price ranges for the families with the most SKUs, including unsold SKUs."""
    sku_counts = star.products.groupBy(*_FAMILY_COLUMNS).agg(
        F.count_distinct("sku_code").alias("sku_variants")
    )
    sort_keys = [F.desc("sku_variants"), *_family_tie_break()]
    top_families = (
        sku_counts.filter(F.col("sku_variants") >= min_packs)
        .orderBy(*sort_keys)
        .limit(limit)
    )

    weight_units = F.sort_array(F.collect_set("weight_unit"))
    price_ratio = divide_half_up(F.max("unit_price"), F.min("unit_price")).cast(
        RATIO_TYPE
    )
    family_products = _products_in_families(
        star.products, top_families, limit, "sku_variants"
    )
    price_ladders = family_products.groupBy(*_FAMILY_COLUMNS, "sku_variants").agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        (F.sum("unit_price").cast("double") / F.count("*")).alias("avg_price"),
        price_ratio.alias("price_range_ratio"),
        F.min("weight_value").alias("min_weight"),
        F.max("weight_value").alias("max_weight"),
        F.when(F.size(weight_units) > 0, F.array_join(weight_units, ", ")).alias(
            "units_used"
        ),
    )
    return price_ladders.orderBy(*sort_keys).limit(limit)


def product_velocity(
    star: Star, min_lines: int = FAST_MOVER_LINES, limit: int = 500
) -> DataFrame:
    """Return the most frequently ordered products and the average days between their order lines.

    Consecutive gaps sum to the days between the first and last order, so order lines need no sort.
    """
    avg_gap_days = F.try_divide(
        F.datediff("last_order", "first_order"), F.col("orders") - 1
    )
    fast_products = star.sold_products.filter(F.col("orders") >= min_lines).select(
        "product_id",
        "category",
        "brand",
        "psku",
        "sku",
        F.col("orders").alias("order_frequency"),
        F.col("units").alias("total_units"),
        F.col("revenue").alias("total_revenue"),
        (F.col("units") / F.col("orders")).alias("avg_units_per_order"),
        avg_gap_days.alias("avg_days_between_orders"),
        "first_order",
        "last_order",
    )
    return fast_products.orderBy(F.desc("order_frequency"), "product_id").limit(limit)


def slow_movers(star: Star, min_lines: int = FAST_MOVER_LINES) -> DataFrame:
    """Return products with fewer than ``min_lines`` order lines, including those never ordered."""
    fast_products = star.sales_by_product.filter(F.col("orders") >= min_lines)
    catalog = star.products.select("product_id", "sku_code", "category", "brand")
    slow_products, slow_count = materialize_counted(
        catalog.join(fast_products, "product_id", "left_anti")
    )
    sales = (
        join_dimension(
            star.orders,
            slow_products.select("product_id"),
            "product_id",
            at_most=slow_count,
        )
        .groupBy("product_id")
        .agg(
            *line_totals(),
            F.count_distinct("store_id").alias("stores"),
            F.max("order_date").alias("last_order"),
        )
    )
    return slow_products.join(sales, "product_id", "left").select(
        *slow_products.columns,
        or_zero("orders").alias("order_frequency"),
        or_zero("stores"),
        or_zero("revenue"),
        "last_order",
        F.datediff(star.latest_order_date(), "last_order").alias("days_idle"),
    )


def sku_revenue_concentration(star: Star) -> DataFrame:
    """Rank all sold products by descending revenue and compute the cumulative revenue share."""
    product_revenue = star.sold_products.select("product_id", "sku_code", "revenue")
    product_revenue, metrics = materialize_with_metrics(
        product_revenue.withColumn("revenue_descending", -F.col("revenue")),
        products=F.count("*"),
        revenue=F.sum("revenue").cast("double"),
    )
    ranked = with_running_totals(
        product_revenue,
        ["revenue_descending", "product_id"],
        RunningTotal("position"),
        RunningTotal("cumulative_revenue", of="revenue"),
        row_count=metrics["products"],
    )
    cumulative_revenue = F.col("cumulative_revenue")
    return ranked.select(
        "product_id",
        "sku_code",
        "revenue",
        "position",
        cumulative_revenue.cast(MONEY_TOTAL_TYPE),
        F.try_divide(
            cumulative_revenue.cast("double"), F.lit(metrics["revenue"])
        ).alias("cumulative_share"),
    )


def _products_in_families(
    products: DataFrame, families: DataFrame, at_most: int, lookup_col: str
) -> DataFrame:
    """Return the products in the given families, with ``lookup_col`` joined from ``families``."""
    # A struct join key is null-safe per field, so families with a null sub-brand still match.
    join_key = F.struct(*_FAMILY_COLUMNS).alias("family")
    family_lookup = broadcast_if_small(families.select(join_key, lookup_col), at_most)
    return products.select("*", join_key).join(family_lookup, "family")


def _family_tie_break() -> list[Column]:
    return [
        F.asc_nulls_last(c)
        for c in ("psku_code", "psku", "category", "brand", "sub_brand")
    ]
