"""Sales by brand and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.measures import mean_value, merged_revenue, merged_totals
from shelfspark.functions.money import percent
from shelfspark.operators.distinct import count_distinct_ids
from shelfspark.sources.star import Star


def brand_market_share(star: Star) -> DataFrame:
    """Return each brand's revenue share and rank within its category."""
    brands = star.sold_products.groupBy("category", "brand").agg(*merged_totals())
    category_window = Window.partitionBy("category")
    share = percent(F.col("revenue"), F.sum("revenue").over(category_window))
    return brands.select(
        "category",
        "brand",
        "revenue",
        "orders",
        "units",
        share.alias("category_market_share_pct"),
        F.rank()
        .over(category_window.orderBy(F.desc("revenue")))
        .alias("rank_in_category"),
    ).orderBy("category", F.desc("revenue"), "brand")


def brand_performance(star: Star) -> DataFrame:
    """Return distinct products sold, sales totals and store reach per brand and category."""
    keys = ["brand", "category"]
    sales = star.sold_products.groupBy(*keys).agg(
        F.count_distinct("psku_code").alias("psku_count"),
        F.count_distinct("sku_code").alias("sku_count"),
        *merged_totals(),
    )
    lines = star.lines(product=keys)
    brands = sales.join(
        count_distinct_ids(lines, keys, "store_id", "store_reach"), keys
    )
    return brands.select(
        *keys,
        "psku_count",
        "sku_count",
        "revenue",
        "units",
        "orders",
        mean_value().alias("avg_order_value"),
        "store_reach",
    ).orderBy(F.desc("revenue"), *keys)


def top_brands(star: Star, limit: int = 10) -> DataFrame:
    """Return the top brands by revenue across all categories."""
    brands = star.sold_products.groupBy("brand").agg(merged_revenue())
    return brands.orderBy(F.desc("revenue"), "brand").limit(limit)


def category_share(star: Star) -> DataFrame:
    """Return each category's share of total revenue, excluding unknown products."""
    categories = star.sold_products.groupBy("category").agg(merged_revenue())
    # The unpartitioned window is safe because there is only one row per category.
    share = percent(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()))
    return categories.withColumn("pct", share).orderBy(F.desc("revenue"), "category")
