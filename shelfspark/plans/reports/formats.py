"""Sales by store format."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.measures import line_totals, mean_value, merged_totals
from shelfspark.functions.money import percent
from shelfspark.sources.star import Star


def order_value_by_type_and_category(star: Star) -> DataFrame:
    """Return the mean and standard deviation of line values per store format and category."""
    lines = star.lines(store=["store_type"], product=["category"])
    order_stats = lines.groupBy("store_type", "category").agg(
        *line_totals(), F.stddev_samp("total_value").alias("stddev_order_value")
    )
    return order_stats.select(
        "store_type",
        "category",
        F.col("orders").alias("order_count"),
        mean_value().alias("avg_order_value"),
        F.col("revenue").alias("total_revenue"),
        F.col("units").alias("total_units"),
        "stddev_order_value",
    ).orderBy("store_type", F.desc("avg_order_value"), "category")


def category_penetration(star: Star) -> DataFrame:
    """Return each store format's category mix, with distinct product and parent SKU counts."""
    psku_totals = (
        star.sales_by_format_and_product.join(star.products, "product_id")
        .groupBy("store_type", "category", "psku_code")
        .agg(F.count("*").alias("products"), *merged_totals())
    )
    category_totals = psku_totals.groupBy("store_type", "category").agg(
        F.sum("products").alias("unique_products"),
        F.count("*").alias("unique_pskus"),
        *merged_totals(),
    )
    format_revenue = F.sum("revenue").over(Window.partitionBy("store_type"))
    return category_totals.select(
        "store_type",
        "category",
        "unique_products",
        "unique_pskus",
        F.col("units").alias("units_sold"),
        "revenue",
        "orders",
        mean_value().alias("avg_order_value"),
        percent(F.col("revenue"), format_revenue).alias("category_share_pct"),
    ).orderBy("store_type", F.desc("revenue"), "category")


def top_products_per_format(star: Star, places: int = 20) -> DataFrame:
    """Return the top ``places`` products by revenue per store format, including ties.

    Products are grouped by name. Spark applies the rank filter within each task first, so each
    window partition receives only the top candidates rather than all of the format's products.
    """
    group_keys = ["store_type", "brand", "psku", "sku"]
    sales = star.sales_by_format_and_product.join(star.products, "product_id")
    revenue_window = Window.partitionBy("store_type").orderBy(F.desc("revenue"))
    top_products = (
        sales.groupBy(*group_keys)
        .agg(*merged_totals())
        .withColumn("revenue_rank", F.rank().over(revenue_window))
        .filter(F.col("revenue_rank") <= places)
    )
    return top_products.select(
        *group_keys,
        "revenue",
        F.col("units").alias("units_sold"),
        F.col("orders").alias("order_count"),
        "revenue_rank",
    ).orderBy("store_type", "revenue_rank", "brand", "psku", "sku")
