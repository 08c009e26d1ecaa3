"""Dataset overview reports: price segments, category co-occurrence and table statistics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.measures import line_totals, mean_value
from shelfspark.functions.money import money_sum, percent
from shelfspark.operators.baskets import Baskets
from shelfspark.operators.joins import stack
from shelfspark.schema import LINE_VALUE
from shelfspark.sources.star import Star

# Bucket boundaries for order line values, in rupees.
SEGMENT_BOUNDS = (50, 100, 200, 500, 1000, 2000)


def price_segments(star: Star, bounds: Sequence[int] = SEGMENT_BOUNDS) -> DataFrame:
    """Return order line count and revenue per line value bucket. Lower bounds are inclusive."""
    labels = [f"₹{low}-{high}" for low, high in pairwise((0, *bounds))] + [
        f"₹{bounds[-1]}+"
    ]
    bucket_index = sum((F.col("total_value") >= bound).cast("int") for bound in bounds)
    bucket_totals = star.orders.groupBy(bucket_index.alias("band")).agg(*line_totals())
    global_window = Window.partitionBy()
    segments = bucket_totals.select(
        "band",
        F.get(F.lit(labels), "band").alias("price_segment"),
        F.col("orders").alias("order_count"),
        F.col("revenue").alias("total_revenue"),
        mean_value().alias("avg_order_value"),
        (F.col("units") / F.col("orders")).alias("avg_quantity"),
        percent(F.col("orders"), F.sum("orders").over(global_window)).alias(
            "order_pct"
        ),
        percent(F.col("revenue"), F.sum("revenue").over(global_window)).alias(
            "revenue_pct"
        ),
    )
    return segments.orderBy("band").drop("band")


def category_cooccurrence(star: Star, limit: int = 50) -> DataFrame:
    """Return the most frequently co-occurring category pairs and their share of all baskets."""
    baskets = Baskets(star.orders, star.products, "category")
    pairs = baskets.pair_counts().filter(F.col("item") < F.col("partner"))
    cooccurrences = pairs.select(
        F.col("item").alias("category_1"),
        F.col("partner").alias("category_2"),
        F.col("baskets").alias("co_occurrence_count"),
        percent(F.col("baskets"), F.lit(baskets.count)).alias("co_occurrence_pct"),
    )
    return cooccurrences.orderBy(
        F.desc("co_occurrence_count"), "category_1", "category_2"
    ).limit(limit)


def dataset_summary(star: Star) -> DataFrame:
    """Return one row per source table with its row count, price range and date range."""
    summaries = [
        star.products.agg(
            *_size("Products"),
            F.count_distinct("psku_code").alias("unique_pskus"),
            F.count_distinct("sku_code").alias("unique_skus"),
            *_price_range("unit_price"),
        ),
        star.stores.agg(*_size("Stores")),
        star.orders.agg(
            *_size("Orders"), *_price_range("total_value"), *_date_span("order_date")
        ),
        star.transactions.agg(
            *_size("Transactions"), *_price_range("value"), *_date_span("date")
        ),
    ]
    return stack(*summaries)


def _size(table_name: str) -> list[Column]:
    return [F.lit(table_name).alias("table_name"), F.count("*").alias("total_rows")]


def _price_range(amount_col: str) -> list[Column]:
    return [
        F.min(amount_col).cast(LINE_VALUE).alias("min_price"),
        F.max(amount_col).cast(LINE_VALUE).alias("max_price"),
        F.try_divide(money_sum(amount_col).cast("double"), F.count("*")).alias(
            "avg_price"
        ),
    ]


def _date_span(date_col: str) -> list[Column]:
    return [
        (F.datediff(F.max(date_col), F.min(date_col)).cast("long") + 1).alias(
            "date_range_days"
        ),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
    ]
