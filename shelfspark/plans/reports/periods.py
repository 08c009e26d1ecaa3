"""Daily, monthly and quarterly sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.measures import (
    line_totals,
    mean_value,
    merged_totals,
    month_of,
)
from shelfspark.functions.money import percent_change
from shelfspark.operators.distinct import totals_with_distinct_ids
from shelfspark.sources.star import Star

_REACH_IDS = {"stores": "store_id", "products": "product_id"}
_MAX_DAY_NAME_LENGTH = len("Wednesday")


def daily_volume(star: Star) -> DataFrame:
    """Return daily sales and distinct store and product counts. ``day_of_week`` is 0 for Sunday."""
    daily_totals = totals_with_distinct_ids(star.orders, ["order_date"], _REACH_IDS)
    return daily_totals.select(
        "order_date",
        (F.dayofweek("order_date") - 1).alias("day_of_week"),
        F.rpad(F.date_format("order_date", "EEEE"), _MAX_DAY_NAME_LENGTH, " ").alias(
            "day_name"
        ),
        F.col("orders").alias("daily_orders"),
        F.col("revenue").alias("daily_revenue"),
        mean_value().alias("avg_order_value"),
        F.col("stores").alias("stores_ordering"),
        F.col("products").alias("products_ordered"),
    ).orderBy("order_date")


def monthly_trend(star: Star) -> DataFrame:
    """Return sales and distinct store and product counts per month."""
    order_lines = star.orders.select("*", month_of("order_date"))
    monthly_totals = totals_with_distinct_ids(order_lines, ["month"], _REACH_IDS)
    return monthly_totals.select(
        "month",
        "orders",
        "revenue",
        mean_value().alias("avg_order_value"),
        "units",
        F.col("stores").alias("active_stores"),
        F.col("products").alias("unique_products"),
    ).orderBy("month")


def monthly_revenue(star: Star) -> DataFrame:
    """Return order line count and revenue per month."""
    monthly_totals = star.sales_by_day.groupBy(month_of("order_date")).agg(
        *merged_totals()
    )
    return monthly_totals.select(
        "month",
        F.col("orders").alias("order_count"),
        F.col("revenue").alias("total_revenue"),
    ).orderBy("month")


def quarterly_sales(star: Star) -> DataFrame:
    """Return sales and distinct store and product counts per calendar quarter."""
    quarterly_totals = totals_with_distinct_ids(
        _with_quarter(star.orders), ["year", "quarter"], _REACH_IDS
    )
    return quarterly_totals.select(
        "year",
        "quarter",
        "orders",
        "revenue",
        mean_value().alias("avg_order_value"),
        "units",
        F.col("stores").alias("active_stores"),
        F.col("products").alias("products_sold"),
    ).orderBy("year", "quarter")


def category_growth(star: Star) -> DataFrame:
    """Return each category's monthly revenue growth relative to its previous month with sales."""
    order_lines = star.lines(product=["category"])
    monthly_totals = order_lines.groupBy(month_of("order_date"), "category").agg(
        *line_totals()
    )
    category_window = Window.partitionBy("category").orderBy("month")
    with_prev_month = monthly_totals.withColumn(
        "prev_month_revenue", F.lag("revenue").over(category_window)
    )
    return with_prev_month.select(
        "month",
        "category",
        "orders",
        "revenue",
        mean_value().alias("avg_order_value"),
        "units",
        "prev_month_revenue",
        percent_change("revenue", "prev_month_revenue").alias("mom_growth_pct"),
    ).orderBy("month", F.desc("revenue"), "category")


def quarterly_year_over_year(star: Star) -> DataFrame:
    """Compare each category's quarterly revenue with the same quarter exactly one year earlier."""
    order_lines = _with_quarter(star.lines(product=["category"]))
    quarterly_totals = order_lines.groupBy("category", "year", "quarter").agg(
        *line_totals()
    )
    prior_year_window = (
        Window.partitionBy("category", "quarter").orderBy("year").rangeBetween(-1, -1)
    )
    with_prior_year = quarterly_totals.withColumn(
        "prior_year_revenue", F.max("revenue").over(prior_year_window)
    )
    return with_prior_year.select(
        "category",
        "year",
        "quarter",
        "orders",
        "revenue",
        "prior_year_revenue",
        percent_change("revenue", "prior_year_revenue").alias("yoy_growth_pct"),
    )


def _with_quarter(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {"year": F.year("order_date"), "quarter": F.quarter("order_date")}
    )
