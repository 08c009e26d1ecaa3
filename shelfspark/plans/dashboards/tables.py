"""Dashboard tables. In tables with subtotals, ``level`` identifies the aggregation level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.measures import mean_value, merged_totals, month_of, or_zero
from shelfspark.functions.money import percent_change
from shelfspark.plans.audits.ledger import transaction_audit
from shelfspark.sources.star import Star


def sales_overview(star: Star) -> DataFrame:
    """Return monthly line counts, units and revenue, plus a grand total even for empty input."""
    monthly_df = star.sales_by_day.groupBy(month_of("order_date")).agg(*merged_totals())
    total_df = monthly_df.agg(*merged_totals()).withColumn("level", F.lit("total"))
    combined_df = monthly_df.withColumn("level", F.lit("month")).unionByName(
        total_df, allowMissingColumns=True
    )
    return combined_df.select(
        "level", "month", *map(or_zero, ("orders", "units", "revenue"))
    )


def store_performance(star: Star) -> DataFrame:
    """Return total and active store counts and sales per store type, even those with no orders."""
    store_types_df = (
        star.stores.join(star.sales_by_store, "store_id", "left")
        .groupBy("store_type")
        .agg(
            F.count("*").alias("stores"),
            F.count("orders").alias("active"),
            *merged_totals(),
        )
    )
    return store_types_df.select(
        "store_type",
        "stores",
        F.col("active").alias("active_stores"),
        or_zero("orders"),
        or_zero("revenue"),
        mean_value().alias("avg_order_value"),
    )


def regional_breakdown(star: Star) -> DataFrame:
    """Roll up active store counts and sales by city and state, with a grand total."""
    rollup_df = star.active_stores.rollup("state", "city").agg(
        _rollup_level("city", "state", "total"),
        F.count("*").alias("stores"),
        *merged_totals(),
    )
    return rollup_df.select("level", "state", "city", "stores", "orders", "revenue")


def product_hierarchy(star: Star) -> DataFrame:
    """Roll up sales by SKU, product family, brand and category, with a grand total."""
    hierarchy_columns = ["category", "brand", "psku_code", "sku_code"]
    rollup_df = star.sold_products.rollup(*hierarchy_columns).agg(
        _rollup_level("sku", "family", "brand", "category", "total"), *merged_totals()
    )
    return rollup_df.select("level", *hierarchy_columns, "orders", "units", "revenue")


def period_over_period(star: Star) -> DataFrame:
    """Compare daily and monthly line counts and revenue to the previous period with orders."""
    grains = F.create_map(
        F.lit("day"), "order_date", F.lit("month"), month_of("order_date")
    )
    periods_df = (
        star.sales_by_day.select("*", F.explode(grains).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(*merged_totals())
        .drop("units")
    )
    period_window = Window.partitionBy("grain").orderBy("period_start")
    measures = ("orders", "revenue")
    lagged_df = periods_df.withColumns(
        {f"prev_{m}": F.lag(m).over(period_window) for m in measures}
    )
    pct_changes = {f"{m}_change_pct": percent_change(m, f"prev_{m}") for m in measures}
    return lagged_df.withColumns(pct_changes)


DASHBOARDS = (
    sales_overview,
    store_performance,
    regional_breakdown,
    product_hierarchy,
    period_over_period,
    transaction_audit,
)


def _rollup_level(*level_names: str) -> Column:
    """Label a rollup row by its number of rolled-up columns. List levels finest grain first."""
    return F.get(F.lit(list(level_names)), F.bit_count(F.grouping_id())).alias("level")
