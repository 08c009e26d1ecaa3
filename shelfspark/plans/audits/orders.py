"""Audits and profiles of the order table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.measures import mean_value, merged_totals, or_zero
from shelfspark.functions.money import MONEY_TOTAL_TYPE
from shelfspark.operators.joins import stack
from shelfspark.schema import ORDERS
from shelfspark.sources.star import Star

_HALF_PAISA = Decimal("0.005")


def order_profile(star: Star) -> DataFrame:
    """Return the order line count, date range and mean value per store format and overall."""
    measures = [
        *merged_totals(),
        F.min("first_order").alias("first_date"),
        F.max("last_order").alias("last_date"),
    ]
    by_format = star.active_stores.groupBy("store_type")
    by_format = by_format.agg(F.lit("format").alias("level"), *measures)
    grand_total = star.sales_by_store.agg(F.lit("total").alias("level"), *measures)
    profile = stack(by_format, grand_total).select(
        "level",
        "store_type",
        or_zero("orders"),
        "first_date",
        "last_date",
        mean_value().alias("avg_order_value"),
    )
    return profile.orderBy(F.desc("avg_order_value"), "level", "store_type")


def orphan_orders(star: Star) -> DataFrame:
    """Return order lines with an unknown store or product, which joins in reports drop."""
    flagged_lines = star.lines(
        store=["store_type"], product=["unit_price"], how="left"
    ).select(
        *ORDERS.supplied_columns,
        F.col("store_type").isNull().alias("unknown_store"),
        F.col("unit_price").isNull().alias("unknown_product"),
    )
    return flagged_lines.filter(F.col("unknown_store") | F.col("unknown_product"))


def repeated_order_lines(star: Star) -> DataFrame:
    """Return duplicate order lines posted under different ids, with the excess revenue they add."""
    line_counts = star.orders.groupBy(*ORDERS.supplied_columns[1:]).agg(
        F.count("*").alias("copies"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
    )
    excess = F.col("total_value") * (F.col("copies") - 1)
    return line_counts.filter(F.col("copies") > 1).withColumn(
        "excess_value", excess.cast(MONEY_TOTAL_TYPE)
    )


def price_variance_audit(star: Star, band: Decimal = Decimal("0.15")) -> DataFrame:
    """Return lines that deviate from quantity * list price * store multiplier by more than ``band``.

    The thresholds use exact decimal arithmetic, with half a paisa of tolerance for rounding.
    """
    quantity, price, multiplier = map(
        F.col, ("quantity", "unit_price", "avg_sales_multiplier")
    )
    actual = F.col("total_value")
    expected = F.col("expected_value")
    lines = star.lines(store=["avg_sales_multiplier"], product=["unit_price"])
    eligible_lines = lines.filter((quantity > 0) & (price > 0) & (multiplier > 0))
    # Prefilter with doubles, far cheaper than wide decimals, to skip lines well inside the band.
    approx_ratio = F.try_divide(
        actual.cast("double"), quantity.cast("double") * price * multiplier
    )
    is_candidate = F.abs(approx_ratio - 1) > float(band) - 1e-9
    is_outlier = F.abs(actual - expected) > expected * F.lit(band) + F.lit(_HALF_PAISA)
    priced_lines = eligible_lines.withColumn(
        "expected_value", quantity * price * multiplier
    )
    outliers = priced_lines.filter(F.when(is_candidate, is_outlier))
    return outliers.select(
        "order_id",
        "store_id",
        "product_id",
        "total_value",
        "expected_value",
        (actual.cast("double") / expected.cast("double")).alias("price_ratio"),
        F.when(actual < expected, "low").otherwise("high").alias("direction"),
    )


def cycle_adherence(star: Star) -> DataFrame:
    """Count each store's on-cycle, skipped-cycle and off-cycle gaps between order dates.

    The window runs over distinct dates, so its size is bounded regardless of a store's volume.
    """
    store_window = Window.partitionBy("store_id").orderBy("order_date")
    order_dates = star.orders.select("store_id", "order_date").distinct()
    gaps = order_dates.withColumn(
        "gap", F.datediff("order_date", F.lag("order_date").over(store_window))
    )

    gap, cycle = F.col("gap"), F.col("cycle_days")
    is_cycle_multiple = (cycle > 0) & (F.try_mod(gap, cycle) == 0)
    store_stats = (
        star.stores.join(gaps, "store_id", "left")
        .groupBy("store_id", "cycle_days")
        .agg(
            F.count("order_date").alias("order_days"),
            F.count_if(gap == cycle).alias("on_cycle_gaps"),
            F.count_if(is_cycle_multiple & (gap > cycle)).alias("skipped_gaps"),
            F.count_if(gap.isNotNull() & ~is_cycle_multiple).alias("off_cycle_gaps"),
            F.max(gap).alias("longest_gap"),
            F.max("order_date").alias("last_order"),
        )
    )
    days_since_last_order = F.datediff(star.latest_order_date(), "last_order")
    return store_stats.withColumn("days_silent", days_since_last_order).drop(
        "last_order"
    )
