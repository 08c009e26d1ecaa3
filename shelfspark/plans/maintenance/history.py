"""Renumbering and trimming a stored order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.ordering import RunningTotal, with_running_totals


def number_order_lines(orders: DataFrame) -> DataFrame:
    """Number the lines in each basket and assign dense new ids ordered by date, store and line."""
    basket_keys = ["order_date", "store_id"]
    return with_running_totals(
        orders.select("order_id", *basket_keys),
        [*basket_keys, "order_id"],
        RunningTotal("line_no", within=basket_keys),
        RunningTotal("new_order_id"),
    )


def cap_by_whole_days(orders: DataFrame, row_limit: int) -> DataFrame:
    """Return all lines through the day the running count reaches ``row_limit`` (0 for no limit)."""
    if not row_limit:
        return orders
    # The unpartitioned window is safe because there is only one row per calendar day.
    prior_line_count = F.sum("count").over(Window.orderBy("order_date")) - F.col(
        "count"
    )
    daily_counts = (
        orders.groupBy("order_date")
        .count()
        .withColumn("earlier_lines", prior_line_count)
    )
    included_days = daily_counts.filter(F.col("earlier_lines") < row_limit)
    cutoff_day = included_days.agg(F.max(F.unix_date("order_date"))).first()[0]
    return orders.filter(
        F.col("order_date") <= F.date_from_unix_date(F.lit(cutoff_day))
    )
