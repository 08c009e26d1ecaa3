"""Classical additive decomposition of daily revenue into trend and seasonal effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.measures import merged_revenue, or_zero
from shelfspark.functions.money import money_sum
from shelfspark.operators.joins import stack
from shelfspark.scratch import materialize_with_metrics
from shelfspark.sources.star import Star


def seasonal_effects(star: Star, trend_days: int = 365) -> DataFrame:
    """Return revenue, trend and seasonal effects for each category and day of the order history.

    The trend is a centred moving average over ``trend_days``, which must be odd, and is null where
    the window is incomplete. The weekday effect is the mean detrended revenue per weekday, and the
    month effect is the mean remaining residual per month. ``adjusted_revenue`` removes both
    effects. Days without orders count as zero revenue.
    """
    if trend_days < 1 or trend_days % 2 == 0:
        raise ValueError("trend_days must be odd and positive")
    lines_df = star.lines(product=["category"], how="left")
    grouped = lines_df.groupBy("category", F.col("order_date").alias("sales_date"))
    # Lines with unknown products have a null category but still count towards the date range.
    sales_df, date_range = materialize_with_metrics(
        grouped.agg(money_sum("total_value").alias("revenue")),
        first=F.min(F.unix_date("sales_date")),
        last=F.max(F.unix_date("sales_date")),
    )
    sales_df = sales_df.dropna(subset="category")
    dates = F.sequence(
        *(
            F.date_from_unix_date(F.lit(date_range[bound]))
            for bound in ("first", "last")
        )
    )
    date_spine_df = (
        sales_df.select("category")
        .distinct()
        .withColumn("sales_date", F.explode(dates))
    )
    series_df = (
        stack(sales_df, date_spine_df)
        .groupBy("category", "sales_date")
        .agg(merged_revenue())
    )

    # Each window partition has at most one row per calendar day.
    half_width = trend_days // 2
    trend_window = (
        Window.partitionBy("category")
        .orderBy("sales_date")
        .rowsBetween(-half_width, half_width)
    )
    moving_average = F.sum("revenue").over(trend_window).cast("double") / trend_days
    revenue = F.col("revenue").cast("double")
    weekday_effect = F.col("weekday_effect")
    detrended = revenue - F.col("trend")

    def average_by_period(period: Column, value: Column) -> Column:
        return F.avg(value).over(Window.partitionBy("category", period))

    return (
        series_df.withColumn("revenue", or_zero("revenue"))
        .withColumn(
            "trend",
            F.when(F.count("*").over(trend_window) == trend_days, moving_average),
        )
        .withColumn(
            "weekday_effect", average_by_period(F.weekday("sales_date"), detrended)
        )
        .withColumn(
            "month_effect",
            average_by_period(F.month("sales_date"), detrended - weekday_effect),
        )
        .withColumn(
            "adjusted_revenue", revenue - weekday_effect - F.col("month_effect")
        )
    )
