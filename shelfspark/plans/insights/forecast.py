"""Four-week demand forecast per store and category, with actuals for the holdout period.

A store's daily demand is an exponentially weighted mean of its history, allocated by its long-run
category mix. Stores order once per cycle, so weekly demand is the demand per cycle times the number
of orders due that week, inferred from past order dates. A store that has missed several cycles is
treated as inactive.

The forecast adjusts a four-week mean baseline towards that estimate by a capped amount. Without the
cap, a few very large stores, whose demand drifts faster than a long history can track, would
dominate the total error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.measures import sum_if
from shelfspark.functions.money import integer_divide
from shelfspark.scratch import materialize_with_metrics
from shelfspark.sources.star import Star

HELD_OUT_WEEKS = 4
HOLDOUT_WEEKS = 56
CYCLES_UNTIL_STOPPED = 4
# Cap on the baseline adjustment, as a multiple of the mean absolute adjustment across all series.
STEP_LIMIT = 4

_DAYS_PER_WEEK = 7
_HOLDOUT_DAYS = HELD_OUT_WEEKS * _DAYS_PER_WEEK
_DAILY_DECAY = 0.5 ** (1 / HOLDOUT_WEEKS)
# Round so that results do not depend on floating-point summation order.
_DECIMALS = 3


def weekly_demand_forecast(star: Star) -> DataFrame:
    """Return actuals, the prior four-week mean and the forecast per series and holdout week."""
    latest_epoch_day = star.orders.agg(F.max(F.unix_date("order_date"))).first()[0]
    cutoff_date = F.date_from_unix_date(
        F.lit(latest_epoch_day).cast("int") - _HOLDOUT_DAYS
    )
    week_structs = [
        F.struct(
            F.date_add(cutoff_date, week * _DAYS_PER_WEEK + 1).alias("week_start"),
            F.col(f"actual_{week}").alias("actual_units"),
            F.col("baseline_units"),
            (_estimate(week) - F.col("baseline_units")).alias("step"),
        )
        for week in range(HELD_OUT_WEEKS)
    ]
    series_df = _aggregate_series(star, cutoff_date).withColumn(
        "weeks", F.array(*week_structs)
    )
    weekly_df, metrics = materialize_with_metrics(
        series_df.select("store_id", "category", F.inline("weeks")),
        limit=F.round(STEP_LIMIT * F.avg(F.abs("step")), _DECIMALS),
    )
    max_adjustment = F.lit(metrics["limit"]).cast("double")
    forecast = F.col("baseline_units") + F.greatest(
        F.least("step", max_adjustment), -max_adjustment
    )
    return weekly_df.withColumn("forecast_units", F.round(forecast, _DECIMALS)).drop(
        "step"
    )


def _estimate(week: int) -> Column:
    """Estimate a series' units for a holdout week using a window over its store's few series."""
    store_window = Window.partitionBy("store_id")
    cycle_days = F.col("cycle")
    history_days = F.max("oldest").over(store_window) + cycle_days
    weighted_days = (1 - F.pow(_DAILY_DECAY, history_days)) / (1 - _DAILY_DECAY)
    units_per_cycle = (
        F.sum("weighted_units").over(store_window) / weighted_days * cycle_days
    )
    category_share = F.col("units") / F.sum("units").over(store_window)
    cycles_due = F.sum(f"due_{week}").over(store_window) / F.sum("units").over(
        store_window
    )
    is_inactive = F.min("newest").over(store_window) > CYCLES_UNTIL_STOPPED * cycle_days
    return F.when(is_inactive, 0.0).otherwise(
        cycles_due * units_per_cycle * category_share
    )


def _aggregate_series(star: Star, cutoff_date: Column) -> DataFrame:
    """Aggregate each series' forecast inputs and actuals in one pass over the order lines."""
    age_days = F.col("age")
    cycle_days = F.col("cycle")
    quantity = F.col("quantity")
    is_training = age_days >= 0

    weekly_aggs = []
    for week in range(HELD_OUT_WEEKS):
        start_offset = week * _DAYS_PER_WEEK
        end_offset = (week + 1) * _DAYS_PER_WEEK
        # Count the days in this week that are a whole number of cycles after the order date.
        cycles_due = integer_divide(age_days + end_offset, cycle_days) - integer_divide(
            age_days + start_offset, cycle_days
        )
        weekly_aggs += [
            F.sum(F.when(is_training, quantity * cycles_due)).alias(f"due_{week}"),
            sum_if((-age_days).between(start_offset + 1, end_offset), "quantity").alias(
                f"actual_{week}"
            ),
        ]

    recent_units = sum_if(age_days.between(0, _HOLDOUT_DAYS - 1), "quantity")
    return (
        star.lines(store=["cycle_days"], product=["category"])
        .filter(quantity > 0)
        .withColumn("age", F.datediff(cutoff_date, "order_date"))
        .withColumn("cycle", F.greatest("cycle_days", F.lit(1)).cast("long"))
        .groupBy("store_id", "cycle", "category")
        .agg(
            sum_if(is_training, "quantity").alias("units"),
            F.sum(F.when(is_training, quantity * F.pow(_DAILY_DECAY, age_days))).alias(
                "weighted_units"
            ),
            (recent_units / HELD_OUT_WEEKS).alias("baseline_units"),
            F.min(F.when(is_training, age_days)).alias("newest"),
            F.max(age_days).alias("oldest"),
            *weekly_aggs,
        )
        .filter(F.col("units") > 0)
    )
