"""Exact quantiles of monetary amounts per group, for groups of any size.

Spark's ``percentile`` collects all of a group's values in one task. Here the first pass builds a
histogram over value bands to find the few that contain the target ranks, and the second pass counts
individual values in those bands only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.money import to_paise
from shelfspark.operators.joins import broadcast_if_small
from shelfspark.scratch import materialize_counted


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], amount_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``amount_col`` per group of non-null ``keys``.

    Band width grows with the square root of the amount. Twelve-digit amounts give at most two
    million bands per group and two million distinct values per band, which bounds both windows.
    """
    paise = F.col("paise")
    banded_df = df.select(*keys, to_paise(amount_col).alias("paise"))
    banded_df = banded_df.withColumn(
        "band", F.floor(F.signum(paise) * F.sqrt(F.abs(paise)))
    )
    ranks = F.transform(
        F.lit(list(quantiles.values())), lambda p: (F.col("group_size") - 1) * p
    )

    group_window = Window.partitionBy(*keys)
    target_bands, band_count = materialize_counted(
        banded_df.groupBy(*keys, "band")
        .count()
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("band")) - F.col("count")
        )
        .withColumn("group_size", F.sum("count").over(group_window))
        .filter(F.exists(ranks, lambda rank: _interpolation_weight(rank) > 0))
        .drop("count")
    )

    band_window = Window.partitionBy(*keys, "band").orderBy(paise)
    value_counts = (
        banded_df.join(broadcast_if_small(target_bands, band_count), [*keys, "band"])
        .groupBy(*target_bands.columns, "paise")
        .count()
        .withColumn(
            "below", F.col("below") + F.sum("count").over(band_window) - F.col("count")
        )
    )
    weighted_groups = value_counts.withColumn(
        "weights", F.transform(ranks, _interpolation_weight)
    ).groupBy(*keys)
    return weighted_groups.agg(
        *(
            (F.sum(F.col("weights")[i] * paise) / 100).alias(name)
            for i, name in enumerate(quantiles)
        )
    )


def _interpolation_weight(rank: Column) -> Column:
    """Return the interpolation weight at ``rank`` of ``count`` sorted rows at offset ``below``.

    A fractional rank splits its weight between the two adjacent rows, favoring the nearer one.
    """
    overlap_end = F.least(F.col("below") + F.col("count"), rank + 1)
    return F.greatest(overlap_end - F.greatest(F.col("below"), rank), F.lit(0))
