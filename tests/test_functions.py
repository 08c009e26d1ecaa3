from __future__ import annotations

import math
import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelfspark.functions.draws import RandomDraws
from shelfspark.functions.measures import (
    line_dispersion_stats,
    line_totals,
    merged_dispersion_stats,
)
from shelfspark.functions.money import money_sum, percent, price_per_unit
from shelfspark.schema import ORDERS
from tests.comparison import collect_rows
from tests.datasets import make_dataframe, money, order

LARGEST_VALUE = Decimal("9999999999.99")


def round_half_away_from_zero(value: Fraction) -> Decimal:
    hundredths = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value >= 0 else -hundredths) / 100


def test_money_sum_is_exact(spark):
    rng = random.Random(1)
    values = [Decimal(rng.randint(1 - 10**12, 10**12 - 1)) / 100 for _ in range(2000)]
    orders_df = make_dataframe(
        spark, ORDERS, [order(1, value=value) for value in values]
    )
    assert orders_df.agg(money_sum("total_value")).first()[0] == sum(values)


def test_money_sum_handles_paise_totals_beyond_long_range(spark):
    values_df = spark.range(10_000_000).select(F.lit(LARGEST_VALUE).alias("value"))
    assert values_df.agg(money_sum("value")).first()[0] == LARGEST_VALUE * 10_000_000


def test_percent_avoids_double_rounding(spark):
    just_below_half = (money("100499999999999999.99"), money(10**19))
    cases = [
        (money(a), money(b))
        for a, b in [(1, 32), (-1, 32), (1, -32), (2.01, 200), (0, 7)]
    ]
    pairs_df = spark.createDataFrame(
        [*cases, just_below_half], "a decimal(22,2), b decimal(22,2)"
    )
    for numerator, denominator, actual in collect_rows(
        pairs_df.select("*", percent(F.col("a"), F.col("b")))
    ):
        assert actual == round_half_away_from_zero(
            100 * Fraction(numerator) / Fraction(denominator)
        )


def test_percent_returns_null_for_zero_denominator(spark):
    assert spark.range(1).select(percent(F.lit(1), F.col("id"))).first()[0] is None


def test_price_per_unit(spark):
    values = [5.35, -5.35, 0, 0.01, 99999999.99, 199999999.99, LARGEST_VALUE]
    order_lines = [
        order(1, quantity=q, value=v)
        for v in values
        for q in (0, 1, 2, -2, 3, -(2**31))
    ]
    prices_df = make_dataframe(spark, ORDERS, order_lines).select(
        "total_value", "quantity", price_per_unit("total_value", "quantity")
    )
    for value, quantity, price in collect_rows(prices_df):
        expected = (
            round_half_away_from_zero(Fraction(value) / quantity) if quantity else None
        )
        assert price == (expected if quantity and abs(expected) < 10**8 else None)


@pytest.mark.parametrize(
    "values",
    [
        [0.1] * 7,
        [1, 2, 50, -4, 7, 7, 900],
        [99999999.98, 99999999.99, 99999999.97] * 2 + [99999999.9],
    ],
)
def test_merged_stddev_matches_overall_stddev(spark, values):
    orders_df = make_dataframe(
        spark, ORDERS, [order(i, i % 3, value=v) for i, v in enumerate(values)]
    )
    partial_stats_df = orders_df.groupBy("store_id").agg(
        *line_totals(), *line_dispersion_stats()
    )
    stddev = partial_stats_df.agg(*merged_dispersion_stats()).first().stddev_order_value
    assert stddev == pytest.approx(
        float(statistics.stdev(map(money, values))), rel=1e-5, abs=0
    )


def test_draws_match_expected_distributions_and_are_uncorrelated(spark):
    sample_size, draws = 200_000, RandomDraws(3, "id")
    draws_df = spark.range(sample_size).select(
        draws.uniform("a", 2.0, 4.0).alias("uniform"),
        draws.integer("b", 1, 6).alias("die"),
        draws.normal("c", 1.0, 0.1).alias("normal"),
    )
    sample = draws_df.toArrow().to_pandas()
    tolerance = 5 / math.sqrt(sample_size)
    assert sorted(set(sample.die)) == [1, 2, 3, 4, 5, 6]
    expected_stats = {
        "uniform": (3, 2 / math.sqrt(12)),
        "die": (3.5, math.sqrt(35 / 12)),
        "normal": (1, 0.1),
    }
    for name, (mean, stddev) in expected_stats.items():
        assert sample[name].mean() == pytest.approx(mean, abs=stddev * tolerance)
        assert sample[name].std() == pytest.approx(stddev, rel=tolerance)
    assert abs(sample.uniform.corr(sample.die)) < tolerance
    assert abs(sample.uniform.autocorr()) < tolerance


def test_draws_depend_on_seed_and_key_only(spark):
    def collect_draws(seed: int, num_partitions: int) -> list:
        ids_df = spark.range(50).repartition(num_partitions)
        return sorted(
            collect_rows(ids_df.select("id", RandomDraws(seed, "id").fraction("a")))
        )

    assert collect_draws(1, 1) == collect_draws(1, 7) != collect_draws(2, 7)
